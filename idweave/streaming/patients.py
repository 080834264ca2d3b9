"""Streaming jobs that incrementally update patient data.

Each job uses its published table as state and clusters its static inputs by key at startup.
A micro-batch looks up only its own keys in both, so neither is shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idweave.live.patients import LiveMaster
from idweave.live.persons import LiveMoves, LiveWithdrawals
from idweave.live.table import LiveTable
from idweave.model import ADDRESSES, ANSWERS, FILES
from idweave.operators.key_sets import KeySet, cluster_by_key_bucket
from idweave.operators.upserts import KeyedTable
from idweave.plans import addresses, consent, duplicates, extracts
from idweave.plans.resolution import build_one_hop_links
from idweave.sources.outputs import Run
from idweave.sources.scratch import stage
from idweave.streaming.runner import StreamRunner

__all__ = [
    "stream_patient_master",
    "stream_current_opt_out",
    "stream_cohort_withdrawals",
    "stream_address_dedup",
    "stream_address_moves",
    "stream_duplicate_alerts",
]

_ANSWERS_SCHEMA = (
    f"ipp_canonique string, ipp string, {consent.FLAG_COLUMN} boolean, {consent.RAW_COLUMN} string, "
    f"{consent.DATE_COLUMN} date, answers_seen bigint"
)
_ALERTS_SCHEMA = "new_ipp string, known_ipp string, first_file_id bigint"


def _run_file_stream(runner: StreamRunner, live_table: LiveTable) -> DataFrame:
    live_table.start()
    runner.for_each_batch(runner.feed, lambda files, _: live_table.apply(files))
    return live_table.table.read()


def stream_patient_master(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    poll_seconds: int = 0,
) -> DataFrame:
    """Update the published patient table as files arrive, handling merges and late files."""
    runner = StreamRunner(
        spark, input_dir, output_dir, FILES, files_per_batch, poll_seconds
    )
    return _run_file_stream(runner, LiveMaster(runner.tables.sources, runner.output))


def stream_current_opt_out(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    poll_seconds: int = 0,
) -> DataFrame:
    """Maintain each patient's latest consent answer, so that opt-outs take effect immediately.

    The top-ranked answers in each micro-batch are merged with those already in the table.
    """
    runner = StreamRunner(
        spark, input_dir, output_dir, ANSWERS, files_per_batch, poll_seconds
    )
    keys = ["ipp_canonique"]
    table = KeyedTable(
        runner.output, "current_opt_out", _ANSWERS_SCHEMA, keys, fetch_by=keys
    )
    links = stage(
        cluster_by_key_bucket(build_one_hop_links(runner.tables.registry), ["ipp"])
    )

    def upsert_batch(run: Run, answers: DataFrame) -> None:
        batch_links = KeySet.of(answers.select("ipp")).fetch(links)
        new_answers = stage(consent.current_answers_with_counts(answers, batch_links))
        existing_answers = table.fetch(KeySet.of(new_answers.select(*keys)))
        table.upsert(run, consent.merge_answers(existing_answers, new_answers))

    runner.publish_batches(runner.feed, upsert_batch)
    return table.read().drop("ipp")


def stream_cohort_withdrawals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    poll_seconds: int = 0,
) -> DataFrame:
    """Maintain the list of patients who must be withdrawn from an already released cohort.

    The released cohort is the reconciled cohort of the source extracts. An incoming opt-out or a
    merge with an opted-out patient adds a member; a revoked opt-out or reverted merge removes them.
    """
    runner = StreamRunner(
        spark, input_dir, output_dir, FILES, files_per_batch, poll_seconds
    )
    return _run_file_stream(runner, LiveWithdrawals(runner.tables, runner.output))


def stream_address_dedup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    poll_seconds: int = 0,
) -> DataFrame:
    """Ingest the address feed into a cleaned, typed and deduplicated table.

    A duplicate may arrive years later, so a state store would have to hold a second copy of the
    whole table. Each micro-batch is deduplicated against the target table instead.
    """
    runner = StreamRunner(
        spark, input_dir, output_dir, ADDRESSES, files_per_batch, poll_seconds
    )
    feed = addresses.parse_addresses(runner.feed)
    all_columns = feed.columns
    table = KeyedTable(
        runner.output, "addresses", feed.schema.toDDL(), all_columns, all_columns
    )

    def upsert_batch(run: Run, batch: DataFrame) -> None:
        key_set = KeySet.of(batch)
        table.upsert(run, key_set.keys.subtract(table.fetch(key_set)))

    runner.publish_batches(feed, upsert_batch)
    return table.read()


def stream_address_moves(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    poll_seconds: int = 0,
) -> DataFrame:
    """Track each person's address changes as address files and merges arrive.

    Duplicates and differences in case, French accents, mojibake or street abbreviations do not
    count as moves.
    """
    runner = StreamRunner(
        spark, input_dir, output_dir, FILES, files_per_batch, poll_seconds
    )
    return _run_file_stream(runner, LiveMoves(runner.tables, runner.output))


def stream_duplicate_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    poll_seconds: int = 0,
) -> DataFrame:
    """Emit an alert when a new id matches a known patient on surname, given name and birth date.

    Each alert is written once, and updated only if the match is found in a file with a lower id.
    """
    runner = StreamRunner(
        spark, input_dir, output_dir, FILES, files_per_batch, poll_seconds
    )
    patients = runner.tables.patients
    registry = runner.tables.registry
    keys = ["new_ipp", "known_ipp"]
    table = KeyedTable(runner.output, "alerts", _ALERTS_SCHEMA, keys, fetch_by=keys)
    comparable = duplicates.comparable_patients(patients, build_one_hop_links(registry))
    known_patients = stage(cluster_by_key_bucket(comparable, duplicates.TRAITS))
    ids = patients.select("ipp").union(registry.select("ipp")).distinct()
    known_ids = stage(cluster_by_key_bucket(ids, ["ipp"]))

    def upsert_batch(run: Run, files: DataFrame) -> None:
        records = extracts.clean_patient_records(files).filter("fault is null")
        alerts = stage(
            duplicates.match_new_patients(records, known_ids, known_patients)
        )
        existing_alerts = table.fetch(KeySet.of(alerts.select(*keys)))
        joined = alerts.join(existing_alerts.toDF(*keys, "raised_for"), keys, "left")
        updates = joined.filter("raised_for is null or first_file_id < raised_for")
        table.upsert(run, updates.drop("raised_for"))

    runner.publish_batches(runner.feed, upsert_batch)
    return table.read()
