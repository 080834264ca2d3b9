"""Test that streaming output is independent of batching, input order, failures and restarts."""

import csv
import random
import time
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest

from idweave import model
from idweave.catalog import JOBS
from idweave.operators.key_sets import BUCKET
from idweave.sources import filesystem
from idweave.sources.outputs import OutputFolder
from idweave.streaming.patients import stream_address_dedup
from tests.awkward import generate_edge_case_tables
from tests.support import (
    append_rows,
    assert_same_table,
    make_delivered_file,
    settings,
    shuffled_scans,
    run_spec_sql,
    stopping_before_publication,
    write_tables,
)

STREAMED_TABLES = {
    "stream_patient_master": model.FILES,
    "stream_current_opt_out": model.ANSWERS,
    "stream_cohort_withdrawals": model.FILES,
    "stream_address_dedup": model.ADDRESSES,
    "stream_address_moves": model.FILES,
    "stream_duplicate_alerts": model.FILES,
    "stream_delivery_monitor": model.FILES,
    "stream_batch_completeness": model.FILES,
}

# Two streams shuffle their static inputs once at startup.
INPUT_SHUFFLES = {"stream_current_opt_out": 1, "stream_duplicate_alerts": 4}

FEW_PARTITIONS = {"spark.sql.shuffle.partitions": "2"}
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, FEW_PARTITIONS):
        yield


def inject_publish_failure(after_publish: bool):
    """Fail just before or just after a run is published, before Spark commits the micro-batch."""
    create_marker = filesystem.create_marker

    def failing_create_marker(*args):
        if after_publish:
            create_marker(*args)
        raise OSError("stopped")

    return mock.patch.object(filesystem, "create_marker", failing_create_marker)


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory):
    """Run each stream through three micro-batches and two injected failures.

    Return the root directory, the job futures and the scans shuffled after the final restart.
    The streams run concurrently because a single stream leaves most cores idle on small inputs.
    """
    root = tmp_path_factory.mktemp("interrupted")
    pending_batches = {}
    for name, source_table in STREAMED_TABLES.items():
        tables = generate_edge_case_tables(seed=6)
        rows = tables.pop(source_table)
        random.Random(0).shuffle(rows)
        write_tables(root / name / "in", **tables, **{source_table: rows[0::3]})
        pending_batches[name] = rows[1::3], rows[2::3]

    def run_stream(name):
        io_dirs = str(root / name / "in"), str(root / name / "out")
        return JOBS[name](spark, *io_dirs, files_per_batch=1)

    def run_all_streams():
        with settings(spark, FEW_PARTITIONS), ThreadPoolExecutor(
            len(STREAMED_TABLES)
        ) as pool:
            return {name: pool.submit(run_stream, name) for name in STREAMED_TABLES}

    assert not any(future.exception() for future in run_all_streams().values())
    for name, batches in pending_batches.items():
        for rows in batches:
            append_rows(root / name / "in", STREAMED_TABLES[name], rows)
    for after_publish in (False, True):
        with inject_publish_failure(after_publish):
            assert all(
                "stopped" in str(future.exception())
                for future in run_all_streams().values()
            )
    with settings(spark, NO_BROADCASTS), shuffled_scans(spark) as shuffled:
        return root, run_all_streams(), shuffled


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_output_matches_spec_after_failures_and_replays(interrupted, name):
    root, futures, _ = interrupted
    assert_same_table(futures[name].result(), run_spec_sql(root / name / "in", name))


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_micro_batch_does_not_shuffle_state_or_source_tables(interrupted, name):
    root, _, shuffled = interrupted
    # All state and lookup tables have a bucket column, which identifies their scans.
    assert shuffled and not [scan for scan in shuffled if BUCKET in scan]
    assert sum(
        str(root / name / "in") in scan for scan in shuffled
    ) == INPUT_SHUFFLES.get(name, 0)


@pytest.mark.parametrize("name", ["stream_current_opt_out", "stream_address_dedup"])
def test_csv_stream_resumes_after_failure(spark, tmp_path, name):
    source_table = STREAMED_TABLES[name]
    tables = generate_edge_case_tables(seed=6)
    # CSV does not distinguish empty strings from nulls, and these files have no multiline records.
    rows = [
        {
            column: (value or "").replace("\n", " ") or None
            for column, value in row.items()
        }
        for row in tables[source_table][:300] * 2
    ]
    csv_dir = tmp_path / "in" / f"{source_table}.csv"
    csv_dir.mkdir(parents=True)
    append_rows(csv_dir.parent, model.REGISTRY, tables[model.REGISTRY])

    def write_csv_and_run(part: int):
        with open(csv_dir / f"{part}.csv", "w", encoding="utf-8", newline="") as file:
            writer = csv.DictWriter(file, [*reversed(rows[0]), ""])
            writer.writeheader()
            writer.writerows(rows[400 * part :][:400])
        return JOBS[name](spark, str(csv_dir.parent), str(tmp_path / "out"))

    write_csv_and_run(0)
    with stopping_before_publication():
        write_csv_and_run(1)
    parquet_dir = write_tables(tmp_path / "parquet", **tables | {source_table: rows})
    assert_same_table(write_csv_and_run(1), run_spec_sql(parquet_dir, name))


def test_merges_and_opt_out_answers_add_and_remove_cohort_withdrawals(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        patients=[(ipp,) for ipp in "abc"],
        identifiants_ipp=[("far", "DEPRECIE", "near"), ("near", "DEPRECIE", "c")],
        opposition_recherche=[("far", "OpposÃ©", "2020-01-01")],
    )

    def deliver_and_run(day, name, content):
        append_rows(
            input_dir, model.FILES, [make_delivered_file(day, name, content, day)]
        )
        withdrawals_df = JOBS["stream_cohort_withdrawals"](
            spark, input_dir, str(tmp_path / "out")
        )
        return sorted(row[:3] for row in withdrawals_df.collect())

    header = "ipp,statut,ipp_principal\n"
    assert deliver_and_run(
        1, model.REGISTRY, header + "a,DEPRECIE,b\nb,DEPRECIE,near"
    ) == [
        ("a", "c", "objection"),
        ("b", "c", "objection"),
    ]
    append_rows(
        input_dir,
        model.FILES,
        [make_delivered_file(9, model.ANSWERS, "ipp,opposition\na,peut-être")],
    )
    assert deliver_and_run(2, model.REGISTRY, header + "a,ACTIF,\nfar,ACTIF,") == [
        ("a", "a", "unclear")
    ]


def test_duplicate_alert_reports_min_file_id_regardless_of_arrival_order(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path / "in", patients=[("old", "Varnel", None, "Ilve", "1984-03-07")]
    )
    content = "ipp,nom_naissance,prenoms,date_naissance\nnew,VAR-NEL,ilvé,07/03/1984\n"
    for file_id, min_file_id in [(5, 5), (2, 2), (9, 2)]:
        append_rows(
            input_dir,
            model.FILES,
            [make_delivered_file(file_id, model.PATIENTS, content)],
        )
        alerts_df = JOBS["stream_duplicate_alerts"](
            spark, input_dir, str(tmp_path / "out")
        )
        assert alerts_df.collect() == [("new", "old", min_file_id)]


def test_polling_stream_picks_up_new_files_while_running(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", adresses=[("1", "1 rue Oda")])
    output = OutputFolder(spark, str(tmp_path / "out"))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_address_dedup, spark, input_dir, output.folder, poll_seconds=1
        )

        def wait_for_run(run_number):
            deadline = time.monotonic() + 120
            while output.last_run_number() < run_number:
                assert not future.done() and time.monotonic() < deadline
                time.sleep(0.2)

        try:
            wait_for_run(1)
            append_rows(
                input_dir, model.ADDRESSES, [("1", " 1 rue Oda "), ("2", "2 rue Ilve")]
            )
            wait_for_run(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted(row[:2] for row in future.result().collect()) == [
        ("1", "1 rue Oda"),
        ("2", "2 rue Ilve"),
    ]


def test_batch_completes_when_last_file_arrives_even_if_empty(spark, tmp_path):
    batch_dir = tmp_path / "in" / "extract_files" / "north" / "20250103070540"
    batch_dir.mkdir(parents=True)

    def write_files_and_run(*names):
        for name in names:
            (batch_dir / f"{name}.csv").write_text(
                "" if name == model.ADDRESSES else "ipp\n"
            )
        job = JOBS["stream_batch_completeness"]
        [state] = job(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
        return state.file_count, state.missing_extracts, state.completed_at is not None

    assert write_files_and_run(model.PATIENTS, model.REGISTRY, model.ANSWERS) == (
        3,
        [model.ADDRESSES],
        False,
    )
    assert write_files_and_run(model.ADDRESSES, "patients.2") == (5, [], True)
    assert write_files_and_run() == (5, [], True)
