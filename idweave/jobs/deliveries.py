"""Jobs that incrementally update the source tables and patient table from delivered files."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.live.patients import LiveMaster
from idweave.model import Sources
from idweave.plans import deliveries, extracts, versions
from idweave.sources.inputs import InputFolder
from idweave.sources.outputs import OutputFolder
from idweave.sources.scratch import stage

__all__ = [
    "source_upsert",
    "patient_master_upsert",
    "patient_master_changes",
    "patient_version_history",
]


def _simulate_incremental_runs(files: DataFrame, runs: int) -> Iterator[DataFrame]:
    """Yield up to ``runs`` cumulative file batches, cut at evenly spaced arrival-time quantiles."""
    if runs > 1:
        cutoffs = F.percentile_approx(
            "received_at", [run / runs for run in range(1, runs)]
        )
        for cutoff in files.agg(cutoffs.cast("array<string>")).first()[0] or ():
            yield files.filter(
                F.col("received_at") <= F.lit(cutoff).cast("timestamp_ntz")
            )
    yield files


def source_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest extraction of each id into copies of the four source tables and publish.

    The run can be used as the input folder of other jobs. Its ``quarantine`` table contains
    malformed lines and records without an id. Returns the rows of all four tables.
    """
    tables = InputFolder(spark, input_dir)
    lines = extracts.stage_lines(tables.files)
    latest = deliveries.get_latest_records(deliveries.accepted_records(lines))
    merged = deliveries.merge_sources(
        tables.sources, stage(latest, ["extract_name"])
    ).by_name()
    with OutputFolder(spark, output_dir).new_run() as run:
        written_tables = run.write_all(
            merged | {"quarantine": deliveries.quarantined_lines(lines)}
        )
        return deliveries.as_json_rows(Sources.build(written_tables.get))


def patient_master_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, *, runs: int = 2
) -> DataFrame:
    """Incrementally update the published patient table, rewriting only the affected patients.

    Files are applied in arrival order, in up to ``runs`` runs. Rerunning the job on the same
    output folder resumes it, or applies any newly arrived files.
    """
    tables = InputFolder(spark, input_dir)
    live_master = LiveMaster(tables.sources, OutputFolder(spark, output_dir))
    live_master.start()
    for files in _simulate_incremental_runs(tables.files, runs):
        live_master.apply(files)
    return live_master.table.read()


def patient_master_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the API change feed of patient inserts, updates and deletes from the delivered files.

    The before and after states are consolidated only for potentially affected patients.
    """
    tables = InputFolder(spark, input_dir)
    baseline = tables.sources
    records = stage(deliveries.accepted_records(extracts.parse_lines(tables.files)))
    scope = deliveries.get_change_scope(records, baseline.registry)
    return deliveries.build_change_feed(
        deliveries.get_baseline_patients(scope, baseline),
        deliveries.apply_patient_records(scope, baseline, records),
    )


def patient_version_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the daily version history of each FHIR document for point-in-time queries."""
    tables = InputFolder(spark, input_dir)
    files = tables.files.filter(F.col("extract_name").isin(*versions.TABLES))
    records = stage(deliveries.accepted_records(extracts.parse_lines(files)))
    history = versions.build_document_versions(
        tables.patients, tables.registry, records
    )
    return OutputFolder(spark, output_dir).publish("patient_versions", history)
