"""Jobs that parse, validate and ingest the CSV files delivered by the sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave import model
from idweave.jobs.consolidation import export_csv
from idweave.operators.upserts import KeyedTable
from idweave.plans import extracts, identities
from idweave.sources.inputs import InputFolder
from idweave.sources.outputs import OutputFolder
from idweave.sources.scratch import scratch_scope, stage

__all__ = [
    "patient_master_csv",
    "extract_scan",
    "optional_columns",
    "extract_line_rejects",
    "extract_schema_drift",
    "extract_utf8_standardize",
    "extract_load_ledger",
]


def _raw_records(files: DataFrame) -> DataFrame:
    records = extracts.filter_records(extracts.parse_lines(files))
    return records.select(
        "file_id", "line_no", "extract_name", "ipp", extracts.record_json()
    )


def patient_master_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consolidate only the delivered files, parsing each with its own header, and export CSV.

    Lines with malformed quoting are written to the ``quarantine`` table of the same export.
    """
    files = InputFolder(spark, input_dir).files
    source_files = files.filter(F.col("extract_name").isin(*model.SOURCE_COLUMNS))
    lines = extracts.stage_lines(source_files, partition_by=["extract_name"])
    return export_csv(
        OutputFolder(spark, output_dir),
        extracts.consolidate_lines(lines),
        quarantine=extracts.get_rejected_lines(lines.filter(F.isnull("fields"))),
    )


def extract_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each delivered file, using its own header, into records with an id and a JSON object."""
    return _raw_records(InputFolder(spark, input_dir).files)


def optional_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean the delivered patient records, filling missing columns with typed defaults."""
    records = extracts.clean_patient_records(InputFolder(spark, input_dir).files)
    return records.select(
        "file_id", "line_no", "ipp", *identities.CLEAN_FIELDS, "absent_columns"
    )


def extract_line_rejects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine lines with malformed quoting or the wrong number of fields."""
    lines = extracts.parse_lines(InputFolder(spark, input_dir).files)
    output = OutputFolder(spark, output_dir)
    with output.new_export() as run:
        run.write("quarantine", extracts.get_rejected_lines(lines))
    return output.current().read("quarantine")


def extract_schema_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect schema drift between each file's header and the expected columns of its extract."""
    return extracts.detect_schema_drift(InputFolder(spark, input_dir).files)


def extract_utf8_standardize(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a plain UTF-8 copy of every delivered file and a log of the corrected files."""
    utf8_files = extracts.normalize_encoding(InputFolder(spark, input_dir).files)
    with OutputFolder(spark, output_dir).new_run() as run:
        summary = run.write(model.FILES, utf8_files).select(
            "file_id", "source_encoding", "utf8_bytes", "utf8_sha256", "corrected"
        )
        run.write("corrected_files", summary.filter("corrected"))
        return summary


def raw_table(output: OutputFolder) -> KeyedTable:
    """Return the output folder's raw records table, populated by ``extract_load_ledger``."""
    schema = "file_id bigint, line_no bigint, extract_name string, ipp string, record_json string"
    return KeyedTable(output, "raw_records", schema, ["file_id"])


def extract_load_ledger(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each delivered file into a raw table exactly once, and return the full ingestion log.

    Each run adds ``raw_records`` and ``ledger`` entries for unprocessed files. Both tables are
    published atomically, so an interrupted run never loses or duplicates records. If an earlier
    copy of a loaded file arrives late, it replaces that file in both tables.
    """
    output = OutputFolder(spark, output_dir)
    ingestion_log = KeyedTable(
        output, "ledger", extracts.INGESTION_LOG_SCHEMA, ["file_id"]
    )
    processed_files = ingestion_log.read()
    new_files = extracts.find_pending_files(
        InputFolder(spark, input_dir).files, processed_files
    )
    if new_files is not None:
        with scratch_scope(), output.new_run() as run:
            first_file_ids = extracts.find_first_file_ids(new_files, processed_files)
            duplicate_ids = first_file_ids.filter(
                F.col("file_id") != F.col("first_file_id")
            ).select("file_id")
            new_records = stage(
                _raw_records(new_files.join(duplicate_ids, "file_id", "anti"))
            )
            raw_table(output).restate(run, duplicate_ids, new_records)
            ingestion_log.upsert(
                run, extracts.build_ingestion_log_entries(first_file_ids, new_records)
            )
    return ingestion_log.read().select(
        "file_id", "outcome", "first_file_id", "records_loaded"
    )
