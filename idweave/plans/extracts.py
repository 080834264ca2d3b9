"""Decode delivered CSV files and parse their headers and lines.

Each file is one row with its bytes in ``content``. Malformed lines or files never fail a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave import model
from idweave.functions import csv_lines, encoding
from idweave.functions.arrays import string_array
from idweave.operators.frames import compute_once
from idweave.operators.skew import fits_broadcast, lookup_join, with_group_totals
from idweave.plans import addresses, consent, identities, master
from idweave.plans.resolution import build_one_hop_links
from idweave.sources.scratch import stage

# Large files are split into blocks of lines for parallel parsing; smaller files skip the shuffle.
BIG_FILE_BYTES = 1 << 20
BLOCK_LINES = 2_000

INGESTION_LOG_SCHEMA = (
    "file_id bigint, batch_id bigint, extract_name string, received_at timestamp_ntz, "
    "content_sha256 string, outcome string, first_file_id bigint, records_loaded bigint"
)


def _decode_files(files: DataFrame) -> DataFrame:
    with_encoding = files.withColumn(
        "source_encoding", encoding.detect_encoding("content")
    )
    return compute_once(
        with_encoding, text=encoding.decode_content("content", "source_encoding")
    )


def normalize_encoding(files: DataFrame) -> DataFrame:
    """Convert each file's ``content`` to plain UTF-8 and flag the files that needed conversion."""
    utf8_files = (
        _decode_files(files)
        .withColumn("content", F.col("text").cast("binary"))
        .drop("text")
    )
    return utf8_files.withColumns(
        {
            "utf8_bytes": F.length("content").cast("bigint"),
            "utf8_sha256": F.sha2("content", 256),
            "corrected": F.col("source_encoding") != encoding.UTF8,
        }
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Add ``text`` and ``header`` (column names by position, or null without a usable header)."""
    rows = compute_once(_decode_files(files), header_text=csv_lines.header_line("text"))
    fields = F.when(F.col("header_text") != "", csv_lines.split_fields("header_text"))
    rows = compute_once(rows, header_fields=fields)
    return rows.withColumn("header", csv_lines.parse_column_names("header_fields"))


def _split_into_blocks(files: DataFrame, block_lines: int) -> DataFrame:
    """Return one row per ``block`` of lines, with its ``start`` line number and the file header."""
    file_lines = compute_once(
        _with_header(files),
        header_no=csv_lines.header_line_number("text"),
        lines=csv_lines.split_lines("text"),
    )

    def build_block(start: Column) -> Column:
        return F.struct(
            start.alias("start"), F.slice("lines", start, block_lines).alias("block")
        )

    blocks = F.transform(
        F.sequence(F.lit(1), F.size("lines"), F.lit(block_lines)), build_block
    )
    return file_lines.select(
        *files.drop("content").columns, "header", "header_no", F.inline(blocks)
    )


def parse_lines(
    files: DataFrame,
    block_lines: int = BLOCK_LINES,
    big_file_bytes: int = BIG_FILE_BYTES,
) -> DataFrame:
    """Parse files into one row per line, keeping all file columns except ``content``.

    ``fields`` maps column names to a record's non-empty values, and is null for headers, empty
    lines and lines with malformed quoting. ``fault`` holds the parse error, if any. A line with
    too few or too many fields is flagged but still treated as a record.
    """
    file_columns = [*files.drop("content").columns, "header"]
    if files.isStreaming or fits_broadcast(files):
        # Small inputs are read by only a few tasks, so repartition to avoid idle cores.
        blocks = _split_into_blocks(files, block_lines).repartition("file_id", "start")
    else:
        is_big = F.length("content") > big_file_bytes
        big_file_blocks = _split_into_blocks(
            files.filter(is_big), block_lines
        ).repartition("file_id", "start")
        blocks = _split_into_blocks(files.filter(~is_big), block_lines).union(
            big_file_blocks
        )
    lines = blocks.select("*", F.posexplode_outer("block").alias("offset", "line_text"))
    lines = lines.withColumn(
        "line_no", (F.col("start") + F.col("offset")).cast("bigint")
    )

    line_no = F.col("line_no")
    header_no = F.col("header_no")
    has_header = F.isnotnull("header")
    is_non_blank = F.trim("line_text") != ""
    is_data = has_header & is_non_blank & (line_no > header_no)
    is_malformed_header = ~has_header & is_non_blank & (line_no == header_no)
    parse_error = (
        F.when(is_malformed_header | (is_data & F.isnull("values")), "bad_quotes")
        .when(F.array_size("values") < F.array_size("header"), "too_few_fields")
        .when(F.array_size("values") > F.array_size("header"), "too_many_fields")
    )
    parsed = compute_once(
        lines, values=F.when(is_data, csv_lines.split_fields("line_text"))
    )
    return compute_once(
        parsed,
        fields=csv_lines.map_fields_to_columns("header", "values"),
        fault=parse_error,
    ).select(*file_columns, "line_no", "line_text", "fields", "fault")


def stage_lines(files: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Stage parsed lines for reuse, keeping raw text only for lines with a parse error or no id."""
    needs_raw_text = F.isnotnull("fault") | field("ipp").isNull()
    text = F.when(needs_raw_text, F.col("line_text")).alias("line_text")
    columns = [
        "file_id",
        "extract_name",
        "extracted_at",
        "line_no",
        text,
        "fields",
        "fault",
    ]
    return stage(parse_lines(files).select(*columns), partition_by)


def filter_records(lines: DataFrame) -> DataFrame:
    """Keep the lines that were parsed as records and add their ``ipp``."""
    return lines.filter(F.isnotnull("fields")).select("*", field("ipp"))


def field(name: str) -> Column:
    """Return a record's value for a column, or null if it is empty or missing from the file."""
    return F.try_element_at("fields", F.lit(name)).alias(name)


def record_json() -> Column:
    """Serialize a record's fields, excluding its id, as a JSON object in header order."""
    return F.to_json(F.map_filter("fields", lambda name, _: name != "ipp")).alias(
        "record_json"
    )


def get_rejected_lines(lines: DataFrame, reason: Column | None = None) -> DataFrame:
    """Return lines with a non-null rejection ``reason``, which defaults to the ``fault`` column."""
    reason = F.col("fault") if reason is None else reason
    return lines.filter(reason.isNotNull()).select(
        "file_id", "line_no", "extract_name", reason.alias("reason"), "line_text"
    )


def _expected_columns() -> Column:
    columns_by_extract = [
        F.when(F.col("extract_name") == table, string_array(columns))
        for table, columns in model.SOURCE_COLUMNS.items()
    ]
    return F.coalesce(*columns_by_extract, string_array())


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Report how each file's header differs from the expected schema of its extract."""
    headers = compute_once(
        _with_header(files),
        expected=_expected_columns(),
        found=F.coalesce(F.array_compact("header"), string_array()),
    )
    drift = {
        "missing_columns": F.array_except("expected", "found"),
        "extra_columns": F.array_except("found", "expected"),
        "reordered": F.array_intersect("expected", "found")
        != F.array_intersect("found", "expected"),
        "verdict": F.when(F.isnull("header"), "no_header")
        .when(~F.array_contains("found", "ipp"), "no_id")
        .when(F.col("found") != F.col("expected"), "drifted")
        .otherwise("ok"),
    }
    return headers.withColumns(drift).select("file_id", "extract_name", *drift)


def clean_patient_records(files: DataFrame) -> DataFrame:
    """Parse and clean the patient files, listing missing header columns in ``absent_columns``."""
    rows = filter_records(
        parse_lines(files.filter(F.col("extract_name") == model.PATIENTS))
    )
    absent_columns = F.array_except(string_array(identities.COLUMNS_TO_CLEAN), "header")
    return identities.clean_patients(
        rows.select(
            "*",
            *map(field, identities.COLUMNS_TO_CLEAN),
            absent_columns.alias("absent_columns"),
        )
    )


def consolidate_lines(lines: DataFrame) -> DataFrame:
    """Build the patient table from delivered records alone, treating them as append-only.

    Each address keeps the columns of its source file, including any extra columns.
    """

    def select_table(name: str, *extra_columns: Column) -> DataFrame:
        rows = filter_records(lines).filter(F.col("extract_name") == name)
        return rows.select(*map(field, model.SOURCE_COLUMNS[name]), *extra_columns)

    links = build_one_hop_links(select_table(model.REGISTRY))
    address_rows = select_table(model.ADDRESSES, record_json().alias("adresse_json"))
    enriched = master.enrich(
        identities.select_best_records(select_table(model.PATIENTS), links),
        addresses.select_current_addresses(address_rows, links),
        consent.current_answers(select_table(model.ANSWERS), links),
    )
    return master.select_master_columns(enriched)


def find_pending_files(
    files: DataFrame, processed_files: DataFrame
) -> DataFrame | None:
    """Return the files whose id is not in ``processed_files``, or None if there are none.

    The pending id range is computed without reading any content. Filtering on it lets Parquet
    skip the content of earlier deliveries through predicate pushdown.
    """
    pending = files.join(processed_files.select("file_id"), "file_id", "anti")
    min_id, max_id = pending.agg(F.min("file_id"), F.max("file_id")).first()
    return (
        None
        if min_id is None
        else pending.filter(F.col("file_id").between(min_id, max_id))
    )


def find_first_file_ids(new_files: DataFrame, ingestion_log: DataFrame) -> DataFrame:
    """Return ``first_file_id`` for each new file, and for each logged file whose value changes.

    The first file is the earliest with the same batch, extract and content, across all runs.
    """
    dedup_keys = ["batch_id", "extract_name", "content_sha256"]
    columns = ["file_id", "received_at", *dedup_keys]
    incoming = stage(
        new_files.withColumn("content_sha256", F.sha2("content", 256)).select(*columns)
    )
    existing = lookup_join(
        ingestion_log, incoming.select(*dedup_keys).distinct(), dedup_keys, "left_semi"
    )
    existing = existing.select(*columns, F.col("first_file_id").alias("first_so_far"))
    combined = stage(incoming.unionByName(existing, allowMissingColumns=True))
    first_file_id = F.min_by("file_id", F.struct("received_at", "file_id"))
    is_unchanged = F.col("first_file_id").eqNullSafe(F.col("first_so_far"))
    files_with_first_id = with_group_totals(
        combined, dedup_keys, first_file_id=first_file_id
    )
    return stage(files_with_first_id.filter(~is_unchanged).drop("first_so_far"))


def build_ingestion_log_entries(
    files_with_first_id: DataFrame, loaded_records: DataFrame
) -> DataFrame:
    """Return each file's ingestion outcome and its actual record count in the raw table."""
    counts = loaded_records.groupBy("file_id").agg(F.count("*").alias("records_loaded"))
    outcome = (
        F.when(F.col("file_id") != F.col("first_file_id"), "resent")
        .when(F.isnull("records_loaded"), "empty")
        .otherwise("loaded")
    )
    entries = files_with_first_id.join(counts, "file_id", "left").withColumn(
        "outcome", outcome
    )
    return entries.fillna({"records_loaded": 0})
