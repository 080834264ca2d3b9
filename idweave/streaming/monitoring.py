"""Streaming jobs that monitor file deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave import model
from idweave.functions.arrays import matching_labels
from idweave.operators.upserts import KeyedTable
from idweave.plans import extracts
from idweave.streaming.runner import StreamRunner

__all__ = ["stream_delivery_monitor", "stream_batch_completeness"]

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"


def _upsert_aggregates(
    aggregates: DataFrame, keys: list[str], runner: StreamRunner, name: str
) -> DataFrame:
    """Upsert the groups updated by each micro-batch of a streaming aggregation into a table."""
    table = KeyedTable(runner.output, name, aggregates.schema.toDDL(), keys)
    runner.publish_batches(aggregates, table.upsert)
    return table.read()


def stream_delivery_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    poll_seconds: int = 0,
) -> DataFrame:
    """Count files, late files, bytes, records and malformed lines per day, site and extract.

    Each file is counted under its extraction date, regardless of when it arrives.
    """
    runner = StreamRunner(
        spark, input_dir, output_dir, model.FILES, files_per_batch, poll_seconds
    )
    lines = extracts.parse_lines(runner.feed.withColumn("bytes", F.length("content")))
    # Even an empty file has a first line, so use that line for file-level metrics.
    is_first_line = F.col("line_no") == 1
    is_late = F.col("received_at") > F.col("extracted_at") + F.expr(LATENESS_THRESHOLD)
    keys = ["extract_day", "site", "extract_name"]
    totals = (
        lines.withColumn("extract_day", F.col("extracted_at").cast("date"))
        .groupBy(*keys)
        .agg(
            F.count_if(is_first_line).alias("file_count"),
            F.count_if(is_first_line & is_late).alias("late_files"),
            F.sum(F.when(is_first_line, F.col("bytes"))).alias("byte_count"),
            F.count("fields").alias("record_count"),
            F.count("fault").alias("faulty_lines"),
        )
    )
    return _upsert_aggregates(totals, keys, runner, "deliveries")


def stream_batch_completeness(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    poll_seconds: int = 0,
) -> DataFrame:
    """Report each extraction batch's missing extracts, or when the last of the four arrived."""
    runner = StreamRunner(
        spark, input_dir, output_dir, model.FILES, files_per_batch, poll_seconds
    )
    first_arrival = {
        name: F.min(F.when(F.col("extract_name") == name, F.col("received_at")))
        for name in model.SOURCE_COLUMNS
    }
    missing = matching_labels(
        {name: timestamp.isNull() for name, timestamp in first_arrival.items()}
    )
    batches = runner.feed.groupBy("batch_id").agg(
        F.count("*").alias("file_count"),
        missing.alias("missing_extracts"),
        F.when(F.size(missing) == 0, F.greatest(*first_arrival.values())).alias(
            "completed_at"
        ),
    )
    return _upsert_aggregates(batches, ["batch_id"], runner, "batches")
