"""Skew-tolerant deduplication and row numbering within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions.text import ColumnOrName
from idweave.operators.skew import split_off_hot_keys
from idweave.sources.scratch import stage


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key in the given order. Null keys form one group.

    Spark recognises this pattern and keeps one row per key in each task before the shuffle, so a
    hot key costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a 1-based row number within each key, or globally if ``keys`` is empty.

    Regular groups use a window function; groups too large for one task use range partitioning.
    """
    df = stage(df)
    if not keys:
        return _number_by_ranges(df, keys, order, name)
    regular_df, hot_df = split_off_hot_keys(df, keys)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ranked = regular_df.withColumn(name, row_number.cast("bigint"))
    return (
        ranked
        if hot_df is None
        else ranked.union(_number_by_ranges(hot_df, keys, order, name))
    )


def _number_by_ranges(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Number the rows of a few large groups using a global sort and per-partition offsets."""
    position_cols = {
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    # Range partition boundaries are sampled, so stage the result to fix them before counting.
    sorted_df = stage(df.orderBy(*keys, *order).withColumns(position_cols))
    sorted_df = sorted_df.withColumn("_group", F.struct(F.lit(0), *keys))

    # One row per (group, partition), bounded by the number of groups plus partitions.
    stats = sorted_df.groupBy("_group", "_range").agg(
        F.count("*").alias("size"), F.max("_position").alias("last")
    )
    running_count = F.sum("size").over(Window.partitionBy("_group").orderBy("_range"))
    offsets = stats.select(
        "_group", "_range", (running_count - F.col("last")).alias("_shift")
    )
    return sorted_df.join(F.broadcast(offsets), ["_group", "_range"]).select(
        *df.columns, (F.col("_position") + F.col("_shift")).alias(name)
    )
