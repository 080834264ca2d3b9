"""Sketch-based aggregations that use bounded memory regardless of cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8% at 8 KB per sketch.
_HLL_REGISTER_BITS = 14


def frequent_values(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Find values that account for at least ``1 / one_in`` of the column's non-null values.

    Returns ``(value, occurrences, total)``. The first pass builds a Misra-Gries summary, which has
    no false negatives; the second counts its candidates exactly. Neither shuffles the long tail.
    """
    values = df.select(F.col(column).alias("value")).filter(F.isnotnull("value"))
    # The summary holds at most 2 * one_in values, which also bounds the broadcast and the counts.
    candidates = values.freqItems(["value"], support=1 / (2 * one_in)).select(
        F.explode("value_freqItems").alias("candidate")
    )
    counts = (
        values.join(
            F.broadcast(candidates), F.col("value") == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("value"))
        .agg(F.count("*").alias("occurrences"))
    )
    return (
        counts.agg(
            F.collect_list(F.struct("value", "occurrences")).alias("counts"),
            F.sum("occurrences").alias("total"),
        )
        .select(F.inline("counts"), "total")
        .filter(
            F.isnotnull("value") & (F.col("occurrences") * one_in >= F.col("total"))
        )
    )


def distinct_cube(
    df: DataFrame, dimensions: Sequence[str], item: str, weight: str
) -> DataFrame:
    """Compute a cube of total weight and approximate distinct item count over ``dimensions``.

    Returns the dimensions (null where rolled up), ``weight`` and ``distinct_items``. Totals merge
    the per-cell HyperLogLog sketches, so the input is scanned and sketched only once.
    """
    cells = df.groupBy(*dimensions).agg(
        F.sum(weight).alias("weight"),
        F.hll_sketch_agg(item, _HLL_REGISTER_BITS).alias("sketch"),
    )
    return cells.cube(*dimensions).agg(
        F.sum("weight").alias("weight"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_items"),
    )
