"""Skew-tolerant joins between a large DataFrame and a lookup table.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
which is not the case when the lookup table is itself aggregated on the join key. These joins
therefore salt hot keys explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.sources.scratch import stage

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Keys with more rows than this are split into slices of about this size.
SLICE_ROWS_SETTING = "spark.idweave.rowsPerSlice"
DEFAULT_SLICE_ROWS = 50_000

_SAMPLED_ROWS_PER_SLICE = 25
_SLICES_PER_PARTITION = 4

# Maximum number of hot keys (16 bytes each) to broadcast. Above this, use a shuffle join.
_BROADCAST_HOT_KEYS = 1_000_000
_SLICE_COARSENING_FACTOR = 8

# Maximum Bloom filter size in 64-bit words. The false positive rate is about 1% at four keys per
# word and about 50% at the maximum load.
_BLOOM_FILTER_WORDS = 1_000_000
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= conf.autoBroadcastJoinThreshold()


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Compute ``df.join(lookup, on, how)`` without shuffling a hot key to a single task.

    ``lookup`` should have few rows per key. Uses a broadcast join if it is small enough, and a
    salted join otherwise.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    # Salting by partition ID spreads even exact duplicates and needs no input column. Unlike a
    # random salt, it is independent of row order, so a retried task assigns the same salts.
    salt = F.spark_partition_id()
    return salted_join(df, lookup, on, how, slice_rows=rows_per_slice(df), deal_by=salt)


def bloom_filter_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join like :func:`lookup_join`, optimised for inputs where most rows have no match.

    Broadcasts a size-bounded Bloom filter of the lookup keys to identify possible matches, so few
    unmatched rows are shuffled. Both sides are read several times, so stage expensive inputs.
    """
    if fits_broadcast(lookup):
        return lookup_join(df, lookup, on, how)

    def join_with_salt(left_df: DataFrame) -> DataFrame:
        # A table clustered by key holds a hot key in one partition, so also salt by row content.
        salt = F.xxhash64(key_hash(df.columns), F.spark_partition_id())
        return salted_join(
            left_df, lookup, on, how, slice_rows=rows_per_slice(df), deal_by=salt
        )

    if (num_keys := lookup.count()) > _BLOOM_FILTER_WORDS * _MAX_KEYS_PER_WORD:
        return join_with_salt(df)
    word = F.shiftrightunsigned("_key_hash", 18) % min(
        _BLOOM_FILTER_WORDS, num_keys // _KEYS_PER_WORD + 1
    )
    offsets = [
        F.shiftrightunsigned("_key_hash", n).bitwiseAND(63).cast("int")
        for n in (0, 6, 12)
    ]
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in offsets
    ]
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    bloom_filter = (
        lookup.select(key_hash(on).alias("_key_hash"))
        .groupBy(word.alias("_word"))
        .agg(F.bit_or(key_mask).alias("_bits"))
    )
    probed_df = df.withColumn("_key_hash", key_hash(on)).join(
        F.broadcast(stage(bloom_filter)), word == F.col("_word"), "left"
    )
    may_match = F.col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    joined_df = join_with_salt(probed_df.filter(may_match).select(*df.columns))
    if how in ("inner", "left_semi"):
        return joined_df
    unmatched_df = probed_df.filter(~may_match).select(*df.columns)
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def salted_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: JoinType,
    *,
    slice_rows: int,
    deal_by: Column,
) -> DataFrame:
    """Join after salting each hot key, including null, into slices of about ``slice_rows`` rows.

    The numeric expression ``deal_by`` determines each row's salt. Rows of ``other`` with that key
    are replicated to every slice. Hot key detection scans the keys of ``df`` an extra time, so
    stage it if it is expensive to compute.
    """
    hot_keys = _HotKeys.find(df, on, slice_rows)
    if hot_keys is None:
        return df.join(other, list(on), how)
    num_slices = F.col("_slices")
    salted_df = hot_keys.mark(df.withColumn("_salt", deal_by))
    salted_df = salted_df.withColumn("_salt", F.pmod("_salt", num_slices)).drop(
        "_slices"
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_slices - 1))
    replicated_df = hot_keys.mark(other).withColumn("_salt", all_salts).drop("_slices")
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def split_off_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into ``(regular, hot)``; ``hot`` is None if no key is too large for one task."""
    hot_keys = _HotKeys.find(df, keys, rows_per_slice(df))
    if hot_keys is None:
        return df, None
    tagged = hot_keys.mark(df)
    return tagged.filter("_slices = 1").drop("_slices"), tagged.filter(
        "_slices > 1"
    ).drop("_slices")


def with_slice_counts(df: DataFrame, keys: Sequence[str], slice_rows: int) -> DataFrame:
    """Add ``slices``, the number of slices of about ``slice_rows`` rows needed for each key."""
    hot_keys = _HotKeys.find(df, keys, slice_rows)
    if hot_keys is None:
        return df.withColumn("slices", F.lit(1))
    return hot_keys.mark(df).withColumnRenamed("_slices", "slices")


def rows_per_slice(df: DataFrame) -> int:
    """Return the session's row count threshold for treating a key as hot."""
    return int(df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns, including null keys, independently of numeric type width."""
    return F.xxhash64(*[F.col(name).cast("string") for name in keys])


@dataclass(frozen=True)
class _HotKeys:
    """Hot key hashes and the number of slices needed for each.

    Sampling affects only partitioning, never the output rows. The result is staged because both
    sides of a join must see the same slice counts, even after a retry.
    """

    keys: Sequence[str]
    slice_rows: int
    table: DataFrame
    count: int

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], slice_rows: int
    ) -> _HotKeys | None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / slice_rows)
        hot_keys_df = stage(
            df.sample(fraction, seed=0)
            .groupBy(key_hash(keys).alias("_key"))
            .agg(F.ceil(F.count("*") / (fraction * slice_rows)).alias("_wanted"))
            .filter(F.col("_wanted") > 1)
            .withColumn(
                "_wanted", F.least("_wanted", F.lit(_SLICES_PER_PARTITION * partitions))
            )
        )
        count = hot_keys_df.count()
        return cls(keys, slice_rows, hot_keys_df, count) if count else None

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a ``_slices`` column with each key's slice count, or 1 if the key is not hot."""
        hash_col = key_hash(self.keys).alias("_hash")
        if self.count <= _BROADCAST_HOT_KEYS:
            slice_counts = F.broadcast(self.table.toDF("_hash", "_slices"))
            tagged = (
                df.select("*", hash_col)
                .join(slice_counts, "_hash", "left")
                .drop("_hash")
            )
        else:
            # This join is also skewed, but far fewer keys exceed the larger slice size.
            tagged = salted_join(
                df.select(hash_col.alias("_key"), F.struct("*").alias("_row")),
                self.table,
                ["_key"],
                "left",
                slice_rows=_SLICE_COARSENING_FACTOR * self.slice_rows,
                deal_by=F.spark_partition_id(),
            ).select("_row.*", F.col("_wanted").alias("_slices"))
        return tagged.withColumn("_slices", F.coalesce("_slices", F.lit(1)))


def with_group_totals(df: DataFrame, keys: Sequence[str], **aggs: Column) -> DataFrame:
    """Add per-group aggregates to each row, dropping rows with null keys.

    Avoids a window function, which would shuffle each entire group to a single task. ``df`` is
    read twice, so stage it if it is expensive to compute.
    """
    aggregated_df = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    return lookup_join(df, aggregated_df, keys)
