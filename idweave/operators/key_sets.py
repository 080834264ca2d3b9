"""Look up a batch of keys in a much larger table without shuffling that table.

The table is clustered by hash bucket. For a small batch, a pushed-down bucket filter lets Parquet
skip irrelevant row groups. The key hashes are then broadcast to select the matching rows. For a
large batch, the hashes are broadcast in chunks, each covering its own bucket range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.operators.frames import union_all
from idweave.operators.skew import lookup_join
from idweave.sources.scratch import stage

BUCKET = "key_bucket"

_BUCKET_BITS = 24
_MAX_NAMED_BUCKETS = 5_000

# Limits each broadcast to about 32 MB of hashes.
_KEYS_PER_PORTION = 2_000_000

# Chunks run sequentially, so above this limit a single shuffle is faster.
_MAX_CHUNKS = 64


def _hash(keys: Sequence[str]) -> Column:
    """Return a null-aware 128-bit key hash, wide enough to make collisions negligible."""
    parts = [
        part for name in keys for part in (F.isnull(name), F.col(name).cast("string"))
    ]
    return F.struct(
        *[F.xxhash64(F.lit(half), *parts).alias(half) for half in ("high", "low")]
    )


def _bucket(hash_col: Column) -> Column:
    return F.shiftrightunsigned(hash_col["high"], 64 - _BUCKET_BITS).cast("int")


def cluster_by_key_bucket(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``key_bucket`` and cluster rows by it for writing. Spark splits skewed buckets."""
    bucketed = df.withColumn(BUCKET, _bucket(_hash(keys)))
    return bucketed.hint("rebalance", BUCKET).sortWithinPartitions(BUCKET)


@dataclass(frozen=True)
class KeySet:
    """The distinct keys of a batch, staged once and reusable across table lookups."""

    keys: DataFrame
    portions: int
    named_buckets: list[int] | None

    @classmethod
    def of(cls, df: DataFrame) -> KeySet:
        """Build a key set using all columns of ``df`` as the key. Null keys are included."""
        keys = stage(df.distinct())
        buckets = keys.select(_bucket(_hash(keys.columns))).take(_MAX_NAMED_BUCKETS + 1)
        if len(buckets) <= _MAX_NAMED_BUCKETS:
            return cls(keys, 1, [bucket for (bucket,) in buckets])
        return cls(keys, math.ceil(keys.count() / _KEYS_PER_PORTION), None)

    def fetch(self, table: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Stage and return matching rows from a table written with :func:`cluster_by_key_bucket`.

        ``keys`` names the table's key columns and defaults to the key set's column names.
        """
        hash_col = _hash(keys or self.keys.columns)
        hashes = self.keys.select(_hash(self.keys.columns).alias("_wanted_hash"))
        if self.portions > _MAX_CHUNKS:
            hashed_df = table.withColumn("_wanted_hash", hash_col).drop(BUCKET)
            return stage(
                lookup_join(hashed_df, hashes, hashes.columns).drop("_wanted_hash")
            )
        if self.named_buckets is not None:
            bucket_list = ", ".join(map(str, self.named_buckets))
            table = table.filter(
                f"{BUCKET} IN ({bucket_list})" if bucket_list else "false"
            )

        chunks = []
        buckets_per_chunk = math.ceil(2**_BUCKET_BITS / self.portions)
        for start in range(0, 2**_BUCKET_BITS, buckets_per_chunk):
            bounds = start, start + buckets_per_chunk - 1
            lookup = F.broadcast(
                hashes.filter(_bucket(F.col("_wanted_hash")).between(*bounds))
            )
            chunk_df = table.filter(F.col(BUCKET).between(*bounds)).drop(BUCKET)
            chunks.append(
                stage(chunk_df.join(lookup, hash_col == F.col("_wanted_hash"), "semi"))
            )
        return union_all(chunks)
