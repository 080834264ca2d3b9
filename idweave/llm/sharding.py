"""Uniform random shuffle into equal-sized shards, using a single exchange.

Under a uniform permutation, the matrix of row counts sent from each source partition to each
destination follows the multivariate hypergeometric distribution. It is therefore equivalent to
sample the matrix first, permute each partition, split it according to its row of the matrix, and
permute the rows at each destination (Gustedt, 2008).

Destinations are blocks of consecutive slots, so no task has to hold a whole shard. The full matrix
is never materialized either: each task derives its own row from seeds shared by all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.llm import corpus, ragged
from idweave.sources.scratch import stage


def shuffle_into_shards(
    df: DataFrame, num_shards: int, *, seed: int = 0, block_rows: int = 100_000
) -> DataFrame:
    """Assign each row a random ``shard`` and a ``slot`` within it, both contiguous from 0.

    Every permutation is equally likely. Shard sizes differ by at most one row, with larger shards
    first; if there are fewer rows than shards, the last shards are empty. Assignment ignores row
    values, so nulls, long texts and duplicates need no special handling and there is no key skew.
    Existing ``shard`` or ``slot`` columns are replaced. The result is deterministic for a given
    seed and input partitioning.
    """
    if num_shards < 1 or block_rows < 1:
        raise ValueError("shards and block_rows must be at least 1.")
    # Staging pins each row's partition and position, so task retries are deterministic.
    permuted = stage(
        df.select(
            F.struct("*").alias("row"),
            F.spark_partition_id().alias("sender"),
            F.xxhash64(F.lit(seed), F.monotonically_increasing_id()).alias("draw"),
        )
        .sortWithinPartitions("draw")
        .select("row", "sender", F.monotonically_increasing_id().alias("serial"))
    )
    # Collects only one row per partition.
    partition_stats = (
        permuted.groupBy("sender")
        .agg(F.min("serial").alias("first"), F.count("*").alias("size"))
        .toArrow()
        .sort_by("first")
    )
    offsets = ragged.offsets_from_lengths(partition_stats["size"].to_numpy())
    layout = df.sparkSession.sparkContext.broadcast(
        (partition_stats["first"].to_numpy(), offsets)
    )

    def assign_blocks(row_ids: pa.Array) -> pa.Array:
        first_row_ids, offsets = layout.value
        shard, first_slot, capacity = plan_output_blocks(
            int(offsets[-1]), num_shards, block_rows
        )
        sources = np.searchsorted(first_row_ids, row_ids.to_numpy(), side="right") - 1
        positions = row_ids.to_numpy() - first_row_ids[sources]
        blocks = np.empty(len(row_ids), np.int64)
        for source in np.unique(sources):
            bounds = np.cumsum(sample_transfer_counts(offsets, capacity, source, seed))
            blocks[sources == source] = np.searchsorted(
                bounds, positions[sources == source], "right"
            )
        return pa.StructArray.from_arrays(
            [shard[blocks], first_slot[blocks]], ["shard", "first"]
        )

    destination = corpus.make_arrow_udf(assign_blocks, "shard int, first bigint")(
        "serial"
    )
    window = Window.partitionBy("receiver").orderBy(
        F.xxhash64("serial", F.lit(seed)), "serial"
    )
    slot = F.col("receiver.first") + F.row_number().over(window) - 1
    data_cols = [name for name in df.columns if name.lower() not in ("shard", "slot")]
    return permuted.withColumn("receiver", destination).select(
        *[F.col("row")[name].alias(name) for name in data_cols],
        "receiver.shard",
        slot.alias("slot"),
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write rows to a new directory partitioned as ``shard=<n>/``, each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        output_dir, partitionBy="shard"
    )


def plan_output_blocks(
    total_rows: int, num_shards: int, block_rows: int
) -> tuple[np.ndarray, ...]:
    """Return the shard, first slot and number of slots of each output block."""
    shard_rows = total_rows // num_shards + (
        np.arange(num_shards) < total_rows % num_shards
    )
    block_counts = -(-shard_rows // block_rows)
    shard = np.repeat(np.arange(num_shards, dtype=np.int32), block_counts)
    first_slot = (
        ragged.concat_ranges(np.zeros(num_shards, np.int64), block_counts) * block_rows
    )
    return shard, first_slot, np.minimum(shard_rows[shard] - first_slot, block_rows)


def sample_transfer_counts(
    offsets: np.ndarray, capacity: np.ndarray, source: int, seed: int
) -> np.ndarray:
    """Sample the number of rows that one source partition sends to each output block.

    ``offsets[i]`` is the number of rows before partition ``i``. The partition range is repeatedly
    bisected, with one sample splitting the slots between the halves. Each sample is seeded by its
    range, so all partitions compute the same split and their counts add up exactly.
    """
    low, high, slots = 0, len(offsets) - 1, capacity
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed % 2**64, low, high])
        lower_half = draw_hypergeometric(
            rng, slots, int(offsets[middle] - offsets[low])
        )
        if source < middle:
            high, slots = middle, lower_half
        else:
            low, slots = middle, slots - lower_half
    return slots


def draw_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    NumPy's own sampler is limited to a population of one billion. This one selects each item with
    equal probability, then corrects any surplus or shortfall the same way. All items are treated
    symmetrically, so every subset of the requested size is equally likely.
    """
    sampled = np.zeros_like(population)
    while shortfall := sample_size - int(sampled.sum()):
        pool = population - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled
