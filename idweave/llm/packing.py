"""Length-bucketed sequence batching, with bucket bounds chosen to minimise padding.

Every sequence is padded to the upper bound of its bucket. The bounds are computed by dynamic
programming over the length histogram, whose size is at most the maximum sequence length.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.llm import corpus, ragged
from idweave.llm.tokenizer import BLOCK_BYTES, broadcast_encoder
from idweave.sources.scratch import stage

DEFAULT_MAX_LENGTH = 2048
DEFAULT_BUCKETS = 16
DEFAULT_TOKEN_BUDGET = 65_536


def token_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return ``(doc_id, n_tokens)`` per row, including one end token; a null text counts as 1."""
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer)
    token_counts = corpus.per_text(
        lambda texts: [get_encoder().count(texts) + 1],
        "n_tokens bigint",
        block_bytes=BLOCK_BYTES,
    )
    return docs.select("doc_id", token_counts["n_tokens"].alias("n_tokens"))


def optimal_bounds(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return the ascending upper bounds that minimise padding using at most ``buckets`` buckets.

    ``min_cost[k, j]`` is the minimum number of tokens, including padding, needed to fit the ``j``
    shortest lengths into ``k`` buckets. Ties are broken in favour of lower bounds.
    """
    lengths = sorted(histogram)
    buckets = min(buckets, len(lengths))
    cumulative_counts = ragged.offsets_from_lengths(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    min_cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    min_cost[0, 0] = 0
    backpointers = np.zeros_like(min_cost)
    for end, bound in enumerate(lengths, start=1):
        costs = min_cost[:-1, :end] + bound * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        backpointers[1:, end], min_cost[1:, end] = costs.argmin(axis=1), costs.min(
            axis=1
        )

    bounds, end = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        bounds.append(lengths[end - 1])
        end = backpointers[bucket, end]
    return bounds[::-1]


def plan_batches(
    lengths: DataFrame,
    *,
    max_length: int = DEFAULT_MAX_LENGTH,
    buckets: int = DEFAULT_BUCKETS,
    token_budget: int = DEFAULT_TOKEN_BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Split ``(doc_id, n_tokens)`` rows into sequences and assign each sequence to a batch.

    A document longer than ``max_length`` becomes several sequences, so nothing is truncated.
    Returns one row per sequence: ``doc_id``, ``piece``, ``token_start`` and ``n_tokens``; its
    ``bucket`` and ``padded_length``; and its ``batch_id`` and ``batch_row``, consecutive from 0.

    A batch holds ``token_budget // padded_length`` sequences from one bucket, and only a bucket's
    last batch may hold fewer. Sequences are ordered by a seeded hash of their fields, so the plan
    is independent of partitioning. Duplicate rows and null ids are treated like any other row.
    Rows with a length that is null or below 1 produce no sequence. Other columns are ignored.
    """
    _check_limits(max_length, buckets, token_budget)
    sequences = _split_into_sequences(lengths.select("doc_id", "n_tokens"), max_length)
    return _assign_batches(sequences, buckets, token_budget, seed)


def build_batches(
    tokens: DataFrame,
    pad_id: int,
    *,
    max_length: int = DEFAULT_MAX_LENGTH,
    buckets: int = DEFAULT_BUCKETS,
    token_budget: int = DEFAULT_TOKEN_BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Build ``(batch_id, doc_ids, lengths, input_ids)`` training batches from ``(doc_id, ids)``.

    The batches match :func:`plan_batches` for the same lengths and settings. ``input_ids`` is a
    padded 2D array of at most ``token_budget`` tokens. Token ids are carried with their sequences
    rather than joined back, so each row is packed exactly once even if its ``doc_id`` is null or
    duplicated. Null or empty ``ids`` produce no sequence, and other columns are ignored.
    """
    _check_limits(max_length, buckets, token_budget)
    seq_length = F.col("n_tokens").cast("int")
    sequences = _split_into_sequences(
        tokens.select("doc_id", F.size("ids").alias("n_tokens"), "ids"), max_length
    ).withColumn(
        "ids", F.slice("ids", F.col("token_start").cast("int") + 1, seq_length)
    )
    padding = F.array_repeat(
        F.lit(pad_id), F.col("padded_length").cast("int") - seq_length
    )
    padded_row = F.struct(
        "batch_row", "doc_id", "n_tokens", F.concat("ids", padding).alias("ids")
    )
    return (
        _assign_batches(sequences, buckets, token_budget, seed)
        .select("batch_id", padded_row.alias("row"))
        .groupBy("batch_id")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .select(
            "batch_id",
            F.col("rows.doc_id").alias("doc_ids"),
            F.col("rows.n_tokens").alias("lengths"),
            F.col("rows.ids").alias("input_ids"),
        )
    )


def _check_limits(max_length: int, buckets: int, token_budget: int) -> None:
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ValueError(
            "Need at least one bucket, and 1 <= max_length <= token_budget."
        )


def _assign_batches(
    sequences: DataFrame, buckets: int, token_budget: int, seed: int
) -> DataFrame:
    """Add each sequence's ``bucket``, ``padded_length``, ``batch_id`` and ``batch_row``."""
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    bounds = np.array(optimal_bounds(histogram, buckets), np.int64)

    bucket_counts = np.zeros(len(bounds), np.int64)
    np.add.at(
        bucket_counts,
        np.searchsorted(bounds, list(histogram)),
        list(histogram.values()),
    )
    batch_sizes = token_budget // bounds
    batch_offsets = ragged.offsets_from_lengths(-(-bucket_counts // batch_sizes))

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return F.get(_bigint_array_literal(values), "bucket")

    bucket = F.size(
        F.filter(_bigint_array_literal(bounds), lambda bound: bound < F.col("n_tokens"))
    )
    ranked = _rank_in_buckets(sequences.withColumn("bucket", bucket), seed)
    batch_id = lookup_by_bucket(batch_offsets) + F.call_function(
        "div", F.col("rank"), lookup_by_bucket(batch_sizes)
    )
    return ranked.select(
        *sequences.columns,
        "bucket",
        lookup_by_bucket(bounds).alias("padded_length"),
        batch_id.alias("batch_id"),
        (F.col("rank") % lookup_by_bucket(batch_sizes)).cast("int").alias("batch_row"),
    )


def _bigint_array_literal(values: np.ndarray) -> Column:
    return F.lit(values.tolist()).cast("array<bigint>")


def _split_into_sequences(docs: DataFrame, max_length: int) -> DataFrame:
    """Return ``(doc_id, piece, token_start, n_tokens)`` per sequence, preserving other columns."""
    doc_length = F.col("n_tokens").cast("bigint")
    starts = F.posexplode(F.sequence(F.lit(0), doc_length - 1, F.lit(max_length)))
    seq_length = F.least(doc_length - F.col("token_start"), F.lit(max_length))
    passthrough_columns = docs.drop("doc_id", "n_tokens").columns
    # Stage the input so the lengths are not computed twice, for the filter and the projection.
    return (
        stage(docs)
        .filter(doc_length > 0)
        .select("*", starts.alias("piece", "token_start"))
        .select(
            "doc_id",
            "piece",
            "token_start",
            seq_length.alias("n_tokens"),
            *passthrough_columns,
        )
    )


def _rank_in_buckets(sequences: DataFrame, seed: int) -> DataFrame:
    """Add a zero-based ``rank`` within each bucket without shuffling a whole bucket to one task.

    The leading hash bits split each bucket into slices, which are ranked independently and then
    offset by the row count of the preceding slices. The number of slices does not affect the order.
    """
    n_partitions = int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_hash = F.xxhash64(F.lit(seed), "doc_id", "piece", "n_tokens")
    sliced = sequences.withColumn(
        "slice", F.shiftright(sort_hash, 64 - n_partitions.bit_length())
    )

    # Small enough to broadcast: at most 2 * buckets * shuffle partitions rows.
    slice_sizes = sliced.groupBy("bucket", "slice").count()
    offset = F.sum("count").over(Window.partitionBy("bucket").orderBy("slice")) - F.col(
        "count"
    )
    slice_offsets = slice_sizes.select("bucket", "slice", offset.alias("before"))
    slice_window = Window.partitionBy("bucket", "slice").orderBy(
        sort_hash, *sequences.columns
    )
    return (
        sliced.withColumn("place", F.row_number().over(slice_window))
        .join(F.broadcast(slice_offsets), ["bucket", "slice"])
        .withColumn("rank", F.col("before") + F.col("place") - 1)
    )
