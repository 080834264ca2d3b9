"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of words gets one fingerprint: the minimum hash of its k-grams. Selection depends only
on the window's contents, so a document and a benchmark item that share a window select the same
k-gram, and there are no false negatives. Fingerprints are joined on their hash, and each candidate
match is verified and extended word by word, so hash collisions cause no false positives.

A size-capped Bloom filter discards nearly all corpus fingerprints map-side. Only the remainder
reach the join, which scales to a benchmark of any size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from idweave.llm import corpus, ragged
from idweave.llm.words import NOT_ALPHANUMERIC, Words, split_words
from idweave.operators.frames import compute_once
from idweave.operators.skew import lookup_join
from idweave.sources.scratch import stage

DEFAULT_WINDOW_WORDS = 10

# Longer k-grams produce fewer chance matches; shorter ones produce fewer fingerprints.
_KGRAM_WINDOW_RATIO = 0.6

_FILTER_BITS_PER_FINGERPRINT = 256
_MAX_FILTER_BITS = 1 << 27
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# The context is the k-gram plus enough words on each side to cover any window containing it.
_FINGERPRINTS_SCHEMA = (
    "n_words bigint, "
    "prints array<struct<hash: bigint, window: int, position: bigint, context: array<string>>>"
)


def find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = DEFAULT_WINDOW_WORDS
) -> DataFrame:
    """Return ``(doc_id, item_id, first_word, end_word)`` for each maximal span matching an item.

    Word positions are 0-based and ``end_word`` is exclusive. Spans of duplicate rows appear once.
    See :func:`measure_contamination` for how words and matches are defined.
    """
    _, hits = _find_hits(docs, benchmark, window_words)
    window_spec = Window.partitionBy("key", "item_id").orderBy("first", "end")
    is_span_start = F.col("first") > _max_previous_end(window_spec)
    return (
        hits.withColumn("opens_run", is_span_start)
        .withColumn("run", F.count_if("opens_run").over(window_spec))
        .groupBy("key", "item_id", "run")
        .agg(F.min("first").alias("first_word"), F.max("end").alias("end_word"))
        .select("key.doc_id", "item_id", "first_word", "end_word")
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = DEFAULT_WINDOW_WORDS
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids)`` per row, including duplicates and null ids.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter.
    ``n_hit`` counts the document words covered by a matching window. ``item_ids`` lists the
    distinct matching items in ascending order; an item with a null id counts toward ``n_hit`` but
    is not listed. Null and empty texts have no words, an empty benchmark matches nothing, and
    other columns are ignored.
    """
    doc_fingerprints, hits = _find_hits(docs, benchmark, window_words)
    previous_end = _max_previous_end(Window.partitionBy("key").orderBy("first", "end"))
    new_words = F.greatest(F.col("end") - F.greatest("first", previous_end), F.lit(0))
    doc_stats = (
        hits.withColumn("new_words", new_words)
        .groupBy("key")
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    return lookup_join(
        doc_fingerprints.drop("prints"), stage(doc_stats), ["key"], "left"
    ).select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = DEFAULT_WINDOW_WORDS
) -> DataFrame:
    """Drop rows that match the benchmark, preserving all columns. Null and empty texts are kept."""
    _, hits = _find_hits(docs, benchmark, window_words)
    return corpus.join_to_documents(docs, hits.select("key").distinct(), "anti").select(
        "doc.*"
    )


def gram_words(window: int) -> int:
    """Return the k-gram length used to fingerprint windows of the given length."""
    return math.ceil(_KGRAM_WINDOW_RATIO * window)


def winnow(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the indices and hashes of the k-grams selected for the windows at ``starts``.

    Each window selects the k-gram with the minimum hash, taking the leftmost on a tie.
    """
    kgram_hashes = np.zeros(
        max(len(word_hashes) - gram_words(window) + 1, 0), np.uint64
    )
    for offset in range(gram_words(window)):
        kgram_hashes = (
            kgram_hashes * _GOLDEN_RATIO
            + word_hashes[offset : offset + len(kgram_hashes)]
        )

    min_hashes = kgram_hashes[: max(len(word_hashes) - window + 1, 0)]
    argmin_offsets = np.zeros(len(min_hashes), np.int32)
    for offset in range(1, window - gram_words(window) + 1):
        candidates = kgram_hashes[offset : offset + len(min_hashes)]
        argmin_offsets = np.maximum(
            argmin_offsets, (candidates < min_hashes) * np.int32(offset)
        )
        min_hashes = np.minimum(min_hashes, candidates)
    indices = starts + argmin_offsets[starts]
    indices = indices[np.diff(indices, prepend=-1) > 0]
    return indices, kgram_hashes[indices].view(np.int64)


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, ...]:
    """Return the document fingerprints and ``(key, item_id, first, end)`` per verified match."""
    if window_words < 1:
        raise ValueError("A window has at least one word.")
    item_fingerprints = stage(_benchmark_fingerprints(benchmark, window_words))
    doc_fingerprints = stage(_training_fingerprints(docs, item_fingerprints))
    candidates = lookup_join(
        doc_fingerprints.select("key", F.inline("prints")),
        item_fingerprints,
        ["hash", "window"],
    )

    def count_leading_matches(flags: Column) -> Column:
        return F.array_position(F.array_append(flags, False), False) - 1

    word_matches = F.zip_with(
        "context", "item_context", lambda a, b: F.coalesce(a == b, F.lit(False))
    )
    context_radius = F.size("same") - F.col("window")
    extended = compute_once(
        compute_once(candidates, same=word_matches),
        first=F.col("position")
        - count_leading_matches(F.reverse(F.slice("same", 1, context_radius))),
        end=F.col("position")
        + count_leading_matches(F.slice("same", context_radius + 1, F.col("window"))),
    )
    hits = extended.filter(F.col("end") - F.col("first") >= F.col("window"))
    # All hits of a document are shuffled to one task, so deduplicate those of duplicate rows first.
    return doc_fingerprints, hits.select("key", "item_id", "first", "end").distinct()


def _max_previous_end(window_spec: Window) -> Column:
    preceding_rows = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.max("end").over(preceding_rows), F.lit(-1))


def _benchmark_fingerprints(benchmark: DataFrame, window_words: int) -> DataFrame:
    def select_fingerprints(words: Words, word_hashes: np.ndarray) -> Iterator[tuple]:
        window_sizes = np.minimum(words.counts, window_words)
        for window in np.unique(window_sizes[window_sizes > 0]).tolist():
            starts = words.window_starts(window)
            yield window, *winnow(
                word_hashes, starts[window_sizes[words.texts[starts]] == window], window
            )

    return (
        benchmark.select("item_id", _fingerprints(select_fingerprints).alias("found"))
        .select("item_id", F.inline("found.prints"))
        .select("hash", "window", "item_id", F.col("context").alias("item_context"))
        .distinct()
    )


def _training_fingerprints(docs: DataFrame, item_fingerprints: DataFrame) -> DataFrame:
    # Collects only one row per distinct window length in the benchmark.
    counts_by_window = dict(item_fingerprints.groupBy("window").count().collect())
    bloom = _build_bloom_filter(item_fingerprints, sum(counts_by_window.values()))
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(bloom)

    def select_fingerprints(words: Words, word_hashes: np.ndarray) -> Iterator[tuple]:
        for window in counts_by_window:
            indices, kgram_hashes = winnow(
                word_hashes, words.window_starts(window), window
            )
            candidates = _may_contain(bloom_broadcast.value, kgram_hashes)
            yield window, indices[candidates], kgram_hashes[candidates]

    fingerprints = _fingerprints(select_fingerprints).alias("found")
    return docs.select(corpus.document_key(), fingerprints).select("key", "found.*")


def _fingerprints(selector: Callable[[Words, np.ndarray], Iterator[tuple]]) -> Column:
    """Add context to the fingerprints that ``selector`` yields as ``(window, indices, hashes)``."""

    def compute(texts: pa.Array) -> Sequence:
        words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
        vocabulary_bytes = words.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxh64_intdigest, vocabulary_bytes), np.uint64)[
            words.ids
        ]
        selected = [np.empty((3, 0), np.int64)]
        selected += [
            np.stack(np.broadcast_arrays(*group))
            for group in selector(words, word_hashes)
        ]
        selected = np.hstack(selected)
        window, indices, hashes = selected[:, np.argsort(selected[1], kind="stable")]

        context_radius = window - np.array(
            list(map(gram_words, window.tolist())), np.int64
        )
        context_indices = ragged.concat_ranges(
            indices - context_radius, window + context_radius
        )
        text_indices = np.repeat(words.texts[indices], window + context_radius)
        out_of_bounds = (context_indices < words.bounds[text_indices]) | (
            context_indices >= words.bounds[text_indices + 1]
        )
        context = words.vocabulary.take(
            pa.array(words.ids.take(context_indices, mode="clip"), mask=out_of_bounds)
        )
        return words.counts, words.per_text(
            indices,
            hash=hashes,
            window=window,
            position=words.positions(indices),
            context=ragged.to_list_array(
                context, ragged.offsets_from_lengths(window + context_radius)
            ),
        )

    return corpus.per_text(compute, _FINGERPRINTS_SCHEMA)


def _build_bloom_filter(fingerprints: DataFrame, count: int) -> np.ndarray:
    """Build a Bloom filter of at most 16 MB, setting one bit per 32-bit half of each hash."""
    num_bits = min(
        1 << (_FILTER_BITS_PER_FINGERPRINT * max(count, 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    bit_indices = F.array(
        *[F.shiftright("hash", shift).bitwiseAND(num_bits - 1) for shift in (0, 32)]
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (F.col("bit") % 64).cast("int")
    )
    nonzero_words = (
        fingerprints.select(F.explode(bit_indices).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(num_bits // 64, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom


def _may_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    candidates = np.arange(len(hashes))
    for shift in (0, 32):
        bit_indices = (hashes[candidates] >> shift) & (64 * len(bloom) - 1)
        candidates = candidates[
            (bloom[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
        ]
    return candidates
