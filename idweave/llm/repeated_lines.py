"""Deduplicate long lines shared by many documents, using only native Spark expressions.

Only line hashes are sorted, and the result is joined back as a small bitmap per document. Texts
are scanned twice: once to hash their lines and once to apply the bitmaps.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.llm import corpus
from idweave.llm.words import WHITESPACE
from idweave.operators.frames import compute_once
from idweave.operators.skew import with_slice_counts
from idweave.sources.scratch import stage

_WORD_BITS = 64

# A line is salted into slices if its occurrences exceed 1 / _SLICES_PER_RANGE of a range partition.
_SLICES_PER_RANGE = 2

# Partition keys: one task processes all occurrences of a line, or of one slice of a salted line.
_RUN_KEYS = ("high", "low", "slice")


def build_keep_bitmaps(
    docs: DataFrame, *, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return ``(key, keep)`` bitmaps of the lines to keep, for documents with lines to drop.

    Lines are split on ``\\n`` and compared by 128-bit hash after trimming ASCII whitespace and
    lowercasing A-Z. A line of at least ``min_chars`` code points that occurs in at least
    ``min_documents`` documents is kept only in the document with the largest ``doc_id``, which
    keeps all its occurrences. Rows with the same id count as one document, and null is the
    smallest id. Other columns are ignored, and a null text is treated as one empty line.

    Line ``i`` is kept if bit ``i % 64`` of word ``i // 64`` is set. ``keep`` is a sparse map from
    word index to 64-bit word that omits words with all bits set.
    """
    duplicates = _find_duplicate_occurrences(
        _assign_slices(_line_hashes(docs, min_chars)), min_documents
    )
    word_index, bit_index = _bitmap_position(F.col("position"))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    return (
        duplicates.groupBy("key", word_index.alias("word"))
        .agg(F.bitwise_not(F.bit_or(bit_mask)).alias("bits"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words"))
        .select("key", F.map_from_entries("words").alias("keep"))
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each input row as a ``doc`` struct, with ``n_lines``, ``n_dropped`` and ``kept_text``.

    ``kept_text`` is empty if the text was null or if all its lines are dropped.
    """
    text = F.coalesce(F.col("doc.text").cast("string"), F.lit(""))
    lines = F.split(text, "\n")

    def filter_lines(bitmap: Column) -> Column:
        def should_keep(_: Column, position: Column) -> Column:
            word_index, bit_index = _bitmap_position(position)
            return F.coalesce(
                F.getbit(F.get(bitmap, word_index), bit_index) == 1, F.lit(True)
            )

        return F.array_join(F.filter(lines, should_keep), "\n")

    # Map lookups are linear scans, so convert the map to an array once instead of probing per line.
    word_indices = F.sequence(F.lit(0), F.array_max(F.map_keys("keep")))
    dense_bitmap = F.transform(word_indices, lambda i: F.try_element_at("keep", i))
    filtered_text = F.transform(F.array(dense_bitmap), filter_lines)[0]
    kept_text = F.when(F.isnull("keep"), text).otherwise(filtered_text)
    unset_bit_counts = F.transform(
        F.map_values("keep"), lambda bits: _WORD_BITS - F.bit_count(bits)
    )
    n_dropped = F.coalesce(
        F.aggregate(unset_bit_counts, F.lit(0), lambda acc, x: acc + x), F.lit(0)
    )
    return corpus.join_to_documents(docs, bitmaps).select(
        "doc",
        F.size(lines).cast("bigint").alias("n_lines"),
        n_dropped.cast("bigint").alias("n_dropped"),
        kept_text.alias("kept_text"),
    )


def drop_repeated_lines(docs: DataFrame, **thresholds: int) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, preserving all rows and columns.

    Documents with no lines to drop are unchanged, so a null text stays null.
    """
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs, **thresholds))
    text = F.when(F.isnotnull("doc.text"), F.col("kept_text"))
    return deduplicated.select(
        F.col("doc").withField("text", text).alias("doc")
    ).select("doc.*")


def _bitmap_position(position: Column) -> tuple[Column, Column]:
    return F.floor(position / _WORD_BITS).cast("int"), position % _WORD_BITS


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return ``(high, low, key, position)`` for each trimmed line of at least ``min_chars``."""
    lines = F.posexplode(F.split(corpus.text_or_empty(), "\n")).alias(
        "position", "line"
    )
    trimmed_line = F.btrim("line", F.lit(WHITESPACE.decode()))
    long_lines = docs.select(corpus.document_key(), "text").select("key", lines)
    long_lines = compute_once(
        long_lines.filter(F.length(trimmed_line) >= min_chars),
        folded=F.translate(
            trimmed_line, string.ascii_uppercase, string.ascii_lowercase
        ),
    )
    hash_columns = [
        F.xxhash64(F.lit(name), "folded").alias(name) for name in ("high", "low")
    ]
    return long_lines.select(*hash_columns, "key", "position")


def _assign_slices(occurrences: DataFrame) -> DataFrame:
    """Add a ``slice`` salt per occurrence and a ``slices`` count per line (1 for nearly all lines).

    Salting spreads a hot key, such as a line in a third of the corpus, across range partitions to
    avoid skew. Hashing the partition id also spreads identical rows. Staging prevents the sampling
    passes from rehashing the texts.
    """
    occurrences = stage(occurrences)
    n_partitions = int(
        occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_slice = occurrences.count() // (_SLICES_PER_RANGE * n_partitions) + 1
    with_counts = with_slice_counts(occurrences, ["high", "low"], rows_per_slice)
    salt_hash = F.xxhash64("key", "position", F.spark_partition_id())
    return with_counts.select(
        "*", "key.doc_id", F.pmod(salt_hash, F.col("slices")).alias("slice")
    )


def _range_partition_and_sort(occurrences: DataFrame) -> DataFrame:
    """Range-partition by salted hash into balanced partitions sorted by hash, document and position."""
    partitioned = occurrences.repartitionByRange(*_RUN_KEYS)
    return partitioned.sortWithinPartitions(*_RUN_KEYS, F.desc("doc_id"), "position")


def _find_duplicate_occurrences(
    occurrences: DataFrame, min_documents: int
) -> DataFrame:
    """Return the occurrences of each frequent line, except those with its largest ``doc_id``."""
    doc_id = F.col("doc_id")
    # The range partitioning and sort order already satisfy these windows, so they add no shuffle.
    slice_window = Window.partitionBy(*_RUN_KEYS).orderBy(doc_id.desc(), "position")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_new_document = (F.row_number().over(slice_window) == 1) | ~doc_id.eqNullSafe(
        F.lag(doc_id).over(slice_window)
    )
    with_slice_stats = (
        _range_partition_and_sort(occurrences)
        .withColumns(
            {
                "first": F.first(doc_id).over(running_window),
                "opens_document": is_new_document,
            }
        )
        .withColumn("documents", F.count_if("opens_document").over(full_window))
    )

    # Safe to broadcast: each salted line fills half a partition, so at most about two per partition.
    salted_line_stats = (
        occurrences.filter(F.col("slices") > 1)
        .select("high", "low", doc_id)
        .distinct()
        .groupBy("high", "low")
        .agg(F.max(doc_id).alias("very_first"), F.count("*").alias("all_documents"))
    )
    return (
        with_slice_stats.join(F.broadcast(salted_line_stats), ["high", "low"], "left")
        .filter(F.coalesce("all_documents", "documents") >= min_documents)
        .filter(~doc_id.eqNullSafe(F.coalesce("very_first", "first")))
        .select("key", "position")
    )
