"""Jobs that run each corpus operator on a folder of tables and return a per-document report."""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.llm import (
    corpus,
    decontamination,
    language,
    licenses,
    packing,
    quality,
    ragged,
    repeated_lines,
    sharding,
    simhash,
)
from idweave.llm.token_store import TokenStore
from idweave.llm.tokenizer import BYTE_BPE, WORD_BPE
from idweave.sources.outputs import OutputFolder

__all__ = [
    "language_mixtures",
    "line_quality",
    "uniform_shards",
    "line_dedup",
    "license_scan",
    "benchmark_overlap",
    "token_files",
    "length_batches",
    "simhash_groups",
]


def language_mixtures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify each document's languages, training on two thirds of the labelled documents.

    The remaining third is marked ``held_out`` for evaluating accuracy.
    """
    docs = corpus.read_documents(spark, input_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = language.identify_languages(
        docs, language.train(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "known_share",
        F.array_join(F.col("languages.lang"), ",").alias("languages"),
    )


def line_quality(
    spark: SparkSession, input_dir: str, *, max_loss: float = 0.3
) -> DataFrame:
    """Compute quality metrics, filter out low-quality lines, and flag which documents to keep."""
    cleaned = quality.clean_documents(
        corpus.read_documents(spark, input_dir), max_loss=max_loss
    )
    counts_by_rule = {
        f"n_{rule}_lines": F.col("removed_lines")[rule] for rule in quality.LINE_RULES
    }
    return cleaned.withColumns(counts_by_rule).drop("removed_lines", "clean_text")


def uniform_shards(
    spark: SparkSession, input_dir: str, *, shards: int = 16, seed: int = 0
) -> DataFrame:
    """Shuffle the documents into shards whose row counts differ by at most one.

    Returns a manifest of each document's location, with a size and checksum for verifying copies.
    """
    text = corpus.text_or_empty()
    manifest = corpus.read_documents(spark, input_dir).select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    # Adding a shard reshuffles all rows, so a row's next shard is unknown and grown_shard is null.
    sharded = sharding.shuffle_into_shards(manifest, shards, seed=seed)
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def line_dedup(
    spark: SparkSession, input_dir: str, *, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Drop long lines shared by many documents and hash each document's remaining text."""
    docs = corpus.read_documents(spark, input_dir).select("doc_id", "text")
    bitmaps = repeated_lines.build_keep_bitmaps(
        docs, min_chars=min_chars, min_documents=min_documents
    )
    return repeated_lines.apply_bitmaps(docs, bitmaps).select(
        "doc.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def license_scan(
    spark: SparkSession, input_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Label each document with the licenses matched by name or by notice text.

    The ``base`` columns and the two word positions cover exact name matches only.
    """
    docs = corpus.read_documents(spark, input_dir)
    return licenses.scan_licenses(docs, licenses.Catalogue.of(), threshold).select(
        "doc_id",
        "n_words",
        F.size("names").cast("bigint").alias("n_base"),
        F.array_min("names.position").alias("first_word"),
        F.array_max("names.position").alias("last_word"),
        _sort_and_join(F.array_distinct("names.label")).alias("base_labels"),
        _sort_and_join(F.col("labels")).alias("labels"),
        "score",
    )


def benchmark_overlap(
    spark: SparkSession,
    input_dir: str,
    *,
    window_words: int = decontamination.DEFAULT_WINDOW_WORDS,
) -> DataFrame:
    """Count the words in each document that overlap with benchmark passages."""
    docs = corpus.read_documents(spark, input_dir)
    benchmark = corpus.read_benchmark(spark, input_dir)
    return decontamination.measure_contamination(docs, benchmark, window_words).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(_sort_and_join(F.col("item_ids")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer: str = WORD_BPE,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus to Parquet as token ids, then read it back to checksum each document."""
    with OutputFolder(spark, output_dir).new_run() as run:
        store = TokenStore(spark, run.folder)
        store.write(corpus.read_documents(spark, input_dir), tokenizer, end_id)
    checksum = corpus.make_arrow_udf(_checksums, "bigint")("ids")
    return store.documents().select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def length_batches(
    spark: SparkSession,
    input_dir: str,
    *,
    tokenizer: str = BYTE_BPE,
    max_length: int = packing.DEFAULT_MAX_LENGTH,
    buckets: int = packing.DEFAULT_BUCKETS,
    token_budget: int = packing.DEFAULT_TOKEN_BUDGET,
) -> DataFrame:
    """Plan training batches for all corpus tokens, using length buckets that minimize padding."""
    lengths = packing.token_lengths(corpus.read_documents(spark, input_dir), tokenizer)
    return packing.plan_batches(
        lengths, max_length=max_length, buckets=buckets, token_budget=token_budget
    )


def simhash_groups(
    spark: SparkSession,
    input_dir: str,
    *,
    shingle_words: int = simhash.DEFAULT_SHINGLE_WORDS,
    radius: int = simhash.DEFAULT_RADIUS,
) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    docs = corpus.read_documents(spark, input_dir)
    groups = simhash.near_duplicate_groups(docs, shingle_words, radius)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _sort_and_join(values: Column) -> Column:
    return F.array_join(F.sort_array(values.cast("array<string>")), ",")


def _checksums(ids: pa.Array) -> pa.Array:
    """Return the CRC-32 of each token id list, encoded as little-endian 32-bit integers."""
    values, offsets = ragged.from_list_array(ids)
    values = values.astype("<i4", copy=False)
    return pa.array(
        [
            zlib.crc32(values[doc_slice])
            for doc_slice in map(slice, offsets, offsets[1:])
        ],
        pa.int64(),
    )
