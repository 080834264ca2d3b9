"""Helpers to read a corpus, process its texts in Arrow blocks, and join the results back."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import idweave
from idweave.llm import ragged
from idweave.operators.skew import fits_broadcast
from idweave.sources.filesystem import join_path
from idweave.sources.scratch import stage

# A task's intermediate arrays take a few dozen times the size of the text block being processed.
BLOCK_BYTES = 1 << 20


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(join_path(input_dir, "documents.parquet"))


def read_benchmark(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from training: ``item_id`` and ``text``."""
    return spark.read.parquet(join_path(input_dir, "benchmark.parquet"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Return the document join key. The text hash disambiguates duplicate or null ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("key")


def join_to_documents(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each document, as a ``doc`` struct, to ``results``, which has one row per ``key``.

    The results are broadcast if their measured size allows. Otherwise they are the build side of
    a shuffle hash join and the documents are streamed, so the texts are never sorted.
    """
    results = stage(results)
    lookup = (
        F.broadcast(results)
        if fits_broadcast(results)
        else results.hint("shuffle_hash")
    )
    return docs.select(document_key(), F.struct("*").alias("doc")).join(
        lookup, "key", how
    )


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of about ``block_bytes``; an oversized text ends its slice."""
    sizes = pc.binary_length(texts).to_numpy() + 1
    block_ids = ragged.offsets_from_lengths(sizes)[:-1] // block_bytes
    boundaries = [*np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def per_text(
    kernel: Callable[..., Sequence],
    schema: str,
    *extra_columns: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Compute a struct column from ``text`` (null treated as empty) and any ``extra_columns``.

    ``kernel`` takes a block of each input column as an Arrow array and returns one array or list
    per schema field.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def compute(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(fields))]
        for block in text_blocks(columns[0], block_bytes):
            values = kernel(*[column[block] for column in columns])
            field_arrays = [
                pa.array(value, field.type) for value, field in zip(values, fields)
            ]
            results.append(pa.StructArray.from_arrays(field_arrays, fields=fields))
        return pa.concat_arrays(results)

    return make_arrow_udf(compute, result_type)(text_or_empty(), *extra_columns)


def make_arrow_udf(
    function: Callable[..., pa.Array], result_type: StructType | str
) -> Callable:
    """Create a UDF that runs ``function`` on Arrow arrays in the executors."""
    _ship_package_to_workers()
    return F.arrow_udf(function, result_type)


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Run ``function`` on the Arrow batches of each partition."""
    _ship_package_to_workers()
    return df.mapInArrow(function, schema)


def _ship_package_to_workers() -> None:
    """Extend the workers' PYTHONPATH so an uninstalled checkout imports from any directory."""
    environment = SparkContext.getOrCreate().environment
    python_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    repo_root = str(Path(idweave.__file__).resolve().parents[1])
    if repo_root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*python_paths, repo_root])
        )
