"""Parquet storage for token ids, laid out for predicate pushdown and column pruning::

    store/tokens.parquet/   doc_id, part, offset, end, n_tokens, ids    one file per part
    store/parts.parquet/    part, start, n_tokens, n_documents          written last

Rows are range-partitioned into parts and sorted by ``doc_id``. This keeps row group statistics and
page indexes tight on ``doc_id``, ``offset`` and ``end``, so filters on those columns skip all
non-matching pages. The sorted columns are delta-encoded. Token ids are stored in a separate list
column, which length-only queries never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idweave.llm import corpus, ragged
from idweave.llm.tokenizer import BLOCK_BYTES, broadcast_encoder
from idweave.sources.filesystem import join_path

_TOKENS_SCHEMA = "doc_id bigint, part int, offset bigint, end bigint, n_tokens bigint, ids array<int>"
_PARTS_SCHEMA = "part int, start bigint, n_tokens bigint, n_documents bigint"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding and size settings. A page is the smallest unit a selective read decodes.

    Dictionary encoding suits BPE ids, a few of which are very frequent. Delta encoding suits
    vocabularies too large for a dictionary page.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Spark Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding {self.encoding!r}.")
        return {
            "compression": "zstd",
            # The v2 writer delta-encodes every integer column that is not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Document lengths vary too much for the writer to estimate when a page is full.
            "parquet.page.size.check.estimate": False,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenStore:
    """A directory of tokenized documents whose concatenated ids form a single token stream."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer: str,
        eos_id: int,
        layout: StorageLayout = StorageLayout(),
    ) -> None:
        """Encode each full text, append ``eos_id``, and write the store, which must not exist yet.

        A null or empty text is encoded as just ``eos_id``. Every input row is stored, including
        duplicates. Null document ids sort first, and ties are broken by text hash. Other columns
        are ignored, and empty input produces an empty store.
        """
        get_encoder = broadcast_encoder(self.spark, tokenizer)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tokens_written = 0
            for batch in batches:
                for block in corpus.text_blocks(batch["text"], BLOCK_BYTES):
                    ids, bounds = get_encoder().encode(batch["text"][block])
                    ids = np.insert(ids, bounds[1:], eos_id)
                    bounds += np.arange(len(bounds))
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][block],
                            "part": batch["part"][block],
                            "offset": tokens_written + bounds[:-1],
                            "end": tokens_written + bounds[1:],
                            "n_tokens": np.diff(bounds),
                            "ids": ragged.to_list_array(ids, bounds),
                        }
                    )
                    tokens_written += len(ids)

        # Sort before encoding, because texts are smaller to shuffle than their token ids.
        sorted_docs = (
            docs.select(corpus.document_key(), corpus.text_or_empty().alias("text"))
            .select("key.*", "text")
            .repartitionByRange("doc_id", "text_hash")
            .sortWithinPartitions("doc_id", "text_hash")
            .select("doc_id", F.spark_partition_id().alias("part"), "text")
        )
        encoded = corpus.map_batches(sorted_docs, encode_partition, _TOKENS_SCHEMA)
        encoded.write.options(**layout.writer_options()).parquet(self.tokens_location)

        # There is only one row per file, so an unpartitioned window is safe for the running total.
        parts = (
            self._tokens()
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_documents"))
        )
        start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
        parts.withColumn("start", start).write.parquet(self._parts_location)

    def documents(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids)``, where ``start`` is the global token offset.

        Omit ``ids`` to read only the small columns; filter on ``doc_id`` to skip pages.
        """
        return self._placed(self._tokens())

    def token_range(self, range_start: int, range_end: int) -> DataFrame:
        """Return tokens ``[range_start, range_end)`` as ``(doc_id, start, ids)`` slices."""
        start, size = F.col("start"), F.col("n_tokens")
        overlapping_parts = self._parts().filter(
            (start < range_end) & (start + size > range_start)
        )
        part_position = F.struct("part", "start")
        low, high = overlapping_parts.agg(
            F.min(part_position), F.max(part_position)
        ).first()
        predicate = F.lit(False)
        if low and range_start < range_end:
            part = F.col("part")
            predicate = (
                part.between(low.part, high.part)
                & ((part > low.part) | (F.col("end") > range_start - low.start))
                & ((part < high.part) | (F.col("offset") < range_end - high.start))
            )
        begin = F.greatest(start, F.lit(range_start))
        stop = F.least(start + size, F.lit(range_end))
        ids = F.slice(
            "ids", (begin - start + 1).cast("int"), (stop - begin).cast("int")
        )
        overlapping_docs = self._placed(self._tokens().filter(predicate))
        return overlapping_docs.select("doc_id", begin.alias("start"), ids.alias("ids"))

    @property
    def tokens_location(self) -> str:
        """The directory of token files, whose names sort in stream order."""
        return join_path(self.folder, "tokens.parquet")

    @property
    def _parts_location(self) -> str:
        return join_path(self.folder, "parts.parquet")

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(self.tokens_location)

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(_PARTS_SCHEMA).parquet(self._parts_location)

    def _placed(self, tokens: DataFrame) -> DataFrame:
        # Safe to broadcast: two numbers per file is less than the file listing Spark already holds.
        starts = F.broadcast(self._parts().select("part", "start"))
        start = F.col("start") + F.col("offset")
        return tokens.join(starts, "part").select(
            "doc_id", start.alias("start"), "n_tokens", "ids"
        )
