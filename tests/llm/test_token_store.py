"""Tests for token store round trips, Parquet layout and selective reads."""

import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from idweave.llm import jobs
from idweave.llm.token_store import StorageLayout, TokenStore
from idweave.llm.tokenizer import WORD_BPE
from tests.llm.support import documents, reference_encode, generate_text, read_rows
from tests.support import CLUSTER_LIKE_CONF, get_executed_plan, settings

ROWS = [(n, generate_text(n, n % 90)) for n in range(900)]
EXPECTED_TOKENS = [
    token for _, text in ROWS for token in [*reference_encode(WORD_BPE, text), 2]
]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def encoding(request):
    return request.param


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory, encoding):
    store = TokenStore(spark, str(tmp_path_factory.mktemp("store")))
    layout = StorageLayout(
        encoding, row_group_bytes=16_000, page_bytes=8_000, page_rows=16
    )
    with settings(
        spark,
        CLUSTER_LIKE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"},
    ):
        store.write(documents(spark, reversed(ROWS)), WORD_BPE, 2, layout)
    return store


def test_round_trip_matches_tokenizer_output(spark, corpus_folder):
    expected = Counter()
    for doc_id, text in read_rows(corpus_folder):
        ids = [*reference_encode(WORD_BPE, text), 2]
        expected[doc_id, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))] += 1
    rows = sorted(
        jobs.token_files(spark, corpus_folder).collect(), key=lambda row: row.start
    )
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows) == expected
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_parquet_files_preserve_token_order_and_use_configured_layout(store, encoding):
    files = [
        pq.ParquetFile(path)
        for path in sorted(Path(store.tokens_location).glob("*.parquet"))
    ]
    assert [
        x for file in files for ids in file.read()["ids"].to_pylist() for x in ids
    ] == EXPECTED_TOKENS
    assert len(files) == 3 and all(file.num_row_groups > 1 for file in files)
    doc_id_metadata, ids_metadata = (
        files[0].metadata.row_group(0).column(i) for i in (0, 5)
    )
    assert "DELTA_BINARY_PACKED" in doc_id_metadata.encodings
    assert (
        "DELTA_BINARY_PACKED" if encoding == "delta" else "RLE_DICTIONARY"
    ) in ids_metadata.encodings
    assert doc_id_metadata.has_column_index and ids_metadata.has_offset_index


def test_reads_use_column_pruning_and_predicate_pushdown(store):
    assert "ids:array" not in get_executed_plan(
        store.documents().select("doc_id", "n_tokens")
    )
    filtered_df = store.documents().filter("doc_id = 450")
    assert "EqualTo(doc_id,450)" in get_executed_plan(filtered_df)
    assert filtered_df.first().ids == [*reference_encode(WORD_BPE, ROWS[450][1]), 2]


def test_reads_arbitrary_token_ranges(store):
    total = len(EXPECTED_TOKENS)
    for start, end in [
        (0, 1),
        (77, 77),
        (500, 520),
        (1000, total - 1000),
        (total - 3, total + 9),
    ]:
        chunks = sorted(
            store.token_range(start, end).collect(), key=lambda row: row.start
        )
        assert [token for chunk in chunks for token in chunk.ids] == EXPECTED_TOKENS[
            start:end
        ]


def test_existing_store_is_not_overwritten(spark, store):
    with pytest.raises(Exception, match="already exists"):
        store.write(documents(spark, ROWS[:1]), WORD_BPE, 2)
