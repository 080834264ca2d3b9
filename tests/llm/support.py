"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from idweave.llm.tokenizer import resolve_tokenizer_path

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    "key doc row found counts lines line position keep kept score shard slot hash window tree "
    "n_words n_tokens fingerprint group bucket rank part ids names labels count first a.b"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne ru sa ti vo"
) -> str:
    """Generate sentences of random words built from the given syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case ``(doc_id, text)`` rows.

    They cover nulls, blanks, unusual characters, very long texts and duplicates.
    """
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c\n"),
        (903, "12 + 34 = 46 !"),
        (904, "İstanbul ÉTÉ été Straße ΟΔΟΣ K 日本語 😀 é a\xa0b   \x85 x\x00y\x1fz"),
        (905, "\n".join(generate_text(line, 60) for line in range(2_500))),
        (906, "x" * 30_000),
        (907, generate_text(907, 40)),
        (907, generate_text(907, 40)),
        (908, generate_text(1908, 30)),
        (908, generate_text(2908, 30)),
        (None, generate_text(909, 30)),
        (None, None),
        (-(2**63), "One."),
        (2**63 - 1, "It's <|endoftext|> here,\r\nisn't it?\n"),
    ]


def documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build a documents table from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows."""
    columns = {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
    }
    schema = pa.schema([*columns.items(), ("n_chars", "int64")])
    records = [dict(zip(columns, row)) for row in rows]
    with_lengths = [
        row | {"n_chars": None if row["text"] is None else len(row["text"])}
        for row in records
    ]
    return pa.Table.from_pylist(with_lengths, schema)


def benchmark_table(items: Iterable[tuple]) -> pa.Table:
    """Build a benchmark table from ``(item_id, text)`` rows."""
    schema = pa.schema([("item_id", "int64"), ("text", "string")])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, item)) for item in items], schema
    )


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame with extra columns to test for name collisions."""
    docs = spark.createDataFrame(documents_table(rows)).repartition(3)
    return docs.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def write_corpus(
    folder: Path, rows: Iterable[tuple], items: Iterable[tuple] = ()
) -> str:
    """Write an input folder with documents in three files, including the colliding columns."""
    table = documents_table(rows)
    for name in CLASHING_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    (folder / "documents.parquet").mkdir(parents=True)
    for part in range(3):
        partition = table.take(pa.array(range(part, len(table), 3), pa.int64()))
        pq.write_table(partition, folder / "documents.parquet" / f"part-{part}.parquet")
    pq.write_table(benchmark_table(items), folder / "benchmark.parquet")
    return str(folder)


def read_rows(folder: Path | str, table: str = "documents") -> list[tuple]:
    """Read a table as ``(id, text)`` tuples."""
    columns = pq.read_table(Path(folder) / f"{table}.parquet").columns[:2]
    return list(zip(*[column.to_pylist() for column in columns]))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


def reference_encode(tokenizer_name: str, text: str | None) -> list[int]:
    """Encode the full text with the tokenizers library and return the token ids."""
    return _tokenizer(tokenizer_name).encode(text or "", add_special_tokens=False).ids
