"""Tests that per-segment encoding matches full-text encoding by the tokenizers library."""

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from idweave.llm import ragged
from idweave.llm.tokenizer import (
    BYTE_BPE,
    WORD_BPE,
    SegmentEncoder,
    resolve_tokenizer_path,
)
from tests.llm.support import reference_encode, generate_text

TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　.,'!1aZéİΣ́😀",
    "'s",
    "'ll",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)


@cache
def encoder_of(name: str) -> SegmentEncoder:
    return SegmentEncoder(resolve_tokenizer_path(name).read_text(encoding="utf-8"))


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(max_examples=400, deadline=None)
@given(st.lists(EDGE_CASE_TEXTS | st.text(max_size=60), max_size=6))
def test_segment_encoding_matches_full_text_encoding(name, texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    expected = [reference_encode(name, text) for text in texts]
    assert (
        ragged.to_list_array(*encoder_of(name).encode(column)).to_pylist() == expected
    )
    assert encoder_of(name).count(column).tolist() == list(map(len, expected))


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("idweave.llm.tokenizer._MEMORY_BYTES", 3000)
    for seed in range(10):
        text = generate_text(seed, 300) + " " + "z" * 1000 * seed
        ids, _ = encoder_of(BYTE_BPE).encode(pa.array([text]))
        assert ids.tolist() == reference_encode(BYTE_BPE, text)


def test_rejects_tokenizer_that_merges_across_words():
    cross_word_tokenizer = Tokenizer(
        models.BPE({"A": 0, " ": 1, "A ": 2}, [("A", " ")])
    )
    with pytest.raises(ValueError, match="across words"):
        SegmentEncoder(cross_word_tokenizer.to_str())


def test_bare_filename_requires_tokenizer_dir_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    assert str(resolve_tokenizer_path("models/own.json")) == "models/own.json"
    with pytest.raises(FileNotFoundError):
        resolve_tokenizer_path("own.json")
