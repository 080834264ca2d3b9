"""Encode texts with a tokenizer file, caching the token ids of repeated words.

A BPE tokenizer first splits a text into pre-tokens and never merges across their boundaries. This
module splits texts at a subset of those boundaries into *segments*, typically a word and its
leading space. A text's token ids are the concatenated ids of its segments, and each worker caches
the ids of the segments it has seen.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from idweave.llm import ragged
from idweave.llm.words import WHITESPACE, bytes_isin, strings_from_buffer, utf8_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

# The whole segment cache is scanned once per block of texts, so blocks should be large.
BLOCK_BYTES = 4 << 20

# Above this cache size, a worker evicts the newer half of its segments, which are the rarer ones.
_MEMORY_BYTES = 80 << 20

# Non-ASCII code points that Unicode classifies as whitespace.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

_PROBE_TEXT = "It's 12.5 km, e.g. to Orléans.\n\n  A b,c (d)... we'll\tgo!\r\nEnd. "


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of segments and return it with per-text offsets.

    A segment begins where ASCII whitespace follows non-whitespace, or where a period or comma
    follows an ASCII letter. Each boundary depends only on the two adjacent characters.
    """
    data, text_bounds = utf8_bytes(texts)
    is_space = bytes_isin(data, WHITESPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[1:-1] |= (
        bytes_isin(data, b".,")[1:]
        & bytes_isin(data, string.ascii_letters.encode())[:-1]
    )
    is_boundary[_find_unicode_space_ends(data)] = False
    is_boundary[text_bounds] = True
    bounds = np.flatnonzero(is_boundary)
    return strings_from_buffer(data, bounds), np.searchsorted(bounds, text_bounds)


def _find_unicode_space_ends(data: bytes) -> np.ndarray:
    spaces = [chr(code).encode() for code in _UNICODE_SPACES]
    starts = np.flatnonzero(bytes_isin(data, bytes(space[0] for space in spaces)))
    candidates = np.frombuffer(data, np.uint8).take(
        starts[:, None] + np.arange(3), mode="clip"
    )
    return np.concatenate(
        [
            starts[(candidates[:, : len(space)] == list(space)).all(axis=1)]
            + len(space)
            for space in spaces
        ]
    )


class _SegmentCache:
    """Cache of token ids by segment, stored in four growable buffers at about 28 bytes per word."""

    def __init__(self, vocabulary_size: int):
        self._text = bytearray()
        self._text_bounds = array("i", [0])
        self._ids = array("H" if vocabulary_size < 2**16 else "i")
        self._id_bounds = array("i", [0])

    def __len__(self) -> int:
        return len(self._text_bounds) - 1

    def add(self, segment: str, ids: list[int]) -> None:
        self._text += segment.encode()
        self._text_bounds.append(len(self._text))
        self._ids.fromlist(ids)
        self._id_bounds.append(len(self._ids))

    def find(self, distinct_segments: pa.Array) -> np.ndarray:
        """Return the cache entry index of each segment, or -1 on a cache miss."""
        buffers = pa.py_buffer(self._text_bounds), pa.py_buffer(self._text)
        matches = pc.index_in(
            pa.StringArray.from_buffers(len(self), *buffers), distinct_segments
        )
        hits = pc.indices_nonzero(matches.is_valid())
        entries = np.full(len(distinct_segments), -1)
        entries[matches.take(hits).to_numpy()] = hits.to_numpy()
        return entries

    def ids(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the entries and the token count of each."""
        bounds = np.asarray(self._id_bounds)
        lengths = bounds[entries + 1] - bounds[entries]
        ids = np.asarray(self._ids)[ragged.concat_ranges(bounds[entries], lengths)]
        return ids.astype(np.int32), lengths

    def shrink_to(self, max_bytes: int) -> None:
        while (
            len(self._text) + self._ids.itemsize * len(self._ids) + 8 * len(self)
            > max_bytes
        ):
            num_retained = len(self) // 2
            del (
                self._text[self._text_bounds[num_retained] :],
                self._text_bounds[num_retained + 1 :],
            )
            del (
                self._ids[self._id_bounds[num_retained] :],
                self._id_bounds[num_retained + 1 :],
            )


class SegmentEncoder:
    """Caching encoder that matches full-text tokenization, without adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _SegmentCache(self._tokenizer.get_vocab_size())
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != self._ids_of(
            _PROBE_TEXT
        ):
            raise ValueError(
                "This tokenizer merges across words, so it cannot encode segments."
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and return it with per-text offsets."""
        segments, text_bounds = split_segments(texts)
        ids, starts, lengths = self._look_up(segments)
        return (
            ids[ragged.concat_ranges(starts, lengths)],
            ragged.offsets_from_lengths(lengths)[text_bounds],
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments, text_bounds = split_segments(texts)
        return ragged.list_sums(self.count_segments(segments), text_bounds)

    def count_segments(self, segments: pa.Array) -> np.ndarray:
        """Return the number of tokens in each segment."""
        return self._look_up(segments)[2]

    def _look_up(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a shared array of token ids and each segment's offset and length within it."""
        encoded = segments.cast(pa.string()).dictionary_encode()
        self._known.shrink_to(_MEMORY_BYTES)
        entries = self._known.find(encoded.dictionary)
        misses = encoded.dictionary.filter(entries < 0).to_numpy(zero_copy_only=False)
        entries[entries < 0] = len(self._known) + np.arange(len(misses))
        for segment in misses:
            self._known.add(segment, self._ids_of(segment))
        ids, lengths = self._known.ids(entries)
        dict_indices = encoded.indices.to_numpy()
        # Arrow would otherwise retain the memory of its hash tables, whose size varies per block.
        pa.default_memory_pool().release_unused()
        return (
            ids,
            ragged.offsets_from_lengths(lengths)[dict_indices],
            lengths[dict_indices],
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> SegmentEncoder:
    return SegmentEncoder(definition)


def resolve_tokenizer_path(tokenizer: str) -> Path:
    """Return the path of a tokenizer file. A bare file name is looked up in ``$TOKENIZER_DIR``."""
    if os.path.dirname(tokenizer):
        return Path(tokenizer)
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise FileNotFoundError(
            f"Give the path of {tokenizer}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], tokenizer)


def broadcast_encoder(
    spark: SparkSession, tokenizer: str
) -> Callable[[], SegmentEncoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get their encoder."""
    definition = spark.sparkContext.broadcast(
        resolve_tokenizer_path(tokenizer).read_text(encoding="utf-8")
    )
    return lambda: _get_encoder(definition.value)
