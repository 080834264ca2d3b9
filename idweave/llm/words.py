"""Split a block of texts into words without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from idweave.llm import ragged

# Both separator sets are ASCII, so splitting on bytes never breaks a multi-byte character.
WHITESPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words. Text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return ragged.parent_indices(self.bounds)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the flat start index of every ``length``-word window within a single text."""
        return ragged.concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - length + 1, 0)
        )

    def positions(self, indices: np.ndarray) -> np.ndarray:
        """Convert flat word indices to positions relative to the start of their text."""
        return indices - self.bounds[self.texts[indices]]

    def per_text(
        self, indices: np.ndarray, **fields: np.ndarray | pa.Array
    ) -> pa.ListArray:
        """Build a struct of ``fields`` for each of the sorted word ``indices``, grouped by text."""
        structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return ragged.to_list_array(structs, np.searchsorted(indices, self.bounds))


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. Texts must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def strings_from_buffer(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from UTF-8 data and its offsets."""
    buffers = pa.py_buffer(bounds), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, *buffers)


def bytes_isin(data: bytes, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that appear in ``values``."""
    return np.frombuffer(
        data.translate(bytes(code in values for code in range(256))), bool
    )


def split_words(texts: pa.Array, separators: bytes, *, lower: bool) -> Words:
    """Split texts into words on ``separators``; ``lower`` lowercases ASCII letters only."""
    data, text_bounds = utf8_bytes(texts)
    in_word = ~bytes_isin(data, separators)
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[text_bounds] = True
    is_word_start = in_word & after_boundary[:-1]

    word_bytes = np.frombuffer(data.lower() if lower else data, np.uint8)[in_word]
    word_bounds = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    encoded = strings_from_buffer(word_bytes, word_bounds).dictionary_encode()
    bounds = np.searchsorted(np.flatnonzero(is_word_start), text_bounds)
    return Words(
        encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), bounds
    )
