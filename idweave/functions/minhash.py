"""Bottom-k MinHash signatures: a set's k smallest hashes under each of several random permutations.

Two sets get the same signature under a permutation if the bottom k members of their union are all
in their intersection. A set may have a second, fixed-size part, its *anchors*, which each signature
samples separately. With a name as the items and a birth date as the anchors, neither a common name
nor a common date can determine a signature on its own.

A set's signatures depend only on that set, so other rows never affect whether a pair is found.

A set has over a hundred signatures, which take far more space than the set. Each is therefore
assigned to the *block* of its rarest item, and the set is shuffled to those few blocks, where its
signatures are computed. NumPy hashes many times faster than Spark's interpreted array functions.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import count, product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

SIGNATURE_WIDTH = 7
ANCHORS_PER_SIGNATURE = 3
SUMMARY_WORDS = 2

_FLOAT_SLACK = 1e-9

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def group_by_size(sets: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group sets by size, yielding each group's row indices and hash matrix."""
    hashes = sets.flatten().to_numpy().view(np.uint64)
    sizes = sets.value_lengths().to_numpy()
    offsets = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, hashes[offsets[rows, None] + np.arange(size)]


class MinHashSigner:
    """Computes signatures for matrices whose rows hold distinct hashes, with the anchors first.

    Values up to ``anchors`` are placeholders for missing anchors. ``sample``, a ``sample_fraction``
    of all sets, is used to estimate item frequencies and find blocks that exceed ``block_limit``
    signatures and need salting. It affects only the partitioning, never which pairs are found.
    """

    def __init__(
        self,
        threshold: float,
        miss_rate: float,
        anchors: int,
        sample: pa.Array,
        sample_fraction: float,
        block_limit: int,
    ):
        self.threshold = threshold
        self.miss_rate = miss_rate
        self.anchors = anchors
        self._plans: dict[int, tuple[np.ndarray, ...]] = {}
        hashes, counts = np.unique(
            sample.flatten().to_numpy().view(np.uint64), return_counts=True
        )
        # Append a sentinel entry for all items that are not in the sample.
        self._known = np.append(hashes, ~np.uint64(0))
        self._counts = np.append(counts, 0)
        block_sizes = np.zeros(len(self._known))
        for _, members in group_by_size(sample):
            _, vocab_idx, _ = self._sign_all(members)
            block_sizes += (
                np.bincount(vocab_idx.ravel(), minlength=len(block_sizes))
                / sample_fraction
            )
        self._slices = np.ceil(block_sizes / block_limit).clip(1).astype(np.uint64)
        self.expected_signatures = float(block_sizes.sum())

    def blocks(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the row index, block id and signature bitmask for each (set, block) pair."""
        items, vocab_idx, signatures = self._sign_all(members)
        blocks = (items + (signatures >> 32) % self._slices[vocab_idx]).astype(np.int32)
        sorted_blocks = np.sort(blocks)
        rows, cols = np.nonzero(np.diff(sorted_blocks, prepend=~sorted_blocks[:, :1]))
        masks = np.packbits(blocks[rows] == sorted_blocks[rows, cols, None], axis=1)
        buffers = [None, pa.py_buffer(masks.tobytes())]
        masks = pa.Array.from_buffers(pa.binary(masks.shape[1]), len(masks), buffers)
        return rows, sorted_blocks[rows, cols], masks.cast(pa.binary())

    def sign(
        self, members: np.ndarray, masks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and value of each signature selected by the bitmasks."""
        multipliers, perm_idx, anchor_k, item_k = self._plan(
            members.shape[1] - self.anchors
        )
        packed = np.frombuffer(b"".join(masks.to_pylist()), np.uint8).reshape(
            len(members), -1
        )
        rows, selected = np.nonzero(np.unpackbits(packed, axis=1))
        signatures = np.zeros(len(rows), np.uint64)
        for part, widths in zip(np.hsplit(members, [self.anchors]), (anchor_k, item_k)):
            sums = _prefix_sums(
                np.sort(part[rows] * multipliers[perm_idx[selected], None])
            )
            signatures += sums[np.arange(len(rows)), widths[selected]]
        return rows, signatures

    def summaries(self, members: np.ndarray) -> np.ndarray:
        """Return each set's size, then the words of a bitmap in which each member sets one bit."""
        present = members > self.anchors
        word = members // 64 % SUMMARY_WORDS
        bit = 1 << members % 64
        words = [
            np.bitwise_or.reduce(bit * (present & (word == word_idx)), axis=1).view(
                np.int64
            )
            for word_idx in range(SUMMARY_WORDS)
        ]
        return np.column_stack([present.sum(axis=1), *words])

    def may_differ(self, combined_size):
        """Return the max symmetric difference (and bitmap Hamming distance) of two similar sets."""
        return (
            combined_size * ((1 - self.threshold) / (1 + self.threshold)) + _FLOAT_SLACK
        )

    def close_pairs(
        self, signatures: np.ndarray, set_indices: np.ndarray, summaries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield set pairs with a shared signature and close bitmaps. Requires sorted signatures."""
        idx = np.flatnonzero(signatures[:-1] == signatures[1:])
        for offset in count(1):
            idx = idx[idx + offset < len(signatures)]
            idx = idx[signatures[idx] == signatures[idx + offset]]
            if not len(idx):
                return
            a, b = set_indices[idx], set_indices[idx + offset]
            left, right = summaries[a], summaries[b]
            hamming_distance = np.bitwise_count((left ^ right).view(np.uint64))[
                :, 1:
            ].sum(axis=1)
            is_close = hamming_distance <= self.may_differ(left[:, 0] + right[:, 0])
            pair_keys = np.unique(
                a[is_close].astype(np.int64) * len(summaries) + b[is_close]
            )
            yield np.divmod(pair_keys, len(summaries))

    def _sign_all(
        self, members: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each signature's rarest item, that item's vocabulary index, and the signature."""
        multipliers, perm_idx, anchor_k, item_k = self._plan(
            members.shape[1] - self.anchors
        )
        anchors, items = np.hsplit(members, [self.anchors])
        vocab_idx = np.searchsorted(self._known, items)
        vocab_idx[self._known[vocab_idx] != items] = len(self._known) - 1
        rows = np.arange(len(items))[:, None]
        rarest_first = np.lexsort((items, self._counts[vocab_idx]))
        items = items[rows, rarest_first]
        vocab_idx = vocab_idx[rows, rarest_first]

        permuted = items[:, None, :] * multipliers[:, None]
        ordered = np.sort(permuted)
        anchor_sums = _prefix_sums(np.sort(anchors[:, None, :] * multipliers[:, None]))
        signatures = (
            anchor_sums[:, perm_idx, anchor_k]
            + _prefix_sums(ordered)[:, perm_idx, item_k]
        )
        rarest = (
            permuted[:, perm_idx] <= ordered[:, perm_idx, item_k - 1][..., None]
        ).argmax(axis=2)
        # An anchor-only signature is its own blocking key.
        return (
            np.where(item_k > 0, items[rows, rarest], signatures),
            np.where(item_k > 0, vocab_idx[rows, rarest], len(self._known) - 1),
            signatures,
        )

    def _plan(self, size: int) -> tuple[np.ndarray, ...]:
        """Return the multipliers and each signature's permutation, anchor count and item count."""
        if size not in self._plans:
            perm_counts = self._orders_by_widths(size)
            # Multiplying random hashes by an odd number gives a new random permutation.
            rng = np.random.default_rng(0)
            multipliers = (
                rng.integers(2**64, size=max(perm_counts.values()), dtype=np.uint64) | 1
            )
            specs = [
                (i, *widths)
                for widths in perm_counts
                for i in range(perm_counts[widths])
            ]
            self._plans[size] = (multipliers, *np.array(specs).T)
        return self._plans[size]

    def _orders_by_widths(self, size: int) -> dict[tuple[int, int], int]:
        """Count the permutations needed per (anchor count, item count) to meet ``miss_rate``.

        A signature uses at most half of a pair's intersection (rounded up), so a small set gets
        signatures at every narrower width required by its possible intersection sizes.
        """
        perm_counts = {}
        for shared_anchors, shared_items in product(
            range(self.anchors + 1), range(size + 1)
        ):
            anchor_union = 2 * self.anchors - shared_anchors
            union = (
                int((shared_items + shared_anchors) / self.threshold + _FLOAT_SLACK)
                - anchor_union
            )
            if union >= size:
                anchor_k = min(ANCHORS_PER_SIGNATURE, math.ceil(shared_anchors / 2))
                item_k = min(SIGNATURE_WIDTH - anchor_k, math.ceil(shared_items / 2))
                p_match = math.comb(shared_anchors, anchor_k) / math.comb(
                    anchor_union, anchor_k
                )
                p_match *= math.comb(shared_items, item_k) / math.comb(union, item_k)
                num_perm = (
                    math.ceil(math.log(self.miss_rate) / math.log1p(-p_match))
                    if p_match < 1
                    else 1
                )
                perm_counts[anchor_k, item_k] = max(
                    num_perm, perm_counts.get((anchor_k, item_k), 0)
                )
        return perm_counts


def _prefix_sums(sorted_hashes: np.ndarray) -> np.ndarray:
    """Return the sums of the first 0 to ``SIGNATURE_WIDTH`` values along the last axis."""
    bottom_k = sorted_hashes[..., :SIGNATURE_WIDTH]
    sums = np.zeros((*bottom_k.shape[:-1], bottom_k.shape[-1] + 1), np.uint64)
    np.cumsum(bottom_k, axis=-1, out=sums[..., 1:])
    return sums
