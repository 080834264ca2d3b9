"""Segment tree of character and token counts over consecutive spans of a text."""

from __future__ import annotations

from dataclasses import dataclass
from operator import add


@dataclass
class SegmentTree:
    """A complete binary tree of character and token counts, stored in two parallel lists.

    Node 1 is the root, and node ``n`` has children ``2n`` and ``2n+1``. Empty leaves provide spare
    capacity for edited spans to grow into.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaf_chars: list[int], leaf_tokens: list[int]) -> SegmentTree:
        """Build a tree from leaf counts, distributing the spare leaves evenly between them."""
        width = 1 << (len(leaf_chars) + len(leaf_chars) // 4).bit_length()
        slots = [i * width // len(leaf_chars) for i in range(len(leaf_chars))]

        def build_sums(values: list[int]) -> list[int]:
            level = [0] * width
            for slot, value in zip(slots, values):
                level[slot] = value
            nodes = level
            while len(level) > 1:
                level = list(map(add, level[::2], level[1::2]))
                nodes = level + nodes
            return [0, *nodes]

        return cls(build_sums(leaf_chars), build_sums(leaf_tokens))

    @property
    def width(self) -> int:
        """The number of leaves."""
        return len(self.chars) // 2

    @property
    def n_tokens(self) -> int:
        """The total number of tokens in the text."""
        return self.tokens[1]

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return ``(index, begin, end)`` of the leaf at a character position, clamped to the text."""
        position = min(max(position, 0), self.chars[1] - 1)
        node, begin, width = 1, 0, self.width
        while node < width:
            node *= 2
            if position >= begin + self.chars[node]:
                begin += self.chars[node]
                node += 1
        return node - width, begin, begin + self.chars[node]

    def room(self, first: int, last: int) -> int:
        """Return the capacity of leaves ``first`` to ``last``, including trailing empty leaves."""
        end, width = last + 1, self.width
        while end < width and not self.chars[width + end]:
            end += 1
        return end - first

    def overwrite(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Overwrite leaves in place and recompute only their ancestors. The new leaves must fit."""
        padding = [0] * (last + 1 - first - len(chars))
        for nodes, leaves in (
            (self.chars, chars + padding),
            (self.tokens, tokens + padding),
        ):
            low = self.width + first
            high = low + len(leaves) - 1
            nodes[low : high + 1] = leaves
            while low > 1:
                low, high = low // 2, high // 2
                for node in range(low, high + 1):
                    nodes[node] = nodes[2 * node] + nodes[2 * node + 1]

    def replace(
        self, changes: list[tuple[int, int, list[int], list[int]]]
    ) -> SegmentTree:
        """Apply sorted, non-overlapping ``(first, last, chars, tokens)`` changes to the leaves.

        Returns this tree, updated in place, if every change fits. Otherwise returns a new tree
        rebuilt from the leaf counts, which does not require the text.
        """
        overflow_changes = []
        for first, last, chars, tokens in changes:
            if len(chars) <= self.room(first, last):
                self.overwrite(first, last, chars, tokens)
            else:
                overflow_changes.append((first, last, chars, tokens))
        if not overflow_changes:
            return self
        leaves = list(zip(self.chars[self.width :], self.tokens[self.width :]))
        for first, last, chars, tokens in reversed(overflow_changes):
            leaves[first : last + 1] = zip(chars, tokens)
        return SegmentTree.over(*map(list, zip(*[leaf for leaf in leaves if leaf[0]])))
