"""Incrementally update token counts after edits, without re-encoding whole texts.

Each document has a segment tree whose leaves are short runs of pre-tokens. An edit is located by
descending the tree using its character counts. Only the leaves covering the edit and one character
on either side are re-encoded, since a pre-token boundary depends on both adjacent characters.
Their ancestors' sums are then recomputed, so the root holds the exact new count.

The trees are ordinary columns, so they can be stored with the corpus and updated repeatedly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.llm import corpus, ragged
from idweave.llm.segment_tree import SegmentTree
from idweave.llm.tokenizer import (
    BLOCK_BYTES,
    SegmentEncoder,
    broadcast_encoder,
    split_segments,
)
from idweave.operators.skew import lookup_join
from idweave.sources.scratch import stage

# Smaller leaves mean less text to re-encode per edit, but larger trees to store.
DEFAULT_LEAF_SEGMENTS = 16

_TREE_SCHEMA = "n_tokens bigint, char_sums array<int>, token_sums array<int>"
_EDITS_SCHEMA = "array<struct<start: bigint, end: bigint, replacement: string>>"


def build_trees(
    docs: DataFrame, tokenizer: str, leaf_segments: int = DEFAULT_LEAF_SEGMENTS
) -> DataFrame:
    """Encode each full text once and return ``(doc_id, text, n_tokens, char_sums, token_sums)``.

    There is one row per input row, including duplicates and null ids. A null text becomes an
    empty string with zero tokens. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def build_batch(texts: pa.Array) -> list:
        leaves = _compute_leaf_counts(get_encoder(), texts, leaf_segments)
        return _tree_columns(
            [SegmentTree.over(chars, tokens) for chars, tokens in leaves]
        )

    tree = corpus.per_text(build_batch, _TREE_SCHEMA, block_bytes=BLOCK_BYTES).alias(
        "tree"
    )
    text = corpus.text_or_empty().alias("text")
    return docs.select("doc_id", text, tree).select("doc_id", "text", "tree.*")


def with_edits(trees: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add an ``edits`` column from a table of ``(doc_id, start, end, replacement)`` rows.

    Log rows are deduplicated. Edits with a null or unmatched ``doc_id`` are ignored.
    """
    edit = F.struct("start", "end", "replacement")
    keyed_edits = edit_log.filter(F.isnotnull("doc_id"))
    edits_by_doc = keyed_edits.groupBy("doc_id").agg(F.collect_set(edit).alias("edits"))
    return lookup_join(trees.drop("edits"), stage(edits_by_doc), ["doc_id"], "left")


def apply_edits(
    trees: DataFrame, tokenizer: str, leaf_segments: int = DEFAULT_LEAF_SEGMENTS
) -> DataFrame:
    """Apply each row's ``edits`` to its text and tree, using the tokenizer that built the tree.

    An edit ``(start, end, replacement)`` replaces code points ``[start, end)`` of the original
    text. Out-of-range positions are clamped to the text. Edits are applied in
    ``(start, end, replacement)`` order, and overlapping ranges are deleted only once.
    An edit with a null start is skipped, a null end means an insertion, and a null replacement
    means a deletion. A null ``edits`` array is treated as empty.

    Returns the columns of :func:`build_trees` for the edited text, plus ``n_tokens_before``,
    ``n_edits`` and ``reencoded_chars``.
    """
    get_encoder = broadcast_encoder(trees.sparkSession, tokenizer)

    def edit_batch(
        texts: pa.Array, chars: pa.Array, tokens: pa.Array, edits: pa.Array
    ) -> list:
        texts = texts.to_pylist()
        input_trees = list(
            map(SegmentTree, _as_python_lists(chars), _as_python_lists(tokens))
        )
        regions = list(map(_find_edited_regions, texts, input_trees, edits.to_pylist()))
        rewritten = pa.array(
            [r.text for doc_regions in regions for r in doc_regions], pa.large_string()
        )
        leaves = _compute_leaf_counts(get_encoder(), rewritten, leaf_segments)
        updated_trees = [
            tree.replace([(r.first, r.last, *next(leaves)) for r in doc_regions])
            for tree, doc_regions in zip(input_trees, regions)
        ]
        reencoded = [sum(len(r.text) for r in doc_regions) for doc_regions in regions]
        return [
            list(map(_splice_regions, texts, regions)),
            *_tree_columns(updated_trees),
            reencoded,
        ]

    raw_edits = F.coalesce(F.col("edits").cast(_EDITS_SCHEMA), F.array())
    edits = F.sort_array(F.filter(raw_edits, lambda edit: F.isnotnull(edit["start"])))
    schema = f"text string, {_TREE_SCHEMA}, reencoded_chars bigint"
    sum_cols = F.col("char_sums"), F.col("token_sums")
    edited = corpus.per_text(
        edit_batch, schema, *sum_cols, edits, block_bytes=BLOCK_BYTES
    )
    return trees.select(
        "doc_id",
        edited.alias("edited"),
        F.col("n_tokens").alias("n_tokens_before"),
        F.size(edits).cast("bigint").alias("n_edits"),
    ).select("doc_id", "edited.*", "n_tokens_before", "n_edits")


@dataclass
class _Region:
    """Leaves ``first`` to ``last``, covering characters ``[begin, end)`` of the original text."""

    first: int
    begin: int
    last: int = 0
    end: int = 0
    pieces: list[str] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


def _find_edited_regions(
    text: str, tree: SegmentTree, edits: list[dict]
) -> list[_Region]:
    """Return the leaf ranges affected by the sorted edits, each with its updated text."""
    regions: list[_Region] = []
    cursor = 0
    for edit in edits:
        start = min(max(edit["start"], cursor), len(text))
        end = min(max(edit["end"] or 0, start), len(text))
        first_leaf, begin, _ = tree.leaf_at(start - 1)
        if regions and first_leaf <= regions[-1].last:
            regions[-1].pieces.pop()
        else:
            regions.append(_Region(first_leaf, begin))
            cursor = begin
        region = regions[-1]
        region.last, _, region.end = tree.leaf_at(end)
        region.pieces += [
            text[cursor:start],
            edit["replacement"] or "",
            text[end : region.end],
        ]
        cursor = end
    return regions


def _splice_regions(text: str, regions: list[_Region]) -> str:
    pieces, cursor = [], 0
    for region in regions:
        pieces += [text[cursor : region.begin], *region.pieces]
        cursor = region.end
    return "".join([*pieces, text[cursor:]])


def _compute_leaf_counts(
    encoder: SegmentEncoder, texts: pa.Array, leaf_segments: int
) -> Iterator[tuple]:
    """Count each text's characters and tokens per leaf of up to ``leaf_segments`` segments."""
    segments, text_bounds = split_segments(texts)
    num_leaves = -(-np.diff(text_bounds) // leaf_segments)
    leaf_offsets = (
        ragged.concat_ranges(np.zeros_like(num_leaves), num_leaves) * leaf_segments
    )
    leaf_bounds = np.append(
        np.repeat(text_bounds[:-1], num_leaves) + leaf_offsets, len(segments)
    )
    chars = ragged.list_sums(pc.utf8_length(segments).to_numpy(), leaf_bounds).tolist()
    tokens = ragged.list_sums(encoder.count_segments(segments), leaf_bounds).tolist()
    offsets = ragged.offsets_from_lengths(num_leaves).tolist()
    return ((chars[span], tokens[span]) for span in map(slice, offsets, offsets[1:]))


def _as_python_lists(list_array: pa.Array) -> list[list[int]]:
    return [values.tolist() for values in list_array.to_numpy(zero_copy_only=False)]


def _tree_columns(trees: list[SegmentTree]) -> list:
    return list(zip(*[(tree.n_tokens, tree.chars, tree.tokens) for tree in trees]))
