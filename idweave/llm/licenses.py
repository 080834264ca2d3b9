"""Detect license notices, including reworded ones, with an exact set-similarity join.

Tokens are word bigrams, which distinguish "CC BY 4.0" from "CC BY-NC 4.0" where unigrams would
not. Texts are split into overlapping blocks, and a block matches a template if it contains enough
of the template's tokens. The join is PPJoin (Xiao, Wang, Lin and Yu, 2008) adapted for
containment: with tokens ordered by ascending corpus frequency, the prefix, length and positional
filters prune candidate pairs without introducing false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.llm import corpus, ragged
from idweave.llm.license_templates import NAMES, TEMPLATES
from idweave.llm.words import NOT_ALPHANUMERIC, Words, split_words
from idweave.operators.frames import compute_once
from idweave.operators.skew import lookup_join
from idweave.sources.scratch import stage

# Caps the size of the catalogue, its index and its token frequencies, which are sent to every task.
MAX_CATALOGUE_WORDS = 100_000

_SCAN_SCHEMA = (
    "n_words bigint, names array<struct<position: bigint, label: string>>, "
    "blocks array<struct<first_word: bigint, tokens: array<int>>>"
)


@dataclass(frozen=True)
class Catalogue:
    """Integer-encoded license names and templates. Out-of-vocabulary words and tokens are ignored."""

    words: pa.Array
    pairs: np.ndarray
    names: list[tuple[str, np.ndarray]]
    templates: list[tuple[str, str, list[int]]]
    stride: int

    @classmethod
    def of(
        cls, templates: Mapping[str, str] = TEMPLATES, names: Mapping[str, str] = NAMES
    ) -> Catalogue:
        """Compile templates and exact names, each given as a mapping from text to label.

        Blocks start every ``stride`` words and are ``2 * stride`` words long. The stride is 1.5
        times the longest template, so a notice with a few extra words still fits in one block.
        """
        entry_texts = pa.array([*templates, *names], pa.string())
        words = split_words(entry_texts, NOT_ALPHANUMERIC, lower=True)
        if len(words.ids) > MAX_CATALOGUE_WORDS:
            raise ValueError(f"A catalogue has at most {MAX_CATALOGUE_WORDS} words.")
        template_lengths = words.counts[: len(templates)]
        if (template_lengths < 2).any() or not words.counts.all():
            raise ValueError("A template needs two words, and a name one.")
        entry_word_ids = np.split(words.ids.astype(np.int64), words.bounds[1:-1])
        entry_bigrams = [
            np.unique(ids[:-1] * len(words.vocabulary) + ids[1:])
            for ids in entry_word_ids
        ]
        bigram_vocab = np.unique(
            np.concatenate([np.empty(0, np.int64), *entry_bigrams[: len(templates)]])
        )
        return cls(
            words=words.vocabulary,
            pairs=bigram_vocab,
            names=list(zip(names.values(), entry_word_ids[len(templates) :])),
            templates=[
                (text, label, np.searchsorted(bigram_vocab, bigrams).tolist())
                for (text, label), bigrams in zip(templates.items(), entry_bigrams)
            ],
            stride=math.ceil(1.5 * template_lengths.max(initial=1)),
        )

    def scan(self, texts: pa.Array) -> Sequence:
        """Return the word count, exact name matches and block token sets for each text."""
        words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
        catalogue_ids = (
            pc.index_in(words.vocabulary, self.words).fill_null(-1).to_numpy()
        )
        word_ids = catalogue_ids[words.ids].astype(np.int64)
        return (
            words.counts,
            self._names_in(words, word_ids),
            self._blocks_of(words, word_ids),
        )

    def _names_in(self, words: Words, word_ids: np.ndarray) -> pa.Array:
        matches = []
        for label, name_ids in self.names:
            starts = np.flatnonzero(word_ids == name_ids[0])
            starts = starts[
                starts + len(name_ids) <= words.bounds[words.texts[starts] + 1]
            ]
            is_match = (
                word_ids[starts[:, None] + np.arange(len(name_ids))] == name_ids
            ).all(axis=1)
            matches += [(index, label) for index in starts[is_match].tolist()]
        matches.sort()
        indices = np.array([index for index, _ in matches], np.int64)
        labels = pa.array([label for _, label in matches], pa.string())
        return words.per_text(indices, position=words.positions(indices), label=labels)

    def _blocks_of(self, words: Words, word_ids: np.ndarray) -> pa.Array:
        is_valid_bigram = (
            (word_ids[:-1] >= 0)
            & (word_ids[1:] >= 0)
            & (words.texts[:-1] == words.texts[1:])
        )
        indices = np.flatnonzero(is_valid_bigram)
        bigrams = word_ids[indices] * len(self.words) + word_ids[indices + 1]
        in_catalogue = np.isin(bigrams, self.pairs)
        indices = indices[in_catalogue]
        tokens = np.searchsorted(self.pairs, bigrams[in_catalogue])

        # Assign each token to the last block starting at or before it, and to the previous block.
        positions = words.positions(indices)
        latest_starts = indices - positions % self.stride
        has_previous = positions >= self.stride
        starts = np.concatenate(
            [latest_starts, latest_starts[has_previous] - self.stride]
        )
        tokens = np.concatenate([tokens, tokens[has_previous]])
        starts, tokens = np.divmod(
            np.unique(starts * len(self.pairs) + tokens), len(self.pairs)
        )
        block_starts, sizes = np.unique(starts, return_counts=True)
        token_sets = ragged.to_list_array(tokens, ragged.offsets_from_lengths(sizes))
        return words.per_text(
            block_starts, first_word=words.positions(block_starts), tokens=token_sets
        )


def find_matching_blocks(
    docs: DataFrame, catalogue: Catalogue, threshold: float = 0.8
) -> DataFrame:
    """Return ``(doc_id, first_word, template, label, containment)`` for each block-template pair
    with a containment of at least ``threshold``. Duplicate input rows produce duplicate matches.
    """
    matches = _containment_join(_scan(docs, catalogue), catalogue, threshold)
    return matches.select(
        "key.doc_id", "first_word", "template", "label", "containment"
    )


def scan_licenses(
    docs: DataFrame, catalogue: Catalogue, threshold: float = 0.8
) -> DataFrame:
    """Detect the licenses mentioned anywhere in each document's text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased; a null
    text has no words. Returns one row per input row, including duplicates and null ids; other
    columns are ignored:

    - ``doc_id`` and ``n_words``.
    - ``names``: the zero-based word ``position`` and ``label`` of each exact name, ascending.
    - ``labels``: the distinct, sorted labels of the matched names and templates.
    - ``score``: 1 for a name match, else the highest containment of a matched template, else 0.
    """
    scanned = _scan(docs, catalogue)
    template_matches = (
        _containment_join(scanned, catalogue, threshold)
        .groupBy("key")
        .agg(
            F.collect_set("label").alias("matched"), F.max("containment").alias("best")
        )
    )
    labels = F.array_union(F.col("names.label"), F.coalesce("matched", F.array()))
    score = F.when(F.size("names") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
    return lookup_join(
        scanned.drop("blocks"), stage(template_matches), ["key"], "left"
    ).select(
        "key.doc_id",
        "n_words",
        "names",
        F.sort_array(labels).alias("labels"),
        score.alias("score"),
    )


def _scan(docs: DataFrame, catalogue: Catalogue) -> DataFrame:
    scan_result = corpus.per_text(catalogue.scan, _SCAN_SCHEMA).alias("found")
    return stage(
        docs.select(corpus.document_key(), scan_result).select("key", "found.*")
    )


def _containment_join(
    scanned: DataFrame, catalogue: Catalogue, threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    blocks = scanned.select("key", F.inline("blocks"))
    ranks = _ranks_by_frequency(blocks, len(catalogue.pairs))
    prefix_index = _build_prefix_index(catalogue, ranks, threshold)
    min_overlap = pc.min(prefix_index["needed"]).as_py() or 1

    rank_lookup = F.from_json(F.lit(str(ranks.tolist())), "array<int>")
    ranked_blocks = compute_once(
        blocks.filter(F.size("tokens") >= min_overlap),
        ranks=F.sort_array(
            F.transform("tokens", lambda token: F.get(rank_lookup, token))
        ),
    )
    block_size = F.size("ranks")
    required_overlap = F.col("needed")
    prefix = F.posexplode(F.slice("ranks", 1, block_size - min_overlap + 1)).alias(
        "place", "rank"
    )
    length_filter = block_size >= required_overlap
    positional_filter = block_size - F.col("place") >= required_overlap
    candidates = (
        ranked_blocks.select("key", "first_word", "ranks", prefix)
        .join(F.broadcast(scanned.sparkSession.createDataFrame(prefix_index)), "rank")
        .filter(length_filter & positional_filter)
    )
    overlaps = compute_once(
        candidates, shared=F.array_intersect("ranks", "template_ranks")
    )
    # The join emits a pair once per shared prefix token; deduplicate by keeping only the first.
    is_first_shared = F.array_min("shared") == F.col("rank")
    matches = overlaps.filter(is_first_shared & (F.size("shared") >= required_overlap))
    return matches.withColumn(
        "containment", F.size("shared") / F.size("template_ranks")
    )


def _ranks_by_frequency(blocks: DataFrame, n_tokens: int) -> np.ndarray:
    """Rank tokens by the number of blocks that contain them, rarest first."""
    token_counts = (
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .toArrow()
    )
    frequencies = np.zeros(n_tokens, np.int64)
    frequencies[token_counts["token"].to_numpy()] = token_counts["count"].to_numpy()
    return np.argsort(np.argsort(frequencies, kind="stable"))


def _build_prefix_index(
    catalogue: Catalogue, ranks: np.ndarray, threshold: float
) -> pa.Table:
    """Build an inverted index on each template's ``size - required_overlap + 1`` rarest tokens."""
    entries = []
    for text, label, tokens in catalogue.templates:
        template_ranks = sorted(ranks[tokens].tolist())
        required_overlap = math.ceil(Fraction(str(threshold)) * len(template_ranks))
        template = {
            "template": text,
            "label": label,
            "template_ranks": template_ranks,
            "needed": required_overlap,
        }
        entries += [
            {"rank": rank, **template}
            for rank in template_ranks[: len(template_ranks) - required_overlap + 1]
        ]
    column_types = {
        "rank": pa.int32(),
        "template": pa.string(),
        "label": pa.string(),
        "template_ranks": pa.list_(pa.int32()),
        "needed": pa.int32(),
    }
    return pa.Table.from_pylist(entries, pa.schema(column_types))
