"""Language identification for documents that may mix several languages.

Each language is modelled as a distribution over character trigrams, and each document as a mixture
of languages. Expectation-maximisation (EM) estimates the proportions, and a language is selected
only if its log-likelihood gain exceeds a penalty (after Lui, Lau and Baldwin, 2014). An additional
uniform background component accounts for text that matches none of the trained languages.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.llm import corpus, ragged

UNDETERMINED = "und"

# The model is collected and broadcast; together these limits cap its size at 64 MB.
MAX_LANGUAGES = 255
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS

# Log-likelihood gain required to add a language, in units of log(number of trigrams).
DEFAULT_PENALTY = 4.0

_NGRAM_ORDER = 3
_SMOOTHING = 0.01
_MAX_ITERATIONS = 500
_TOLERANCE = 0.5
_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint32(0x9E3779B1)

_RESULT_SCHEMA = (
    "lang_pred string, score double, known_share double, "
    "languages array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed trigram probabilities, with one row per language and a final background row."""

    languages: tuple[str, ...]
    likelihoods: np.ndarray


def train(labelled_docs: DataFrame) -> LanguageModel:
    """Train a model by counting the trigrams of each full ``text``, grouped by ``lang``.

    Rows with a null language or no letters are ignored; duplicate rows are counted each time.
    Raises ``ValueError`` if there are more than :data:`MAX_LANGUAGES` distinct labels.
    """
    training_df = labelled_docs.select(
        F.col("lang").cast("string").alias("lang"), corpus.text_or_empty().alias("text")
    ).filter(F.isnotnull("lang"))
    labels = sorted(
        row.lang
        for row in training_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(labels) * _BUCKETS, np.int64)
        for batch in batches:
            language_ids = pc.index_in(
                batch["lang"], pa.array(labels, pa.string())
            ).to_numpy()
            for block in corpus.text_blocks(batch["text"]):
                np.add.at(
                    counts,
                    _trigram_indices(batch["text"][block], language_ids[block]),
                    1,
                )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "count": counts[flat_indices]})

    totals = (
        corpus.map_batches(training_df, count_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(labels), _BUCKETS), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return _build_smoothed_model(labels, counts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Identify the languages of each document using only its full text.

    Returns one row per input row, including duplicates; other columns are ignored:

    - ``doc_id``: the input id, which may be null.
    - ``languages``: the selected languages and their shares of the text, largest first.
    - ``known_share``: the sum of these shares.
    - ``lang_pred``: the language with the largest share, or the most likely if none is selected.
      Ties are broken alphabetically. It is ``und`` if the text is null or has no letters, or
      if the model has no languages.
    - ``score``: its share multiplied by its probability relative to the unselected languages.
    """
    prediction = _predict_languages(docs, model, penalty).alias("found")
    return docs.select("doc_id", prediction).select("doc_id", "found.*")


def keep_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_share: float = 0.5,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Filter to documents with at least ``min_share`` in trained languages, keeping all columns.

    Texts that are null or have no letters are dropped. A model with no languages drops only those.
    """
    if not model.languages:
        return docs.filter(corpus.text_or_empty().rlike(r"\p{L}"))
    return docs.filter(
        _predict_languages(docs, model, penalty)["known_share"] >= min_share
    )


def fit_proportions(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a maximum-likelihood mixture of the rows of ``likelihoods`` to the counts using EM.

    Returns the proportions and their log-likelihood.
    """
    total = counts.sum()
    frequencies = counts / total
    # By Jensen's inequality, the remaining gain is at most total * log(largest factor).
    convergence_threshold = math.exp(_TOLERANCE / total)
    proportions = np.full(len(likelihoods), 1 / len(likelihoods))
    for _ in range(_MAX_ITERATIONS):
        factors = likelihoods.dot(frequencies / proportions.dot(likelihoods))
        proportions *= factors
        if max(factors.tolist()) < convergence_threshold:
            break
    return proportions, counts.dot(np.log(proportions.dot(likelihoods)))


def select_mixture(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Select components greedily and return their proportions, with zero for unselected ones.

    Starts from the best single component and tries the others by descending weight in the full
    mixture. The likelihood of the full mixture provides an upper bound for early stopping.
    """
    # A gain within the EM tolerance may only mean that one fit converged further than the other.
    min_gain = max(penalty * math.log1p(counts.sum()), _TOLERANCE)
    component_logliks = np.log(likelihoods).dot(counts)
    selected = [int(component_logliks.argmax())]
    proportions = 1.0
    best_loglik = component_logliks.max()
    weights, full_loglik = fit_proportions(likelihoods, counts)
    for candidate in np.argsort(-weights, kind="stable").tolist():
        if full_loglik + _TOLERANCE - best_loglik <= min_gain:
            break
        if candidate not in selected:
            trial_proportions, loglik = fit_proportions(
                likelihoods[[*selected, candidate]], counts
            )
            if loglik - best_loglik > min_gain:
                selected = [*selected, candidate]
                proportions = trial_proportions
                best_loglik = loglik
    shares = np.zeros(len(likelihoods))
    shares[selected] = proportions
    return shares


def _predict_languages(docs: DataFrame, model: LanguageModel, penalty: float) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> list:
        flat_indices, counts = np.unique(
            _trigram_indices(texts, np.arange(len(texts))), return_counts=True
        )
        offsets = np.searchsorted(flat_indices, np.arange(1, len(texts)) * _BUCKETS)
        doc_trigrams = zip(
            np.split(flat_indices % _BUCKETS, offsets),
            np.split(counts.astype(float), offsets),
        )
        return list(
            zip(
                *[
                    _predict_document(broadcast_model.value, *trigrams, penalty)
                    for trigrams in doc_trigrams
                ]
            )
        )

    return corpus.per_text(predict_batch, _RESULT_SCHEMA)


def _predict_document(
    model: LanguageModel, buckets: np.ndarray, counts: np.ndarray, penalty: float
):
    """Return ``(lang_pred, score, known_share, languages)`` for one document."""
    if not model.languages or not len(buckets):
        return UNDETERMINED, 0.0, 0.0, []
    likelihoods = model.likelihoods.take(buckets, axis=1).astype(float)
    *shares, unknown_share = select_mixture(likelihoods, counts, penalty).tolist()
    # Trigrams overlap, so each character has been counted three times.
    logliks = (np.log(likelihoods[:-1]).dot(counts) / _NGRAM_ORDER).tolist()
    primary, *others = sorted(
        range(len(shares)), key=lambda i: (-shares[i], -logliks[i])
    )
    candidate_logliks = [
        logliks[primary],
        *(logliks[i] for i in others if not shares[i]),
    ]
    confidence = math.exp(logliks[primary] - np.logaddexp.reduce(candidate_logliks))
    selected = [
        (model.languages[i], shares[i]) for i in (primary, *others) if shares[i]
    ]
    return (
        model.languages[primary],
        min(1.0, shares[primary] * confidence),
        1 - unknown_share,
        selected,
    )


def _build_smoothed_model(labels: list[str], counts: np.ndarray) -> LanguageModel:
    """Smooth each language towards the mean distribution so unseen trigrams favour no language."""
    trained_ids = np.flatnonzero(counts.any(axis=1))
    likelihoods = np.vstack([counts[trained_ids], np.ones(_BUCKETS, np.float32)])
    likelihoods /= likelihoods.sum(axis=1, keepdims=True)
    likelihoods[:-1] += _SMOOTHING * (likelihoods.mean(axis=0) - likelihoods[:-1])
    return LanguageModel(tuple(labels[i] for i in trained_ids), likelihoods)


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps non-letters to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    letters = list(filter(str.isalpha, map(chr, range(len(table)))))
    table[list(map(ord, letters))] = [ord(letter.lower()[0]) for letter in letters]
    return table


def _trigram_indices(texts: pa.Array, row_indices: np.ndarray) -> np.ndarray:
    """Return ``row * buckets + bucket`` for each trigram, with non-letter runs as single spaces."""
    joined = " " + " ".join(texts.to_pylist()) + " "
    code_points = _build_lowercase_table().take(
        np.frombuffer(joined.encode("utf-32-le"), "<u4")
    )
    is_letter = code_points != _SPACE
    kept_indices = np.flatnonzero(
        np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
    )
    code_points = code_points[kept_indices]

    # Adjacent texts share one space, so skip the last trigram of each, which would span both.
    leading_spaces = ragged.offsets_from_lengths(pc.utf8_length(texts).to_numpy() + 1)
    text_offsets = np.searchsorted(kept_indices, leading_spaces, side="right") - 1
    counts = np.maximum(np.diff(text_offsets) - 1, 0)
    hashes = np.zeros(max(len(code_points) - _NGRAM_ORDER + 1, 0), np.uint32)
    for offset in range(_NGRAM_ORDER):
        hashes = (hashes ^ code_points[offset : offset + len(hashes)]) * _GOLDEN_RATIO
    buckets = (hashes >> (32 - _BUCKET_BITS))[
        ragged.concat_ranges(text_offsets[:-1], counts)
    ]
    return np.repeat(row_indices.astype(np.int64) * _BUCKETS, counts) + buckets
