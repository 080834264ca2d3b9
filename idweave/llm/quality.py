"""Quality filtering: remove non-prose lines, then assess each document by the fraction removed.

Filtering lines first retains good articles that contain menus and footers, while a page that is
mostly menus is still rejected. Rules are column expressions, so callers can add or replace them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.llm import corpus, ragged
from idweave.llm.words import WHITESPACE, Words, split_words
from idweave.operators.frames import compute_once

# Link and button labels that appear on their own line.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases found in legal footers, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
)

REPEAT_WINDOW_WORDS = 8

_SENTENCE_END = "[.!?…。！？؟।]"
_CLOSING_PUNCTUATION = r"""["'”’»)\]」]*"""
_PUNCTUATION_RUN = r"[!?#*$%&<>^~=]{2,}"
_MIN_CHARS_PER_RUN = 25
_MENU_SEPARATOR = "[|•·›>]"
_MAX_MENU_ENTRY_CHARS = 25
_MAX_BOILERPLATE_CHARS = 200


def badly_punctuated(line: Column) -> Column:
    """Flag lines that are mostly an unterminated sentence or have frequent runs such as ``!!``."""
    is_terminated = F.right(line, F.lit(8)).rlike(
        rf"{_SENTENCE_END}\h?{_CLOSING_PUNCTUATION}\z"
    )
    tail_length = F.regexp_instr(
        F.reverse(line), F.lit(rf"\s{_CLOSING_PUNCTUATION}{_SENTENCE_END}")
    )
    is_fragment = ~is_terminated & ~tail_length.between(1, F.length(line) / 2)
    n_runs = F.regexp_count(line, F.lit(_PUNCTUATION_RUN))
    return is_fragment | (
        n_runs >= F.greatest(F.lit(2), F.length(line) / _MIN_CHARS_PER_RUN)
    )


def navigation(line: Column) -> Column:
    """Flag lines that are a menu of three or more short entries, or a single link label."""
    n_entries = F.regexp_count(line, F.lit(_MENU_SEPARATOR)) + 1
    is_menu = n_entries >= F.greatest(F.lit(3), F.length(line) / _MAX_MENU_ENTRY_CHARS)
    return is_menu | line.rlike(rf"(?iU)\A\W*+({'|'.join(NAVIGATION_LABELS)})\W*\z")


def boilerplate(line: Column) -> Column:
    """Flag short lines containing a footer or banner phrase. Longer paragraphs are exempt."""
    is_short = F.length(line) <= _MAX_BOILERPLATE_CHARS
    return is_short & F.lower(line).rlike("|".join(BOILERPLATE_PHRASES))


LINE_RULES = {
    "navigation": navigation,
    "boilerplate": boilerplate,
    "punctuation": badly_punctuated,
}


def clean_documents(
    docs: DataFrame,
    rules: Mapping[str, Callable[[Column], Column]] = LINE_RULES,
    *,
    max_loss: float = 0.3,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Clean each document's full text and flag whether it passes the quality thresholds.

    Each rule receives a trimmed, non-blank line and returns true to remove it. Returns one row
    per input row, including duplicates; other columns are ignored:

    - ``doc_id``: the input id, which may be null.
    - Metrics on the original text, with words split on ASCII whitespace: ``n_words``,
      ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank duplicates of
      an earlier line) and ``n_repeat_words`` (words covered by a repeated 8-gram).
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` repeated.
    - ``clean_text``, ``n_lines``, ``removed_lines`` (line counts by first violated rule) and
      ``loss`` (the fraction of characters removed, excluding newlines).
    - ``kept``: ``base_failed`` is false and ``loss`` is at most ``max_loss``.

    A null text is treated as empty: one blank line, no words and no loss.
    """

    def find_first_violation(line: Column) -> Column:
        violations = [F.when(rule(line), name) for name, rule in rules.items()]
        return F.when(line != "", F.coalesce(*violations, F.lit(None).cast("string")))

    def count_violations(rule_name: str) -> Column:
        return F.size(
            F.filter("broken", lambda violation: violation == rule_name)
        ).cast("bigint")

    counts = corpus.per_text(
        _word_counts, "n_words long, word_chars long, n_repeat_words long"
    )
    df = docs.select(
        "doc_id", corpus.text_or_empty().alias("text"), counts.alias("counts")
    )
    df = compute_once(
        df.select("doc_id", "text", "counts.*"), lines=F.split("text", "\n")
    )
    trimmed_lines = F.transform(
        "lines", lambda line: F.btrim(line, F.lit(WHITESPACE.decode()))
    )
    df = compute_once(
        df,
        broken=F.transform(trimmed_lines, find_first_violation),
        worded=F.filter(
            "lines", lambda line: F.ltrim(line, F.lit(WHITESPACE.decode())) != ""
        ),
    )

    valid_lines = F.filter("lines", lambda _, i: F.isnull(F.get("broken", i)))
    removed_lines = F.filter("lines", lambda _, i: F.isnotnull(F.get("broken", i)))
    line_chars = F.length("text") - F.size("lines") + 1
    loss = F.length(F.array_join(removed_lines, "")) / F.greatest(line_chars, F.lit(1))
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | too_repetitive
    counts_by_rule = F.map_from_arrays(
        F.array(*map(F.lit, rules)), F.array(*map(count_violations, rules))
    )
    return df.select(
        "doc_id",
        "n_words",
        "word_chars",
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("worded") - F.size(F.array_distinct("worded")))
        .cast("bigint")
        .alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (loss <= max_loss)).alias("kept"),
        F.size("lines").cast("bigint").alias("n_lines"),
        counts_by_rule.cast("map<string, bigint>").alias("removed_lines"),
        loss.alias("loss"),
        F.array_join(valid_lines, "\n").alias("clean_text"),
    )


def _word_counts(texts: pa.Array) -> tuple[np.ndarray, ...]:
    words = split_words(texts, WHITESPACE, lower=False)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    is_repeated = _in_repeated_window(words)
    return (
        words.counts,
        ragged.list_sums(lengths, words.bounds),
        ragged.list_sums(is_repeated, words.bounds),
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    starts = words.window_starts(REPEAT_WINDOW_WORDS)
    ngrams = np.empty((len(starts), REPEAT_WINDOW_WORDS + 1), np.int32)
    ngrams[:, -1] = words.texts[starts]
    for offset in range(REPEAT_WINDOW_WORDS):
        ngrams[:, offset] = words.ids[starts + offset]
    row_type = pa.binary(ngrams.itemsize * ngrams.shape[1])
    ngram_bytes = pa.Array.from_buffers(
        row_type, len(starts), [None, pa.py_buffer(ngrams)]
    )
    ngram_ids = ngram_bytes.dictionary_encode().indices.to_numpy()

    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None]
        + np.arange(REPEAT_WINDOW_WORDS)
    ] = True
    return is_repeated
