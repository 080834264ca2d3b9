"""Tests for line filter rules (by example) and quality metrics (against a Python reference)."""

from collections import Counter

import pytest

from idweave.llm import jobs, quality
from tests.llm.support import documents, generate_text, read_rows, split_on_whitespace
from tests.support import to_multiset

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_metrics(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def run_clean_documents(spark, *texts, **options):
    docs_df = documents(spark, enumerate(texts))
    return quality.clean_documents(docs_df, **options).orderBy("doc_id").collect()


def test_metrics_match_reference(spark, corpus_folder):
    actual = jobs.line_quality(spark, corpus_folder).toArrow()
    assert to_multiset(actual.select(METRIC_COLUMNS)) == Counter(
        reference_metrics(*r) for r in read_rows(corpus_folder)
    )
    assert (True, True) not in to_multiset(actual.select(["base_failed", "kept"]))


def test_repeated_ngrams_can_overlap_but_do_not_span_documents(spark):
    rows = list(
        enumerate(
            ["a " * 8, "a " * 8, "a " * 9, "a\n\n\na\n a\n \n \na", "A " + "a " * 8]
        )
    )
    actual_df = quality.clean_documents(documents(spark, rows).coalesce(1)).select(
        METRIC_COLUMNS
    )
    assert to_multiset(actual_df) == Counter(reference_metrics(*row) for row in rows)


def test_removed_line_is_attributed_to_first_failed_rule(spark):
    expected_rule_by_line = {
        "A plain sentence.": None,
        'He said: "Is it so?"\r': None,
        "« Est-ce vrai ? »": None,
        "これは文です。": None,
        "One whole sentence stands here. And a tail": None,
        "It costs $5 & rose by 3 %.": None,
        "  ": None,
        generate_text(1, 40) + " The privacy policy was debated.": None,
        "Home | News | Contact.": "navigation",
        "Shop > Garden > Tools": "navigation",
        "» Read more…": "navigation",
        "© Example. All Rights Reserved.": "boilerplate",
        "This site uses cookies": "boilerplate",
        "a heading without an end": "punctuation",
        "So. it goes on and on without any end": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "win$$$ big### today***.": "punctuation",
    }
    rows = run_clean_documents(spark, *expected_rule_by_line)
    failed_rules = [
        next((rule for rule, n in row.removed_lines.items() if n), None) for row in rows
    ]
    assert dict(zip(expected_rule_by_line, failed_rules)) == expected_rule_by_line


def test_documents_are_filtered_by_fraction_of_text_removed(spark):
    body = generate_text(1, 60)
    menu = "Home | News | Sport | Weather"
    (accepted,) = run_clean_documents(spark, f"{menu}\n{body}\n\nSign in")
    assert (accepted.kept, accepted.clean_text, accepted.n_lines) == (
        True,
        f"{body}\n",
        4,
    )
    assert accepted.loss == pytest.approx((len(menu) + 7) / (len(menu) + 7 + len(body)))
    (rejected,) = run_clean_documents(
        spark, body + "\n" + generate_text(2, 60).replace(" ", " | ")
    )
    assert (rejected.base_failed, rejected.kept, rejected.clean_text) == (
        False,
        False,
        body,
    )


def test_loss_threshold_is_inclusive_and_rules_are_configurable(spark):
    rules = {"shouting": lambda line: line.startswith("X")}
    at_limit, over_limit = run_clean_documents(
        spark, "abcdefg\nXYZ", "abcdef\nXYZ", rules=rules, min_words=1
    )
    assert (at_limit.kept, over_limit.kept, over_limit.removed_lines) == (
        True,
        False,
        {"shouting": 1},
    )


def test_filter_decisions_agree_with_quality_labels(spark, corpus_folders):
    labels_df = spark.read.parquet(f"{corpus_folders['sample']}/labels.parquet")
    joined_df = jobs.line_quality(spark, corpus_folders["sample"]).join(
        labels_df, "doc_id"
    )
    confusion_matrix = to_multiset(
        joined_df.filter("n_words >= 20").select("quality", "kept")
    )
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
