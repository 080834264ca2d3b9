"""Tests that winnowing finds exactly the same matches as a brute-force n-gram lookup."""

import hashlib
import random
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pytest

from idweave.llm import decontamination, jobs
from tests.llm.support import (
    alphanumeric_words,
    benchmark_table,
    documents,
    generate_text,
    read_rows,
)
from tests.support import to_multiset


def brute_force_contamination(rows, items, window=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = alphanumeric_words(text)
        for start in range(max(len(words) - window, 0) + bool(words)):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = alphanumeric_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(matched_ids - {None})
        )


def test_overlap_report_matches_brute_force(spark, corpus_folder):
    def hash_ids(ids):
        return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()

    expected = brute_force_contamination(
        read_rows(corpus_folder), read_rows(corpus_folder, "benchmark")
    )
    assert to_multiset(jobs.benchmark_overlap(spark, corpus_folder)) == Counter(
        (doc_id, num_words, num_matched, len(ids), hash_ids(ids), num_matched > 0)
        for doc_id, num_words, num_matched, ids in expected
    )


@pytest.mark.parametrize(
    "letters, shortest, window", [("ab", 8, 10), ("abcdefgh", 0, 4)]
)
def test_repetitive_texts_and_short_items(
    spark, as_on_a_cluster, letters, shortest, window
):
    rng = random.Random(window)

    def make_random_text(min_words: int, max_words: int) -> str:
        return " ".join(rng.choices(letters, k=rng.randint(min_words, max_words)))

    items = [(n % 11, make_random_text(shortest, 25)) for n in range(14)]
    items += [(None, make_random_text(12, 12)), (20, "a " * 40), (21, "z"), (22, "!!")]
    rows = [(n % 70, make_random_text(0, 120)) for n in range(80)] + [
        (None, "A, " * 300),
        (99, "Z"),
    ]
    benchmark = spark.createDataFrame(benchmark_table(items))
    result = decontamination.measure_contamination(
        documents(spark, rows), benchmark, window
    )
    assert to_multiset(result) == Counter(
        brute_force_contamination(rows, items, window)
    )


def test_saturated_bloom_filter_does_not_change_results(spark, corpus_folders):
    expected = to_multiset(jobs.benchmark_overlap(spark, corpus_folders["sample"]))
    with mock.patch.object(decontamination, "_MAX_FILTER_BITS", 64):
        assert (
            to_multiset(jobs.benchmark_overlap(spark, corpus_folders["sample"]))
            == expected
        )


def test_winnowing_selects_one_third_of_ngrams_and_covers_every_window():
    hashes = np.random.default_rng(0).integers(2**64, size=30_000, dtype=np.uint64)
    positions, _ = decontamination.winnow(hashes, np.arange(len(hashes) - 9), 10)
    assert len(positions) / len(hashes) == pytest.approx(1 / 3, abs=0.01)
    assert np.diff(positions).max() == 5


def test_extends_matches_to_full_spans_and_ignores_nine_word_overlaps(spark):
    item = [f"w{n}" for n in range(60)]
    rows = [
        (1, " ".join(["x", "x", *item[5:45], "y", *item[50:]])),
        (2, " ".join([*item[:9], "x", *item[10:19]])),
        (3, generate_text(3, 50)),
        (4, None),
    ]
    docs = documents(spark, rows * 2)
    benchmark = spark.createDataFrame(benchmark_table([(7, " ".join(item))]))
    spans = decontamination.find_contaminated_spans(docs, benchmark)
    assert to_multiset(spans) == {(1, 7, 2, 42): 1, (1, 7, 43, 53): 1}
    assert to_multiset(
        decontamination.drop_contaminated(docs, benchmark)
    ) == to_multiset(docs.filter("doc_id > 1"))
