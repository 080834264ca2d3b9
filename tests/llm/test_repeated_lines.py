"""Tests for line deduplication against a pure-Python reference implementation."""

import hashlib
import random
from collections import Counter, defaultdict
from unittest import mock

import pytest
from pyspark.sql import functions as F

from idweave.llm import jobs, repeated_lines
from idweave.sources.scratch import stage
from tests.llm.support import ascii_lower, documents, read_rows
from tests.support import (
    CLUSTER_LIKE_CONF,
    to_multiset,
    get_executed_plan,
    max_partition_fraction,
    settings,
)

MANY_PARTITIONS = CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "23"}
FOOTER = "This footer is long enough to be compared."


def reference_deduplicate_lines(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 40
            or len(doc_ids) < 5
            or doc_id == max(doc_ids - {None})
        )

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    return [
        (i, len(lines), [line for line in lines if should_keep(i, line)])
        for i, lines in doc_lines
    ]


def test_digests_match_reference(spark, corpus_folder):
    assert to_multiset(jobs.line_dedup(spark, corpus_folder)) == Counter(
        (
            doc_id,
            n_lines,
            n_lines - len(kept_lines),
            hashlib.sha256("\n".join(kept_lines).encode()).hexdigest(),
        )
        for doc_id, n_lines, kept_lines in reference_deduplicate_lines(
            read_rows(corpus_folder)
        )
    )


def test_handles_cross_partition_lines_null_or_duplicate_ids_and_long_bitmaps(spark):
    rng = random.Random(0)
    pool = [f"{FOOTER} {n}" for n in range(400)] + [
        FOOTER,
        f" {FOOTER.upper()}\r",
    ] * 100
    pool += ["é" * 39, "é" * 40, "É" * 40, "😀" * 39, "\xa0" + FOOTER, ""] * 2
    doc_ids = [*range(40), 39, 7, 7, None, None]
    rows = [
        (i, "\n".join(rng.choices(pool, k=rng.choice([1, 9, 200])))) for i in doc_ids
    ]
    rows += rows[:2]
    with settings(spark, MANY_PARTITIONS):
        actual = to_multiset(
            repeated_lines.drop_repeated_lines(documents(spark, rows))["doc_id", "text"]
        )
    assert actual == Counter(
        (i, "\n".join(kept_lines))
        for i, _, kept_lines in reference_deduplicate_lines(rows)
    )


def test_threshold_counts_distinct_documents_not_line_occurrences(spark):
    rows = [(n, f"{FOOTER}\nown\n{FOOTER}") for n in range(4)] + [(9, None)]
    below_threshold_df = documents(spark, rows)
    assert to_multiset(
        repeated_lines.drop_repeated_lines(below_threshold_df)
    ) == to_multiset(below_threshold_df)
    deduplicated_df = repeated_lines.drop_repeated_lines(
        documents(spark, [*rows, (-1, FOOTER)])
    )
    expected = {-1: "", 0: "own", 1: "own", 2: "own", 3: rows[3][1], 9: None}
    assert dict(deduplicated_df["doc_id", "text"].collect()) == expected


def test_sparse_bitmap_stores_only_words_with_dropped_lines(spark):
    rows = [(0, "\n" * 191 + FOOTER + "\n" * 500), *[(n, FOOTER) for n in range(1, 5)]]
    bitmaps_df = repeated_lines.build_keep_bitmaps(documents(spark, rows)).select(
        "key.doc_id", "keep"
    )
    assert dict(bitmaps_df.collect()) == {
        0: {2: 2**63 - 1},
        1: {0: ~1},
        2: {0: ~1},
        3: {0: ~1},
    }


@pytest.mark.parametrize("doc_id", ["id", "cast(null as bigint)"])
def test_hot_key_is_spread_across_range_partitions(spark, doc_id):
    text_col = F.concat(F.lit(f"{FOOTER}\n{FOOTER} "), "id")
    docs_df = spark.range(2000).select(
        F.expr(doc_id).alias("doc_id"), text_col.alias("text")
    )
    with settings(spark, MANY_PARTITIONS):
        occurrences_df = repeated_lines._assign_slices(
            repeated_lines._line_hashes(docs_df, 40)
        )
        assert (
            max_partition_fraction(
                repeated_lines._range_partition_and_sort(occurrences_df)
            )
            < 1 / 10
        )


def test_windows_reuse_range_partitioning_and_plans_have_no_python_udfs(spark):
    docs_df = documents(spark, [(n, f"{FOOTER}\n{FOOTER} {n}") for n in range(2000)])
    plans = []

    def stage_spy(df):
        plans.append(get_executed_plan(df))
        return stage(df)

    with (
        settings(spark, MANY_PARTITIONS),
        mock.patch("idweave.llm.repeated_lines.stage", stage_spy),
        mock.patch("idweave.llm.corpus.stage", stage_spy),
        mock.patch("idweave.operators.skew.stage", stage_spy),
    ):
        plans.append(get_executed_plan(repeated_lines.drop_repeated_lines(docs_df)))
    assert not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow", "Pandas")
    )
    (window_plan,) = [
        plan[plan.index("Window") :] for plan in plans if "Window" in plan
    ]
    post_shuffle_plan, _ = window_plan.split("Exchange rangepartitioning")
    assert (
        "Exchange" not in post_shuffle_plan and post_shuffle_plan.count("Sort [") == 1
    )
