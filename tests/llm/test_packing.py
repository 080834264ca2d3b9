"""Tests for bucket boundaries (checked by brute force) and batch plan invariants."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from idweave.llm import jobs, packing
from idweave.llm.tokenizer import BYTE_BPE
from tests.llm.support import reference_encode, read_rows
from tests.support import to_multiset, settings

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint"


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**10), max_size=9),
    st.integers(1, 5),
)
def test_optimal_bounds_minimize_padding(histogram, num_buckets):
    def total_padded_tokens(bounds):
        return sum(
            n * min(b for b in bounds if b >= size) for size, n in histogram.items()
        )

    actual = packing.optimal_bounds(histogram, num_buckets)
    assert actual == sorted(set(actual)) and len(actual) == min(
        num_buckets, len(histogram)
    )
    max_length = max(histogram, default=0)
    candidates = [
        (*lower, max_length)
        for k in range(num_buckets)
        for lower in combinations(histogram, k)
    ]
    assert total_padded_tokens(actual) == min(map(total_padded_tokens, candidates))


def test_plan_assigns_each_token_once_within_token_budget(spark, corpus_folder):
    plan = jobs.length_batches(
        spark, corpus_folder, max_length=512, token_budget=4096
    ).collect()
    expected = Counter()
    for doc_id, text in read_rows(corpus_folder):
        n_tokens = len(reference_encode(BYTE_BPE, text)) + 1
        expected.update(
            (doc_id, start, min(512, n_tokens - start))
            for start in range(0, n_tokens, 512)
        )
    assert (
        Counter((row.doc_id, row.token_start, row.n_tokens) for row in plan) == expected
    )

    bounds = packing.optimal_bounds(Counter(row.n_tokens for row in plan), 16)
    batches = defaultdict(list)
    for row in plan:
        expected_bound = min(bound for bound in bounds if bound >= row.n_tokens)
        assert row.padded_length == bounds[row.bucket] == expected_bound
        batches[row.batch_id, row.padded_length].append(row.batch_row)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), rows in batches.items():
        assert sorted(rows) == list(range(len(rows))) and len(rows) * length <= 4096
        assert len(rows) == 4096 // length or (batch_id + 1, length) not in batches


def test_plan_is_independent_of_partition_count(spark):
    rows = [(n, 7 if n % 3 else n % 50) for n in range(600)] + [
        (1, None),
        (None, 5),
        (2, -1),
    ]
    plans = []
    for num_partitions in (2, 37):
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            lengths_df = spark.createDataFrame(rows, LENGTHS_SCHEMA).repartition(
                num_partitions
            )
            plans.append(
                to_multiset(
                    packing.plan_batches(lengths_df, max_length=50, token_budget=100)
                )
            )
    assert plans[0] == plans[1]
    assert plans[0].total() == sum((length or 0) > 0 for _, length in rows)


def test_batches_contain_padded_token_ids(spark):
    rows = [(1, [11, 12, 13, 14, 15, 16, 17]), (None, [21])]
    tokens_df = spark.createDataFrame(rows, "doc_id bigint, ids array<int>")
    batches_df = packing.build_batches(
        tokens_df, pad_id=0, max_length=4, buckets=2, token_budget=8
    )
    assert [
        sorted(batch.input_ids) for batch in batches_df.orderBy("batch_id").collect()
    ] == [
        [[21]],
        [[11, 12, 13, 14], [15, 16, 17, 0]],
    ]


@pytest.mark.parametrize("copies", [0, 2])
def test_rows_with_duplicate_ids_are_packed_once_and_match_plan(spark, copies):
    rows = [
        (1, [11, 12, 13, 14, 15]),
        (1, [21, 22]),
        (None, [31, 32]),
        (None, [41, 42]),
    ]
    rows += [(2, None), (3, [])]
    tokens_df = spark.createDataFrame(rows * copies, "doc_id bigint, ids array<int>")
    tokens_df = tokens_df.selectExpr("*", "size(ids) as n_tokens", "'extra' as bucket")
    limits = {"max_length": 4, "buckets": 2, "token_budget": 8}
    packed_rows = [
        (batch.batch_id, batch_row, *row)
        for batch in packing.build_batches(tokens_df, pad_id=0, **limits).collect()
        for batch_row, row in enumerate(
            zip(batch.doc_ids, batch.lengths, batch.input_ids)
        )
    ]
    expected_sequences = [[11, 12, 13, 14], [15, 0], [21, 22], [31, 32], [41, 42]]
    assert sorted(row[-1] for row in packed_rows) == sorted(expected_sequences * copies)
    plan_df = packing.plan_batches(tokens_df, **limits)[
        "batch_id", "batch_row", "doc_id", "n_tokens"
    ]
    assert Counter(row[:-1] for row in packed_rows) == to_multiset(plan_df)


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError):
        packing.plan_batches(
            spark.createDataFrame([], LENGTHS_SCHEMA), max_length=9, token_budget=8
        )
