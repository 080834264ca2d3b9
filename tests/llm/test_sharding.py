"""Tests for exact shard sizes and the probability distribution of the random shuffle."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from idweave.llm import jobs, ragged, sharding
from tests.llm.support import documents, read_rows
from tests.support import to_multiset, get_executed_plan


def test_each_row_gets_unique_slot_and_shards_are_balanced(spark, corpus_folder):
    rows = [
        (doc_id, (text or "").encode()) for doc_id, text in read_rows(corpus_folder)
    ]
    actual = jobs.uniform_shards(spark, corpus_folder).toArrow()
    assert to_multiset(actual.drop_columns(["shard", "slot"])) == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None) for doc_id, text in rows
    )
    expected_slots = Counter((n % 16, n // 16) for n in range(len(rows)))
    assert to_multiset(actual.select(["shard", "slot"])) == expected_slots


def test_multi_block_sharding_uses_one_exchange_and_randomizes_order(spark):
    skewed_df = spark.range(0, 3000, 1, 1).union(spark.range(3000, 6001, 1, 7))
    sharded_df = sharding.shuffle_into_shards(skewed_df, 3, block_rows=150)
    assert get_executed_plan(sharded_df).count("Exchange") == 1
    sharded_pdf = sharded_df.toPandas().sort_values(["slot", "shard"])
    assert (
        (3 * sharded_pdf.slot + sharded_pdf.shard).tolist()
        == sorted(sharded_pdf.id)
        == list(range(6001))
    )
    assert np.abs(sharded_pdf.corr()["id"][["shard", "slot"]]).max() < 0.05
    assert abs(sharded_pdf[sharded_pdf.shard == 0].id.autocorr()) < 0.08


def test_seed_determines_order(spark):
    df = spark.range(0, 200, 1, 4)
    baseline, same_seed, other_seed = (
        to_multiset(sharding.shuffle_into_shards(df, 4, seed=s)) for s in (1, 1, -2)
    )
    assert baseline == same_seed != other_seed


def test_transfer_matrix_has_exact_marginals_and_hypergeometric_distribution():
    sizes = np.array([3, 1, 4, 2, 2])
    capacities = np.array([5, 7])
    num_trials = 2000
    observed = Counter()
    for seed in range(num_trials):
        matrix = [
            sharding.sample_transfer_counts(
                ragged.offsets_from_lengths(sizes), capacities, n, seed
            )
            for n in range(5)
        ]
        assert np.sum(matrix, axis=1).tolist() == sizes.tolist()
        assert np.sum(matrix, axis=0).tolist() == capacities.tolist()
        observed[matrix[2][0]] += 1
    for transfer_count in range(5):
        probability = (
            math.comb(5, transfer_count)
            * math.comb(7, 4 - transfer_count)
            / math.comb(12, 4)
        )
        assert observed[transfer_count] / num_trials == pytest.approx(
            probability, abs=0.03
        )


def test_hypergeometric_sampling_scales_to_100_billion_rows():
    group_sizes = np.array([6, 3, 1]) * 10**10
    sample_counts = sharding.draw_hypergeometric(
        np.random.default_rng(0), group_sizes, 5 * 10**10
    )
    assert sample_counts.sum() == 5 * 10**10
    assert sample_counts == pytest.approx(group_sizes / 2, rel=1e-3)


def test_duplicate_rows_are_sharded_evenly_and_written_with_all_columns(
    spark, tmp_path
):
    docs_df = documents(spark, [(1, "same")] * 40)
    sharding.write_shards(
        sharding.shuffle_into_shards(docs_df, 4), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df.select("shard")) == {
        (shard,): 10 for shard in range(4)
    }
    assert to_multiset(written_df.drop("shard", "slot")) == to_multiset(
        docs_df.drop("shard", "slot")
    )
