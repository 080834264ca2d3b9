"""Tests for SimHash fingerprints, BK-trees and near-duplicate groups against all-pairs search."""

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from idweave.llm import bk_tree, jobs, simhash
from tests.llm.support import (
    ascii_lower,
    documents,
    generate_text,
    read_rows,
    split_on_whitespace,
)
from tests.support import to_multiset


def reference_simhash(text) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 4, 0) + bool(words))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def close_pairs(values, radius):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def generate_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate distinct signed fingerprints in chains and clusters, many near the Hamming threshold."""
    rng = random.Random(seed)
    values = [0, 2**63, 2**64 - 1, *[rng.getrandbits(64) for _ in range(10)]]
    while len(values) < count:
        bits_to_flip = rng.sample(range(rng.choice([12, 64])), rng.randint(1, 6))
        values.append(rng.choice(values) ^ sum(1 << 63 - bit for bit in bits_to_flip))
    return np.unique(np.array(values, np.uint64).view(np.int64)).tolist()


def test_groups_match_reference(spark, corpus_folder):
    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in read_rows(corpus_folder)
    ]
    values = {value for _, value in fingerprints}
    components = connected_components(values, close_pairs(values, 4))
    assert to_multiset(jobs.simhash_groups(spark, corpus_folder)) == Counter(
        (
            doc_id,
            f"{value:016x}",
            min(
                (
                    i
                    for i, v in fingerprints
                    if v in components[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    )


@pytest.mark.parametrize("radius, tree_nodes", [(0, 1024), (4, 1024), (4, 8), (7, 30)])
def test_edges_yield_same_components_as_all_pairs_search(
    spark, as_on_a_cluster, radius, tree_nodes
):
    values = generate_clustered_fingerprints(radius, 700)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values * 2], "fingerprint bigint"
    )
    edges = simhash.find_near_duplicate_edges(
        fingerprints_df, radius, tree_nodes
    ).collect()
    assert connected_components(values, edges) == connected_components(
        values, close_pairs(values, radius)
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    fingerprints_df = spark.range(1024).withColumnRenamed("id", "fingerprint")
    assert simhash.find_near_duplicate_edges(fingerprints_df, 4).count() < 5 * 1024


def test_dense_cluster_stops_search_early_while_outliers_query_every_tree(spark):
    # All values share one bit block, so the dense cluster and distant chains are in one shard.
    mask = simhash.shard_masks(4, 1)[0]
    free_bits = [1 << bit for bit in range(63) if not mask >> bit & 1]
    dense_cluster = [0, *map(sum, combinations(free_bits[:40], 2))]
    rng = random.Random(0)
    chain_starts = [sum(rng.sample(free_bits[:40], 20)) for _ in range(10)]
    chains = [
        start + sum(free_bits[40 : 40 + distance])
        for start in chain_starts
        for distance in (0, 4, 8)
    ]
    values = dense_cluster + chains
    queries = []
    original_search = simhash._search

    def search_spy(searches_df, radius):
        queries.extend(value for row in searches_df.collect() for value in row.queries)
        return original_search(searches_df, radius)

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    with (
        mock.patch.object(simhash, "shard_masks", return_value=[mask]),
        mock.patch.object(simhash, "_search", search_spy),
    ):
        edges = simhash.find_near_duplicate_edges(
            fingerprints_df, 4, tree_nodes=20
        ).collect()
    assert connected_components(values, edges) == connected_components(
        values, close_pairs(values, 4)
    )
    assert Counter(queries) == dict.fromkeys(dense_cluster, 1) | dict.fromkeys(
        chains, 41
    )


@pytest.mark.parametrize("count", [10, 10**7, 10**9, 10**12])
def test_near_duplicates_share_a_shard_at_any_corpus_size(count):
    rng = random.Random(count)
    masks = simhash.shard_masks(4, count)
    for _ in range(3000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not differing_bits & mask for mask in masks)


def test_bk_tree_finds_all_pairs_within_radius_and_prunes_most_nodes():
    values = np.array(generate_clustered_fingerprints(1, 1500))
    offsets = np.array([0, len(values)])
    parents = bk_tree.build(values, offsets)
    with mock.patch.object(bk_tree, "hamming", wraps=bk_tree.hamming) as hamming_spy:
        batches = list(
            bk_tree.search(values, parents, offsets, values, np.zeros_like(values), 4)
        )
    actual = [
        pair for a, b in batches for pair in zip(values[a].tolist(), values[b].tolist())
    ]
    assert sorted(actual) == sorted(close_pairs(values.tolist(), 4))
    assert (
        sum(len(call.args[0]) for call in hamming_spy.call_args_list)
        < len(values) ** 2 / 4
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark, as_on_a_cluster):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [(5, text), (3, text.upper()), (4, f"{text} More."), (None, text)]
    rows += [
        (7, other_text),
        (7, other_text),
        (8, other_text),
        (9, None),
        (10, " "),
        (None, generate_text(3, 50)),
    ]
    docs_df = documents(spark, rows)
    expected_df = documents(spark, [rows[1], rows[4], rows[7], rows[9]])
    assert to_multiset(simhash.drop_near_duplicates(docs_df)) == to_multiset(
        expected_df
    )
