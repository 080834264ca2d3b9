"""Tests comparing generic operators with simple reference implementations."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from idweave.operators import graph, key_sets, ranking, similarity, sketches, skew
from idweave.operators.frames import compute_once
from idweave.operators.upserts import KeyedTable
from idweave.sources.outputs import OutputFolder
from idweave.sources.scratch import stage
from tests import brute_force
from tests.support import (
    CLUSTER_LIKE_CONF,
    to_multiset,
    get_executed_plan,
    max_partition_fraction,
    settings,
    shuffled_scans,
)


@pytest.fixture
def cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "16"}):
        yield spark


def make_skewed_df(spark):
    """Build a DataFrame where 1/3 of rows share a key, 1/6 have a null key and the rest are unique."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 6 != 1, F.col("id"))
    return spark.range(3000, numPartitions=16).select(key.alias("key"), "id")


def make_pairs_df(spark, pairs, *column_names):
    return spark.createDataFrame(pa.table(list(zip(*pairs)), names=list(column_names)))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(cluster, how):
    df = make_skewed_df(cluster)
    lookup_df = cluster.range(1500).selectExpr(
        "cast(nullif(id % 1000, 7) as int) key", "id label"
    )
    joined_df = skew.lookup_join(df, lookup_df, ["key"], how)
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", how))
    assert "_salt" in get_executed_plan(joined_df)


def test_hot_key_is_spread_across_partitions(cluster):
    df = make_skewed_df(cluster)
    lookup_df = cluster.range(3000).toDF("key")
    assert max_partition_fraction(df.join(lookup_df, "key", "left")) > 0.33
    assert (
        max_partition_fraction(skew.lookup_join(df, lookup_df, ["key"], "left")) < 0.17
    )


def test_with_slice_counts_adds_per_key_count_to_each_row(spark):
    df = spark.createDataFrame([(1,)] * 25 + [(None,)] * 11 + [(2,)] * 10, "key int")
    sliced, unsliced = (
        to_multiset(skew.with_slice_counts(df, ["key"], size)) for size in (10, 25)
    )
    assert sliced == {(1, 3): 25, (None, 2): 11, (2, 1): 10}
    assert unsliced == {(1, 1): 25, (None, 1): 11, (2, 1): 10}


def test_only_small_lookups_are_broadcast(spark):
    assert skew.fits_broadcast(spark.range(1000))
    assert not skew.fits_broadcast(spark.range(10**8))


def test_all_hot_keys_are_salted_above_broadcast_limit(cluster, monkeypatch):
    monkeypatch.setattr(skew, "_BROADCAST_HOT_KEYS", 5)
    df = cluster.range(3000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id % 50) key", "id"
    )
    lookup_df = cluster.range(50).toDF("key")
    joined_df = skew.lookup_join(df, lookup_df, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    joined_df = joined_df.toPandas()
    assert sorted(joined_df.id) == list(range(3000))
    assert joined_df.task.value_counts(normalize=True).max() < 0.2
    assert joined_df.groupby("key").task.nunique().min() > 1


@pytest.mark.parametrize(
    "named_buckets, keys_per_portion", [(5000, 100), (3, 100), (3, 8)]
)
def test_key_set_fetches_matching_rows_without_shuffling_history(
    cluster, monkeypatch, named_buckets, keys_per_portion
):
    monkeypatch.setattr(key_sets, "_MAX_NAMED_BUCKETS", named_buckets)
    monkeypatch.setattr(key_sets, "_KEYS_PER_PORTION", keys_per_portion)
    history_df = stage(key_sets.cluster_by_key_bucket(make_skewed_df(cluster), ["key"]))
    keys_df = cluster.range(2990, 3010).selectExpr("nullif(id % 3000, 9) as wanted")
    with shuffled_scans(cluster) as shuffled:
        fetched = to_multiset(key_sets.KeySet.of(keys_df).fetch(history_df, ["key"]))
    expected_df = history_df.where("key is null or key < 9 or key >= 2990").drop(
        key_sets.BUCKET
    )
    assert fetched == to_multiset(expected_df)
    assert not any(key_sets.BUCKET in scan for scan in shuffled)


def test_large_key_set_falls_back_to_shuffle_join(cluster, monkeypatch):
    monkeypatch.setattr(key_sets, "_KEYS_PER_PORTION", 10)
    history_df = stage(key_sets.cluster_by_key_bucket(make_skewed_df(cluster), ["key"]))
    key_set = key_sets.KeySet.of(
        cluster.range(-5000, 1000).selectExpr("nullif(id, -1) as key")
    )
    expected_df = history_df.where("key is null or key < 1000").drop(key_sets.BUCKET)
    assert to_multiset(key_set.fetch(history_df)) == to_multiset(expected_df)


@pytest.mark.parametrize("keys", [[(None, "a")], [("a", None), (None, None)], []])
def test_key_set_distinguishes_nulls_in_different_columns(spark, keys):
    df = spark.createDataFrame(
        [(None, "a"), ("a", None), (None, None)], "x string, y string"
    )
    key_set = key_sets.KeySet.of(spark.createDataFrame(keys, df.schema))
    assert to_multiset(
        key_set.fetch(key_sets.cluster_by_key_bucket(df, ["x", "y"]))
    ) == Counter(keys)


@pytest.mark.parametrize("keys", [["key"], []])
def test_number_rows_matches_window_row_number(cluster, keys):
    df = make_skewed_df(cluster)
    order_by = [(F.col("id") % 7).desc(), F.col("id")]
    expected = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    assert to_multiset(ranking.number_rows(df, keys, order_by, "n")) == to_multiset(
        df.withColumn("n", expected)
    )


def test_compute_once_prevents_inlining_into_filter(spark):
    df = compute_once(spark.range(5), digest=F.md5(F.col("id").cast("string")))
    assert (
        get_executed_plan(df.where("digest > '1' and digest < 'd'")).count("md5(") == 1
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_follow_pointers_handles_long_chains_and_cycles(cluster, broadcast_bytes):
    cluster.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    rng = random.Random(1)
    pointers = {
        node: rng.choice([0, *rng.sample(range(330), 2)]) for node in range(300)
    }
    pointers |= {node: node + 1 for node in range(1000, 1150)}
    pointers |= {node: 2020 + (node + 1) % 37 for node in range(2020, 2057)}
    pointers |= {node: node + 1 for node in range(2000, 2020)} | {3000: 3000}
    resolved_df = graph.follow_pointers(
        make_pairs_df(cluster, pointers.items(), "node", "target")
    )
    assert to_multiset(resolved_df) == Counter(
        (node, *brute_force.follow_chain(pointers, node)) for node in pointers
    )


def test_connected_components_are_found_at_any_depth(cluster):
    rng = random.Random(2)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(220)] + [
        (900, 900)
    ]
    edges += [(node + 1, node) for node in range(1000, 1200)] * 2
    edges += [(5000, node) for node in range(2000, 2200)]
    expected = Counter(
        (node, min(nodes), len(nodes))
        for nodes in brute_force.connected_components(edges)
        for node in nodes
    )
    assert (
        to_multiset(graph.connected_components(make_pairs_df(cluster, edges, "a", "b")))
        == expected
    )


def test_large_group_pairs_are_spread_across_partitions(cluster):
    members_df = cluster.range(3000).selectExpr("0L as group", "id")
    pairs_df = similarity.expand_group_pairs(
        make_pairs_df(cluster, [(0, 0)], "a", "b"), members_df
    )
    assert pairs_df.agg(F.count("*"), F.bool_and(F.expr("a < b"))).first() == (
        3000 * 2999 // 2,
        True,
    )
    assert max_partition_fraction(pairs_df) < 0.6


@pytest.mark.parametrize(
    "overlap, own", [(3, (0, 1)), (7, (1, 2)), (14, (3, 3)), (70, (0, 30))]
)
def test_jaccard_pairs_has_high_recall_near_threshold(spark, overlap, own):
    sets = {
        f"{pair}{side}": {f"{pair}:{n}" for n in range(overlap)}
        | {f"{pair}{side}:{n}" for n in range(unique_count)}
        for pair in range(200)
        for side, unique_count in zip("ab", own)
    }
    sets_df = make_pairs_df(
        spark, [(key, sorted(items)) for key, items in sets.items()], "id", "items"
    )
    actual = {
        (a, b): score
        for a, b, score in similarity.jaccard_pairs(sets_df, 0.7).collect()
    }
    assert actual.items() <= brute_force.similar_pairs(sets, 0.7).items()
    assert len(actual) >= 186


def test_frequent_values_are_exact_at_threshold(spark):
    # Of 20,000 non-null rows, one value accounts for exactly 1% and another is one row short.
    value_expr = (
        "case when id < 200 then -1 when id < 399 then -2 when id < 20000 then id end"
    )
    df = spark.range(30_000).repartition(7).selectExpr(f"{value_expr} as value")
    assert sketches.frequent_values(df, "value", one_in=100).collect() == [
        (-1, 200, 20_000)
    ]


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    rng = random.Random(3)
    expected = {}
    table = KeyedTable(output, "rows", "key string, value bigint", ["key"], ["key"], 2)
    for step in range(7):
        changes = [
            (key, step, rng.random() < 0.3) for key in rng.sample([*"abcde", None], 3)
        ]
        with output.new_run() as run:
            table.upsert(run, make_pairs_df(spark, changes, "key", "value", "deleted"))
        for key, value, deleted in changes:
            expected[key] = None if deleted else value
        assert to_multiset(table.read()) == Counter(
            row for row in expected.items() if row[1] is not None
        )
    key_set = key_sets.KeySet.of(make_pairs_df(spark, [("a",), ("b",), (None,)], "key"))
    assert to_multiset(table.fetch(key_set)) == to_multiset(
        table.read().where("key is null or key < 'c'")
    )
    assert [run.number for run in output.runs() if run.has("rows")] == [1, 4, 7]
