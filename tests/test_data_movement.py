"""Tests for shuffle row counts when no table can be broadcast. All patients are synthetic."""

import datetime
import random
from collections import Counter
from itertools import combinations

import pytest

from idweave import model
from idweave.live.patients import LiveMaster
from idweave.operators import similarity, skew
from idweave.operators.upserts import KeyedTable
from idweave.plans import (
    addresses,
    candidates,
    evidence,
    match_weights,
    resolution,
    resources,
)
from idweave.plans.deliveries import accepted_records, merge_sources
from idweave.plans.extracts import parse_lines
from idweave.sources.outputs import OutputFolder
from idweave.sources.scratch import stage
from tests.awkward import generate_edge_case_tables
from tests.support import (
    CLUSTER_LIKE_CONF,
    to_multiset,
    make_delivered_file,
    make_df,
    make_merge_chain,
    settings,
    measure_shuffle_sizes,
)


def make_overlapping_sets(spark):
    rng = random.Random(4)
    pools = [rng.sample(range(60), 14) for _ in range(20)]
    sets = [(set_id, rng.sample(rng.choice(pools), 12)) for set_id in range(300)]
    return spark.createDataFrame(sets, "id int, items array<int>")


def test_jaccard_pairs_shuffles_fewer_rows_than_total_items(spark):
    sets = spark.range(300).selectExpr("id", "sequence(id * 6, id * 6 + 11) as items")
    assert (
        sum(measure_shuffle_sizes(spark, lambda: similarity.jaccard_pairs(sets, 0.7)))
        < 12 * 300
    )


def test_jaccard_pairs_are_independent_of_partitioning(spark, monkeypatch):
    expected = to_multiset(similarity.jaccard_pairs(make_overlapping_sets(spark), 0.7))
    monkeypatch.setattr(similarity, "_SAMPLED_SETS", 5)
    monkeypatch.setattr(similarity, "_SIGNATURES_PER_BLOCK", 200)
    monkeypatch.setattr(similarity, "_PAIRING_SLICE_ROWS", 3)
    assert (
        expected
        and to_multiset(similarity.jaccard_pairs(make_overlapping_sets(spark), 0.7))
        == expected
    )


def make_patients_with_addresses(spark, count=600):
    """Return patient and address DataFrames with a unique name and address per patient."""
    names = [
        "".join(3 * chr(ord("A") + int(digit)) for digit in f"{n:03d}")
        for n in range(count)
    ]
    patient_rows = [
        (str(n), name, None, f"{name}E", "1984-03-07") for n, name in enumerate(names)
    ]
    address_rows = [
        (str(n), "1 rue Oda", str(n), None, None, None, "2001-01-01")
        for n in range(count)
    ]
    return make_df(spark, model.PATIENTS, patient_rows), make_df(
        spark, model.ADDRESSES, address_rows
    )


def make_small_links_df(spark):
    return resolution.build_one_hop_links(
        make_df(spark, model.REGISTRY, make_merge_chain("1", "2"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_regular_join(spark, how):
    df = spark.range(900).selectExpr("id", "if(id % 3 = 0, 0, nullif(id % 400, 5)) key")
    lookup_df = spark.range(150).selectExpr(
        "cast(nullif(id % 100, 7) as int) key", "id label"
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        joined_df = skew.bloom_filter_join(df, lookup_df, ["key"], how)
        assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", how))


def test_rows_in_singleton_blocks_are_not_shuffled(spark):
    resolved_pairs_df = spark.createDataFrame([], "ipp_a string, ipp_b string")

    def find_pairs():
        return candidates.find_candidates(
            *make_patients_with_addresses(spark),
            make_small_links_df(spark),
            resolved_pairs_df,
        ).pairs

    assert sum(measure_shuffle_sizes(spark, find_pairs, "place:string,key:string")) < 60


def test_features_are_independent_of_short_history_threshold(spark, monkeypatch):
    tables = {
        name: make_df(spark, name, rows)
        for name, rows in generate_edge_case_tables(seed=9).items()
    }
    facts_df = stage(evidence.facts(tables[model.PATIENTS], tables[model.ADDRESSES]))
    ids_df = tables[model.PATIENTS].select("ipp").distinct().orderBy("ipp").limit(40)
    pairs_df = stage(ids_df.toDF("ipp_a").crossJoin(ids_df.toDF("ipp_b")))
    expected = to_multiset(evidence.with_features(pairs_df, facts_df))
    monkeypatch.setattr(evidence, "_SHORT_HISTORY", 3)
    assert to_multiset(evidence.with_features(pairs_df, facts_df)) == expected


def test_unchanged_rows_are_read_without_shuffle(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    table = KeyedTable(output, "rows", "key bigint, value bigint", ["key"])
    for count in (900, 5):
        with output.new_run() as run:
            table.upsert(
                run, spark.range(count).selectExpr("least(id, 300) key", "id value")
            )
    assert table.read().count() == 900
    assert sum(measure_shuffle_sizes(spark, table.read, "value")) < 90


def test_incremental_batch_does_not_shuffle_stored_rows_of_hot_key(spark, tmp_path):
    rows = {
        model.PATIENTS: [("1", "Varnel")],
        model.ADDRESSES: [("1", "1 rue Oda")] * 600,
    }
    sources = model.Sources.build(lambda name: make_df(spark, name, rows.get(name, ())))
    live_master = LiveMaster(sources, OutputFolder(spark, str(tmp_path)))
    live_master.start()
    name_update_file = make_delivered_file(
        1, model.PATIENTS, "ipp,nom_naissance\n1,Quorn\n"
    )

    def apply_update():
        live_master.apply(make_df(spark, model.FILES, [name_update_file]))
        return live_master.table.read()

    assert max(measure_shuffle_sizes(spark, apply_update, "filed_as")) < 60
    assert live_master.table.read().first().nom_naissance_norm == "QUORN"


def test_addresses_are_not_shuffled_once_per_as_of_date(spark):
    patients_df, addresses_df = make_patients_with_addresses(spark)
    links_df = make_small_links_df(spark)
    as_of_dates = [datetime.date(year, 1, 1) for year in range(2010, 2020)]
    ids_df = resolution.get_canonical_patient_ids(patients_df, links_df)

    def get_addresses():
        return addresses.addresses_as_of(ids_df, addresses_df, links_df, as_of_dates)

    assert sum(measure_shuffle_sizes(spark, get_addresses, "adresse_json")) <= 2 * 600
    assert get_addresses().count() == 599 * len(as_of_dates)


def test_detect_moves_shuffles_addresses_of_unmerged_ids_twice(spark):
    addresses_df = make_patients_with_addresses(spark)[1]
    links_df = make_small_links_df(spark)
    assert (
        sum(
            measure_shuffle_sizes(
                spark, lambda: addresses.detect_moves(addresses_df, links_df)
            )
        )
        < 2.2 * 600
    )


def test_build_full_resources_shuffles_addresses_of_unmerged_ids_once(spark):
    patients_df, addresses_df = make_patients_with_addresses(spark)
    registry_df = make_df(spark, model.REGISTRY, make_merge_chain("1", "2"))
    answers_df = make_df(spark, model.ANSWERS)
    sources = model.Sources(patients_df, registry_df, addresses_df, answers_df)

    def count_shuffled_rows(column):
        return sum(
            measure_shuffle_sizes(
                spark, lambda: resources.build_full_resources(sources), column
            )
        )

    assert (
        count_shuffled_rows("ligne_adresse") + count_shuffled_rows("address_line")
        < 1.2 * 600
    )


def test_count_agreement_patterns_shuffles_rows_once(spark):
    rng, fields = random.Random(5), ["x", "y", "z"]
    rows = [(max(n // 3, 30), *rng.choices([None, 1, 2], k=3)) for n in range(600)]
    df = spark.createDataFrame(rows, "block int, x int, y int, z int")
    expected = Counter(
        tuple(x == y and x is not None for x, y in zip(a[1:], b[1:]))
        for a, b in combinations(rows, 2)
        if a[0] == b[0]
    )

    def check_pattern_counts():
        assert (
            Counter(match_weights.count_agreement_patterns(df, "block", fields))
            == expected
        )
        return df

    assert sum(measure_shuffle_sizes(spark, check_pattern_counts)) < 1.2 * 600
    with settings(spark, {skew.SLICE_ROWS_SETTING: "25"}):
        check_pattern_counts()


def test_rows_of_unrequested_ids_are_not_shuffled(spark):
    ids_df = spark.createDataFrame([("1",), ("2",)], "ipp string")
    shuffle_sizes = measure_shuffle_sizes(
        spark,
        lambda: evidence.get_facts_by_source_id(
            ids_df, *make_patients_with_addresses(spark)
        ),
    )
    assert max(shuffle_sizes) < 60


def test_merge_sources_does_not_shuffle_rows_without_updates(spark):
    patients_df, addresses_df = make_patients_with_addresses(spark)
    base = model.Sources(
        patients_df,
        make_df(spark, model.REGISTRY),
        addresses_df,
        make_df(spark, model.ANSWERS),
    )
    files_df = make_df(
        spark,
        model.FILES,
        [make_delivered_file(1, model.ADDRESSES, "ipp,ville\n1,Oda\n")],
    )
    records_df = stage(accepted_records(parse_lines(files_df)))
    assert (
        max(
            measure_shuffle_sizes(
                spark, lambda: merge_sources(base, records_df).addresses
            )
        )
        < 60
    )
    cities_df = merge_sources(base, records_df).addresses.select("ville")
    assert to_multiset(cities_df) == {(None,): 599, ("Oda",): 1}
