"""Tests for duplicate detection against brute-force comparison. All patients are synthetic."""

import datetime
import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from idweave.jobs import duplicates as jobs
from idweave.plans import duplicates
from idweave.specs import render_spec_sql
from tests import brute_force
from tests.awkward import generate_edge_case_tables
from tests.support import to_multiset, run_duckdb_query, run_spec_sql, write_tables


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, sample_data, tmp_path_factory):
    if request.param == "sample":
        return str(sample_data / "sf0.001")
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


def add_typo(rng: random.Random, name: str) -> str:
    for _ in range(rng.randrange(4)):
        i = rng.randrange(len(name) + 1)
        name = (
            name[:i]
            + rng.choice(["", "A", "B", "Ł", "𐐀"])
            + name[i + rng.randrange(2) :]
        )
    return name or "A"


def trigrams(patient: dict) -> set[str]:
    texts = (
        patient["family_key"],
        patient["given_key"],
        f"{patient['birth_date']:%Y%m%d}",
    )
    return {text[i : i + 3] for text in texts for i in range(max(1, len(text) - 2))}


def differs_in(left: tuple, right: tuple) -> str | None:
    traits = zip(("family", "given", "birth_date"), left, right)
    mismatches = [(trait, x, y) for trait, x, y in traits if x != y]
    if len(mismatches) != 1:
        return None if mismatches else "none"
    [(trait, x, y)] = mismatches
    if trait != "birth_date":
        return trait if brute_force.edit_distance(x, y) <= 2 else None
    one_digit_differs = sum(a != b for a, b in zip(str(x), str(y))) == 1
    return (
        trait
        if one_digit_differs or (x.year, x.month, x.day) == (y.year, y.day, y.month)
        else None
    )


def test_signatures_find_all_near_duplicates_in_large_blocks(spark):
    rng = random.Random(8)
    birth_date = datetime.date(1984, 3, 7)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 3
    names = [
        add_typo(rng, alphabet[:n])
        for n in (1, 3, 7, 24, 25, 27, 60)
        for _ in range(14)
    ]
    traits = [(name, "ILVE", birth_date) for name in names] + [
        ("QUORN", name, birth_date) for name in names
    ]
    traits += [
        (
            "VARNEL",
            "ODA",
            datetime.date(rng.choice([1984, 1994]), rng.randint(1, 12), day),
        )
        for day in rng.choices(range(1, 14), k=90)
    ]
    traits_by_id = {f"{i:03d}": values for i, values in enumerate(traits)}
    expected = Counter(
        (a, b, trait)
        for a, b in combinations(traits_by_id, 2)
        if (trait := differs_in(traits_by_id[a], traits_by_id[b]))
    )
    table = pa.table(
        [list(traits_by_id), *zip(*traits)], names=["ipp_canonique", *duplicates.TRAITS]
    )
    trait_groups = duplicates.build_trait_groups(spark.createDataFrame(table))
    assert to_multiset(duplicates.find_near_duplicate_pairs(trait_groups)) == expected
    assert (
        to_multiset(duplicates.find_near_duplicate_pairs(trait_groups, small_block=16))
        == expected
    )


def test_similar_identities_have_no_false_positives_and_high_recall(spark, folder):
    patients = run_spec_sql(folder, "comparable_patients").to_pylist()
    expected = brute_force.similar_pairs(
        {p["ipp_canonique"]: trigrams(p) for p in patients}, 0.7
    )
    rows = jobs.similar_identities_approx(spark, folder).collect()
    actual = {(a, b): similarity for a, b, similarity in rows}
    missed = expected.keys() - actual.keys()
    assert expected and len(actual) == len(rows) and actual.items() <= expected.items()
    assert len(missed) <= math.ceil(len(expected) / 10) and all(
        expected[pair] < 1 for pair in missed
    )


def test_recall_holds_at_scale_and_pairs_are_independent_of_other_patients(
    spark, sample_data
):
    patients = run_spec_sql(sample_data / "sf0.1", "comparable_patients")
    assert patients.num_rows > 80_000

    def find_pairs(table):
        trait_groups = duplicates.build_trait_groups(spark.createDataFrame(table))
        return {
            (a, b): score
            for a, b, score in duplicates.find_similar_pairs(
                trait_groups, 0.7
            ).collect()
        }

    subset = patients.filter(
        pa.array([dob.year == 1975 for dob in patients["birth_date"].to_pylist()])
    )
    trigrams_by_id = {
        patient["ipp_canonique"]: trigrams(patient) for patient in subset.to_pylist()
    }
    subset_pairs = {
        pair: score
        for pair, score in find_pairs(patients).items()
        if trigrams_by_id.keys() >= set(pair)
    }
    assert subset_pairs == find_pairs(subset)
    expected = brute_force.similar_pairs(trigrams_by_id, 0.7)
    assert (
        subset_pairs.items() <= expected.items()
        and len(subset_pairs) >= 0.95 * len(expected) > 30
    )


def test_swapped_names_have_similarity_of_one(spark, tmp_path):
    patients = [
        ("1", "Varnel", None, "O", "1111-11-11"),
        ("2", "O", None, "Varnel", "1111-11-11"),
    ]
    pairs_df = jobs.similar_identities_approx(
        spark, write_tables(tmp_path, patients=patients)
    )
    assert pairs_df.collect() == [("1", "2", 1.0)]


def test_blank_and_catch_all_ids_do_not_link_unrelated_patients(spark, tmp_path):
    surnames = {"1": "Varnel", "NULL": "Varnelle", "2": "Varnelleau"}
    folder = write_tables(
        tmp_path,
        patients=[
            (ipp, surname, None, "Ilve", "1984-03-07")
            for ipp, surname in surnames.items()
        ],
        identifiants_ipp=[(ipp, "DEPRECIE", "999999999") for ipp in ("3", "4")],
    )
    assert sorted(jobs.person_clusters(spark, folder).collect()) == [
        (i, i, 1) for i in "1234"
    ]


def test_match_weights_equal_pairwise_em_estimates(spark, folder):
    patients_sql = f"""
        SELECT p.*, nullif(nullif(replace(upper(code_postal), ' ', ''), ''), 'NULL') AS postcode
        FROM ({render_spec_sql("comparable_patients")}) p
        LEFT JOIN ({render_spec_sql("chosen_addresses")}) USING (ipp_canonique)"""
    agreements_sql = f"""
        WITH people AS ({patients_sql})
        SELECT
            a.family_key = b.family_key AS family_key,
            a.given_key = b.given_key AS given_key,
            a.gender_fhir = b.gender_fhir AND a.gender_fhir <> 'unknown' AS gender_fhir,
            (a.postcode = b.postcode) IS TRUE AS postal_code
        FROM people a JOIN people b USING (birth_date)
        WHERE a.ipp_canonique < b.ipp_canonique"""
    pairs = run_duckdb_query(folder, agreements_sql).to_pylist()

    def clamp(value):
        return min(max(value, 0.000001), 0.999999)

    def likelihood(pair, rates):
        return math.prod(
            rate if pair[field] else 1 - rate for field, rate in rates.items()
        )

    def estimate_rates(weights):
        return {
            field: clamp(
                sum(w for w, pair in zip(weights, pairs) if pair[field]) / sum(weights)
            )
            for field in pairs[0]
        }

    prior, m, u = 0.1, dict.fromkeys(pairs[0], 0.9), dict.fromkeys(pairs[0], 0.1)
    for _ in range(50):
        posterior = [
            1 / (1 + (1 - prior) * likelihood(p, u) / (prior * likelihood(p, m)))
            for p in pairs
        ]
        prior = clamp(sum(posterior) / len(pairs))
        m, u = estimate_rates(posterior), estimate_rates(
            [1 - weight for weight in posterior]
        )

    weights = {
        row[0]: row[1:]
        for row in jobs.match_weights_unsupervised(spark, folder).collect()
    }
    assert weights == {f: pytest.approx((m[f], u[f], prior, len(pairs))) for f in m}


@pytest.mark.parametrize(
    "job", [jobs.match_weights_unsupervised, jobs.similar_identities_approx]
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []
