"""Tests for the trained matcher on held-out reviews. All added patients are synthetic."""

import datetime

import pyarrow.parquet as pq
import pytest

from idweave import model
from idweave.jobs.duplicates import (
    duplicate_pairs_near,
    match_model_scores,
    merge_proposals_learned,
)
from idweave.plans import evidence
from idweave.plans.matching import Matcher, is_likely_twin_or_namesake
from idweave.plans.resolution import get_merge_pairs, build_one_hop_links
from idweave.sources.inputs import InputFolder
from idweave.sources.outputs import OutputFolder
from idweave.sources.scratch import stage
from tests import brute_force
from tests.awkward import generate_edge_case_tables
from tests.support import assert_rows, make_df, run_spec_sql, write_tables


def is_after_cutoff(review) -> bool:
    return review["reviewed_at"] >= datetime.datetime(2023, 1, 1)


@pytest.fixture(scope="module")
def tables(sample_data):
    input_dir = sample_data / "sf0.01"
    return {
        name: pq.read_table(input_dir / f"{name}.parquet").to_pylist()
        for name in model.SCHEMAS
    }


@pytest.fixture(scope="module")
def training(spark, sample_data, tmp_path_factory):
    """Train the matcher once and return its output directory and scores keyed by review ID."""
    output_dir = str(tmp_path_factory.mktemp("matcher"))
    scores = match_model_scores(
        spark, str(sample_data / "sf0.01"), output_dir
    ).collect()
    return output_dir, {row.review_id: row for row in scores}


def test_holdout_metrics_meet_thresholds_and_are_reported(spark, tables, training):
    output_dir, scores = training
    holdout = [review for review in tables[model.REVIEWS] if is_after_cutoff(review)]
    assert scores.keys() == {review["review_id"] for review in holdout}
    assert all(
        row.predicted_same == (row.match_probability >= 0.5) for row in scores.values()
    )

    positives, negatives = (
        [
            scores[r["review_id"]].match_probability
            for r in holdout
            if r["same_person"] is label
        ]
        for label in (True, False)
    )
    labeled_count = len(positives) + len(negatives)
    accuracy = (
        sum(p >= 0.5 for p in positives) + sum(p < 0.5 for p in negatives)
    ) / labeled_count
    auc = (
        sum((p > q) + (p == q) / 2 for p in positives for q in negatives)
        / len(positives)
        / len(negatives)
    )
    assert accuracy > 0.9 and auc > 0.95
    metrics = OutputFolder(spark, output_dir).current().read("metrics").first()
    assert tuple(metrics) == pytest.approx((labeled_count, accuracy, auc))


def test_scores_ignore_id_order_holdout_labels_and_registry(
    spark, tables, training, tmp_path
):
    reviews = [
        review
        | {"ipp_a": review["ipp_b"], "ipp_b": review["ipp_a"]}
        | (
            {"same_person": not review["same_person"]}
            if is_after_cutoff(review)
            else {}
        )
        for review in tables[model.REVIEWS]
    ]
    input_dir = write_tables(
        tmp_path, **tables | {model.REVIEWS: reviews[::-1], model.REGISTRY: []}
    )
    rescored_df = match_model_scores(spark, input_dir).select(
        "review_id", "match_probability"
    )
    assert dict(rescored_df.collect()) == {
        review_id: r.match_probability for review_id, r in training[1].items()
    }


@pytest.mark.parametrize("verdicts", [(True, None), (True, False)])
def test_edge_cases_are_scored_and_single_class_training_scores_one_half(
    spark, tmp_path, verdicts
):
    edge_cases = generate_edge_case_tables(seed=9)
    edge_cases[model.REVIEWS] = [
        review for review in edge_cases[model.REVIEWS] if review[3] in verdicts
    ]
    scores = match_model_scores(spark, write_tables(tmp_path, **edge_cases)).collect()
    probabilities = {row.match_probability for row in scores}
    assert all(0 <= probability <= 1 for probability in probabilities)
    assert (probabilities == {0.5}) == (False not in verdicts)


def test_score_equals_base_rate_without_features(spark, tmp_path):
    years_and_labels = [
        (2020, True),
        (2020, False),
        (2021, False),
        (2022, False),
        (2024, None),
    ]
    reviews = [
        (review_id, "1", "2", label, datetime.datetime(year, 1, 1))
        for review_id, (year, label) in enumerate(years_and_labels)
    ]
    scores_df = match_model_scores(
        spark, write_tables(tmp_path, identity_reviews=reviews)
    )
    assert scores_df.collect() == [(4, "1", "2", 0.25, False)]


def test_proposals_agree_with_holdout_reviews(spark, tables, tmp_path):
    train_reviews = [
        review for review in tables[model.REVIEWS] if not is_after_cutoff(review)
    ]
    input_dir = write_tables(tmp_path, **tables | {model.REVIEWS: train_reviews})
    proposals = sorted(merge_proposals_learned(spark, input_dir).collect())
    assert [row.review_rank for row in proposals] == list(range(1, len(proposals) + 1))
    assert proposals == sorted(proposals, key=lambda row: -row.match_probability)

    patient_ids = set(
        run_spec_sql(input_dir, "comparable_patients")["ipp_canonique"].to_pylist()
    )
    mapping = run_spec_sql(input_dir, "id_mapping").to_pylist()
    registry_pairs = {
        frozenset((row["ipp_source"], row["ipp_canonique"])) for row in mapping
    }
    proposed_pairs = {frozenset((row.ipp_a, row.ipp_b)) for row in proposals}
    assert len(proposed_pairs) == len(proposals) and not proposed_pairs & registry_pairs

    def compute_proposal_rate(label):
        reviews = [
            r
            for r in tables[model.REVIEWS]
            if is_after_cutoff(r) and r["same_person"] is label
        ]
        pairs = {frozenset((r["ipp_a"], r["ipp_b"])) for r in reviews} - registry_pairs
        pairs = {pair for pair in pairs if pair <= patient_ids}
        assert len(pairs) > 30
        return len(pairs & proposed_pairs) / len(pairs)

    assert compute_proposal_rate(True) > 0.75
    assert compute_proposal_rate(False) < 0.08


def test_saved_matcher_excludes_twins_and_namesakes(spark, training, tmp_path):
    people = {
        "original": ("Varnel", "Ilvette,Oda", "1984-03-07", "F", "1 rue Quorn"),
        "retyped": ("VARNLE", "Ilvette,Oda", "07/03/1984", "2", "1 r. Quorn"),
        "twin": ("Varnel", "Alvette,Zéa", "1984-03-07", "F", "1 rue Quorn"),
        "a namesake": (
            "Varnel",
            "Ilvette,Brune",
            "1984-03-07",
            "F",
            "9 place Lointaine",
        ),
        "elder": ("Varnel", "Ilvette,Oda", "1951-11-23", "F", "5 route Haute"),
        "cleared": ("Odagnac", "Brune", "1990-01-02", "F", "2 rue Basse"),
        "cleared too": ("Odagnac", "Brune", "1990-01-02", "F", "2 rue Basse"),
    }
    input_dir = write_tables(
        tmp_path,
        patients=[(ipp, row[0], None, *row[1:4]) for ipp, row in people.items()],
        adresses=[(ipp, row[4], f"0410{row[4][0]}") for ipp, row in people.items()],
        identity_reviews=[
            (1, "cleared too", "cleared", False, datetime.datetime(2024, 1, 1))
        ],
    )
    proposals_df = merge_proposals_learned(spark, input_dir, model_dir=training[0])
    assert proposals_df.select("ipp_a", "ipp_b").collect() == [("original", "retyped")]


def test_namesakes_and_rejected_pairs_do_not_hide_duplicates(spark, training, tmp_path):
    given_names = {"1 namesake": "Ilvette,Brune"} | dict.fromkeys("2345", "Ilvette,Oda")
    input_dir = write_tables(
        tmp_path,
        patients=[
            (ipp, "Varnel", None, n, "1984-03-07", "F")
            for ipp, n in given_names.items()
        ],
        identity_reviews=[(1, "2", "3", False, datetime.datetime(2024, 1, 1))],
    )
    proposals_df = merge_proposals_learned(spark, input_dir, model_dir=training[0])
    assert_rows(
        proposals_df.select("ipp_a", "ipp_b"), ("2", "4"), ("3", "4"), ("4", "5")
    )


def test_features_use_all_name_variants_of_an_id(spark):
    names_by_id = {
        "many": [("Abel", "Aude"), ("Martin", "Lise"), ("Zycho", "Zoe")],
        "slip": [("Martim", "Lisa")],
        "swapped": [("Lise", "Martin")],
        "stranger": [("Quorn", "Ilvette")],
    }
    rows = [
        (ipp, family, None, given)
        for ipp, variants in names_by_id.items()
        for family, given in variants
    ]
    facts_df = evidence.facts(
        make_df(spark, model.PATIENTS, rows), make_df(spark, model.ADDRESSES)
    )
    pairs_df = spark.createDataFrame(
        [("many", ipp) for ipp in names_by_id], "ipp_a string, ipp_b string"
    )
    features_df = evidence.with_features(pairs_df, stage(facts_df))
    assert_rows(
        features_df.select(
            "ipp_b", "family_far", "family_distance", "given_distance", "names_swapped"
        ),
        ("many", 0, 0, 0, 0),
        ("slip", 0, round(1 / 6, 12), 0.25, 0),
        ("swapped", 0, 0, 0, 1),
        ("stranger", 1, 1, 1, 0),
    )


def test_proposals_connect_all_accepted_near_duplicate_pairs(
    spark, tables, training, tmp_path
):
    inputs = InputFolder(spark, write_tables(tmp_path, **tables | {model.REVIEWS: []}))
    links = build_one_hop_links(inputs.registry)
    candidates_df = stage(duplicate_pairs_near(spark, inputs.folder))
    ids_df = candidates_df.selectExpr(
        "explode(array(ipp_a, ipp_b)) as ipp_canonique"
    ).distinct()
    facts_df = evidence.get_facts_by_canonical_id(
        ids_df, inputs.patients, inputs.addresses, links
    )
    matcher = Matcher.load(OutputFolder(spark, training[0]).current())
    scored_df = matcher.score(evidence.with_features(candidates_df, facts_df))
    accepted_pairs = (
        scored_df.filter("match_probability > 0.5")
        .filter(~is_likely_twin_or_namesake())
        .collect()
    )

    proposals_df = merge_proposals_learned(spark, inputs.folder, model_dir=training[0])
    groups = brute_force.connected_components(
        proposals_df.select("ipp_a", "ipp_b").collect()
    )
    groups += map(set, get_merge_pairs(inputs.registry).collect())
    assert len(accepted_pairs) > 100
    assert all(
        any({row.ipp_a, row.ipp_b} <= group for group in groups)
        for row in accepted_pairs
    )


@pytest.mark.parametrize("job", [match_model_scores, merge_proposals_learned])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []
