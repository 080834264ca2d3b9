"""Jobs that detect persons with more than one id. None of these jobs applies a merge."""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.plans import (
    addresses,
    backtest,
    duplicates,
    evidence,
    match_weights,
    matching,
    registry,
)
from idweave.plans.matching import Matcher
from idweave.plans.resolution import build_one_hop_links
from idweave.plans.reviews import HOLD, MERGE, build_merge_plan, find_unapplied_verdicts
from idweave.sources.inputs import InputFolder
from idweave.sources.outputs import OutputFolder
from idweave.sources.scratch import stage

__all__ = [
    "duplicate_groups_exact",
    "duplicate_pairs_near",
    "duplicate_search_backtest",
    "similar_identities_approx",
    "person_clusters",
    "match_weights_unsupervised",
    "match_model_scores",
    "unapplied_reviews",
    "review_merge_plan",
    "merge_proposals_learned",
]

log = logging.getLogger(__name__)


def _load_comparable_patients(tables: InputFolder) -> DataFrame:
    return duplicates.comparable_patients(
        tables.patients, build_one_hop_links(tables.registry)
    )


def _load_reviews_with_features(tables: InputFolder) -> DataFrame:
    ids = tables.reviews.select(
        F.explode(F.array("ipp_a", "ipp_b")).alias("ipp")
    ).distinct()
    patient_facts = evidence.get_facts_by_source_id(
        ids, tables.patients, tables.addresses
    )
    return stage(evidence.with_features(tables.reviews, patient_facts))


def _load_person_links(tables: InputFolder) -> DataFrame:
    return stage(registry.build_person_links(tables.registry))


def duplicate_groups_exact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group the patients who share surname, first given name and birth date."""
    return duplicates.find_exact_duplicates(
        _load_comparable_patients(InputFolder(spark, input_dir))
    )


def duplicate_pairs_near(spark: SparkSession, input_dir: str) -> DataFrame:
    """List all pairs that match on surname, first given name and birth date except for one typo."""
    patients = _load_comparable_patients(InputFolder(spark, input_dir))
    return duplicates.find_near_duplicate_pairs(duplicates.build_trait_groups(patients))


def duplicate_search_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure near-duplicate search precision and recall against merges and manual reviews.

    The search runs without the registry. Returns one row per trait on which a matched pair may
    differ, one for known pairs the search missed, and one for known pairs with a missing trait.
    """
    tables = InputFolder(spark, input_dir)
    return backtest.evaluate_search(
        tables.patients, tables.reviews, _load_person_links(tables)
    )


def similar_identities_approx(
    spark: SparkSession, input_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Run an approximate similarity search on identities, for when no single field is reliable.

    Similarity scores are exact, but about 3% of pairs right at the threshold may be missed.
    Whether a pair is missed depends only on its two patients, not on the rest of the table.
    """
    patients = _load_comparable_patients(InputFolder(spark, input_dir))
    return duplicates.find_similar_pairs(
        duplicates.build_trait_groups(patients), threshold
    )


def person_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster ids connected by merges or near-identical traits for manual review."""
    tables = InputFolder(spark, input_dir)
    return duplicates.person_clusters(tables.patients, tables.registry)


def match_weights_unsupervised(
    spark: SparkSession, input_dir: str, *, iterations: int = 50
) -> DataFrame:
    """Estimate match weights for name, gender and postcode agreement from unlabelled pairs."""
    tables = InputFolder(spark, input_dir)
    current_addresses = addresses.current_addresses(
        tables.addresses, build_one_hop_links(tables.registry)
    )
    return match_weights.learn_weights(
        _load_comparable_patients(tables), current_addresses, iterations
    )


def match_model_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    train_before: datetime.date = datetime.date(2023, 1, 1),
) -> DataFrame:
    """Train a matcher on manual reviews dated before ``train_before`` and score the later ones.

    The run contains the model, the scores and the evaluation metrics (accuracy and ROC AUC).
    """
    reviews = _load_reviews_with_features(InputFolder(spark, input_dir))
    is_train = F.col("reviewed_at").cast("date") < F.lit(train_before)
    matcher = Matcher.train(reviews.filter(is_train))
    predictions = matcher.score(reviews.filter(~is_train)).select(
        "review_id",
        "ipp_a",
        "ipp_b",
        "match_probability",
        "predicted_same",
        "same_person",
    )
    with OutputFolder(spark, output_dir).new_run() as run:
        matcher.save(run)
        scores = run.write("scores", predictions)
        metrics = run.write("metrics", matching.evaluate(scores))
        log.info("Matcher on the later reviews: %s", metrics.first().asDict())
        return scores.drop("same_person")


def unapplied_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """List confirmed matches that were never merged and confirmed non-matches still merged."""
    tables = InputFolder(spark, input_dir)
    return find_unapplied_verdicts(tables.reviews, _load_person_links(tables))


def review_merge_plan(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a registry merge plan from confirmed duplicates, with one surviving id per group.

    The run contains the ``planned_merges`` and the ``held_groups``, which have conflicting
    verdicts and need another review. The registry itself is not modified.
    """
    tables = InputFolder(spark, input_dir)
    plan = stage(build_merge_plan(tables.reviews, _load_person_links(tables)))
    action = F.col("action")
    merges = plan.filter(action == MERGE).select("ipp_canonique", "survivor_ipp")
    with OutputFolder(spark, output_dir).new_run() as run:
        run.write("planned_merges", merges.toDF("ipp", "ipp_principal"))
        run.write("held_groups", plan.filter(action == HOLD))
    return plan


def merge_proposals_learned(
    spark: SparkSession,
    input_dir: str,
    *,
    model_dir: str = "",
    min_probability: float = 0.5,
) -> DataFrame:
    """Propose likely merges using a trained matcher, ranked for review and with match reasons.

    The matcher is trained on all labelled reviews, unless ``model_dir`` points to the output
    folder of a previous training run.
    """
    tables = InputFolder(spark, input_dir)
    if model_dir:
        matcher = Matcher.load(OutputFolder(spark, model_dir).current())
    else:
        matcher = Matcher.train(_load_reviews_with_features(tables))
    links = stage(build_one_hop_links(tables.registry))
    return matching.propose_merges(
        matcher,
        tables.patients,
        tables.addresses,
        tables.reviews,
        links,
        min_probability,
    )
