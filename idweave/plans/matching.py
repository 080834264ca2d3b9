"""Train a patient matching model on manual reviews and propose merges."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions.arrays import matching_labels
from idweave.operators.ranking import number_rows
from idweave.plans import evidence, resolution
from idweave.plans.candidates import find_candidates
from idweave.plans.reviews import get_latest_verdicts, with_person_ids
from idweave.sources import filesystem
from idweave.sources.outputs import Run
from idweave.sources.scratch import stage

# Light regularization keeps the coefficients finite when a feature separates the labels perfectly.
_REG_PARAM = 0.001

# Precise enough for ranking, but coarse enough to hide floating-point noise from summation order.
_PROBABILITY_DIGITS = 6


@dataclass(frozen=True)
class Matcher:
    """Logistic regression on the evidence features. Without a model, every pair scores 0.5."""

    model: PipelineModel | None

    @classmethod
    def train(cls, review_features: DataFrame) -> Matcher:
        """Train on the labeled reviews. No model is fitted unless both classes are present."""
        labeled = review_features.filter(F.isnotnull("same_person")).withColumn(
            "label", F.col("same_person").cast("double")
        )
        has_variance = labeled.agg(
            *[
                (F.min(name) != F.max(name)).alias(name)
                for name in ("label", *evidence.FEATURES)
            ]
        ).first()
        if not has_variance["label"]:
            return cls(None)
        # Drop constant features: they carry no signal and would make the equations singular.
        feature_cols = [name for name in evidence.FEATURES if has_variance[name]]
        # With so few features, Newton steps need far fewer passes over the reviews than L-BFGS.
        regression = GeneralizedLinearRegression(family="binomial", regParam=_REG_PARAM)
        assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
        return cls(Pipeline(stages=[assembler, regression]).fit(labeled))

    @classmethod
    def load(cls, run: Run) -> Matcher:
        """Load the matcher saved by a run."""
        location = run.location("matcher", "model")
        return cls(
            PipelineModel.load(location)
            if filesystem.exists(run.spark, location)
            else None
        )

    def save(self, run: Run) -> None:
        """Save the model, if any, with the run so that other pairs can be scored later."""
        if self.model:
            self.model.save(run.location("matcher", "model"))

    def score(self, pair_features: DataFrame) -> DataFrame:
        """Add ``match_probability`` and ``predicted_same`` to pairs with precomputed features."""
        if self.model:
            predictions = self.model.transform(pair_features)
        else:
            predictions = pair_features.withColumn("prediction", F.lit(0.5))
        probability = F.round("prediction", _PROBABILITY_DIGITS)
        return predictions.select(
            *pair_features.columns,
            probability.alias("match_probability"),
            (probability >= 0.5).alias("predicted_same"),
        )


def evaluate(scored_reviews: DataFrame) -> DataFrame:
    """Return one row with the labeled review count, accuracy and area under the ROC curve."""
    is_match = F.col("same_person")
    counts_by_score = (
        scored_reviews.filter(is_match.isNotNull())
        .groupBy("match_probability")
        .agg(
            F.count_if(is_match).cast("double").alias("same"),
            F.count_if(~is_match).cast("double").alias("different"),
            F.count_if(is_match == F.col("predicted_same")).alias("right"),
        )
    )
    # Scores have six decimals, which bounds this unpartitioned window. Ties get half weight.
    cumulative_negatives = F.sum("different").over(Window.orderBy("match_probability"))
    total = F.sum("same") + F.sum("different")
    return counts_by_score.withColumn(
        "outranked", cumulative_negatives - F.col("different") / 2
    ).agg(
        F.coalesce(total.cast("bigint"), F.lit(0)).alias("decided_reviews"),
        F.try_divide(F.sum("right"), total).alias("accuracy"),
        F.try_divide(
            F.sum(F.col("same") * F.col("outranked")),
            F.sum("same") * F.sum("different"),
        ).alias("area_under_roc"),
    )


def is_likely_twin_or_namesake() -> Column:
    """Flag likely twins and namesakes, for whom a false merge costs more than a missed one.

    Twins differ in their first given name and in either sex or their other given names. Namesakes
    differ in their other given names and have no street address in common.
    """
    other_names_differ = F.col("later_given_conflicts") > 0
    is_twin = (F.col("given_conflicts") > 0) & (
        other_names_differ | (F.col("gender_conflicts") > 0)
    )
    return is_twin | (other_names_differ & (F.col("street_agrees") == 0))


def propose_merges(
    matcher: Matcher,
    patients: DataFrame,
    addresses: DataFrame,
    reviews: DataFrame,
    links: DataFrame,
    min_probability: float,
) -> DataFrame:
    """Return candidate pairs scoring above ``min_probability``, ranked by descending probability.

    Each patient is compared using the rows of all their ids. Pairs are excluded if the registry
    already links them, their latest review is a non-match, or they are likely twins or namesakes.
    """
    pair_cols = ["ipp_a", "ipp_b"]
    merged_pairs = links.filter(resolution.is_merged()).select(
        F.least("ipp", "ipp_canonique"), F.greatest("ipp", "ipp_canonique")
    )
    person_reviews = with_person_ids(reviews, links).withColumns(
        {"ipp_a": F.col("person_a"), "ipp_b": F.col("person_b")}
    )
    non_matches = (
        get_latest_verdicts(person_reviews).filter("not same_person").select(*pair_cols)
    )
    candidates = find_candidates(
        patients, addresses, links, stage(non_matches.union(merged_pairs))
    )
    scored = matcher.score(evidence.with_features(candidates.pairs, candidates.facts))

    def get_fact_kinds(outcome: str) -> Column:
        return matching_labels(
            {kind: F.col(f"{kind}_{outcome}") > 0 for kind in evidence.FACT_KINDS}
        )

    is_above_threshold = F.col("match_probability") > min_probability
    proposals = scored.filter(
        is_above_threshold & ~is_likely_twin_or_namesake()
    ).select(
        *pair_cols,
        "match_probability",
        get_fact_kinds("agrees").alias("agrees_on"),
        get_fact_kinds("conflicts").alias("conflicts_on"),
    )
    ranked = number_rows(
        proposals, [], [F.desc("match_probability"), *pair_cols], "review_rank"
    )
    return ranked.select("review_rank", *proposals.columns)
