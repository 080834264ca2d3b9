"""Backtest the duplicate search against known duplicates.

The search runs without the registry. A pair of ids is labelled by its latest review verdict or, if
it has none, as a match when merges connect the two. Only reviewed pairs are materialized: the rest
are counted from group sizes, avoiding quadratic growth for a person or name with many ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions.arrays import string_array
from idweave.operators.frames import union_all
from idweave.operators.skew import lookup_join
from idweave.plans import duplicates, resolution
from idweave.plans.reviews import join_lookup_to_pairs, get_latest_verdicts
from idweave.sources.scratch import stage

EQUAL = "none"
NOT_COMPARABLE = "not_comparable"
MISSED = "missed"

# Outcomes for pairs found by the search, named after the trait that differs.
FOUND_OUTCOMES = (EQUAL, "family", "given", "birth_date")

_COUNT_COLUMNS = ("found", "same_pairs", "different_pairs")


def evaluate_search(
    patients: DataFrame, reviews: DataFrame, person_links: DataFrame
) -> DataFrame:
    """Compute labelled pair counts, precision and recall share for each search outcome."""
    patients = patients.filter(~resolution.is_void("ipp"))
    empty_links = person_links.limit(0)
    groups, members = duplicates.build_trait_groups(
        duplicates.comparable_patients(patients, empty_links)
    )
    near_matches = stage(
        duplicates.find_near_duplicate_groups(groups).toDF(
            "group_a", "group_b", "differs_in"
        )
    )
    id_lookup = stage(
        resolution.resolve_patient_ids(patients, person_links)
        .select("ipp", F.col("ipp_canonique").alias("person"))
        .join(
            members.select("ipp_canonique", "group_id").toDF("ipp", "group"),
            "ipp",
            "left",
        )
    )

    all_outcomes = F.explode(string_array([*FOUND_OUTCOMES, NOT_COMPARABLE, MISSED]))
    partial_counts = [
        _outcome_counts(patients.sparkSession.range(1), all_outcomes),
        *_count_found_pairs(groups, near_matches),
        *_count_merged_pairs(id_lookup, near_matches),
        _count_reviewed_pairs(reviews, id_lookup, near_matches),
    ]
    totals = (
        union_all(partial_counts)
        .groupBy("outcome")
        .agg(*[F.sum(c).alias(c) for c in _COUNT_COLUMNS])
    )
    same_pairs = F.col("same_pairs")
    is_found = F.col("outcome").isin(*FOUND_OUTCOMES)
    labelled_pairs = same_pairs + F.col("different_pairs")
    return totals.select(
        "outcome",
        "same_pairs",
        "different_pairs",
        F.when(is_found, F.col("found") - labelled_pairs).alias("unlabelled_pairs"),
        F.when(is_found, F.try_divide(same_pairs, labelled_pairs)).alias(
            "pair_precision"
        ),
        # An unpartitioned window is safe here because only six rows remain.
        F.try_divide(same_pairs, F.sum(same_pairs).over(Window.partitionBy())).alias(
            "recall_share"
        ),
    )


def _outcome_counts(
    df: DataFrame, outcome: Column | str, **counts: Column
) -> DataFrame:
    """Return each row's contribution to an outcome's totals. Omitted counts default to zero."""
    count_columns = [
        counts.get(name, F.lit(0)).cast("bigint").alias(name) for name in _COUNT_COLUMNS
    ]
    return df.select(F.lit(outcome).alias("outcome"), *count_columns)


def _pair_count(size_column: str) -> Column:
    return F.shiftright(F.col(size_column) * (F.col(size_column) - 1), 1)


def _count_found_pairs(groups: DataFrame, near_matches: DataFrame) -> list[DataFrame]:
    sizes = groups.select("group_id", "group_size").toDF("group", "size")
    cross_group_pairs = F.col("size_a") * F.col("size_b")
    return [
        _outcome_counts(sizes, EQUAL, found=_pair_count("size")),
        _outcome_counts(
            join_lookup_to_pairs(near_matches, sizes),
            F.col("differs_in"),
            found=cross_group_pairs,
        ),
    ]


def _count_merged_pairs(
    id_lookup: DataFrame, near_matches: DataFrame
) -> list[DataFrame]:
    """Count merged pairs by outcome. Missed pairs are all comparable pairs minus those found."""
    person_counts = id_lookup.groupBy("person").agg(
        F.count("*").alias("ids"), F.count("group").alias("usable")
    )
    group_counts = stage(id_lookup.dropna().groupBy("group", "person").count())
    left_counts = stage(
        lookup_join(
            group_counts.toDF("group_a", "person", "in_a"), near_matches, ["group_a"]
        )
    )
    cross_group = left_counts.join(
        group_counts.toDF("group_b", "person", "in_b"), ["group_b", "person"]
    )
    found = cross_group.select(
        "differs_in", (F.col("in_a") * F.col("in_b")).alias("pairs")
    )
    found = found.union(group_counts.select(F.lit(EQUAL), _pair_count("count")))
    return [
        _outcome_counts(
            person_counts,
            NOT_COMPARABLE,
            same_pairs=_pair_count("ids") - _pair_count("usable"),
        ),
        _outcome_counts(person_counts, MISSED, same_pairs=_pair_count("usable")),
        _outcome_counts(found, MISSED, same_pairs=-F.col("pairs")),
        _outcome_counts(found, F.col("differs_in"), same_pairs=F.col("pairs")),
    ]


def _count_reviewed_pairs(
    reviews: DataFrame, id_lookup: DataFrame, near_matches: DataFrame
) -> DataFrame:
    """Count reviewed pairs of known patient ids, overriding merge-derived labels with verdicts."""
    reviewed = join_lookup_to_pairs(get_latest_verdicts(reviews), id_lookup)
    ordered_pairs = reviewed.dropna(subset=["person_a", "person_b"]).withColumns(
        {
            "comparable": F.isnotnull("group_a") & F.isnotnull("group_b"),
            "group_a": F.least("group_a", "group_b"),
            "group_b": F.greatest("group_a", "group_b"),
        }
    )
    outcome = (
        F.when(~F.col("comparable"), NOT_COMPARABLE)
        .when(F.col("group_a") == F.col("group_b"), EQUAL)
        .otherwise(F.coalesce("differs_in", F.lit(MISSED)))
    )
    is_same_person = F.col("same_person")
    is_merged = F.col("person_a") == F.col("person_b")
    return _outcome_counts(
        lookup_join(stage(ordered_pairs), near_matches, ["group_a", "group_b"], "left"),
        outcome,
        same_pairs=is_same_person.cast("int") - is_merged.cast("int"),
        different_pairs=~is_same_person,
    )
