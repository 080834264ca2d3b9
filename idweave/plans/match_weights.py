"""Unsupervised estimation of per-field match weights for record linkage.

Implements the Fellegi-Sunter (1969) model, fitted by expectation-maximisation (EM). The model needs
only the pair count for each agreement pattern, which is computed without materializing the pairs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.functions.codes import UNKNOWN_GENDER
from idweave.functions.postal import postcode_key
from idweave.operators.skew import rows_per_slice, split_off_hot_keys
from idweave.sources.scratch import stage

FIELDS = ("family_key", "given_key", "gender_fhir", "postal_code")

WEIGHTS_SCHEMA = (
    "field_name string, m_probability double, u_probability double, match_share double, "
    "pair_count bigint"
)

# Clip probabilities away from 0 and 1 so that no single field can override all the others.
_PROBABILITY_BOUNDS = (0.000001, 0.999999)

AgreementPattern = tuple[bool, ...]


class MatchWeights(NamedTuple):
    """Per-field agreement probabilities for matches (``m``) and non-matches (``u``)."""

    m: np.ndarray
    u: np.ndarray
    match_share: float


def _compute_group_sizes(
    df: DataFrame,
    blocking_key: str,
    fields: Sequence[str],
    subsets: Sequence[AgreementPattern],
) -> DataFrame:
    """Group each block by every field subset and return each group's subset index and size."""
    subset, group_cols = F.col("subset"), []
    exploded = df.withColumn("subset", F.explode(F.lit(list(range(len(subsets))))))
    for field, mask in zip(fields, zip(*subsets)):
        is_used = subset.isin([index for index, used in enumerate(mask) if used])
        exploded = exploded.filter(~is_used | F.isnotnull(field))
        group_cols.append(F.when(is_used, F.col(field)))
    groups = exploded.groupBy(blocking_key, subset, *group_cols).agg(
        F.count("*").alias("size")
    )
    return groups.select(subset, "size")


def count_agreement_patterns(
    df: DataFrame, blocking_key: str, fields: Sequence[str]
) -> dict[AgreementPattern, int]:
    """Count the within-block row pairs that agree on exactly each subset of the fields.

    A group of n rows with equal values in some fields contains n(n-1)/2 pairs that agree on at
    least those fields; inclusion-exclusion then gives the exact counts. Nulls never agree. Rows are
    shuffled once by blocking key and grouped by every subset within their partition; only the
    groups of hot blocks are shuffled. Only one count per subset is collected to the driver.
    """
    subsets = list(product((False, True), repeat=len(fields)))
    df = stage(df.select(blocking_key, *fields))
    regular_df, hot_df = split_off_hot_keys(df, [blocking_key])
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, df.count() // rows_per_slice(df))
    groups = _compute_group_sizes(
        regular_df.repartition(num_partitions, blocking_key),
        blocking_key,
        fields,
        subsets,
    )
    if hot_df is not None:
        groups = groups.union(
            _compute_group_sizes(hot_df, blocking_key, fields, subsets)
        )
    size = F.col("size").cast("decimal(19, 0)")
    totals = groups.filter("size > 1").groupBy("subset").agg(F.sum(size * (size - 1)))
    inclusive_counts = {
        subsets[index]: int(ordered_pairs) // 2
        for index, ordered_pairs in totals.collect()
    }
    return {
        subset: sum(
            (-1) ** (sum(superset) - sum(subset)) * pair_count
            for superset, pair_count in inclusive_counts.items()
            if all(
                in_superset or not in_subset
                for in_superset, in_subset in zip(superset, subset)
            )
        )
        for subset in subsets
    }


def fit(counts: Mapping[AgreementPattern, int], iterations: int) -> MatchWeights:
    """Fit weights to the pattern counts by EM, starting at m = 0.9, u = 0.1 and 10% matches."""
    patterns = np.array(list(counts))
    pair_counts = np.array(list(counts.values()), dtype=float)
    m = np.full(patterns.shape[1], 0.9)
    u = np.full(patterns.shape[1], 0.1)
    match_share = 0.1
    for _ in range(iterations):
        p_match = match_share * np.where(patterns, m, 1 - m).prod(axis=1)
        p_non_match = (1 - match_share) * np.where(patterns, u, 1 - u).prod(axis=1)
        matches = pair_counts * p_match / (p_match + p_non_match)
        non_matches = pair_counts * p_non_match / (p_match + p_non_match)
        m = np.clip(matches @ patterns / matches.sum(), *_PROBABILITY_BOUNDS)
        u = np.clip(non_matches @ patterns / non_matches.sum(), *_PROBABILITY_BOUNDS)
        match_share = float(
            np.clip(matches.sum() / pair_counts.sum(), *_PROBABILITY_BOUNDS)
        )
    return MatchWeights(m, u, match_share)


def learn_weights(
    comparable: DataFrame, current_addresses: DataFrame, iterations: int
) -> DataFrame:
    """Estimate match weights for ``FIELDS`` over all patient pairs, blocking on birth date."""
    df = comparable.join(current_addresses, "ipp_canonique", "left").withColumns(
        {
            "gender_fhir": F.nullif("gender_fhir", F.lit(UNKNOWN_GENDER)),
            "postal_code": postcode_key("code_postal"),
        }
    )
    counts = count_agreement_patterns(df, "birth_date", FIELDS)
    weight_rows = []
    if pair_count := sum(counts.values()):
        weights = fit(counts, iterations)
        weight_rows = [
            (field, m, u, weights.match_share, pair_count)
            for field, m, u in zip(FIELDS, weights.m.tolist(), weights.u.tolist())
        ]
    return df.sparkSession.createDataFrame(weight_rows, WEIGHTS_SCHEMA)
