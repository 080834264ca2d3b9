"""Derive manual review verdicts and plan the registry changes needed to apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.operators.graph import connected_components
from idweave.operators.ranking import first_per_key
from idweave.operators.skew import lookup_join, with_group_totals
from idweave.plans.identities import is_not_active
from idweave.plans.resolution import is_void, is_merged
from idweave.sources.scratch import stage

KEEP, MERGE, HOLD = "keep", "merge", "hold"


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest decided review for each pair of distinct ids, with ``ipp_a < ipp_b``.

    Placeholder ids do not identify a single person, so verdicts on them are ignored.
    """
    ordered_ids = {
        "ipp_a": F.least("ipp_a", "ipp_b"),
        "ipp_b": F.greatest("ipp_a", "ipp_b"),
    }
    decided = reviews.filter(
        F.isnotnull("same_person") & ~is_void("ipp_a") & ~is_void("ipp_b")
    )
    pairs = decided.filter("ipp_a != ipp_b").withColumns(ordered_ids)
    return first_per_key(
        pairs, list(ordered_ids), [F.desc("reviewed_at"), F.desc("review_id")]
    )


def join_lookup_to_pairs(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join the lookup on ``<key>_a`` and ``<key>_b``, where ``<key>`` is its first column."""
    for side in ("a", "b"):
        join_key, *value_columns = (f"{name}_{side}" for name in lookup.columns)
        pairs = lookup_join(
            stage(pairs), lookup.toDF(join_key, *value_columns), [join_key], "left"
        )
    return pairs


def with_person_ids(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``person_a`` and ``person_b``, the canonical ids for the two sides of each pair."""
    merged_ids = links.filter(is_merged()).select(
        "ipp", F.col("ipp_canonique").alias("person")
    )
    return join_lookup_to_pairs(pairs, merged_ids).withColumns(
        {
            f"person_{side}": F.coalesce(f"person_{side}", f"ipp_{side}")
            for side in ("a", "b")
        }
    )


def find_unapplied_verdicts(reviews: DataFrame, person_links: DataFrame) -> DataFrame:
    """Return pairs whose latest verdict contradicts the registry, with the corrective action."""
    is_same_person = F.col("same_person")
    action = F.when(is_same_person, MERGE).otherwise("split").alias("action")
    return (
        with_person_ids(get_latest_verdicts(reviews), person_links)
        .filter(is_same_person != (F.col("person_a") == F.col("person_b")))
        .select("ipp_a", "ipp_b", action, "review_id", "reviewed_at")
    )


def build_merge_plan(reviews: DataFrame, person_links: DataFrame) -> DataFrame:
    """Group persons transitively by "same person" verdicts and return one row per group member.

    A group's survivor is its smallest active id, or its smallest id if none is active. A
    "different persons" verdict within a group puts the whole group on hold, so the plan never
    merges such a pair.
    """
    verdicts = stage(with_person_ids(get_latest_verdicts(reviews), person_links))
    edges = verdicts.filter("same_person").select("person_a", "person_b").toDF("a", "b")
    statuses = person_links.select(F.col("ipp").alias("node"), "statut_nettoye")
    members = stage(connected_components(edges).join(statuses, "node", "left"))

    components = members.select(F.col("node").alias("person"), "component")
    conflicts = (
        join_lookup_to_pairs(verdicts.filter("not same_person"), components)
        .filter("component_a = component_b")
        .groupBy(F.col("component_a").alias("component"))
        .agg(F.min("review_id").alias("conflict_review_id"))
    )
    flagged_members = stage(
        lookup_join(members, stage(conflicts), ["component"], "left")
    )
    survivor = F.min_by("node", F.struct(is_not_active(), "node"))
    action = (
        F.when(F.isnotnull("conflict_review_id"), HOLD)
        .when(F.col("node") == F.col("survivor_ipp"), KEEP)
        .otherwise(MERGE)
    )
    return with_group_totals(
        flagged_members, ["component"], survivor_ipp=survivor
    ).select(
        F.col("node").alias("ipp_canonique"),
        "survivor_ipp",
        F.col("size").alias("group_size"),
        action.alias("action"),
        "conflict_review_id",
    )
