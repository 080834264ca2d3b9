"""Derive the current state, merge chains and conflicts of the id registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions.arrays import matching_labels
from idweave.functions.codes import DEPRECATED, known_status
from idweave.functions.dates import latest_first, parse_date
from idweave.operators.graph import follow_pointers
from idweave.operators.skew import lookup_join
from idweave.plans import identities
from idweave.plans.resolution import (
    is_void,
    is_merged,
    get_merge_pairs,
    normalize_registry,
)
from idweave.sources.scratch import stage

# Cleaned fields on which both ids of a merge should agree, mapped to their conflict flag columns.
MERGE_TRAITS = {
    "nom_naissance_norm": "surname_conflict",
    "date_naissance_norm": "birth_conflict",
    "gender_fhir": "gender_conflict",
}


def get_current_state(registry: DataFrame) -> DataFrame:
    """Return the latest entry for each id, so a later active entry reverts an earlier merge."""
    entries = normalize_registry(registry.filter(F.isnotnull("ipp"))).withColumn(
        "date_modification", parse_date("date_modification")
    )
    sort_key = F.struct(
        latest_first("date_modification"),
        "ipp_canonique",
        F.isnull("statut_nettoye"),
        "statut_nettoye",
        "date_modification",
    )
    latest = entries.groupBy("ipp").agg(
        F.min(sort_key).alias("entry"), F.count("*").alias("registry_rows")
    )
    return latest.select(
        "ipp",
        "entry.ipp_canonique",
        "entry.statut_nettoye",
        "entry.date_modification",
        "registry_rows",
    )


def _follow_merge_chains(state: DataFrame) -> DataFrame:
    edges = state.filter(is_merged()).select(
        F.col("ipp").alias("node"), F.col("ipp_canonique").alias("target")
    )
    return follow_pointers(edges).withColumnRenamed("node", "ipp")


def resolve_final_ids(registry: DataFrame) -> DataFrame:
    """Return the final id, hop count and outcome of each id's merge chain.

    A chain is ``resolved`` if it ends at a registered id and ``dangling`` if it ends at an unknown
    one. A chain that enters a cycle is marked ``cycle`` and ends at the cycle's smallest id.
    """
    state = stage(get_current_state(registry).select("ipp", "ipp_canonique"))
    registered = state.select(
        F.col("ipp").alias("target"), F.lit(True).alias("registered")
    )
    chains = lookup_join(_follow_merge_chains(state), registered, ["target"], "left")
    outcome = F.when(F.col("loops"), "cycle").when(F.col("registered"), "resolved")
    merged = chains.select(
        "ipp",
        F.col("target").alias("final_ipp"),
        F.col("hops").cast("int"),
        outcome.otherwise("dangling").alias("outcome"),
    )
    unmerged = state.filter(~is_merged()).select(
        "ipp", "ipp", F.lit(0), F.lit("resolved")
    )
    return merged.union(unmerged)


def build_transitive_links(registry: DataFrame) -> DataFrame:
    """Build one link per registered id to the end of its chain, keeping its own current status."""
    return _link_to_chain_ends(get_current_state(registry)).drop("date_modification")


def build_person_links(registry: DataFrame) -> DataFrame:
    """Like :func:`build_transitive_links`, but link to person ids and keep ``date_modification``.

    Placeholder ids do not identify a person: they get no link, and chains stop just before them.
    This prevents the catch-all id from linking unrelated patients or replacing a real patient's id.
    """
    target = F.when(is_void("ipp_canonique"), F.col("ipp")).otherwise(
        F.col("ipp_canonique")
    )
    state = get_current_state(registry.filter(~is_void("ipp"))).withColumn(
        "ipp_canonique", target
    )
    return _link_to_chain_ends(state)


def _link_to_chain_ends(state: DataFrame) -> DataFrame:
    state = stage(state.drop("registry_rows"))
    return state.join(_follow_merge_chains(state), "ipp", "left").select(
        "ipp",
        F.coalesce("target", "ipp").alias("ipp_canonique"),
        "statut_nettoye",
        F.lit(1).cast("bigint").alias("listings"),
        "date_modification",
    )


def find_conflicts(registry: DataFrame) -> DataFrame:
    """List each id's registry issues that can split a patient across ids or orphan rows."""
    entries = normalize_registry(registry.filter(F.isnotnull("ipp")))
    is_deprecated = F.col("statut_nettoye").eqNullSafe(DEPRECATED)
    principal = F.col("principal")
    entry_checks = {
        "several_targets": F.min("ipp_canonique") != F.max("ipp_canonique"),
        "no_target": F.bool_or(is_deprecated & principal.isNull()),
        "self_target": F.bool_or(is_deprecated & (principal == F.col("ipp"))),
        "ignored_target": F.bool_or(~is_deprecated & principal.isNotNull()),
        "unknown_status": F.bool_or(known_status("statut").isNull()),
    }
    entry_issues = entries.groupBy("ipp").agg(
        matching_labels(entry_checks).alias("issues")
    )

    targets = entries.groupBy(F.col("ipp").alias("ipp_canonique")).agg(
        F.bool_or(is_deprecated).alias("deprecated")
    )
    target_checks = {
        "unknown_target": F.bool_or(F.isnull("deprecated")),
        "deprecated_target": F.bool_or("deprecated"),
    }
    target_issues = (
        lookup_join(entries.filter(is_merged()), targets, ["ipp_canonique"], "left")
        .groupBy("ipp")
        .agg(matching_labels(target_checks).alias("issues"))
    )
    return entry_issues.unionByName(target_issues).select(
        "ipp", F.explode("issues").alias("issue")
    )


def find_trait_conflicts(patients: DataFrame, registry: DataFrame) -> DataFrame:
    """Find merges where both ids have values for a trait but none in common."""
    pairs = stage(get_merge_pairs(registry))
    merged_ids = pairs.select(
        F.explode(F.array("ipp", "ipp_canonique")).alias("ipp")
    ).distinct()
    cleaned = identities.clean_patients(
        lookup_join(patients, merged_ids, ["ipp"], "left_semi")
    )
    trait_values = stage(
        identities.get_distinct_field_values(cleaned, "ipp", tuple(MERGE_TRAITS))
    )
    target_values = trait_values.withColumnRenamed("ipp", "ipp_canonique")

    # Look up each source id's values on the target to avoid a many-to-many join of patient rows.
    join_keys = ["ipp_canonique", "field_name"]
    target_traits = target_values.select(*join_keys).distinct()
    compared = stage(lookup_join(trait_values, pairs, ["ipp"]))
    compared = stage(lookup_join(compared, target_traits, join_keys, "left_semi"))
    compared = lookup_join(
        compared,
        target_values.withColumn("shared", F.lit(True)),
        [*join_keys, "value"],
        "left",
    )
    flags = [
        F.bool_and(F.when(F.col("field_name") == field, F.isnull("shared")))
        .eqNullSafe(True)
        .alias(flag)
        for field, flag in MERGE_TRAITS.items()
    ]
    flagged = compared.groupBy("ipp", "ipp_canonique").agg(*flags)
    return flagged.filter(F.greatest(*MERGE_TRAITS.values())).withColumnRenamed(
        "ipp", "ipp_source"
    )


def count_merges_by_month(registry: DataFrame) -> DataFrame:
    """Count the merges still in effect by modification month, with a running total."""
    monthly_counts = (
        get_current_state(registry)
        .filter(is_merged())
        .groupBy(F.trunc("date_modification", "month").alias("month_start"))
        .agg(
            F.count("*").alias("merged_ids"),
            F.count_distinct("ipp_canonique").alias("principal_ids"),
        )
    )
    # The aggregation leaves one row per month, so the window partition stays small.
    has_date = F.isnotnull("month_start")
    running_total = F.sum("merged_ids").over(
        Window.partitionBy(has_date).orderBy("month_start")
    )
    return monthly_counts.withColumn("merged_to_date", F.when(has_date, running_total))
