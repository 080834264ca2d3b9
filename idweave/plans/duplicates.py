"""Detect potential duplicate patients that the registry has not merged.

Patients are matched on three traits: surname key, first given name key and birth date. Patients
with identical traits are grouped and every search runs on the groups, so a thousand copies of one
identity cost no more than one until the groups are expanded into patient pairs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.functions import typos
from idweave.functions.dates import date_digits
from idweave.functions.names import first_given_key
from idweave.functions.text import is_blank, letters_key
from idweave.operators import similarity
from idweave.operators.frames import compute_once
from idweave.operators.graph import connected_components
from idweave.operators.key_sets import KeySet
from idweave.operators.skew import lookup_join, with_slice_counts
from idweave.plans import identities, resolution
from idweave.plans.resolution import is_void
from idweave.sources.scratch import stage

TRAITS = ("family_key", "given_key", "birth_date")

# Up to this block size, pairwise comparison is cheaper than shuffling dozens of signatures per value.
MAX_SMALL_BLOCK_SIZE = 256

# Number of trigrams in a yyyyMMdd date.
DATE_TRIGRAMS = 6


class TraitGroups(NamedTuple):
    """Groups of patients with identical traits, and the members of each group.

    Both DataFrames contain the traits, ``group_id`` (the group's smallest id) and ``group_size``.
    """

    groups: DataFrame
    members: DataFrame


def trait_columns() -> dict[str, Column]:
    """Return the trait expressions for a cleaned row. A placeholder birth date becomes null."""
    return {
        "family_key": letters_key("nom_naissance_norm"),
        "given_key": first_given_key("prenoms_norm"),
        "birth_date": F.when(
            identities.has_real_birth_date(), F.col("date_naissance_norm")
        ),
    }


def with_traits(cleaned: DataFrame) -> DataFrame:
    """Add the trait columns to cleaned rows and drop rows with a missing trait."""
    rows = compute_once(cleaned, **trait_columns())
    return rows.filter(
        ~is_blank("family_key") & ~is_blank("given_key") & F.isnotnull("birth_date")
    )


def comparable_patients(patients: DataFrame, links: DataFrame) -> DataFrame:
    """Return the id, gender and traits of every consolidated person with all three traits."""
    persons = identities.select_person_records(patients, links)
    return with_traits(persons).select("ipp_canonique", "gender_fhir", *TRAITS)


def _aggregate_trait_groups(comparable: DataFrame) -> DataFrame:
    return comparable.groupBy(*TRAITS).agg(
        F.min("ipp_canonique").alias("group_id"), F.count("*").alias("group_size")
    )


def find_exact_duplicates(comparable: DataFrame) -> DataFrame:
    """Return the patients whose traits exactly match another patient's, with their group."""
    comparable = stage(comparable)
    duplicate_groups = _aggregate_trait_groups(comparable).filter("group_size > 1")
    members = lookup_join(comparable, duplicate_groups, TRAITS)
    return members.select("ipp_canonique", "group_id", "group_size", *TRAITS)


def build_trait_groups(comparable: DataFrame) -> TraitGroups:
    """Group the comparable patients by their traits. Most groups have a single member."""
    comparable = stage(comparable)
    groups = stage(_aggregate_trait_groups(comparable))
    members = lookup_join(comparable, groups.filter("group_size > 1"), TRAITS, "left")
    members = members.withColumn("group_id", F.coalesce("group_id", "ipp_canonique"))
    return TraitGroups(groups, members.fillna({"group_size": 1}))


def find_near_duplicate_groups(
    groups: DataFrame, small_block: int = MAX_SMALL_BLOCK_SIZE
) -> DataFrame:
    """Return all group pairs ``(a, b, differs_in)`` that differ only by a typo in one trait.

    The other two traits form the blocking key. Within a large block, only values that share a
    signature are compared, which does not miss any near match.
    """
    trait_values = {
        "family": F.col("family_key"),
        "given": F.col("given_key"),
        "birth_date": date_digits("birth_date"),
    }
    blocking_structs = [
        F.struct(
            F.lit(trait).alias("differs_in"),
            F.concat_ws(
                "|", *[v for name, v in trait_values.items() if name != trait]
            ).alias("block"),
            value.alias("value"),
        )
        for trait, value in trait_values.items()
    ]
    entries = groups.select(
        F.col("group_id").alias("id"), F.inline(F.array(*blocking_structs))
    )
    block_keys = ["differs_in", "block"]
    entries, is_small = (
        with_slice_counts(entries, block_keys, small_block),
        F.col("slices") == 1,
    )

    def select_small_blocks(side: str) -> DataFrame:
        return entries.filter(is_small).select(
            *block_keys, F.struct("id", "value").alias(side)
        )

    value = F.col("value")
    signatures = F.when(
        F.col("differs_in") == "birth_date", typos.date_signatures(value)
    )
    signatures = signatures.otherwise(typos.name_signatures(value))
    hashes = F.transform(signatures, lambda text: F.xxhash64(*block_keys, text)).alias(
        "signature"
    )
    signature_rows = stage(
        entries.filter(~is_small).select("id", *block_keys, "value", hashes)
    )
    candidates = (
        select_small_blocks("a")
        .join(select_small_blocks("b").hint("merge"), block_keys)
        .drop("block")
    )
    if not signature_rows.isEmpty():
        signature_rows = signature_rows.withColumn("signature", F.explode("signature"))
        candidates = candidates.union(
            similarity.find_candidate_pairs(signature_rows)
            .filter("a.differs_in = b.differs_in and a.block = b.block")
            .select(
                "a.differs_in",
                *[F.col(side).dropFields(*block_keys) for side in ("a", "b")],
            )
        )

    value_a = F.col("a.value")
    value_b = F.col("b.value")
    differs_in = F.col("differs_in")
    is_near_match = F.when(
        differs_in == "birth_date", typos.dates_are_near(value_a, value_b)
    ).otherwise(typos.names_are_near(value_a, value_b))
    return (
        candidates.filter(F.when(F.col("a.id") < F.col("b.id"), is_near_match))
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), differs_in)
        .distinct()
    )


def find_similar_groups(groups: DataFrame, threshold: float) -> DataFrame:
    """Return group pairs ``(a, b, similarity)`` with trigram Jaccard similarity >= ``threshold``.

    The trigrams of all traits are pooled, so swapping surname and given name has no effect.
    """
    digits = date_digits("birth_date").alias("digits")
    name_trigrams = F.concat(
        typos.trigrams(F.col("family_key")), typos.trigrams(F.col("given_key"))
    )
    return similarity.jaccard_pairs(
        groups.select(F.col("group_id").alias("id"), "family_key", "given_key", digits),
        threshold,
        anchors=DATE_TRIGRAMS,
        items=F.array_distinct(name_trigrams),
        anchor_items=F.array_distinct(typos.trigrams(F.col("digits"))),
    )


def _expand_to_patient_pairs(
    trait_groups: TraitGroups, group_pairs: DataFrame, intra_group_value: Column
) -> DataFrame:
    """Expand group pairs to patient pairs, adding intra-group pairs with ``intra_group_value``."""
    self_pairs = trait_groups.groups.filter("group_size > 1").select(
        "group_id", "group_id", intra_group_value
    )
    members = trait_groups.members.select(
        F.col("group_id").alias("group"), F.col("ipp_canonique").alias("id")
    )
    pairs = similarity.expand_group_pairs(group_pairs.union(self_pairs), members)
    return pairs.withColumnsRenamed({"a": "ipp_a", "b": "ipp_b"})


def find_near_duplicate_pairs(
    trait_groups: TraitGroups, small_block: int = MAX_SMALL_BLOCK_SIZE
) -> DataFrame:
    """Return all patient pairs whose traits are identical or differ by a typo in one trait."""
    return _expand_to_patient_pairs(
        trait_groups,
        find_near_duplicate_groups(trait_groups.groups, small_block),
        F.lit("none"),
    )


def find_similar_pairs(trait_groups: TraitGroups, threshold: float) -> DataFrame:
    """Return patient pairs with trigram Jaccard similarity >= ``threshold``; may miss a few."""
    return _expand_to_patient_pairs(
        trait_groups, find_similar_groups(trait_groups.groups, threshold), F.lit(1.0)
    )


def match_new_patients(
    records: DataFrame, known_ids: DataFrame, known_patients: DataFrame
) -> DataFrame:
    """Match new ids in the cleaned records to known patients with identical traits.

    ``known_ids`` must be clustered by id and ``known_patients`` by traits; neither is shuffled.
    """
    incoming = stage(
        with_traits(records.filter(F.isnotnull("ipp")))
        .groupBy("ipp", *TRAITS)
        .agg(F.min("file_id").alias("file_id"))
    )
    existing_ids = KeySet.of(incoming.select("ipp")).fetch(known_ids)
    new_patients = stage(lookup_join(incoming, existing_ids, ["ipp"], "left_anti"))
    candidates = KeySet.of(new_patients.select(*TRAITS)).fetch(known_patients)
    return (
        similarity.join_many_to_many(candidates, new_patients, TRAITS, "ipp_canonique")
        .filter(resolution.is_merged())
        .groupBy(
            F.col("ipp").alias("new_ipp"), F.col("ipp_canonique").alias("known_ipp")
        )
        .agg(F.min("file_id").alias("first_file_id"))
    )


def person_clusters(patients: DataFrame, registry: DataFrame) -> DataFrame:
    """Cluster all ids that are transitively connected by merges or near-identical traits.

    Each trait group adds one edge per member to its smallest id, rather than all pairwise edges.
    Blank ids and the catch-all id are excluded because they would link unrelated patients.
    """
    comparable = comparable_patients(patients, resolution.build_one_hop_links(registry))
    trait_groups = build_trait_groups(comparable.filter(~is_void("ipp_canonique")))
    registry_entries = resolution.normalize_registry(registry).select(
        "ipp", "ipp_canonique"
    )
    edges = (
        find_near_duplicate_groups(trait_groups.groups)
        .select("a", "b")
        .union(trait_groups.members.select("ipp_canonique", "group_id"))
        .union(registry_entries.filter(~is_void("ipp") & ~is_void("ipp_canonique")))
    )
    ids = (
        patients.select("ipp")
        .union(
            registry_entries.select(
                F.explode(F.array_distinct(F.array("ipp", "ipp_canonique")))
            )
        )
        .filter(~is_void("ipp"))
        .distinct()
    )
    return ids.join(
        connected_components(edges), F.col("ipp") == F.col("node"), "left"
    ).select(
        "ipp",
        F.coalesce("component", "ipp").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )
