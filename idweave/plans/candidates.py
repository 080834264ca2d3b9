"""Generate candidate pairs of consolidated patients for the matcher.

Each patient gets several blocking keys: a name pair plus birth date, regardless of location, and
the name pair alone for each postcode where the patient has lived. A name pair is the first given
name and either surname, unordered, so duplicates are still found despite a married name, swapped
names or a missing birth date.

Patients with identical evidence are paired only with a representative, the one with the smallest
id: n copies of an identity yield the n - 1 merges needed to link them. Patients with different
evidence are all paired if they share a location and their keys are equal or one typo apart, so a
namesake or twin cannot prevent two duplicates from being compared.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.functions.dates import iso_date
from idweave.functions.postal import postcode_key
from idweave.functions.text import is_blank, letters_key
from idweave.operators.similarity import join_many_to_many
from idweave.operators.skew import lookup_join, bloom_filter_join, with_group_totals
from idweave.plans import duplicates, evidence, identities, resolution
from idweave.sources.scratch import stage

_ANY_LOCATION = ""
_SURNAME_COLUMNS = ("family_key", "usual_key")


class Candidates(NamedTuple):
    """The distinct pairs of canonical ids, with ``ipp_a < ipp_b``, and the facts for those ids."""

    pairs: DataFrame
    facts: DataFrame


def _names_key(surname: str) -> Column:
    names = F.concat_ws(
        "|", F.least(surname, "given_key"), F.greatest(surname, "given_key")
    )
    return F.when(~is_blank(surname) & ~is_blank("given_key"), names)


def _full_key(surname: str) -> Column:
    return F.concat(_names_key(surname), F.lit("|"), iso_date("birth_date"))


def _build_blocking_keys(
    persons: DataFrame, addresses: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each person's blocking keys as ``(ipp_canonique, place, key)`` rows."""

    def explode_keys(df: DataFrame, *keys: Column) -> DataFrame:
        key = F.explode(F.array_distinct(F.array(*keys))).alias("key")
        return df.select("ipp_canonique", "place", key).dropna()

    postcodes = resolution.remap_to_canonical_ids(
        addresses.select("ipp", "code_postal"), links
    ).select("ipp_canonique", postcode_key("code_postal").alias("place"))
    names = persons.drop("birth_date")
    names_by_postcode = lookup_join(
        postcodes.filter(identities.has_person_id()), names, ["ipp_canonique"]
    )
    global_keys = explode_keys(
        persons.withColumn("place", F.lit(_ANY_LOCATION)),
        *map(_full_key, _SURNAME_COLUMNS),
    )
    return explode_keys(
        names_by_postcode.distinct(), *map(_names_key, _SURNAME_COLUMNS)
    ).union(global_keys)


def _expand_partner_keys(blocking_keys: DataFrame, persons: DataFrame) -> DataFrame:
    """Return the blocking key rows that may have a match, once per possible ``partner_key``.

    Exact and near matches are symmetric, so the result covers both sides of every pair.
    """
    # Nearly all blocks are singletons, so count by hash to shuffle only an eight-byte key per row.
    hashed = blocking_keys.withColumn("listing", F.xxhash64("key", "place"))
    shared_hashes = stage(
        hashed.groupBy("listing").count().filter("count > 1").drop("count")
    )
    exact_matches = bloom_filter_join(hashed, shared_hashes, ["listing"]).drop(
        "listing"
    )
    exact_matches = exact_matches.withColumn("partner_key", F.col("key"))
    groups = persons.select(
        *duplicates.TRAITS, _full_key("family_key").alias("group_id")
    )
    near_matches = duplicates.find_near_duplicate_groups(
        stage(groups.dropna().distinct())
    )
    symmetric_pairs = F.stack(F.lit(2), "a", "b", "b", "a").alias("key", "partner_key")
    return exact_matches.unionByName(
        bloom_filter_join(
            blocking_keys, stage(near_matches.select(symmetric_pairs)), ["key"]
        )
    )


def _find_representatives(
    persons: DataFrame, facts: DataFrame, decided_pairs: DataFrame
) -> DataFrame:
    """Map each patient to the smallest id with equal keys and facts, as ``(first, ipp_canonique)``.

    A patient in a decided pair is not grouped, since the decision does not apply to its copies.
    """
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), "kind", "value")) for seed in range(2)]
    fact_digests = (
        facts.groupBy("ipp").agg(F.array(*digests)).toDF("ipp_canonique", "digest")
    )
    decided_ids = decided_pairs.select(
        F.explode(F.array("ipp_a", "ipp_b")).alias("alone")
    ).distinct()
    enriched = persons.join(fact_digests, "ipp_canonique").join(
        decided_ids, F.col("alone") == F.col("ipp_canonique"), "left"
    )
    profile = F.to_json(F.struct(*enriched.drop("ipp_canonique").columns))
    profiles = stage(enriched.select("ipp_canonique", profile.alias("profile")))
    grouped = with_group_totals(profiles, ["profile"], first=F.min("ipp_canonique"))
    return grouped.select("first", "ipp_canonique")


def find_candidates(
    patients: DataFrame,
    addresses: DataFrame,
    links: DataFrame,
    decided_pairs: DataFrame,
) -> Candidates:
    """Return the pairs to score, excluding ``decided_pairs``, which must have ``ipp_a < ipp_b``."""
    keys = duplicates.trait_columns() | {"usual_key": letters_key("nom_usuel")}
    records = identities.select_person_records(patients, links)
    persons = stage(records.withColumns(keys).select("ipp_canonique", *keys))
    probe_keys = stage(
        _expand_partner_keys(
            stage(_build_blocking_keys(persons, addresses, links)), persons
        )
    )
    candidate_ids = stage(probe_keys.select("ipp_canonique").distinct())
    facts = evidence.get_facts_by_canonical_id(
        candidate_ids, patients, addresses, links
    )

    representatives = stage(_find_representatives(persons, facts, decided_pairs))
    representative_ids = representatives.filter("first = ipp_canonique").drop("first")
    probe_keys = stage(probe_keys.join(representative_ids, "ipp_canonique"))
    join_keys = ["partner_key", "place"]
    partners = (
        probe_keys.select("key", "place", "ipp_canonique")
        .distinct()
        .toDF(*join_keys, "partner")
    )
    matches = join_many_to_many(probe_keys, partners, join_keys, "ipp_canonique")
    pairs = representatives.union(matches.select("ipp_canonique", "partner")).toDF(
        "ipp_a", "ipp_b"
    )
    pairs = pairs.filter("ipp_a < ipp_b").distinct()
    return Candidates(pairs.join(decided_pairs, pairs.columns, "anti"), facts)
