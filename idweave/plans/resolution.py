"""Resolve source ids (``ipp``) to canonical patient ids (``ipp_canonique``).

A *links* table maps each registered id to its canonical id. It has the columns ``ipp``,
``ipp_canonique``, ``statut_nettoye`` and ``listings``, the number of registry rows for that link.
Storing a count instead of the duplicate rows avoids join fan-out.

Ids are strings and are compared exactly. An id with no link resolves to itself; nulls never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.functions.codes import DEPRECATED, clean_status
from idweave.functions.text import is_blank
from idweave.model import CATCH_ALL_ID
from idweave.operators.ranking import first_per_key
from idweave.operators.skew import lookup_join, bloom_filter_join
from idweave.sources.scratch import stage

# Maximum number of copies of a row that a task generates from one block.
_LISTINGS_PER_BLOCK = 100


def normalize_registry(registry: DataFrame) -> DataFrame:
    """Add ``statut_nettoye``, ``principal`` (null if blank) and ``ipp_canonique`` to the registry.

    Only deprecated ids with a principal map to another id.
    """
    entries = registry.withColumns(
        {
            "statut_nettoye": clean_status("statut"),
            "principal": F.when(F.trim("ipp_principal") != "", F.col("ipp_principal")),
        }
    )
    merge_target = F.when(F.col("statut_nettoye") == DEPRECATED, F.col("principal"))
    return entries.withColumn("ipp_canonique", F.coalesce(merge_target, "ipp"))


def build_one_hop_links(registry: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Build links that follow each merge for one hop. An id with two targets links to both.

    ``per`` lists extra grouping columns that distinguish multiple registry snapshots.
    """
    return (
        normalize_registry(registry)
        .filter(F.isnotnull("ipp"))
        .groupBy("ipp", *per, "ipp_canonique", "statut_nettoye")
        .agg(F.count("*").alias("listings"))
    )


def is_merged() -> Column:
    """Check whether a link, registry entry or resolved row maps to an id other than its own."""
    return F.col("ipp") != F.col("ipp_canonique")


def is_void(column: str) -> Column:
    """Check whether an id is blank or is the catch-all id shared by unrelated patients."""
    return is_blank(column) | (F.col(column) == CATCH_ALL_ID)


def get_merge_pairs(registry: DataFrame) -> DataFrame:
    """Return the distinct ``(ipp, ipp_canonique)`` pairs where one id is merged into another."""
    entries = normalize_registry(registry)
    return entries.filter(is_merged()).select("ipp", "ipp_canonique").distinct()


def _default_link() -> dict[str, Column]:
    return {
        "ipp_canonique": F.col("ipp"),
        "statut_nettoye": F.lit(None).cast("string"),
        "listings": F.lit(1).cast("bigint"),
    }


def fill_missing_links(joined: DataFrame) -> DataFrame:
    """Map unmatched rows to their own id after a left join to the links."""
    defaults = _default_link()
    return joined.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )


def resolve(df: DataFrame, links: DataFrame) -> DataFrame:
    """Left join each row to all links for its id. Unmatched rows get the default link."""
    return fill_missing_links(lookup_join(df, links, ["ipp"], "left"))


def resolve_reduced(df: DataFrame, links: DataFrame) -> DataFrame:
    """Like :func:`resolve` without skew handling, for data already reduced to a few rows per id."""
    return fill_missing_links(df.join(links, "ipp", "left"))


def remap_to_canonical_ids(df: DataFrame, links: DataFrame) -> DataFrame:
    """Replace ``ipp`` with ``ipp_canonique``, emitting each row once per canonical id it maps to.

    Most ids map only to themselves, and their rows are not shuffled.
    """
    id_mapping = links.select("ipp", "ipp_canonique")
    merged_ids = id_mapping.filter(is_merged()).select("ipp")
    merged_mapping = stage(id_mapping.join(merged_ids, "ipp", "semi").distinct())
    return bloom_filter_join(df, merged_mapping, ["ipp"], "left").select(
        F.coalesce("ipp_canonique", "ipp").alias("ipp_canonique"),
        *df.drop("ipp").columns,
    )


def resolve_per_listing(df: DataFrame, links: DataFrame) -> DataFrame:
    """Resolve each row and replicate it ``listings`` times for each of its links.

    Links with many listings are split into blocks to spread the replication across tasks.
    """
    links, listings = stage(links), F.col("listings")
    is_hot = listings > _LISTINGS_PER_BLOCK
    resolved = resolve(df, links)
    if not (hot_links := links.filter(is_hot)).isEmpty():
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        remaining_counts = F.sequence(listings, F.lit(1), F.lit(-_LISTINGS_PER_BLOCK))
        blocks = (
            lookup_join(df, hot_links, ["ipp"])
            .withColumn("listings", F.explode(remaining_counts))
            .repartition(num_partitions)
            .withColumn("listings", F.least(listings, F.lit(_LISTINGS_PER_BLOCK)))
        )
        resolved = resolved.filter(~is_hot).unionByName(blocks)
    copy_index = F.explode(F.sequence(F.lit(1), listings))
    return resolved.withColumn("listings", copy_index).drop("listings")


def deduplicate_by_source_id(
    df: DataFrame, order_by: Sequence[Column], per: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row by ``order_by`` for each combination of ``ipp`` and the ``per`` columns.

    ``order_by`` may reference link columns. All rows of an id resolve the same way, so their
    relative order does not depend on the link.
    """
    with_default_links = df.withColumns(_default_link())
    return first_per_key(with_default_links, ["ipp", *per], order_by).select(
        *df.columns
    )


def deduplicate_by_canonical_id(
    df: DataFrame, links: DataFrame, order_by: Sequence[Column], per: Sequence[str] = ()
) -> DataFrame:
    """Keep the first resolved row by ``order_by`` for each canonical id and ``per`` combination.

    Only the top-ranked row of a source id can be selected. Deduplicating before the join limits
    its input to one row per source id and ``per`` combination, even for the large catch-all id.
    """
    deduplicated = deduplicate_by_source_id(df, order_by, per)
    return first_per_key(
        resolve_reduced(deduplicated, links), ["ipp_canonique", *per], order_by
    )


def resolve_patient_ids(patients: DataFrame, links: DataFrame) -> DataFrame:
    """Resolve the distinct non-null ids in the patients table."""
    return resolve_reduced(patients.select("ipp").dropna().distinct(), links)


def get_canonical_patient_ids(patients: DataFrame, links: DataFrame) -> DataFrame:
    """Return the distinct non-null canonical ids that have a patient row."""
    return resolve_patient_ids(patients, links).select("ipp_canonique").distinct()


def get_patient_links(patients: DataFrame, links: DataFrame) -> DataFrame:
    """Return the links to the given patients, including default links, with the patient columns.

    ``patients`` must have one row per non-null ``ipp_canonique``.
    """
    registered = lookup_join(links, patients, ["ipp_canonique"])
    unregistered = patients.withColumnRenamed("ipp_canonique", "ipp").join(
        links, "ipp", "anti"
    )
    return registered.unionByName(unregistered.withColumns(_default_link()))


def join_to_patients(patients: DataFrame, df: DataFrame, links: DataFrame) -> DataFrame:
    """Resolve the rows of ``df`` and join them to their patients, shuffling them only once."""
    return lookup_join(df, get_patient_links(patients, links), ["ipp"])
