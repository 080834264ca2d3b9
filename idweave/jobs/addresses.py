"""Jobs for current and historical patient addresses."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from idweave.plans import addresses, identities
from idweave.plans.resolution import build_one_hop_links, get_canonical_patient_ids
from idweave.sources.inputs import InputFolder

__all__ = [
    "current_address",
    "address_as_of",
    "address_variants",
    "address_period_breaks",
    "shared_addresses",
    "postcode_city_outliers",
]

YEAR_ENDS = tuple(datetime.date(year, 12, 31) for year in range(2020, 2025))


def current_address(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each canonical id's open-ended address with the latest start date, as JSON."""
    tables = InputFolder(spark, input_dir)
    current_df = addresses.current_addresses(
        tables.addresses, build_one_hop_links(tables.registry)
    )
    return current_df.select("ipp_canonique", "adresse_json")


def address_as_of(
    spark: SparkSession, input_dir: str, *, days: tuple[datetime.date, ...] = YEAR_ENDS
) -> DataFrame:
    """Find each patient's address as of the given dates, parsing validity periods as dates."""
    tables = InputFolder(spark, input_dir)
    links = build_one_hop_links(tables.registry)
    patient_ids = get_canonical_patient_ids(tables.patients, links)
    return addresses.addresses_as_of(patient_ids, tables.addresses, links, days)


def address_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize street lines and deduplicate spelling variants within each address history."""
    tables = InputFolder(spark, input_dir)
    return addresses.collapse_variants(
        tables.addresses, build_one_hop_links(tables.registry)
    )


def address_period_breaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the gaps and overlaps in each address history."""
    tables = InputFolder(spark, input_dir)
    return addresses.find_gaps_and_overlaps(
        tables.addresses, build_one_hop_links(tables.registry)
    )


def shared_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find shared addresses (households, institutions), where identity mix-ups are most likely."""
    tables = InputFolder(spark, input_dir)
    links = build_one_hop_links(tables.registry)
    return addresses.shared_addresses(
        identities.select_person_records(tables.patients, links),
        addresses.current_addresses(tables.addresses, links),
    )


def postcode_city_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag likely typos: cities in under 10% of a postcode's rows, with its most common city."""
    return addresses.find_rare_towns(InputFolder(spark, input_dir).addresses)
