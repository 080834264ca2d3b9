"""Approximate statistics computed in one or two passes, with low memory use at any table size."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from idweave.plans import identities, statistics
from idweave.plans.resolution import build_one_hop_links
from idweave.sources.inputs import InputFolder

__all__ = ["approx_patients_by_area", "approx_age_quantiles", "approx_frequent_values"]


def approx_patients_by_area(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct patient counts by French department and move-in year, with totals."""
    tables = InputFolder(spark, input_dir)
    return statistics.count_patients_by_area(
        tables.addresses, build_one_hop_links(tables.registry)
    )


def approx_age_quantiles(
    spark: SparkSession,
    input_dir: str,
    *,
    on: datetime.date = datetime.date(2024, 12, 31),
    percents: tuple[int, ...] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Estimate the age distribution of living and deceased patients, as a plausibility check."""
    tables = InputFolder(spark, input_dir)
    records = identities.select_records_with_id(
        tables.patients, build_one_hop_links(tables.registry)
    )
    return statistics.compute_age_percentiles(records, on, percents)


def approx_frequent_values(
    spark: SparkSession, input_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Detect placeholder ids, surnames, birth dates and postcodes by their frequency."""
    tables = InputFolder(spark, input_dir)
    tables_to_profile = {
        name: tables.table(name) for name in statistics.PLACEHOLDER_COLUMNS
    }
    return statistics.find_placeholder_values(tables_to_profile, one_in)
