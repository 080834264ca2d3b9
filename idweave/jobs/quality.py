"""Data quality reports and mojibake repair for the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idweave.model import Sources
from idweave.plans import quality, repair
from idweave.sources.inputs import InputFolder
from idweave.sources.outputs import OutputFolder

__all__ = [
    "quality_missing_rates",
    "quality_invalid_rates",
    "quality_date_layouts",
    "quality_code_values",
    "quality_repeated_rows",
    "orphan_ids",
    "date_order_anomalies",
    "mojibake_repair",
]


def quality_missing_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the null, empty and literal "NULL" values in each source column."""
    return quality.compute_missing_rates(InputFolder(spark, input_dir).sources)


def quality_invalid_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count invalid values among populated ids, dates, codes, given names and French postcodes."""
    return quality.compute_invalid_rates(InputFolder(spark, input_dir).sources)


def quality_date_layouts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the formats used in every date column, with the date range of each."""
    return quality.profile_date_formats(InputFolder(spark, input_dir).sources)


def quality_code_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the distinct sex, status and consent answer values to reveal unrecognised codes."""
    tables = InputFolder(spark, input_dir)
    return quality.profile_code_values(
        {name: tables.table(name) for name in quality.CODED_COLUMNS}
    )


def quality_repeated_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the duplicate rows and ids in each source table and report its most frequent id."""
    return quality.profile_duplicates(InputFolder(spark, input_dir).sources)


def orphan_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """List unregistered patients, and ids that consolidation drops because no patient matches."""
    return quality.orphan_ids(InputFolder(spark, input_dir).sources)


def date_order_anomalies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find patients whose birth, death, address and answer dates are in an impossible order."""
    return quality.date_order_anomalies(InputFolder(spark, input_dir).sources)


def mojibake_repair(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the source tables with mojibake repaired, and return the correction log.

    The run can be used as the input folder of other jobs; its corrected rows are flagged.
    """
    repaired = repair.repair_sources(InputFolder(spark, input_dir).sources)
    with OutputFolder(spark, output_dir).new_run() as run:
        written_tables = run.write_all(repaired.by_name())
        return run.write(
            "corrections",
            repair.build_correction_log(Sources.build(written_tables.get)),
        )
