"""Reports on the id registry and its merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idweave.plans import registry
from idweave.sources.inputs import InputFolder

__all__ = [
    "registry_current",
    "registry_conflicts",
    "id_resolution_transitive",
    "merge_trait_conflicts",
    "merge_activity_monthly",
]


def registry_current(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest registry entry and the total entry count for each id."""
    return registry.get_current_state(InputFolder(spark, input_dir).registry)


def registry_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the registry entries that split a patient across ids or leave rows orphaned."""
    return registry.find_conflicts(InputFolder(spark, input_dir).registry)


def id_resolution_transitive(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve every merge chain to its final id, detecting cycles and unknown targets."""
    return registry.resolve_final_ids(InputFolder(spark, input_dir).registry)


def merge_trait_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag possible false merges, where the ids differ on surname, birth date or sex."""
    tables = InputFolder(spark, input_dir)
    return registry.find_trait_conflicts(tables.patients, tables.registry)


def merge_activity_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly and cumulative counts of merged ids, excluding reverted merges."""
    return registry.count_merges_by_month(InputFolder(spark, input_dir).registry)
