"""Apply delivered records to the source tables.

A file holds a full snapshot of the rows for each id it contains. For every table and id, the latest
extraction therefore replaces all earlier rows, regardless of the order in which files arrive.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave import model
from idweave.functions.arrays import matching_labels, string_array
from idweave.model import Sources
from idweave.operators.frames import filter_to_keys, union_all
from idweave.operators.skew import lookup_join, bloom_filter_join, with_group_totals
from idweave.plans import extracts, master
from idweave.plans.resolution import get_merge_pairs
from idweave.sources.scratch import stage


def accepted_records(lines: DataFrame) -> DataFrame:
    """Return the records from the four extracts that have an id and no errors."""
    is_valid = F.isnull("fault") & F.isnotnull("ipp")
    return (
        extracts.filter_records(lines)
        .filter(is_valid & F.col("extract_name").isin(*model.SOURCE_COLUMNS))
        .select("extract_name", "ipp", "extracted_at", "file_id", "fields")
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines and records without an id, each with its rejection reason."""
    is_missing_id = F.isnotnull("fields") & extracts.field("ipp").isNull()
    return extracts.get_rejected_lines(
        lines, F.coalesce("fault", F.when(is_missing_id, "missing_id"))
    )


def extraction_sort_key() -> Column:
    """Return a sort key that orders records by extraction time, breaking ties by file id."""
    return F.struct("extracted_at", "file_id")


def get_latest_records(records: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the records of the latest extraction for each table, id and value of ``per``.

    The input is read twice, so stage it if costly. A hot id's rows are never shuffled to one task.
    """
    with_latest_key = with_group_totals(
        records, ["extract_name", "ipp", *per], newest=F.max(extraction_sort_key())
    )
    return with_latest_key.filter(extraction_sort_key() == F.col("newest")).drop(
        "newest"
    )


def records_to_rows(
    records: DataFrame, table: str, columns: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Convert the records of one extract to rows with the given columns."""
    table_records = records.filter(F.col("extract_name") == table)
    return table_records.select(
        "ipp", *[extracts.field(c) for c in columns if c != "ipp"], *extra_columns
    )


def merge_sources(
    base: Sources, latest_records: DataFrame, ids: DataFrame | None = None
) -> Sources:
    """Upsert the latest records into the base tables, with ``file_id`` set on delivered rows.

    If ``ids`` is given, only their rows are returned; ``latest_records`` must be filtered to them.
    """

    def merge_table(table: str) -> DataFrame:
        base_rows = base.by_name()[table]
        delivered = records_to_rows(latest_records, table, base_rows.columns, "file_id")
        if ids is None:
            delivered_ids = stage(delivered.select("ipp").distinct())
            unchanged = bloom_filter_join(
                base_rows, delivered_ids, ["ipp"], "left_anti"
            )
        else:
            unchanged = lookup_join(
                base_rows, ids.join(delivered, "ipp", "anti"), ["ipp"], "left_semi"
            )
        return unchanged.unionByName(delivered, allowMissingColumns=True)

    return Sources.build(merge_table)


def as_json_rows(merged: Sources) -> DataFrame:
    """Union the four merged tables, serializing all columns but ``ipp`` and ``file_id`` as JSON."""
    return union_all(
        df.select(
            F.lit(table).alias("source_table"),
            "ipp",
            "file_id",
            F.to_json(F.struct(*df.drop("ipp", "file_id").columns)).alias("row_json"),
        )
        for table, df in merged.by_name().items()
    )


class ChangeScope(NamedTuple):
    """The patients that a delivery can change, and the source ids needed to rebuild them."""

    patients: DataFrame
    source_ids: DataFrame


def get_change_scope(records: DataFrame, registry: DataFrame) -> ChangeScope:
    """Return the subset of the patient table that the records can affect.

    A delivered id affects itself and every id that it was ever merged into, which covers both the
    patient that loses its rows and the one that gains them. Rebuilding those patients requires the
    rows of every id that was ever merged into them.
    """
    delivered = records_to_rows(records, model.REGISTRY, registry.columns)
    merge_pairs = stage(get_merge_pairs(registry.unionByName(delivered)))
    delivered_ids = records.select("ipp").distinct()
    target_ids = merge_pairs.join(delivered_ids, "ipp", "semi").select("ipp_canonique")
    patients = stage(target_ids.union(delivered_ids).distinct())
    merged_ids = lookup_join(
        merge_pairs, patients, ["ipp_canonique"], "left_semi"
    ).select("ipp")
    return ChangeScope(patients, stage(merged_ids.union(patients).distinct()))


def _consolidate_in_scope(scope: ChangeScope, sources: Sources) -> DataFrame:
    # An id with two merge targets also produces a partial, out-of-scope patient, so filter it out.
    return filter_to_keys(scope.patients, master.consolidate(sources))


def get_baseline_patients(scope: ChangeScope, base: Sources) -> DataFrame:
    """Build the in-scope patients from the base tables alone, without any deliveries."""
    scoped_tables = [
        lookup_join(table, scope.source_ids, ["ipp"], "left_semi") for table in base
    ]
    return _consolidate_in_scope(scope, Sources(*scoped_tables))


def apply_patient_records(
    scope: ChangeScope, base: Sources, records: DataFrame
) -> DataFrame:
    """Rebuild the in-scope patients with all the records applied."""
    latest_records = stage(
        get_latest_records(lookup_join(records, scope.source_ids, ["ipp"], "left_semi"))
    )
    merged = merge_sources(base, latest_records, scope.source_ids)
    return _consolidate_in_scope(
        scope, Sources(*[table.drop("file_id") for table in merged])
    )


def build_change_feed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two patient tables. Ids must be non-null."""
    value_columns = [name for name in master.MASTER_TYPES if name != "ipp_canonique"]
    old, new = F.col("old"), F.col("new")
    joined = before.select("ipp_canonique", F.struct(*value_columns).alias("old")).join(
        after.select("ipp_canonique", F.struct(*value_columns).alias("new")),
        "ipp_canonique",
        "full",
    )
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    changed_columns = matching_labels(
        {name: ~old[name].eqNullSafe(new[name]) for name in value_columns}
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        "ipp_canonique",
        change_type.alias("change_type"),
        F.when(change_type == "update", changed_columns)
        .otherwise(string_array())
        .alias("changed_columns"),
        "new.adresse_json",
        "new.opposition_recherche",
        "new.patient_fhir_json",
    )
