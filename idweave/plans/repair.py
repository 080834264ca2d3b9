"""Repair mojibake (UTF-8 decoded as Windows-1252) and keep an audit trail of the corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.functions.arrays import string_array
from idweave.functions.encoding import may_contain_mojibake, mojibake_repair
from idweave.model import SOURCE_COLUMNS, Sources
from idweave.operators.frames import union_all


def repair_table(table: str, df: DataFrame) -> DataFrame:
    """Repair a table's values and add the ``corrected`` and ``corrections`` audit columns."""
    columns = SOURCE_COLUMNS[table]
    # Nearly all rows are clean, so run a cheap whole-row check before trying individual values.
    repair_expr = F.when(
        may_contain_mojibake(F.concat_ws(" ", *columns)),
        F.transform(F.array(*columns), mojibake_repair),
    )

    def build_correction(repair: Column, index: Column) -> Column:
        details = F.struct(
            string_array(columns)[index].alias("column_name"),
            "ipp",
            F.array(*columns)[index].alias("original"),
            repair["repaired"].alias("repaired"),
            repair["passes"].alias("passes"),
        )
        return F.when(repair.isNotNull(), details)

    repairs = F.col("repairs")
    audited = df.withColumn("repairs", repair_expr).withColumns(
        {
            "corrected": F.exists(repairs, F.isnotnull).eqNullSafe(True),
            "corrections": F.array_compact(F.transform(repairs, build_correction)),
        }
    )
    # Repair in a separate step, or the audit trail would record repaired values as the originals.
    return repair_values(table, audited.drop("repairs"))


def repair_values(table: str, df: DataFrame) -> DataFrame:
    """Repair a table's values without adding audit columns.

    Columns are repaired independently, so a downstream filter or join on one column does not
    evaluate the repairs for the others.
    """
    repairs = {
        name: mojibake_repair(name)["repaired"] for name in SOURCE_COLUMNS[table]
    }
    return df.withColumns(
        {name: F.coalesce(repair, name) for name, repair in repairs.items()}
    )


def repair_sources(sources: Sources) -> Sources:
    """Apply :func:`repair_table` to all four source tables."""
    return Sources.build(lambda table: repair_table(table, sources.by_name()[table]))


def build_correction_log(repaired: Sources) -> DataFrame:
    """Return one row per corrected value, with the source row's original, unrepaired id."""
    # Without the coalesce, Catalyst would infer a filter that re-evaluates all the repairs.
    corrections = F.coalesce("corrections", F.array())
    return union_all(
        df.select(F.lit(table).alias("source_table"), F.inline(corrections))
        for table, df in repaired.by_name().items()
    )


def drop_audit_columns(repaired: Sources) -> Sources:
    """Drop ``corrected`` and ``corrections`` from the repaired source tables."""
    return Sources(*[df.drop("corrected", "corrections") for df in repaired])
