"""Population statistics for sanity-checking a consolidation."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave import model
from idweave.functions.dates import parse_date
from idweave.functions.postal import is_french_postcode
from idweave.operators.frames import compute_once, union_all
from idweave.operators.sketches import distinct_cube, frequent_values
from idweave.plans import consent, identities
from idweave.plans.resolution import resolve

TOTAL = "ALL"

# Columns that often receive placeholder values during manual data entry.
PLACEHOLDER_COLUMNS = {
    model.PATIENTS: ("ipp", "nom_naissance", "date_naissance"),
    model.ADDRESSES: ("ipp", "code_postal"),
    model.ANSWERS: ("ipp",),
}

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000


def opt_out_rates(records: DataFrame, current_answers: DataFrame) -> DataFrame:
    """Compute opt-out counts and rates by gender and birth decade, with subtotals."""
    opted_out = F.col(consent.FLAG_COLUMN)
    decade = (F.floor(F.year("date_naissance_norm") / 10) * 10).cast("string")
    count_conditions = {
        "patient_count": F.lit(True),
        "objecting": opted_out,
        "not_objecting": ~opted_out,
        "undetermined": opted_out.isNull(),
    }
    group_counts = (
        records.join(current_answers, "ipp_canonique", "left")
        .groupBy(
            F.col("gender_fhir").alias("gender"),
            F.coalesce(decade, F.lit("unknown")).alias("birth_decade"),
        )
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    rate = F.try_divide("objecting", F.col("objecting") + F.col("not_objecting"))
    return (
        group_counts.cube("gender", "birth_decade")
        .agg(*[F.sum(name).alias(name) for name in count_conditions])
        .fillna(TOTAL)
        .withColumn("objection_rate", rate)
    )


def count_patients_by_area(addresses: DataFrame, links: DataFrame) -> DataFrame:
    """Count addresses and estimate distinct patients by French department and move-in year."""
    french_addresses = addresses.filter(
        F.isnotnull("ipp") & is_french_postcode("code_postal", "pays")
    )
    resolved_addresses = compute_once(
        resolve(french_addresses, links),
        department=F.trim("code_postal").substr(1, 2),
        start_year=F.lpad(F.year(parse_date("date_debut")).cast("string"), 4, "0"),
    ).filter(F.isnotnull("start_year"))
    cube = distinct_cube(
        resolved_addresses, ["department", "start_year"], "ipp_canonique", "listings"
    )
    return cube.fillna(TOTAL).withColumnsRenamed(
        {"weight": "address_rows", "distinct_items": "patient_estimate"}
    )


def compute_age_percentiles(
    records: DataFrame, as_of: datetime.date, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of age in days, at death or on ``as_of``, by gender and vital status."""
    age = F.datediff(F.coalesce("date_deces_norm", F.lit(as_of)), "date_naissance_norm")
    fractions = [percentile / 100 for percentile in percentiles]
    groups = (
        records.filter(identities.has_real_birth_date() & (age >= 0))
        .groupBy("gender_fhir", F.isnotnull("date_deces_norm").alias("deceased"))
        .agg(
            F.count("*").alias("patient_count"),
            F.percentile_approx(age, fractions, _PERCENTILE_ACCURACY).alias("ages"),
        )
    )
    age_by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "ages"))
    return groups.select("*", age_by_percentile.alias("pct", "age_days")).select(
        "gender_fhir", "deceased", "pct", "patient_count", "age_days"
    )


def find_placeholder_values(
    tables: Mapping[str, DataFrame], one_in: int = 1_000
) -> DataFrame:
    """Find raw values with a frequency of at least ``1 / one_in`` in placeholder-prone columns."""
    return union_all(
        frequent_values(tables[table], column, one_in).select(
            F.lit(table).alias("source_table"),
            F.lit(column).alias("column_name"),
            F.col("value").alias("raw_value"),
            F.col("occurrences").alias("count_estimate"),
            F.col("total").alias("column_rows"),
        )
        for table, columns in PLACEHOLDER_COLUMNS.items()
        for column in columns
    )
