"""Data quality reports on missing, invalid, duplicate, orphaned and inconsistent source data."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave import model
from idweave.functions.arrays import matching_labels
from idweave.functions.codes import known_gender, known_status, objects_to_research
from idweave.functions.dates import date_layout, parse_date
from idweave.functions.names import is_json_text_array
from idweave.functions.postal import FRENCH_POSTCODE_PATTERN, is_france
from idweave.functions.text import is_blank, matches, trim_and_upper
from idweave.model import Sources
from idweave.operators.frames import union_all
from idweave.plans import identities, resolution
from idweave.sources.scratch import stage

# Each table's coded column and its decoder, which returns null for unrecognized values.
CODED_COLUMNS = {
    model.PATIENTS: ("sexe", known_gender),
    model.REGISTRY: ("statut", known_status),
    model.ANSWERS: ("opposition", objects_to_research),
}


def _date_columns(table: str) -> list[str]:
    return [
        column for column in model.SOURCE_COLUMNS[table] if column.startswith("date_")
    ]


def _count_per_column(
    sources: Sources, get_conditions: Callable[[str], dict[str, Column]]
) -> DataFrame:
    """Count the rows meeting each condition, with one result row per column and one scan per table."""

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(table).alias("source_table"),
                F.lit(column).alias("column_name"),
                *[
                    F.count_if(condition).alias(name)
                    for name, condition in conditions.items()
                ],
            )
            for column in model.SOURCE_COLUMNS[table]
            if (conditions := get_conditions(column))
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_all(
        profile_table(table, df) for table, df in sources.by_name().items()
    )


def compute_missing_rates(sources: Sources) -> DataFrame:
    """Compute each column's rate of null, empty or literal "NULL" values."""
    counts = _count_per_column(
        sources,
        lambda column: {
            "total_rows": F.lit(True),
            "null_rows": F.isnull(column),
            "empty_rows": F.trim(column) == "",
            "null_word_rows": trim_and_upper(column) == "NULL",
        },
    )
    missing_count = F.col("null_rows") + F.col("empty_rows") + F.col("null_word_rows")
    return counts.withColumn("missing_rate", F.try_divide(missing_count, "total_rows"))


def _is_valid(column: str) -> Column | None:
    """Return the validation rule for a column's raw values, or None if it has no rule."""
    decoders = dict(CODED_COLUMNS.values())
    if column in decoders:
        return decoders[column](column).isNotNull()
    if column in ("ipp", "ipp_principal"):
        return matches(column, model.ID_PATTERN)
    if column.startswith("date_"):
        return parse_date(column).isNotNull()
    if column == "prenoms":
        return is_json_text_array(column)
    if column == "code_postal":
        return matches(column, FRENCH_POSTCODE_PATTERN)
    return None


def compute_invalid_rates(sources: Sources) -> DataFrame:
    """Compute invalid rates for non-blank ids, dates, codes, given names and French postcodes."""

    def get_conditions(column: str) -> dict[str, Column]:
        is_valid = _is_valid(column)
        if is_valid is None:
            return {}
        should_check = ~is_blank(column)
        if column == "code_postal":
            should_check &= is_france("pays")
        return {"checked_rows": should_check, "invalid_rows": should_check & ~is_valid}

    rate = F.try_divide("invalid_rows", "checked_rows")
    return _count_per_column(sources, get_conditions).withColumn("invalid_rate", rate)


def profile_date_formats(sources: Sources) -> DataFrame:
    """Report the distribution of formats in each date column, with each format's date range."""
    date_values = union_all(
        df.unpivot([], _date_columns(table), "column_name", "text").withColumn(
            "source_table", F.lit(table)
        )
        for table, df in sources.by_name().items()
    )
    # Dates repeat heavily, so aggregate first to classify each distinct string only once.
    value_counts = date_values.groupBy("source_table", "column_name", "text").count()
    format_stats = (
        value_counts.withColumns(
            {"layout": date_layout("text"), "day": parse_date("text")}
        )
        .groupBy("source_table", "column_name", "layout")
        .agg(
            F.sum("count").alias("row_count"),
            F.min("day").alias("min_date"),
            F.max("day").alias("max_date"),
        )
    )
    total_rows = F.sum("row_count").over(
        Window.partitionBy("source_table", "column_name")
    )
    share = (F.col("row_count") / total_rows).alias("row_share")
    return format_stats.select(
        "source_table",
        "column_name",
        "layout",
        "row_count",
        share,
        "min_date",
        "max_date",
    )


def profile_code_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List each distinct raw value in the coded columns with its count and decoded value."""
    return union_all(
        tables[table]
        .groupBy(F.col(column).alias("raw_value"))
        .agg(F.count("*").alias("row_count"))
        .select(
            F.lit(column).alias("column_name"),
            "raw_value",
            decoder("raw_value").cast("string").alias("decoded"),
            "row_count",
        )
        for table, (column, decoder) in CODED_COLUMNS.items()
    )


def profile_duplicates(sources: Sources) -> DataFrame:
    """Report duplicate rows, duplicate ids and the most frequent id in each table."""
    has_id = F.isnotnull("ipp")

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        counts_by_id = (
            df.groupBy(*model.SOURCE_COLUMNS[table])
            .count()
            .groupBy("ipp")
            .agg(F.sum("count").alias("rows"), F.count("*").alias("versions"))
        )
        row_count = F.col("rows")
        return counts_by_id.agg(
            F.lit(table).alias("source_table"),
            F.sum(row_count).alias("total_rows"),
            F.sum("versions").alias("distinct_rows"),
            F.sum(F.when(~has_id, row_count)).alias("null_id_rows"),
            F.count("ipp").alias("distinct_ids"),
            F.count_if(has_id & (F.col("versions") > 1)).alias(
                "ids_with_differing_rows"
            ),
            F.min_by("ipp", F.when(has_id, F.struct(-row_count, "ipp"))).alias(
                "top_ipp"
            ),
            F.max(F.when(has_id, row_count)).alias("top_ipp_rows"),
        )

    return union_all(
        profile_table(table, df) for table, df in sources.by_name().items()
    ).fillna(0)


def orphan_ids(sources: Sources) -> DataFrame:
    """Find ids that resolve to no patient, and patient ids missing from the registry."""
    links = resolution.build_one_hop_links(sources.registry)
    patient_links = resolution.get_patient_links(
        resolution.get_canonical_patient_ids(sources.patients, links), links
    )

    def find_unmatched_ids(
        reference_df: DataFrame, reason: str, *tables: str
    ) -> DataFrame:
        ids = union_all(
            sources.by_name()[table].select(F.lit(table).alias("source_table"), "ipp")
            for table in tables
        )
        id_counts = (
            ids.dropna()
            .groupBy("source_table", "ipp")
            .agg(F.count("*").alias("row_count"))
        )
        return id_counts.join(reference_df, "ipp", "anti").select(
            "source_table", "ipp", F.lit(reason).alias("reason"), "row_count"
        )

    orphans = find_unmatched_ids(
        patient_links, "no_patient", model.ADDRESSES, model.ANSWERS, model.REGISTRY
    )
    return orphans.unionByName(
        find_unmatched_ids(links, "not_registered", model.PATIENTS)
    )


def date_order_anomalies(sources: Sources) -> DataFrame:
    """Count each patient's rows with out-of-order birth, death, address or consent answer dates."""
    links = resolution.build_one_hop_links(sources.registry)
    birth_date = F.col("date_naissance_norm")
    death_date = F.col("date_deces_norm")
    patient_dates = stage(
        identities.select_records_with_id(sources.patients, links).select(
            "ipp_canonique", birth_date, death_date
        )
    )
    address_periods = sources.addresses.select(
        "ipp",
        parse_date("date_debut").alias("moved_in"),
        parse_date("date_fin").alias("moved_out"),
    )
    answers = sources.answers.select(
        "ipp", parse_date("date_recueil").alias("answered")
    )
    events = address_periods.unionByName(answers, allowMissingColumns=True)
    start_date = F.col("moved_in")
    end_date = F.col("moved_out")
    answer_date = F.col("answered")
    anomaly_checks = {
        "address_before_birth": start_date < birth_date,
        "address_after_death": start_date > death_date,
        "address_ends_before_start": end_date < start_date,
        "answer_before_birth": answer_date < birth_date,
        "answer_after_death": answer_date > death_date,
    }
    event_anomalies = (
        resolution.join_to_patients(patient_dates, events, links)
        .filter(F.greatest(*anomaly_checks.values()))
        .withColumn("anomaly", F.explode(matching_labels(anomaly_checks)))
        .groupBy("ipp_canonique", "anomaly")
        .agg(F.sum("listings").alias("row_count"))
    )
    patient_anomalies = patient_dates.filter(death_date < birth_date).select(
        "ipp_canonique", F.lit("death_before_birth"), F.lit(1)
    )
    return event_anomalies.union(patient_anomalies)
