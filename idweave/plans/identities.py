"""Clean identity records and deduplicate them to one row per patient."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions.arrays import matching_labels
from idweave.functions.codes import ACTIVE, UNKNOWN_GENDER, fhir_gender
from idweave.functions.dates import parse_date
from idweave.functions.fhir import simplified_patient
from idweave.functions.names import flatten_given_names
from idweave.functions.text import blank_to_null, is_blank, trim_and_upper
from idweave.model import CATCH_ALL_ID, PLACEHOLDER_BIRTH_DATE
from idweave.plans.resolution import deduplicate_by_canonical_id, is_void, resolve

CLEAN_FIELDS = (
    "nom_naissance_norm",
    "prenoms_norm",
    "date_naissance_norm",
    "gender_fhir",
    "date_deces_norm",
)

# The source column of each cleaned field.
COLUMNS_TO_CLEAN = ("nom_naissance", "prenoms", "date_naissance", "sexe", "date_deces")

_PASSTHROUGH_COLUMNS = ("nom_usuel", "prenoms")

# Columns used to rank a row, in addition to its id and link.
RANKED_FIELDS = ("ended", *CLEAN_FIELDS, *_PASSTHROUGH_COLUMNS)


def clean_patients(patients: DataFrame) -> DataFrame:
    """Add the cleaned fields to every row. Nothing is imputed and invalid values never raise."""
    return patients.withColumns(
        {
            "nom_naissance_norm": trim_and_upper("nom_naissance"),
            "prenoms_norm": flatten_given_names("prenoms"),
            "date_naissance_norm": parse_date("date_naissance"),
            "gender_fhir": fhir_gender("sexe"),
            "date_deces_norm": parse_date("date_deces"),
        }
    )


def prepare_candidates(patients: DataFrame) -> DataFrame:
    """Clean rows and set ``ended`` for any validity end date, even a future or unparseable one."""
    return clean_patients(patients).withColumn("ended", ~is_blank("date_fin_validite"))


def is_not_active() -> Column:
    """Check whether the registry status of a resolved row's source id is missing or not active."""
    return ~F.col("statut_nettoye").eqNullSafe(ACTIVE)


def ranking_order() -> list[Column]:
    """Return the sort order: active ids, then rows with no end date, then the smallest id as text.

    Field values break any remaining ties, so the selected row is deterministic.
    """
    tie_breakers = [
        F.desc_nulls_last(name) for name in (*CLEAN_FIELDS, *_PASSTHROUGH_COLUMNS)
    ]
    return [is_not_active(), F.col("ended"), F.col("ipp"), *tie_breakers]


def select_best_records(patients: DataFrame, links: DataFrame) -> DataFrame:
    """Select the top-ranked row per canonical id. Rows with a null id form a single group."""
    best_records = deduplicate_by_canonical_id(
        prepare_candidates(patients), links, ranking_order()
    )
    return best_records.select(
        "ipp_canonique", "ipp", *CLEAN_FIELDS, *_PASSTHROUGH_COLUMNS
    )


def select_records_with_id(patients: DataFrame, links: DataFrame) -> DataFrame:
    """Select the best record per canonical id, ignoring rows with a null id."""
    return select_best_records(patients.filter(F.isnotnull("ipp")), links)


def has_person_id() -> Column:
    """Check whether the canonical id is neither null nor the catch-all id."""
    return F.col("ipp_canonique") != CATCH_ALL_ID


def select_person_records(patients: DataFrame, links: DataFrame) -> DataFrame:
    """Select the best record per person, excluding null and catch-all ids."""
    return select_records_with_id(patients, links).filter(has_person_id())


def has_real_birth_date() -> Column:
    """Check whether the cleaned birth date is neither null nor the placeholder."""
    return F.col("date_naissance_norm") != F.lit(PLACEHOLDER_BIRTH_DATE)


def build_fhir_document() -> Column:
    """Build the simplified FHIR document for a resolved, cleaned row."""
    return simplified_patient(
        patient_id="ipp_canonique",
        family="nom_naissance_norm",
        given="prenoms_norm",
        gender="gender_fhir",
        born="date_naissance_norm",
        died="date_deces_norm",
    ).alias("patient_fhir_json")


def informative_fields() -> dict[str, Column]:
    """Return the cleaned fields, with blank names and unknown gender mapped to null."""
    return {
        "nom_naissance_norm": blank_to_null("nom_naissance_norm"),
        "prenoms_norm": blank_to_null("prenoms_norm"),
        "date_naissance_norm": F.col("date_naissance_norm"),
        "gender_fhir": F.nullif("gender_fhir", F.lit(UNKNOWN_GENDER)),
        "date_deces_norm": F.col("date_deces_norm"),
    }


def get_distinct_field_values(
    cleaned: DataFrame, key: str, fields: tuple[str, ...] = CLEAN_FIELDS
) -> DataFrame:
    """Unpivot cleaned rows to distinct, non-null ``(key, field_name, value)`` with string values."""
    field_values = informative_fields()
    entries = [
        F.struct(
            F.lit(field).alias("field_name"),
            field_values[field].cast("string").alias("value"),
        )
        for field in fields
    ]
    return cleaned.select(key, F.inline(F.array(*entries))).dropna().distinct()


def merge_fields(patients: DataFrame, links: DataFrame) -> DataFrame:
    """Take each field from the patient's top-ranked row with a value, and list backfilled fields.

    The usual surname follows the same rule. Raw ``prenoms`` comes from the same row as
    ``prenoms_norm``.
    """
    field_values = informative_fields() | {"nom_usuel": blank_to_null("nom_usuel")}
    rows = prepare_candidates(patients.filter(F.isnotnull("ipp"))).withColumn(
        "gaps",
        F.struct(
            *[F.isnull(value).alias(field) for field, value in field_values.items()]
        ),
    )
    # Only the top-ranked row for each null pattern can contribute: at most 64 rows per patient.
    ranked = deduplicate_by_canonical_id(
        rows, links, ranking_order(), per=["gaps"]
    ).withColumn(
        "place",
        F.row_number().over(
            Window.partitionBy("ipp_canonique").orderBy(*ranking_order())
        ),
    )
    null_check_fields = {field: field for field in field_values} | {
        "prenoms": "prenoms_norm"
    }
    merged = ranked.groupBy("ipp_canonique").agg(
        *[
            F.min_by(name, F.when(~F.col("gaps")[field], F.col("place"))).alias(name)
            for name, field in null_check_fields.items()
        ],
        F.min_by("gaps", "place").alias("gaps"),
    )
    backfill_flags = {
        field: F.col("gaps")[field] & F.isnotnull(field) for field in CLEAN_FIELDS
    }
    return merged.select(
        "ipp_canonique",
        *null_check_fields,
        matching_labels(backfill_flags).alias("filled_fields"),
    ).fillna({"gender_fhir": UNKNOWN_GENDER})


def reconcile_persons(patients: DataFrame, person_links: DataFrame) -> DataFrame:
    """Return one identity per person with a patient row, merged field by field."""
    return merge_fields(patients.filter(~is_void("ipp")), person_links).drop(
        "filled_fields"
    )


def find_field_conflicts(patients: DataFrame, links: DataFrame) -> DataFrame:
    """Return fields with conflicting values across a patient's rows, with the selected value."""
    conflicts = (
        get_distinct_field_values(
            clean_patients(resolve(patients, links)), "ipp_canonique"
        )
        .groupBy("ipp_canonique", "field_name")
        .agg(F.count("*").alias("distinct_values"))
        .filter(F.col("distinct_values") > 1)
    )
    field_name = F.col("field_name")
    selected_values = [
        F.when(field_name == name, F.col(name).cast("string")) for name in CLEAN_FIELDS
    ]
    return conflicts.join(
        select_records_with_id(patients, links), "ipp_canonique"
    ).select(*conflicts.columns, F.coalesce(*selected_values).alias("kept_value"))
