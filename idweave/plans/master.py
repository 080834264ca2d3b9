"""Build the master table: one row per patient with identity, address, consent and FHIR document."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave import model
from idweave.functions.text import blank_to_null, matches
from idweave.model import Sources
from idweave.operators.frames import union_all
from idweave.plans import addresses, consent, identities
from idweave.plans.resolution import (
    build_one_hop_links,
    resolve_reduced,
    resolve_patient_ids,
)

MASTER_TYPES = {
    "ipp_canonique": "string",
    "nom_naissance_norm": "string",
    "prenoms_norm": "string",
    "date_naissance_norm": "date",
    "gender_fhir": "string",
    "adresse_json": "string",
    "opposition_recherche": "boolean",
    "opposition_recherche_raw": "string",
    "date_recueil_opposition": "date",
    "patient_fhir_json": "string",
}

# Flat schema for the analysis table, so analysts do not have to parse JSON.
ANALYSIS_TYPES = {
    "ipp_canonique": "string",
    "nom_naissance_norm": "string",
    "prenoms_norm": "string",
    "date_naissance_norm": "date",
    "gender_fhir": "string",
    "date_deces_norm": "date",
    "ligne_adresse": "string",
    "code_postal": "string",
    "ville": "string",
    "pays": "string",
    "date_debut": "date",
    "opposition_recherche": "boolean",
    "date_recueil_opposition": "date",
}


def enrich(records: DataFrame, *detail_tables: DataFrame) -> DataFrame:
    """Left-join tables with one row per canonical id onto the best records.

    Each side has just been aggregated on the join key, so no additional shuffle is needed.
    """
    for table in detail_tables:
        records = records.join(table.drop("ipp"), "ipp_canonique", "left")
    return records


def select_master_columns(enriched: DataFrame) -> DataFrame:
    """Add the FHIR document and select the published columns in schema order."""
    return enriched.select("*", identities.build_fhir_document()).select(*MASTER_TYPES)


def build_enriched_records(sources: Sources, links: DataFrame) -> DataFrame:
    """Join each patient's best record with their full current address and consent answer."""
    return enrich(
        identities.select_best_records(sources.patients, links),
        addresses.current_addresses(sources.addresses, links),
        consent.current_answers(sources.answers, links),
    )


def consolidate(sources: Sources) -> DataFrame:
    """Return one row per canonical id that has a patient row, following merges for one hop."""
    return select_master_columns(
        build_enriched_records(sources, build_one_hop_links(sources.registry))
    )


def consolidate_with_links(sources: Sources, links: DataFrame) -> DataFrame:
    """Consolidate using one link per id. ``source_ids`` counts the ids that have patient rows."""
    counts = (
        resolve_patient_ids(sources.patients, links)
        .groupBy("ipp_canonique")
        .agg(F.count("*").alias("source_ids"))
    )
    patients = select_master_columns(build_enriched_records(sources, links))
    return enrich(patients, counts).fillna({"source_ids": 0})


def build_analysis_table(sources: Sources) -> DataFrame:
    """Build the flat patient table. Ids are unchanged; ``sound_id`` flags the well-formed ones."""
    rows = build_enriched_records(sources, build_one_hop_links(sources.registry))
    columns = {name: F.col(name) for name in ANALYSIS_TYPES} | {
        "date_debut": F.col("start")
    }
    for name in ("nom_naissance_norm", "prenoms_norm", *addresses.LOCATION_COLUMNS):
        columns[name] = blank_to_null(name)
    return rows.select(
        *[column.alias(name) for name, column in columns.items()],
        matches("ipp_canonique", model.ID_PATTERN).eqNullSafe(True).alias("sound_id"),
    )


def reconcile_row_counts(sources: Sources) -> DataFrame:
    """Count the patient, address and consent answer rows by consolidation outcome.

    The counts do not depend on which row is selected for an id, so no ranking is needed.
    """
    candidate_conditions = {
        model.PATIENTS: F.lit(True),
        model.ADDRESSES: addresses.is_open(),
        model.ANSWERS: F.lit(True),
    }
    tables = sources.by_name()
    rows = union_all(
        tables[name].select(
            F.lit(name).alias("source_table"), "ipp", condition.alias("competes")
        )
        for name, condition in candidate_conditions.items()
    )
    counts_by_id = rows.groupBy("ipp", "source_table").agg(
        F.count("*").alias("rows"), F.count_if("competes").alias("competing")
    )
    has_patient = F.bool_or(F.col("source_table") == model.PATIENTS).over(
        Window.partitionBy("ipp_canonique")
    )
    is_patient_row = F.col("source_table") == model.PATIENTS
    counts_by_patient = (
        resolve_reduced(counts_by_id, build_one_hop_links(sources.registry))
        .groupBy("ipp_canonique", "source_table")
        .agg(
            *[
                F.sum(F.col(n) * F.col("listings")).alias(n)
                for n in ("rows", "competing")
            ]
        )
        .withColumn(
            "attached", is_patient_row | (has_patient & F.isnotnull("ipp_canonique"))
        )
    )
    has_candidates = F.col("competing") > 0
    outcome_counts = counts_by_patient.groupBy("source_table").agg(
        F.sum("rows").alias("resolved_rows"),
        F.sum(F.col("rows") - F.col("competing")).alias("closed_rows"),
        (F.sum("competing") - F.count_if(has_candidates)).alias("superseded_rows"),
        F.count_if(has_candidates & ~F.col("attached")).alias("unattached_rows"),
        F.count_if(has_candidates & F.col("attached")).alias("published_rows"),
    )
    input_counts = union_all(
        tables[name].agg(
            F.lit(name).alias("source_table"), F.count("*").alias("input_rows")
        )
        for name in candidate_conditions
    )
    return input_counts.join(outcome_counts, "source_table", "left").fillna(0)
