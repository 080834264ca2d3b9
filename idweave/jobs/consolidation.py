"""Jobs for the consolidated patient table, its variants and its intermediate stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.plans import identities, master, registry, repair, resolution
from idweave.plans.resolution import build_one_hop_links
from idweave.sources import csv_files
from idweave.sources.inputs import InputFolder
from idweave.sources.outputs import OutputFolder, PublicationError
from idweave.sources.scratch import stage

__all__ = [
    "patient_master",
    "csv_sink",
    "patient_master_transitive",
    "patient_master_repaired",
    "patient_table_typed",
    "id_mapping",
    "resolve_id",
    "clean_identities",
    "best_record",
    "identity_field_merge",
    "identity_disagreements",
    "run_reconciliation",
]


def patient_master(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    audit: bool = False,
) -> DataFrame:
    """Publish one row per patient: best identity, current address, latest answer, FHIR document.

    Merges are resolved one hop. Patients with no open address or consent answer are kept with
    nulls; an unknown answer never defaults to "no". With ``audit``, the run also includes the id
    mapping, resolved patient rows and surviving identities, each also available as its own job.
    """
    tables = {
        "patient_master": master.consolidate(InputFolder(spark, input_dir).sources)
    }
    if audit:
        for job in (id_mapping, resolve_id, best_record):
            tables[job.__name__] = job(spark, input_dir)
    with OutputFolder(spark, output_dir).new_run() as run:
        return run.write_all(tables)["patient_master"]


def export_csv(
    output: OutputFolder, patients: DataFrame, **extra_tables: DataFrame
) -> DataFrame:
    """Overwrite ``current/patient_master.csv`` and any extra tables, then read the CSV back."""
    with output.new_export() as run:
        csv_files.write_export(patients, run.location("patient_master", "csv"))
        for name, df in extra_tables.items():
            run.write(name, df)
    export_path = output.current().location("patient_master", "csv")
    return csv_files.read_export(output.spark, export_path, patients.schema)


def csv_sink(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consolidate the four source extracts and export the patient table as CSV."""
    patients = master.consolidate(InputFolder(spark, input_dir).sources)
    return export_csv(OutputFolder(spark, output_dir), patients)


def patient_master_transitive(spark: SparkSession, input_dir: str) -> DataFrame:
    """Consolidate with transitive merge resolution, so a person merged twice appears only once."""
    sources = InputFolder(spark, input_dir).sources
    return master.consolidate_with_links(
        sources, registry.build_transitive_links(sources.registry)
    )


def patient_master_repaired(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair mojibake, then publish the patient table and a correction log.

    Without the repair, mis-encoded statuses and answers cause merges and opt-outs to be missed.
    """
    repaired = repair.repair_sources(InputFolder(spark, input_dir).sources)
    tables = {
        "patient_master": master.consolidate(repair.drop_audit_columns(repaired)),
        "corrections": repair.build_correction_log(repaired),
    }
    with OutputFolder(spark, output_dir).new_run() as run:
        return run.write_all(tables)["patient_master"]


def check_analysis_table(df: DataFrame) -> None:
    """Raise ``PublicationError`` on a schema mismatch or duplicate patient ids."""
    expected_dtypes = list(master.ANALYSIS_TYPES.items())
    if df.dtypes != expected_dtypes:
        raise PublicationError(
            f"The table has columns {df.dtypes} instead of {expected_dtypes}."
        )
    if not df.groupBy("ipp_canonique").count().filter("count > 1").isEmpty():
        raise PublicationError("The table holds a patient id more than once.")


def patient_table_typed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a patient table for analysis, with plain typed columns and a validated schema.

    Patients whose id is not nine digits go to the ``rejects`` table of the same run.
    """
    patients = stage(master.build_analysis_table(InputFolder(spark, input_dir).sources))
    with OutputFolder(spark, output_dir).new_run() as run:
        has_valid_id = F.col("sound_id")
        tables = {
            "patient_table": patients.filter(has_valid_id),
            "rejects": patients.filter(~has_valid_id),
        }
        run.write_all({name: df.drop("sound_id") for name, df in tables.items()})
        patient_table = run.read("patient_table")
        check_analysis_table(patient_table)
        return patient_table


def id_mapping(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each registry row's id to its one-hop canonical id and cleaned status."""
    entries = resolution.normalize_registry(InputFolder(spark, input_dir).registry)
    return entries.select(
        F.col("ipp").alias("ipp_source"), "ipp_canonique", "statut_nettoye"
    )


def resolve_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each raw patient row to the canonical id and status of every matching registry row."""
    tables = InputFolder(spark, input_dir)
    resolved = resolution.resolve_per_listing(
        tables.patients, build_one_hop_links(tables.registry)
    )
    return resolved.select(
        "ipp",
        "ipp_canonique",
        "statut_nettoye",
        "nom_naissance",
        "prenoms",
        "date_naissance",
        "sexe",
    )


def clean_identities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalise the surname, given names, dates and sex of every patient row."""
    cleaned = identities.clean_patients(InputFolder(spark, input_dir).patients)
    return cleaned.select("ipp", *identities.CLEAN_FIELDS)


def best_record(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate to one identity row per patient, preferring active ids and unexpired rows."""
    tables = InputFolder(spark, input_dir)
    return identities.select_best_records(
        tables.patients, build_one_hop_links(tables.registry)
    )


def identity_field_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill missing fields in each patient's best record from their other records."""
    tables = InputFolder(spark, input_dir)
    merged = identities.merge_fields(
        tables.patients, build_one_hop_links(tables.registry)
    )
    return merged.select("ipp_canonique", *identities.CLEAN_FIELDS, "filled_fields")


def identity_disagreements(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the fields that conflict across a patient's records, with the surviving value."""
    tables = InputFolder(spark, input_dir)
    return identities.find_field_conflicts(
        tables.patients, build_one_hop_links(tables.registry)
    )


def run_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile input row counts by outcome: closed, superseded, unmatched or kept."""
    return master.reconcile_row_counts(InputFolder(spark, input_dir).sources)
