"""Documents, resources and indexes for a FHIR R4 API."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from idweave.functions.fhir import PATIENT_SCHEMA
from idweave.plans import addresses, identities, registry, repair, resources, validation
from idweave.plans.resolution import build_one_hop_links, get_canonical_patient_ids
from idweave.sources.inputs import InputFolder
from idweave.sources.outputs import OutputFolder, PublicationError
from idweave.sources.scratch import stage

__all__ = [
    "fhir_patient_json",
    "fhir_names",
    "fhir_identifiers",
    "fhir_addresses",
    "fhir_patient_full",
    "fhir_replaced_patients",
    "fhir_bulk_export",
    "fhir_basic_validation",
    "fhir_full_validation",
    "fhir_api_table",
    "patient_search_index",
]


def fhir_patient_json(spark: SparkSession, input_dir: str) -> DataFrame:
    """Serialise each consolidated identity as a simplified Patient document."""
    tables = InputFolder(spark, input_dir)
    records = identities.select_best_records(
        tables.patients, build_one_hop_links(tables.registry)
    )
    return records.select("ipp_canonique", identities.build_fhir_document())


def fhir_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each patient's official and usual name, with the given names parsed into a list."""
    tables = InputFolder(spark, input_dir)
    links = build_one_hop_links(tables.registry)
    return resources.names(identities.select_records_with_id(tables.patients, links))


def fhir_identifiers(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each patient's official id and former ids, so that an old id stays searchable."""
    tables = InputFolder(spark, input_dir)
    ids = get_canonical_patient_ids(
        tables.patients, build_one_hop_links(tables.registry)
    )
    return resources.build_identifiers(ids, tables.registry)


def fhir_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each patient's full address history, numbered from the current address to the oldest."""
    tables = InputFolder(spark, input_dir)
    links = build_one_hop_links(tables.registry)
    return addresses.build_numbered_history(
        get_canonical_patient_ids(tables.patients, links), tables.addresses, links
    )


def fhir_patient_full(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a full Patient resource per person: ids, names, addresses and research opt-out."""
    full_resources = resources.build_full_resources(
        InputFolder(spark, input_dir).sources
    )
    return OutputFolder(spark, output_dir).publish("resources", full_resources)


def fhir_replaced_patients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build an inactive Patient for each merged id, linked directly to the surviving Patient."""
    tables = InputFolder(spark, input_dir)
    return resources.build_redirects(
        tables.patients, registry.build_transitive_links(tables.registry)
    )


def fhir_bulk_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the simplified documents as newline-delimited JSON and read the export back.

    The export overwrites ``current/Patient.ndjson`` only if its line count matches the patient
    count.
    """
    documents = fhir_patient_json(spark, input_dir).filter(F.isnotnull("ipp_canonique"))
    observation = Observation()
    output = OutputFolder(spark, output_dir)
    with output.new_export() as run:
        export_path = run.location("Patient", "ndjson")
        observed_documents = documents.observe(
            observation, F.count("*").alias("patients")
        )
        observed_documents.select("patient_fhir_json").write.text(export_path)
        line_count = spark.read.text(export_path).count()
        patient_count = observation.get["patients"]
        if line_count != patient_count:
            raise PublicationError(
                f"The export has {line_count} lines for {patient_count} patients."
            )

    export_path = output.current().location("Patient", "ndjson")
    name = F.get("name", 0)
    return spark.read.json(export_path, schema=PATIENT_SCHEMA, mode="FAILFAST").select(
        F.col("id").alias("patient_id"),
        name["family"].alias("family_name"),
        F.get(name["given"], 0).alias("given_name"),
        "gender",
        F.to_date("birthDate").alias("birth_date"),
        F.to_date("deceasedDateTime").alias("death_date"),
    )


def fhir_basic_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the simplified documents that an API would reject or misinterpret."""
    return validation.find_simplified_violations(fhir_patient_json(spark, input_dir))


def fhir_full_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every full Patient resource against FHIR R4 and publish only the valid ones.

    Invalid resources go to the run's ``held_back`` table with their issues. Returns one row per
    resource, with a ``published`` flag and the names of its errors and warnings.
    """
    full_resources = resources.build_full_resources(
        InputFolder(spark, input_dir).sources
    )
    validated = stage(validation.check_resources(full_resources))
    is_valid = F.col("conforms")
    with OutputFolder(spark, output_dir).new_run() as run:
        run.write_all(
            {
                "resources": validated.filter(is_valid),
                "held_back": validated.filter(~is_valid),
            }
        )
    return validated.select(
        "ipp_canonique",
        is_valid.alias("published"),
        validation.violations_of(validation.ERROR).alias("errors"),
        validation.violations_of(validation.WARNING).alias("warnings"),
    )


def fhir_api_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a validated table for the API with exactly one active resource per person.

    Mojibake is repaired, merges are resolved transitively, and each field comes from the best row
    with a value for it. A person's other ids redirect to the active resource. No id is both
    active and redirected, and every redirect targets a published resource. The run also contains
    the ``corrections`` log and a ``quarantine`` table of invalid resources with their issues.
    """
    repaired = repair.repair_sources(InputFolder(spark, input_dir).sources)
    sources = repair.drop_audit_columns(repaired)
    reconciled = resources.build_reconciled_resources(
        sources, stage(registry.build_person_links(sources.registry))
    )
    validated = validation.check_redirect_targets(
        stage(validation.check_resources(reconciled))
    )
    tables = {
        "resources": validated.filter("conforms").select(*reconciled.columns),
        "quarantine": validated.filter("not conforms").drop("conforms"),
        "corrections": repair.build_correction_log(repaired),
    }
    with OutputFolder(spark, output_dir).new_run() as run:
        return run.write_all(tables)["resources"]


def patient_search_index(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the API's patient search index on id, name, birth date, gender and postcode.

    The index is range-partitioned and sorted, so a lookup reads only a few pages of one file.
    """
    tables = InputFolder(spark, input_dir)
    index = resources.build_search_index(
        tables.patients, tables.registry, tables.addresses
    )
    sorted_index = index.orderBy(*index.columns)
    return OutputFolder(spark, output_dir).publish("search_index", sorted_index)
