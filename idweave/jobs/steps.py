"""Individual consolidation steps, each showing its input alongside its output.

Use these tables to trace an unexpected published value back to the rule that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave import model
from idweave.functions import codes, dates, names, text
from idweave.plans import addresses, consent, identities, master, resolution
from idweave.plans.resolution import build_one_hop_links
from idweave.sources.inputs import InputFolder

__all__ = [
    "blank_to_null",
    "status_normalize",
    "family_name_normalize",
    "given_names_flatten",
    "multi_format_date",
    "iso_date_render",
    "gender_decode",
    "opt_out_text_normalize",
    "opt_out_decode",
    "stage_audit",
    "record_priority",
    "open_period_filter",
    "address_json",
    "one_per_key",
    "latest_opt_out",
    "enrich_address",
    "enrich_opt_out",
    "final_projection",
]

_LIFE_DATES = ("date_naissance", "date_deces")


def blank_to_null(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trim address values, converting empty strings and the literal "NULL" to null."""
    _, *value_columns = model.SOURCE_COLUMNS[model.ADDRESSES]
    df = InputFolder(spark, input_dir).addresses
    return df.select(
        "ipp", *[text.blank_to_null(name).alias(name) for name in value_columns]
    )


def status_normalize(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show each registry row's status before and after cleaning."""
    df = InputFolder(spark, input_dir).registry
    return df.select(
        "ipp", "statut", codes.clean_status("statut").alias("statut_nettoye")
    )


def family_name_normalize(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show each birth surname before and after it is trimmed and upper-cased."""
    cleaned = text.trim_and_upper("nom_naissance").alias("nom_naissance_norm")
    return InputFolder(spark, input_dir).patients.select(
        "ipp", "nom_naissance", cleaned
    )


def given_names_flatten(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show each list of given names before and after its brackets and quotes are removed."""
    flattened = names.flatten_given_names("prenoms").alias("prenoms_norm")
    return InputFolder(spark, input_dir).patients.select("ipp", "prenoms", flattened)


def multi_format_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show each birth and death date before and after parsing."""
    parsed = [dates.parse_date(name).alias(f"{name}_norm") for name in _LIFE_DATES]
    return InputFolder(spark, input_dir).patients.select("ipp", *_LIFE_DATES, *parsed)


def iso_date_render(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show each raw birth and death date alongside the ISO format used in FHIR documents."""
    iso = [
        dates.iso_date(dates.parse_date(name)).alias(f"{name}_iso")
        for name in _LIFE_DATES
    ]
    return InputFolder(spark, input_dir).patients.select("ipp", *_LIFE_DATES, *iso)


def gender_decode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show each sex code alongside its FHIR gender."""
    df = InputFolder(spark, input_dir).patients
    return df.select("ipp", "sexe", codes.fhir_gender("sexe").alias("gender_fhir"))


def opt_out_text_normalize(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show each consent answer's raw value, published value and normalised lookup key."""
    return InputFolder(spark, input_dir).answers.select(
        "ipp",
        "opposition",
        F.trim("opposition").alias(consent.RAW_COLUMN),
        codes.normalize_answer("opposition").alias("opposition_norm"),
    )


def opt_out_decode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show every consent answer with its opt-out flag and date, including superseded answers."""
    return consent.decode(InputFolder(spark, input_dir).answers)


def stage_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show each raw patient row once per distinct link, with that link's registry listings."""
    tables = InputFolder(spark, input_dir)
    return resolution.resolve(
        tables.patients, build_one_hop_links(tables.registry)
    ).select(
        "ipp",
        "ipp_canonique",
        "statut_nettoye",
        *identities.COLUMNS_TO_CLEAN,
        "listings",
    )


def record_priority(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show the first two sort keys used to rank resolved patient rows; 0 ranks ahead of 1."""
    tables = InputFolder(spark, input_dir)
    resolved = resolution.resolve_per_listing(
        tables.patients, build_one_hop_links(tables.registry)
    )
    return identities.prepare_candidates(resolved).select(
        "ipp",
        "ipp_canonique",
        "statut_nettoye",
        "date_fin_validite",
        identities.is_not_active().cast("int").alias("priorite_statut"),
        F.col("ended").cast("int").alias("priorite_validite"),
    )


def open_period_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the address rows with no end date, which are the candidates for the current address."""
    return InputFolder(spark, input_dir).addresses.filter(addresses.is_open())


def address_json(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show every address row as the JSON object that would be published for it."""
    df = InputFolder(spark, input_dir).addresses
    return addresses.with_json(df).select("ipp", "adresse_json")


def one_per_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show the open address selected for each canonical id, with its source id."""
    tables = InputFolder(spark, input_dir)
    current_addresses = addresses.current_addresses(
        tables.addresses, build_one_hop_links(tables.registry)
    )
    return current_addresses.drop("adresse_json").withColumnRenamed(
        "start", "date_debut"
    )


def latest_opt_out(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show the latest consent answer for each canonical id, with its source id."""
    tables = InputFolder(spark, input_dir)
    return consent.current_answers(tables.answers, build_one_hop_links(tables.registry))


def enrich_address(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show each patient's identity with the current address, if there is one."""
    tables = InputFolder(spark, input_dir)
    links = build_one_hop_links(tables.registry)
    records = identities.select_best_records(tables.patients, links)
    enriched = master.enrich(
        records, addresses.current_addresses(tables.addresses, links)
    )
    return enriched.select("ipp_canonique", *identities.CLEAN_FIELDS, "adresse_json")


def enrich_opt_out(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show each patient's identity with the latest consent answer, if there is one."""
    tables = InputFolder(spark, input_dir)
    links = build_one_hop_links(tables.registry)
    records = identities.select_best_records(tables.patients, links)
    enriched = master.enrich(records, consent.current_answers(tables.answers, links))
    return enriched.select(
        "ipp_canonique", *identities.CLEAN_FIELDS, *consent.ANSWER_FIELDS
    )


def final_projection(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ten-column patient table as a lazy DataFrame, without publishing a run."""
    return master.consolidate(InputFolder(spark, input_dir).sources)
