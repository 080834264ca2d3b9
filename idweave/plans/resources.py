"""Build the datasets served by a FHIR API: full Patient resources, redirects and a search index."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.functions import fhir
from idweave.functions.arrays import null_if_empty
from idweave.functions.dates import iso_date, parse_date
from idweave.functions.names import given_name_list
from idweave.functions.text import blank_to_null, letters_key
from idweave.model import Sources
from idweave.operators.frames import compute_once, union_all
from idweave.operators.skew import lookup_join
from idweave.plans import addresses, consent, identities, resolution
from idweave.sources.scratch import stage

OFFICIAL = "official"


def _with_names(records: DataFrame) -> DataFrame:
    """Add ``names``: the official name if non-empty, followed by the usual name if it differs."""
    name_parts = compute_once(
        records,
        birth_name=blank_to_null("nom_naissance_norm"),
        usual_name=F.upper(blank_to_null("nom_usuel")),
        given_names=given_name_list("prenoms"),
    )
    birth_name = F.col("birth_name")
    usual_name = F.col("usual_name")

    def build_name(use: str, family: Column) -> Column:
        return fhir.json_element(
            name_use=F.lit(use), family_name=family, given_names="given_names"
        )

    has_official = birth_name.isNotNull() | (F.size("given_names") > 0)
    has_usual = usual_name.isNotNull() & ~usual_name.eqNullSafe(birth_name)
    name_entries = F.array(
        F.when(has_official, build_name(OFFICIAL, birth_name)),
        F.when(has_usual, build_name("usual", usual_name)),
    )
    return name_parts.withColumn("names", F.array_compact(name_entries))


def names(records: DataFrame) -> DataFrame:
    """Return the official and usual names of each selected record, with given names as an array."""
    return _with_names(records).select("ipp_canonique", F.inline("names"))


def _get_former_ids(patient_ids: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the ids merged into each patient, with the latest registry date for each merge."""
    entries = resolution.normalize_registry(registry).filter(resolution.is_merged())
    return (
        lookup_join(entries, patient_ids, ["ipp_canonique"], "left_semi")
        .groupBy("ipp_canonique", F.col("ipp").alias("id_value"))
        .agg(F.max(parse_date("date_modification")).alias("period_end"))
    )


def build_identifiers(patient_ids: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each patient's official id and the former ids merged into it."""
    official_ids = patient_ids.select(
        "ipp_canonique",
        F.col("ipp_canonique").alias("id_value"),
        F.lit(OFFICIAL).alias("id_use"),
        F.lit(None).cast("date").alias("period_end"),
    )
    former_ids = _get_former_ids(patient_ids, registry).withColumn(
        "id_use", F.lit("old")
    )
    return official_ids.unionByName(former_ids)


def _collect_sorted_elements(
    df: DataFrame,
    output_col: str,
    get_sort_keys: Callable[[Column], list[Column]],
    build_element: Callable[[Column], Column],
) -> DataFrame:
    """Collect each patient's distinct rows into a sorted array of resource elements.

    Only the input rows are shuffled; sort keys and elements are computed after the shuffle.
    """

    def to_sortable_struct(row: Column) -> Column:
        return F.struct(
            F.struct(*get_sort_keys(row)).alias("order"),
            build_element(row).alias("element"),
        )

    distinct_rows = F.collect_set(F.struct(*df.drop("ipp_canonique").columns))
    elements = F.sort_array(F.transform(distinct_rows, to_sortable_struct))["element"]
    # A patient's rows are spread across partitions, so map-side aggregation would save nothing.
    return (
        df.repartition("ipp_canonique")
        .groupBy("ipp_canonique")
        .agg(elements.alias(output_col))
    )


def _build_old_identifier(row: Column) -> Column:
    period = fhir.period(end=row["period_end"])
    return fhir.json_element(use=F.lit("old"), value=row["id_value"], period=period)


def _build_address(row: Column) -> Column:
    return fhir.json_element(
        use=row["address_use"],
        line=F.when(row["address_line"].isNotNull(), F.array(row["address_line"])),
        city=row["city"],
        postalCode=row["postal_code"],
        country=row["country"],
        period=fhir.period(start=row["period_start"], end=row["period_end"]),
    )


def build_full_resources(sources: Sources) -> DataFrame:
    """Build a full Patient per person, with former ids, all names, all addresses and the opt-out.

    The catch-all id is filtered out before any history is aggregated. Only the person ids are
    staged for this, so the records keep their deduplication partitioning for the detail joins.
    """
    links = resolution.build_one_hop_links(sources.registry)
    ids = stage(
        resolution.get_canonical_patient_ids(sources.patients, links).filter(
            identities.has_person_id()
        )
    )
    return _assemble_resources(
        identities.select_person_records(sources.patients, links),
        _get_former_ids(ids, sources.registry),
        _build_address_history(ids, sources.addresses, links),
        consent.current_answers(sources.answers, links),
    )


def build_reconciled_resources(sources: Sources, person_links: DataFrame) -> DataFrame:
    """Return ``(ipp, replaced_by, resource_json)`` with one active Patient per person, reconciled
    field by field across all their ids, and a redirect to it for each merged id.
    """
    links = person_links.drop("date_modification")
    persons = stage(identities.reconcile_persons(sources.patients, links))
    ids = persons.select("ipp_canonique")
    merged_links = person_links.filter(resolution.is_merged())
    merged_links = lookup_join(merged_links, ids, ["ipp_canonique"], "left_semi")
    former_ids = merged_links.select("ipp_canonique", "ipp", "date_modification")
    active_resources = _assemble_resources(
        persons,
        former_ids.toDF("ipp_canonique", "id_value", "period_end"),
        _build_address_history(ids, sources.addresses, links),
        consent.current_answers(sources.answers, links),
    )
    return _links_to_redirects(merged_links).unionByName(
        active_resources.withColumnRenamed("ipp_canonique", "ipp"),
        allowMissingColumns=True,
    )


def _build_address_history(
    ids: DataFrame, address_df: DataFrame, links: DataFrame
) -> DataFrame:
    # Without the catch-all id, the join needs no salting and the aggregation reuses its shuffle.
    remapped = resolution.remap_to_canonical_ids(address_df, links)
    return addresses.build_history(ids, remapped.filter(identities.has_person_id()))


def _assemble_resources(
    persons: DataFrame, former_ids: DataFrame, history: DataFrame, answers: DataFrame
) -> DataFrame:
    detail_dfs = (
        _collect_sorted_elements(
            former_ids,
            "former_ids",
            lambda row: [row["id_value"]],
            _build_old_identifier,
        ),
        _collect_sorted_elements(
            history,
            "places",
            lambda row: addresses.history_order(row.getField),
            _build_address,
        ),
        answers.select("ipp_canonique", consent.FLAG_COLUMN),
    )
    for detail_df in detail_dfs:
        persons = persons.join(detail_df, "ipp_canonique", "left")
    return _with_names(persons).select(
        "ipp_canonique", _build_resource_json().alias("resource_json")
    )


def _build_resource_json() -> Column:
    def build_human_name(name: Column) -> Column:
        given = null_if_empty(name["given_names"])
        return fhir.json_element(
            use=name["name_use"], family=name["family_name"], given=given
        )

    opt_out = fhir.json_element(
        url=F.lit(fhir.OPT_OUT_EXTENSION_URL), valueBoolean=consent.FLAG_COLUMN
    )
    open_period = fhir.period(end=F.lit(None).cast("date"))
    official_id = F.array(
        fhir.json_element(
            use=F.lit(OFFICIAL), value="ipp_canonique", period=open_period
        )
    )
    return F.to_json(
        fhir.json_element(
            resourceType=F.lit(fhir.RESOURCE_TYPE),
            id="ipp_canonique",
            extension=F.when(F.isnotnull(consent.FLAG_COLUMN), F.array(opt_out)),
            identifier=F.coalesce(F.concat(official_id, "former_ids"), official_id),
            name=null_if_empty(F.transform("names", build_human_name)),
            gender="gender_fhir",
            birthDate=iso_date("date_naissance_norm"),
            deceasedDateTime=iso_date("date_deces_norm"),
            address="places",
        )
    )


def build_redirects(patients: DataFrame, transitive_links: DataFrame) -> DataFrame:
    """Build an inactive Patient for each merged id whose merge chain ends at a patient."""
    canonical_ids = resolution.get_canonical_patient_ids(patients, transitive_links)
    merged_links = transitive_links.filter(resolution.is_merged())
    return _links_to_redirects(
        lookup_join(merged_links, canonical_ids, ["ipp_canonique"], "left_semi")
    )


def _links_to_redirects(links: DataFrame) -> DataFrame:
    return links.select(
        "ipp",
        F.col("ipp_canonique").alias("replaced_by"),
        fhir.replaced_patient("ipp", "ipp_canonique").alias("resource_json"),
    )


def build_search_index(
    patients: DataFrame, registry: DataFrame, address_df: DataFrame
) -> DataFrame:
    """Build the distinct ``(search_param, search_value)`` index entries for each patient."""
    links = resolution.build_one_hop_links(registry)
    records = stage(identities.select_records_with_id(patients, links))
    patient_ids = records.select("ipp_canonique")

    def build_entries(df: DataFrame, values: dict[str, Column]) -> DataFrame:
        params = [
            fhir.json_element(search_param=F.lit(p), values=v)
            for p, v in values.items()
        ]
        return df.select("ipp_canonique", F.inline(F.array(*params))).select(
            "search_param",
            F.explode(F.array_distinct("values")).alias("search_value"),
            "ipp_canonique",
        )

    identity_params = {
        "identifier": F.array("ipp_canonique"),
        "family": F.transform(F.array("birth_name", "usual_name"), letters_key),
        "given": F.transform("given_names", letters_key),
        "birthdate": F.array(iso_date("date_naissance_norm")),
        "gender": F.array("gender_fhir"),
    }
    open_addresses = resolution.join_to_patients(
        patient_ids, address_df.filter(addresses.is_open()), links
    )
    entry_dfs = [
        build_entries(_with_names(records), identity_params),
        build_entries(
            _get_former_ids(patient_ids, registry), {"identifier": F.array("id_value")}
        ),
        build_entries(
            open_addresses,
            {"address-postalcode": F.array(blank_to_null("code_postal"))},
        ).distinct(),
    ]
    return union_all(entry_dfs).filter(F.col("search_value") != "")
