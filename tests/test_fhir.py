"""Tests for FHIR resource validation and export. The invalid documents are synthetic."""

import json
from collections import Counter

import pyarrow as pa
import pytest

from idweave.functions.fhir import replaced_patient
from idweave.jobs import fhir
from idweave.plans import validation
from idweave.sources.outputs import OutputFolder
from tests.awkward import generate_edge_case_tables
from tests.support import to_multiset, evaluate_rule, run_spec_sql, write_tables

VALID_RESOURCE = {
    "resourceType": "Patient",
    "id": "a-1.B",
    "extension": [{"url": "urn:example:opposition-recherche", "valueBoolean": False}],
    "identifier": [{"use": "old", "value": "null [] {}", "period": {"end": "2020-02"}}],
    "name": [{"use": "official", "family": 'VAR"NEL', "given": ["Ilvé", "Oda"]}],
    "gender": "other",
    "birthDate": "1984",
    "deceasedDateTime": "2020-02-29T23:10:00+01:00",
    "address": [
        {"line": ["1 rue Oda"], "period": {"start": "2020-02-10", "end": "2020-02"}}
    ],
}

ERROR_CASES = [
    ("not_a_patient", {"resourceType": "Person"}),
    ("unknown_element", {"surname": "Varnel"}),
    ("bad_structure", {"id": 5}),
    ("bad_structure", {"name": [{"family": {"x": 1}}]}),
    ("bad_structure", {"name": [{"family": "Varnel"}, {"surname": "X"}]}),
    ("bad_structure", {"name": [{"given": ["Oda", 7]}]}),
    ("bad_structure", {"address": [{"period": {"from": "2020"}}]}),
    ("bad_link", {"link": [{"other": {"reference": "Patient/1"}, "type": "merged"}]}),
    ("bad_link", {"link": [{"type": "replaced-by"}]}),
    ("bad_id", {"id": "1 "}),
    ("bad_id", {"id": "1" * 65}),
    ("empty_element", {"name": [{"given": [None]}]}),
    ("empty_element", {"address": []}),
    ("empty_element", {"address": [{"period": {}}]}),
    ("blank_string", {"name": [{"family": ""}]}),
    ("blank_string", {"address": [{"city": "Odagnac"}, {"line": ["\t"]}]}),
    (
        "string_too_long",
        {"name": [{"family": "a" * (validation.MAX_STRING_LENGTH + 1)}]},
    ),
    ("bad_extension", {"extension": [{"valueBoolean": True}]}),
    ("bad_extension", {"extension": [{"url": "urn:example:flag"}]}),
    ("bad_gender", {"gender": "F"}),
    ("bad_identifier_use", {"identifier": [{"use": "former"}]}),
    ("bad_name_use", {"name": [{"use": "birth"}]}),
    ("bad_address_use", {"address": [{"use": "domicile"}]}),
    ("bad_date", {"birthDate": "1983-02-29"}),
    ("bad_date", {"birthDate": "1984-03-07T00:00:00Z"}),
    ("bad_date", {"deceasedDateTime": "2020-02-29T23:10:00"}),
    ("bad_date", {"address": [{"period": {"start": "07/03/1984"}}]}),
    (
        "reversed_period",
        {"address": [{"period": {"start": "2021", "end": "2020-12-31"}}]},
    ),
]

WARNING_CASES = [
    ("control_character", {"name": [{"family": "VAR\x07NEL"}]}),
    ("padded_string", {"name": [{"family": "\xa0VARNEL"}]}),
    ("placeholder_birth_date", {"birthDate": "1900-01-01"}),
    ("death_before_birth", {"birthDate": "2021-01-01"}),
]


def validate_documents(spark, documents):
    """Return the validation errors and warnings for each JSON document."""
    validated_df = validation.check_resources(
        spark.createDataFrame(pa.table({"resource_json": documents}))
    )
    return validated_df.select(
        *map(validation.violations_of, ("error", "warning"))
    ).collect()


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=11)
    )


def test_valid_resource_has_no_violations(spark):
    assert validate_documents(spark, [json.dumps(VALID_RESOURCE)]) == [([], [])]


def test_redirect_resource_has_no_violations(spark):
    redirects = evaluate_rule(spark, lambda ipp: replaced_patient(ipp, ipp), ["1"])
    assert validate_documents(spark, redirects) == [([], [])]


def test_each_invalid_resource_reports_only_expected_error(spark):
    results = validate_documents(
        spark, [json.dumps(VALID_RESOURCE | override) for _, override in ERROR_CASES]
    )
    assert [errors for errors, _ in results] == [[name] for name, _ in ERROR_CASES]


def test_implausible_values_report_only_warnings(spark):
    results = validate_documents(
        spark, [json.dumps(VALID_RESOURCE | override) for _, override in WARNING_CASES]
    )
    assert results == [([], [name]) for name, _ in WARNING_CASES]


def test_compact_and_spaced_json_have_same_violations(spark):
    base_resource = VALID_RESOURCE | {
        "identifier": [
            {"use": "old", "value": "null [] {}", "period": {"end": "2020-02-28"}}
        ],
        "name": [{"use": "official", "family": "VARNEL", "given": ["Ilvé", "Oda"]}],
        "birthDate": "1984-03-31",
        "deceasedDateTime": "2020-04-30",
        "address": [{"line": ["1 rue Oda"], "period": {"start": "2020-02-10"}}],
    }
    birth_dates = (
        "0000-01-01",
        "1984-04-31",
        "1984-02-30",
        "1984-02-29",
        "1984-13-01",
        "1984-01-00",
    )
    overrides = [
        {},
        *[override for _, override in ERROR_CASES + WARNING_CASES],
        *[{"birthDate": d} for d in birth_dates],
    ]
    overrides.append(
        {"address": [{"period": {"start": "2021-01-01", "end": "2020-12-31"}}]}
    )
    documents = [base_resource | override for override in overrides]
    compact = [
        json.dumps(doc, separators=(",", ":"), ensure_ascii=False) for doc in documents
    ]
    assert validate_documents(spark, compact) == validate_documents(
        spark, list(map(json.dumps, documents))
    )
    malformed = [compact[0][:-1] + suffix for suffix in (",}", ',"id":"2"}', "}}", "")]
    assert (
        evaluate_rule(spark, validation.is_plain, [compact[0], *malformed])
        == [True] + [False] * 4
    )


def test_unparseable_documents_report_unreadable_json(spark):
    documents = [
        json.dumps(VALID_RESOURCE)[:-9],
        json.dumps(VALID_RESOURCE | {"name": "Varnel"}),
        "",
        None,
    ]
    assert all(
        "unreadable_json" in errors
        for errors, _ in validate_documents(spark, documents)
    )


def test_publishes_only_valid_resources(spark, awkward, tmp_path):
    report = fhir.fhir_full_validation(spark, awkward, str(tmp_path)).collect()
    run = OutputFolder(spark, str(tmp_path)).current()
    published, rejected = (
        to_multiset(run.read(table).select("ipp_canonique", "resource_json"))
        for table in ("resources", "held_back")
    )
    assert published + rejected == to_multiset(
        run_spec_sql(awkward, "fhir_patient_full")
    )
    assert {row.ipp_canonique for row in report if row.published} == {
        ipp for ipp, _ in published
    }
    assert all(row.published == (not row.errors) for row in report)
    assert rejected and all(ipp.isascii() and ipp.isalnum() for ipp, _ in published)


def test_bulk_export_rerun_writes_each_document_once_unchanged(
    spark, awkward, tmp_path
):
    for _ in range(2):
        fhir.fhir_bulk_export(spark, awkward, str(tmp_path))
    export_dir = tmp_path / "current" / "Patient.ndjson"
    lines = [
        line
        for file in export_dir.glob("part-*")
        for line in file.read_bytes().splitlines()
    ]
    documents = to_multiset(run_spec_sql(awkward, "fhir_patient_json"))
    assert Counter(lines) == Counter(
        text.encode() for ipp, text in documents if ipp is not None
    )
