"""Tests for reports and FHIR resources against hand-computed results. All data is synthetic."""

import json
from datetime import date, datetime

import pytest

from idweave.catalog import JOBS
from idweave.model import CATCH_ALL_ID
from idweave.sources.outputs import OutputFolder
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_rows,
    to_multiset,
    max_partition_fraction,
    make_merge_chain,
    settings,
    write_tables,
)

EARLY = datetime(2020, 1, 1)
LATE = datetime(2024, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, *job_args, **tables):
        return JOBS[name](spark, write_tables(tmp_path / name, **tables), *job_args)

    return run_job


def test_unapplied_reviews(run):
    result_df = run(
        "unapplied_reviews",
        identifiants_ipp=[
            *make_merge_chain("a", "b", "c"),
            *make_merge_chain("x", CATCH_ALL_ID),
            *make_merge_chain("y", CATCH_ALL_ID),
        ],
        identity_reviews=[
            (1, "a", "b", True, EARLY),
            (2, "c", "a", False, EARLY),
            (3, "a", "c", None, LATE),
            (4, "y", "x", True, EARLY),
            (6, "p", "q", True, EARLY),
            (5, "q", "p", False, LATE),
            (7, "r", "s", False, LATE),
            (8, "r", "s", True, LATE),
            (9, "r", CATCH_ALL_ID, True, LATE),
            (10, "r", "r", False, LATE),
        ],
    )
    assert_rows(
        result_df,
        ("a", "c", "split", 2, EARLY),
        ("x", "y", "merge", 4, EARLY),
        ("r", "s", "merge", 8, LATE),
    )


def test_review_merge_plan(spark, run, tmp_path):
    matched_pairs = ["ab", "bc", "pq", "qr", "uv", "xy"]
    result_df = run(
        "review_merge_plan",
        str(tmp_path / "out"),
        identifiants_ipp=[
            *make_merge_chain("c", "d"),
            ("d", "ACTIF"),
            *make_merge_chain("w", "v"),
        ],
        identity_reviews=[
            *[
                (review_id, *pair, True, EARLY)
                for review_id, pair in enumerate(matched_pairs)
            ],
            (21, "p", "r", False, LATE),
            (22, "v", "w", False, LATE),
            (23, "a", "x", False, LATE),
        ],
    )
    assert_rows(
        result_df,
        ("a", "d", 3, "merge", None),
        ("b", "d", 3, "merge", None),
        ("d", "d", 3, "keep", None),
        *[(ipp, "p", 3, "hold", 21) for ipp in "pqr"],
        *[(ipp, "u", 2, "hold", 22) for ipp in "uv"],
        ("x", "x", 2, "keep", None),
        ("y", "x", 2, "merge", None),
    )
    published_run = OutputFolder(spark, str(tmp_path / "out")).current()
    assert_rows(
        published_run.read("planned_merges"), ("a", "d"), ("b", "d"), ("y", "x")
    )
    assert published_run.read("held_groups").count() == 5


def test_duplicate_search_backtest(run):
    people = {
        "1": ("Varnel", "Ilve", "1984-03-07"),
        "2": ("VARNEL", "Ilvé", "07/03/1984"),
        "3": ("Varmel", "Ilve", "1984-03-07"),
        "4": ("Quorn", "Oda", "1950-01-01"),
        "5": ("Varnel", "Ilve", None),
        "NULL": ("Varnel", "Ilve", "1984-03-07"),
    }
    result_df = run(
        "duplicate_search_backtest",
        patients=[
            (ipp, family, None, *rest) for ipp, (family, *rest) in people.items()
        ],
        identifiants_ipp=make_merge_chain("5", "4", "2", "1"),
        identity_reviews=[
            (1, "3", "1", False, EARLY),
            (2, "4", "1", False, EARLY),
            (3, "1", "no patient", True, EARLY),
        ],
    )
    assert_rows(
        result_df,
        ("none", 1, 0, 0, 1.0, 0.2),
        ("family", 0, 1, 1, 0.0, 0.0),
        ("given", 0, 0, 0, None, 0.0),
        ("birth_date", 0, 0, 0, None, 0.0),
        ("missed", 1, 1, None, None, 0.2),
        ("not_comparable", 3, 0, None, None, 0.6),
    )


def test_address_period_breaks(run):
    periods = [
        ("a", "2020-01-01", "2020-12-31"),
        ("a", "01/01/2020", "31/12/2020"),
        ("old", "2020-03-01", "2020-03-31"),
        ("a", "2020-12-31", "2020-12-31"),
        ("a", "2021-01-01", "2021-01-10"),
        ("a", "2021-01-13", "NULL"),
        ("a", "2021-01-13", "2021-02-01"),
        ("a", "2023-01-01", "2023-01-02"),
        ("a", "2019-01-02", "2019-01-01"),
        ("a", "2018-01-01", "un jour"),
        (None, "2020-01-01", None),
        (None, "2020-02-01", None),
    ]
    result_df = run(
        "address_period_breaks",
        identifiants_ipp=make_merge_chain("old", "a"),
        adresses=[
            dict(zip(("ipp", "date_debut", "date_fin"), period)) for period in periods
        ],
    )
    assert_rows(
        result_df,
        ("a", date(2020, 3, 1), date(2020, 3, 31), "overlap", None),
        ("a", date(2020, 12, 31), date(2020, 12, 31), "overlap", None),
        ("a", date(2021, 1, 13), date(2021, 2, 1), "gap", 2),
        ("a", date(2021, 1, 13), None, "overlap", None),
        ("a", date(2023, 1, 1), date(2023, 1, 2), "overlap", None),
    )


def test_address_moves(run):
    addresses = [
        ("a", "1 r. Ilvé", "04100", "2020-01-01"),
        ("c", "1, RUE ILVÃ‰", "04 100", "2021-01-01"),
        ("b", "9 rue Oda", "75001", "2022-01-01"),
        ("c", "2 av. Oda", "75001", "2022-01-01"),
        ("c", "3 rue Basse", None, "2022-06-01"),
        ("a", "1 rue Ilve", "04100", "2023-01-01"),
        (CATCH_ALL_ID, "1 rue Haute", "04100", "2020-01-01"),
        (CATCH_ALL_ID, "2 rue Haute", "04100", "2021-01-01"),
    ]
    columns = ("ipp", "ligne_adresse", "code_postal", "date_debut")
    result_df = run(
        "stream_address_moves",
        identifiants_ipp=make_merge_chain("a", "b", "c"),
        adresses=[dict(zip(columns, address)) for address in addresses],
    )
    assert_rows(
        result_df,
        ("c", date(2022, 1, 1), "1 RUE ILVE", "04100", "2 AVENUE ODA", "75001"),
        ("c", date(2023, 1, 1), "2 AVENUE ODA", "75001", "1 RUE ILVE", "04100"),
    )


def test_registry_conflicts(run):
    entries = [
        ("sound", "ACTIF", " "),
        ("merged", "déprécié", "sound"),
        ("undone", "DEPRECIE", "sound"),
        ("undone", "ACTIF"),
        ("lost", "DEPRECIE", ""),
        ("itself", "DEPRECIE", "itself"),
        ("dangling", "DEPRECIE", "sound "),
        ("chained", "DEPRECIE", "merged"),
        ("odd", "FUSIONNE", "sound"),
        ("silent", None),
        (None, "DEPRECIE"),
    ]
    assert_rows(
        run("registry_conflicts", identifiants_ipp=entries * 2),
        ("undone", "several_targets"),
        ("lost", "no_target"),
        ("itself", "self_target"),
        ("dangling", "unknown_target"),
        ("chained", "deprecated_target"),
        ("odd", "ignored_target"),
        ("odd", "unknown_status"),
        ("silent", "unknown_status"),
    )


def test_merge_trait_conflicts(run):
    traits = [
        ("main", "Varnel", "1984-03-07", "F"),
        ("main", "Quorn", None, None),
        ("shares one", " quorn", "07/03/1984", "2"),
        ("shares one", "Odagnac", "1950-01-01", "M"),
        ("knows nothing", "NULL", "hier", "?"),
        ("other name", "Varnél", None, None),
        ("other day", None, "1984-07-03", None),
        ("other sex", None, None, "H"),
    ]
    source_ids = {ipp for ipp, *_ in traits} | {"no rows"}
    result_df = run(
        "merge_trait_conflicts",
        patients=[
            (ipp, family, None, None, birth_date, sex)
            for ipp, family, birth_date, sex in traits
        ],
        identifiants_ipp=[(ipp, "DEPRECIE", "main") for ipp in source_ids] * 2,
    )
    assert_rows(
        result_df,
        ("other name", "main", True, False, False),
        ("other day", "main", False, True, False),
        ("other sex", "main", False, False, True),
    )


def test_identity_field_merge(run):
    result_df = run(
        "identity_field_merge",
        identifiants_ipp=[("main", "ACTIF"), *make_merge_chain("former", "main")],
        patients=[
            ("main", "Varnel", None, "[]", "inconnue", "?"),
            ("main", "Zycho", None, "null", "07/03/1984", None, None, "2020-01-01"),
            ("former", "Ancien", None, '["Ilve"]', "1950-01-01", "F"),
            ("alone", "NULL"),
            ("stranger", None, None, None, None, None, "2024-05-06"),
            (None, "Quorn"),
        ],
    )
    filled_columns = ("prenoms_norm", "date_naissance_norm", "gender_fhir")
    assert_rows(
        result_df,
        ("main", "VARNEL", "Ilve", date(1984, 3, 7), "female", None, filled_columns),
        ("alone", None, None, None, "unknown", None, ()),
        ("stranger", None, None, None, "unknown", date(2024, 5, 6), ()),
    )


def test_run_reconciliation(run):
    result_df = run(
        "run_reconciliation",
        identifiants_ipp=make_merge_chain("old", "a") * 2,
        patients=[("a",), ("old",), ("b",), (None,), (None,)],
        adresses=[
            ("a",),
            ("old",),
            {"ipp": "b", "date_fin": "2099-01-01"},
            ("stray",),
            (None,),
        ],
    )
    assert_rows(
        result_df,
        ("patients", 5, 6, 0, 3, 0, 3),
        ("adresses", 5, 6, 1, 2, 2, 1),
        ("opposition_recherche", 0, 0, 0, 0, 0, 0),
    )


def test_resolve_id_spreads_join_fan_out_across_partitions(spark, run):
    ids = [(str(number),) for number in range(60)]
    with settings(spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "16"}):
        result_df = run(
            "resolve_id",
            patients=ids,
            identifiants_ipp=ids + make_merge_chain("7", "8") * 3050,
        )
        expected = {(ipp, ipp): 1 for (ipp,) in ids} | {("7", "8"): 3050}
        assert to_multiset(result_df.select("ipp", "ipp_canonique")) == expected
        assert max_partition_fraction(result_df) < 0.1


MERGE_CHAIN_TABLES = {
    "patients": [
        ("A", "Ancien", " Quorn ", '["IlvÃ©", " Oda"]', "07/03/1984", "M"),
        ("C", " Varnel", "NULL", "[]", None, "F", "2024/05/06"),
        ("bad id", "Odagnac"),
        (CATCH_ALL_ID, "Inconnu"),
    ],
    "identifiants_ipp": [
        ("A", "DEPRECIE", "B", "2019-01-01"),
        ("B", "DEPRECIE", "C", "bientôt"),
        ("C", "ACTIF"),
        ("D", "DEPRECIE", "bad id"),
    ],
    "adresses": [
        (
            "B",
            " 1 rue Oda",
            "04100",
            "Ilville",
            "NULL",
            "ancienne",
            "2010-01-01",
            "2009-01-01",
        ),
        ("C", None, None, "Odagnac", "France", None, "2005-01-01", None),
        ("C", "", "NULL"),
    ],
    "opposition_recherche": [
        ("A", "OpposÃ©", "2021-01-01"),
        ("C", "non", "2020-01-01"),
    ],
}

EXPECTED_RESOURCE_C = {
    "resourceType": "Patient",
    "id": "C",
    "extension": [{"url": "urn:example:opposition-recherche", "valueBoolean": False}],
    "identifier": [{"use": "official", "value": "C"}, {"use": "old", "value": "B"}],
    "name": [{"use": "official", "family": "VARNEL"}],
    "gender": "female",
    "birthDate": None,
    "deceasedDateTime": "2024-05-06",
    "address": [
        {
            "use": "home",
            "city": "Odagnac",
            "country": "France",
            "period": {"start": "2005-01-01"},
        },
        {
            "use": "old",
            "line": ["1 rue Oda"],
            "city": "Ilville",
            "postalCode": "04100",
            "period": {"start": "2010-01-01"},
        },
    ],
}


def to_compact_json(resource: dict) -> str:
    non_null_fields = {
        key: value for key, value in resource.items() if value is not None
    }
    return json.dumps(non_null_fields, ensure_ascii=False, separators=(",", ":"))


def test_fhir_patient_full_follows_one_hop(run):
    resources = dict(run("fhir_patient_full", **MERGE_CHAIN_TABLES).collect())
    assert resources.keys() == {"B", "C", "bad id"}
    assert resources["C"] == to_compact_json(EXPECTED_RESOURCE_C)
    assert json.loads(resources["B"]).keys().isdisjoint({"extension", "address"})


def test_fhir_api_table_has_one_active_resource_per_merge_chain(spark, run, tmp_path):
    def make_redirect_json(ipp):
        link = [{"other": {"reference": "Patient/C"}, "type": "replaced-by"}]
        return to_compact_json(
            {"resourceType": "Patient", "id": ipp, "active": False, "link": link}
        )

    merged_resource = EXPECTED_RESOURCE_C | {
        "extension": [
            {"url": "urn:example:opposition-recherche", "valueBoolean": True}
        ],
        "identifier": [
            {"use": "official", "value": "C"},
            {"use": "old", "value": "A", "period": {"end": "2019-01-01"}},
            {"use": "old", "value": "B"},
        ],
        "name": [
            {"use": "official", "family": "VARNEL", "given": ["Ilvé", "Oda"]},
            {"use": "usual", "family": "QUORN", "given": ["Ilvé", "Oda"]},
        ],
        "birthDate": "1984-03-07",
    }
    assert_rows(
        run("fhir_api_table", str(tmp_path / "out"), **MERGE_CHAIN_TABLES),
        ("A", "C", make_redirect_json("A")),
        ("B", "C", make_redirect_json("B")),
        ("C", None, to_compact_json(merged_resource)),
    )
    published_run = OutputFolder(spark, str(tmp_path / "out")).current()
    assert_rows(
        published_run.read("quarantine").select("ipp", "issues.violation"),
        ("bad id", ("bad_id",)),
        ("D", ("bad_link", "target_held_back")),
    )
    assert_rows(
        published_run.read("corrections").select("column_name"),
        ("prenoms",),
        ("opposition",),
    )
