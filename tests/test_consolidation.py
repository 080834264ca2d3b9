"""Tests for patient consolidation with hand-computed cases. All patients are synthetic."""

import csv
import datetime
import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from idweave import model
from idweave.jobs import consent, consolidation
from idweave.plans import master
from idweave.sources.inputs import InputFolder
from idweave.sources.outputs import OutputFolder, PublicationError
from tests.awkward import generate_edge_case_tables
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_table,
    get_executed_plan,
    settings,
    run_spec_sql,
    stopping_before_publication,
    write_tables,
)

EXTRACTS = {
    model.PATIENTS: """\
ipp,nom_naissance,nom_usuel,prenoms,date_naissance,sexe,date_deces,date_fin_validite,
main, Varnel ,Quorn,"[""Ilvé "",""Oda""]",,Femme,15/04/2023,2099-12-31,
former,Varnelle,,"[""Ilve""]",1984-03-07,F,,,
a,First,,[],1950/01/02,1,,,
b,Second,,,02-01-1951,,,,
c,Third,,"[""Cé""]",2004-02-30,X,,,
twice,Split,,,,,,,
padded,Padded,,,,,,,
ignored,Ignored,,,,,,,
untargeted,Untargeted,,,,,,,
9,Nine,,,,,,,
10,Ten,,,,,,,
11,Ended,,,,,,junk,
tie,Tie,,"[""Ilve "",""Oda""]",,,,,
tie,Tie,,"[""Ilve"",""Oda""]",,,,NULL,
,Nobody,,,,,,,
,Somebody,,,,,,,
""",
    model.REGISTRY: """\
ipp,statut,ipp_principal,date_modification
main,actif,,
former,DÉPRÉCIÉ,main,
a,DEPRECIE,b,
b,DEPRECIE,c,
c,ACTIF,,
twice,DEPRECIE,left,
twice,DEPRECIE,right,
padded,DEPRECIE, main,
ignored,ACTIF,main,
untargeted,DEPRECIE, ,
9,DEPRECIE,numbers,
10,DEPRECIE,numbers,
11,DEPRECIE,numbers,
""",
    model.ADDRESSES: """\
ipp,ligne_adresse,code_postal,ville,pays,type_adresse,date_debut,date_fin,etage
main,1 rue Ilve,04100,Odagnac,France,actuelle,2010-01-01,,
former,"2 rue ""Oda"", fond",,Ilville ,France,ancienne,01/01/2015,NULL,3
main,3 rue Future,04100,Odagnac,France,actuelle,2020-01-01,2099-01-01,
c,4 rue Floue,,,,,,junk,
,5 rue Sans,,,,,,,
stranger,6 rue Seule,,,,,,,
""",
    model.ANSWERS: """\
ipp,opposition,date_recueil
former,oui,2020-05-01
main, non ,01/05/2020
c,oui,2019-01-01
c,peut-être,2021-01-01
tie,non,2022-02-02
tie,Opposé,2022-02-02
,oui,2022-01-01
stranger,O,2022-01-01
""",
}


@pytest.fixture(scope="module")
def extracts(tmp_path_factory):
    folder = tmp_path_factory.mktemp("extracts")
    for name, content in EXTRACTS.items():
        (folder / f"{name}.csv").write_text(content, encoding="utf-8")
    return str(folder)


@pytest.fixture(scope="module")
def patients(spark, extracts):
    rows = consolidation.patient_master(spark, extracts).collect()
    rows_by_id = {row.ipp_canonique: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def test_selects_surviving_record_per_canonical_id(patients):
    assert {ipp: row.nom_naissance_norm for ipp, row in patients.items()} == {
        "main": "VARNEL",
        "b": "FIRST",
        "c": "THIRD",
        "left": "SPLIT",
        "right": "SPLIT",
        " main": "PADDED",
        "ignored": "IGNORED",
        "untargeted": "UNTARGETED",
        "numbers": "TEN",
        "tie": "TIE",
        None: "SOMEBODY",
    }


def test_does_not_fill_nulls_in_surviving_record(patients):
    assert patients["main"].date_naissance_norm is None


def test_uses_column_values_as_final_tiebreaker(patients):
    assert patients["tie"].prenoms_norm == "Ilve,Oda"


def test_keeps_latest_open_address_across_ids_with_raw_values_and_extra_columns(
    patients,
):
    assert patients["main"].adresse_json == (
        '{"ligne_adresse":"2 rue \\"Oda\\", fond","ville":"Ilville ","pays":"France",'
        '"type_adresse":"ancienne","date_debut":"01/01/2015","date_fin":"NULL","etage":"3"}'
    )
    assert patients["c"].adresse_json is None


@pytest.mark.parametrize(
    "ipp, answer",
    [
        ("main", (False, "non", datetime.date(2020, 5, 1))),
        ("c", (None, "peut-être", datetime.date(2021, 1, 1))),
        ("tie", (True, "Opposé", datetime.date(2022, 2, 2))),
        ("b", (None, None, None)),
    ],
    ids=[
        "own id wins the day",
        "unreadable is no no",
        "objection wins a tie",
        "no answer",
    ],
)
def test_keeps_latest_answer(patients, ipp, answer):
    assert patients[ipp][6:9] == answer


def test_null_ids_do_not_match_in_joins(patients):
    assert patients[None][5:9] == (None, None, None, None)
    assert "id" not in json.loads(patients[None].patient_fhir_json)


def test_fhir_json_omits_null_fields_but_keeps_null_and_empty_given_names(patients):
    assert patients["main"].patient_fhir_json == (
        '{"resourceType":"Patient","id":"main","identifier":[{"use":"official","value":"main"}],'
        '"name":[{"use":"official","family":"VARNEL","given":["Ilvé ,Oda"]}],'
        '"gender":"female","deceasedDateTime":"2023-04-15"}'
    )
    assert (
        '"given":[""]}],"gender":"male","birthDate":"1950-01-02"}' in patients["b"][-1]
    )
    assert '"given":[null]' in patients["left"].patient_fhir_json


def test_csv_export_is_complete_after_interruption_and_rerun(
    spark, extracts, patients, tmp_path
):
    consolidation.csv_sink(spark, extracts, str(tmp_path))
    with stopping_before_publication():
        consolidation.csv_sink(spark, extracts, str(tmp_path))
    consolidation.csv_sink(spark, extracts, str(tmp_path))

    csv_dir = Path(
        OutputFolder(spark, str(tmp_path)).current().location("patient_master", "csv")
    )
    records = []
    for file in csv_dir.glob("*.csv"):
        header, *rows = csv.reader(file.read_text(encoding="utf-8").splitlines())
        assert header == list(master.MASTER_TYPES)
        records += rows
    assert len(records) == len(patients)
    main = patients["main"]
    expected = [
        "main",
        "VARNEL",
        "Ilvé ,Oda",
        "",
        "female",
        main.adresse_json,
        "false",
        "non",
    ]
    assert [*expected, "2020-05-01", main.patient_fhir_json] in records


def test_audit_mode_writes_intermediate_tables(spark, extracts, tmp_path):
    consolidation.patient_master(spark, extracts, str(tmp_path), audit=True)
    run = OutputFolder(spark, str(tmp_path)).current()
    stages = ("id_mapping", "resolve_id", "best_record")
    assert [run.read(stage).count() for stage in stages] == [13, 17, 11]


def test_result_is_independent_of_input_order_and_duplicates(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    shuffled = {
        n: random.Random(0).sample(rows * 2, len(rows) * 2)
        for n, rows in tables.items()
    }
    assert_same_table(
        consolidation.patient_master(
            spark, write_tables(tmp_path / "shuffled", **shuffled)
        ),
        run_spec_sql(write_tables(tmp_path / "plain", **tables), "patient_master"),
    )


def test_plan_reduces_before_each_shuffle_and_has_no_python_udfs(spark, sample_data):
    with settings(spark, CLUSTER_LIKE_CONF):
        sources = InputFolder(spark, str(sample_data / "sf0.001")).sources
        plan = get_executed_plan(master.consolidate(sources))
    assert plan.count("row_number(), 1, Partial") == 6
    assert plan.count("Exchange hashpartitioning(ipp_canonique") == 3
    for forbidden in ("Python", "Cartesian", "NestedLoop", "SinglePartition"):
        assert forbidden not in plan


def test_typed_and_rejected_row_counts_sum_to_patient_count(
    spark, sample_data, tmp_path
):
    folder = str(sample_data / "sf0.001")
    published_count = consolidation.patient_table_typed(
        spark, folder, str(tmp_path)
    ).count()
    rejected_count = (
        OutputFolder(spark, str(tmp_path)).current().read("rejects").count()
    )
    assert rejected_count > 0
    assert (
        published_count + rejected_count
        == run_spec_sql(folder, "patient_master").num_rows
    )


def test_rejects_typed_table_with_schema_mismatch_or_duplicate_id(spark):
    valid_df = spark.range(1).select(
        *[
            F.lit(None).cast(dtype).alias(name)
            for name, dtype in master.ANALYSIS_TYPES.items()
        ]
    )
    consolidation.check_analysis_table(valid_df)
    for invalid_df in (
        valid_df.withColumn("code_postal", F.lit(4100)),
        valid_df.union(valid_df),
    ):
        with pytest.raises(PublicationError):
            consolidation.check_analysis_table(invalid_df)


def test_rejects_cohort_with_opted_out_patient(spark):
    opted_out_df = spark.sql(
        "select '1' as ipp_canonique, true as opposition_recherche"
    )
    with pytest.raises(PublicationError):
        consent.check_no_opt_outs(opted_out_df.select("ipp_canonique"), opted_out_df)
