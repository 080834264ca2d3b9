"""Tests for the consent jobs with hand-computed cases. All patients and mojibake are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from idweave.jobs import consent
from idweave.model import CATCH_ALL_ID
from tests.support import assert_rows, make_merge_chain, write_tables

ANSWERS = [
    ("objects", "non", "2020-01-01"),
    ("objects", "oui", "2021-01-01"),
    ("withdrew", "oui", "2020-01-01"),
    ("withdrew", "non", "02/01/2020"),
    ("masked", "oui", "2020-01-01"),
    ("masked", "", "2021-01-01"),
    ("unclear", "oui", "2019-01-01"),
    ("unclear", "non", "2020-01-01"),
    ("unclear", "peut-être", "2021-01-01"),
    ("undated", "oui", "hier"),
    ("undated", "non", "2021-01-01"),
    ("old id", "oui", "2021-01-01"),
    ("same day", "non", "2021-01-01"),
    ("no patient", "oui", None),
    ("no patient", None, "2021-01-01"),
    (None, "oui", None),
    (None, "non", "2021-01-01"),
]


@pytest.fixture(scope="module")
def answered(tmp_path_factory):
    ids = ["objects", "masked", "unclear", "undated", "same day", CATCH_ALL_ID, None]
    return write_tables(
        tmp_path_factory.mktemp("answered"),
        patients=[
            *[(ipp,) for ipp in ids],
            ("withdrew", "Varnel", None, "Ilve", "1984-03-07", "F", "2022-01-01"),
            ("silent", "Quorn", None, "Oda", "inconnue", "?", "NULL"),
        ],
        identifiants_ipp=make_merge_chain("old id", "same day"),
        opposition_recherche=ANSWERS * 2,
    )


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("history"),
        identifiants_ipp=make_merge_chain("old", "a"),
        opposition_recherche=[
            ("old", "oui", "2020-01-31"),
            ("a", "O", "2020-02-10"),
            ("a", "non", "2020-02-10"),
            ("a", "?", "2020-04-01"),
            ("a", "", "2020-04-02"),
            ("a", "non", "2020-09-01"),
            ("old", "oui", "2020-09-01"),
            ("a", "oui", "sans date"),
            ("b", "oui", "2020-01-05"),
            ("b", "non", "2020-01-20"),
            ("b", "oui", "2020-05-31"),
            (None, "oui", "2019-01-01"),
        ],
    )


def test_reports_each_type_of_hidden_objection(spark, answered):
    assert_rows(
        consent.hidden_objections(spark, answered),
        ("masked", None, True, False, False),
        ("undated", False, False, True, False),
        ("same day", False, False, False, True),
        ("no patient", None, True, True, False),
    )


@pytest.mark.parametrize(
    "job", [consent.research_cohort, consent.research_cohort_reconciled]
)
def test_cohort_includes_only_patients_with_no_answer_or_no_objection(
    spark, answered, job
):
    assert_rows(
        job(spark, answered),
        ("withdrew", "no_objection", "female", 1984, True),
        ("silent", "no_answer", "unknown", None, False),
    )


def test_merges_consecutive_answers_with_same_flag_into_one_period(spark, history):
    assert_rows(
        consent.opt_out_periods(spark, history),
        ("a", date(2020, 1, 31), date(2020, 4, 1), True, 2),
        ("a", date(2020, 4, 1), date(2020, 9, 1), None, 2),
        ("a", date(2020, 9, 1), None, False, 1),
        ("b", date(2020, 1, 5), date(2020, 1, 20), True, 1),
        ("b", date(2020, 1, 20), date(2020, 5, 31), False, 1),
        ("b", date(2020, 5, 31), None, True, 1),
    )


def test_counts_started_ended_and_active_objections_per_month(spark, history):
    assert_rows(
        consent.objections_monthly(spark, history),
        (date(2020, 1, 1), 2, 1, 1),
        (date(2020, 2, 1), 0, 0, 1),
        (date(2020, 3, 1), 0, 0, 1),
        (date(2020, 4, 1), 0, 1, 0),
        (date(2020, 5, 1), 1, 0, 1),
    )


@pytest.mark.parametrize(
    "own, strangers, stranded, cohort",
    [
        ("non", "oui", [], [("2", "no_objection")]),
        ("oui", "non", [("2", None, "2", "2", date(2020, 1, 1))], []),
    ],
)
def test_answer_under_catch_all_id_does_not_create_or_mask_objection(
    spark, tmp_path, own, strangers, stranded, cohort
):
    folder = write_tables(
        tmp_path,
        patients=[("1",), (CATCH_ALL_ID,), ("NULL",)],
        identifiants_ipp=make_merge_chain("1", "2", CATCH_ALL_ID),
        opposition_recherche=[
            ("2", own, "2020-01-01"),
            (CATCH_ALL_ID, strangers, "2024-01-01"),
        ],
    )
    assert_rows(consent.stranded_objections(spark, folder), *stranded)
    cohort_df = consent.research_cohort_reconciled(spark, folder)
    assert_rows(cohort_df.select("ipp_canonique", "basis"), *cohort)


def test_mojibake_objection_in_multi_hop_chain_excludes_patient(spark, tmp_path):
    def publish_cohort(name, *answers):
        folder = write_tables(
            tmp_path / name,
            patients=[
                ("b", None, None, None, "1984-03-07"),
                ("d", None, None, None, None, "F"),
            ],
            identifiants_ipp=[
                ("a", "DÃ‰PRÃ‰CIÃ‰", "b"),
                *make_merge_chain("b", "c", "d"),
            ],
            opposition_recherche=[("d", "non", "2020-01-01"), *answers],
        )
        return consent.research_cohort_reconciled(spark, folder, str(tmp_path / "out"))

    assert_rows(publish_cohort("before"), ("d", "no_objection", "female", 1984, False))
    assert_rows(publish_cohort("after", ("a", "OpposÃ©", "2020-01-01")))
    assert pq.read_table(tmp_path / "out").num_rows == 0


def test_reconciled_cohort_excludes_patients_with_stranded_objections(
    spark, sample_data
):
    folder = str(sample_data / "sf0.01")
    stranded_ids = {
        row.final_ipp for row in consent.stranded_objections(spark, folder).collect()
    }
    cohort_rows = consent.research_cohort_reconciled(spark, folder).collect()
    assert stranded_ids and not stranded_ids & {
        row.ipp_canonique for row in cohort_rows
    }
