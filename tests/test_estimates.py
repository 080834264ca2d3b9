"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from idweave.jobs import statistics
from idweave.specs import render_spec_sql
from tests.awkward import generate_edge_case_tables
from tests.support import to_multiset, run_duckdb_query, write_tables


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, sample_data, tmp_path_factory):
    if request.param == "sample":
        return str(sample_data / "sf0.1")
    tables = generate_edge_case_tables(seed=10) if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


def test_patient_counts_by_area_are_within_five_percent(spark, folder):
    exact_sql = f"""
        SELECT
            coalesce(area, 'ALL'), coalesce(moved, 'ALL'), count(*), count(DISTINCT ipp_canonique)
        FROM (
            SELECT *, trim(code_postal, ' ')[:2] AS area, (first_day::VARCHAR)[:4] AS moved
            FROM ({render_spec_sql("resolved_addresses")})
            WHERE ipp_canonique IS NOT NULL AND first_day IS NOT NULL
                AND upper(trim(pays, ' ')) = 'FRANCE'
                AND regexp_full_match(code_postal, ' *[0-9]{{5}} *')
        )
        GROUP BY CUBE (area, moved)
        HAVING count(*) > 0"""
    exact_rows = to_multiset(run_duckdb_query(folder, exact_sql))
    estimates = sorted(statistics.approx_patients_by_area(spark, folder).collect())
    for estimate, exact_row in zip(estimates, sorted(exact_rows), strict=True):
        assert estimate[:3] == exact_row[:3]
        assert abs(estimate.patient_estimate - exact_row[3]) <= max(
            2, 0.05 * exact_row[3]
        )


def test_age_percentile_rank_error_is_within_one_percent(spark, folder):
    exact_sql = f"""
        SELECT gender_fhir, date_deces_norm IS NOT NULL AS deceased, list(age ORDER BY age) AS ages
        FROM (
            SELECT *, coalesce(date_deces_norm, DATE '2024-12-31') - date_naissance_norm AS age
            FROM ({render_spec_sql("best_record")})
        )
        WHERE ipp_canonique IS NOT NULL AND date_naissance_norm <> '1900-01-01' AND age >= 0
        GROUP BY ALL"""
    ages_by_group = {
        (gender, deceased): ages
        for gender, deceased, ages in to_multiset(run_duckdb_query(folder, exact_sql))
    }
    rows = sorted(statistics.approx_age_quantiles(spark, folder).collect())
    keys = [
        (*group, pct) for group in sorted(ages_by_group) for pct in (5, 25, 50, 75, 95)
    ]
    assert [row[:3] for row in rows] == keys
    assert rows == sorted(rows, key=lambda row: (row[:2], row.age_days))
    for row in rows:
        ages = ages_by_group[row[:2]]
        min_rank = bisect_left(ages, row.age_days) + 1
        max_rank = bisect_right(ages, row.age_days)
        target_rank = len(ages) * row.pct / 100
        tolerance = len(ages) / 100 + 1
        assert row.patient_count == len(ages)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )
