"""Tests that each job with a SQL specification returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from idweave.catalog import JOBS
from idweave.specs import SQL_FILES
from tests.awkward import generate_edge_case_tables
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_table,
    run_spec_sql,
    write_tables,
)

JOBS_WITH_SQL_SPEC = [name for name in JOBS if name in SQL_FILES]
DATASETS = ("sample", "awkward", "empty")


@pytest.fixture(scope="module")
def folders(sample_data, tmp_path_factory):
    return {
        "sample": str(sample_data / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected jobs concurrently, since one job on small inputs leaves most cores idle."""

    def run_job(dataset, name):
        session = spark.newSession()
        if dataset == "awkward":
            for key, value in CLUSTER_LIKE_CONF.items():
                session.conf.set(key, value)
        return JOBS[name](session, folders[dataset]).toArrow()

    cases = [
        (item.callspec.params["dataset"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
@pytest.mark.parametrize("dataset", DATASETS)
def test_job_matches_sql_spec(results, folders, dataset, name):
    expected = run_spec_sql(folders[dataset], name)
    if dataset != "empty":
        assert expected.num_rows > 0
    assert_same_table(results[dataset, name].result(), expected)
