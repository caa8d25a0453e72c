"""Tests that each job matches its SQL definition on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pytest

from tests.compare import assert_matches_sql
from tests.inputs import write_inputs
from tests.odd_inputs import make_edge_case_tables
from tillroll.catalog import JOBS
from tillroll.sql_definitions import SQL_FILES, get_job_sql

# Jobs without SQL are smoke-tested on edge-case and empty tables; their output is tested elsewhere.
CASES = [
    (name, tables)
    for tables in ("sample", "odd", "empty")
    for name in JOBS
    if name in SQL_FILES or tables != "sample"
]
# Jobs that can read from a completed build must return the same rows when they do.
CASES += [
    (name, "built")
    for name, job in JOBS.items()
    if "built" in signature(job).parameters
]


@pytest.fixture(scope="module")
def outcomes(request, spark, sample, tmp_path_factory):
    """Run the selected cases concurrently, since one small job leaves most cores idle."""
    sources = {
        "sample": sample,
        "odd": write_inputs(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }
    sources["built"], build_dir = sources["odd"], str(tmp_path_factory.mktemp("built"))

    def run_case(name, tables):
        options = {"built": build_dir} if tables == "built" else {}
        result_df = JOBS[name](spark, sources[tables], **options)
        if name in SQL_FILES:
            assert_matches_sql(result_df, sources[tables], get_job_sql(name))
        else:
            result_df.collect()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    if any(item.callspec.params["tables"] == "built" for item in selected_items):
        JOBS["monthly_full_build"](spark, sources["built"], build_dir)
    pool = ThreadPoolExecutor(5)
    yield {
        item: pool.submit(run_case, **item.callspec.params) for item in selected_items
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job_matches_sql_definition(request, outcomes, name, tables):
    outcomes[request.node].result()
