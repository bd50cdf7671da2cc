"""Tests that each query expressible in SQL matches the schema and rows of its reference SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from epipanel.queries import checks, checks_sql, reports, reports_sql
from epipanel.queries.index import all_queries
from tests.support import assert_matches_sql

# These queries return estimates or free text, so they are tested against their guarantees instead.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_profile",
    "approx_heavy_reporters",
    "approx_incidence_quantiles",
    "check_report",
    "compare_discovered_locations",
    "csv_round_trip",
    "curve_clusters",
    "forecast_weekly_cases",
    "report_export",
    "rise_probability",
    "similar_curves",
    "wave_segments",
}

QUERIES_WITH_SQL = [name for name in all_queries() if name not in QUERIES_WITHOUT_SQL]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def comparisons(spark, folder, request):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""

    def compare(name):
        query = all_queries()[name]
        sql = getattr(importlib.import_module(f"{query.__module__}_sql"), name.upper())
        assert_matches_sql(query(spark, folder), sql, folder)

    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(compare, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_check_report_matches_sql_excluding_free_text(spark, folder):
    check_results = checks.check_report(spark, folder).drop("description", "metrics")
    assert_matches_sql(check_results, checks_sql.CHECK_VERDICTS, folder)


def test_report_export_matches_sql_excluding_path(spark, folder):
    sizes = reports.report_export(spark, folder).drop("report_path")
    assert_matches_sql(sizes, reports_sql.REPORT_SIZES, folder)


@pytest.mark.parametrize(
    "name",
    sorted(
        QUERIES_WITHOUT_SQL
        - {"approx_distinct_profile", "check_report", "report_export"}
    ),
)
def test_query_without_sql_is_empty_on_empty_tables(spark, empty_dir, name):
    assert all_queries()[name](spark, empty_dir).collect() == []
