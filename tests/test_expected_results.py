"""Tests that every job with a reference SQL query returns the same columns, types and rows as DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from stallwatch.plans import (
    analytics,
    analytics_sql,
    dashboard,
    dashboard_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    monthly_close,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
)
from stallwatch.streaming import catalogue, orders, results_sql, returns
from tests.support import assert_matches_sql, require_dataset_dir

SQL_MODULES = {
    reports: reports_sql,
    ingest: ingest_sql,
    monthly_close: ingest_sql,
    features: features_sql,
    scoring: scoring_sql,
    dashboard: dashboard_sql,
    analytics: analytics_sql,
    orders: results_sql,
    returns: results_sql,
    catalogue: results_sql,
}

CASES = {
    name: (job, getattr(sql_module, name.upper()))
    for module, sql_module in SQL_MODULES.items()
    for name, job in vars(module).items()
    if callable(job) and not name.startswith("_") and hasattr(sql_module, name.upper())
}


@pytest.fixture(scope="module", params=["supplied", "awkward", "extreme", "empty"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each mostly waits on Spark planning and scheduling."""
    data_dir = (
        require_dataset_dir("sf0.01")
        if request.param == "supplied"
        else request.getfixturevalue(request.param)
    )
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(job, sql):
        assert_matches_sql(job(spark.newSession(), data_dir), sql, data_dir)

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare, *case)
            for name, case in CASES.items()
            if name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
