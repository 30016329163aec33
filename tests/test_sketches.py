"""Tests that sketch estimates stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, date_add, lit, when

from stallwatch.operators.sketches import (
    QUANTILES,
    estimate_active_sellers,
    estimate_frequent_return_reasons,
)
from stallwatch.plans import analytics
from tests.support import connect_duckdb, require_dataset_dir


@pytest.fixture(params=["supplied", "awkward", "empty"])
def data_dir(request):
    return (
        require_dataset_dir("sf0.01")
        if request.param == "supplied"
        else request.getfixturevalue(request.param)
    )


def run_exact_query(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    tables = {
        "listed_price": "product_listings",
        "competitor_price": "product_listings",
        "gmv": "seller_orders",
    }
    groups = {
        (measure, category): sorted(values)
        for measure, table in tables.items()
        for category, values in run_exact_query(
            data_dir,
            f"SELECT category, list({measure}::DOUBLE) FROM {table} "
            f"WHERE category IS NOT NULL AND {measure} IS NOT NULL GROUP BY 1",
        )
    }
    estimates = analytics.approx_price_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = groups[row.measure, row.category]
        tolerance = 0.005 * len(values) + 1
        assert row.value_count == len(values)
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_active_seller_estimates_are_within_five_percent(spark, data_dir):
    sellers_by_key = defaultdict(list)
    for category, day, seller in run_exact_query(
        data_dir, "SELECT category, order_date, seller_id FROM seller_orders"
    ):
        if None not in (category, day, seller):
            sellers_by_key[category, day].append(seller)
    estimates = analytics.approx_active_sellers(spark, data_dir).collect()
    assert {(row.category, row.order_date): row.order_rows for row in estimates} == {
        key: len(sellers) for key, sellers in sellers_by_key.items()
    }
    for row in estimates:
        for days in (1, 30, 90):
            window = (
                sellers_by_key.get((row.category, row.order_date - timedelta(lag)), ())
                for lag in range(days)
            )
            assert row[f"sellers_{days}d"] == pytest.approx(
                len(set().union(*window)), rel=0.05
            )


def test_high_cardinality_estimates_are_unaffected_by_duplicates_and_partitioning(
    spark,
):
    orders = spark.range(120_000, numPartitions=1).select(
        col("id").cast("string").alias("seller_id"),
        date_add(lit(date(2024, 1, 1)), (col("id") % 3 * 20).cast("int")).alias(
            "order_date"
        ),
        lit("Hats").alias("category"),
    )
    baseline, with_duplicates = (
        estimate_active_sellers(df).orderBy("order_date").drop("order_rows").collect()
        for df in (orders, orders.union(orders).repartition(5))
    )
    assert baseline == with_duplicates
    assert baseline[-1][2:] == pytest.approx((40_000, 80_000, 120_000), rel=0.05)


def test_frequent_reason_counts_are_within_tolerance(spark, data_dir):
    exact_counts = run_exact_query(
        data_dir,
        "SELECT strftime(return_date, '%Y-%m') AS month, return_reason, "
        "count(*), sum(count(*)) OVER (PARTITION BY month) "
        "FROM order_returns WHERE return_date IS NOT NULL AND return_reason IS NOT NULL GROUP BY 1, 2",
    )
    estimates = {
        row[:2]: row[2:]
        for row in analytics.approx_frequent_return_reasons(spark, data_dir).collect()
    }
    assert {
        (month, reason)
        for month, reason, count, total in exact_counts
        if count >= 0.02 * total
    } <= estimates.keys()
    for month, reason, count, total in exact_counts:
        if (month, reason) in estimates:
            assert count >= 0.01 * total and estimates[month, reason] == (
                total,
                pytest.approx(count, abs=0.005 * total),
            )


def test_detects_frequent_reasons_in_long_tailed_data(spark):
    percentile = col("id") % 100
    reason = (
        when(percentile < 2, "rare")
        .when(percentile < 30, "common")
        .otherwise(col("id").cast("string"))
    )
    returns = spark.range(200_000).select(
        lit(date(2024, 1, 1)).alias("return_date"), reason.alias("return_reason")
    )
    estimates = {
        row.return_reason: row.estimated_count
        for row in estimate_frequent_return_reasons(returns).collect()
    }
    assert estimates == pytest.approx({"rare": 4000, "common": 56_000}, abs=1000)
