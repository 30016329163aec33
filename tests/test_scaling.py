"""Tests that physical plans remain scalable when no table is small enough to broadcast."""

from __future__ import annotations

import re
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import col, lit, when

from stallwatch.operators import audits, features, order_outcomes, reports
from stallwatch.plans import analytics, dashboard, scoring
from stallwatch.plans import features as feature_jobs
from stallwatch.sources.tables import read_marketplace, read_table
from stallwatch.streaming.orders import stream_order_ingest
from tests.support import collect_by_key, require_dataset_dir


@contextmanager
def settings(spark, **values):
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            spark.conf.unset(name)


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    with settings(spark, autoBroadcastJoinThreshold=-1, maxMetadataStringLength=2000):
        yield capture_plan


@pytest.fixture(scope="module")
def market(spark):
    return read_marketplace(spark, require_dataset_dir("sf0.001"))


def find_file_scans(plan, table_name):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table_name}.parquet" in line
    ]


def test_features_scan_each_table_once_with_date_filter_pushdown(plan_of, market):
    plan = plan_of(features.build_feature_matrix(market, features.DEFAULT_CUTOFF))
    (orders_scan,), (returns_scan,) = find_file_scans(
        plan, "seller_orders"
    ), find_file_scans(plan, "order_returns")
    assert (
        "GreaterThanOrEqual(order_date,2023-10-01), LessThanOrEqual(order_date,2024-03-31)"
        in orders_scan
    )
    assert (
        "ReadSchema: struct<seller_id:string,order_date:date,gmv:decimal(18,2)>"
        in orders_scan
    )
    assert "GreaterThanOrEqual(return_date,2024-01-02)" in returns_scan
    assert plan.count("Exchange") == 3


def test_gmv_summary_reads_only_ninety_days(plan_of, market):
    plan = plan_of(
        reports.build_gmv_summary(market.sellers, market.orders, features.NEXT_CUTOFF)
    )
    assert (
        "GreaterThanOrEqual(order_date,2024-04-02)"
        in find_file_scans(plan, "seller_orders")[0]
    )


def test_date_partitioned_orders_support_pruning_and_streaming(
    spark, plan_of, three_sellers, tmp_path
):
    orders = read_table(spark, three_sellers, "seller_orders")
    orders.write.partitionBy("order_date").parquet(
        str(tmp_path / "seller_orders.parquet")
    )
    trend = reports.build_monthly_trend(
        read_table(spark, str(tmp_path), "seller_orders"), features.NEXT_CUTOFF
    )
    assert re.search(r"PartitionFilters: \[[^]]*>= 2024-01-01", plan_of(trend))
    ingested_df = stream_order_ingest(spark, str(tmp_path))
    assert set(ingested_df.collect()) == {
        (*order, "accepted") for order in orders.collect()
    }


def test_audit_reuses_order_deduplication_exchange(plan_of, market):
    audit = audits.run_quality_checks(market)
    audit.collect()
    assert re.search(
        r"ReusedExchange .* hashpartitioning\(order_id#\d+, order_seller",
        plan_of(audit),
    )


def test_return_rates_shuffle_orders_and_returns_once(plan_of, market):
    plan = plan_of(
        reports.compute_return_rates(market.sellers, market.orders, market.returns)
    )
    assert plan.count("Exchange hashpartitioning(order_id") == 2


def test_return_rates_count_duplicate_orders_with_hash_aggregation(plan_of, table):
    sellers = table("sellers", [("a",), ("b",), ("idle",)])
    rows_per_order = {
        ("plain", "a"): 1,
        ("repeated", "a"): 3,
        ("returned", "a"): 1,
        ("both", "a"): 2,
        ("other", "b"): 1,
    }
    orders = table(
        "seller_orders",
        [order for order, count in rows_per_order.items() for _ in range(count)]
        + [("nobody's",)],
    )
    returned_ids = ["returned", "both", "both", "nobody's", "unknown"]
    returns = table(
        "order_returns",
        [
            (f"r{n}", order_id, "b", None, "damaged")
            for n, order_id in enumerate(returned_ids)
        ],
    )
    rates = reports.compute_return_rates(sellers, orders, returns)

    assert "SortAggregate" not in plan_of(rates)
    metrics = collect_by_key(
        rates,
        "total_orders",
        "total_returns",
        "return_rate_pct",
        "damage_returns",
        "size_returns",
    )
    assert metrics == {
        "a": (4, 5, 125, 5, 0),
        "b": (1, 0, 0, 0, 0),
        "idle": (0, 0, None, 0, 0),
    }


@pytest.mark.parametrize(
    "job",
    [
        analytics.gmv_concentration,
        analytics.input_quality_audit,
        analytics.daily_price_gap_history,
        analytics.approx_active_sellers,
        dashboard.risk_map,
        dashboard.top_at_risk_sellers,
        dashboard.price_comparison,
        dashboard.return_reason_mix,
        dashboard.watchlist,
        feature_jobs.category_indicators,
        feature_jobs.stratified_folds,
        scoring.threshold_sweep,
    ],
)
def test_plans_avoid_cross_joins_broadcasts_python_udfs_and_single_partition_bottlenecks(
    spark, plan_of, job
):
    plan = plan_of(job(spark, require_dataset_dir("sf0.001")))
    assert not re.search("Cartesian|Broadcast|Python", plan)
    # Global aggregates may shuffle to a single partition, since partial aggregation leaves only one row per task.
    for child_node in re.findall("SinglePartition.*\n(.*)", plan):
        assert "Aggregate(keys=[], functions=[partial_" in child_node


def test_order_facts_use_skew_join_for_hot_seller_key(spark, plan_of, market):
    skewed_key = when(col("id") % 3 == 0, "giant").otherwise(
        (col("id") % 997).cast("string")
    )
    orders = spark.range(60_000).select(
        col("id").cast("string").alias("order_id"),
        skewed_key.alias("seller_id"),
        lit(features.DEFAULT_CUTOFF).alias("order_date"),
        col("id").alias("gmv"),
    )
    with settings(
        spark,
        adaptive_skewJoin_skewedPartitionThresholdInBytes="1KB",
        adaptive_skewJoin_skewedPartitionFactor=2,
        adaptive_advisoryPartitionSizeInBytes="16KB",
    ):
        facts = order_outcomes.build_order_facts(market.sellers, orders, market.returns)
        assert len(facts.collect()) == 60_000
    assert "SortMergeJoin(skew=true) [seller_id" in plan_of(facts)
