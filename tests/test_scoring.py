"""Tests for risk tier thresholds, recommended actions, filters and stored dashboard datasets."""

from __future__ import annotations

import inspect
from decimal import Decimal

from pyspark.sql.functions import desc

from stallwatch.ml.model import Boosting
from stallwatch.operators.portfolio import compute_probability_histogram
from stallwatch.operators.scoring import format_published_scores, with_risk_tiers
from stallwatch.plans import dashboard, dashboard_sql, reports, scoring
from stallwatch.workspace import run_concurrently
from tests import marketplaces
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    read_csv_records,
)

# Probability, return rate, GMV slope, percent priced above competitors, expected tier and expected action.
TIER_ACTION_CASES = [
    (0.39994, 50.0, -1.0, 90.0, "Low", "No action needed"),
    (0.39996, 50.0, -1.0, 90.0, "Medium", "Monitor closely"),
    (0.70004, 50.0, -1.0, 90.0, "Medium", "Monitor closely"),
    (0.70006, 20.0, -1.0, 90.0, "High", "Quality audit + account review"),
    (0.9, 19.96, -1.0, 90.0, "High", "Engagement call + growth incentive"),
    (0.9, 10.0, 0.0, 50.1, "High", "Pricing strategy review"),
    (0.9, 10.0, 0.0, 50.0, "High", "Engagement call + growth incentive"),
    (float("nan"), 50.0, -1.0, 90.0, "Low", "No action needed"),
]


def test_tiers_use_rounded_probability_and_actions_use_unrounded_features(spark):
    sellers = spark.createDataFrame(
        [
            (str(index), "Hats", Decimal(0), 0, *case[:4])
            for index, case in enumerate(TIER_ACTION_CASES)
        ],
        "seller_id string, category string, gmv_30d decimal(28,2), orders_30d long, churn_probability double, "
        "return_rate double, gmv_trend_slope double, price_above_competitor_pct double",
    )
    scores = collect_by_key(
        format_published_scores(with_risk_tiers(sellers)),
        "risk_tier",
        "recommended_action",
    )
    assert scores == {
        str(index): case[4:] for index, case in enumerate(TIER_ACTION_CASES)
    }


def test_publishes_caller_supplied_probabilities(spark, three_sellers, tmp_path):
    probabilities = spark.createDataFrame(
        [("a", 0.1), ("b", 0.87654), ("c", 0.5)], ["seller_id", "churn_probability"]
    )
    scoring.seller_risk_scores(
        spark, three_sellers, str(tmp_path), scores=probabilities
    )
    assert [
        list(record.values())
        for record in read_csv_records(tmp_path / "seller_risk_scores.csv")
    ] == [
        [
            "b",
            "Scarves",
            "0.00",
            "0",
            "200.0",
            "0.8765",
            "High",
            "Quality audit + account review",
        ],
        ["a", "Shoes", "300.00", "1", "0.0", "0.1", "Low", "No action needed"],
    ]


def test_histogram_bin_edges_are_exact(spark):
    edges = [
        (probability, str(probability)) for probability in (0.0, 0.0399, 0.28, 0.6, 1.0)
    ]
    scores = spark.createDataFrame(edges, ["churn_probability", "risk_tier"])
    bins = collect_by_key(
        compute_probability_histogram(scores).select("risk_tier", "bin"), "bin"
    )
    assert bins == {"0.0": 1, "0.0399": 1, "0.28": 8, "0.6": 16, "1.0": 25}


def test_watchlist_is_filtered_and_renumbered(spark, awkward):
    all_rows = dashboard.watchlist(spark, awkward).orderBy("list_position").collect()
    expected_ids = [
        row.seller_id
        for row in all_rows
        if row.category == "Knit" and row.risk_tier == "Medium"
    ]
    filtered_df = dashboard.watchlist(
        spark, awkward, categories=["Knit", "Umbrellas"], risk_tiers=["Medium", "Low"]
    )
    assert 0 < len(expected_ids) < len(all_rows)
    assert collect_by_key(filtered_df, "seller_id") == dict(
        enumerate(expected_ids, start=1)
    )


def test_datasets_from_exported_files_match_datasets_from_source_tables(
    spark, awkward, three_sellers, tmp_path
):
    output_dir = str(tmp_path)
    reports.seller_reports_run(spark, awkward, output_dir)
    scoring.seller_risk_scores(spark, awkward, output_dir)
    dashboard.dashboard_refresh(spark, three_sellers, output_dir)
    exported = scoring.read_scores(spark, output_dir), reports.read_reports(
        spark, output_dir
    )
    dashboard.dashboard_refresh(spark, awkward, output_dir, *exported)
    for name, sql in dashboard_sql.DATASETS.items():
        assert_matches_sql(
            spark.read.parquet(f"{output_dir}/{name}.parquet"), sql, awkward
        )


def test_model_dashboard_applies_saved_filters_to_each_dataset(
    spark, awkward, tmp_path
):
    metrics = dashboard.filtered_model_dashboard(
        spark, awkward, str(tmp_path), settings=Boosting(trees=2)
    ).collect()
    scores = scoring.read_scores(spark, str(tmp_path / "churn"))

    def get_metrics(filter_id, dataset):
        return {
            row.item: row.value
            for row in metrics
            if (row.filter_id, row.dataset) == (filter_id, dataset)
        }

    high_risk = (
        scores.filter("risk_tier = 'High'")
        .orderBy(desc("churn_probability"), "seller_id")
        .collect()
    )
    assert high_risk and get_metrics(2, "watchlist") == {
        row.seller_id: rank for rank, row in enumerate(high_risk, start=1)
    }
    assert get_metrics(1, "risk_map") == collect_by_key(scores, "churn_probability")
    assert [(row.dataset, row.value) for row in metrics if row.filter_id == 7] == [
        ("gmv_by_account_tier", 0)
    ] * 3
    assert len({row[:4] for row in metrics}) == len(metrics) and not any(
        None in tuple(row) for row in metrics
    )

    _, *filter_args = marketplaces.make_edge_case_tables()["dashboard_filters"][5]

    def assert_stored_matches_job(name):
        job = getattr(dashboard, name)
        stored_df = spark.read.parquet(str(tmp_path / f"{name}.parquet"))
        if "categories" in inspect.signature(job).parameters:
            filtered_df = job(spark, awkward, *filter_args, scores)
            assert_same_rows(
                stored_df.filter("filter_id = 6").drop("filter_id").collect(),
                filtered_df.collect(),
            )
        else:
            unfiltered_df = (
                job(spark, awkward)
                if name.startswith("price")
                else job(spark, awkward, scores)
            )
            assert_same_rows(stored_df.collect(), unfiltered_df.collect())

    run_concurrently(
        spark,
        assert_stored_matches_job,
        dashboard_sql.DATASETS.keys() - {"filter_options"},
    )


def test_explicit_filter_overrides_saved_filters(spark, three_sellers):
    scores = scoring.seller_risk_scores(spark, three_sellers)
    metrics = dashboard.filtered_model_dashboard(
        spark, three_sellers, scores=scores, categories=["Scarves"]
    )
    assert collect_by_key(
        metrics.filter("dataset = 'return_reason_mix'").select("item", "value"), "value"
    ) == {
        "quality issue": 1,
        "size issue": 1,
    }
    counts = collect_by_key(
        dashboard.dashboard_refresh(spark, three_sellers, categories=["Scarves"]),
        "row_count",
    )
    assert [
        counts[name]
        for name in ("risk_map", "gmv_momentum", "price_comparison", "filter_options")
    ] == [1, 6, 2, 2]
