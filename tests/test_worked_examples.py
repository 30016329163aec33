"""Tests for metrics, audits and histories against hand-calculated expected values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pytest import approx

from stallwatch.operators.features import DEFAULT_CUTOFF, NEXT_CUTOFF
from stallwatch.plans import analytics, features, ingest, scoring
from tests.marketplaces import RECORDED_AT, THREE_SELLERS
from tests.support import write_tables


def collect_by_key(df, num_key_columns=1):
    return {
        row[0] if num_key_columns == 1 else row[:num_key_columns]: row[num_key_columns:]
        for row in df.collect()
    }


@pytest.fixture
def scores(spark):
    return spark.createDataFrame(
        [("a", 0.45), ("b", 0.8)], ["seller_id", "churn_probability"]
    )


def test_threshold_sweep(spark, three_sellers, scores):
    assert collect_by_key(
        scoring.threshold_sweep(spark, three_sellers, scores=scores)
    ) == {
        Decimal("0.8"): (1, 0, 1, 1, 0, 0),
        Decimal("0.45"): (1, 1, 0.5, 1, 1, 300),
    }


def test_metrics_evaluate_caller_supplied_scores(spark, three_sellers, scores):
    assert [
        scoring.roc_auc(spark, three_sellers, scores=scores_df).first().auc
        for scores_df in (None, scores)
    ] == [0, 1]
    assert scoring.binary_metrics(spark, three_sellers, scores=scores).first() == (
        1,
        0,
        0,
        1,
        1,
        1,
        1,
    )
    assert scoring.risk_summary(spark, three_sellers, scores=scores).first() == (
        1,
        1,
        0,
        2,
        0,
        1,
    )


def test_classification_report_with_no_positive_predictions(spark, three_sellers):
    assert collect_by_key(scoring.classification_report(spark, three_sellers)) == {
        "active": approx((0.5, 1, 2 / 3, 1)),
        "churned": (0, 0, 0, 1),
        "macro avg": approx((0.25, 0.5, 1 / 3, 2)),
        "weighted avg": approx((0.25, 0.5, 1 / 3, 2)),
    }


def test_risk_tier_migration(spark, three_sellers, scores):
    assert collect_by_key(
        scoring.risk_tier_migration(spark, three_sellers, scores=scores), 2
    ) == {
        ("Medium", "Low"): (1, 300, 500),
        ("High", "Low"): (1, 0, 0),
        ("Unscored", "Unscored"): (1, 0, 0),
    }


def test_feature_leakage(spark, three_sellers):
    aucs = collect_by_key(features.feature_leakage_auc(spark, three_sellers), 2)
    assert aucs[DEFAULT_CUTOFF, "gmv_30d"] == (0, 300, 0) and aucs[
        DEFAULT_CUTOFF, "is_bronze"
    ] == (0, 0, 0.5)
    assert aucs[DEFAULT_CUTOFF, "return_rate"] == (200, 0, 1) and aucs[
        NEXT_CUTOFF, "return_rate"
    ] == (0, 50, 0)


def test_cohort_eligibility_audit(spark, three_sellers):
    expected = dict.fromkeys([7, 14, 30], (1, 0, 0, 1)) | dict.fromkeys(
        [60, 90], (2, 1, 0, 0)
    )
    assert collect_by_key(analytics.cohort_gate_audit(spark, three_sellers)) == expected


def test_late_arrivals(spark, tmp_path):
    orders = [
        *THREE_SELLERS["seller_orders"],
        ("o9", "a", "2024-03-31", "7.00", 1, "Shoes", "2024-03-31T23:59:59"),
    ]
    data_dir = write_tables(tmp_path, **{**THREE_SELLERS, "seller_orders": orders})
    assert collect_by_key(analytics.late_arrival_impact(spark, data_dir)) == {
        "a": (1, 3, 0, 0, 7, 307, False),
        "b": (0, 1, 0, 2, 0, 0, True),
    }


def test_rolling_gmv_at_window_boundaries(spark, three_sellers):
    daily_gmv = collect_by_key(analytics.rolling_gmv_daily(spark, three_sellers), 2)
    assert len(daily_gmv) == 8
    assert daily_gmv["a", date(2024, 3, 1)] == (200, 200, 200, 300, 1)
    assert daily_gmv["a", date(2024, 3, 31)] == (300, 300, 500, 500, 1)


def test_peer_scorecard(spark, tmp_path):
    peers = [(*seller[:2], "Shoes", *seller[3:]) for seller in THREE_SELLERS["sellers"]]
    data_dir = write_tables(tmp_path, **{**THREE_SELLERS, "sellers": peers})
    assert collect_by_key(analytics.seller_peer_scorecard(spark, data_dir), 2) == {
        ("a", "Shoes"): approx((900, 50, 50, 100 / 3, 1 / 3, 100 * 120 / 315)),
        ("b", "Shoes"): approx((70, 0, 0, 100 / 3, -1 / 3, 100 * 900 / 315)),
    }


def test_daily_price_gaps(spark, tmp_path):
    changes = [
        (
            1,
            "2024-07-03T23:00:00",
            "upsert",
            "l1",
            "a",
            "Boot",
            "Shoes",
            "150.00",
            "100.00",
        ),
        (2, "2024-07-02T00:00:00", "delete", "l2"),
    ]
    data_dir = write_tables(tmp_path, **THREE_SELLERS, listing_changes=changes)
    history = collect_by_key(analytics.daily_price_gap_history(spark, data_dir), 2)
    assert len(history) == 64
    assert [history[date(2024, 7, day), "Shoes"] for day in (1, 2, 3, 31)] == [
        approx((3, 1, 120, 400 / 3, -10)),
        approx((2, 1, 80, 75, 100 / 15)),
        *[approx((2, 1, 100, 75, 100 / 3))] * 2,
    ]


def test_input_audit_counts_each_injected_violation(spark, tmp_path):
    invalid_rows = {
        "sellers": [("d", "Odd", None, None, None, "gold", 1)],
        "seller_orders": [("o9", "c", "2024-01-01", "0.00", 1, "Hats", RECORDED_AT)]
        * 2,
        "order_returns": [
            ("r4", "o5", "b", "2024-06-29", None, RECORDED_AT),
            ("r5", "lost", None, None, None, RECORDED_AT),
        ],
        "product_listings": [("l5", "stranger", "Cap", "Hats", "1.00", None)],
    }
    data_dir = write_tables(
        tmp_path,
        **{name: THREE_SELLERS[name] + rows for name, rows in invalid_rows.items()},
    )
    assert collect_by_key(
        analytics.input_quality_audit(spark, data_dir).filter("failed_rows > 0"), 2
    ) == {
        ("sellers", "odd_tier"): (4, 1),
        ("seller_orders", "repeat"): (10, 1),
        **{
            ("seller_orders", check): (10, 2)
            for check in ("other_category", "bad_gmv", "before_join")
        },
        **{
            ("order_returns", check): (5, 1)
            for check in ("no_date", "unknown_seller", "unknown_order")
        },
        **{
            ("order_returns", check): (5, 1)
            for check in ("before_order", "other_seller")
        },
        **{
            ("product_listings", check): (5, 1)
            for check in ("unknown_seller", "bad_price")
        },
    }


def test_spelling_variants(spark, tmp_path):
    categories = ["Cr\xeape", "Cr\xeape", "Crêpe", " CR\xcaPE", "Crepe"]
    data_dir = write_tables(
        tmp_path,
        sellers=[(str(i), None, category) for i, category in enumerate(categories)],
    )
    assert collect_by_key(analytics.label_spelling_variants(spark, data_dir), 3) == {
        ("sellers", "category", variant): (1, categories[0], 2)
        for variant in categories[2:4]
    }


def test_schema_inference(spark, tmp_path):
    lines = ["", "count,price,note", "1,2,3", '-4,"5.5",n/a', ",,", "too,short"]
    data_dir = write_tables(
        tmp_path,
        csv_lines=[(i, "feed", "feed.csv", line) for i, line in enumerate(lines)],
    )
    assert collect_by_key(
        ingest.csv_schema_inference(spark, data_dir).drop("table_name")
    ) == {
        1: ("count", "bigint", 1, 2, 0),
        2: ("price", "double", 1, 2, 0),
        3: ("note", "string", 1, 2, 1),
    }
