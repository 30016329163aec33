"""Tests that point-in-time features match hand-computed values and do not leak future data."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from stallwatch.ml.feature_checks import compute_feature_drift
from stallwatch.operators.features import (
    DEFAULT_CUTOFF,
    FEATURES,
    build_feature_history,
    build_feature_matrix,
    build_seller_activity,
)
from stallwatch.plans import features
from stallwatch.sources.tables import Marketplace, read_marketplace
from tests.support import collect_by_key


def test_feature_matrix_matches_expected_values(spark, three_sellers):
    actual = collect_by_key(
        features.churn_feature_matrix(spark, three_sellers), *FEATURES, "orders_90d"
    )
    expected = {
        "a": (
            300,
            500,
            500,
            50,
            74.2857,
            0,
            0,
            1,
            0.3143,
            33.3333,
            -3.3333,
            3,
            455,
            1,
            0,
            0,
            2,
        ),
        "b": (0, 50, 50, -100, -12.8571, 200, 50, 0, 0.0571, 0, 0, 1, 290, 0, 1, 0, 1),
        "c": (0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, -10, 0, 0, 1, 0),
    }
    assert actual == {
        seller_id: pytest.approx(values, abs=5e-5)
        for seller_id, values in expected.items()
    }


def test_features_are_independent_of_future_events_and_partitioning(spark, awkward):
    marketplace = read_marketplace(spark, awkward)
    cutoff_snapshot = Marketplace(
        marketplace.sellers.repartition(3),
        marketplace.orders.filter(col("order_date") <= DEFAULT_CUTOFF).repartition(5),
        marketplace.returns.filter(col("return_date") <= DEFAULT_CUTOFF).repartition(4),
        marketplace.listings.repartition(7),
    )
    full_rows, snapshot_rows = (
        set(build_feature_matrix(tables, DEFAULT_CUTOFF).collect())
        for tables in (marketplace, cutoff_snapshot)
    )
    assert full_rows == snapshot_rows


def test_feature_history_matches_feature_matrix_at_each_cutoff(spark, awkward):
    marketplace = read_marketplace(spark, awkward)
    cutoffs = [date(2023, 12, 31), date(2024, 3, 1), date(2024, 3, 17)]
    history_df = build_feature_history(
        marketplace.sellers,
        build_seller_activity(marketplace.orders, marketplace.returns),
        cutoffs,
    )
    for cutoff in cutoffs:
        cutoff_df = history_df.filter(col("as_of") == cutoff).drop("as_of")
        assert set(cutoff_df.collect()) == set(
            build_feature_matrix(marketplace, cutoff)
            .select(*cutoff_df.columns)
            .collect()
        )


def test_backfill_overwrites_only_requested_dates(
    spark, awkward, three_sellers, tmp_path
):
    february = date(2024, 2, 29)
    march = date(2024, 3, 31)
    features.feature_backfill_month_ends(
        spark, awkward, str(tmp_path), [february, march]
    )
    history_df = features.feature_backfill_month_ends(
        spark, three_sellers, str(tmp_path), [march]
    )
    assert collect_by_key(history_df.groupBy("as_of").count(), "count") == {
        february: 62,
        march: 3,
    }


def test_training_set_is_saved_with_feature_names(spark, three_sellers, tmp_path):
    features.labelled_cohort(spark, three_sellers, str(tmp_path))
    feature_names = collect_by_key(
        spark.read.parquet(str(tmp_path / "training_set_input_names.parquet")),
        "feature",
    )
    assert feature_names == dict(
        enumerate([*FEATURES, "cat_Scarves", "cat_Shoes", "cat_Sports"])
    )
    training_rows = collect_by_key(
        spark.read.parquet(str(tmp_path / "training_set.parquet")),
        "label",
        "inputs",
        "indicators",
    )
    assert {
        seller_id: (label, values[0], indicators)
        for seller_id, (label, values, indicators) in training_rows.items()
    } == {
        "a": (0, 300, [(17, 1)]),
        "b": (1, 0, [(16, 1)]),
    }


def test_detects_binary_feature_drift_in_both_directions(spark):
    def make_cohort(num_flagged):
        row_id = col("id")
        flag = (row_id < num_flagged).cast("int")
        return spark.range(100).select(
            flag.alias("falls"), (1 - flag).alias("rises"), row_id.alias("steady")
        )

    psi_by_feature = collect_by_key(
        compute_feature_drift(
            make_cohort(95), make_cohort(5), ["falls", "rises", "steady"]
        ),
        "stability_index",
    )
    expected_psi = 2 * 90 / 101 * math.log(95.5 / 5.5)
    assert psi_by_feature == pytest.approx(
        {"falls": expected_psi, "rises": expected_psi, "steady": 0}
    )
