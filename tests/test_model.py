"""Tests for the churn model: data leakage, predictive quality and exactness of explanations."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import date
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, reverse, when

from stallwatch.ml import explain, metrics
from stallwatch.ml.experiment import Experiment, pooled_scores
from stallwatch.ml.inputs import ModelInputs
from stallwatch.ml.model import Boosting, ChurnModel, TrainingSet
from stallwatch.ml.sampling import ClassCounts
from stallwatch.operators.features import DEFAULT_CUTOFF, FEATURES, NEXT_CUTOFF
from stallwatch.plans import churn_model, features
from stallwatch.sources.tables import Marketplace, read_marketplace
from stallwatch.streaming.rescoring import stream_churn_rescoring
from stallwatch.workspace import run_concurrently
from tests.marketplaces import THREE_SELLERS
from tests.support import (
    collect_by_key,
    connect_duckdb,
    read_csv_records,
    pairwise_auc,
    require_dataset_dir,
    write_tables,
)

SMALL_MODEL_SETTINGS = Boosting(trees=8)


@pytest.fixture(scope="module")
def experiment(spark):
    return Experiment.prepare(
        read_marketplace(spark, require_dataset_dir("sf0.01")),
        DEFAULT_CUTOFF,
        SMALL_MODEL_SETTINGS,
    )


@pytest.fixture(scope="module")
def fits(experiment):
    return experiment.fit_holdout_and_folds()


@pytest.fixture(scope="module")
def holdout(fits):
    return fits[0]


@pytest.fixture(scope="module")
def folds(fits):
    return fits[1]


def test_every_seller_is_scored_once_with_auc_above_chance(experiment, folds):
    scores = pooled_scores(folds).collect()
    assert sorted(row.seller_id for row in scores) == sorted(
        collect_by_key(experiment.cohort, "label")
    )
    assert pairwise_auc((row.label, row.churn_probability) for row in scores) > 0.7


def test_held_out_sellers_do_not_leak_into_training_set(experiment, folds):
    is_held_out = col("fold") == 0
    perturbed_inputs = when(is_held_out, reverse("inputs")).otherwise(col("inputs"))
    perturbed_experiment = replace(
        experiment, cohort=experiment.cohort.withColumn("inputs", perturbed_inputs)
    )
    (training,) = perturbed_experiment.training_sets([is_held_out])
    assert training.rows.collect() == folds[0].training.rows.collect()
    assert (
        len(
            set(
                collect_by_key(training.rows.groupBy("label").count(), "count").values()
            )
        )
        == 1
    )


def test_scores_are_independent_of_input_partitioning(spark, holdout):
    repartitioned = Marketplace(
        *(
            table.repartition(3)
            for table in read_marketplace(spark, require_dataset_dir("sf0.01"))
        )
    )
    refit = Experiment.prepare(
        repartitioned, DEFAULT_CUTOFF, SMALL_MODEL_SETTINGS
    ).fit_holdout()
    assert collect_by_key(
        refit.held_out_scores(), "churn_probability"
    ) == collect_by_key(holdout.held_out_scores(), "churn_probability")


def test_evaluation_matches_reference_confusion_matrix_and_auc(folds):
    scores = pooled_scores(folds)
    pairs = [(row.label, row.churn_probability) for row in scores.collect()]
    results = {
        row.name: row
        for row in metrics.evaluate(
            {"all": scores, "none": scores.limit(0)}, "name"
        ).collect()
    }
    confusion = [
        sum((label, p >= 0.5) == (actual, predicted) for label, p in pairs)
        for actual in (0, 1)
        for predicted in (0, 1)
    ]
    assert [results["all"][name] for name in ("tn", "fp", "fn", "tp")] == confusion
    assert results["all"].roc_auc == pytest.approx(pairwise_auc(pairs), abs=1e-12)
    assert results["none"] == ("none", 0, 0, 0, 0, 0, 0, 0, 0, 0, None)


def test_shapley_values_and_base_value_sum_to_log_odds(holdout):
    shapley_df = explain.shapley_values(holdout.model, holdout.held_out)
    totals_df = shapley_df.groupBy("seller_id").agg(
        F.sum("shapley_value") + F.max("base_value"), F.max("log_odds")
    )
    probabilities = collect_by_key(holdout.held_out_scores(), "churn_probability")
    assert shapley_df.count() == len(probabilities) * holdout.model.inputs.width
    for seller_id, total, log_odds in totals_df.collect():
        assert total == pytest.approx(log_odds, abs=1e-9)
        assert 1 / (1 + math.exp(-log_odds)) == pytest.approx(probabilities[seller_id])


def test_shapley_values_match_brute_force(spark, table, tmp_path):
    varying_features = range(4)
    rng = np.random.default_rng(0)
    points = np.pad(
        rng.random((300, len(varying_features))),
        [(0, 0), (0, len(FEATURES) - len(varying_features))],
    )
    labels = (
        points[:, 0] * points[:, 1]
        + np.abs(points[:, 2] - 0.5)
        + rng.normal(0, 0.1, 300)
    ) > 0.5
    sellers = spark.createDataFrame(
        [
            (str(index), int(labels[index]), point, [])
            for index, point in enumerate(points.tolist())
        ],
        "seller_id string, label int, inputs array<double>, indicators array<struct<index: int, value: double>>",
    )
    inputs = ModelInputs.discover(table("sellers", []))
    model = TrainingSet.lay_out(
        sellers, inputs, ClassCounts.of(sellers), partitions=2
    ).fit(Boosting(trees=3))
    model.trees.save(str(tmp_path / "trees"))
    node_rows = spark.read.parquet(f"{tmp_path}/trees/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}
    weights = model.trees.treeWeights

    def expected_output(tree_id, node_id, point, coalition):
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return node.prediction
        left, right = (
            expected_output(tree_id, child, point, coalition)
            for child in (node.leftChild, node.rightChild)
        )
        if node.split.featureIndex in coalition:
            return (
                left
                if point[node.split.featureIndex]
                <= node.split.leftCategoriesOrThreshold[0]
                else right
            )
        left_fraction = nodes[tree_id, node.leftChild].rawCount / node.rawCount
        return left * left_fraction + right * (1 - left_fraction)

    def coalition_value(point, coalition):
        return sum(
            2 * weight * expected_output(tree_id, 0, point, coalition)
            for tree_id, weight in enumerate(weights)
        )

    for row in explain.shapley_values(
        model, sellers.where(length("seller_id") == 1)
    ).collect():
        point, feature = points[int(row.seller_id)], FEATURES.index(row.feature)
        others = [other for other in varying_features if other != feature]
        expected = sum(
            (
                coalition_value(point, {*coalition, feature})
                - coalition_value(point, coalition)
            )
            / (len(others) + 1)
            / math.comb(len(others), size)
            for size in range(len(others) + 1)
            for coalition in combinations(others, size)
        )
        assert row.feature_value == point[feature]
        assert (row.shapley_value, row.base_value) == pytest.approx(
            (expected, coalition_value(point, ())), abs=1e-12
        )


def test_churn_drivers_and_reasons_are_the_largest_contributions(holdout):
    shapley_pdf = explain.shapley_values(holdout.model, holdout.held_out).toPandas()

    mean_abs = (
        shapley_pdf.shapley_value.abs()
        .groupby(shapley_pdf.feature)
        .mean()
        .sort_values(ascending=False, kind="stable")[:10]
    )
    top_drivers = explain.top_feature_importances(
        holdout.model, holdout.held_out
    ).collect()
    assert [(row.driver_rank, row.feature) for row in top_drivers] == list(
        enumerate(mean_abs.index, start=1)
    )
    assert [row.mean_abs_shapley for row in top_drivers] == pytest.approx(
        list(mean_abs)
    )

    ranked_pdf = shapley_pdf.sort_values(
        ["seller_id", "shapley_value", "feature"], ascending=[True, False, True]
    )
    columns = ["seller_id", "feature", "feature_value", "shapley_value"]
    reasons = explain.risk_reasons(holdout.model, holdout.held_out).orderBy(
        "seller_id", "reason_rank"
    )
    expected = ranked_pdf.groupby("seller_id").head(3)[columns].values.tolist()
    assert [list(row) for row in reasons.select(*columns).collect()] == expected


def test_learning_curve_ends_at_final_model_loss(holdout):
    curve = explain.learning_curve(holdout).orderBy("trees").collect()
    true_class_probs = [
        abs(1 - row.label - row.churn_probability)
        for row in holdout.held_out_scores().collect()
    ]
    assert [row.trees for row in curve] == list(
        range(1, SMALL_MODEL_SETTINGS.trees + 1)
    )
    assert curve[-1].test_log_loss == pytest.approx(-np.log(true_class_probs).mean())
    assert curve[-1].train_log_loss < curve[0].train_log_loss


def test_save_load_round_trip_preserves_scores(spark, holdout, tmp_path):
    ChurnModel(holdout.model.inputs, None).save(spark, str(tmp_path))
    holdout.model.save(spark, str(tmp_path))
    loaded = ChurnModel.load(spark, str(tmp_path))
    assert set(loaded.inputs.names.collect()) == set(
        holdout.model.inputs.names.collect()
    )
    assert (
        loaded.settings == SMALL_MODEL_SETTINGS
        and holdout.training.rows.rdd.getNumPartitions()
        == SMALL_MODEL_SETTINGS.partitions
    )
    assert (
        loaded.score(holdout.held_out).collect() == holdout.held_out_scores().collect()
    )


@pytest.mark.parametrize(
    ("master", "cores", "partitions"),
    [
        ("yarn", 48, 48),
        ("local-cluster[3,2,1024]", 6, 6),
        ("yarn", 1, 2),
        ("local[8]", 8, 2),
    ],
)
def test_training_partitions_scale_with_cluster_cores(master, cores, partitions):
    session = Mock(conf={}, sparkContext=Mock(master=master, defaultParallelism=cores))
    assert Boosting.for_session(session) == Boosting(partitions=partitions)


def test_model_store_reuses_fit_only_for_same_data_and_settings(
    holdout, folds, tmp_path
):
    settings = Boosting(trees=1, model_store=str(tmp_path))
    runs = [
        (holdout, settings),
        (holdout, settings),
        (folds[0], settings),
        (holdout, replace(settings, depth=2)),
    ]
    saved_model_counts = []
    for fit, run_settings in runs:
        fit.training.fit(run_settings)
        saved_model_counts.append(len(list(tmp_path.glob("*/trees-*"))))
    assert saved_model_counts == [1, 1, 2, 3]


def test_saved_model_predicts_churn_three_months_later(spark):
    scores = churn_model.score_with_saved_model(
        spark, require_dataset_dir("sf0.01"), settings=SMALL_MODEL_SETTINGS
    ).collect()
    is_active = collect_by_key(
        read_marketplace(spark, require_dataset_dir("sf0.01")).sellers, "is_active"
    )
    assert {row.in_training for row in scores} == {True, False}
    assert (
        pairwise_auc(
            (1 - is_active[row.seller_id], row.churn_probability) for row in scores
        )
        > 0.75
    )


def test_feature_leakage_inflates_auc(spark):
    comparison = churn_model.leakage_model_comparison(
        spark, require_dataset_dir("sf0.01"), settings=SMALL_MODEL_SETTINGS
    )
    results = collect_by_key(
        comparison, "train_sellers", "test_sellers", "test_churned", "roc_auc"
    )
    assert results[DEFAULT_CUTOFF][:3] == results[NEXT_CUTOFF][:3]
    assert results[DEFAULT_CUTOFF][3] < results[NEXT_CUTOFF][3]


def test_logistic_baseline_matches_newtons_method(spark, experiment):
    cohort = experiment.cohort.select("label", "inputs").collect()
    values = np.array([row.inputs[: len(FEATURES)] for row in cohort])
    labels = np.array([row.label for row in cohort])
    design = np.column_stack(
        [(values - values.mean(axis=0)) / values.std(axis=0), np.ones(len(values))]
    )
    penalty = np.diag([0.01] * len(FEATURES) + [0])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * p * (1 - p)) @ design / len(labels) + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (p - labels) / len(labels) + penalty @ weights
        )
    min_objective = (
        -np.log(np.abs(1 - labels - p)).mean() + weights @ penalty @ weights / 2
    )

    fitted = collect_by_key(
        churn_model.churn_logistic_baseline(spark, require_dataset_dir("sf0.01")),
        "coefficient",
        "objective",
    )
    assert [fitted[term][0] for term in (*FEATURES, "intercept")] == pytest.approx(
        weights, abs=2e-4
    )
    assert fitted["intercept"][1] == pytest.approx(min_objective, rel=1e-7)


def test_logistic_baseline_assigns_zero_coefficient_to_constant_feature(
    spark, three_sellers
):
    fitted = collect_by_key(
        churn_model.churn_logistic_baseline(spark, three_sellers),
        "feature_stddev",
        "coefficient",
    )
    assert len(fitted) == 17 and fitted["is_bronze"] == (0, 0)


def test_single_class_training_predicts_that_class_without_explanations(
    spark, tmp_path
):
    churned_sellers = [(*seller[:-1], 0) for seller in THREE_SELLERS["sellers"]]
    data_dir = write_tables(tmp_path, **{**THREE_SELLERS, "sellers": churned_sellers})
    assert collect_by_key(
        churn_model.holdout_churn_scores(spark, data_dir), "churn_probability"
    ) == {"a": 1, "b": 1}
    assert [
        row.shapley_value
        for row in churn_model.seller_risk_reasons(spark, data_dir).collect()
    ] == [0] * 6
    for job in (
        churn_model.churn_drivers,
        churn_model.boosting_learning_curve,
        churn_model.churn_logistic_baseline,
    ):
        assert job(spark, data_dir).count() == 0


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (churn_model.churn_model_evaluation, 2),
        (churn_model.leakage_model_comparison, 2),
        (churn_model.score_with_saved_model, 0),
        (churn_model.churn_model_tuning, 0),
    ],
)
def test_jobs_handle_empty_cohort(spark, empty, job, rows):
    assert len(job(spark, empty).collect()) == rows


def test_jobs_use_saved_models_without_refitting(
    spark, holdout, folds, tmp_path, monkeypatch
):
    run_concurrently(spark, lambda fit: fit.save(str(tmp_path)), [holdout, *folds])
    monkeypatch.delattr(TrainingSet, "fit")

    def run_job(job):
        return job(spark, require_dataset_dir("sf0.01"), model_dir=str(tmp_path))

    oof_scores = collect_by_key(pooled_scores(folds), "label", "churn_probability")
    assert (
        collect_by_key(
            run_job(churn_model.out_of_fold_scores), "label", "churn_probability"
        )
        == oof_scores
    )
    holdout_scores = collect_by_key(
        run_job(churn_model.holdout_churn_scores).where("split = 'test'"),
        "churn_probability",
        "predicted",
    )
    expected = collect_by_key(holdout.held_out_scores(), "churn_probability")
    assert holdout_scores == {
        seller_id: (probability, probability >= 0.5)
        for seller_id, probability in expected.items()
    }

    bins = run_job(churn_model.score_calibration).collect()
    churned_count = sum(label for label, _ in oof_scores.values())
    assert (
        sum(row.seller_count for row in bins),
        sum(row.churned for row in bins),
    ) == (len(oof_scores), churned_count)
    assert sum(row.seller_count * row.predicted_rate for row in bins) > churned_count


def test_high_cardinality_categories_are_all_encoded_as_inputs(spark, tmp_path):
    idle_sellers = [
        (f"idle{n}", None, f"spelling {n:05d}", None, None, None, 1)
        for n in range(20_000)
    ]
    sellers_with_orders = [
        (
            f"s{n}",
            None,
            f"spelling {n if n % 5 else 19_999:05d}",
            None,
            None,
            None,
            n % 5,
        )
        for n in range(50)
    ]
    orders = [(f"o{n}", f"s{n}", "2024-03-15", "1.00") for n in range(50)]
    data_dir = write_tables(
        tmp_path, sellers=idle_sellers + sellers_with_orders, seller_orders=orders
    )
    num_features = len(FEATURES) + 20_000

    indicators = (
        features.category_indicators(spark, data_dir)
        .where("seller_id = 's7'")
        .collect()
    )
    assert len(indicators) == 20_000
    assert [row[1:3] for row in indicators if row.indicator] == [
        ("cat_spelling 00007", 7)
    ]
    assert set(
        collect_by_key(
            features.labelled_cohort(spark, data_dir), "input_count"
        ).values()
    ) == {num_features}
    assert features.smote_oversample(spark, data_dir, str(tmp_path)).count() == 30
    balanced = spark.read.parquet(
        str(tmp_path / "balanced_training_set.parquet")
    ).collect()
    assert {(len(row.inputs), len(row.indicators)) for row in balanced} == {
        (len(FEATURES), 1)
    }

    shapley_pdf = churn_model.churn_shapley_values(
        spark, data_dir, settings=Boosting(trees=2, column_share=1)
    ).toPandas()
    assert len(shapley_pdf) == 10 * num_features
    assert set(shapley_pdf.feature[shapley_pdf.shapley_value.abs() > 1e-9]) == {
        "cat_spelling 19999"
    }


def test_backtest_labels_by_inactivity_without_target_or_temporal_leakage(
    spark, tmp_path
):
    data_dir = require_dataset_dir("sf0.01")
    settings = Boosting(trees=4)
    first_as_of = date(2023, 9, 30)
    rows = churn_model.churn_walk_forward_backtest(
        spark, data_dir, str(tmp_path), settings=settings
    ).collect()
    with connect_duckdb(data_dir) as connection:
        expected = connection.execute("""
            SELECT as_of, seller_id, count(*) FILTER (as_of - order_date BETWEEN 0 AND 89) AS orders_90d,
                   count(*) FILTER (date_diff('quarter', as_of, order_date) = 1) = 0
            FROM sellers JOIN seller_orders USING (seller_id),
                 unnest([DATE '2023-09-30', DATE '2023-12-31', DATE '2024-03-31']) dates(as_of)
            GROUP BY ALL HAVING orders_90d > 0
        """).fetchall()
    assert sorted(row[:4] for row in rows) == sorted(expected)
    quality = read_csv_records(tmp_path / "backtest_quality.csv")
    assert float(quality[0]["roc_auc"]) == pytest.approx(
        pairwise_auc(row[3:] for row in rows if row.as_of == first_as_of)
    )

    market = read_marketplace(spark, data_dir)
    snapshot = market._replace(
        sellers=market.sellers.withColumn("is_active", lit(1)),
        orders=market.orders.where(col("order_date") <= first_as_of),
        returns=market.returns.where(col("return_date") <= first_as_of),
    )
    for name, table in snapshot.by_name().items():
        table.write.parquet(str(tmp_path / "then" / f"{name}.parquet"))
    cutoffs = churn_model.BACKTEST_CUTOFFS[:2]
    snapshot_rows = churn_model.churn_walk_forward_backtest(
        spark, str(tmp_path / "then"), None, cutoffs, settings
    ).collect()
    assert {(row[1], row[4]) for row in snapshot_rows} == {
        (row[1], row[4]) for row in rows if row.as_of == first_as_of
    }


@pytest.mark.full_model
def test_default_settings_meet_quality_thresholds(spark, tmp_path, record_property):
    data_dir = require_dataset_dir("sf0.1")
    output_dir = str(tmp_path)
    market = read_marketplace(spark, data_dir)
    jobs = [
        lambda: Experiment.prepare(
            market, DEFAULT_CUTOFF, Boosting()
        ).fit_holdout_and_folds(),
        lambda: churn_model.score_with_saved_model(spark, data_dir, output_dir),
        lambda: churn_model.leakage_model_comparison(spark, data_dir),
        lambda: churn_model.churn_walk_forward_backtest(spark, data_dir, output_dir),
    ]
    (holdout, folds), next_cutoff_scores, leakage, _ = run_concurrently(
        spark, lambda job: job(), jobs
    )
    streaming_scores = stream_churn_rescoring(
        spark, data_dir, model_dir=f"{output_dir}/{churn_model.MODEL_FOLDER}"
    )
    labels = market.sellers.select("seller_id", (1 - col("is_active")).alias("label"))
    score_sets = {
        "folds": pooled_scores(folds),
        "holdout": holdout.held_out_scores(),
        "later": next_cutoff_scores.join(labels, "seller_id"),
        "live": streaming_scores.join(labels, "seller_id"),
    }
    results = collect_by_key(
        metrics.evaluate(score_sets, "name"),
        "roc_auc",
        "churn_precision",
        "churn_recall",
    )
    leakage_auc = collect_by_key(leakage, "roc_auc")[NEXT_CUTOFF]
    backtest = read_csv_records(tmp_path / "backtest_quality.csv")
    record_property(
        "quality",
        (
            results,
            leakage_auc,
            [(record["seller_count"], record["roc_auc"]) for record in backtest],
        ),
    )

    for auc, precision, recall in (results["folds"], results["holdout"]):
        assert 0.84 < auc < 0.95 and precision > 0.35 and recall > 0.35
    assert (
        results["later"][0] >= 0.85
        and results["live"][0] >= 0.85
        and leakage_auc >= 0.93
    )
    assert all(0.68 <= float(record["roc_auc"]) <= 0.95 for record in backtest)
    assert (
        "return_rate"
        in collect_by_key(
            explain.top_feature_importances(holdout.model, holdout.held_out), "feature"
        ).values()
    )
    assert (
        min(collect_by_key(explain.learning_curve(holdout), "test_log_loss").values())
        < 0.38
    )
