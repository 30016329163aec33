"""Tests that training data preparation avoids unnecessary reads, shuffles and materialisation."""

from __future__ import annotations

import re
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col, udf

from stallwatch.ml import model, neighbours
from stallwatch.ml.experiment import Experiment
from stallwatch.ml.inputs import ModelInputs, model_cohort
from stallwatch.ml.model import Boosting, TrainingSet
from stallwatch.ml.sampling import ClassCounts
from stallwatch.operators.features import DEFAULT_CUTOFF, FEATURES
from stallwatch.plans import churn_model
from stallwatch.sources.tables import read_marketplace
from tests.support import assert_same_rows, collect_by_key
from tests.test_sampling import brute_force_neighbours, search, make_sellers_from_points

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def watch(monkeypatch):
    def spy_on(module, name):
        monkeypatch.setattr(module, name, spy := Mock(wraps=getattr(module, name)))
        return spy

    return spy_on


def test_box_traversal_codegen_stays_within_jit_limit(spark, watch, capsys):
    search_spy = watch(neighbours, "_search_visited")
    points = np.random.default_rng(0).random((200, len(FEATURES)))
    assert_same_rows(search(spark, points, box_size=2), brute_force_neighbours(points))

    visits_df = search_spy.call_args.args[0]
    visits_df.collect()
    visits_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= MAX_JIT_METHOD_BYTES
    )


def test_neighbour_search_stages_one_row_per_point_across_subsets(spark, watch):
    staged_spy = watch(neighbours, "staged")
    points = np.random.default_rng(1).random((30, 3))
    subsets = [range(30), range(20), range(10, 30)]
    actual = neighbours.nearest_neighbours(
        make_sellers_from_points(spark, points),
        [col("number").isin(*ids) for ids in subsets],
    )
    expected = [
        (subset, *row)
        for subset, ids in enumerate(subsets)
        for row in brute_force_neighbours(points, among=ids)
    ]
    assert_same_rows(actual.collect(), expected)
    assert staged_spy.call_args.args[0].count() == len(points)


def test_pairs_shared_by_subsets_are_ranked_once(spark, watch):
    ranking_spy = watch(neighbours, "top_per_group")
    points = np.random.default_rng(3).integers(0, 8, (150, 3)).astype(float)
    subsets = [[i for i in range(len(points)) if i % 5 != fold] for fold in range(5)]
    conditions = [col("number").isin(ids) for ids in subsets]
    actual = neighbours.nearest_neighbours(
        make_sellers_from_points(spark, points), conditions, box_size=80
    )
    expected = [
        (subset, *row)
        for subset, ids in enumerate(subsets)
        for row in brute_force_neighbours(points, among=ids)
    ]
    assert_same_rows(actual.collect(), expected)
    pairs = ranking_spy.call_args.args[0].select("seller_id", "neighbour_id").collect()
    assert len(pairs) == len(set(pairs))


def test_each_cohort_row_is_computed_once(spark, three_sellers, monkeypatch):
    evaluation_count = spark.sparkContext.accumulator(0)

    @udf("int")
    def count_evaluation(label):
        evaluation_count.add(1)
        return label

    def build_instrumented_cohort(*args):
        return model_cohort(*args).withColumn(
            "label", count_evaluation.asNondeterministic()("label")
        )

    monkeypatch.setattr(
        "stallwatch.ml.experiment.model_cohort", build_instrumented_cohort
    )
    experiment = Experiment.prepare(
        read_marketplace(spark, three_sellers), DEFAULT_CUTOFF, None
    )
    assert experiment.cohort.count() == evaluation_count.value == 2


def test_single_fit_checkpoints_once_and_matches_fit_on_stored_data(
    spark, table, watch
):
    checkpoint_spy = watch(model, "checkpoint")
    points = np.random.default_rng(2).random((200, len(FEATURES)))
    sellers = make_sellers_from_points(spark, points).withColumn(
        "label", col("number") % 2
    )
    inputs = ModelInputs.discover(table("sellers", []))
    training_set = TrainingSet.lay_out(
        sellers, inputs, ClassCounts.of(sellers), partitions=3
    )

    def fit_and_score(dataset):
        return collect_by_key(
            dataset.fit(Boosting(trees=3)).score(sellers), "churn_probability"
        )

    direct_scores = fit_and_score(training_set)
    assert checkpoint_spy.call_count == 1
    assert (
        fit_and_score(training_set.stored()) == direct_scores
        and len(set(direct_scores.values())) > 10
    )


def test_class_counts_read_only_the_label_column(spark, three_sellers, capsys):
    experiment = Experiment.prepare(
        read_marketplace(spark, three_sellers), DEFAULT_CUTOFF, None
    )
    counts = experiment.cohort.groupBy("label").count()
    counts.explain()
    assert "ReadSchema: struct<label:int>" in capsys.readouterr().out
    assert collect_by_key(counts, "count") == {0: 1, 1: 1}


def test_each_backtest_fit_reads_only_its_cutoff_partition(
    spark, three_sellers, watch, capsys
):
    experiment_spy = watch(churn_model, "Experiment")
    scores = churn_model.churn_walk_forward_backtest(
        spark, three_sellers, settings=Boosting(trees=1)
    )
    assert scores.columns == [
        "as_of",
        "seller_id",
        "orders_90d",
        "went_silent",
        "churn_probability",
    ]
    assert collect_by_key(
        scores.filter(col("as_of") == DEFAULT_CUTOFF).drop("as_of"), "orders_90d"
    ) == {"a": 2, "b": 1}

    for call in experiment_spy.call_args_list:
        call.args[0].explain()
    dates_read = re.findall(
        r"PartitionFilters: \[[^]]* = ([\d-]+)\)", capsys.readouterr().out
    )
    assert sorted(dates_read) == [
        cutoff.isoformat() for cutoff in churn_model.BACKTEST_CUTOFFS[:-1]
    ]


def test_backtest_without_sellers_returns_no_rows(spark, empty):
    assert churn_model.churn_walk_forward_backtest(spark, empty).collect() == []
