"""Tests for stratified sampling, nearest neighbour search (checked against brute force) and oversampling."""

from __future__ import annotations

from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, format_string, lit

from stallwatch.ml.distances import distance_steps
from stallwatch.ml.neighbours import NEIGHBOURS, nearest_neighbours
from stallwatch.ml.projection_trees import (
    ProjectionForestConfig,
    approximate_nearest_neighbours,
)
from stallwatch.ml.sampling import ClassCounts, assign_stratified_splits
from stallwatch.operators.features import FEATURES
from stallwatch.operators.ranking import top_per_group
from stallwatch.plans import features
from tests.support import (
    assert_same_rows,
    collect_by_key,
    require_dataset_dir,
    write_tables,
)


def cohort(spark, churned, active):
    label = (col("id") < churned).cast("int").alias("label")
    return spark.range(churned + active).select(
        format_string("s%05d", "id").alias("seller_id"), label
    )


@pytest.mark.parametrize(("churned", "active"), [(3, 13), (14, 94), (0, 7), (2, 2)])
def test_split_and_folds_preserve_class_proportions(spark, churned, active):
    sellers = assign_stratified_splits(cohort(spark, churned, active)).collect()
    assert len({seller.seller_id for seller in sellers}) == churned + active
    for label, size in [(1, churned), (0, active)]:
        assert sum(
            seller.split == "test" for seller in sellers if seller.label == label
        ) == round(size / 5)
    for labels in ({0}, {1}, {0, 1}):
        sizes = [
            sum(seller.fold == fold for seller in sellers if seller.label in labels)
            for fold in range(5)
        ]
        assert max(sizes) - min(sizes) <= 1


def test_splits_depend_on_seed_but_not_on_partitioning_or_id_order(spark):
    sellers = cohort(spark, 0, 3000)
    assigned = set(assign_stratified_splits(sellers).collect())
    assert assigned == set(
        assign_stratified_splits(
            sellers.orderBy(desc("seller_id")).repartition(3)
        ).collect()
    )
    assert assigned != set(assign_stratified_splits(sellers, seed=1).collect())
    assert np.mean(
        [int(row.seller_id[1:]) for row in assigned if row.split == "test"]
    ) == pytest.approx(1500, abs=120)


def test_class_ratio_of_exactly_three_is_not_imbalanced():
    assert [
        ClassCounts(*counts).is_imbalanced for counts in [(10, 30), (10, 31), (31, 10)]
    ] == [False, True, True]


def brute_force_neighbours(points, k=5, among=None):
    for index in range(len(points)) if among is None else among:
        distances = np.sqrt(np.square(points - points[index]).sum(axis=1))
        nearest = (
            other
            for other in np.argsort(distances, kind="stable")
            if among is None or other in among
        )
        for rank, other in enumerate(
            [other for other in nearest if other != index][:k], start=1
        ):
            yield f"s{index:05d}", rank, f"s{other:05d}", float(distances[other])


def make_sellers_from_points(spark, points, categories=None):
    indicators = [
        [(int(index), 1.0)] * (index >= 0) for index in categories or [-1] * len(points)
    ]
    rows = [
        (f"s{index:05d}", index, *row)
        for index, row in enumerate(zip(points.tolist(), indicators))
    ]
    schema = "seller_id string, number int, inputs array<double>, indicators array<struct<index: int, value: double>>"
    return spark.createDataFrame(rows, schema)


def search(spark, points, categories=None, **options):
    return (
        nearest_neighbours(
            make_sellers_from_points(spark, points, categories), [lit(True)], **options
        )
        .drop("subset")
        .collect()
    )


def generate_point_sets():
    rng = np.random.default_rng(3)
    heavy_tailed = rng.lognormal(0, 2, (500, 4)) * [1000, 100, 1, 0.01]
    yield pytest.param(heavy_tailed, id="heavy_tailed")
    yield pytest.param(rng.integers(0, 6, (400, 3)).astype(float), id="ties_on_a_grid")
    yield pytest.param(
        rng.permutation(np.vstack([heavy_tailed[:100], np.zeros((200, 4))])),
        id="mostly_copies",
    )
    yield pytest.param(
        np.vstack([rng.random((60, 2)) * [0, 1], [[1e9, 0], [-1e9, 5]]]),
        id="far_outliers",
    )
    yield pytest.param(rng.random((3, 2)), id="fewer_than_wanted")
    yield pytest.param(np.ones((1, 2)), id="alone")


@pytest.mark.parametrize("points", list(generate_point_sets()))
def test_neighbours_match_brute_force(spark, points):
    assert_same_rows(search(spark, points, box_size=16), brute_force_neighbours(points))


def test_splitting_queries_for_skewed_boxes_preserves_neighbours(spark, monkeypatch):
    monkeypatch.setattr("stallwatch.ml.neighbours._VISITS_PER_GROUP", 7)
    points = np.random.default_rng(5).random((120, 6))
    assert_same_rows(search(spark, points, box_size=40), brute_force_neighbours(points))


def test_candidates_from_other_boxes_are_pruned_by_local_neighbour_distance(
    spark, monkeypatch
):
    ranking_spy = Mock(wraps=top_per_group)
    monkeypatch.setattr("stallwatch.ml.neighbours.top_per_group", ranking_spy)
    points = np.random.default_rng(9).random((200, 6))
    assert_same_rows(search(spark, points, box_size=60), brute_force_neighbours(points))

    candidates = ranking_spy.call_args.args[0]
    local_candidate_count = (NEIGHBOURS + 1) * len(points)
    assert local_candidate_count < candidates.count() < 2.2 * local_candidate_count


def test_sparse_indicator_distances_match_dense_one_hot_encoding(spark):
    rng = np.random.default_rng(6)
    points = rng.integers(0, 2, (150, 2)).astype(float)
    categories = rng.integers(-1, 40, 150)
    dense_points = np.hstack([points, categories[:, None] == np.arange(40)])
    assert_same_rows(
        search(spark, points, categories.tolist(), box_size=16),
        brute_force_neighbours(dense_points),
    )


def test_single_search_returns_neighbours_per_subset(spark):
    points = np.random.default_rng(7).random((150, 3))
    number_col = col("number")
    subsets = [range(0, 150, 2), range(40, 150), range(3), range(0)]
    neighbours = nearest_neighbours(
        make_sellers_from_points(spark, points),
        [number_col.isin(*members) for members in subsets],
        box_size=30,
    )
    expected = [
        (subset, *row)
        for subset, members in enumerate(subsets)
        for row in brute_force_neighbours(points, among=members)
    ]
    assert_same_rows(neighbours.collect(), expected)


def neighbour_precision_at_5(neighbours, points, step):
    """Return the fraction of neighbours within the true fifth-nearest distance, sampling every `step`th seller."""
    hits = []
    for row in neighbours:
        if (seller_index := int(row.seller_id[1:])) % step == 0:
            distances = np.linalg.norm(points - points[seller_index], axis=1)
            assert row.distance == pytest.approx(distances[int(row.neighbour_id[1:])])
            hits.append(row.distance <= np.partition(distances, 5)[5] * (1 + 1e-12))
    return np.mean(hits)


@pytest.mark.parametrize("kind", ["equally_scaled", "identical"])
def test_projection_trees_handle_inputs_where_pruning_is_ineffective(spark, kind):
    points = np.random.default_rng(4).random((5000, 16)) * (kind == "equally_scaled")
    neighbours = approximate_nearest_neighbours(
        make_sellers_from_points(spark, points),
        forest=ProjectionForestConfig(branch_size=2500),
    ).collect()
    assert (
        len(neighbours) == 5 * len(points)
        and neighbour_precision_at_5(neighbours, points, 20) >= 0.95
    )


def test_approximate_job_has_bounded_comparisons_per_seller_and_high_precision(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(8)
    minority_count = 20_000
    sellers = [
        (f"s{n:05d}", None, None, None, None, None, int(n >= minority_count))
        for n in range(2 * minority_count)
    ]
    days = ["2024-01-15", "2024-02-15", "2024-03-15"]
    orders = [
        (f"{row[0]} {day}", row[0], day, f"{rng.lognormal(6):.2f}")
        for row in sellers
        for day in days
    ]
    data_dir = write_tables(tmp_path, sellers=sellers, seller_orders=orders)
    comparison_count = spark.sparkContext.accumulator(0)

    def distance_steps_spy(queries, candidates):
        comparison_count.add(len(queries) * len(candidates))
        return distance_steps(queries, candidates)

    monkeypatch.setattr(
        "stallwatch.ml.projection_trees.distance_steps", distance_steps_spy
    )
    neighbours = features.approx_minority_neighbours(spark, data_dir).collect()
    features_pdf = (
        features.churn_feature_matrix(spark, data_dir)
        .orderBy("seller_id")
        .select(*FEATURES)
        .toPandas()
    )
    assert (
        len(neighbours) == 5 * minority_count
        and comparison_count.value
        <= minority_count
        * ProjectionForestConfig().trees
        * ProjectionForestConfig().leaf_size
    )
    assert (
        neighbour_precision_at_5(
            neighbours, features_pdf.to_numpy(float)[:minority_count], 100
        )
        >= 0.95
    )


def test_split_job_holds_out_20_percent_of_each_class(spark):
    sizes = Counter(
        (row.label, row.split)
        for row in features.stratified_split(
            spark, require_dataset_dir("sf0.01")
        ).collect()
    )
    for label in (0, 1):
        assert (
            sizes[label, "test"]
            == round((sizes[label, "test"] + sizes[label, "train"]) / 5)
            > 0
        )


def test_smote_balances_classes_by_interpolating_between_neighbours(spark, tmp_path):
    data_dir = require_dataset_dir("sf0.01")
    synthetic = features.smote_oversample(spark, data_dir, str(tmp_path)).collect()
    balance = features.class_balance(spark, data_dir).first()
    features_by_seller = collect_by_key(
        features.churn_feature_matrix(spark, data_dir), *FEATURES
    )
    pairs = {
        (row.seller_id, row.neighbour_id)
        for row in features.minority_neighbours(spark, data_dir).collect()
    }

    assert sorted(row.synthetic_id for row in synthetic) == list(
        range(1, balance.active - balance.churned + 1)
    )
    for row in synthetic:
        assert (
            row.label == 1
            and (row.base_id, row.neighbour_id) in pairs
            and 0 <= row.weight < 1
        )
        base = np.array(features_by_seller[row.base_id])
        neighbour = np.array(features_by_seller[row.neighbour_id])
        assert [row[name] for name in FEATURES] == pytest.approx(
            base + row.weight * (neighbour - base)
        )
    assert np.mean([row.weight for row in synthetic]) == pytest.approx(0.5, abs=0.06)
    assert len({row.base_id for row in synthetic}) > 0.9 * balance.churned

    saved_rows = spark.read.parquet(
        str(tmp_path / "balanced_training_set.parquet")
    ).collect()
    assert Counter((row.label, row.is_synthetic) for row in saved_rows) == {
        (0, False): balance.active,
        (1, False): balance.churned,
        (1, True): len(synthetic),
    }


@pytest.mark.parametrize("marketplace", ["three_sellers", "empty"])
def test_smote_generates_no_rows_without_class_imbalance(spark, request, marketplace):
    assert (
        features.smote_oversample(spark, request.getfixturevalue(marketplace)).count()
        == 0
    )
