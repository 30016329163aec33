"""Tests for model input vectors with small and large category vocabularies."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import DenseVector, SparseVector

from stallwatch.ml.inputs import ModelInputs, assemble_input_vector
from stallwatch.ml.model import Boosting, TrainingSet
from stallwatch.ml.sampling import ClassCounts
from stallwatch.operators.features import FEATURES
from tests.support import collect_by_key

INPUTS_SCHEMA = (
    "inputs array<double>, indicators array<struct<index: int, value: double>>"
)


@pytest.mark.parametrize(
    ("categories", "kind"), [(0, DenseVector), (10, DenseVector), (1000, SparseVector)]
)
def test_vector_is_sparse_only_for_large_vocabulary(spark, categories, kind):
    feature_values = [-0.0, 1e-300, *(i / 7 for i in range(2, len(FEATURES)))]
    vector_size = len(FEATURES) + categories
    category_weights = (
        {len(FEATURES): 0.25, vector_size - 1: 0.75} if categories else {}
    )
    df = spark.createDataFrame(
        [(feature_values, list(category_weights.items())), (feature_values, [])],
        INPUTS_SCHEMA,
    )
    for (vector,), indicators in zip(
        df.select(assemble_input_vector(vector_size)).collect(),
        [category_weights, {}],
        strict=True,
    ):
        assert type(vector) is kind
        assert list(vector.toArray()) == feature_values + [
            indicators.get(index, 0) for index in range(len(FEATURES), vector_size)
        ]


def test_dense_and_sparse_vectors_give_the_same_scores(spark, table, monkeypatch):
    rng, num_sellers = np.random.default_rng(0), 400
    feature_matrix = rng.normal(size=(num_sellers, len(FEATURES))) * rng.integers(
        0, 2, (num_sellers, len(FEATURES))
    )
    labels = (
        feature_matrix[:, 0]
        + (np.arange(num_sellers) % 3 == 1)
        + rng.normal(0, 0.3, num_sellers)
        > 0.5
    )
    sellers_df = spark.createDataFrame(
        [
            (
                str(i),
                int(labels[i]),
                feature_matrix[i].tolist(),
                [(len(FEATURES) + i % 3, 1.0)],
            )
            for i in range(num_sellers)
        ],
        f"seller_id string, label int, {INPUTS_SCHEMA}",
    )
    inputs = ModelInputs.discover(
        table("sellers", [(name, None, name, None, None, None, 1) for name in "abc"])
    )
    training_set = TrainingSet.lay_out(
        sellers_df, inputs, ClassCounts.of(sellers_df), partitions=2
    )

    def fit_and_score():
        return collect_by_key(
            training_set.fit(Boosting(trees=4)).score(sellers_df), "churn_probability"
        )

    dense_scores = fit_and_score()
    monkeypatch.setattr("stallwatch.ml.inputs._MAX_DENSE_WIDTH", 0)
    assert fit_and_score() == dense_scores and len(set(dense_scores.values())) > 10
