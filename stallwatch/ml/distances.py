"""Euclidean distances between seller feature vectors, without materialising the one-hot category encoding.

A seller's `point` consists of its fixed features plus one category coordinate: 0 if it has no category, otherwise a
fraction unique to the category. One-hot vectors of different categories are at least 1 apart, so the distance between
two points is a lower bound on the true distance, which is sufficient for pruning search candidates.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import array_append, coalesce, get, lit

# The maximum contribution of the one-hot category encoding to the squared distance between two sellers.
MAX_CATEGORY_SQUARED_DISTANCE = 2.0

_ROWS_PER_BATCH = 64

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def feature_point() -> Column:
    """Build the `point` column from the `inputs` and `indicators` of a real seller."""
    category_coord = coalesce((get("indicators.index", 0) + 1.0) / 2**32, lit(0.0))
    return array_append("inputs", category_coord).alias("point")


def to_point_matrix(table: pa.Table) -> np.ndarray:
    """Convert the `point` column of a non-empty table to a matrix."""
    return table["point"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def distance_steps(
    queries: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices into `queries`, with their exact distances to all `candidates`."""
    *feature_columns, candidate_categories = candidates.T.copy()
    for row_indices in np.split(
        np.arange(len(queries)), range(_ROWS_PER_BATCH, len(queries), _ROWS_PER_BATCH)
    ):
        squared_distances = sum(
            np.square(queries[row_indices, i, None] - column)
            for i, column in enumerate(feature_columns)
        )
        query_categories = queries[row_indices, -1, None]
        yield row_indices, np.sqrt(
            squared_distances
            + (query_categories != candidate_categories)
            * (np.sign(query_categories) + np.sign(candidate_categories))
        )


def k_smallest_per_row(distances: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's `k` smallest values, breaking ties by lowest column index."""
    if distances.shape[1] <= k:
        return np.nonzero(np.ones(distances.shape))
    kth_smallest = np.partition(distances, k - 1, axis=1)[:, k - 1, None]
    is_smaller = distances < kth_smallest
    is_tied = distances == kth_smallest
    return np.nonzero(
        is_smaller
        | is_tied
        & (is_tied.cumsum(axis=1) <= k - is_smaller.sum(axis=1, keepdims=True))
    )
