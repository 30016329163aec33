"""Approximate nearest neighbours using a forest of random projection trees (Dasgupta and Freund, 2008).

Each tree recursively sorts the sellers along a random direction and splits them near the median until its
leaves are small. A seller is compared only with those in its leaves, so comparisons per seller are bounded by
trees times leaf size, regardless of the number of sellers or their distribution.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    zip_with,
)

from stallwatch.functions.draws import SEED
from stallwatch.ml.distances import (
    distance_steps,
    feature_point,
    to_point_matrix,
    k_smallest_per_row,
)
from stallwatch.ml.neighbours import NEIGHBOURS
from stallwatch.operators.ranking import with_row_numbers
from stallwatch.workspace import checkpoint

# Maximum fraction on either side of a split. Fractions are randomised so trees differ even if one input dominates.
_MAX_SPLIT_FRACTION = 0.6


class ProjectionForestConfig(NamedTuple):
    """Settings for a forest of `trees` trees with at most `leaf_size` sellers per leaf.

    Splits are distributed until a branch has at most `branch_size` sellers; a single task then builds its subtree.
    """

    trees: int = 20
    leaf_size: int = 384
    branch_size: int = 100_000
    seed: int = SEED


def approximate_nearest_neighbours(
    sellers: DataFrame,
    k: int = NEIGHBOURS,
    forest: ProjectionForestConfig = ProjectionForestConfig(),
) -> DataFrame:
    """Find each seller's `k` nearest neighbours among the sellers that share a leaf with it.

    `sellers` has `seller_id` and the model inputs.
    Returns `seller_id`, `neighbour_rank`, `neighbour_id` and their exact `distance`.
    """
    if forest.leaf_size * (1 - _MAX_SPLIT_FRACTION) <= k + 1:
        raise ValueError(
            f"Leaves of {forest.leaf_size} sellers are too small for {k} neighbours."
        )
    points = checkpoint(sellers.select("seller_id", feature_point()))
    num_points, num_dims = points.agg(count("*"), F.max(F.size("point"))).first()

    def get_required_depth(max_size: int) -> int:
        return 1 + math.floor(
            math.log(max(num_points / max_size, 1)) / -math.log(_MAX_SPLIT_FRACTION)
        )

    rng = np.random.default_rng(forest.seed)
    # Rounding can leave a branch a few sellers over its target size, so allow two extra levels.
    depth = get_required_depth(forest.leaf_size) + 2
    directions = rng.standard_normal((depth, forest.trees, num_dims or 1))
    split_fractions = rng.uniform(
        1 - _MAX_SPLIT_FRACTION, _MAX_SPLIT_FRACTION, (depth, forest.trees)
    )
    distributed_depth = min(get_required_depth(forest.branch_size), depth)
    leaf_size = forest.leaf_size

    tree_ids = explode(sequence(lit(0), lit(forest.trees - 1)))
    branches = points.withColumn("tree", tree_ids).withColumn(
        "branch", lit(0).cast("long")
    )
    for level in range(distributed_depth):
        branches = _split_branches(
            branches, directions[level], split_fractions[level], leaf_size
        )

    def search_branch(branch: pa.Table) -> pa.Table:
        branch = branch.sort_by("seller_id")
        tree = branch["tree"][0].as_py()
        matrix = to_point_matrix(branch)

        def iter_leaves(indices: np.ndarray, level: int) -> Iterator[np.ndarray]:
            if len(indices) <= leaf_size:
                yield indices
                return
            sorted_indices = indices[
                np.argsort(
                    (matrix[indices] * directions[level, tree]).sum(axis=1),
                    kind="stable",
                )
            ]
            for child in np.split(
                sorted_indices, [int(split_fractions[level, tree] * len(indices))]
            ):
                yield from iter_leaves(np.sort(child), level + 1)

        matches = []
        for leaf in iter_leaves(np.arange(len(branch)), distributed_depth):
            for rows, distances in distance_steps(matrix[leaf], matrix[leaf]):
                row, column = k_smallest_per_row(distances, k + 1)
                matches.append((leaf[rows[row]], leaf[column], distances[row, column]))
        row, column, distance = map(np.concatenate, zip(*matches))
        ids = branch["seller_id"]
        return pa.table(
            {
                "seller_id": ids.take(row),
                "neighbour_id": ids.take(column),
                "distance": distance,
            }
        )

    top_k = F.slice(sort_array(collect_set(struct("distance", "neighbour_id"))), 1, k)
    return (
        branches.groupBy("tree", "branch")
        .applyInArrow(
            search_branch, "seller_id string, neighbour_id string, distance double"
        )
        .filter(col("seller_id") != col("neighbour_id"))
        .groupBy("seller_id")
        .agg(top_k.alias("best"))
        .select("seller_id", posexplode("best").alias("index", "entry"))
        .select(
            "seller_id",
            (col("index") + 1).alias("neighbour_rank"),
            "entry.neighbour_id",
            "entry.distance",
        )
    )


def _split_branches(
    branches: DataFrame,
    directions: np.ndarray,
    split_fractions: np.ndarray,
    leaf_size: int,
) -> DataFrame:
    """Split each branch larger than `leaf_size` once. Splitting by rank separates even identical points."""
    products = zip_with(
        "point",
        get(lit(directions.tolist()), "tree"),
        lambda value, weight: value * weight,
    )
    projected = branches.withColumn(
        "projection", aggregate(products, lit(0.0), lambda acc, term: acc + term)
    )
    ranked = with_row_numbers(
        projected, ["projection", "seller_id"], by=["tree", "branch"]
    )
    size = col("group_size")
    is_right_child = (size > leaf_size) & (
        col("position") > get(lit(split_fractions.tolist()), "tree") * size
    )
    return ranked.withColumn(
        "branch", col("branch") * 2 + is_right_child.cast("long")
    ).select(*branches.columns)
