"""Exact nearest neighbours by Euclidean distance, without comparing all pairs.

The space is partitioned into boxes of a few hundred points each, like a k-d tree whose levels are DataFrames.
Each query point first searches its own box, which gives an upper bound on the distance to its neighbours. The tree
is then traversed to find and search the other boxes within that radius, and the nearest results are kept.
Pruning is effective when a few inputs dominate the distance, as the GMV features do. `projection_trees`
bounds the work for any inputs, at the cost of missing a few neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stallwatch.ml.distances import (
    MAX_CATEGORY_SQUARED_DISTANCE,
    distance_steps,
    feature_point,
    to_point_matrix,
    k_smallest_per_row,
)
from stallwatch.operators.ranking import top_per_group
from stallwatch.workspace import checkpoint, staged

NEIGHBOURS = 5
BOX_SIZE = 1024

# A box is split at the quartiles of its widest dimension. Its id is the path of child indices from the root.
_CUTS = [0.25, 0.5, 0.75]
_CUT_ACCURACY = 200

# Limits the number of queries in one group within a task.
_VISITS_PER_GROUP = 16_384

# A box exactly as far away as the last neighbour may contain a tie, so rounding error must not prune it.
_ROUNDING_MARGIN = 1 + 1e-9


def nearest_neighbours(
    sellers: DataFrame,
    subsets: Sequence[Column],
    k: int = NEIGHBOURS,
    box_size: int = BOX_SIZE,
) -> DataFrame:
    """Find each seller's `k` nearest neighbours within each of `subsets`, breaking ties by lowest id.

    `sellers` has `seller_id` and the model inputs, and each subset is a filter condition on it. Overlapping subsets,
    such as the training rows of several folds, share the boxes and distance computations. Returns `subset`
    (zero-based), `seller_id`, `neighbour_rank`, `neighbour_id` and `distance`.
    """
    # Each point matches itself, so search for k + 1. Among duplicate points, at most that many can be
    # neighbours of any point, and a single query covers them all.
    top_n, dedup_keys = k + 1, ["point", "member"]
    points = sellers.select(
        "seller_id", feature_point(), array(*subsets).alias("member")
    ).filter(array_max("member"))
    candidates = top_per_group(points, dedup_keys, ["seller_id"], top_n, "copy")
    indexed_points, levels = _partition_into_boxes(candidates, box_size, top_n)
    queries = indexed_points.filter(col("copy") == 1)

    matches = _search_neighbours(
        queries.withColumn("radius", lit(float("inf"))), indexed_points, ["box"], top_n
    )
    if levels:
        matches = checkpoint(matches)
        probes = _find_boxes_within_radius(queries, matches, levels, top_n)
        matches = matches.unionByName(_search_visited(probes, indexed_points, top_n))

    # A pair outranked by `top_n` others with the same subsets cannot be in the top results of any of those subsets.
    neighbour_lists = (
        top_per_group(
            matches,
            ["seller_id", "subsets"],
            ["distance", "neighbour_id"],
            top_n,
            "rank",
        )
        # Collect a query's pairs into one row so its point is shuffled and compared once, not once per subset.
        .groupBy("seller_id")
        .agg(
            sort_array(
                collect_list(struct("distance", "neighbour_id", "subsets"))
            ).alias("best")
        )
        .join(queries, "seller_id")
        .select(*dedup_keys, "best")
    )
    subset_matches = F.slice(
        F.filter("best", lambda entry: array_contains(entry["subsets"], col("subset"))),
        1,
        top_n,
    )
    neighbours = F.slice(
        F.filter(
            subset_matches, lambda entry: entry["neighbour_id"] != col("seller_id")
        ),
        1,
        k,
    )
    rank = (col("index") + 1).alias("neighbour_rank")
    return (
        points.join(staged(neighbour_lists), dedup_keys)
        .select("seller_id", "best", posexplode("member").alias("subset", "is_member"))
        .filter("is_member")
        .select("subset", "seller_id", posexplode(neighbours).alias("index", "entry"))
        .select("subset", "seller_id", rank, "entry.neighbour_id", "entry.distance")
    )


def _partition_into_boxes(
    points: DataFrame, box_size: int, top_n: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each point a `box` and a `reach`, an upper bound on the distance to its neighbours.

    Also returns the bounding boxes of each level, starting at the root; empty if the points fit in one box.
    """
    indexed_points = checkpoint(
        points.withColumns({"box": lit(""), "reach": lit(float("inf"))})
    )
    levels: list[DataFrame] = []
    num_points, num_dims, num_subsets = indexed_points.agg(
        count("*"), F.max(size("point")), F.max(size("member"))
    ).first()
    if num_points <= box_size:
        return indexed_points, levels
    coordinates = [col("point")[axis] for axis in range(num_dims)]
    box_aggregates = [
        count("*").alias("points"),
        array_min(
            array(*(count_if(col("member")[n]) >= top_n for n in range(num_subsets)))
        ).alias("ample"),
        array(*map(F.min, coordinates)).alias("low"),
        array(*map(F.max, coordinates)).alias("high"),
    ]
    while True:
        levels.append(staged(indexed_points.groupBy("box").agg(*box_aggregates)))
        oversized_boxes = levels[-1].filter(
            (col("points") > box_size) & (col("low") != col("high"))
        )
        if oversized_boxes.isEmpty():
            return indexed_points, levels
        indexed_points = checkpoint(
            _split_oversized_boxes(indexed_points, oversized_boxes)
        )


def _split_oversized_boxes(
    indexed_points: DataFrame, oversized_boxes: DataFrame
) -> DataFrame:
    """Assign every point to a child box. Oversized boxes are split; all others get a single child."""
    extents = zip_with("high", "low", lambda high, low: high - low)
    widest_axis = array_position(extents, array_max(extents)).cast("int")
    diagonal = sqrt(
        aggregate(
            extents,
            lit(MAX_CATEGORY_SQUARED_DISTANCE),
            lambda acc, extent: acc + extent * extent,
        )
    )
    split_axes = oversized_boxes.select(
        "box", widest_axis.alias("axis"), when(col("ample"), diagonal).alias("diagonal")
    )
    coordinate = element_at("point", col("axis"))
    quartiles = percentile_approx(coordinate, _CUTS, _CUT_ACCURACY)
    thresholds = staged(
        indexed_points.join(split_axes, "box")
        .groupBy(*split_axes.columns)
        .agg(quartiles.alias("cuts"))
    )

    # A value that spans several quartiles gets its own child box, so a split always makes progress.
    num_below = size(F.filter("cuts", lambda threshold: threshold < coordinate))
    num_at_or_below = size(F.filter("cuts", lambda threshold: threshold <= coordinate))
    child_index = when(col("cuts").isNull(), 0).otherwise(
        floor((num_below + num_at_or_below) / 2)
    )
    updates = {
        "box": concat("box", child_index.cast("string")),
        "reach": coalesce("diagonal", "reach"),
    }
    return (
        indexed_points.join(thresholds, "box", "left")
        .withColumns(updates)
        .select(*indexed_points.columns)
    )


def _find_boxes_within_radius(
    queries: DataFrame, own_box_matches: DataFrame, levels: list[DataFrame], top_n: int
) -> DataFrame:
    """Return `seller_id`, search `radius` and `box` for every box within a query's radius, except its own."""
    distance_bound = when(count("*") == top_n, F.max("distance")).otherwise(
        float("inf")
    )
    query_bounds = (
        own_box_matches.withColumn("subset", explode("subsets"))
        .groupBy("seller_id", "subset")
        .agg(distance_bound.alias("farthest"))
        .groupBy("seller_id")
        .agg(F.max("farthest").alias("farthest"))
    )
    radius = least("farthest", "reach") * _ROUNDING_MARGIN
    probes = queries.join(query_bounds, "seller_id").select(
        "seller_id",
        "point",
        radius.alias("radius"),
        col("box").alias("home"),
        substring("box", 1, 0).alias("box"),
    )
    low, high = col("low"), col("high")
    # Unrolling these join conditions per axis would generate a method too large for the JVM to compile.
    gaps = transform(
        "point",
        lambda value, axis: greatest(low[axis] - value, value - high[axis], lit(0.0)),
    )
    distance_to_box = sqrt(aggregate(gaps, lit(0.0), lambda acc, gap: acc + gap * gap))
    for depth, boxes in enumerate(levels[1:]):
        probes = (
            probes.withColumnRenamed("box", "parent")
            .join(boxes.withColumn("parent", substring("box", 1, depth)), "parent")
            .filter(distance_to_box <= col("radius"))
            .select(*probes.columns)
        )
    return probes.filter(col("box") != col("home")).select("seller_id", "radius", "box")


def _search_visited(
    probes: DataFrame, indexed_points: DataFrame, top_n: int
) -> DataFrame:
    """Search the probed boxes. To limit skew, a hot box's queries are salted and its points are replicated."""
    probes = staged(probes)
    salt_counts = staged(
        probes.groupBy("box").agg(ceil(count("*") / _VISITS_PER_GROUP).alias("shares"))
    )
    salted_probes = probes.join(salt_counts, "box").withColumn(
        "share", pmod(xxhash64("seller_id"), "shares")
    )
    queries = salted_probes.join(indexed_points.drop("box"), "seller_id")
    replicated_points = indexed_points.join(salt_counts, "box").withColumn(
        "share", explode(sequence(lit(0), col("shares") - 1))
    )
    return _search_neighbours(queries, replicated_points, ["box", "share"], top_n)


def _search_neighbours(
    queries: DataFrame, candidates: DataFrame, keys: list[str], top_n: int
) -> DataFrame:
    """For each query and subset, find the `top_n` nearest candidates with the same `keys` within its `radius`.

    Overlapping subsets mostly produce the same pairs, so each pair is returned once with its list of `subsets`.
    """

    def get_membership_masks(table: pa.Table) -> np.ndarray:
        return (
            table["member"]
            .combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(table), -1)
            .T
        )

    def search_box(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        matches = [
            (np.empty(0, np.int32), np.empty(0, int), np.empty(0, int), np.empty(0))
        ]
        candidate_table = candidate_table.rename_columns(
            {"neighbour_point": "point", "neighbour_member": "member"}
        )
        candidate_table = candidate_table.sort_by("neighbour_id")
        radius = query_table["radius"].to_numpy()
        if len(query_table) and len(candidate_table):
            subsets = list(
                enumerate(
                    zip(
                        get_membership_masks(query_table),
                        map(np.flatnonzero, get_membership_masks(candidate_table)),
                    )
                )
            )
            for rows, distances in distance_steps(
                to_point_matrix(query_table), to_point_matrix(candidate_table)
            ):
                in_radius = ~(distances.min(axis=1) > radius[rows])
                for subset, (in_subset, columns) in subsets:
                    query_mask = in_subset[rows] & in_radius
                    subset_distances = distances[query_mask][:, columns]
                    row, column = k_smallest_per_row(subset_distances, top_n)
                    subset_ids = np.full(len(row), subset, np.int32)
                    matches.append(
                        (
                            subset_ids,
                            rows[query_mask][row],
                            columns[column],
                            subset_distances[row, column],
                        )
                    )
        subset, row, column, distance = map(np.concatenate, zip(*matches))
        pair_ids = row * len(candidate_table) + column
        _, first_indices, pair_counts = np.unique(
            pair_ids, return_index=True, return_counts=True
        )
        pair_subsets = pa.ListArray.from_arrays(
            np.append(0, pair_counts.cumsum()),
            subset[np.argsort(pair_ids, stable=True)],
        )
        row = row[first_indices]
        column = column[first_indices]
        distance = distance[first_indices]
        ids = {
            "seller_id": query_table["seller_id"].take(row),
            "neighbour_id": candidate_table["neighbour_id"].take(column),
        }
        return pa.table({"subsets": pair_subsets, **ids, "distance": distance}).filter(
            ~(distance > radius[row])
        )

    columns = [*keys, "seller_id", "point", "member"]
    renamed_candidates = candidates.select(*columns).toDF(
        *keys, "neighbour_id", "neighbour_point", "neighbour_member"
    )
    cogrouped = (
        queries.select(*columns, "radius")
        .groupBy(*keys)
        .cogroup(renamed_candidates.groupBy(*keys))
    )
    schema = (
        "subsets array<int>, seller_id string, neighbour_id string, distance double"
    )
    return cogrouped.applyInArrow(search_box, schema)
