"""Connected components, computed either in memory within a task or distributed across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from stallwatch.llm.balancing import stage_shuffle_output, prepare_lookup_table


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric boolean adjacency matrix with the smallest index in its component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Reduce numeric (`node`, `root`) edges to one row per non-isolated node, with the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star. The steps
    never increase the edge count, and each iteration shortens long paths by a constant factor.
    """
    oriented_edges = input_edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges = stage_shuffle_output(
        oriented_edges.filter(col("node") != col("root")).distinct()
    )
    while True:
        min_neighbours = _min_neighbours(edges)
        edges_with_root_min = edges.join(
            min_neighbours.withColumnRenamed("node", "root"), "root", "left"
        )
        if (
            min_neighbours.count() == edges.count()
            and edges_with_root_min.filter(col("least").isNotNull()).isEmpty()
        ):
            return edges.union(edges.select("root", "root").distinct())
        large_star_edges = edges_with_root_min.select(
            "node", coalesce("least", "root").alias("root")
        )
        edges_with_node_min = large_star_edges.join(
            _min_neighbours(large_star_edges), "node"
        )
        small_star_node = when(col("root") == col("least"), col("node")).otherwise(
            col("root")
        )
        edges = stage_shuffle_output(
            edges_with_node_min.select(
                small_star_node.alias("node"), col("least").alias("root")
            ).distinct()
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_lookup_table(edges.groupBy("node").agg(F.min("root").alias("least")))


def with_component_ids(
    members: DataFrame, roots: DataFrame, id_column: str
) -> DataFrame:
    """Add `component_id`, the smallest member id in the connected component that `roots` assigns to the row's `node`.

    Members with the same node are exact duplicates. A member with a null node is a singleton component.
    """
    members_with_node = members.filter(col("node").isNotNull())
    node_stats = members_with_node.groupBy("node").agg(
        F.min(id_column).alias("first_id"), count("*").alias("copies")
    )
    connected_nodes = stage_shuffle_output(
        node_stats.join(roots, "node", "left")
        .filter((col("copies") > 1) | col("root").isNotNull())
        .select("node", coalesce("root", "node").alias("root"), "first_id")
    )
    component_ids = prepare_lookup_table(
        connected_nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    labels = prepare_lookup_table(
        connected_nodes.join(component_ids, "root").select("node", "component_id")
    )
    return members.join(labels, "node", "left").withColumn(
        "component_id", coalesce("component_id", id_column)
    )
