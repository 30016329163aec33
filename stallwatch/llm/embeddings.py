"""Near-duplicate clustering of embeddings using cross-polytope LSH and exact cosine similarity.

Identical vectors are deduplicated into one node. Each hash table assigns a node to one cell, and a task verifies the
candidate pairs that collide in that cell's buckets. Tasks emit edge counts and spanning forests rather than all pairs.

An oversized cell is split into parts, and each pair of parts (a tile) is compared separately, so no candidate is lost.
Near duplicates within half the threshold angle of a pivot form a clique. The triangle inequality guarantees that they
all match, so their edges are counted without pairwise comparisons and even a very large clique takes linear time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    max_by,
    mode,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stallwatch.llm.balancing import stage_shuffle_output, prepare_lookup_table
from stallwatch.llm.components import (
    find_component_roots,
    label_components,
    with_component_ids,
)
from stallwatch.llm.cross_polytope import CrossPolytopeHash, l2_normalise
from stallwatch.llm.expressions import bind_once
from stallwatch.workspace import checkpoint, staged, staging_scope

_MIN_CELL_BITS = 4
_LINKS = "node long, root long, links long"

# Prevents floating-point error from adding a vector to a clique when it is just below the threshold.
_ROUNDING_MARGIN = 1e-9


class CosineSearchConfig(NamedTuple):
    """Vectors match at a similarity of at least `cosine`. `recall` applies at that threshold and is higher above it.

    Cells are sized to hold `part_size` / 2 vectors on average, and each vector probes `probes` buckets in its cell.
    Each job shuffles `tables_per_job` copies of the vectors, which bounds the peak disk usage of a search.
    """

    cosine: float = 0.9
    recall: float = 0.99
    probes: int = 8
    part_size: int = 1024
    tables_per_job: int = 12
    seed: int = 0


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix of L2-normalised rows."""
    return l2_normalise(pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1))


def _with_lsh_buckets(
    nodes: DataFrame, hashing: CrossPolytopeHash, tables: range
) -> DataFrame:
    """Add `cells`, an array with the node's cell id in each of `tables`."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["vector"])
            for dim in dims.unique():
                same_dim_batch = batch.filter(pc.equal(dims, dim))
                unit_vectors = _to_unit_matrix(same_dim_batch["vector"])
                cells = np.column_stack(
                    [hashing.cells(unit_vectors, table) for table in tables]
                ).ravel()
                cell_lists = pa.ListArray.from_arrays(
                    np.arange(len(same_dim_batch) + 1) * len(tables), cells
                )
                yield same_dim_batch.append_column("cells", cell_lists)

    return nodes.mapInArrow(
        assign_cells, nodes.withColumn("cells", lit(None).cast("array<long>")).schema
    )


def _explode_buckets(hashed_nodes: DataFrame) -> DataFrame:
    """Explode to one row per node and `table`, with a `cell` key specific to that table and vector dimension."""
    entries = hashed_nodes.select("*", posexplode("cells").alias("table", "cell")).drop(
        "cells"
    )
    return entries.withColumn("cell", xxhash64("table", "length", "cell"))


def _cosine_similarity(left: Column, right: Column) -> Column:
    def rescale(vector: Column) -> Column:
        max_abs = array_max(transform(vector, lambda value: F.abs(value)))
        return bind_once(
            max_abs, lambda scale: transform(vector, lambda value: value / scale)
        )

    def dot(u: Column, v: Column) -> Column:
        return aggregate(
            zip_with(u, v, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
        )

    return bind_once(
        rescale(left),
        lambda a: bind_once(
            rescale(right), lambda b: dot(a, b) / sqrt(dot(a, a) * dot(b, b))
        ),
    )


def _assign_cliques(hashed_nodes: DataFrame, config: CosineSearchConfig) -> DataFrame:
    """Map each `node` close to a pivot of one of its oversized cells to a `clique`, the smallest such pivot id."""
    entries = _explode_buckets(hashed_nodes)
    cell_stats = entries.groupBy("cell").agg(
        count("*").alias("nodes"), F.min("node").alias("clique")
    )
    pivots = prepare_lookup_table(
        cell_stats.filter(col("nodes") > config.part_size).drop("nodes")
    )
    vectors = hashed_nodes.select("node", "vector")
    pivot_vectors = staged(
        vectors.toDF("clique", "pivot").join(pivots, "clique", "left_semi")
    )
    candidates = (
        entries.join(pivots, "cell")
        .select("node", "clique")
        .distinct()
        .join(vectors, "node")
    )
    is_close = (
        _cosine_similarity(col("vector"), col("pivot"))
        >= math.sqrt((1 + config.cosine) / 2) + _ROUNDING_MARGIN
    )
    return (
        candidates.join(pivot_vectors, "clique")
        .filter(is_close)
        .groupBy("node")
        .agg(F.min("clique").alias("clique"))
    )


def _tiles(entries: DataFrame, part_size: int) -> DataFrame:
    """Replicate each entry to every `tile` it belongs to: a whole cell, or a pair of parts of an oversized cell.

    Members of an oversized cell's largest clique go in the last parts, which are never compared with each other.
    """
    clique_size = when(col("clique").isNotNull(), col("count"))
    size_aggs = [
        F.sum("count").alias("nodes"),
        coalesce(F.max(clique_size), lit(0)).alias("insiders"),
    ]
    oversized_cells = (
        entries.groupBy("cell", "clique")
        .count()
        .groupBy("cell")
        .agg(max_by("clique", clique_size).alias("main_clique"), *size_aggs)
        .filter(col("nodes") > part_size)
    )
    num_regular_parts = coalesce(
        ceil((col("nodes") - col("insiders")) / part_size), lit(1)
    )
    num_clique_parts = coalesce(ceil(col("insiders") / part_size), lit(0))
    in_main_clique = col("clique") == col("main_clique")
    node_hash = xxhash64("node", "cell")
    part = when(
        in_main_clique, num_regular_parts + pmod(node_hash, num_clique_parts)
    ).otherwise(pmod(node_hash, num_regular_parts))
    max_other_part = (
        num_regular_parts - 1 + when(in_main_clique, 0).otherwise(num_clique_parts)
    )
    part_pair = least("part", "other").alias("low_part"), greatest(
        "part", "other"
    ).alias("high_part")
    return (
        entries.join(prepare_lookup_table(oversized_cells), "cell", "left")
        .withColumn("part", part)
        .withColumn(
            "other",
            explode(when(max_other_part >= 0, sequence(lit(0), max_other_part))),
        )
        .select(
            xxhash64("cell", *part_pair).alias("tile"),
            *part_pair,
            "table",
            "part",
            "node",
            "clique",
            "copies",
            "vector",
        )
    )


def _find_tile_edges(
    tile: pa.Table, hashing: CrossPolytopeHash, cosine: float
) -> pa.Table:
    """For each node with a new edge in the tile, return its match count and the smallest node in its component."""
    tile = tile.sort_by("node")
    table, low_part, high_part = (
        tile[name][0].as_py() for name in ("table", "low_part", "high_part")
    )
    unit_vectors = _to_unit_matrix(tile["vector"])
    parts = tile["part"].to_numpy()
    buckets = hashing.buckets(unit_vectors, table)
    adjacency = np.zeros((len(tile), len(tile)), bool)
    for bucket in np.unique(buckets[:, 0]):
        query_rows, probe_rank = np.nonzero(buckets == bucket)
        bucket_rows = query_rows[probe_rank == 0]
        adjacency[np.ix_(query_rows, bucket_rows)] = (
            unit_vectors[query_rows] @ unit_vectors[bucket_rows].T >= cosine
        )
    cliques = pc.coalesce(tile["clique"], tile["node"]).to_numpy()
    adjacency &= cliques[:, None] != cliques
    if low_part != high_part:
        adjacency &= parts[:, None] != parts

    # To avoid double counting, count each pair only in the first table where it is a candidate.
    matched_rows = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    adjacency = adjacency[np.ix_(matched_rows, matched_rows)]
    adjacency = adjacency | adjacency.T
    for earlier_table in range(table):
        if len(matched_rows):
            adjacency &= ~hashing.meetings(unit_vectors[matched_rows], earlier_table)
            has_edges = adjacency.any(axis=1)
            matched_rows = matched_rows[has_edges]
            adjacency = adjacency[np.ix_(has_edges, has_edges)]
    nodes = tile["node"].to_numpy()[matched_rows]
    copy_counts = tile["copies"].to_numpy()[matched_rows]
    return pa.table(
        {
            "node": nodes,
            "root": nodes[label_components(adjacency)],
            "links": adjacency @ copy_counts,
        }
    )


def _links(nodes: DataFrame, config: CosineSearchConfig) -> DataFrame:
    """Return (`node`, `root`) edges with partial match counts (`links`) that can be summed without double counting."""
    num_nodes, modal_dim = nodes.agg(
        count("*"), mode("length", deterministic=True)
    ).first()
    cell_bits = max(_MIN_CELL_BITS, (2 * num_nodes // config.part_size).bit_length())
    hashing = CrossPolytopeHash(cell_bits, config.probes, config.seed)
    tables = range(hashing.tables_needed(config.cosine, config.recall, modal_dim or 0))
    hashed_nodes = staged(_with_lsh_buckets(nodes, hashing, tables))
    nodes_with_cliques = hashed_nodes.join(
        prepare_lookup_table(_assign_cliques(hashed_nodes, config)), "node", "left"
    )

    def search_table_batch(first_table: int) -> DataFrame:
        entries = _explode_buckets(nodes_with_cliques).filter(
            col("table").between(first_table, first_table + config.tables_per_job - 1)
        )
        tiles = _tiles(entries, config.part_size).groupBy("tile")
        return stage_shuffle_output(
            tiles.applyInArrow(
                lambda tile: _find_tile_edges(tile, hashing, config.cosine), _LINKS
            )
        )

    node_roots = nodes_with_cliques.select(
        "node", coalesce("clique", "node").alias("root"), "copies"
    )
    clique_degrees = (
        node_roots.groupBy("root")
        .agg((F.sum("copies") - 1).alias("links"))
        .filter(col("links") > 0)
    )
    clique_edges = staged(
        node_roots.join(prepare_lookup_table(clique_degrees), "root").select(
            "node", "root", "links"
        )
    )
    return reduce(
        DataFrame.union,
        map(search_table_batch, tables[:: config.tables_per_job]),
        clique_edges,
    )


def cluster_embeddings(
    embeddings: DataFrame, config: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Cluster (`vec_id`, `embedding`) rows, returning `vec_id`, `n_links`, `component_id` and `kept` for each.

    `n_links` is the number of other rows it matches directly, `component_id` is the smallest id in its connected
    component, and `kept` marks the row with that id. Every match is verified in double precision. The cell and table
    counts are derived from the number of vectors so that `config.recall` holds at any scale.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, match nothing. Vectors of
    different dimensions never match. Duplicate rows match each other and each get an output row, and a null id is
    never the smallest. Other columns are ignored regardless of their names. Empty input gives an empty result.
    """
    if not (0 < config.cosine <= 1 and 0 < config.recall < 1):
        raise ValueError("cosine and recall must lie between 0 and 1.")
    vector = col("embedding")
    is_valid = forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )
    keyed_df = embeddings.select(
        "vec_id", when(is_valid, xxhash64(vector)).alias("node"), vector.alias("vector")
    )
    with staging_scope(embeddings.sparkSession):
        distinct_vectors = (
            keyed_df.filter(col("node").isNotNull())
            .groupBy("node", "vector")
            .agg(count("*").alias("copies"))
        )
        edges = _links(
            stage_shuffle_output(distinct_vectors.withColumn("length", size("vector"))),
            config,
        )
        degrees = edges.groupBy("node").agg(F.sum("links").alias("n_links"))
        members = staged(
            keyed_df.drop("vector").join(prepare_lookup_table(degrees), "node", "left")
        )
        return checkpoint(
            with_component_ids(members, find_component_roots(edges), "vec_id").select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                "component_id",
                col("vec_id").eqNullSafe(col("component_id")).alias("kept"),
            )
        )
