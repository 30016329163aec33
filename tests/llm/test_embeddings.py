"""Tests for cross-polytope LSH against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pytest

from stallwatch.llm import embeddings, queries
from stallwatch.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    l2_normalise,
)
from stallwatch.llm.embeddings import CosineSearchConfig, cluster_embeddings
from tests.llm.support import find_connected_components, table, with_conflicting_columns
from tests.support import assert_same_rows, require_dataset_dir


def make_vector_table(spark, rows, element_type="double"):
    return with_conflicting_columns(
        table(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


def brute_force_clusters(vectors):
    unit_vectors = l2_normalise(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = find_connected_components(
        range(len(unit_vectors)), zip(*np.nonzero(adjacency))
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), int(root), bool(vec_id == root))
        for vec_id, root in roots.items()
    ]


def make_similar_vectors(unit_vectors, cosine, rng):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalise(
        noise - unit_vectors * (unit_vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_hadamard_transform_matches_matrix_multiplication():
    columns = np.random.default_rng(0).random((16, 5))
    assert hadamard_transform(columns) == pytest.approx(
        reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 4) @ columns
    )


@pytest.mark.parametrize(("cell_bits", "length"), [(4, 64), (12, 64), (9, 100), (6, 5)])
def test_hash_tables_reach_target_recall_for_any_bucket_count(cell_bits, length):
    rng = np.random.default_rng(7)
    base_vectors = l2_normalise(rng.standard_normal((400, length)))
    unit_vectors = np.vstack(
        [base_vectors, make_similar_vectors(base_vectors, 0.9, rng)]
    )
    hasher = CrossPolytopeHash(cell_bits, 8, 0)
    collisions = (
        sum(
            hasher.meetings(unit_vectors, table_index)
            for table_index in range(hasher.tables_needed(0.9, 0.99, length))
        )
        > 0
    )
    assert np.diagonal(collisions, 400).mean() >= 0.97
    assert collisions.mean() < 0.3


def test_finds_most_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalise(rng.standard_normal((2000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            make_similar_vectors(base_vectors[:1000], 0.9001, rng),
            make_similar_vectors(base_vectors[1000:], 0.8999, rng),
        ]
    )
    actual = cluster_embeddings(
        make_vector_table(spark, enumerate(vectors.tolist()), "float")
    ).collect()
    assert (
        np.mean([row.n_links == 1 for row in actual if row.vec_id % 2000 < 1000])
        >= 0.97
    )
    assert all(row.n_links <= (row.vec_id % 2000 < 1000) for row in actual)
    assert all(
        row.component_id == (row.vec_id % 2000 if row.n_links else row.vec_id)
        for row in actual
    )


def test_counts_each_edge_in_a_hot_bucket_exactly_once(spark):
    rng = np.random.default_rng(2)
    cluster = rng.standard_normal(24) + rng.standard_normal((150, 24)) * 0.3
    chain = [l2_normalise(rng.standard_normal((1, 24)))]
    for _ in range(30):
        chain.append(make_similar_vectors(chain[-1], 0.93, rng))
    unrelated = rng.standard_normal((99, 24))
    near_duplicates = (
        np.repeat(cluster[:2], 90, axis=0)
        + rng.standard_normal((180, 24)) * rng.random((180, 1)) * 0.2
    )
    vectors = rng.permutation(
        np.vstack(
            [
                cluster,
                cluster[:20],
                cluster[:5] * 3,
                near_duplicates,
                near_duplicates[:9],
                *chain,
                unrelated,
            ]
        )
    )
    config = CosineSearchConfig(recall=1 - 1e-8, part_size=64)
    actual = cluster_embeddings(
        make_vector_table(spark, enumerate(vectors.tolist())), config
    )
    assert_same_rows(actual.collect(), brute_force_clusters(vectors))


def test_large_near_duplicate_cluster_scales_linearly(without_broadcasts, monkeypatch):
    rng = np.random.default_rng(3)
    near_duplicates = rng.standard_normal(32) + rng.standard_normal((3000, 32)) * 0.05
    vectors = np.vstack([near_duplicates, rng.standard_normal((300, 32))])
    replication_factors = []
    original_tiles = embeddings._tiles

    def record_replication(entries, part_size):
        tiled = original_tiles(entries, part_size)
        replication_factors.append(tiled.count() / entries.count())
        return tiled

    monkeypatch.setattr(embeddings, "_tiles", record_replication)
    df = make_vector_table(without_broadcasts, enumerate(vectors.tolist()))
    actual = sorted(cluster_embeddings(df, CosineSearchConfig(part_size=100)).collect())
    assert [row[1:3] for row in actual] == [(2999, 0)] * 3000 + [
        (0, vec_id) for vec_id in range(3000, 3300)
    ]
    assert max(replication_factors) < 1.5


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 2e300]),
        (21, [1e-300, 2e-300]),
        (21, [1e-300, 2e-300]),
    ]
    rows += [(30, [1.0, 2.0, 0.0]), (31, [-1.0, -2.0]), (None, [5.0])]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 30, 31, None)]
    clustered = [(20, 2, 20, True), (21, 2, 20, False), (21, 2, 20, False)]
    assert_same_rows(
        cluster_embeddings(make_vector_table(spark, rows)).collect(),
        singletons + clustered,
    )
    assert cluster_embeddings(make_vector_table(spark, [])).collect() == []


def test_embedding_dedup_matches_brute_force_on_sample_dataset(spark):
    rows = (
        queries.read_corpus_table(spark, require_dataset_dir("sf0.01"), "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    actual = queries.embedding_dedup(spark, require_dataset_dir("sf0.01"))
    assert_same_rows(
        actual.collect(),
        brute_force_clusters(np.array([row.embedding for row in rows])),
    )
