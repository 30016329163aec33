"""Test the grouped prefix join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from stallwatch.llm import jaccard, queries, shingles
from stallwatch.llm.jaccard import (
    JaccardJoinConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from stallwatch.llm.queries_sql import JACCARD_CLUSTERS_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    find_connected_components,
    run_duckdb_query,
    words_of,
)
from tests.support import assert_same_rows, collect_by_key, require_dataset_dir


def brute_force_clusters(texts, config):
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in words_of(text)]
        starts = range(max(len(words) - config.width + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + config.width]) for start in starts}
        )
    edges = (
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(
            enumerate(shingle_sets), 2
        )
        if left_set
        and 100 * len(left_set & right_set)
        >= config.percent * len(left_set | right_set)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), root)
        for doc_id, root in find_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return words


def make_near_duplicate_corpus():
    """Build a corpus of clusters near the threshold, chains of successive edits, and texts dominated by a shared passage."""
    rng = random.Random(5)
    texts = [
        apply_random_edits(generate_words(n % 4, 90), rng.randrange(5), rng)
        for n in range(160)
    ]
    for seed in range(10, 13):
        texts.append(generate_words(seed, 70))
        for _ in range(25):
            texts.append(apply_random_edits(texts[-1], rng.randint(1, 2), rng))
    texts += [generate_words(20, 200)[start : start + 60] for start in range(0, 140, 4)]
    texts += [
        generate_words(30, 60) + generate_words(100 + n, rng.randrange(14))
        for n in range(60)
    ]
    texts += [rng.choices("ab", k=rng.randrange(14)) for _ in range(80)]
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(4, 85),
        JaccardJoinConfig(5, 80, pack_size=4),
        JaccardJoinConfig(2, 50, pack_size=9),
    ],
)
def test_clusters_match_brute_force(spark, join):
    texts = make_near_duplicate_corpus()
    assert_same_rows(
        cluster_near_duplicates(make_documents(spark, texts), join).collect(),
        brute_force_clusters(texts, join),
    )


def test_edge_cases_and_pairs_at_threshold_match_brute_force(without_broadcasts):
    long_doc = generate_words(1, 80_000)
    numbers = list(map(str, range(200)))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b c",
        "A\nb  C",
        "c b a",
        " ".join(long_doc),
        " ".join(long_doc[900:]),
    ]
    texts += [
        " ".join(numbers[:23]),
        " ".join(numbers[:20]),
        " ".join(numbers[50:153]),
        " ".join(numbers[50:137]),
    ]
    config = JaccardJoinConfig(4, 85)
    expected = brute_force_clusters(texts, config)
    assert [root - doc_id for doc_id, _, root in expected[-4:]] == [0, -1, 0, 0]
    assert_same_rows(
        cluster_near_duplicates(
            make_documents(without_broadcasts, texts), config
        ).collect(),
        expected,
    )


def test_dataset_clusters_match_reference_sql(spark):
    docs = queries.read_corpus_table(spark, require_dataset_dir("sf0.01"), "documents")
    actual = queries.jaccard_join(spark, require_dataset_dir("sf0.01")).collect()
    assert_same_rows(actual, run_duckdb_query(JACCARD_CLUSTERS_SQL, docs))
    assert sum(row.doc_id != row.component_id for row in actual) > 50


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    rng = random.Random(6)
    texts = [
        " ".join(apply_random_edits(generate_words(0, 200), 1, rng))
        for _ in range(3000)
    ]
    tile_sizes = Counter()
    original_links = jaccard._links

    def links_spy(tiles_df, *args):
        tile_sizes.update(row.tile for row in tiles_df.collect())
        return original_links(tiles_df, *args)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), JaccardJoinConfig(pack_size=64)
    )
    assert set(collect_by_key(clusters_df, "component_id").values()) == {0}
    assert max(tile_sizes.values()) < 100 and tile_sizes.total() < 1.1 * len(texts)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = " ".join(generate_words(0, 100))
    docs = make_documents(
        spark,
        [text, text, text + " more", "other", None, None, "no id"],
        ids=[4, 4, 9, 5, 6, 7, None],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and Counter(
        row.doc_id for row in deduplicated_df.collect()
    ) == Counter([4, 5, 6, 7, None])


def test_intersection_sizes_accumulate_across_shingle_blocks(monkeypatch):
    monkeypatch.setattr(shingles, "_MATRIX_CELLS", 50)
    rng = np.random.default_rng(0)
    shingle_sets = [
        rng.choice(60, size, replace=False) for size in rng.integers(0, 50, 8)
    ]
    assert shingles.pairwise_intersection_sizes(shingle_sets).tolist() == [
        [len(set(left) & set(right)) for right in shingle_sets] for left in shingle_sets
    ]
