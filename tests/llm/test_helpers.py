"""Tests for word splitting, cached encoding, prefix sums, connected components and skew handling."""

from __future__ import annotations

import pickle
import random
import subprocess
import sys
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit, when, xxhash64

from stallwatch.llm import (
    balancing,
    embeddings,
    extraction,
    fertility,
    jaccard,
    packing,
)
from stallwatch.llm.components import find_component_roots, label_components
from stallwatch.llm.prefix_sums import with_prefix_sums
from stallwatch.llm.vocabulary import CachedWordEncoder
from stallwatch.llm.words import (
    truncate_to_words,
    map_arrow_batches,
    split_words,
    sanitise_text,
    hash_word_ngrams,
    word_count,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    find_connected_components,
    table,
    words_of,
)

hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
short_texts = st.lists(st.text("ab \n\x0b\xa0é", max_size=24), max_size=6)


@hypothesis_settings
@given(short_texts, st.integers(1, 4))
def test_ngram_hashes_match_iff_words_match(texts, ngram_size):
    hashes, offsets = hash_word_ngrams(
        split_words(pa.array(texts, pa.string())), ngram_size
    )
    ngrams_per_text = [
        [
            tuple(words[start : start + ngram_size])
            for start in range(max(len(words) - ngram_size + 1, bool(words)))
        ]
        for words in map(words_of, texts)
    ]
    assert np.diff(offsets).tolist() == list(map(len, ngrams_per_text))
    all_ngrams = sum(ngrams_per_text, [])
    assert len(set(all_ngrams)) == len(set(hashes)) == len(set(zip(all_ngrams, hashes)))


@hypothesis_settings
@given(st.lists(short_texts, max_size=4), st.sampled_from([0, 60, 10**6]))
def test_token_ids_are_independent_of_cache_size(batches, cache_bytes):
    encoder = CachedWordEncoder(
        lambda words: [list(word.encode()) for word in words], cache_bytes
    )
    for texts in batches:
        token_ids, offsets = encoder(split_words(pa.array(texts, pa.string())))
        expected = [list("".join(words_of(text)).encode()) for text in texts]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected


def test_word_expressions_match_python_reference(spark):
    texts = table(
        spark, [(text,) for text in [*EDGE_CASE_TEXTS, "  a\tb\n\nc d "]], "text string"
    )
    results = texts.select(
        "text", word_count(col("text")), truncate_to_words(col("text"), lit(3))
    ).collect()
    assert all(
        count == len(words_of(text)) and words_of(truncated) == words_of(text)[:3]
        for text, count, truncated in results
    )
    assert "  a\tb\n\nc" in [truncated for *_, truncated in results]


def test_limits_batch_size_and_replaces_invalid_utf8(spark, monkeypatch):
    monkeypatch.setattr("stallwatch.llm.words.SLICE_BYTES", 100)
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_text = lit(b"abcdefg\xff").cast("string").alias("text")
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1MB")
    texts = (
        session.range(0, 50, 1, 1).select(invalid_text).select(sanitise_text("text"))
    )
    batch_sizes = map_arrow_batches(
        texts,
        "text",
        lambda batch: {"text": batch[0][:1], "n": [len(batch)]},
        ["text"],
        "n long",
    )
    assert batch_sizes.collect() == [("abcdefg\ufffd", 10)] * 5


def test_prefix_sums_follow_key_order_within_each_group(spark):
    group = when(col("id") % 3 > 0, col("id") % 7)
    df = spark.range(600).select(
        "id", group.alias("g"), xxhash64(col("id") % 500).alias("key")
    )
    running_totals = Counter()
    for row in (
        with_prefix_sums(df, "g", "key", "id", ties=["id"])
        .orderBy("key", "id")
        .collect()
    ):
        assert row.before == running_totals[row.g]
        running_totals[row.g] += row.id
    assert sum(running_totals.values()) == sum(range(600))


def test_finds_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(-100, 100), 200)),
        *((999, leaf) for leaf in range(900, 960)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(170)]
    non_loop_edges = [(src, dst) for src, dst in edges if src != dst]
    roots = find_component_roots(table(spark, edges, "node long, root long")).collect()
    assert sorted(roots) == sorted(
        find_connected_components(
            {node for edge in non_loop_edges for node in edge}, non_loop_edges
        ).items()
    )


def test_labels_components_from_adjacency_matrix():
    adjacency = np.random.default_rng(0).random((60, 60)) < 0.012
    expected = find_connected_components(range(60), zip(*np.nonzero(adjacency)))
    assert dict(enumerate(label_components(adjacency | adjacency.T))) == expected


def test_splits_hot_key_into_bounded_parts_without_losing_rows(spark):
    df = spark.range(3000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 100)
    )
    salted_df = balancing.with_parts(
        df, balancing.count_skew_splits(df, "key", lit(1), 100), "key", "id"
    )
    sizes = [row["count"] for row in salted_df.groupBy("key", "part").count().collect()]
    assert sum(sizes) == 3000 and len(sizes) == 110 and max(sizes) < 140


def test_table_over_row_limit_is_not_broadcast(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(balancing, "MAX_BROADCAST_ROWS", 5)
    small_df, large_df = (
        balancing.filter_by_ids(session.range(20), session.range(size))
        for size in (5, 6)
    )
    assert "Broadcast" in get_physical_plan(
        small_df
    ) and "Broadcast" not in get_physical_plan(large_df)
    assert (small_df.count(), large_df.count()) == (5, 6)


def test_task_code_unpickles_without_package_installed(tmp_path):
    tasks = [
        extraction._parse_html_batch,
        extraction._extract_group_text,
        jaccard._join_tile,
        embeddings._find_tile_edges,
    ]
    tasks += [packing._load_encoder, packing.BestFitPacker, fertility.FertilityMeter]
    script = "import pickle, sys; sys.modules['stallwatch'] = None; pickle.loads(sys.stdin.buffer.read())"
    payload = cloudpickle.dumps(tasks, pickle.HIGHEST_PROTOCOL)
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )
