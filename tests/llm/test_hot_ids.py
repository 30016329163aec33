"""A hot key shared by a third of all rows is distributed across tasks without losing rows. All texts are synthetic."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    nvl2,
    shiftright,
    when,
    xxhash64,
)

from stallwatch.llm import extraction, queries
from stallwatch.llm.balancing import with_salted_hash, with_parts
from stallwatch.llm.mixing import apply_mix
from stallwatch.llm.packing import pack_pieces
from stallwatch.llm.prefix_sums import with_prefix_sums
from stallwatch.llm.sharding import assign_shards
from stallwatch.workspace import checkpoint
from tests.llm.support import table, with_conflicting_columns, words_of
from tests.support import collect_by_key

ROW_COUNT = 45_000


def make_skewed_table(spark, column, hot_id=None, rows=ROW_COUNT):
    ids = when(col("id") % 3 > 0, col("id")).otherwise(lit(hot_id))
    return spark.range(rows, numPartitions=4).withColumn(column, ids)


def max_group_size(rows, *keys):
    return rows.groupBy(*keys).count().agg(F.max("count")).first()[0]


@pytest.fixture
def results_of(monkeypatch):
    """Return a helper that patches an import path with a spy recording the function's return values."""

    def spy_on(target, func):
        results = []

        def wrapper(*args):
            results.append(func(*args))
            return results[-1]

        monkeypatch.setattr(target, wrapper)
        return results

    return spy_on


def test_only_hot_key_rows_are_salted(spark):
    salted_df = with_salted_hash(
        make_skewed_table(spark, "doc_id", rows=300), ["doc_id"], limit=99
    )
    assert len({row.draw for row in salted_df.collect()}) == salted_df.count() == 300
    assert salted_df.filter(col("draw") == xxhash64("doc_id")).count() == 200


def test_prefix_sums_split_hot_key_and_match_window_function(spark, results_of):
    checkpoints = results_of("stallwatch.operators.ranking.checkpoint", checkpoint)
    source = when(col("id") % 3 == 1, "web").alias("source")
    df = make_skewed_table(spark, "doc_id").select(
        source, xxhash64("doc_id").alias("key"), (col("id") % 5).alias("n")
    )
    facts_df = table(spark, [(None, 1), ("web", 2)], "source string, fact int")
    actual_df = with_prefix_sums(df, "source", "key", "n", ties=["n"], facts=facts_df)
    window = (
        Window.partitionBy("source")
        .orderBy("key", "n")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    expected_df = df.select(
        "*", F.sum("n").over(window) - col("n"), nvl2("source", lit(2), lit(1))
    )
    assert Counter(
        actual_df.select(*df.columns, "before", "fact").collect()
    ) == Counter(expected_df.collect())
    assert max_group_size(checkpoints[0], "_range") < ROW_COUNT / 4


def test_hot_key_gets_contiguous_slots_in_one_shard(spark):
    sharded_df = assign_shards(
        with_conflicting_columns(make_skewed_table(spark, "doc_id")), 4
    )
    slots_by_shard = defaultdict(list)
    hot_key_slots = []
    for doc_id, shard, slot in sharded_df.select("doc_id", "shard", "slot").collect():
        slots_by_shard[shard].append(slot)
        hot_key_slots += [(shard, slot)] * (doc_id is None)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    shard, first_slot = min(hot_key_slots)
    assert sorted(hot_key_slots) == [
        (shard, first_slot + i) for i in range(ROW_COUNT // 3)
    ]


def test_source_with_single_duplicated_document_meets_word_budget(spark):
    source = when(col("doc_id") == 0, "copies").otherwise("books")
    docs = make_skewed_table(spark, "doc_id", 0).withColumns(
        {"source": source, "text": lit("a b c d e f g")}
    )
    plan_df = queries.plan_training_mix(docs)
    word_counts = Counter()
    for row in apply_mix(docs, plan_df).groupBy("source", "text").count().collect():
        word_counts[row.source] += len(words_of(row.text)) * row["count"]
    assert word_counts == collect_by_key(
        plan_df.select("source", F.round("target").alias("words")).distinct(), "words"
    )


def test_null_id_chunks_are_distributed_across_streams(spark):
    chunks_df = make_skewed_table(spark, "doc_id").withColumns(
        {"piece": lit(0), "length": col("id") % 7 + 1}
    )
    packed_df = checkpoint(pack_pieces(chunks_df, capacity=64, open_bins=64))
    assert packed_df.select("id").distinct().count() == packed_df.count() == ROW_COUNT
    assert max_group_size(packed_df, shiftright("sequence_id", 32)) < ROW_COUNT / 8
    assert (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("tokens"))
        .filter("tokens > 64")
        .isEmpty()
    )


def test_null_id_pages_are_split_into_bounded_groups(spark, results_of):
    partitioned_dfs = results_of("stallwatch.llm.extraction.with_parts", with_parts)
    html = format_string("<article><p>Story %d</p></article>", "id")
    pages_df = make_skewed_table(spark, "page_id", rows=600).withColumns(
        {"url": lit("https://a.example/"), "html": html}
    )
    extracted_df = extraction.extract_main_text(
        pages_df, extraction.ExtractionConfig(group_size=20)
    )
    assert sorted(row.text for row in extracted_df.collect()) == sorted(
        f"Story {i}" for i in range(600)
    )
    assert max_group_size(partitioned_dfs[0], "site", "part") < 50
