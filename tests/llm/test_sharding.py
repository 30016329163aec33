"""Test jump consistent hashing against the published algorithm, and slot assignment within shards."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from stallwatch.llm import queries
from stallwatch.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, get_physical_plan, table
from tests.support import collect_by_key


def reference_jump_hash(key, shard_count):
    shard, next_shard = -1, 0
    while next_shard < shard_count:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(0)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    shard_counts = [1, 2, 8, 1000, 2**31 - 1]
    shards_df = table(spark, zip(keys), "key long").select(
        "key", *(jump_hash(col("key"), count) for count in shard_counts)
    )
    for key, *actual in shards_df.collect():
        assert actual == [reference_jump_hash(key, count) for count in shard_counts]


def test_resharding_moves_rows_evenly_and_only_to_new_shard(spark):
    moved_rows = find_rows_to_reshard(
        spark.range(18_000).toDF("doc_id"), 8, 9
    ).collect()
    assert {row.new_shard for row in moved_rows} == {8}
    assert list(Counter(row.shard for row in moved_rows).values()) == pytest.approx(
        [250] * 8, abs=60
    )


def test_manifest_covers_all_edge_case_rows(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "long " * 500_000, *map(str, range(300))]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    manifest_df = queries.jump_shards(spark, str(tmp_path))
    rows = manifest_df.collect()
    encoded_texts = [(text or "").encode() for text in texts]
    assert sorted(row[:3] for row in rows) == [
        (n, len(data) + 1, zlib.crc32(data)) for n, data in enumerate(encoded_texts)
    ]
    assert {row.shard for row in rows} == set(range(8)) and all(
        row.grown_shard in (row.shard, 8) for row in rows
    )
    assert_contiguous_slots(rows)
    assert not any(
        name in get_physical_plan(manifest_df)
        for name in ("Python", "Arrow", "SinglePartition")
    )


def test_colocates_duplicate_and_null_keys_and_preserves_other_columns(spark):
    docs = make_documents(
        spark, ["x"] * 9, ids=[1, 1, 1, None, None, 2, 3, 4, 5]
    ).withColumn("slot", lit("old"))
    sharded_df = assign_shards(docs, 3)
    rows = sharded_df.collect()
    assert sharded_df.columns == [*docs.columns[:-1], "shard", "slot"] and {
        row["order"] for row in rows
    } == {"order"}
    assert len(rows) == 9 and len({(row.doc_id, row.shard) for row in rows}) == 6
    assert_contiguous_slots(rows)
    assert assign_shards(make_documents(spark, []), 3).collect() == []


def test_written_shards_match_assignment_regardless_of_id_type(spark, tmp_path):
    docs = spark.range(50).toDF("doc_id")
    write_shards(
        docs.withColumn("doc_id", col("doc_id").cast("int")),
        str(tmp_path / "shards"),
        4,
    )
    assert collect_by_key(
        spark.read.parquet(str(tmp_path / "shards")), "shard"
    ) == collect_by_key(assign_shards(docs, 4), "shard")
