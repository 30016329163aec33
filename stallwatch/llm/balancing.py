"""Helpers for handling data skew in joins and aggregations."""

from __future__ import annotations

import posixpath
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from stallwatch.workspace import checkpoint, staged

# This many narrow rows (a few numbers or a digest) take about 25 MB as a hash table.
MAX_BROADCAST_ROWS = 250_000


def stage_shuffle_output(rows: DataFrame) -> DataFrame:
    """Stage the output of a shuffle over stored tables, keeping the file count low if the inputs had few files.

    Adaptive query execution (AQE) normally coalesces small partitions. With coalescing disabled, each of a job's
    many intermediate tables would otherwise be written as one tiny file per shuffle partition.
    """
    conf = rows.sparkSession.conf
    if conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "false":
        num_files = max(
            Counter(map(posixpath.dirname, rows.inputFiles())).values(), default=0
        )
        if 0 < 2 * num_files < int(conf.get("spark.sql.shuffle.partitions")):
            rows = rows.repartition(num_files)
    return staged(rows)


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Prepare a table of narrow, bounded-width rows for use as the right side of a join.

    The table is staged and counted. With up to `MAX_BROADCAST_ROWS` rows it is broadcast, which avoids shuffling
    the left side. Above that, both sides are shuffled and AQE splits the left side's skewed keys.
    """
    lookup_df = stage_shuffle_output(rows)
    return (
        broadcast(lookup_df) if lookup_df.count() <= MAX_BROADCAST_ROWS else lookup_df
    )


def filter_by_ids(rows: DataFrame, ids: DataFrame, present: bool = True) -> DataFrame:
    """Null-safe semi-join `rows` with the single column of `ids`, or anti-join if `present` is false."""
    (id_column,) = ids.columns
    lookup_df = prepare_lookup_table(ids)
    return rows.join(
        lookup_df,
        rows[id_column].eqNullSafe(lookup_df[id_column]),
        "left_semi" if present else "left_anti",
    )


def with_unique_row_id(rows: DataFrame, column: str) -> DataFrame:
    """Add a numeric id as `column`, distinct even for duplicate rows and checkpointed to be stable across retries."""
    return checkpoint(
        rows.withColumn(column, xxhash64(lit("row"), monotonically_increasing_id()))
    )


def with_salted_hash(
    rows: DataFrame, hash_columns: Sequence[str], limit: int
) -> DataFrame:
    """Add `draw`, a partitioning hash shared by at most `limit` rows.

    It is the hash of `hash_columns`. If more than `limit` rows share a hash, each gets a unique value instead.
    """
    hashed_df = rows.withColumn("draw", xxhash64(*hash_columns))
    hot_keys = stage_shuffle_output(
        hashed_df.groupBy("draw").count().filter(col("count") > limit).select("draw")
    )
    if hot_keys.isEmpty():
        return hashed_df
    return filter_by_ids(hashed_df, hot_keys, present=False).union(
        with_unique_row_id(filter_by_ids(hashed_df, hot_keys), "draw")
    )


def count_skew_splits(
    rows: DataFrame, key: str, weight: Column, limit: int
) -> DataFrame:
    """Return the number of splits (`parts`) for each value of the numeric `key` whose total weight exceeds `limit`."""
    split_counts = rows.groupBy(key).agg(ceil(F.sum(weight) / limit).alias("parts"))
    return prepare_lookup_table(split_counts.filter(col("parts") > 1))


def with_parts(rows: DataFrame, counts: DataFrame, key: str, member: str) -> DataFrame:
    """Add the key's split count (`parts`) from `count_skew_splits`, and a salt (`part`) based on a hash of `member`.

    Group by a hash of the key and `part` afterwards. Grouping by the two columns directly would reuse a shuffle
    join's partitioning on the key and leave all of its splits in one task.
    """
    joined_df = rows.join(counts, key, "left").withColumn(
        "parts", coalesce("parts", lit(1))
    )
    return joined_df.withColumn("part", pmod(xxhash64(member, key), col("parts")))
