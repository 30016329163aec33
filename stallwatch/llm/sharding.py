"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is needed. Going from n to
n + 1 shards moves 1 / (n + 1) of the rows, all of them to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from stallwatch.llm.expressions import bind_once
from stallwatch.llm.prefix_sums import with_prefix_sums

# The multiplier of the published algorithm's linear congruential generator (LCG).
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = 0xFFFFFFFF

# A key jumps about ln(shards) times. Even with 2^31 shards, the probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128


def _next_lcg_state(state: Column) -> Column:
    """Compute `state * _LCG_MULTIPLIER + 1` modulo 2^64 in 32-bit halves, because Spark raises on overflow."""
    # Treating the low half of the multiplier as negative keeps every partial product within a signed 64-bit integer.
    high_factor = (_LCG_MULTIPLIER >> 32) + 1
    low_factor = (_LCG_MULTIPLIER & _LOW_32_BITS_MASK) - (1 << 32)
    high = shiftright(state, 32)
    low = state.bitwiseAND(_LOW_32_BITS_MASK)
    new_low = low * low_factor + 1
    new_high = high * low_factor + low * high_factor + shiftright(new_low, 32)
    return shiftleft(new_high, 32).bitwiseOR(new_low.bitwiseAND(_LOW_32_BITS_MASK))


def jump_hash(key: Column, shard_count: int) -> Column:
    """Return the zero-based shard for a 64-bit `key`, matching the published algorithm exactly."""
    if not 0 < shard_count < 1 << 31:
        raise ValueError("shard_count must be between 1 and 2^31 - 1.")

    def compute_jump(shard: Column, state: Column) -> Column:
        stride = float(1 << 31) / (shiftrightunsigned(state, 33) + 1)
        return struct(
            state.alias("state"),
            shard.alias("shard"),
            ((shard + 1) * stride).cast("long").alias("next"),
        )

    def advance(acc: Column, _: Column) -> Column:
        next_acc = bind_once(
            _next_lcg_state(acc["state"]),
            lambda state: compute_jump(acc["next"], state),
        )
        return when(acc["next"] < shard_count, next_acc).otherwise(acc)

    zero = lit(0).cast("long")
    initial_acc = struct(
        key.cast("long").alias("state"), zero.alias("shard"), zero.alias("next")
    )
    iterations = array_repeat(lit(0), min(shard_count, _MAX_JUMPS))
    return aggregate(iterations, initial_acc, advance)["shard"].cast("int")


def shard_for_key(key: Column, shard_count: int) -> Column:
    """Return the shard for a key of any type. Keys are hashed as strings, so widening an id column moves no rows."""
    return jump_hash(xxhash64(key.cast("string")), shard_count)


def assign_shards(
    df: DataFrame, shard_count: int, key_col: str = "doc_id"
) -> DataFrame:
    """Add or replace `shard` and `slot`, each row's contiguous zero-based position within its shard.

    Slots are ordered by a second hash of the key, so slot order is pseudorandom and rows keep their relative order
    when shards are added. Slots are computed per range, so no task holds an entire shard or hot key.

    Rows with the same key, including null, share a shard and get consecutive slots. Other columns pass through
    unchanged, including nulls and long texts. Empty input produces an empty result.
    """
    keyed_df = df.drop("shard", "slot").select(
        struct("*").alias("row"),
        col(key_col).alias("key"),
        shard_for_key(col(key_col), shard_count).alias("shard"),
        xxhash64(lit("slot"), col(key_col).cast("string")).alias("order"),
        lit(1).alias("one"),
    )
    numbered_df = with_prefix_sums(keyed_df, "shard", "order", "one", ties=["key"])
    return numbered_df.select("row.*", "shard", col("before").alias("slot"))


def find_rows_to_reshard(
    df: DataFrame, shard_count: int, new_shard_count: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that must move when the shard count changes, with their `shard` and `new_shard`."""
    shard_columns = {
        "shard": shard_for_key(col(key_col), shard_count),
        "new_shard": shard_for_key(col(key_col), new_shard_count),
    }
    return df.withColumns(shard_columns).filter(col("shard") != col("new_shard"))


def write_shards(
    df: DataFrame, path: str, shard_count: int, key_col: str = "doc_id"
) -> None:
    """Write evenly sized Parquet files in `shard=<n>` partitions under `path`, which must not already exist."""
    sharded_df = df.withColumn("shard", shard_for_key(col(key_col), shard_count))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
