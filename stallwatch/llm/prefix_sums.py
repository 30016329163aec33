"""Per-group prefix sums in hash order, without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, struct

from stallwatch.llm.balancing import stage_shuffle_output, with_unique_row_id
from stallwatch.operators.ranking import with_running_totals

# Use enough ranges to distribute even a single group evenly across all shuffle partitions.
_RANGES_PER_PARTITION = 8

# Skew threshold: random variation never puts a range this many rows above twice its group's mean range size.
_MAX_EXCESS_ROWS = 10_000


def with_range_partitioned_prefix_sums(
    df: DataFrame, group_col: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the exclusive prefix sum `before` for any ordering, using sampled ranges that can split tied rows."""
    totals_df = with_running_totals(
        with_unique_row_id(df, "_place"),
        [*order_cols, "_place"],
        [value_col],
        by=[group_col],
    )
    return totals_df.select(
        *df.columns, (col(f"{value_col}_so_far") - col(value_col)).alias("before")
    )


def with_prefix_sums(
    df: DataFrame,
    group_col: str,
    hash_col: str,
    value_col: str,
    ties: Sequence[str] = (),
    facts: DataFrame | None = None,
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_col` within each group. `group_col` may contain nulls.

    Rows are ordered by `hash_col`, a 64-bit hash, and then by the tie-breaker columns `ties`. The hash is uniform,
    so its leading bits split every group into even ranges without sampling. Each range is sorted and summed
    independently, then offset by the totals of the preceding ranges. `df` is read twice, so it should be materialised
    or cheap to recompute. If a hot key skews its range, this falls back to `with_range_partitioned_prefix_sums`,
    which returns the same sums.

    The columns of `facts`, which has one row per group, are also added. They are joined through the ranges, so a hot
    group does not become a hot join key.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (num_partitions * _RANGES_PER_PARTITION).bit_length()
    # Wrap the group in a struct to make the join key null-safe.
    bucketed_df = df.withColumns(
        {"_group": struct(group_col), "_range": shiftright(hash_col, 64 - range_bits)}
    )

    def exclusive_prefix_sum(window: WindowSpec) -> Column:
        return F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(value_col)

    def join_facts(grouped_df: DataFrame) -> DataFrame:
        if facts is None:
            return grouped_df
        keyed_facts_df = facts.withColumn("_group", struct(group_col)).drop(group_col)
        return grouped_df.join(keyed_facts_df, struct(group_col) == col("_group")).drop(
            "_group"
        )

    aggregations = F.sum(value_col).alias(value_col), count("*").alias("_rows")
    totals_df = stage_shuffle_output(
        bucketed_df.groupBy("_group", "_range").agg(*aggregations)
    )
    group_window = Window.partitionBy("_group")
    excess_rows = col("_rows") - 2 * F.sum("_rows").over(group_window) / 2**range_bits
    if (
        not totals_df.select(excess_rows.alias("surplus"))
        .filter(col("surplus") > _MAX_EXCESS_ROWS)
        .isEmpty()
    ):
        return join_facts(
            with_range_partitioned_prefix_sums(
                bucketed_df.drop("_group", "_range"),
                group_col,
                [hash_col, *ties],
                value_col,
            )
        )

    offsets_df = join_facts(
        totals_df.select(
            "_group.*",
            "_range",
            exclusive_prefix_sum(group_window.orderBy("_range")).alias("_offset"),
        )
    )
    offsets_df = offsets_df.withColumn("_group", struct(group_col)).drop(group_col)
    range_prefix_sum = exclusive_prefix_sum(
        Window.partitionBy("_group", "_range").orderBy(hash_col, *ties)
    )
    result_df = bucketed_df.join(offsets_df, ["_group", "_range"]).withColumn(
        "before", col("_offset") + range_prefix_sum
    )
    return result_df.drop("_group", "_range", "_offset")
