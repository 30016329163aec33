"""Ranks, running totals and exact medians that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from stallwatch.workspace import checkpoint

Ordering = Sequence[Column | str]


def with_running_totals(
    rows: DataFrame, order: Ordering, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add an inclusive running total, `<measure>_so_far`, and a group total, `<measure>_total`, per `by` group.

    `order` must be unique within a group. Rows are range-partitioned, so a large group spans many partitions.
    Running totals are computed within each partition and then offset by the totals of the preceding partitions.
    """
    # Range boundaries are sampled, so checkpoint to ensure both sides of the join use the same partitioning.
    partitioned = checkpoint(
        rows.repartitionByRange(*by, *order).withColumns(
            {"_group": struct(*by) if by else lit(0), "_range": spark_partition_id()}
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .select(
            "_group",
            "_range",
            *(
                F.sum(measure).over(preceding_window).alias(f"_{measure}_before")
                for measure in measures
            ),
            *(
                F.sum(measure).over(group_window).alias(f"{measure}_total")
                for measure in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = [
        (
            F.sum(measure).over(running_window) + coalesce(f"_{measure}_before", lit(0))
        ).alias(f"{measure}_so_far")
        for measure in measures
    ]
    total_cols = [f"{measure}_total" for measure in measures]
    return partitioned.join(offsets, ["_group", "_range"]).select(
        *rows.columns, *running_totals, *total_cols
    )


def with_row_numbers(
    rows: DataFrame, order: Ordering, by: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, a consecutive 1-based row number within each group, and `group_size`."""
    numbered = with_running_totals(rows.withColumn("_row", lit(1)), order, ["_row"], by)
    return numbered.drop("_row").withColumnsRenamed(
        {"_row_so_far": "position", "_row_total": "group_size"}
    )


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: Ordering, count: int, rank: str
) -> DataFrame:
    """Return the top `count` rows per group, with a 1-based row number in the column named by `rank`.

    Spark applies the limit in each task before the shuffle, which reduces the data shuffled for skewed groups.
    """
    ranked = rows.withColumn(
        rank, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(col(rank) <= count)


def median_of_counts(value_col: str, count: str) -> Column:
    """Return a median aggregate for a frequency table. Requires running totals of `count` in `value_col` order."""
    cumulative_count = col(f"{count}_so_far")
    total_count = col(f"{count}_total")
    middle_value = when(
        (cumulative_count * 2 >= total_count)
        & ((cumulative_count - col(count)) * 2 <= total_count),
        col(value_col),
    )
    return (F.min(middle_value) + F.max(middle_value)) / 2


def compute_exact_median(
    rows: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the `median` per group, skipping nulls and all-null groups. Decimals stay exact.

    Spark's built-in `median` holds all distinct values of a group in a single task's memory.
    """
    frequencies = (
        rows.filter(col(value_col).isNotNull()).groupBy(*by, value_col).count()
    )
    cumulative = with_running_totals(frequencies, [value_col], ["count"], by)
    return cumulative.groupBy(*by).agg(
        median_of_counts(value_col, "count").alias("median")
    )
