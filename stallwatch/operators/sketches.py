"""Approximate aggregations using mergeable sketches: one scan, with a shuffle size independent of the row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    desc,
    explode,
    expr,
    first,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lag,
    lit,
    percentile_approx,
    pmod,
    unix_date,
    when,
    xxhash64,
)

from stallwatch.functions.dates import month_key, month_start
from stallwatch.operators.reshape import explode_records

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# 2**14 registers give a standard error of 0.8%.
HLL_BITS = 14
BLOCK_DAYS = 30

# Minimum monthly share for a reason to be reported. Tracking 2,000 bounds count error at 0.1% of monthly returns.
MIN_REASON_SHARE = 0.015
MAX_TRACKED_REASONS = 2000


def estimate_price_quantiles(listings: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimate quartiles and the 95th percentile of listed prices, competitor prices and order values per category."""

    def unpivot_measures(df: DataFrame, *measures: str) -> DataFrame:
        records = (
            {"measure": name, "value": col(name).cast("double")} for name in measures
        )
        return df.select("category", explode_records(records))

    values = unpivot_measures(listings, "listed_price", "competitor_price").unionByName(
        unpivot_measures(orders, "gmv")
    )
    return (
        values.dropna()
        .groupBy("measure", "category")
        .agg(
            count("*").alias("value_count"),
            percentile_approx(
                "value", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def _union_sketches(left: Column, right: Column) -> Column:
    """Merge two HLL sketches, either or both of which may be null."""
    return (
        when(left.isNull(), right)
        .when(right.isNull(), left)
        .otherwise(hll_union(left, right))
    )


def _estimate_cardinality(sketch_col: str) -> Column:
    # Union the sketch with itself: an unmerged sketch's estimate depends on insertion order, a merged one's does not.
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))


def estimate_active_sellers(orders: DataFrame) -> DataFrame:
    """Estimate distinct sellers per category for each order date and its trailing 30 and 90 days.

    Dates are bucketed into 30-day blocks. A 30-day window is a suffix of one block plus a prefix of the
    next, and a 90-day window is three such windows, so each day needs five sketch unions instead of 120.
    """
    daily_sketches = (
        orders.dropna(subset=["seller_id", "order_date", "category"])
        .groupBy("category", unix_date("order_date").alias("day"))
        .agg(
            count("*").alias("order_rows"),
            hll_sketch_agg(xxhash64("seller_id"), HLL_BITS).alias("sketch"),
        )
    )
    # Each order date also needs the windows ending 30 and 60 days earlier, even if those dates have no orders.
    is_order_date = col("blocks_back") == 0
    window_ends = (
        daily_sketches.withColumn("blocks_back", explode(lit([0, 1, 2, 3])))
        .groupBy(
            "category", (col("day") - col("blocks_back") * BLOCK_DAYS).alias("day")
        )
        .agg(
            F.sum(when(is_order_date, col("order_rows"))).alias("order_rows"),
            first(when(is_order_date, col("sketch")), ignorenulls=True).alias("sketch"),
        )
    )
    block_window = Window.partitionBy("category", floor(col("day") / BLOCK_DAYS))
    prefix_window = block_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = block_window.orderBy(desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offset_window = Window.partitionBy(
        "category", pmod("day", lit(BLOCK_DAYS))
    ).orderBy("day")

    def union_over(window: Window) -> Column:
        return when(
            count("sketch").over(window) > 0, hll_union_agg("sketch").over(window)
        )

    return (
        window_ends.withColumns(
            {"head": union_over(prefix_window), "tail": union_over(suffix_window)}
        )
        .withColumn("previous_tail", lag("tail").over(block_offset_window))
        .withColumn("last_30", _union_sketches(col("head"), col("previous_tail")))
        .withColumns(
            {
                f"back_{blocks}": lag("last_30", blocks).over(block_offset_window)
                for blocks in (1, 2)
            }
        )
        .filter(col("order_rows").isNotNull())
        .withColumn("last_60", _union_sketches(col("last_30"), col("back_1")))
        .withColumn("last_90", _union_sketches(col("last_60"), col("back_2")))
        .select(
            "category",
            date_from_unix_date("day").alias("order_date"),
            "order_rows",
            _estimate_cardinality("sketch").alias("sellers_1d"),
            _estimate_cardinality("last_30").alias("sellers_30d"),
            _estimate_cardinality("last_90").alias("sellers_90d"),
        )
    )


def estimate_frequent_return_reasons(returns: DataFrame) -> DataFrame:
    """Estimate each month's most frequent return reasons and their counts from high-cardinality free text."""
    max_heavy_hitters = int(1 / MIN_REASON_SHARE)
    heavy_hitters = expr(
        f"approx_top_k(return_reason, {max_heavy_hitters}, {MAX_TRACKED_REASONS})"
    )
    return (
        returns.dropna(subset=["return_date", "return_reason"])
        .groupBy(month_start("return_date").alias("month"))
        .agg(count("*").alias("month_returns"), heavy_hitters.alias("reasons"))
        .select("month", "month_returns", inline("reasons"))
        .filter(col("count") >= col("month_returns") * MIN_REASON_SHARE)
        .select(
            month_key("month").alias("return_month"),
            col("item").alias("return_reason"),
            "month_returns",
            col("count").alias("estimated_count"),
        )
    )
