"""Seller sales trends and peer comparisons.

Per-seller windows run over daily or monthly aggregates, so their size is bounded by the date range, not order volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lag,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_element_at,
    unix_date,
)

from stallwatch.functions.dates import (
    in_trailing_months,
    in_trailing_days,
    month_key,
    month_start,
    calendar_months_between,
)
from stallwatch.functions.numbers import percent, safe_divide, total
from stallwatch.operators.features import build_seller_activity
from stallwatch.operators.ranking import with_running_totals
from stallwatch.operators.reports import WINDOW_DAYS
from stallwatch.operators.reshape import sum_by_keys
from stallwatch.workspace import checkpoint, staged

DECLINE_MONTHS = 18
MIN_CONSECUTIVE_DECLINES = 3


def compute_rolling_gmv(orders: DataFrame) -> DataFrame:
    """Compute each seller's rolling 30, 60 and 90-day GMV for every date on which it has orders."""
    seller_window = Window.partitionBy("seller_id").orderBy(unix_date("order_date"))

    def rolling_sum(column: str, days: int) -> Column:
        # Spark recomputes a sliding frame for every row; subtracting two cumulative sums takes linear time.
        running_total = F.sum(column).over(
            seller_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        total_before_window = F.sum(column).over(
            seller_window.rangeBetween(Window.unboundedPreceding, -days)
        )
        return running_total - coalesce(total_before_window, lit(0))

    return (
        orders.dropna(subset=["seller_id", "order_date"])
        .groupBy("seller_id", "order_date")
        .agg(total("gmv").alias("gmv_day"), count("*").alias("order_rows"))
        .select(
            "seller_id",
            "order_date",
            "gmv_day",
            *(
                rolling_sum("gmv_day", days).alias(f"gmv_{days}d")
                for days in WINDOW_DAYS
            ),
            rolling_sum("order_rows", 30).alias("orders_30d"),
        )
    )


def find_decline_streaks(
    orders: DataFrame,
    anchor: date | None,
    months: int = DECLINE_MONTHS,
    min_declines: int = MIN_CONSECUTIVE_DECLINES,
) -> DataFrame:
    """Find each seller's streaks of at least `min_declines` consecutive month-over-month GMV declines."""
    first_month = month_start(anchor, 1 - months)
    monthly_gmv = (
        orders.filter(
            col("seller_id").isNotNull()
            & in_trailing_months("order_date", anchor, months)
        )
        .groupBy(
            "seller_id",
            calendar_months_between("order_date", first_month).alias("month"),
        )
        .agg(F.sum("gmv").alias("gmv"))
        .groupBy("seller_id")
        .agg(map_from_entries(collect_list(struct("month", "gmv"))).alias("by_month"))
        .withColumn("month", explode(sequence(lit(0), lit(months - 1))))
        .select(
            "seller_id",
            "month",
            coalesce(try_element_at("by_month", "month"), lit(0)).alias("gmv"),
        )
    )
    seller_window = Window.partitionBy("seller_id").orderBy("month")
    declines = monthly_gmv.withColumn(
        "gmv_before", lag("gmv").over(seller_window)
    ).filter(col("gmv") < col("gmv_before"))
    # Gaps and islands: month minus row number is constant within a streak, so it serves as the streak ID.
    return (
        declines.withColumn("run", col("month") - row_number().over(seller_window))
        .groupBy("seller_id", "run")
        .agg(
            month_key(add_months(first_month, F.min("month") - 1)).alias("peak_month"),
            month_key(add_months(first_month, F.max("month"))).alias("last_month"),
            count("*").cast("int").alias("falls"),
            F.max("gmv_before").alias("peak_gmv"),
            F.min("gmv").alias("last_gmv"),
            (F.max("month") == months - 1).alias("ongoing"),
        )
        .filter(col("falls") >= min_declines)
        .drop("run")
    )


def compute_cohort_retention(sellers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly active sellers, retention and GMV for each join-month cohort."""
    seller_cohorts = sellers.dropna(subset=["join_date"]).select(
        "seller_id", month_start("join_date").alias("joined")
    )
    cohort_sizes = seller_cohorts.groupBy("joined").agg(
        count("*").alias("cohort_sellers")
    )
    return (
        orders.groupBy("seller_id", month_start("order_date").alias("traded"))
        .agg(F.sum("gmv").alias("gmv"))
        .join(seller_cohorts, "seller_id")
        .filter(col("traded") >= col("joined"))
        .groupBy("joined", "traded")
        .agg(count("*").alias("trading_sellers"), total("gmv").alias("gmv"))
        .join(cohort_sizes, "joined")
        .select(
            month_key("joined").alias("join_month"),
            month_key("traded").alias("order_month"),
            calendar_months_between("traded", "joined").alias("months_since_join"),
            "cohort_sellers",
            "trading_sellers",
            percent("trading_sellers", "cohort_sellers").alias("retention_pct"),
            "gmv",
        )
    )


def compute_gmv_concentration(
    sellers: DataFrame, orders: DataFrame, anchor: date | None
) -> DataFrame:
    """Rank sellers with positive 90-day GMV and compute their individual and cumulative shares."""
    seller_gmv = (
        orders.filter(in_trailing_days("order_date", anchor, 90))
        .groupBy("seller_id")
        .agg(F.sum("gmv").alias("gmv_90d"), lit(1).alias("sellers"))
        .filter(col("gmv_90d") > 0)
        .join(sellers, "seller_id", "left_semi")
    )
    return with_running_totals(
        seller_gmv, [desc("gmv_90d"), "seller_id"], ["sellers", "gmv_90d"]
    ).select(
        "seller_id",
        col("sellers_so_far").alias("gmv_rank"),
        "gmv_90d",
        percent("gmv_90d", "gmv_90d_total").alias("share_pct"),
        percent("gmv_90d_so_far", "gmv_90d_total").alias("cumulative_share_pct"),
    )


def build_peer_scorecard(
    sellers: DataFrame,
    orders: DataFrame,
    returns: DataFrame,
    listings: DataFrame,
    anchor: date | None,
) -> DataFrame:
    """Compare each active seller's 90-day GMV, returns and prices with its category peers."""
    activity_90d = (
        build_seller_activity(orders, returns)
        .filter(in_trailing_days("day", anchor, 90))
        .groupBy("seller_id")
        .agg(
            total("gmv").alias("gmv_90d"),
            total("order_rows").alias("orders"),
            total("return_rows").alias("returns"),
        )
        .filter(col("orders") > 0)
    )
    price_totals = listings.groupBy("seller_id").agg(
        F.sum("listed_price").alias("price_sum"), count("listed_price").alias("prices")
    )
    seller_categories = sellers.select("seller_id", "category").dropna()
    seller_metrics = checkpoint(
        seller_categories.join(activity_90d, "seller_id").join(
            price_totals, "seller_id", "left"
        )
    )

    # Pre-aggregate sellers with equal GMV so that a large tie is ranked as a single row.
    group_keys = ["category", "gmv_90d"]
    sum_cols = ["sellers", "orders", "returns", "price_sum", "prices"]
    gmv_groups = sum_by_keys(
        seller_metrics.withColumn("sellers", lit(1)).select(*group_keys, *sum_cols),
        group_keys,
    )
    peer_stats = with_running_totals(
        gmv_groups, ["gmv_90d"], sum_cols, by=["category"]
    ).select(
        *group_keys,
        percent(col("sellers_so_far") - col("sellers"), "sellers_total").alias(
            "gmv_percentile"
        ),
        safe_divide("price_sum_total", "prices_total").alias("peer_price"),
        "orders_total",
        "returns_total",
    )
    expected_returns = safe_divide(
        col("orders").cast("double") * col("returns_total"), "orders_total"
    )
    return seller_metrics.join(staged(peer_stats), group_keys).select(
        "seller_id",
        "category",
        "gmv_90d",
        "gmv_percentile",
        percent("returns", "orders").alias("return_rate"),
        percent("returns_total", "orders_total").alias("peer_return_rate"),
        (col("returns") - expected_returns).alias("excess_returns"),
        percent(safe_divide("price_sum", "prices"), "peer_price").alias("price_index"),
    )
