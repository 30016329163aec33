"""The five seller reports: revenue, returns, category pricing, monthly trend and catalogue health.

Logs and listings are aggregated to one row per seller before joining to the seller master, so
high-volume sellers do not skew the join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, count, count_if, lit, when

from stallwatch.functions.dates import (
    in_trailing_months,
    in_month,
    in_trailing_days,
    month_key,
    month_start,
)
from stallwatch.functions.numbers import to_cents, rounded_mean, rounded_percent, total
from stallwatch.functions.prices import price_aggregates
from stallwatch.operators.ranking import compute_exact_median
from stallwatch.operators.reshape import compute_conditional_sums
from stallwatch.sources.schemas import DAMAGED, QUALITY_ISSUE, SIZE_ISSUE

WINDOW_DAYS = (30, 60, 90)
TREND_MONTHS = 6

# Maps each per-reason column of the return report to the reason it counts.
REASON_COLUMNS = {
    "quality_returns": QUALITY_ISSUE,
    "size_returns": SIZE_ISSUE,
    "damage_returns": DAMAGED,
}


def anchor_date(orders: DataFrame, date_col: str = "order_date") -> date | None:
    """Return the latest date in the log, used as the reports' as-of date, or None if there are no dates."""
    return orders.agg(F.max(date_col)).first()[0]


def build_gmv_summary(
    sellers: DataFrame, orders: DataFrame, anchor: date | None
) -> DataFrame:
    """Compute each seller's trailing 30-, 60- and 90-day GMV and its calendar month-over-month change.

    The change is null unless the previous month's GMV is positive and the current month's is non-null, so a
    month with no orders is not reported as -100%.
    """
    window_conditions = {
        days: in_trailing_days("order_date", anchor, days) for days in WINDOW_DAYS
    }
    sum_specs = {
        **{
            f"gmv_last_{days}d": ("gmv", condition)
            for days, condition in window_conditions.items()
        },
        "orders_last_30d": ("order_rows", window_conditions[30]),
        "gmv_cur_month": ("gmv", in_month("order_date", anchor)),
        "gmv_prev_month": ("gmv", in_month("order_date", anchor, -1)),
    }
    current_cents = to_cents("gmv_cur_month")
    previous_cents = to_cents("gmv_prev_month")
    mom_change = when(
        previous_cents > 0,
        rounded_percent(current_cents - previous_cents, previous_cents, 1),
    )
    seller_totals = compute_conditional_sums(
        orders.filter(window_conditions[90]).withColumn("order_rows", lit(1)),
        ["seller_id"],
        sum_specs,
    )
    return (
        sellers.select("seller_id", "seller_name", "category")
        .join(
            seller_totals.withColumn("gmv_mom_change_pct", mom_change),
            "seller_id",
            "left",
        )
        .fillna(0, list(sum_specs))
    )


def compute_return_rates(
    sellers: DataFrame, orders: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute each seller's lifetime return rate and its quality, size and damage return counts.

    A return is attributed to its order's seller and counted once per matching order row. Both logs are
    counted per order first and the counts multiplied, which avoids a many-to-many join on duplicate rows.
    """
    count_cols = ["total_returns", *REASON_COLUMNS]
    returns_per_order = returns.groupBy("order_id").agg(
        count("*").alias("total_returns"),
        *(
            count_if(col("return_reason") == reason).alias(name)
            for name, reason in REASON_COLUMNS.items()
        ),
    )
    # Repartition first: duplicates are rare, so partial aggregation would needlessly sort and spill the whole log.
    # seller_id is a grouping key because aggregating a string prevents Spark's codegen hash aggregation.
    per_seller = (
        orders.repartition("order_id")
        .groupBy("order_id", "seller_id")
        .agg(count("*").alias("copies"))
        .join(returns_per_order, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            count("*").alias("total_orders"),
            *(total(col("copies") * col(name)).alias(name) for name in count_cols),
        )
    )
    return (
        sellers.join(per_seller, "seller_id", "left")
        .fillna(0, ["total_orders", *count_cols])
        .select(
            "seller_id",
            "seller_name",
            "category",
            "total_orders",
            "total_returns",
            rounded_percent("total_returns", "total_orders", 1).alias(
                "return_rate_pct"
            ),
            *REASON_COLUMNS,
        )
    )


def compute_median_price(
    listings: DataFrame, price_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of `price_col` per category, rounded half-even to the cent."""
    medians = compute_exact_median(
        listings.filter(col("category").isNotNull()), ["category"], price_col
    )
    return medians.select(
        "category", bround("median", 2).cast("double").alias(output_col)
    )


def compute_category_mean_prices(listings: DataFrame) -> DataFrame:
    """Compute mean listed and competitor prices per category, and the gap between the unrounded means."""
    # Scale both means to a common denominator to keep the gap exact until it is rounded.
    listed_numerator = to_cents("listed_sum") * col("competitor_count")
    competitor_numerator = to_cents("competitor_sum") * col("listed_count")
    return (
        listings.filter(col("category").isNotNull())
        .groupBy("category")
        .agg(*price_aggregates())
        .select(
            "category",
            rounded_mean("listed_sum", "listed_count").alias("avg_listed_price"),
            rounded_mean("competitor_sum", "competitor_count").alias(
                "avg_competitor_price"
            ),
            rounded_percent(
                listed_numerator - competitor_numerator, competitor_numerator, 2
            ).alias("price_gap_pct"),
            col("listings").alias("num_listings"),
        )
    )


def build_pricing_benchmark(listings: DataFrame) -> DataFrame:
    """Compute each category's mean and median listed price and its price gap to competitors."""
    medians = compute_median_price(listings, "listed_price", "median_listed_price")
    return (
        compute_category_mean_prices(listings)
        .join(medians, "category", "left")
        .select(
            "category",
            "avg_listed_price",
            "median_listed_price",
            "avg_competitor_price",
            "price_gap_pct",
            "num_listings",
        )
    )


def get_trend_columns(months: int = TREND_MONTHS) -> list[str]:
    """Return the trend report's month column names, oldest first."""
    return [f"gmv_month_{number}" for number in range(1, months + 1)]


def first_trend_month(anchor: date | None, months: int = TREND_MONTHS) -> Column:
    """Return the earliest month of the trend report, formatted as `yyyy-MM`."""
    return month_key(month_start(anchor, 1 - months))


def build_monthly_trend(
    orders: DataFrame, anchor: date | None, months: int = TREND_MONTHS
) -> DataFrame:
    """Pivot GMV into one column per month for each seller with orders in the last `months` calendar months."""
    month_cols = get_trend_columns(months)
    sum_specs = {
        name: ("gmv", in_month("order_date", anchor, offset))
        for offset, name in enumerate(month_cols, 1 - months)
    }
    recent_orders = orders.filter(
        col("seller_id").isNotNull() & in_trailing_months("order_date", anchor, months)
    )
    return (
        compute_conditional_sums(recent_orders, ["seller_id"], sum_specs)
        .fillna(0, month_cols)
        .select(
            "seller_id",
            first_trend_month(anchor, months).alias("first_month"),
            *month_cols,
        )
    )


def catalogue_health(sellers: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each seller's catalogue size, mean price and share of listings priced above and below competitors."""
    return sellers.join(
        listings.groupBy("seller_id").agg(*price_aggregates()), "seller_id", "left"
    ).select(
        "seller_id",
        "seller_name",
        "account_tier",
        coalesce("listings", lit(0)).alias("total_listings"),
        rounded_mean("listed_sum", "listed_count").alias("avg_listed_price"),
        rounded_percent("listings_above", "listings", 1).alias(
            "pct_priced_above_competitor"
        ),
        rounded_percent("listings_below", "listings", 1).alias(
            "pct_priced_below_competitor"
        ),
    )
