"""Join orders to their returns. Duplicate rows in either input do not affect the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    lit,
    struct,
    when,
)

from stallwatch.functions.dates import month_key, month_start
from stallwatch.functions.numbers import total
from stallwatch.operators.ranking import median_of_counts

RETURN_DELAY_THRESHOLDS = (7, 14, 30)


def build_order_facts(
    sellers: DataFrame, orders: DataFrame, returns: DataFrame
) -> DataFrame:
    """Build a fact table with one row per order, including seller attributes, return count and first return."""
    return_sort_key = struct(
        col("return_date").isNull().alias("undated"),
        "return_date",
        "return_id",
        "return_reason",
    )
    returns_per_order = (
        returns.select("return_id", "order_id", "return_date", "return_reason")
        .distinct()
        .groupBy("order_id")
        .agg(count("*").alias("return_count"), F.min(return_sort_key).alias("first"))
    )
    seller_attributes = sellers.select(
        "seller_id", col("category").alias("seller_category"), "city", "account_tier"
    )
    return (
        orders.dropDuplicates(["order_id"])
        .join(returns_per_order, "order_id", "left")
        .join(seller_attributes, "seller_id", "left")
        .select(
            "order_id",
            "seller_id",
            "order_date",
            month_key("order_date").alias("order_month"),
            "gmv",
            "seller_category",
            "city",
            "account_tier",
            coalesce("return_count", lit(0)).alias("return_count"),
            col("first.return_date").alias("first_return_date"),
            col("first.return_reason").alias("first_return_reason"),
            datediff("first.return_date", "order_date").alias("days_to_return"),
        )
    )


def compute_return_delays(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute returned order counts, days to return and returned GMV per order month and category.

    Dates and delays have daily granularity, which bounds the size of the collected sets and window partitions.
    """
    return_dates = returns.groupBy("order_id").agg(
        collect_set("return_date").alias("return_dates")
    )
    first_return = array_min(
        F.filter("return_dates", lambda return_date: return_date >= col("order_date"))
    )
    frequencies = (
        orders.dropna(subset=["order_date", "category"])
        .dropDuplicates(["order_id"])
        .join(return_dates, "order_id", "left")
        .withColumns(
            {
                "month": month_start("order_date"),
                "delay": datediff(first_return, "order_date"),
            }
        )
        .groupBy("month", "category", "delay")
        .agg(count("*").alias("orders"), F.sum("gmv").alias("gmv"))
        .withColumn("returned", when(col("delay").isNotNull(), col("orders")))
    )
    group_window = Window.partitionBy("month", "category")
    cumulative = frequencies.withColumns(
        {
            "returned_so_far": F.sum("returned").over(group_window.orderBy("delay")),
            "returned_total": F.sum("returned").over(group_window),
        }
    )
    delay_stats = cumulative.groupBy("month", "category").agg(
        total("orders").alias("order_count"),
        total("returned").alias("returned_orders"),
        *(
            total("orders", col("delay") <= days).alias(f"within_{days}d")
            for days in RETURN_DELAY_THRESHOLDS
        ),
        total("gmv").alias("gmv"),
        total("gmv", col("delay").isNotNull()).alias("returned_gmv"),
        median_of_counts("delay", "returned").alias("median_delay_days"),
    )
    return delay_stats.select(
        month_key("month").alias("order_month"), *delay_stats.columns[1:]
    )
