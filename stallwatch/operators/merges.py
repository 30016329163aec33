"""Merge incoming batches into the seller master, the order history and the monthly GMV table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    inline,
    lit,
    struct,
    when,
)

from stallwatch.functions.dates import month_key, month_start
from stallwatch.functions.numbers import total
from stallwatch.operators.ranking import top_per_group
from stallwatch.sources.schemas import MONEY_SUM


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by `version_cols`. Null versions are treated as oldest."""
    return top_per_group(
        df, keys, [desc_nulls_last(column) for column in version_cols], 1, "_age"
    ).drop("_age")


def upsert_sellers(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` (one row per seller) into the master and add each seller's merge `outcome`."""
    attribute_cols = [column for column in master.columns if column != "seller_id"]
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    return (
        master.select("seller_id", struct(*attribute_cols).alias("old"))
        .join(
            updates.select("seller_id", struct(*attribute_cols).alias("new")),
            "seller_id",
            "full",
        )
        .select(
            "seller_id", coalesce(new, old).alias("current"), outcome.alias("outcome")
        )
        .select("seller_id", "current.*", "outcome")
    )


def with_origin(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Mark each incoming order as `corrected` or `new`, based on the existing rows it replaces.

    An order already stored as `new` stays `new`, so merging the same batch again is idempotent.
    """
    origin = when(col("origin") != "new", "corrected").otherwise("new")
    return incoming.join(
        existing.select("order_id", "origin"), "order_id", "left"
    ).withColumn("origin", origin)


def compute_monthly_contributions(orders: DataFrame, batch_id: int) -> DataFrame:
    """Compute one batch's order count and GMV per seller and month."""
    return (
        orders.dropna(subset=["seller_id", "order_date"])
        .groupBy("seller_id", month_start("order_date").alias("order_month"))
        .agg(
            lit(batch_id).alias("delivery"),
            count("*").alias("order_rows"),
            total("gmv").alias("gmv"),
        )
        .withColumn("order_month", month_key("order_month"))
    )


def aggregate_contributions(contributions: DataFrame) -> DataFrame:
    """Build the monthly GMV table, keeping per-batch contributions in `shares` so a batch can be rolled back."""
    return contributions.groupBy("seller_id", "order_month").agg(
        F.sum("order_rows").alias("order_rows"),
        F.sum("gmv").cast(MONEY_SUM).alias("gmv"),
        F.min("delivery").alias("first_delivery"),
        F.max("delivery").alias("last_delivery"),
        collect_list(struct("delivery", "order_rows", "gmv")).alias("shares"),
    )


def explode_contributions(monthly_gmv: DataFrame) -> DataFrame:
    """Explode the monthly GMV table into per-batch contributions; the inverse of `aggregate_contributions`."""
    return monthly_gmv.select("seller_id", "order_month", inline("shares"))
