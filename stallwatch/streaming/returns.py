"""Streaming jobs that match returns to orders and alert on high return rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, count_if, datediff, lit, when

from stallwatch.functions.dates import month_key, month_number, month_start
from stallwatch.functions.numbers import percent
from stallwatch.operators.reshape import sum_by_keys, union_all
from stallwatch.operators.scoring import RETURN_RATE_THRESHOLD
from stallwatch.sources.outputs import Outputs
from stallwatch.sources.schemas import QUALITY_ISSUE
from stallwatch.sources.tables import FILES_PER_BATCH, read_table
from stallwatch.streaming.batches import (
    KEY_BUCKETS,
    BucketedTable,
    open_log_table,
    process_available_batches,
    split_orders_and_returns,
    stream_orders_and_returns,
)
from stallwatch.workspace import checkpoint, staged

RETURN_PERIOD_DAYS = 30
NO_ORDER = "no_order"

_RETURN_COLUMNS = ("return_id", "order_id", "return_date")


def _match_returns_to_orders(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Left-join returns to their orders and add a match status. `orders` must be unique by `order_id`."""
    delay_days = datediff("return_date", "order_date")
    status = (
        when(col("has_order").isNull(), NO_ORDER)
        .when(delay_days.isNull(), "undated")
        .when(delay_days < 0, "before_order")
        .when(delay_days > RETURN_PERIOD_DAYS, f"after_{RETURN_PERIOD_DAYS}_days")
        .otherwise("matched")
    )
    # Returns with a null join key would all be shuffled to one task, so they bypass the join.
    has_order_id = col("order_id").isNotNull()
    joined = returns.filter(has_order_id).join(
        staged(orders).withColumn("has_order", lit(True)), "order_id", "left"
    )
    return union_all([joined, returns.filter(~has_order_id)]).select(
        "return_id",
        "order_id",
        "seller_id",
        "order_date",
        "return_date",
        "gmv",
        delay_days.alias("delay_days"),
        status.alias("status"),
    )


def stream_order_return_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Match each return to its order, whichever arrives first, and flag missing orders and invalid dates.

    New returns are looked up in a narrow `BucketedTable` of orders. Returns whose order has not arrived are stored
    in a pending table and retried against the new orders in each micro-batch.
    """
    outputs = Outputs(spark, output_dir)
    order_index = BucketedTable(
        outputs, "order_index", "order_id", buckets, lambda orders: orders.distinct()
    )
    known_returns = open_log_table(outputs, "known_returns")
    resolved_table = outputs.table("matched_returns", month_number("return_date"))
    pending_table = outputs.table("waiting_returns")

    def process_batch(events: DataFrame, batch_id: int) -> None:
        orders, returns = split_orders_and_returns(events)
        new_orders = orders.select("order_id", "seller_id", "order_date", "gmv")
        new_returns = known_returns.append_unseen(
            returns.select(*_RETURN_COLUMNS, "recorded_at"), "return_id", batch_id
        )
        returns_to_match = new_returns.select(*_RETURN_COLUMNS)
        if pending_table.exists():
            returns_to_match = returns_to_match.unionByName(
                pending_table.read().select(*_RETURN_COLUMNS)
            )
        matching_orders = new_orders.join(
            returns_to_match.select("order_id").distinct(), "order_id", "left_semi"
        )
        if order_index.table.exists():
            matching_orders = matching_orders.unionByName(
                order_index.look_up(new_returns)
            )
        match_results = checkpoint(
            _match_returns_to_orders(returns_to_match, matching_orders.distinct())
        )
        order_index.append(new_orders, batch_id)
        is_pending = (col("status") == NO_ORDER) & col("order_id").isNotNull()
        resolved_table.append(match_results.filter(~is_pending), batch_id)
        pending_table.replace(match_results.filter(is_pending), batch_id)

    process_available_batches(
        stream_orders_and_returns(outputs, data_dir, files_per_batch),
        outputs,
        "order_return_match",
        process_batch,
    )
    return resolved_table.read().unionByName(pending_table.read())


def stream_return_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Raise an alert when a seller's monthly return rate reaches 20%, and clear it if the rate drops below that.

    Each micro-batch recomputes only the months affected by its new orders and returns.
    """
    outputs = Outputs(spark, output_dir)
    processed_events = open_log_table(outputs, "events_in_alerts")
    counts_table = outputs.table("monthly_return_counts", month_number("month"))
    alerts_table = outputs.table(
        "return_rate_alerts", month_number(col("alert_month").cast("date"))
    )
    seller_tiers = read_table(spark, data_dir, "sellers").select(
        "seller_id", "account_tier"
    )
    is_return = col("is_return")

    def process_batch(events: DataFrame, batch_id: int) -> None:
        new_events = processed_events.append_unseen(events, "event_id", batch_id)
        batch_counts = new_events.groupBy("seller_id", "month").agg(
            count_if(~is_return).alias("order_count"),
            count_if(is_return).alias("return_count"),
            count_if("is_quality_issue").alias("quality_returns"),
        )
        counts_table.merge(
            batch_counts, lambda df: sum_by_keys(df, ["seller_id", "month"]), batch_id
        )
        affected_months = counts_table.partitions_of(new_events)
        active_alerts = (
            counts_table.read(affected_months)
            .withColumn("return_rate", percent("return_count", "order_count"))
            .filter(col("return_rate") >= RETURN_RATE_THRESHOLD)
            .join(seller_tiers, "seller_id")
            .select(
                "seller_id",
                month_key("month").alias("alert_month"),
                "account_tier",
                "order_count",
                "return_count",
                "quality_returns",
                "return_rate",
            )
        )
        alerts_table.replace(active_alerts, batch_id, affected_months)

    events = stream_orders_and_returns(outputs, data_dir, files_per_batch).select(
        coalesce(concat(lit("R"), "return_id"), concat(lit("O"), "order_id")).alias(
            "event_id"
        ),
        "seller_id",
        month_start(coalesce("return_date", "order_date")).alias("month"),
        col("return_id").isNotNull().alias("is_return"),
        col("return_reason").eqNullSafe(QUALITY_ISSUE).alias("is_quality_issue"),
        "recorded_at",
    )
    process_available_batches(
        events.dropna(subset=["seller_id", "month"]),
        outputs,
        "return_rate_alerts",
        process_batch,
    )
    return alerts_table.read()
