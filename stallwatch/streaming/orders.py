"""Streaming jobs for order ingestion, rolling GMV by seller and category, and seller inactivity detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from stallwatch.functions.dates import to_date_column, in_trailing_days
from stallwatch.functions.numbers import total
from stallwatch.operators.reports import WINDOW_DAYS, anchor_date
from stallwatch.operators.reshape import sum_by_keys, cast_decimals_to_double, union_all
from stallwatch.sources.outputs import Outputs
from stallwatch.sources.schemas import MONEY_SUM
from stallwatch.sources.tables import FILES_PER_BATCH, stream_table
from stallwatch.streaming.batches import open_log_table, process_available_batches
from stallwatch.workspace import checkpoint

ACCEPTED = "accepted"
CATEGORY_WINDOW_DAYS = 30
SILENCE_DAYS = 30

# Maps each rolling sum column to (daily source column, window length in days).
_WINDOW_SUMS = {
    **{f"gmv_last_{days}d": ("gmv", days) for days in WINDOW_DAYS},
    "orders_last_30d": ("order_rows", 30),
}


def _order_status() -> Column:
    return (
        when(col("seller_id").isNull(), "no_seller")
        .when(col("order_date").isNull(), "no_date")
        .when(col("gmv").isNull(), "no_gmv")
        .otherwise(ACCEPTED)
    )


def stream_order_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest each order exactly once, quarantining incomplete ones. Return both accepted and quarantined orders."""
    outputs = Outputs(spark, output_dir)
    accepted_table = open_log_table(outputs, "accepted_orders")
    quarantine_table = open_log_table(outputs, "quarantined_orders")

    def process_batch(orders: DataFrame, batch_id: int) -> None:
        is_accepted = col("status") == ACCEPTED
        accepted_table.append_unseen(orders.filter(is_accepted), "order_id", batch_id)
        quarantine_table.append_unseen(
            orders.filter(~is_accepted), "order_id", batch_id
        )

    stream = stream_table(spark, data_dir, "seller_orders", files_per_batch).withColumn(
        "status", _order_status()
    )
    process_available_batches(stream, outputs, "order_ingest", process_batch)
    return accepted_table.read().unionByName(quarantine_table.read())


def _week_index(anchor: date, days_ago: int) -> int:
    """Return the week index, counted from `date.min`, of the date `days_ago` days before `anchor`."""
    return ((anchor - date.min).days - days_ago) // 7


def _compute_window_deltas(
    days: DataFrame, anchor: date | None, previous_anchor: date | None = None
) -> DataFrame:
    """Return each row's contribution to the windows ending on `anchor`, minus its contribution at `previous_anchor`."""

    def amount_in_window(amount_col: str, end_date: date | None, length: int) -> Column:
        return when(
            in_trailing_days("order_date", end_date, length), col(amount_col)
        ).otherwise(0)

    deltas = (
        (
            amount_in_window(amount_col, anchor, length)
            - amount_in_window(amount_col, previous_anchor, length)
        ).alias(name)
        for name, (amount_col, length) in _WINDOW_SUMS.items()
    )
    return days.select("seller_id", col("order_date").alias("last_order_date"), *deltas)


def stream_seller_gmv_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each seller's 30, 60 and 90-day GMV as orders arrive and the as-of date advances.

    Each batch adds its orders to the stored totals and subtracts the days that have left a window. Daily totals are
    appended to weekly partitions, read only when they leave a window, and dropped once outside the longest window.
    """
    outputs = Outputs(spark, output_dir)
    group_keys = ["seller_id", "order_date"]
    max_window_days = max(WINDOW_DAYS)
    week_partition = floor(datediff("order_date", lit(date.min.isoformat())) / 7)
    daily_table = outputs.table(
        "recent_seller_days", week_partition, lambda days: sum_by_keys(days, group_keys)
    )
    windows_table = outputs.table("seller_gmv_windows")

    def process_batch(orders: DataFrame, batch_id: int) -> None:
        previous_anchor = (
            date.fromisoformat(windows_table.note()) if windows_table.note() else None
        )
        anchor = max(filter(None, [previous_anchor, anchor_date(orders)]), default=None)
        orders = orders.dropna(subset=["seller_id"])

        contributions = [
            _compute_window_deltas(orders, anchor),
            *([windows_table.read()] if windows_table.exists() else []),
        ]
        if previous_anchor and previous_anchor < anchor:
            week_ranges = [
                range(
                    _week_index(previous_anchor, length - 1),
                    _week_index(anchor, length) + 1,
                )
                for length in WINDOW_DAYS
            ]
            outgoing_weeks = {
                week
                for week in daily_table.partitions()
                if any(week in week_range for week_range in week_ranges)
            }
            contributions.append(
                _compute_window_deltas(
                    daily_table.read(outgoing_weeks), anchor, previous_anchor
                )
            )
        aggregates = [
            to_date_column(anchor).alias("anchor_date"),
            F.max("last_order_date").alias("last_order_date"),
            *(
                total(f"gmv_last_{length}d")
                .cast(MONEY_SUM)
                .alias(f"gmv_last_{length}d")
                for length in WINDOW_DAYS
            ),
            total("orders_last_30d").alias("orders_last_30d"),
        ]
        windows_table.replace(
            union_all(contributions).groupBy("seller_id").agg(*aggregates),
            batch_id,
            note=anchor and anchor.isoformat(),
        )
        expired_weeks = {
            week
            for week in daily_table.partitions()
            if week < _week_index(anchor, max_window_days - 1)
        }
        daily_table.append(
            sum_by_keys(
                orders.filter(in_trailing_days("order_date", anchor, max_window_days)),
                group_keys,
            ),
            batch_id,
            expired_weeks,
        )

    dated_orders = stream_table(
        spark, data_dir, "seller_orders", files_per_batch
    ).dropna(subset=["order_date"])
    order_amounts = dated_orders.select(
        "seller_id", "order_date", "gmv", lit(1).alias("order_rows")
    )
    process_available_batches(
        order_amounts, outputs, "seller_gmv_windows", process_batch
    )
    return cast_decimals_to_double(windows_table.read())


def stream_category_rolling_gmv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each category's GMV from deduplicated orders over a 30-day window that slides by one day.

    New orders are pre-aggregated by day, then exploded into the 30 windows that contain that day.
    """
    outputs = Outputs(spark, output_dir)
    seen_orders_table = open_log_table(outputs, "orders_in_windows")
    windows_table = outputs.table("category_rolling_gmv")
    group_keys = ["category", "window_start", "window_end"]

    def process_batch(orders: DataFrame, batch_id: int) -> None:
        new_orders = seen_orders_table.append_unseen(orders, "order_id", batch_id)
        last_window_end = date_add("order_date", CATEGORY_WINDOW_DAYS - 1)
        deltas = (
            new_orders.groupBy("category", "order_date")
            .agg(
                count("*").alias("order_count"),
                total("gmv").alias("gmv"),
                total("num_items").alias("num_items"),
            )
            .withColumn("window_end", explode(sequence("order_date", last_window_end)))
            .withColumn(
                "window_start", date_sub("window_end", CATEGORY_WINDOW_DAYS - 1)
            )
            .drop("order_date")
        )
        windows_table.merge(deltas, lambda df: sum_by_keys(df, group_keys), batch_id)

    stream = stream_table(spark, data_dir, "seller_orders", files_per_batch)
    process_available_batches(
        stream.dropna(subset=["order_date", "category"]).drop("seller_id"),
        outputs,
        "category_rolling_gmv",
        process_batch,
    )
    return cast_decimals_to_double(windows_table.read())


def stream_seller_silences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Detect when a seller goes 30 days without an order, and when its orders resume.

    The state store holds each seller's distinct order dates, so it is bounded at one value per day. When they change,
    the seller's gaps are recomputed, so a late order can split, shorten or remove a reported inactivity period.
    """
    outputs = Outputs(spark, output_dir)
    gaps_table = outputs.table("trading_gaps")
    silences_table = outputs.table("seller_silences")

    def process_batch(changed_sellers: DataFrame, batch_id: int) -> None:
        next_order_dates = F.slice("days", 2, size("days"))
        # Always keep the open-ended gap after a seller's last order: it grows as other sellers advance the as-of date.
        updated_gaps = checkpoint(
            changed_sellers.select(
                "seller_id", inline(arrays_zip("days", next_order_dates))
            )
            .toDF("seller_id", "last_order_date", "resumed_on")
            .filter(
                col("resumed_on").isNull()
                | (datediff("resumed_on", "last_order_date") > SILENCE_DAYS)
            )
        )
        if gaps_table.exists():
            existing_gaps = gaps_table.read()
            same_seller = existing_gaps["seller_id"].eqNullSafe(
                updated_gaps["seller_id"]
            )
            updated_gaps = existing_gaps.join(
                updated_gaps, same_seller, "left_anti"
            ).unionByName(updated_gaps)
        gaps_table.replace(updated_gaps, batch_id)

        all_gaps = gaps_table.read()
        gap_end_date = coalesce(
            date_sub("resumed_on", 1),
            to_date_column(anchor_date(all_gaps, "last_order_date")),
        )
        gaps_with_duration = all_gaps.withColumn(
            "silent_days", datediff(gap_end_date, "last_order_date")
        )
        silences_table.replace(
            gaps_with_duration.filter(
                col("seller_id").isNotNull() & (col("silent_days") >= SILENCE_DAYS)
            ),
            batch_id,
        )

    dated_orders = stream_table(
        spark, data_dir, "seller_orders", files_per_batch
    ).dropna(subset=["order_date"])
    seller_order_dates = dated_orders.groupBy("seller_id").agg(
        sort_array(collect_set("order_date")).alias("days")
    )
    process_available_batches(
        seller_order_dates, outputs, "seller_silences", process_batch
    )
    return silences_table.read()
