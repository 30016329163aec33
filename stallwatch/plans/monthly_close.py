"""The monthly close: merge a delivery of all four feeds, then republish the five reports."""

from __future__ import annotations

import uuid
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallwatch.functions.dates import to_date_column, month_number
from stallwatch.operators import deliveries, reports
from stallwatch.operators.reshape import cast_decimals_to_double
from stallwatch.plans.reports import export_reports, read_report
from stallwatch.sources.folders import Journal
from stallwatch.sources.outputs import Outputs
from stallwatch.sources.schemas import FEED_SCHEMAS
from stallwatch.sources.stored_table import StoredTable
from stallwatch.sources.tables import Marketplace, read_table
from stallwatch.workspace import run_concurrently, staged

# These tables are partitioned by month, so a delivery rewrites only the partitions that gain or lose a row.
_LOG_DATES = {"seller_orders": "order_date", "order_returns": "return_date"}

# Columns selected from each report for the seller overview.
_OVERVIEW = {
    "seller_gmv_summary": [
        "category",
        "gmv_last_30d",
        "gmv_last_90d",
        "gmv_prev_month",
        "gmv_mom_change_pct",
    ],
    "seller_return_rates": [
        "total_orders",
        "total_returns",
        "return_rate_pct",
        "quality_returns",
    ],
    "seller_catalogue_health": [
        "account_tier",
        "total_listings",
        "avg_listed_price",
        "pct_priced_above_competitor",
    ],
}


def delivery_to_reports_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Merge a delivery into the stored tables, republish the reports and return each seller's closing metrics.

    The delivery is read from `csv_lines` in `delivery_dir`, which defaults to `data_dir`. The stored tables are
    initialised from `data_dir`, and later calls with the same `output_dir` update them incrementally. A delivery is
    archived before it is merged. If a run is interrupted, the next one finishes that delivery first, so reports never
    reflect a partial merge.
    """
    outputs = Outputs(spark, output_dir)
    tables = {
        name: outputs.table(
            f"tables/{name}",
            month_number(_LOG_DATES[name]) if name in _LOG_DATES else None,
        )
        for name in FEED_SCHEMAS
    }
    journal = Journal(spark, outputs.path("_progress"))

    def merge_delivery(archive_dir: str) -> None:
        validated_df = deliveries.stage_validated_lines(
            read_table(spark, outputs.path(archive_dir), "csv_lines")
        )
        outputs.table("quarantined_lines").merge(
            deliveries.get_rejected_lines(validated_df), lambda df: df.distinct()
        )
        run_concurrently(
            spark,
            lambda name: _merge_feed(tables[name], validated_df, data_dir, name),
            tables,
        )
        journal.add({"merging": None})

    if pending_archive_dir := (journal.latest() or {}).get("merging"):
        merge_delivery(pending_archive_dir)
    archive_dir = f"deliveries/{uuid.uuid4().hex}"
    outputs.write_parquet(
        f"{archive_dir}/csv_lines",
        read_table(spark, delivery_dir or data_dir, "csv_lines"),
    )
    journal.add({"merging": archive_dir})
    merge_delivery(archive_dir)

    market = Marketplace(*(table.read() for table in tables.values()))
    anchor = reports.anchor_date(market.orders)
    export_reports(market, Outputs(spark, outputs.path("reports")), anchor)
    overview_df = _build_seller_overview(spark, outputs.path("reports"))
    return overview_df.select(
        "seller_id",
        to_date_column(anchor).alias("anchor_date"),
        *overview_df.columns[1:],
    )


def _merge_feed(
    table: StoredTable, validated_df: DataFrame, data_dir: str, name: str
) -> None:
    columns = FEED_SCHEMAS[name].names
    if not table.exists():
        source_df = read_table(validated_df.sparkSession, data_dir, name).select(
            *columns
        )
        deduped_df = (
            _deduplicate_by_month(source_df, _LOG_DATES[name])
            if name in _LOG_DATES
            else source_df.distinct()
        )
        table.replace(deduped_df, rebalance=False)
    table.upsert(
        staged(deliveries.get_latest_valid_rows(validated_df, name)), columns[0]
    )


def _deduplicate_by_month(df: DataFrame, date_column: str) -> DataFrame:
    """Range-partition by month and ID, then drop duplicate rows.

    Duplicates land in the same partition, so one shuffle both balances the partitions and deduplicates.
    """
    partitioned_df = df.withColumn(
        "month", month_number(date_column)
    ).repartitionByRange("month", df.columns[0])
    return partitioned_df.distinct().drop("month")


def _build_seller_overview(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Join the published reports into one row per seller."""
    report_dfs = [
        read_report(spark, reports_dir, name).select("seller_id", *cols)
        for name, cols in _OVERVIEW.items()
    ]
    six_month_gmv = reduce(add, map(col, reports.get_trend_columns())).alias(
        "gmv_six_months"
    )
    report_dfs.append(
        read_report(spark, reports_dir, "seller_monthly_trend").select(
            "seller_id", six_month_gmv
        )
    )
    joined_df = reduce(
        lambda left, right: left.join(right, "seller_id", "left"), report_dfs
    )
    return cast_decimals_to_double(joined_df).fillna(0, ["gmv_six_months"])
