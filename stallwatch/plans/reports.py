"""The reporting job: five reports on sellers and categories, each exported as CSV."""

from __future__ import annotations

import posixpath
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, desc_nulls_last, lit

from stallwatch.functions.dates import to_date_column, month_ends
from stallwatch.functions.numbers import total
from stallwatch.operators import reports
from stallwatch.operators.portfolio import ReportTables
from stallwatch.operators.reshape import create_literal_table, cast_decimals_to_double
from stallwatch.sources.csv_files import read_csv_header, read_csv
from stallwatch.sources.outputs import Outputs
from stallwatch.sources.tables import (
    Marketplace,
    read_marketplace,
    read_table,
    read_tables,
)
from stallwatch.workspace import run_concurrently

# The column summed for each report's control total, which consumers can use to check completeness.
CONTROL_COLUMNS = {
    "seller_gmv_summary": "orders_last_30d",
    "seller_return_rates": "total_returns",
    "category_pricing_benchmark": "num_listings",
    "seller_monthly_trend": reports.get_trend_columns()[-1],
    "seller_catalogue_health": "total_listings",
}

# Schemas of the exported files. The trend report is omitted because its column names depend on the months covered.
REPORT_SCHEMAS = {
    "seller_gmv_summary": "seller_id string, seller_name string, category string, gmv_last_30d decimal(28,2), "
    "gmv_last_60d decimal(28,2), gmv_last_90d decimal(28,2), orders_last_30d bigint, gmv_cur_month decimal(28,2), "
    "gmv_prev_month decimal(28,2), gmv_mom_change_pct double",
    "seller_return_rates": "seller_id string, seller_name string, category string, total_orders bigint, "
    "total_returns bigint, return_rate_pct double, quality_returns bigint, size_returns bigint, damage_returns bigint",
    "category_pricing_benchmark": "category string, avg_listed_price double, median_listed_price double, "
    "avg_competitor_price double, price_gap_pct double, num_listings bigint",
    "seller_catalogue_health": "seller_id string, seller_name string, account_tier string, total_listings bigint, "
    "avg_listed_price double, pct_priced_above_competitor double, pct_priced_below_competitor double",
}

# Trailing 90-day sales by city and account tier. Each table is aggregated per seller before the joins.
TRADE_BY_CITY_AND_TIER = """
WITH traded AS (
    SELECT seller_id, count(*) AS order_rows, sum(gmv) AS gmv
    FROM seller_orders
    WHERE order_date BETWEEN date_sub(:as_of, 89) AND :as_of
    GROUP BY seller_id
), returned AS (
    SELECT seller_id, count(*) AS return_rows
    FROM order_returns
    WHERE return_date BETWEEN date_sub(:as_of, 89) AND :as_of
    GROUP BY seller_id
), listed AS (
    SELECT seller_id, count(*) AS listings FROM product_listings GROUP BY seller_id
)
SELECT city, account_tier,
       count(*) AS seller_count,
       count(order_rows) AS trading_sellers,
       coalesce(sum(order_rows), 0) AS order_rows,
       CAST(coalesce(sum(gmv), 0) AS DOUBLE) AS gmv,
       coalesce(sum(return_rows), 0) AS return_rows,
       coalesce(sum(listings), 0) AS listings
FROM sellers
LEFT JOIN traded USING (seller_id)
LEFT JOIN returned USING (seller_id)
LEFT JOIN listed USING (seller_id)
GROUP BY city, account_tier
"""


def _export_gmv_summary(
    outputs: Outputs, sellers: DataFrame, orders: DataFrame, anchor: date | None
) -> DataFrame:
    report_df = reports.build_gmv_summary(sellers, orders, anchor)
    return cast_decimals_to_double(
        outputs.write_report(
            "seller_gmv_summary", report_df, [desc("gmv_last_30d"), "seller_id"]
        )
    )


def _export_return_rates(
    outputs: Outputs, sellers: DataFrame, orders: DataFrame, returns: DataFrame
) -> DataFrame:
    sort_keys = [desc_nulls_last("return_rate_pct"), "seller_id"]
    return outputs.write_report(
        "seller_return_rates",
        reports.compute_return_rates(sellers, orders, returns),
        sort_keys,
    )


def _export_pricing(outputs: Outputs, listings: DataFrame) -> DataFrame:
    sort_keys = [desc_nulls_last("price_gap_pct"), "category"]
    return outputs.write_report(
        "category_pricing_benchmark",
        reports.build_pricing_benchmark(listings),
        sort_keys,
    )


def _export_trend(
    outputs: Outputs, orders: DataFrame, anchor: date | None
) -> DataFrame:
    columns = reports.get_trend_columns()
    months = (
        [month_end.isoformat()[:7] for month_end in month_ends(anchor, len(columns))]
        if anchor
        else columns
    )
    report_df = reports.build_monthly_trend(orders, anchor).drop("first_month")
    exported_df = outputs.write_report(
        "seller_monthly_trend", report_df, ["seller_id"], header=["seller_id", *months]
    )
    first_month = reports.first_trend_month(anchor).alias("first_month")
    return cast_decimals_to_double(
        exported_df.select("seller_id", first_month, *columns)
    )


def _export_catalogue_health(
    outputs: Outputs, sellers: DataFrame, listings: DataFrame
) -> DataFrame:
    sort_keys = [desc("total_listings"), "seller_id"]
    return outputs.write_report(
        "seller_catalogue_health",
        reports.catalogue_health(sellers, listings),
        sort_keys,
    )


def seller_gmv_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    anchor: date | None = None,
) -> DataFrame:
    """Export each seller's recent GMV and its month-over-month change, highest 30-day GMV first."""
    sellers, orders = read_tables(spark, data_dir, "sellers", "seller_orders")
    return _export_gmv_summary(
        Outputs(spark, output_dir),
        sellers,
        orders,
        anchor or reports.anchor_date(orders),
    )


def seller_return_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each seller's lifetime return rate, highest first."""
    tables = read_tables(spark, data_dir, "sellers", "seller_orders", "order_returns")
    return _export_return_rates(Outputs(spark, output_dir), *tables)


def category_pricing_benchmark(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export listed and competitor prices per category, sorted by price gap descending."""
    return _export_pricing(
        Outputs(spark, output_dir), read_table(spark, data_dir, "product_listings")
    )


def seller_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    anchor: date | None = None,
) -> DataFrame:
    """Export each seller's monthly GMV for the last six months.

    The CSV columns are named after the months. The returned DataFrame uses numbered columns to keep its schema stable.
    """
    orders = read_table(spark, data_dir, "seller_orders")
    return _export_trend(
        Outputs(spark, output_dir), orders, anchor or reports.anchor_date(orders)
    )


def seller_catalogue_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each seller's catalogue size and pricing relative to competitors, largest catalogue first."""
    tables = read_tables(spark, data_dir, "sellers", "product_listings")
    return _export_catalogue_health(Outputs(spark, output_dir), *tables)


def seller_reports_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all five reports as of the latest order date and return their row counts and control totals."""
    market = read_marketplace(spark, data_dir)
    return export_reports(
        market, Outputs(spark, output_dir), reports.anchor_date(market.orders)
    )


def export_reports(
    market: Marketplace, outputs: Outputs, anchor: date | None
) -> DataFrame:
    """Write the five reports with previews and return row counts and control totals computed from the files."""
    exporters = {
        "seller_gmv_summary": partial(
            _export_gmv_summary, outputs, market.sellers, market.orders, anchor
        ),
        "seller_return_rates": partial(
            _export_return_rates, outputs, market.sellers, market.orders, market.returns
        ),
        "category_pricing_benchmark": partial(
            _export_pricing, outputs, market.listings
        ),
        "seller_monthly_trend": partial(_export_trend, outputs, market.orders, anchor),
        "seller_catalogue_health": partial(
            _export_catalogue_health, outputs, market.sellers, market.listings
        ),
    }

    def export_report(name: str) -> dict[str, object]:
        report_df = exporters[name]()
        exported_df = read_report(outputs.spark, outputs.folder, name)
        row_count, control_total = exported_df.agg(
            count("*"), total(CONTROL_COLUMNS[name]).cast("double")
        ).first()
        outputs.write_preview(name, report_df, row_count)
        return {
            "report": name,
            "anchor_date": to_date_column(anchor),
            "row_count": lit(row_count).cast("long"),
            "control_total": control_total,
        }

    return create_literal_table(
        outputs.spark, run_concurrently(outputs.spark, export_report, exporters)
    )


def read_report(spark: SparkSession, reports_dir: str, name: str) -> DataFrame:
    """Read an exported report using the schema of the operator that produced it."""
    path = posixpath.join(reports_dir, f"{name}.csv")
    if name in REPORT_SCHEMAS:
        return read_csv(spark, path, REPORT_SCHEMAS[name], keep_empty_text=True)
    _, *months = read_csv_header(spark, path)
    schema = ", ".join(
        ["seller_id string", *(f"`{month}` decimal(28,2)" for month in months)]
    )
    trend_df = read_csv(spark, path, schema, keep_empty_text=True).toDF(
        "seller_id", *reports.get_trend_columns()
    )
    return trend_df.withColumn("first_month", lit(months[0]))


def read_reports(spark: SparkSession, reports_dir: str) -> ReportTables:
    """Read the three exported reports that the dashboard depends on."""
    names = (
        "seller_return_rates",
        "category_pricing_benchmark",
        "seller_monthly_trend",
    )
    return ReportTables(*(read_report(spark, reports_dir, name) for name in names))


def anchored_sql_report(
    spark: SparkSession,
    data_dir: str,
    query: str = TRADE_BY_CITY_AND_TIER,
    as_of: date = date(2023, 11, 15),
) -> DataFrame:
    """Run an ad hoc Spark SQL query over the four tables, with `:as_of` bound as a parameter."""
    read_marketplace(spark, data_dir).register_views()
    return spark.sql(query, args={"as_of": as_of})
