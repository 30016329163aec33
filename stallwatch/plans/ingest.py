"""Ingestion and export jobs: CSV loads, CSV exports and merges into persisted tables."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, replace, size, when

from stallwatch.functions.dates import month_number, start_of_day
from stallwatch.operators import catalogue, deliveries, merges
from stallwatch.operators.reshape import (
    cast_decimals_to_double,
    combine_single_rows,
    union_all,
)
from stallwatch.sources.csv_files import read_csv, write_csv
from stallwatch.sources.csv_records import read_records
from stallwatch.sources.outputs import Outputs
from stallwatch.sources.schemas import FEED_SCHEMAS
from stallwatch.sources.tables import CSV_NAMES, FEED_NAMES, Marketplace, read_table
from stallwatch.workspace import checkpoint, run_concurrently, staged

# Start dates (by `recorded_at`) of each order log delivery after the first.
DELIVERY_STARTS = (date(2024, 5, 1), date(2024, 6, 1), date(2024, 7, 1))


def _write_feeds(
    outputs: Outputs, validated_lines: DataFrame
) -> tuple[Marketplace, DataFrame]:
    """Overwrite the four typed tables and the quarantine table, and register them as views."""
    datasets = {
        name: deliveries.get_valid_rows(validated_lines, name).drop("line_id")
        for name in FEED_SCHEMAS
    }
    datasets["quarantined_lines"] = deliveries.get_rejected_lines(validated_lines)
    *tables, quarantine = run_concurrently(
        outputs.spark,
        lambda name: outputs.write_parquet(name, datasets[name]),
        datasets,
    )
    market = Marketplace(*tables)
    market.register_views()
    quarantine.createOrReplaceTempView("quarantined_lines")
    return market, quarantine


def load_marketplace_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the four feeds in `csv_lines` into typed tables, quarantine invalid lines and return counts per feed.

    The tables are overwritten and registered as views.
    """
    validated_lines = deliveries.stage_validated_lines(
        read_table(spark, data_dir, "csv_lines")
    )
    _write_feeds(Outputs(spark, output_dir), validated_lines)
    return deliveries.summarise_load(validated_lines)


def load_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the four CSV exports into typed tables, quarantine invalid records and return control totals per feed.

    `data_dir` contains `sellers.csv`, `orders.csv`, `returns.csv` and `product_listings.csv`, each a file of any size
    or a directory. The tables are overwritten and registered as views, and can serve as the `data_dir` of other jobs.
    """

    def read_and_validate_feed(name: str) -> DataFrame:
        records = read_records(spark, posixpath.join(data_dir, CSV_NAMES[name]))
        return deliveries.validate_lines(
            records.withColumn("table_name", lit(name)), [name]
        )

    # The reader has already materialised the lines. Revalidating them for each output avoids a second copy of every feed.
    validated_lines = union_all(
        run_concurrently(spark, read_and_validate_feed, FEED_SCHEMAS)
    )
    market, quarantine = _write_feeds(Outputs(spark, output_dir), validated_lines)

    def summarise_feed(name: str, df: DataFrame) -> DataFrame:
        rejected_count = count_if(col("table_name") == name).alias("rows_rejected")
        rejection_summary = quarantine.agg(
            lit(FEED_NAMES[name]).alias("table_name"), rejected_count
        )
        return combine_single_rows(
            rejection_summary, deliveries.compute_control_totals(df)
        )

    return union_all(summarise_feed(name, df) for name, df in market.by_name().items())


def orders_csv_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order feed with the declared schema, giving a rejection reason for each invalid line."""
    return deliveries.parse_feed_lines(
        read_table(spark, data_dir, "csv_lines"), "seller_orders"
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's schema, showing where malformed values widen numeric columns to strings."""
    return deliveries.infer_schemas(read_table(spark, data_dir, "csv_lines"))


def listings_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalogue as CSV and return the rows read back from the files."""
    path = Outputs(spark, output_dir).path("product_listings.csv")
    write_csv(read_table(spark, data_dir, "product_listings"), path)
    return read_csv(spark, path, FEED_SCHEMAS["product_listings"])


def _ingest_delivery(outputs: Outputs, data_dir: str, table_name: str) -> DataFrame:
    """Quarantine a feed's invalid lines and return the latest valid row for each ID."""
    validated_lines = deliveries.stage_validated_lines(
        read_table(outputs.spark, data_dir, "csv_lines"), [table_name]
    )
    outputs.write_parquet(
        f"quarantined_{table_name}", deliveries.get_rejected_lines(validated_lines)
    )
    return deliveries.get_latest_valid_rows(validated_lines, table_name)


def seller_master_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming sellers into the seller master table, which is initialised from `sellers`."""
    outputs = Outputs(spark, output_dir)
    master = outputs.table("seller_master")
    existing_sellers = (
        master.read() if master.exists() else read_table(spark, data_dir, "sellers")
    )
    merged = checkpoint(
        merges.upsert_sellers(
            existing_sellers, _ingest_delivery(outputs, data_dir, "sellers")
        )
    )
    master.replace(merged.drop("outcome"))
    return merged


def orders_delivery_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming orders into the history table, which is initialised from deduplicated `seller_orders`.

    Only month partitions with added or removed orders are rewritten, all in a single commit.
    """
    outputs = Outputs(spark, output_dir)
    history = outputs.table("order_history", month_number("order_date"))
    if not history.exists():
        orders = read_table(spark, data_dir, "seller_orders").select(
            *FEED_SCHEMAS["seller_orders"].names
        )
        history.replace(orders.distinct().withColumn("origin", lit("history")))

    incoming = staged(_ingest_delivery(outputs, data_dir, "seller_orders"))
    incoming_ids = incoming.select("order_id")
    matched = checkpoint(
        history.read()
        .select("order_id", "order_date", "origin")
        .join(incoming_ids, "order_id")
    )
    affected_months = history.partitions_of(
        incoming.select("order_date").union(matched.select("order_date"))
    )
    unchanged = history.read(affected_months).join(
        incoming_ids, "order_id", "left_anti"
    )
    history.replace(
        unchanged.unionByName(merges.with_origin(incoming, matched)),
        partitions=affected_months,
    )
    return history.read()


def listing_snapshot_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to the persisted catalogue, which is initialised from `product_listings`."""
    versions_table = Outputs(spark, output_dir).table("listing_versions")
    listings = read_table(spark, data_dir, "product_listings")
    existing_versions = (
        versions_table.read()
        if versions_table.exists()
        else catalogue.snapshot_to_versions(listings)
    )
    changes = catalogue.filter_valid_changes(
        read_table(spark, data_dir, "listing_changes")
    )
    versions_table.replace(catalogue.apply_changes(existing_versions, changes))
    return catalogue.filter_live_versions(versions_table.read()).select(
        *listings.columns, col("change_id").alias("last_change_id")
    )


def _count_rows_per_delivery(
    orders: DataFrame, start_dates: Sequence[date]
) -> dict[int, int]:
    """Return row counts keyed by 1-based delivery number, reading only the `recorded_at` column."""
    if "recorded_at" in orders.columns:
        day = col("day")
        delivery_index = size(
            F.filter(
                lit(list(start_dates)).cast("array<date>"), lambda start: start <= day
            )
        )
        daily_counts = orders.groupBy(
            col("recorded_at").cast("date").alias("day")
        ).count()
        row_counts = dict(
            daily_counts.withColumn("day", when(day.isNotNull(), delivery_index + 1))
            .groupBy("day")
            .sum("count")
            .collect()
        )
        if None not in row_counts:
            return row_counts
    raise ValueError(
        "Deliveries are told apart by recorded_at, which these orders lack; CSV feeds do not carry it."
    )


def monthly_gmv_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_starts: Sequence[date] = DELIVERY_STARTS,
) -> DataFrame:
    """Incrementally update GMV per seller and month, one order log delivery at a time.

    Late-arriving orders update their order month. Table metadata records each merged delivery's bounds and row count.
    Unchanged deliveries are skipped; if the row count or bounds differ, the previous contribution is replaced.
    """
    table = Outputs(spark, output_dir).table(
        "monthly_gmv", replace("order_month", lit("-")).cast("int")
    )
    orders = read_table(spark, data_dir, "seller_orders")
    start_dates = sorted(set(delivery_starts))
    row_counts = _count_rows_per_delivery(orders, start_dates)
    for delivery_number, (start, end) in enumerate(
        pairwise([None, *start_dates, None]), start=1
    ):
        new_entry = {
            "number": delivery_number,
            "bounds": [str(start), str(end)],
            "rows": row_counts.get(delivery_number, 0),
        }
        delivery_log = table.note() or []
        existing_entry = next(
            (entry for entry in delivery_log if entry["number"] == delivery_number), {}
        )
        if new_entry.items() <= existing_entry.items():
            continue
        # If a delivery's bounds change, later deliveries may overlap it and must also be invalidated.
        bounds_changed = existing_entry.get("bounds") != new_entry["bounds"]
        stale_entries = [
            entry
            for entry in delivery_log
            if entry is existing_entry
            or bounds_changed
            and entry["number"] > delivery_number
        ]

        delivery = (
            orders
            if start is None
            else orders.filter(col("recorded_at") >= start_of_day(start))
        )
        delivery = (
            delivery
            if end is None
            else delivery.filter(col("recorded_at") < start_of_day(end))
        )
        contributions = checkpoint(
            merges.compute_monthly_contributions(delivery, delivery_number)
        )
        delivery_months = table.partitions_of(contributions)
        affected_months = delivery_months.union(
            *(entry["months"] for entry in stale_entries)
        )
        if delivery_log:
            is_stale = col("delivery").isin(
                [entry["number"] for entry in stale_entries]
            )
            contributions = contributions.unionByName(
                merges.explode_contributions(table.read(affected_months)).filter(
                    ~is_stale
                )
            )
        updated_log = [
            *(entry for entry in delivery_log if entry not in stale_entries),
            {**new_entry, "months": sorted(delivery_months)},
        ]
        table.replace(
            merges.aggregate_contributions(contributions),
            partitions=affected_months if delivery_log else None,
            note=updated_log,
        )
    return cast_decimals_to_double(table.read().drop("shares"))
