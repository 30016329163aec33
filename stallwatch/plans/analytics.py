"""Audit, analytics and approximate aggregation jobs for the seller, returns and pricing teams."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallwatch.operators import (
    audits,
    catalogue,
    order_outcomes,
    sketches,
    trajectories,
)
from stallwatch.operators.features import DEFAULT_CUTOFF
from stallwatch.operators.reports import anchor_date
from stallwatch.operators.reshape import cast_decimals_to_double
from stallwatch.sources.outputs import Outputs
from stallwatch.sources.tables import read_marketplace, read_table, read_tables


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the inputs: rows per table, overall return rate, active sellers and the as-of date."""
    return audits.profile_marketplace(read_marketplace(spark, data_dir))


def input_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid keys, foreign keys, dates and amounts before the tables feed reports and the model."""
    return audits.run_quality_checks(read_marketplace(spark, data_dir))


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories, cities, tiers and return reasons that are spelling variants of a more common value."""
    return audits.find_spelling_variants(read_marketplace(spark, data_dir))


def cohort_gate_audit(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Count the already churned sellers that each activity filter includes in the training cohort."""
    return audits.audit_cohort_filters(
        *read_tables(spark, data_dir, "sellers", "seller_orders"), cutoff
    )


def late_arrival_impact(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Find sellers whose features at the cutoff depend on late-arriving rows recorded after it."""
    tables = read_tables(spark, data_dir, "sellers", "seller_orders", "order_returns")
    return cast_decimals_to_double(audits.compute_late_arrival_impact(*tables, cutoff))


def order_facts_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the denormalised order fact table, partitioned by month, and return the written data."""
    facts = order_outcomes.build_order_facts(
        *read_tables(spark, data_dir, "sellers", "seller_orders", "order_returns")
    )
    return Outputs(spark, output_dir).write_partitioned(
        "order_facts", facts, "order_month"
    )


def return_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise returned order counts, return delays and returned GMV by order month and category."""
    orders, returns = read_tables(spark, data_dir, "seller_orders", "order_returns")
    return cast_decimals_to_double(
        order_outcomes.compute_return_delays(orders, returns)
    )


def rolling_gmv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's rolling 30, 60 and 90-day GMV for every date on which it has orders."""
    return cast_decimals_to_double(
        trajectories.compute_rolling_gmv(read_table(spark, data_dir, "seller_orders"))
    )


def declining_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive declines in each seller's monthly GMV, the usual pattern before churn."""
    orders = read_table(spark, data_dir, "seller_orders")
    return cast_decimals_to_double(
        trajectories.find_decline_streaks(orders, anchor_date(orders))
    )


def join_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly active sellers, retention and GMV for each join-month cohort."""
    return cast_decimals_to_double(
        trajectories.compute_cohort_retention(
            *read_tables(spark, data_dir, "sellers", "seller_orders")
        )
    )


def gmv_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by recent GMV with cumulative shares to measure revenue concentration."""
    sellers, orders = read_tables(spark, data_dir, "sellers", "seller_orders")
    return cast_decimals_to_double(
        trajectories.compute_gmv_concentration(sellers, orders, anchor_date(orders))
    )


def seller_peer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each active seller's GMV, returns and prices with its category peers."""
    marketplace = read_marketplace(spark, data_dir)
    return cast_decimals_to_double(
        trajectories.build_peer_scorecard(*marketplace, anchor_date(marketplace.orders))
    )


def overpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top three overpriced listings of each seller with a mostly overpriced catalogue, for pricing review."""
    return catalogue.find_overpriced_listings(
        *read_tables(spark, data_dir, "sellers", "product_listings")
    )


def daily_price_gap_history(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 6, 30),
    last_day: date = date(2024, 7, 31),
) -> DataFrame:
    """Rebuild the end-of-day category pricing benchmarks from the listings snapshot and change log."""
    listings, changes = read_tables(
        spark, data_dir, "product_listings", "listing_changes"
    )
    return catalogue.compute_daily_price_gaps(listings, changes, first_day, last_day)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and the 95th percentile of prices and order values per category."""
    return sketches.estimate_price_quantiles(
        *read_tables(spark, data_dir, "product_listings", "seller_orders")
    )


def approx_active_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's distinct sellers per day and over the trailing 30 and 90 days."""
    return sketches.estimate_active_sellers(
        read_table(spark, data_dir, "seller_orders")
    )


def approx_frequent_return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's most frequent return reasons from high-cardinality free text."""
    return sketches.estimate_frequent_return_reasons(
        read_table(spark, data_dir, "order_returns")
    )
