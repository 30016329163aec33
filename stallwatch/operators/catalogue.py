"""Change data capture (CDC) for the catalogue, and listing-level pricing reviews."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
)

from stallwatch.functions.numbers import to_cents, percent, safe_divide
from stallwatch.functions.prices import (
    PRICE_SUM_COLUMNS,
    is_above_competitor,
    listing_gap_pct,
    price_aggregates,
)
from stallwatch.operators.merges import get_latest_per_key
from stallwatch.operators.ranking import top_per_group
from stallwatch.operators.reshape import sum_by_keys
from stallwatch.operators.scoring import OVERPRICED_SHARE_THRESHOLD

UPSERT = "upsert"
DELETE = "delete"
VERSION_COLUMNS = ("changed_at", "change_id")
LISTINGS_PER_REVIEW = 3


def snapshot_to_versions(listings: DataFrame) -> DataFrame:
    """Convert the snapshot to the change feed schema, as upserts that sort before every change."""
    return listings.select(
        lit(None).cast("long").alias("change_id"),
        lit(None).cast("timestamp_ntz").alias("changed_at"),
        lit(UPSERT).alias("change_type"),
        "*",
    )


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep only the upserts and deletes in the change feed."""
    return changes.filter(col("change_type").isin(UPSERT, DELETE))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return each listing's latest version, keeping tombstones so a late, older change cannot undo a delete."""
    return get_latest_per_key(versions, ["listing_id"], VERSION_COLUMNS)


def apply_changes(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge `changes` into `versions`, keeping the latest version of each listing.

    `versions` must already have one row per listing, so only `changes` is deduplicated.
    """
    value_columns = [
        *VERSION_COLUMNS,
        *(
            column
            for column in versions.columns
            if column not in (*VERSION_COLUMNS, "listing_id")
        ),
    ]
    return (
        versions.select("listing_id", struct(*value_columns).alias("stored"))
        .join(
            latest_versions(changes).select(
                "listing_id", struct(*value_columns).alias("changed")
            ),
            "listing_id",
            "full",
        )
        .select("listing_id", greatest("stored", "changed").alias("winner"))
        .select("listing_id", "winner.*")
    )


def filter_live_versions(versions: DataFrame) -> DataFrame:
    """Keep the versions in which the listing exists, dropping tombstones."""
    return versions.filter(col("change_type") == UPSERT)


def compute_daily_price_gaps(
    listings: DataFrame, changes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each category's mean prices and price gap as of the end of each day in the date range.

    Each listing version has a validity interval. Versions are aggregated by category and interval before
    the intervals are exploded into days, so the catalogue is processed once rather than once per day.
    """
    change_date = col("changed_at").cast("date")
    valid_from = greatest(change_date, lit(start_date))
    dated_changes = (
        filter_valid_changes(changes)
        .filter(change_date <= end_date)
        .withColumn("valid_from", valid_from)
    )
    # Keep only each listing's last change per day, which bounds the window partition size below.
    end_of_day_changes = get_latest_per_key(
        dated_changes, ["listing_id", "valid_from"], VERSION_COLUMNS
    )
    versions = (
        snapshot_to_versions(listings)
        .withColumn("valid_from", valid_from)
        .unionByName(end_of_day_changes)
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("listing_id").orderBy(asc_nulls_first("changed_at"))
    )
    interval_totals = (
        filter_live_versions(
            versions.withColumn(
                "valid_to", coalesce(date_sub(next_valid_from, 1), lit(end_date))
            )
        )
        .filter(col("category").isNotNull() & (col("valid_from") <= col("valid_to")))
        .groupBy("category", "valid_from", "valid_to")
        .agg(*price_aggregates())
    )
    daily_rows = interval_totals.select(
        explode(sequence("valid_from", "valid_to")).alias("as_of"),
        "category",
        *PRICE_SUM_COLUMNS,
    )
    scaled_listed = to_cents("listed_sum") * col("competitor_count")
    scaled_competitor = to_cents("competitor_sum") * col("listed_count")
    return sum_by_keys(daily_rows, ["as_of", "category"]).select(
        "as_of",
        "category",
        col("listings").alias("num_listings"),
        "listings_above",
        safe_divide("listed_sum", "listed_count").alias("avg_listed_price"),
        safe_divide("competitor_sum", "competitor_count").alias("avg_competitor_price"),
        percent(scaled_listed - scaled_competitor, scaled_competitor).alias(
            "price_gap_pct"
        ),
    )


def find_overpriced_listings(
    sellers: DataFrame, listings: DataFrame, top_n: int = LISTINGS_PER_REVIEW
) -> DataFrame:
    """Return the `top_n` listings by price gap for each seller whose catalogue is mostly priced above competitors."""
    overpriced_sellers = (
        listings.groupBy("seller_id")
        .agg(
            percent(count_if(is_above_competitor()), count("*")).alias(
                "price_above_competitor_pct"
            )
        )
        .filter(col("price_above_competitor_pct") > OVERPRICED_SHARE_THRESHOLD)
        .join(sellers, "seller_id", "left_semi")
    )
    overpriced_listings = listings.filter(
        is_above_competitor() & (col("competitor_price") > 0)
    )
    price_gaps = overpriced_listings.withColumn("gap_pct", listing_gap_pct())
    top_listings = top_per_group(
        price_gaps, ["seller_id"], [desc("gap_pct"), "listing_id"], top_n, "gap_rank"
    )
    return top_listings.join(overpriced_sellers, "seller_id").select(
        "seller_id",
        "gap_rank",
        "listing_id",
        "product_name",
        "listed_price",
        "competitor_price",
        col("gap_pct").cast("double"),
        "price_above_competitor_pct",
    )
