"""Row-level and aggregate comparisons of listed prices with competitor prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, try_divide

from stallwatch.functions.numbers import total

PRICE_SUM_COLUMNS = (
    "listings",
    "listings_above",
    "listings_below",
    "listed_count",
    "listed_sum",
    "competitor_count",
    "competitor_sum",
)


def is_above_competitor() -> Column:
    """Check whether the listed price is strictly above the competitor price; null if either is missing."""
    return col("listed_price") > col("competitor_price")


def listing_gap_pct() -> Column:
    """Return the percentage gap over the competitor price as a decimal; null if that price is missing or 0."""
    return try_divide(
        (col("listed_price") - col("competitor_price")) * 100, col("competitor_price")
    )


def price_aggregates() -> list[Column]:
    """Return the additive aggregates named in `PRICE_SUM_COLUMNS`, from which all means and shares can be derived."""
    return [
        count("*").alias("listings"),
        count_if(is_above_competitor()).alias("listings_above"),
        count_if(col("listed_price") < col("competitor_price")).alias("listings_below"),
        count("listed_price").alias("listed_count"),
        total("listed_price").alias("listed_sum"),
        count("competitor_price").alias("competitor_count"),
        total("competitor_price").alias("competitor_sum"),
    ]
