"""Checks on the input tables, and on the assumptions that the churn model makes about them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collate,
    count,
    count_if,
    datediff,
    desc,
    first,
    inline,
    lit,
    regexp_replace,
    struct,
    trim,
    when,
)

from stallwatch.functions.dates import in_trailing_days, start_of_day
from stallwatch.functions.numbers import safe_divide, total
from stallwatch.operators.features import churn_label, build_seller_activity
from stallwatch.operators.reshape import explode_records, combine_single_rows, union_all
from stallwatch.sources.schemas import ACCOUNT_TIERS
from stallwatch.sources.tables import Marketplace

ACTIVITY_WINDOW_DAYS = (7, 14, 30, 60, 90)

# The text columns that jobs group by or compare.
LABEL_COLUMNS = {
    "sellers": ("category", "city", "account_tier"),
    "seller_orders": ("category",),
    "order_returns": ("return_reason",),
    "product_listings": ("category",),
}


def profile_marketplace(market: Marketplace) -> DataFrame:
    """One row: rows per table, the overall return rate, active sellers and the latest order date."""
    rows = count("*")
    return combine_single_rows(
        market.sellers.agg(
            rows.alias("seller_rows"),
            count_if(col("is_active") == 1).alias("active_sellers"),
        ),
        market.orders.agg(
            rows.alias("order_rows"), F.max("order_date").alias("anchor_date")
        ),
        market.returns.agg(rows.alias("return_rows")),
        market.listings.agg(rows.alias("listing_rows")),
    ).select(
        "seller_rows",
        "order_rows",
        "return_rows",
        "listing_rows",
        safe_divide("return_rows", "order_rows", default=0).alias(
            "overall_return_rate"
        ),
        "active_sellers",
        "anchor_date",
    )


def _is_null_or_non_positive(amount: str) -> Column:
    return col(amount).isNull() | (col(amount) <= 0)


def _count_violations(condition: Column) -> Column:
    return total("rows", condition)


def _build_check_results(
    table: str, groups: DataFrame, checks: dict[str, Column]
) -> DataFrame:
    """One row per check, from groups of like rows that each carry their number of `rows`."""
    sums = groups.agg(
        total("rows").alias("total_rows"),
        *(failed.alias(name) for name, failed in checks.items()),
    )
    findings = (
        {
            "table_name": table,
            "check_name": name,
            "total_rows": col("total_rows"),
            "failed_rows": col(name),
        }
        for name in checks
    )
    return sums.select(explode_records(findings))


def _count_unknown_seller_rows() -> Column:
    return _count_violations(col("known_seller").isNull())


def _count_category_mismatches() -> Column:
    return _count_violations(col("category") != col("seller_category"))


def _audit_sellers(sellers: DataFrame) -> DataFrame:
    odd_tier = col("account_tier").isNull() | ~col("account_tier").isin(*ACCOUNT_TIERS)
    return _build_check_results(
        "sellers",
        sellers.withColumn("rows", lit(1)),
        {"odd_tier": _count_violations(odd_tier)},
    )


def _audit_orders(
    orders: DataFrame, distinct_orders: DataFrame, master: DataFrame
) -> DataFrame:
    groups = (
        orders.groupBy(
            "seller_id",
            "order_date",
            "category",
            _is_null_or_non_positive("gmv").alias("has_bad_gmv"),
        )
        .agg(count("*").alias("rows"))
        .join(master, "seller_id", "left")
    )
    checks = {
        "repeat": total("rows") - total("ids"),
        "no_date": _count_violations(col("order_date").isNull()),
        "unknown_seller": _count_unknown_seller_rows(),
        "other_category": _count_category_mismatches(),
        "bad_gmv": _count_violations(col("has_bad_gmv")),
        "before_join": _count_violations(col("order_date") < col("join_date")),
    }
    return _build_check_results(
        "seller_orders",
        union_all([groups, distinct_orders.agg(count("*").alias("ids"))]),
        checks,
    )


def _audit_returns(
    returns: DataFrame, distinct_orders: DataFrame, master: DataFrame
) -> DataFrame:
    counted_per_seller = {
        "repeat": total(col("rows") - 1),
        "no_date": _count_violations(col("return_date").isNull()),
        "unknown_order": _count_violations(col("known_order").isNull()),
        "before_order": _count_violations(col("return_date") < col("order_date")),
        "other_seller": _count_violations(col("seller_id") != col("order_seller")),
    }
    groups = (
        returns.groupBy("return_id", "order_id", "seller_id", "return_date")
        .agg(count("*").alias("rows"))
        .join(distinct_orders.withColumn("known_order", lit(True)), "order_id", "left")
        .groupBy("seller_id")
        .agg(
            *(failed.alias(name) for name, failed in counted_per_seller.items()),
            F.sum("rows").alias("rows"),
        )
        .join(master, "seller_id", "left")
    )
    checks = {
        **{name: total(name) for name in counted_per_seller},
        "unknown_seller": _count_unknown_seller_rows(),
    }
    return _build_check_results("order_returns", groups, checks)


def _audit_listings(listings: DataFrame, master: DataFrame) -> DataFrame:
    has_bad_price = _is_null_or_non_positive("listed_price") | _is_null_or_non_positive(
        "competitor_price"
    )
    groups = (
        listings.groupBy("seller_id", "category", has_bad_price.alias("has_bad_price"))
        .agg(count("*").alias("rows"))
        .join(master, "seller_id", "left")
    )
    checks = {
        "unknown_seller": _count_unknown_seller_rows(),
        "other_category": _count_category_mismatches(),
        "bad_price": _count_violations(col("has_bad_price")),
    }
    return _build_check_results("product_listings", groups, checks)


def run_quality_checks(market: Marketplace) -> DataFrame:
    """How many rows of each table fail each check on keys, links, dates and amounts.

    Rows that no check can tell apart are counted together before they are looked up, so a large seller
    reaches the join as a few rows per day.
    """
    master = market.sellers.select(
        "seller_id",
        lit(True).alias("known_seller"),
        col("category").alias("seller_category"),
        "join_date",
    )
    # The join would add this filter to its side alone, and the two uses could then not share one shuffle.
    identified = market.orders.filter(col("order_id").isNotNull())
    distinct_orders = identified.select(
        "order_id", col("seller_id").alias("order_seller"), "order_date"
    ).distinct()
    return union_all(
        [
            _audit_sellers(market.sellers),
            _audit_orders(market.orders, distinct_orders, master),
            _audit_returns(market.returns, distinct_orders, master),
            _audit_listings(market.listings, master),
        ]
    )


def find_spelling_variants(market: Marketplace) -> DataFrame:
    """Labels that differ from a more common one only in case, white space or Unicode form.

    Every job compares text exactly, so each such label splits off a group or an indicator of its own.
    """
    tables = market.by_name()
    labels = union_all(
        tables[table].select(
            lit(table).alias("table_name"),
            explode_records(
                {"column_name": column, "spelling": col(column)} for column in columns
            ),
        )
        for table, columns in LABEL_COLUMNS.items()
    )
    folded = collate(trim(regexp_replace("spelling", r"(?U)\s+", " ")), "UNICODE_CI")
    alike = Window.partitionBy("table_name", "column_name", folded).orderBy(
        desc("row_count"), "spelling"
    )
    return (
        labels.dropna()
        .groupBy("table_name", "column_name", "spelling")
        .agg(count("*").alias("row_count"))
        .withColumn("usual_spelling", first("spelling").over(alike))
        .withColumn("usual_row_count", first("row_count").over(alike))
        .filter(col("spelling") != col("usual_spelling"))
    )


def audit_cohort_filters(
    sellers: DataFrame,
    orders: DataFrame,
    cutoff: date,
    gates: Sequence[int] = ACTIVITY_WINDOW_DAYS,
) -> DataFrame:
    """For each length of the "still trading" gate: who passes, who had already gone, and who is missed."""
    day = col("order_date")
    trade = orders.groupBy("seller_id").agg(
        datediff(lit(cutoff), F.max(when(day <= cutoff, day))).alias("quiet_days"),
        (F.max(day) > cutoff).alias("trades_later"),
    )
    kinds = (
        sellers.join(trade, "seller_id")
        .groupBy("quiet_days", "trades_later", churn_label().alias("label"))
        .count()
    )
    churned = col("label") == 1
    trades_later = col("trades_later")

    def outcome(days: int) -> Column:
        passes = col("quiet_days") < days
        return struct(
            lit(days).alias("gate_days"),
            total("count", passes).alias("cohort_sellers"),
            total("count", passes & churned).alias("churned"),
            total("count", passes & churned & ~trades_later).alias("already_gone"),
            total("count", ~passes & churned & trades_later).alias("missed_churners"),
        )

    return kinds.agg(array(*map(outcome, gates)).alias("gates")).select(inline("gates"))


def compute_late_arrival_impact(
    sellers: DataFrame, orders: DataFrame, returns: DataFrame, cutoff: date
) -> DataFrame:
    """Sellers whose features at the cutoff rest on rows booked after it: as known then, and as known now."""
    known = col("recorded_at") < start_of_day(cutoff + timedelta(1))
    recent = in_trailing_days("day", cutoff, 30)
    return (
        build_seller_activity(orders, returns, "recorded_at")
        .filter(in_trailing_days("day", cutoff, 90))
        .groupBy("seller_id")
        .agg(
            total("order_rows", known).alias("orders_90d_known"),
            total("order_rows").alias("orders_90d_final"),
            total("return_rows", known).alias("returns_90d_known"),
            total("return_rows").alias("returns_90d_final"),
            total("gmv", recent & known).alias("gmv_30d_known"),
            total("gmv", recent).alias("gmv_30d_final"),
        )
        .filter(
            (col("orders_90d_known") < col("orders_90d_final"))
            | (col("returns_90d_known") < col("returns_90d_final"))
        )
        .join(sellers, "seller_id", "left_semi")
        .withColumn(
            "enters_cohort_late",
            (col("orders_90d_known") == 0) & (col("orders_90d_final") > 0),
        )
    )
