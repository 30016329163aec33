"""Datasets for the dashboard tabs: risk, revenue, returns, pricing and watchlist.

`scores` is any subset of scored sellers. Datasets computed per saved filter first reduce sellers to a few
rows per category and tier, so their cost is nearly independent of the number of filters. The others take
`by`, the grouping columns that identify each subset in `scores`, and produce results per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    count,
    desc,
    row_number,
    when,
)

from stallwatch.functions.dates import month_key
from stallwatch.functions.numbers import (
    percent,
    probability_bin,
    rounded_percent,
    total,
)
from stallwatch.operators.ranking import (
    with_row_numbers,
    with_running_totals,
    top_per_group,
)
from stallwatch.operators.reports import compute_median_price, get_trend_columns
from stallwatch.operators.reshape import sum_by_keys, explode_records
from stallwatch.operators.scoring import HIGH, MEDIUM, RISK_TIERS, is_high_risk
from stallwatch.operators.selections import apply_filters, select_sellers
from stallwatch.sources.schemas import ACCOUNT_TIERS

HISTOGRAM_BINS = 25
TOP_SELLERS = 10

# Chart labels.
TOTAL_GMV = "Total GMV"
AT_RISK_GMV = "At-risk (High) GMV"
LISTED_PRICE = "Avg seller listed price"
COMPETITOR_PRICE = "Competitor median price"
ABOVE_COMPETITOR = "Above competitor"
BELOW_COMPETITOR = "Below competitor"


class ReportTables(NamedTuple):
    """Report tables used by the dashboard."""

    return_rates: DataFrame
    pricing: DataFrame
    monthly_trend: DataFrame


def enrich_scores(scores: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add each scored seller's city and account tier."""
    return scores.join(
        sellers.select("seller_id", "city", "account_tier"), "seller_id", "left"
    )


def _drop_null_categories(df: DataFrame) -> DataFrame:
    return df.filter(col("category").isNotNull())


def filter_options(scores: DataFrame) -> DataFrame:
    """Return the sorted, distinct categories available for filtering."""
    return (
        _drop_null_categories(scores).select("category").distinct().orderBy("category")
    )


def risk_map(scores: DataFrame, filters: DataFrame) -> DataFrame:
    """Return each filter's sellers for the plot of GMV against return rate."""
    plot_data = scores.select(
        "seller_id",
        "category",
        "city",
        "account_tier",
        "gmv_30d",
        "orders_30d",
        "return_rate",
        "churn_probability",
        "risk_tier",
    )
    return apply_filters(plot_data, filters)


def _aggregate_selected_segments(scores: DataFrame, filters: DataFrame) -> DataFrame:
    """Aggregate seller count and GMV per filter, category and tier. A null row per filter retains empty filters."""
    segments = scores.groupBy("category", "risk_tier").agg(
        count("*").alias("sellers"), F.sum("gmv_30d").alias("gmv")
    )
    return apply_filters(segments, filters).unionByName(
        filters.select("filter_id"), allowMissingColumns=True
    )


def compute_kpis(scores: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute KPIs per filter: seller count, GMV, High-risk seller count and revenue at risk."""
    return (
        _aggregate_selected_segments(scores, filters)
        .groupBy("filter_id")
        .agg(
            total("sellers").alias("seller_count"),
            total("gmv").alias("gmv_30d"),
            total("sellers", is_high_risk()).alias("high_sellers"),
            total("gmv", is_high_risk()).alias("gmv_at_risk"),
        )
        .withColumn("pct_at_risk", percent("gmv_at_risk", "gmv_30d", default=0))
    )


def compute_tier_distribution(scores: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute the count and share of sellers per filter and risk tier, including empty tiers."""
    counts = (
        _aggregate_selected_segments(scores, filters)
        .groupBy("filter_id")
        .agg(
            total("sellers").alias("selected"),
            *(
                total("sellers", col("risk_tier") == tier).alias(tier)
                for tier in RISK_TIERS
            ),
        )
    )
    tier_records = (
        {
            "risk_tier": tier,
            "tier_order": position,
            "seller_count": col(tier),
            "share_pct": percent(tier, "selected", default=0),
        }
        for position, tier in enumerate(RISK_TIERS, start=1)
    )
    return counts.select("filter_id", explode_records(tier_records))


def compute_probability_histogram(
    scores: DataFrame, by: Sequence[str] = (), bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count sellers per tier in equal-width bins over [0, 1]. Bins are left-closed; the last also includes 1."""
    return (
        scores.dropna(subset=["churn_probability"])
        .groupBy(
            *by, probability_bin("churn_probability", bins).alias("bin"), "risk_tier"
        )
        .agg(count("*").alias("seller_count"))
        .select(
            *by,
            "bin",
            "risk_tier",
            ((col("bin") - 1) / bins).alias("bin_low"),
            (col("bin") / bins).alias("bin_high"),
            "seller_count",
        )
    )


def count_sellers_by_action(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count sellers per recommended action."""
    return scores.groupBy(*by, "recommended_action").agg(
        count("*").alias("seller_count")
    )


def gmv_momentum(
    scores: DataFrame, monthly_trend: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum the scored sellers' GMV by category for each month of the trend report."""
    month_cols = get_trend_columns()
    trends = monthly_trend.join(
        _drop_null_categories(scores).select(*by, "seller_id", "category"), "seller_id"
    )
    category_totals = sum_by_keys(
        trends.select(*by, "category", "first_month", *month_cols),
        [*by, "category", "first_month"],
    )
    first_month = col("first_month").try_cast("date")
    month_records = (
        {
            "order_month": month_key(add_months(first_month, offset)),
            "category": col("category"),
            "gmv": col(name),
        }
        for offset, name in enumerate(month_cols)
    )
    return category_totals.select(*by, explode_records(month_records))


def compute_revenue_at_risk(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute total and High-risk 30-day GMV per category as two chart series."""
    category_totals = (
        _drop_null_categories(scores)
        .groupBy(*by, "category")
        .agg(
            total("gmv_30d").alias("overall"),
            total("gmv_30d", is_high_risk()).alias("at_risk"),
        )
    )
    series = [
        {"series": TOTAL_GMV, "gmv": col("overall")},
        {"series": AT_RISK_GMV, "gmv": col("at_risk")},
    ]
    return category_totals.select(*by, "category", explode_records(series))


def gmv_by_account_tier(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum 30-day GMV for each of the three account tiers, including empty tiers."""
    sum_exprs = (
        total("gmv_30d", col("account_tier") == tier).alias(tier)
        for tier in ACCOUNT_TIERS
    )
    tier_totals = scores.groupBy(*by).agg(*sum_exprs)
    tier_records = (
        {"account_tier": tier, "tier_order": position, "gmv_30d": col(tier)}
        for position, tier in enumerate(ACCOUNT_TIERS, start=1)
    )
    return tier_totals.select(*by, explode_records(tier_records))


def get_top_at_risk_sellers(
    scores: DataFrame, filters: DataFrame, limit: int = TOP_SELLERS
) -> DataFrame:
    """Return each filter's top High- and Medium-risk sellers by 30-day GMV."""
    columns = ["seller_id", "category", "gmv_30d", "churn_probability", "risk_tier"]
    sort_order = [desc("gmv_30d"), desc("churn_probability"), "seller_id"]
    at_risk = select_sellers(scores, risk_tiers=[HIGH, MEDIUM])
    # Filters select whole segments, so only each segment's top N can appear in a filter's top N.
    top_per_segment = top_per_group(
        at_risk, ["category", "risk_tier"], sort_order, limit, "segment_rank"
    ).select(*columns)
    ranked = top_per_group(
        apply_filters(top_per_segment, filters),
        ["filter_id"],
        sort_order,
        limit,
        "gmv_rank",
    )
    return ranked.select("filter_id", "gmv_rank", *columns)


def compute_return_reason_mix(
    scores: DataFrame, returns: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count and share of each return reason for the scored sellers."""
    counts = (
        returns.filter(col("return_reason").isNotNull())
        .groupBy("seller_id", "return_reason")
        .count()
        .join(scores.select(*by, "seller_id"), "seller_id")
        .groupBy(*by, "return_reason")
        .agg(F.sum("count").alias("return_count"))
    )
    # Reasons are free text, so their cardinality is too high for a single window partition.
    return with_running_totals(counts, ["return_reason"], ["return_count"], by).select(
        *by,
        "return_reason",
        "return_count",
        percent("return_count", "return_count_total").alias("share_pct"),
    )


def compute_category_return_rate(
    scores: DataFrame, return_rates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute lifetime returns as a percentage of orders per category (a ratio of sums, not a mean of rates)."""
    selected_rates = _drop_null_categories(return_rates).join(
        scores.select(*by, "seller_id"), "seller_id"
    )
    category_totals = sum_by_keys(
        selected_rates.select(*by, "category", "total_orders", "total_returns"),
        [*by, "category"],
    )
    return category_totals.withColumn(
        "return_rate",
        rounded_percent("total_returns", "total_orders", 1, half_even=True),
    )


def price_comparison(
    pricing: DataFrame, listings: DataFrame, filters: DataFrame
) -> DataFrame:
    """Return the mean listed price and median competitor price per filter and category."""
    prices = pricing.join(
        compute_median_price(listings, "competitor_price", "competitor_median"),
        "category",
        "left",
    )
    series = [
        {"series": LISTED_PRICE, "price": col("avg_listed_price")},
        {"series": COMPETITOR_PRICE, "price": col("competitor_median")},
    ]
    return apply_filters(
        prices.select("category", explode_records(series)), filters, by_tier=False
    )


def classify_price_gaps(pricing: DataFrame, filters: DataFrame) -> DataFrame:
    """Label each filter's categories as above or below competitors and rank them by ascending price gap."""
    gaps = apply_filters(
        pricing.select("category", "price_gap_pct"), filters, by_tier=False
    )
    rank_window = Window.partitionBy("filter_id").orderBy(
        asc_nulls_last("price_gap_pct"), "category"
    )
    return gaps.withColumns(
        {
            "direction": when(col("price_gap_pct") >= 0, ABOVE_COMPETITOR).otherwise(
                BELOW_COMPETITOR
            ),
            "gap_rank": row_number().over(rank_window),
        }
    )


def watchlist(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """List High- and Medium-risk sellers with their recommended action, ranked by descending churn probability."""
    columns = [
        "seller_id",
        "category",
        "gmv_30d",
        "return_rate",
        "churn_probability",
        "risk_tier",
        "recommended_action",
    ]
    at_risk = select_sellers(scores, risk_tiers=[HIGH, MEDIUM]).select(*by, *columns)
    ranked = with_row_numbers(at_risk, [desc("churn_probability"), "seller_id"], by)
    return ranked.select(*by, col("position").alias("list_position"), *columns)
