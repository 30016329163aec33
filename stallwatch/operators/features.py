"""Point-in-time seller features, computed as of a cutoff date.

The reports are anchored on the latest order date, when churned sellers are already inactive. Training
on them would leak the label, so features are built from the event logs instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    trunc,
    when,
)

from stallwatch.functions.dates import (
    DateLike,
    to_date_column,
    in_trailing_months,
    in_trailing_days,
    month_start,
    calendar_months_between,
)
from stallwatch.functions.numbers import percent, safe_divide, trend_slope
from stallwatch.functions.prices import is_above_competitor, listing_gap_pct
from stallwatch.operators.reshape import sum_by_keys, compute_conditional_sums
from stallwatch.sources.schemas import ACCOUNT_TIERS, MONEY, QUALITY_ISSUE
from stallwatch.sources.tables import Marketplace

DEFAULT_CUTOFF = date(2024, 3, 31)
NEXT_CUTOFF = date(2024, 6, 30)
TREND_MONTHS = 6

# Features common to all marketplaces, in model input order. Category indicators are appended after these.
FEATURES = (
    "gmv_30d",
    "gmv_60d",
    "gmv_90d",
    "gmv_mom_change",
    "gmv_trend_slope",
    "return_rate",
    "quality_return_pct",
    "orders_30d",
    "order_trend_slope",
    "price_above_competitor_pct",
    "avg_price_gap_pct",
    "catalogue_size",
    "account_tenure_days",
    "is_gold",
    "is_silver",
    "is_bronze",
)


def orders_to_activity(orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert orders to the output schema of `build_seller_activity`."""
    return orders.select(
        "seller_id",
        col("order_date").alias("day"),
        "gmv",
        lit(1).cast("long").alias("order_rows"),
        lit(0).cast("long").alias("return_rows"),
        lit(0).cast("long").alias("quality_returns"),
        *extra_cols,
    )


def build_seller_activity(
    orders: DataFrame, returns: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union orders and returns into measures by `seller_id` and `day`, keeping `extra_cols` from both.

    All measures are additive, so raw events and pre-aggregated rows produce the same features.
    """
    return_activity = returns.select(
        "seller_id",
        col("return_date").alias("day"),
        lit(None).cast(MONEY).alias("gmv"),
        lit(0).cast("long").alias("order_rows"),
        lit(1).cast("long").alias("return_rows"),
        col("return_reason")
        .eqNullSafe(QUALITY_ISSUE)
        .cast("long")
        .alias("quality_returns"),
        *extra_cols,
    )
    return orders_to_activity(orders, *extra_cols).unionByName(return_activity)


def _with_recency_columns(activity: DataFrame, as_of: DateLike) -> DataFrame:
    """Add `days_ago` and `months_ago`, computed once per row and shared by the date window conditions."""
    return activity.withColumns(
        {
            "days_ago": datediff(to_date_column(as_of), "day"),
            "months_ago": calendar_months_between(as_of, "day"),
        }
    )


def _quarter_sum_specs() -> dict[str, tuple[str, Column]]:
    days_ago = col("days_ago")
    months_ago = col("months_ago")
    return {
        "gmv_30d": ("gmv", days_ago < 30),
        "orders_30d": ("order_rows", days_ago < 30),
        "orders_90d": ("order_rows", days_ago < 90),
        "orders_first_month": ("order_rows", months_ago == 2),
        "orders_last_month": ("order_rows", months_ago == 0),
    }


def _monthly_sum_specs(measure: str) -> dict[str, tuple[str, Column]]:
    return {
        f"{measure}_{lag}_months_ago": (measure, col("months_ago") == lag)
        for lag in reversed(range(TREND_MONTHS))
    }


def _join_seller_metrics(
    sellers: DataFrame, metrics: DataFrame, keys: list[str]
) -> DataFrame:
    """Left join `metrics` to sellers, filling missing or null metrics with 0."""
    return sellers.join(metrics, keys, "left").fillna(
        0, [name for name in metrics.columns if name not in keys]
    )


def _with_event_features(
    sellers: DataFrame, activity: DataFrame, keys: list[str], as_of: DateLike
) -> DataFrame:
    days_ago = col("days_ago")
    monthly_gmv = _monthly_sum_specs("gmv")
    monthly_orders = _monthly_sum_specs("order_rows")
    sum_specs = {
        **_quarter_sum_specs(),
        **monthly_gmv,
        **monthly_orders,
        "gmv_prev30": ("gmv", days_ago.between(30, 59)),
        "gmv_90d": ("gmv", days_ago < 90),
        "returns_90d": ("return_rows", days_ago < 90),
        "quality_returns_90d": ("quality_returns", days_ago < 90),
    }
    # Look back six months for orders and 90 days for returns; each predicate is pushed down to its source scan.
    lookback_activity = activity.filter(
        in_trailing_months("day", as_of, TREND_MONTHS)
    ).filter((col("order_rows") > 0) | in_trailing_days("day", as_of, 90))
    recent_gmv = col("gmv_30d")
    previous_gmv = col("gmv_prev30")
    derived_features = {
        "gmv_60d": recent_gmv + previous_gmv,
        "gmv_mom_change": when(
            previous_gmv > 0, percent(recent_gmv - previous_gmv, previous_gmv)
        ).otherwise(0.0),
        "gmv_trend_slope": trend_slope(list(monthly_gmv)),
        "order_trend_slope": trend_slope(list(monthly_orders)),
        "return_rate": percent("returns_90d", "orders_90d", default=0),
        "quality_return_pct": percent("quality_returns_90d", "returns_90d", default=0),
        "account_tenure_days": coalesce(
            datediff(to_date_column(as_of), "join_date"), lit(0)
        ),
    }
    seller_metrics = _join_seller_metrics(
        sellers,
        compute_conditional_sums(
            _with_recency_columns(lookback_activity, as_of), keys, sum_specs
        ),
        keys,
    )
    return seller_metrics.withColumns(derived_features).drop(
        *monthly_gmv, *monthly_orders
    )


def with_event_features(
    sellers: DataFrame, activity: DataFrame, cutoff: date | None
) -> DataFrame:
    """Add the cutoff-dependent features: activity, momentum, trend, returns and tenure."""
    return _with_event_features(sellers, activity, ["seller_id"], cutoff)


def with_snapshot_features(sellers: DataFrame, listings: DataFrame) -> DataFrame:
    """Add pricing and account tier features, which have no history and are the same at every cutoff."""
    pricing = (
        listings.withColumn("gap_pct", listing_gap_pct())
        .groupBy("seller_id")
        .agg(
            count("*").alias("catalogue_size"),
            percent(count_if(is_above_competitor()), count("*")).alias(
                "price_above_competitor_pct"
            ),
            safe_divide(F.sum("gap_pct"), count("gap_pct")).alias("avg_price_gap_pct"),
        )
    )
    tier_indicators = {
        f"is_{tier.lower()}": col("account_tier").eqNullSafe(tier).cast("int")
        for tier in ACCOUNT_TIERS
    }
    return _join_seller_metrics(sellers, pricing, ["seller_id"]).withColumns(
        tier_indicators
    )


def build_feature_matrix(market: Marketplace, cutoff: date) -> DataFrame:
    """Return one row per seller with its master data, all `FEATURES` and the underlying counts."""
    event_features = with_event_features(
        market.sellers, build_seller_activity(market.orders, market.returns), cutoff
    )
    return with_snapshot_features(event_features, market.listings)


def compute_quarter_activity(
    sellers: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Compute a subset of the `build_feature_matrix` columns using only the last quarter of orders."""
    recent_activity = orders_to_activity(orders).filter(
        in_trailing_months("day", cutoff, 3) | in_trailing_days("day", cutoff, 90)
    )
    return _join_seller_metrics(
        sellers,
        compute_conditional_sums(
            _with_recency_columns(recent_activity, cutoff),
            ["seller_id"],
            _quarter_sum_specs(),
        ),
        ["seller_id"],
    )


def churn_label() -> Column:
    """Return 1 for a seller who eventually churns, else 0. This is the target; never use it as a feature."""
    return col("is_active").eqNullSafe(0).cast("int")


def select_active_cohort(
    features: DataFrame, order_count_col: str = "orders_90d"
) -> DataFrame:
    """Select sellers active at the cutoff (`order_count_col` > 0) and add their `label`.

    Excluding sellers who have already churned limits the positives to those an early warning can still help retain.
    """
    return features.filter(col(order_count_col) > 0).withColumn("label", churn_label())


def build_feature_history(
    sellers: DataFrame, activity: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute event features per seller and cutoff (`as_of`) in a single pass over the logs.

    Activity is pre-aggregated into date buckets split at window and month boundaries. Only these subtotals,
    a few per seller and month, are replicated for the cutoffs whose lookback includes them.
    """
    cutoffs = sorted(set(cutoffs))
    window_starts = sorted(
        {cutoff + timedelta(1 - days) for cutoff in cutoffs for days in (0, 30, 60, 90)}
    )
    bucket_start = greatest(
        month_start("day"), _latest_date_on_or_before(col("day"), window_starts)
    )
    lookback_activity = activity.filter(
        col("day").between(month_start(cutoffs[0], 1 - TREND_MONTHS), cutoffs[-1])
    )
    subtotals = sum_by_keys(
        lookback_activity.withColumn("day", bucket_start), ["seller_id", "day"]
    )

    exploded_cutoffs = explode(lit(cutoffs))
    # Repartition by seller first so the exploded rows are aggregated without another shuffle.
    exploded_subtotals = subtotals.repartition("seller_id").withColumn(
        "as_of", exploded_cutoffs
    )
    return _with_event_features(
        sellers.withColumn("as_of", exploded_cutoffs),
        exploded_subtotals,
        ["seller_id", "as_of"],
        "as_of",
    )


def label_next_quarter_inactivity(
    history: DataFrame, orders: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Label `build_feature_history` rows 1 if the seller has no orders in the calendar quarter after `as_of`, else 0."""

    def next_quarter_start(day: DateLike, quarters: int = 1) -> Column:
        return add_months(trunc(to_date_column(day), "quarter"), 3 * quarters)

    order_date = col("order_date")
    label_period_orders = orders.filter(
        (order_date >= next_quarter_start(min(cutoffs)))
        & (order_date < next_quarter_start(max(cutoffs), 2))
    )
    active_quarters = label_period_orders.select(
        "seller_id",
        trunc(order_date, "quarter").alias("quarter"),
        lit(0).alias("label"),
    ).distinct()
    unlabelled = history.drop("label").withColumn(
        "quarter", next_quarter_start("as_of")
    )
    return (
        unlabelled.join(active_quarters, ["seller_id", "quarter"], "left")
        .drop("quarter")
        .fillna(1, ["label"])
    )


def _latest_date_on_or_before(day: Column, sorted_dates: Sequence[date]) -> Column:
    """Build a binary search expression for the latest date on or before `day`; null if there is none."""
    mid = len(sorted_dates) // 2
    if mid == 0:
        return when(day >= sorted_dates[0], sorted_dates[0])
    return when(
        day >= sorted_dates[mid], _latest_date_on_or_before(day, sorted_dates[mid:])
    ).otherwise(_latest_date_on_or_before(day, sorted_dates[:mid]))
