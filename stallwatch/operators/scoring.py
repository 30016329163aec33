"""Map churn probabilities to a risk tier and a recommended action for each seller."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, col, count, count_if, lit, nanvl, when

from stallwatch.functions.numbers import rounded_ratio, total
from stallwatch.operators.features import build_feature_matrix, select_active_cohort
from stallwatch.sources.tables import Marketplace

# Risk tiers, highest first, and their probability thresholds.
RISK_TIERS = ("High", "Medium", "Low")
HIGH, MEDIUM, LOW = RISK_TIERS
UNSCORED = "Unscored"
HIGH_RISK_THRESHOLD = 0.7
MEDIUM_RISK_THRESHOLD = 0.4

# Recommended actions, and the percentage thresholds for attributing risk to returns or pricing.
NO_ACTION = "No action needed"
MONITOR = "Monitor closely"
QUALITY_AUDIT = "Quality audit + account review"
ENGAGEMENT_CALL = "Engagement call + growth incentive"
PRICING_REVIEW = "Pricing strategy review"
RETURN_RATE_THRESHOLD = 20
OVERPRICED_SHARE_THRESHOLD = 50

PROBABILITY_DECIMALS = 4

SCORES_SCHEMA = (
    "seller_id string, category string, gmv_30d decimal(28,2), orders_30d bigint, return_rate double, "
    "churn_probability double, risk_tier string, recommended_action string"
)


def risk_tier(probability: Column) -> Column:
    """Map a probability to a risk tier: High if > 0.7, Medium if >= 0.4, otherwise Low."""
    return (
        when(probability > HIGH_RISK_THRESHOLD, HIGH)
        .when(probability >= MEDIUM_RISK_THRESHOLD, MEDIUM)
        .otherwise(LOW)
    )


def is_high_risk() -> Column:
    """Return whether a scored seller is in the High risk tier."""
    return col("risk_tier") == HIGH


def recommended_action() -> Column:
    """Choose an action by risk tier. For High risk, check returns first, then declining sales, then pricing."""
    needs_pricing_review = (col("gmv_trend_slope") >= 0) & (
        col("price_above_competitor_pct") > OVERPRICED_SHARE_THRESHOLD
    )
    high_risk_action = (
        when(col("return_rate") >= RETURN_RATE_THRESHOLD, QUALITY_AUDIT)
        .when(needs_pricing_review, PRICING_REVIEW)
        .otherwise(ENGAGEMENT_CALL)
    )
    return (
        when(is_high_risk(), high_risk_action)
        .when(col("risk_tier") == MEDIUM, MONITOR)
        .otherwise(NO_ACTION)
    )


def with_risk_tiers(scores: DataFrame) -> DataFrame:
    """Round `churn_probability` to its published precision and derive `risk_tier` from the rounded value."""
    # Spark orders NaN above every number, which would put a missing probability in the High tier.
    probability = bround(
        nanvl(col("churn_probability").cast("double"), lit(None)), PROBABILITY_DECIMALS
    )
    return scores.withColumn("churn_probability", probability).withColumn(
        "risk_tier", risk_tier(col("churn_probability"))
    )


def with_decline_score(features: DataFrame) -> DataFrame:
    """Add a heuristic score and risk tier based on each seller's decline in orders over the quarter.

    With j orders in the first month and m in the last, the score is j / (j + m + 1). It is a baseline for
    the model and lets downstream stages run before one is trained.
    """
    first_month_orders = col("orders_first_month")
    last_month_orders = col("orders_last_month")
    score = rounded_ratio(
        first_month_orders,
        first_month_orders + last_month_orders + 1,
        PROBABILITY_DECIMALS,
        half_even=True,
    )
    return with_risk_tiers(features.withColumn("churn_probability", score))


def with_probabilities(
    cohort: DataFrame, probabilities: DataFrame | None = None
) -> DataFrame:
    """Add `churn_probability` and `risk_tier` to a cohort's features.

    `probabilities` has one `churn_probability` per `seller_id`, from any model; unmatched sellers are
    dropped. If it is None, fall back to the decline score.
    """
    if probabilities is None:
        return with_decline_score(cohort)
    return with_risk_tiers(
        cohort.join(probabilities.select("seller_id", "churn_probability"), "seller_id")
    )


def published_return_rate() -> Column:
    """Round the return rate to one decimal place for the published scores."""
    return bround("return_rate", 1).alias("return_rate")


def format_published_scores(scored_features: DataFrame) -> DataFrame:
    """Project scored sellers to `SCORES_SCHEMA`. Actions are derived from the unrounded features."""
    return scored_features.select(
        "seller_id",
        "category",
        "gmv_30d",
        "orders_30d",
        published_return_rate(),
        "churn_probability",
        "risk_tier",
        recommended_action().alias("recommended_action"),
    )


def compute_risk_scores(
    market: Marketplace, cutoff: date, probabilities: DataFrame | None = None
) -> DataFrame:
    """Compute each active seller's risk tier and recommended action using `with_probabilities`."""
    return format_published_scores(
        with_probabilities(
            select_active_cohort(build_feature_matrix(market, cutoff)), probabilities
        )
    )


def summarise_risk(scores: DataFrame) -> DataFrame:
    """Return one row with seller counts per tier, plus the High tier's 30-day GMV and actual churn count."""
    return scores.agg(
        *(
            count_if(col("risk_tier") == tier).alias(f"{tier.lower()}_sellers")
            for tier in RISK_TIERS
        ),
        count("*").alias("scored_sellers"),
        total("gmv_30d", is_high_risk()).alias("gmv_at_risk"),
        count_if(is_high_risk() & (col("label") == 1)).alias("high_churned"),
    )


def compute_tier_migration(
    sellers: DataFrame, scores_before: DataFrame, scores_after: DataFrame
) -> DataFrame:
    """Aggregate seller count and GMV for each risk tier transition between two sets of scores."""
    from_tiers = scores_before.select(
        "seller_id", col("risk_tier").alias("from_tier"), col("gmv_30d").alias("before")
    )
    to_tiers = scores_after.select(
        "seller_id", col("risk_tier").alias("to_tier"), col("gmv_30d").alias("after")
    )
    return (
        sellers.join(from_tiers, "seller_id", "left")
        .join(to_tiers, "seller_id", "left")
        .fillna(UNSCORED, ["from_tier", "to_tier"])
        .groupBy("from_tier", "to_tier")
        .agg(
            count("*").alias("seller_count"),
            total("before").alias("gmv_30d_before"),
            total("after").alias("gmv_30d_after"),
        )
    )
