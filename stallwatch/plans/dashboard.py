"""Jobs that build the dashboard datasets, either in a full refresh or individually.

`scores` are the published scores, as returned by `churn_risk_run` or loaded by `read_scores`. When omitted, all jobs
except `filtered_model_dashboard` fall back to the decline score. `categories` and `risk_tiers` filter the scored
sellers and override the saved filters; an empty sequence matches all values.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from stallwatch.ml.model import Boosting
from stallwatch.operators import features, portfolio, reports, scoring
from stallwatch.operators.features import DEFAULT_CUTOFF
from stallwatch.operators.portfolio import ReportTables
from stallwatch.operators.reshape import (
    create_literal_table,
    cast_decimals_to_double,
    union_all,
)
from stallwatch.operators.selections import apply_filters, select_sellers
from stallwatch.plans.churn_model import churn_risk_run
from stallwatch.plans.scoring import build_labelled_scores, read_scores
from stallwatch.sources.outputs import Outputs
from stallwatch.sources.schemas import MONEY_SUM
from stallwatch.sources.tables import (
    Marketplace,
    has_table,
    read_marketplace,
    read_table,
    read_tables,
)
from stallwatch.workspace import run_concurrently, staged

Names = Sequence[str]
Views = Mapping[str, Callable[[], DataFrame]]

# The columns of each view that `filtered_model_dashboard` returns as item, detail and value.
_HEADLINE_COLUMNS = {
    "risk_map": ("seller_id", "risk_tier", "churn_probability"),
    "watchlist": ("seller_id", "recommended_action", "list_position"),
    "probability_histogram": ("bin", "risk_tier", "seller_count"),
    "action_workload": ("recommended_action", None, "seller_count"),
    "gmv_momentum": ("category", "order_month", "gmv"),
    "revenue_at_risk_by_category": ("category", "series", "gmv"),
    "gmv_by_account_tier": ("account_tier", None, "gmv_30d"),
    "return_reason_mix": ("return_reason", None, "return_count"),
    "category_return_rate": ("category", None, "return_rate"),
}


def _build_views(
    market: Marketplace,
    scores: DataFrame,
    filters: DataFrame,
    selected: DataFrame,
    report_tables: ReportTables | None,
) -> Views:
    """Return builders for the 14 views. Six apply `filters`; the rest use `selected`, per `filter_id` if present."""
    return_rates, pricing, monthly_trend = report_tables or ReportTables(
        reports.compute_return_rates(market.sellers, market.orders, market.returns),
        staged(reports.compute_category_mean_prices(market.listings)),
        reports.build_monthly_trend(market.orders, reports.anchor_date(market.orders)),
    )
    group_cols = ["filter_id"] if "filter_id" in selected.columns else []
    selected_with_all_filters = (
        union_all([selected, filters.select(*group_cols)]) if group_cols else selected
    )
    return {
        "category_return_rate": lambda: portfolio.compute_category_return_rate(
            selected, return_rates, group_cols
        ),
        "return_reason_mix": lambda: portfolio.compute_return_reason_mix(
            selected, market.returns, group_cols
        ),
        "price_comparison": lambda: portfolio.price_comparison(
            pricing, market.listings, filters
        ),
        "price_gap_direction": lambda: portfolio.classify_price_gaps(pricing, filters),
        "watchlist": lambda: portfolio.watchlist(selected, group_cols),
        "gmv_momentum": lambda: portfolio.gmv_momentum(
            selected, monthly_trend, group_cols
        ),
        "revenue_at_risk_by_category": lambda: portfolio.compute_revenue_at_risk(
            selected, group_cols
        ),
        "gmv_by_account_tier": lambda: portfolio.gmv_by_account_tier(
            selected_with_all_filters, group_cols
        ),
        "top_at_risk_sellers": lambda: portfolio.get_top_at_risk_sellers(
            scores, filters
        ),
        "risk_map": lambda: portfolio.risk_map(scores, filters),
        "tier_distribution": lambda: portfolio.compute_tier_distribution(
            scores, filters
        ),
        "probability_histogram": lambda: portfolio.compute_probability_histogram(
            selected, group_cols
        ),
        "action_workload": lambda: portfolio.count_sellers_by_action(
            selected, group_cols
        ),
        "portfolio_kpis": lambda: portfolio.compute_kpis(scores, filters),
    }


def _write_views(outputs: Outputs, views: Views) -> dict[str, DataFrame]:
    def write_view(name: str) -> DataFrame:
        return outputs.write_parquet(name, cast_decimals_to_double(views[name]()))

    return dict(zip(views, run_concurrently(outputs.spark, write_view, views)))


def _enrich_published_scores(scores: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add city and account tier to published scores, casting GMV back to decimal so that sums are exact."""
    return portfolio.enrich_scores(
        scores.withColumn("gmv_30d", col("gmv_30d").cast(MONEY_SUM)), sellers
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scores: DataFrame | None = None,
    report_tables: ReportTables | None = None,
    categories: Names = (),
    risk_tiers: Names = (),
) -> DataFrame:
    """Overwrite all 15 datasets from the same scores and reports, and return the row count of each.

    Scores and reports are computed from the source tables when not provided.
    """
    market = read_marketplace(spark, data_dir)
    filters = _resolve_filters(spark, data_dir, categories, risk_tiers)
    scores = staged(
        _enrich_published_scores(
            _get_or_compute_scores(spark, data_dir, scores), market.sellers
        )
    )
    views = _build_views(
        market,
        scores,
        filters,
        select_sellers(scores, categories, risk_tiers),
        report_tables,
    )
    datasets = _write_views(
        Outputs(spark, output_dir),
        {**views, "filter_options": lambda: portfolio.filter_options(scores)},
    )
    row_count = count("*").alias("row_count")
    return union_all(
        df.agg(lit(name).alias("dataset"), row_count) for name, df in datasets.items()
    )


def filtered_model_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scores: DataFrame | None = None,
    report_tables: ReportTables | None = None,
    categories: Names = (),
    risk_tiers: Names = (),
    settings: Boosting | None = None,
) -> DataFrame:
    """Overwrite all 14 views for every filter using the churn model's scores, and return their headline metrics.

    If `scores` is omitted, `churn_risk_run` runs first and writes to the `churn` subdirectory.
    """
    outputs = Outputs(spark, output_dir)
    if scores is None:
        churn_risk_run(spark, data_dir, outputs.path("churn"), settings=settings)
        scores = read_scores(spark, outputs.path("churn"))
    market = read_marketplace(spark, data_dir)
    filters = _resolve_filters(spark, data_dir, categories, risk_tiers)
    scores = staged(_enrich_published_scores(scores, market.sellers))
    datasets = _write_views(
        outputs,
        _build_views(
            market, scores, filters, apply_filters(scores, filters), report_tables
        ),
    )
    return union_all(
        datasets[name].select(
            "filter_id",
            lit(name).alias("dataset"),
            col(item_col).cast("string").alias("item"),
            (col(detail_col) if detail_col else lit("")).alias("detail"),
            col(value_col).cast("double").alias("value"),
        )
        for name, (item_col, detail_col, value_col) in _HEADLINE_COLUMNS.items()
    )


def _resolve_filters(
    spark: SparkSession, data_dir: str, categories: Names = (), risk_tiers: Names = ()
) -> DataFrame:
    """Build a single filter from `categories` and `risk_tiers`. If both are empty, prefer any saved filters."""
    if not (categories or risk_tiers) and has_table(
        spark, data_dir, "dashboard_filters"
    ):
        return read_table(spark, data_dir, "dashboard_filters")
    filter_values = {"categories": categories, "risk_tiers": risk_tiers}
    filter_cols = {
        name: lit(list(values)).cast("array<string>")
        for name, values in filter_values.items()
    }
    return create_literal_table(
        spark, [{"filter_id": lit(1).cast("long"), **filter_cols}]
    )


def _load_tiered_sellers(
    spark: SparkSession, data_dir: str, scores: DataFrame | None
) -> DataFrame:
    """Load scored sellers with risk tier, recent GMV and master data. The fallback decline score reads only orders."""
    if scores is None:
        return build_labelled_scores(spark, data_dir)
    return _enrich_published_scores(scores, read_table(spark, data_dir, "sellers"))


def _get_or_compute_scores(
    spark: SparkSession, data_dir: str, scores: DataFrame | None
) -> DataFrame:
    return (
        scoring.compute_risk_scores(read_marketplace(spark, data_dir), DEFAULT_CUTOFF)
        if scores is None
        else scores
    )


def enrich_scores(
    spark: SparkSession,
    data_dir: str,
    categories: Names = (),
    risk_tiers: Names = (),
    scores: DataFrame | None = None,
) -> DataFrame:
    """Return the selected sellers' scores with city and account tier, the base table for every dashboard tab."""
    selected = select_sellers(
        _get_or_compute_scores(spark, data_dir, scores), categories, risk_tiers
    )
    return cast_decimals_to_double(
        portfolio.enrich_scores(selected, read_table(spark, data_dir, "sellers"))
    )


def filter_options(
    spark: SparkSession, data_dir: str, scores: DataFrame | None = None
) -> DataFrame:
    """List the categories available as filter options."""
    return portfolio.filter_options(_load_tiered_sellers(spark, data_dir, scores))


def risk_map(
    spark: SparkSession, data_dir: str, scores: DataFrame | None = None
) -> DataFrame:
    """Return the sellers matching each saved filter for the plot of GMV against return rate."""
    sellers, orders, returns = read_tables(
        spark, data_dir, "sellers", "seller_orders", "order_returns"
    )
    if scores is None:
        seller_features = features.with_event_features(
            sellers, features.build_seller_activity(orders, returns), DEFAULT_CUTOFF
        )
        scored = scoring.with_decline_score(
            features.select_active_cohort(seller_features)
        )
        enriched_scores = scored.withColumn(
            "return_rate", scoring.published_return_rate()
        )
    else:
        enriched_scores = _enrich_published_scores(scores, sellers)
    return cast_decimals_to_double(
        portfolio.risk_map(enriched_scores, _resolve_filters(spark, data_dir))
    )


def portfolio_kpis(
    spark: SparkSession, data_dir: str, scores: DataFrame | None = None
) -> DataFrame:
    """Compute the portfolio KPIs for each saved filter."""
    return cast_decimals_to_double(
        portfolio.compute_kpis(
            _load_tiered_sellers(spark, data_dir, scores),
            _resolve_filters(spark, data_dir),
        )
    )


def tier_distribution(
    spark: SparkSession, data_dir: str, scores: DataFrame | None = None
) -> DataFrame:
    """Compute the count and percentage of sellers per risk tier for each saved filter."""
    return portfolio.compute_tier_distribution(
        _load_tiered_sellers(spark, data_dir, scores), _resolve_filters(spark, data_dir)
    )


def top_at_risk_sellers(
    spark: SparkSession, data_dir: str, scores: DataFrame | None = None
) -> DataFrame:
    """Return the top ten at-risk sellers by 30-day GMV for each saved filter."""
    return cast_decimals_to_double(
        portfolio.get_top_at_risk_sellers(
            _load_tiered_sellers(spark, data_dir, scores),
            _resolve_filters(spark, data_dir),
        )
    )


def probability_histogram(
    spark: SparkSession,
    data_dir: str,
    categories: Names = (),
    risk_tiers: Names = (),
    scores: DataFrame | None = None,
) -> DataFrame:
    """Compute a 25-bin histogram of churn probabilities by risk tier."""
    selected = select_sellers(
        _load_tiered_sellers(spark, data_dir, scores), categories, risk_tiers
    )
    return portfolio.compute_probability_histogram(selected)


def action_workload(
    spark: SparkSession,
    data_dir: str,
    categories: Names = (),
    risk_tiers: Names = (),
    scores: DataFrame | None = None,
) -> DataFrame:
    """Count sellers per recommended action, to plan staffing for interventions."""
    selected = select_sellers(
        _get_or_compute_scores(spark, data_dir, scores), categories, risk_tiers
    )
    return portfolio.count_sellers_by_action(selected)


def watchlist(
    spark: SparkSession,
    data_dir: str,
    categories: Names = (),
    risk_tiers: Names = (),
    scores: DataFrame | None = None,
) -> DataFrame:
    """List all High- and Medium-risk sellers with their recommended action, ranked by descending churn probability."""
    selected = select_sellers(
        _get_or_compute_scores(spark, data_dir, scores), categories, risk_tiers
    )
    return cast_decimals_to_double(portfolio.watchlist(selected))


def revenue_at_risk_by_category(
    spark: SparkSession,
    data_dir: str,
    categories: Names = (),
    risk_tiers: Names = (),
    scores: DataFrame | None = None,
) -> DataFrame:
    """Compute High-risk GMV and total GMV for each category."""
    selected = select_sellers(
        _load_tiered_sellers(spark, data_dir, scores), categories, risk_tiers
    )
    return cast_decimals_to_double(portfolio.compute_revenue_at_risk(selected))


def gmv_momentum(
    spark: SparkSession,
    data_dir: str,
    categories: Names = (),
    risk_tiers: Names = (),
    scores: DataFrame | None = None,
) -> DataFrame:
    """Compute the scored sellers' monthly GMV by category over the last six months."""
    selected = select_sellers(
        _load_tiered_sellers(spark, data_dir, scores), categories, risk_tiers
    )
    orders = read_table(spark, data_dir, "seller_orders")
    return cast_decimals_to_double(
        portfolio.gmv_momentum(
            selected, reports.build_monthly_trend(orders, reports.anchor_date(orders))
        )
    )


def gmv_by_account_tier(
    spark: SparkSession,
    data_dir: str,
    categories: Names = (),
    risk_tiers: Names = (),
    scores: DataFrame | None = None,
) -> DataFrame:
    """Sum the scored sellers' 30-day GMV by account tier."""
    selected = select_sellers(
        _load_tiered_sellers(spark, data_dir, scores), categories, risk_tiers
    )
    return cast_decimals_to_double(portfolio.gmv_by_account_tier(selected))


def return_reason_mix(
    spark: SparkSession,
    data_dir: str,
    categories: Names = (),
    risk_tiers: Names = (),
    scores: DataFrame | None = None,
) -> DataFrame:
    """Compute the distribution of return reasons for the scored sellers."""
    selected = select_sellers(
        _load_tiered_sellers(spark, data_dir, scores), categories, risk_tiers
    )
    return portfolio.compute_return_reason_mix(
        selected, read_table(spark, data_dir, "order_returns")
    )


def category_return_rate(
    spark: SparkSession,
    data_dir: str,
    categories: Names = (),
    risk_tiers: Names = (),
    scores: DataFrame | None = None,
) -> DataFrame:
    """Compute the scored sellers' lifetime return rate by category."""
    selected = select_sellers(
        _load_tiered_sellers(spark, data_dir, scores), categories, risk_tiers
    )
    return_rates = reports.compute_return_rates(
        *read_tables(spark, data_dir, "sellers", "seller_orders", "order_returns")
    )
    return portfolio.compute_category_return_rate(selected, return_rates)


def price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's mean listed price with the median competitor price, for each saved filter."""
    listings = read_table(spark, data_dir, "product_listings")
    return portfolio.price_comparison(
        reports.compute_category_mean_prices(listings),
        listings,
        _resolve_filters(spark, data_dir),
    )


def price_gap_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each category as priced above or below competitors, for each saved filter."""
    pricing = reports.compute_category_mean_prices(
        read_table(spark, data_dir, "product_listings")
    )
    return portfolio.classify_price_gaps(pricing, _resolve_filters(spark, data_dir))
