"""DuckDB reference queries that compute the expected dashboard datasets."""

from stallwatch.plans.reports_sql import CATEGORY_PRICES, SELLER_RETURN_RATES
from stallwatch.plans.scoring_sql import SELLER_RISK_SCORES
from stallwatch.plans.shared_sql import (
    ANCHOR_DATE_SQL,
    SCORES_AT_CUTOFF,
    rounded_division_sql,
)

_IN_CATEGORIES = (
    "(coalesce(len(categories), 0) = 0 OR list_contains(categories, category))"
)
_IN_TIERS = "(coalesce(len(risk_tiers), 0) = 0 OR list_contains(risk_tiers, risk_tier))"
_SELECTED = f"SELECT * FROM dashboard_filters JOIN ({SCORES_AT_CUTOFF}) ON {_IN_CATEGORIES} AND {_IN_TIERS}"
_SELECTED_PRICES = (
    f"SELECT * FROM dashboard_filters JOIN ({CATEGORY_PRICES}) ON {_IN_CATEGORIES}"
)

ENRICH_SCORES = f"SELECT s.*, city, account_tier FROM ({SELLER_RISK_SCORES}) s JOIN sellers USING (seller_id)"

FILTER_OPTIONS = (
    f"SELECT DISTINCT category FROM ({SCORES_AT_CUTOFF}) WHERE category IS NOT NULL"
)

RISK_MAP = f"""
SELECT filter_id, seller_id, s.category, city, account_tier, gmv_30d, orders_30d, return_rate,
       churn_probability, s.risk_tier
FROM ({_SELECTED}) s JOIN ({SELLER_RISK_SCORES}) USING (seller_id)
"""

PORTFOLIO_KPIS = f"""
SELECT *, coalesce(100 * gmv_at_risk / nullif(gmv_30d, 0), 0) AS pct_at_risk
FROM (
    SELECT filter_id, count(seller_id) AS seller_count, coalesce(sum(recent_gmv), 0)::DOUBLE AS gmv_30d,
           count(*) FILTER (risk_tier = 'High') AS high_sellers,
           coalesce(sum(recent_gmv) FILTER (risk_tier = 'High'), 0)::DOUBLE AS gmv_at_risk
    FROM dashboard_filters LEFT JOIN ({_SELECTED}) USING (filter_id)
    GROUP BY filter_id
)
"""

TIER_DISTRIBUTION = f"""
SELECT filter_id, risk_tier, tier_order, count(seller_id) AS seller_count,
       coalesce(100 * count(seller_id) / nullif(sum(count(seller_id)) OVER (PARTITION BY filter_id), 0), 0) AS share_pct
FROM (
    SELECT filter_id, unnest(['High', 'Medium', 'Low']) AS risk_tier, unnest([1, 2, 3]) AS tier_order
    FROM dashboard_filters
)
LEFT JOIN ({_SELECTED}) USING (filter_id, risk_tier)
GROUP BY filter_id, risk_tier, tier_order
"""

TOP_AT_RISK_SELLERS = f"""
SELECT filter_id,
       (row_number() OVER (PARTITION BY filter_id ORDER BY recent_gmv DESC, p DESC, seller_id))::INT AS gmv_rank,
       seller_id, category, recent_gmv::DOUBLE AS gmv_30d, p::DOUBLE AS churn_probability, risk_tier
FROM ({_SELECTED}) WHERE risk_tier <> 'Low' QUALIFY gmv_rank <= 10
"""

PROBABILITY_HISTOGRAM = f"""
SELECT bin, risk_tier, (bin - 1) / 25 AS bin_low, bin / 25 AS bin_high, count(*) AS seller_count
FROM (SELECT least((p * 10000)::INT // 400 + 1, 25) AS bin, risk_tier FROM ({SCORES_AT_CUTOFF}))
GROUP BY bin, risk_tier
"""

ACTION_WORKLOAD = f"SELECT recommended_action, count(*) AS seller_count FROM ({SELLER_RISK_SCORES}) GROUP BY 1"

WATCHLIST = f"""
SELECT row_number() OVER (ORDER BY churn_probability DESC, seller_id) AS list_position, * EXCLUDE (orders_30d)
FROM ({SELLER_RISK_SCORES}) WHERE risk_tier <> 'Low'
"""

REVENUE_AT_RISK_BY_CATEGORY = f"""
WITH scored AS (SELECT * FROM ({SCORES_AT_CUTOFF}) WHERE category IS NOT NULL)
SELECT category, 'Total GMV' AS series, sum(recent_gmv)::DOUBLE AS gmv FROM scored GROUP BY 1
UNION ALL
SELECT category, 'At-risk (High) GMV', coalesce(sum(recent_gmv) FILTER (risk_tier = 'High'), 0) FROM scored GROUP BY 1
"""

GMV_MOMENTUM = f"""
SELECT strftime({ANCHOR_DATE_SQL} - to_months(back::INT), '%Y-%m') AS order_month, category,
       coalesce(sum(gmv) FILTER (age = back), 0)::DOUBLE AS gmv
FROM (
    SELECT s.category, gmv, date_diff('month', order_date, {ANCHOR_DATE_SQL}) AS age, unnest(range(6)) AS back
    FROM ({SCORES_AT_CUTOFF}) s JOIN seller_orders USING (seller_id)
)
WHERE category IS NOT NULL AND age < 6
GROUP BY back, category
"""

GMV_BY_ACCOUNT_TIER = f"""
SELECT account_tier, tier_order, coalesce(sum(recent_gmv), 0)::DOUBLE AS gmv_30d
FROM (VALUES ('Gold', 1), ('Silver', 2), ('Bronze', 3)) t(account_tier, tier_order)
LEFT JOIN ({SCORES_AT_CUTOFF}) USING (account_tier)
GROUP BY 1, 2
"""

RETURN_REASON_MIX = f"""
SELECT return_reason, count(*) AS return_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM order_returns SEMI JOIN ({SCORES_AT_CUTOFF}) USING (seller_id)
WHERE return_reason IS NOT NULL
GROUP BY return_reason
"""

CATEGORY_RETURN_RATE = f"""
SELECT *, {rounded_division_sql("100 * total_returns", "total_orders", 1, half_even=True)} AS return_rate
FROM (
    SELECT category, sum(total_orders)::BIGINT AS total_orders, sum(total_returns)::BIGINT AS total_returns
    FROM ({SELLER_RETURN_RATES}) SEMI JOIN ({SCORES_AT_CUTOFF}) USING (seller_id)
    WHERE category IS NOT NULL
    GROUP BY category
)
"""

PRICE_COMPARISON = f"""
SELECT filter_id, category, unnest(['Avg seller listed price', 'Competitor median price']) AS series,
       unnest([avg_listed_price, median_competitor_price]) AS price
FROM ({_SELECTED_PRICES})
"""

PRICE_GAP_DIRECTION = f"""
SELECT filter_id, category, price_gap_pct,
       CASE WHEN price_gap_pct >= 0 THEN 'Above competitor' ELSE 'Below competitor' END AS direction,
       (row_number() OVER (PARTITION BY filter_id ORDER BY price_gap_pct NULLS LAST, category))::INT AS gap_rank
FROM ({_SELECTED_PRICES})
"""

DATASETS = {
    "filter_options": FILTER_OPTIONS,
    "risk_map": RISK_MAP,
    "portfolio_kpis": PORTFOLIO_KPIS,
    "tier_distribution": TIER_DISTRIBUTION,
    "top_at_risk_sellers": TOP_AT_RISK_SELLERS,
    "probability_histogram": PROBABILITY_HISTOGRAM,
    "action_workload": ACTION_WORKLOAD,
    "watchlist": WATCHLIST,
    "revenue_at_risk_by_category": REVENUE_AT_RISK_BY_CATEGORY,
    "gmv_momentum": GMV_MOMENTUM,
    "gmv_by_account_tier": GMV_BY_ACCOUNT_TIER,
    "return_reason_mix": RETURN_REASON_MIX,
    "category_return_rate": CATEGORY_RETURN_RATE,
    "price_comparison": PRICE_COMPARISON,
    "price_gap_direction": PRICE_GAP_DIRECTION,
}

DASHBOARD_REFRESH = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(*) AS row_count FROM ({query})"
    for name, query in DATASETS.items()
)
