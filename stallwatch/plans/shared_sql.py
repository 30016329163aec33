"""SQL fragments shared by the DuckDB reference queries."""

from __future__ import annotations

ANCHOR_DATE_SQL = "(SELECT max(order_date) FROM seller_orders)"


def rounded_division_sql(
    numerator: str, denominator: str, scale: int, half_even: bool = False
) -> str:
    """Build an expression that divides two integers and rounds to `scale` decimal places using integer arithmetic."""
    dividend = f"(abs(({numerator})::HUGEINT) * {10**scale})"
    divisor = f"nullif(abs(({denominator})::HUGEINT), 0)"
    tie_carry = f"({dividend} // {divisor}) % 2" if half_even else "1"
    carry = f"CASE sign(2 * ({dividend} % {divisor}) - {divisor}) WHEN 1 THEN 1 WHEN 0 THEN {tie_carry} ELSE 0 END"
    return f"((sign({numerator}) * sign({denominator}) * ({dividend} // {divisor} + {carry}))::DOUBLE / {10**scale})"


def features_sql_at(cutoffs_sql: str) -> str:
    """Build a query for every seller's features at each `as_of` date returned by the `cutoffs_sql` subquery."""
    return f"""
WITH grid AS (SELECT * FROM sellers, ({cutoffs_sql})),
traded AS (
    SELECT seller_id, as_of,
           coalesce(sum(gmv) FILTER (as_of - order_date BETWEEN 0 AND 29), 0) AS gmv_30d,
           coalesce(sum(gmv) FILTER (as_of - order_date BETWEEN 0 AND 59), 0) AS gmv_60d,
           coalesce(sum(gmv) FILTER (as_of - order_date BETWEEN 0 AND 89), 0) AS gmv_90d,
           coalesce(sum(gmv) FILTER (as_of - order_date BETWEEN 30 AND 59), 0) AS gmv_prev30,
           count(*) FILTER (as_of - order_date BETWEEN 0 AND 29) AS orders_30d,
           count(*) FILTER (as_of - order_date BETWEEN 0 AND 89) AS orders_90d
    FROM grid LEFT JOIN seller_orders USING (seller_id)
    GROUP BY seller_id, as_of
), monthly AS (
    SELECT g.seller_id, as_of, x, coalesce(sum(gmv), 0) AS gmv, count(order_id) AS orders
    FROM (SELECT seller_id, as_of, unnest(range(6)) AS x FROM grid) g
    LEFT JOIN seller_orders o
      ON o.seller_id = g.seller_id AND order_date <= as_of
     AND date_trunc('month', order_date) = date_trunc('month', as_of) - to_months((5 - x)::INT)
    GROUP BY g.seller_id, as_of, x
), slopes AS (
    SELECT seller_id, as_of,
           (6 * sum(x::INT * gmv) - 15 * sum(gmv))::DOUBLE / 105 AS gmv_trend_slope,
           (6 * sum(x * orders) - 15 * sum(orders))::DOUBLE / 105 AS order_trend_slope
    FROM monthly GROUP BY seller_id, as_of
), returned AS (
    SELECT seller_id, as_of, count(*) AS returns, count(*) FILTER (return_reason = 'quality issue') AS quality
    FROM grid JOIN order_returns USING (seller_id)
    WHERE as_of - return_date BETWEEN 0 AND 89
    GROUP BY seller_id, as_of
), priced AS (
    SELECT seller_id, count(*) AS listings, count(*) FILTER (listed_price > competitor_price) AS above,
           avg(100 * (listed_price - competitor_price)::DOUBLE / nullif(competitor_price::DOUBLE, 0)) AS gap
    FROM product_listings GROUP BY seller_id
)
SELECT seller_id, as_of, category, (is_active = 0)::INT AS label,
       gmv_30d::DOUBLE AS gmv_30d, gmv_60d::DOUBLE AS gmv_60d, gmv_90d::DOUBLE AS gmv_90d,
       gmv_prev30::DOUBLE AS gmv_prev30,
       CASE WHEN traded.gmv_prev30 > 0
            THEN 100 * (traded.gmv_30d - traded.gmv_prev30)::DOUBLE / traded.gmv_prev30::DOUBLE
            ELSE 0 END AS gmv_mom_change,
       gmv_trend_slope, order_trend_slope, orders_30d, orders_90d,
       coalesce(returns, 0) AS returns_90d,
       coalesce(100 * returns / nullif(orders_90d, 0), 0) AS return_rate,
       coalesce(100 * quality / returns, 0) AS quality_return_pct,
       coalesce(100 * above / listings, 0) AS price_above_competitor_pct,
       coalesce(gap, 0) AS avg_price_gap_pct,
       coalesce(listings, 0) AS catalogue_size,
       coalesce(as_of - join_date, 0)::INT AS account_tenure_days,
       coalesce(account_tier = 'Gold', false)::INT AS is_gold,
       coalesce(account_tier = 'Silver', false)::INT AS is_silver,
       coalesce(account_tier = 'Bronze', false)::INT AS is_bronze
FROM grid
JOIN traded USING (seller_id, as_of)
JOIN slopes USING (seller_id, as_of)
LEFT JOIN returned USING (seller_id, as_of)
LEFT JOIN priced USING (seller_id)
"""


FEATURES_AT_CUTOFF = features_sql_at("SELECT DATE '2024-03-31' AS as_of")


def scores_sql_at(cutoff: str) -> str:
    """Build a query for the active seller cohort at a quarter-end `cutoff`, with decline score `p` and risk tier."""
    return f"""
SELECT *, CASE WHEN p > 0.7 THEN 'High' WHEN p >= 0.4 THEN 'Medium' ELSE 'Low' END AS risk_tier
FROM (
    SELECT *, is_active = 0 AS churned, {rounded_division_sql("j", "j + m + 1", 4, half_even=True)}::DECIMAL(5, 4) AS p
    FROM sellers JOIN (
        SELECT seller_id,
               count(*) FILTER (date_trunc('month', order_date) = date_trunc('quarter', DATE '{cutoff}')) AS j,
               count(*) FILTER (date_trunc('month', order_date) = date_trunc('month', DATE '{cutoff}')) AS m,
               coalesce(sum(gmv) FILTER (DATE '{cutoff}' - order_date BETWEEN 0 AND 29), 0) AS recent_gmv
        FROM seller_orders
        GROUP BY seller_id
        HAVING bool_or(DATE '{cutoff}' - order_date BETWEEN 0 AND 89)
    ) USING (seller_id)
)
"""


SCORES_AT_CUTOFF = scores_sql_at("2024-03-31")


def catalogue_after_changes_sql(condition: str) -> str:
    """Build a query for the listings snapshot after applying the upserts and deletes that match `condition`."""
    changes_sql = f"SELECT * FROM listing_changes WHERE change_type IN ('upsert', 'delete') AND {condition}"
    return f"""
SELECT *, NULL::BIGINT AS last_change_id FROM product_listings ANTI JOIN ({changes_sql}) USING (listing_id)
UNION ALL
SELECT listing_id, seller_id, product_name, category, listed_price, competitor_price, change_id
FROM ({changes_sql} QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY changed_at DESC, change_id DESC) = 1)
WHERE change_type = 'upsert'
"""
