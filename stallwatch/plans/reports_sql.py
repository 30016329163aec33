"""DuckDB reference queries for the reporting jobs."""

from stallwatch.plans.shared_sql import ANCHOR_DATE_SQL, rounded_division_sql

SELLER_GMV_SUMMARY = f"""
WITH sums AS (
    SELECT seller_id,
           sum(gmv) FILTER ({ANCHOR_DATE_SQL} - order_date < 30) AS d30,
           sum(gmv) FILTER ({ANCHOR_DATE_SQL} - order_date < 60) AS d60,
           sum(gmv) FILTER ({ANCHOR_DATE_SQL} - order_date < 90) AS d90,
           count(*) FILTER ({ANCHOR_DATE_SQL} - order_date < 30) AS orders,
           sum(gmv) FILTER (date_diff('month', order_date, {ANCHOR_DATE_SQL}) = 0) AS cur,
           sum(gmv) FILTER (date_diff('month', order_date, {ANCHOR_DATE_SQL}) = 1) AS prev
    FROM seller_orders GROUP BY seller_id
)
SELECT seller_id, seller_name, category,
       coalesce(d30, 0)::DOUBLE AS gmv_last_30d,
       coalesce(d60, 0)::DOUBLE AS gmv_last_60d,
       coalesce(d90, 0)::DOUBLE AS gmv_last_90d,
       coalesce(orders, 0) AS orders_last_30d,
       coalesce(cur, 0)::DOUBLE AS gmv_cur_month,
       coalesce(prev, 0)::DOUBLE AS gmv_prev_month,
       CASE WHEN prev > 0 THEN {rounded_division_sql("10000 * (cur - prev)", "100 * prev", 1)} END AS gmv_mom_change_pct
FROM sellers LEFT JOIN sums USING (seller_id)
"""

SELLER_RETURN_RATES = f"""
SELECT s.seller_id, s.seller_name, s.category,
       count(DISTINCT o.order_id) AS total_orders,
       count(return_id) AS total_returns,
       {rounded_division_sql("100 * total_returns", "total_orders", 1)} AS return_rate_pct,
       count(*) FILTER (return_reason = 'quality issue') AS quality_returns,
       count(*) FILTER (return_reason = 'size issue') AS size_returns,
       count(*) FILTER (return_reason = 'damaged') AS damage_returns
FROM order_returns
RIGHT JOIN seller_orders o USING (order_id)
RIGHT JOIN sellers s ON s.seller_id = o.seller_id
GROUP BY 1, 2, 3
"""

CATEGORY_PRICES = f"""
SELECT category, num_listings,
       {rounded_division_sql("listed_cents", "100 * listed", 2)} AS avg_listed_price,
       {rounded_division_sql("rival_cents", "100 * rivals", 2)} AS avg_competitor_price,
       {rounded_division_sql("2 * listed_median", "200", 2, half_even=True)} AS median_listed_price,
       {rounded_division_sql("2 * rival_median", "200", 2, half_even=True)} AS median_competitor_price,
       {rounded_division_sql("100 * (listed_cents * rivals - rival_cents * listed)", "rival_cents * listed", 2)} AS price_gap_pct
FROM (
    SELECT category, count(*) AS num_listings, count(listed_price) AS listed, count(competitor_price) AS rivals,
           (100 * sum(listed_price))::HUGEINT AS listed_cents,
           (100 * sum(competitor_price))::HUGEINT AS rival_cents,
           median((100 * listed_price::DECIMAL(21, 2))::BIGINT) AS listed_median,
           median((100 * competitor_price::DECIMAL(21, 2))::BIGINT) AS rival_median
    FROM product_listings WHERE category IS NOT NULL GROUP BY category
)
"""

CATEGORY_PRICING_BENCHMARK = f"""
SELECT category, avg_listed_price, median_listed_price, avg_competitor_price, price_gap_pct, num_listings
FROM ({CATEGORY_PRICES})
"""

SELLER_MONTHLY_TREND = f"""
SELECT seller_id, strftime({ANCHOR_DATE_SQL} - INTERVAL 5 MONTH, '%Y-%m') AS first_month,
       {", ".join(f"coalesce(sum(gmv) FILTER (age = {6 - n}), 0)::DOUBLE AS gmv_month_{n}" for n in range(1, 7))}
FROM (SELECT *, date_diff('month', order_date, {ANCHOR_DATE_SQL}) AS age FROM seller_orders)
WHERE seller_id IS NOT NULL AND age < 6
GROUP BY seller_id
"""

SELLER_CATALOGUE_HEALTH = f"""
SELECT seller_id, seller_name, account_tier, coalesce(listings, 0) AS total_listings,
       {rounded_division_sql("100 * price_sum", "100 * prices", 2)} AS avg_listed_price,
       {rounded_division_sql("100 * above", "listings", 1)} AS pct_priced_above_competitor,
       {rounded_division_sql("100 * below", "listings", 1)} AS pct_priced_below_competitor
FROM sellers LEFT JOIN (
    SELECT seller_id, count(*) AS listings, sum(listed_price) AS price_sum, count(listed_price) AS prices,
           count(*) FILTER (listed_price > competitor_price) AS above,
           count(*) FILTER (listed_price < competitor_price) AS below
    FROM product_listings GROUP BY seller_id
) USING (seller_id)
"""

SELLER_REPORTS_RUN = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, {ANCHOR_DATE_SQL} AS anchor_date, count(*) AS row_count,
           coalesce(sum({control_column}), 0)::DOUBLE AS control_total
    FROM ({report_sql})
    """
    for name, control_column, report_sql in [
        ("seller_gmv_summary", "orders_last_30d", SELLER_GMV_SUMMARY),
        ("seller_return_rates", "total_returns", SELLER_RETURN_RATES),
        ("category_pricing_benchmark", "num_listings", CATEGORY_PRICING_BENCHMARK),
        ("seller_monthly_trend", "gmv_month_6", SELLER_MONTHLY_TREND),
        ("seller_catalogue_health", "total_listings", SELLER_CATALOGUE_HEALTH),
    ]
)

ANCHORED_SQL_REPORT = """
WITH quarter_orders AS (SELECT * FROM seller_orders WHERE DATE '2023-11-15' - order_date BETWEEN 0 AND 89),
quarter_returns AS (SELECT * FROM order_returns WHERE DATE '2023-11-15' - return_date BETWEEN 0 AND 89)
SELECT city, account_tier, count(*) AS seller_count, count(*) FILTER (orders > 0) AS trading_sellers,
       sum(orders)::BIGINT AS order_rows, coalesce(sum(amount), 0)::DOUBLE AS gmv,
       sum(returns)::BIGINT AS return_rows, sum(listed)::BIGINT AS listings
FROM (
    SELECT city, account_tier,
           (SELECT count(*) FROM quarter_orders WHERE seller_id = s.seller_id) AS orders,
           (SELECT sum(gmv) FROM quarter_orders WHERE seller_id = s.seller_id) AS amount,
           (SELECT count(*) FROM quarter_returns WHERE seller_id = s.seller_id) AS returns,
           (SELECT count(*) FROM product_listings WHERE seller_id = s.seller_id) AS listed
    FROM sellers s
)
GROUP BY city, account_tier
"""
