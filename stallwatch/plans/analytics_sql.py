"""DuckDB reference queries for the audit and analytics jobs."""

from datetime import date, timedelta

from stallwatch.plans.shared_sql import ANCHOR_DATE_SQL, catalogue_after_changes_sql

DATASET_PROFILE = f"""
SELECT (SELECT count(*) FROM sellers) AS seller_rows,
       (SELECT count(*) FROM seller_orders) AS order_rows,
       (SELECT count(*) FROM order_returns) AS return_rows,
       (SELECT count(*) FROM product_listings) AS listing_rows,
       coalesce((SELECT count(*) FROM order_returns) / (SELECT nullif(count(*), 0) FROM seller_orders), 0)
           AS overall_return_rate,
       (SELECT count(*) FROM sellers WHERE is_active = 1) AS active_sellers,
       {ANCHOR_DATE_SQL} AS anchor_date
"""

_AUDITED_ROWS = {
    "sellers": "sellers t",
    "seller_orders": "seller_orders t LEFT JOIN sellers s ON s.seller_id = t.seller_id",
    "order_returns": "order_returns t LEFT JOIN sellers s ON s.seller_id = t.seller_id "
    "LEFT JOIN (SELECT DISTINCT * FROM seller_orders) o ON o.order_id = t.order_id",
    "product_listings": "product_listings t LEFT JOIN sellers s ON s.seller_id = t.seller_id",
}

INPUT_QUALITY_AUDIT = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS total_rows, "
    f"count(*) {failure_clause} AS failed_rows FROM {_AUDITED_ROWS[table]}"
    for table, check, failure_clause in [
        (
            "sellers",
            "odd_tier",
            "FILTER (coalesce(account_tier, '') NOT IN ('Gold', 'Silver', 'Bronze'))",
        ),
        ("seller_orders", "repeat", "- count(DISTINCT order_id)"),
        ("seller_orders", "no_date", "- count(order_date)"),
        ("seller_orders", "unknown_seller", "- count(s.seller_id)"),
        ("seller_orders", "other_category", "FILTER (t.category <> s.category)"),
        ("seller_orders", "bad_gmv", "FILTER (coalesce(gmv, 0) <= 0)"),
        ("seller_orders", "before_join", "FILTER (order_date < join_date)"),
        ("order_returns", "repeat", "- count(DISTINCT return_id)"),
        ("order_returns", "no_date", "- count(return_date)"),
        ("order_returns", "unknown_seller", "- count(s.seller_id)"),
        ("order_returns", "unknown_order", "- count(o.order_id)"),
        ("order_returns", "before_order", "FILTER (return_date < order_date)"),
        ("order_returns", "other_seller", "FILTER (t.seller_id <> o.seller_id)"),
        ("product_listings", "unknown_seller", "- count(s.seller_id)"),
        ("product_listings", "other_category", "FILTER (t.category <> s.category)"),
        (
            "product_listings",
            "bad_price",
            "- count(*) FILTER (listed_price > 0 AND competitor_price > 0)",
        ),
    ]
)

LABEL_SPELLING_VARIANTS = r"""
SELECT table_name, column_name, spelling, count(*) AS row_count,
       first_value(spelling) OVER alike AS usual_spelling, first_value(count(*)) OVER alike AS usual_row_count
FROM (
    SELECT 'sellers' AS table_name, 'category' AS column_name, category AS spelling FROM sellers
    UNION ALL SELECT 'sellers', 'city', city FROM sellers
    UNION ALL SELECT 'sellers', 'account_tier', account_tier FROM sellers
    UNION ALL SELECT 'seller_orders', 'category', category FROM seller_orders
    UNION ALL SELECT 'order_returns', 'return_reason', return_reason FROM order_returns
    UNION ALL SELECT 'product_listings', 'category', category FROM product_listings
)
GROUP BY table_name, column_name, spelling
WINDOW alike AS (
    PARTITION BY table_name, column_name, nfc_normalize(lower(trim(regexp_replace(spelling, '[\s\p{Z}]+', ' ', 'g'))))
    ORDER BY count(*) DESC, spelling
)
QUALIFY spelling <> usual_spelling
"""

COHORT_GATE_AUDIT = """
WITH gates AS (SELECT unnest([7, 14, 30, 60, 90]) AS gate_days),
judged AS (
    SELECT gate_days, seller_id, is_active = 0 AS left_us,
           bool_or(DATE '2024-03-31' - order_date BETWEEN 0 AND gate_days - 1) AS passes,
           bool_or(order_date <= '2024-03-31') AS earlier, bool_or(order_date > '2024-03-31') AS later
    FROM gates, (SELECT * FROM sellers JOIN seller_orders USING (seller_id))
    GROUP BY 1, 2, 3
)
SELECT gate_days, count(*) FILTER (passes) AS cohort_sellers, count(*) FILTER (passes AND left_us) AS churned,
       count(*) FILTER (passes AND left_us AND NOT later) AS already_gone,
       count(*) FILTER (left_us AND NOT passes AND earlier AND later) AS missed_churners
FROM gates LEFT JOIN judged USING (gate_days)
GROUP BY gate_days
"""

LATE_ARRIVAL_IMPACT = """
SELECT seller_id,
       count(*) FILTER (is_order AND known) AS orders_90d_known, count(*) FILTER (is_order) AS orders_90d_final,
       count(*) FILTER (NOT is_order AND known) AS returns_90d_known,
       count(*) FILTER (NOT is_order) AS returns_90d_final,
       coalesce(sum(gmv) FILTER (dated >= '2024-03-02' AND known), 0)::DOUBLE AS gmv_30d_known,
       coalesce(sum(gmv) FILTER (dated >= '2024-03-02'), 0)::DOUBLE AS gmv_30d_final,
       orders_90d_known = 0 AND orders_90d_final > 0 AS enters_cohort_late
FROM (
    SELECT seller_id, true AS is_order, order_date AS dated, gmv, recorded_at < '2024-04-01' AS known FROM seller_orders
    UNION ALL SELECT seller_id, false, return_date, NULL, recorded_at < '2024-04-01' FROM order_returns
) SEMI JOIN sellers USING (seller_id)
WHERE dated BETWEEN '2024-01-02' AND '2024-03-31'
GROUP BY seller_id
HAVING NOT bool_and(known)
"""

ORDER_FACTS_TABLE = """
SELECT order_id, o.seller_id, order_date, strftime(order_date, '%Y-%m') AS order_month, gmv,
       s.category AS seller_category, city, account_tier, coalesce(returns, 0) AS return_count,
       return_date AS first_return_date, return_reason AS first_return_reason,
       (return_date - order_date)::INT AS days_to_return
FROM (SELECT DISTINCT * FROM seller_orders) o
LEFT JOIN sellers s ON s.seller_id = o.seller_id
LEFT JOIN (
    SELECT order_id, return_date, return_reason, count(*) OVER (PARTITION BY order_id) AS returns
    FROM (SELECT DISTINCT * FROM order_returns)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY return_date NULLS LAST, return_id) = 1
) USING (order_id)
"""

RETURN_DELAY_PROFILE = """
SELECT strftime(order_date, '%Y-%m') AS order_month, category, count(*) AS order_count,
       count(delay) AS returned_orders, count(*) FILTER (delay <= 7) AS within_7d,
       count(*) FILTER (delay <= 14) AS within_14d, count(*) FILTER (delay <= 30) AS within_30d,
       coalesce(sum(amount), 0)::DOUBLE AS gmv,
       coalesce(sum(amount) FILTER (delay IS NOT NULL), 0)::DOUBLE AS returned_gmv,
       median(delay)::DOUBLE AS median_delay_days
FROM (
    SELECT o.order_id, order_date, category, gmv AS amount, min(return_date - order_date) AS delay
    FROM seller_orders o LEFT JOIN order_returns r ON r.order_id = o.order_id AND return_date >= order_date
    WHERE order_date IS NOT NULL AND category IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
GROUP BY 1, 2
"""

ROLLING_GMV_DAILY = """
WITH days AS (
    SELECT seller_id, order_date, coalesce(sum(gmv), 0) AS gmv, count(*) AS orders FROM seller_orders GROUP BY 1, 2
)
SELECT a.seller_id, a.order_date, any_value(a.gmv)::DOUBLE AS gmv_day,
       (sum(b.gmv) FILTER (a.order_date - b.order_date < 30))::DOUBLE AS gmv_30d,
       (sum(b.gmv) FILTER (a.order_date - b.order_date < 60))::DOUBLE AS gmv_60d,
       sum(b.gmv)::DOUBLE AS gmv_90d,
       (sum(b.orders) FILTER (a.order_date - b.order_date < 30))::BIGINT AS orders_30d
FROM days a JOIN days b ON a.seller_id = b.seller_id AND a.order_date - b.order_date BETWEEN 0 AND 89
GROUP BY 1, 2
"""

DECLINING_SELLERS = f"""
WITH series AS (
    SELECT seller_id, age, strftime({ANCHOR_DATE_SQL} - to_months(age::INT), '%Y-%m') AS month, coalesce(sum(gmv), 0) AS gmv
    FROM (SELECT seller_id, unnest(range(18)) AS age FROM (SELECT DISTINCT seller_id FROM seller_orders))
    LEFT JOIN (SELECT *, date_diff('month', order_date, {ANCHOR_DATE_SQL}) AS age FROM seller_orders) USING (seller_id, age)
    GROUP BY seller_id, age
), runs AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY seller_id ORDER BY age DESC) AS run
    FROM (
        SELECT *, coalesce(gmv >= lag(gmv) OVER (PARTITION BY seller_id ORDER BY age DESC), true) AS starts FROM series
    )
)
SELECT seller_id, min(month) AS peak_month, max(month) AS last_month, (count(*) - 1)::INT AS falls,
       arg_max(gmv, age)::DOUBLE AS peak_gmv, arg_min(gmv, age)::DOUBLE AS last_gmv, min(age) = 0 AS ongoing
FROM runs GROUP BY seller_id, run HAVING count(*) > 3
"""

JOIN_COHORT_RETENTION = """
SELECT join_month, strftime(order_date, '%Y-%m') AS order_month,
       date_diff('month', join_date, order_date)::INT AS months_since_join, cohort_sellers,
       count(DISTINCT seller_id) AS trading_sellers, 100 * trading_sellers / cohort_sellers AS retention_pct,
       coalesce(sum(gmv), 0)::DOUBLE AS gmv
FROM (
    SELECT seller_id, join_date, strftime(join_date, '%Y-%m') AS join_month,
           count(*) OVER (PARTITION BY strftime(join_date, '%Y-%m')) AS cohort_sellers
    FROM sellers
) JOIN seller_orders USING (seller_id)
WHERE date_diff('month', join_date, order_date) >= 0
GROUP BY 1, 2, 3, 4
"""

GMV_CONCENTRATION = f"""
SELECT seller_id, row_number() OVER ranking AS gmv_rank, amount::DOUBLE AS gmv_90d,
       100 * amount::DOUBLE / (sum(amount) OVER ())::DOUBLE AS share_pct,
       100 * (sum(amount) OVER ranking)::DOUBLE / (sum(amount) OVER ())::DOUBLE AS cumulative_share_pct
FROM (
    SELECT seller_id, sum(gmv) AS amount FROM seller_orders SEMI JOIN sellers USING (seller_id)
    WHERE {ANCHOR_DATE_SQL} - order_date < 90 GROUP BY seller_id HAVING sum(gmv) > 0
)
WINDOW ranking AS (ORDER BY amount DESC, seller_id)
"""

SELLER_PEER_SCORECARD = f"""
SELECT seller_id, category, amount::DOUBLE AS gmv_90d,
       100 * (rank() OVER (PARTITION BY category ORDER BY amount) - 1) / count(*) OVER peers AS gmv_percentile,
       100 * returns / orders AS return_rate,
       100 * sum(returns) OVER peers / sum(orders) OVER peers AS peer_return_rate,
       returns - orders * sum(returns) OVER peers / sum(orders) OVER peers AS excess_returns,
       100 * (price_sum / prices) / nullif(sum(price_sum) OVER peers / sum(prices) OVER peers, 0) AS price_index
FROM (
    SELECT s.seller_id, s.category, coalesce(sum(gmv), 0) AS amount, count(*) AS orders,
           (SELECT count(*) FROM order_returns
            WHERE seller_id = s.seller_id AND {ANCHOR_DATE_SQL} - return_date BETWEEN 0 AND 89) AS returns,
           (SELECT sum(listed_price)::DOUBLE FROM product_listings WHERE seller_id = s.seller_id) AS price_sum,
           (SELECT count(listed_price) FROM product_listings WHERE seller_id = s.seller_id) AS prices
    FROM sellers s JOIN seller_orders o ON o.seller_id = s.seller_id
    WHERE s.category IS NOT NULL AND {ANCHOR_DATE_SQL} - order_date < 90
    GROUP BY 1, 2
)
WINDOW peers AS (PARTITION BY category)
"""

OVERPRICED_LISTINGS = """
SELECT seller_id, (row_number() OVER (PARTITION BY seller_id ORDER BY gap_pct DESC, listing_id))::INT AS gap_rank,
       listing_id, product_name, listed_price, competitor_price, gap_pct, price_above_competitor_pct
FROM (
    SELECT *, (10000 * (listed_price - competitor_price))::DOUBLE / (100 * competitor_price)::DOUBLE AS gap_pct,
           100 * count(*) FILTER (listed_price > competitor_price) OVER own / count(*) OVER own
               AS price_above_competitor_pct
    FROM product_listings SEMI JOIN sellers USING (seller_id)
    WINDOW own AS (PARTITION BY seller_id)
)
WHERE price_above_competitor_pct > 50 AND competitor_price > 0 AND listed_price > competitor_price
QUALIFY gap_rank <= 3
"""

DAILY_PRICE_GAP_HISTORY = " UNION ALL ".join(f"""
    SELECT DATE '{day}' AS as_of, category, count(*) AS num_listings,
           count(*) FILTER (listed_price > competitor_price) AS listings_above,
           avg(listed_price::DOUBLE) AS avg_listed_price, avg(competitor_price::DOUBLE) AS avg_competitor_price,
           100 * (avg_listed_price - avg_competitor_price) / nullif(avg_competitor_price, 0) AS price_gap_pct
    FROM ({catalogue_after_changes_sql(f"changed_at::DATE <= '{day}'")}) WHERE category IS NOT NULL GROUP BY category
    """ for day in (date(2024, 6, 30) + timedelta(days) for days in range(32)))
