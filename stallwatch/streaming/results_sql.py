"""DuckDB reference queries for the expected output of each streaming job once all input is processed."""

from stallwatch.plans.shared_sql import ANCHOR_DATE_SQL, catalogue_after_changes_sql

STREAM_ORDER_INGEST = """
SELECT DISTINCT *, CASE WHEN seller_id IS NULL THEN 'no_seller' WHEN order_date IS NULL THEN 'no_date'
                        WHEN gmv IS NULL THEN 'no_gmv' ELSE 'accepted' END AS status
FROM seller_orders
"""

STREAM_SELLER_GMV_WINDOWS = f"""
SELECT seller_id, {ANCHOR_DATE_SQL} AS anchor_date, max(order_date) AS last_order_date,
       coalesce(sum(gmv) FILTER (age < 30), 0)::DOUBLE AS gmv_last_30d,
       coalesce(sum(gmv) FILTER (age < 60), 0)::DOUBLE AS gmv_last_60d,
       coalesce(sum(gmv) FILTER (age < 90), 0)::DOUBLE AS gmv_last_90d,
       count(*) FILTER (age < 30) AS orders_last_30d
FROM (SELECT *, {ANCHOR_DATE_SQL} - order_date AS age FROM seller_orders)
WHERE seller_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY seller_id
"""

STREAM_CATEGORY_ROLLING_GMV = """
SELECT category, window_end - 29 AS window_start, window_end, count(*) AS order_count,
       coalesce(sum(gmv), 0)::DOUBLE AS gmv, coalesce(sum(num_items), 0)::BIGINT AS num_items
FROM (SELECT *, order_date + unnest(range(30))::INT AS window_end FROM (SELECT DISTINCT * FROM seller_orders))
WHERE category IS NOT NULL AND order_date IS NOT NULL
GROUP BY category, window_end
"""

STREAM_SELLER_SILENCES = f"""
SELECT *, coalesce(resumed_on - last_order_date - 1, {ANCHOR_DATE_SQL} - last_order_date)::INT AS silent_days
FROM (
    SELECT seller_id, order_date AS last_order_date,
           lead(order_date) OVER (PARTITION BY seller_id ORDER BY order_date) AS resumed_on
    FROM (SELECT DISTINCT seller_id, order_date FROM seller_orders)
    WHERE seller_id IS NOT NULL AND order_date IS NOT NULL
)
WHERE silent_days >= 30
"""

STREAM_ORDER_RETURN_MATCH = """
SELECT DISTINCT return_id, r.order_id, o.seller_id, order_date, return_date, gmv,
       (return_date - order_date)::INT AS delay_days,
       CASE WHEN o.order_id IS NULL THEN 'no_order' WHEN delay_days IS NULL THEN 'undated'
            WHEN delay_days < 0 THEN 'before_order' WHEN delay_days > 30 THEN 'after_30_days'
            ELSE 'matched' END AS status
FROM order_returns r LEFT JOIN seller_orders o ON o.order_id = r.order_id
"""

STREAM_RETURN_RATE_ALERTS = """
SELECT seller_id, alert_month, account_tier, order_count, return_count, quality_returns,
       100 * return_count / order_count AS return_rate
FROM sellers
JOIN (
    SELECT seller_id, strftime(order_date, '%Y-%m') AS alert_month, count(DISTINCT order_id) AS order_count
    FROM seller_orders GROUP BY 1, 2
) USING (seller_id)
JOIN (
    SELECT seller_id, strftime(return_date, '%Y-%m') AS alert_month, count(DISTINCT return_id) AS return_count,
           count(DISTINCT return_id) FILTER (return_reason = 'quality issue') AS quality_returns
    FROM order_returns GROUP BY 1, 2
) USING (seller_id, alert_month)
WHERE 5 * return_count >= order_count
"""

STREAM_CATALOGUE_HEALTH = f"""
SELECT seller_id, count(*) AS total_listings,
       count(*) FILTER (listed_price > competitor_price) AS listings_above,
       count(*) FILTER (listed_price < competitor_price) AS listings_below,
       avg(listed_price::DOUBLE) AS avg_listed_price
FROM ({catalogue_after_changes_sql("true")}) WHERE seller_id IS NOT NULL GROUP BY seller_id
"""
