"""DuckDB reference queries that compute the expected features, cohort and nearest neighbours."""

from stallwatch.operators.features import FEATURES
from stallwatch.plans.shared_sql import (
    FEATURES_AT_CUTOFF,
    SCORES_AT_CUTOFF,
    features_sql_at,
)

_MONTH_ENDS = "SELECT last_day(DATE '2023-06-01' + to_months(n::INT)) AS as_of FROM range(13) t(n)"
_BOTH_CUTOFFS = "SELECT unnest([DATE '2024-03-31', DATE '2024-06-30']) AS as_of"

CHURN_FEATURE_MATRIX = f"SELECT seller_id, category, {', '.join(FEATURES)}, orders_90d FROM ({FEATURES_AT_CUTOFF})"

CATEGORY_INDICATORS = """
SELECT seller_id, 'cat_' || entry AS feature, feature_index, coalesce(category = entry, false)::INT AS indicator
FROM sellers, (
    SELECT category AS entry, (row_number() OVER (ORDER BY category) - 1)::INT AS feature_index
    FROM sellers WHERE category IS NOT NULL GROUP BY category
)
"""

LABELLED_COHORT = f"""
SELECT seller_id, orders_90d, label, (SELECT 16 + count(DISTINCT category) FROM sellers)::INT AS input_count
FROM ({FEATURES_AT_CUTOFF}) WHERE orders_90d > 0
"""

FEATURE_BACKFILL_MONTH_ENDS = f"""
SELECT seller_id, as_of, gmv_30d, gmv_60d, gmv_90d, gmv_prev30, gmv_mom_change, orders_30d, orders_90d,
       gmv_trend_slope, order_trend_slope, return_rate, quality_return_pct, account_tenure_days
FROM ({features_sql_at(_MONTH_ENDS)})
"""

FEATURE_LEAKAGE_AUC = f"""
WITH cells AS (
    SELECT as_of, label, unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}]::DOUBLE[]) AS x
    FROM ({features_sql_at(_BOTH_CUTOFFS)}) SEMI JOIN ({SCORES_AT_CUTOFF}) USING (seller_id)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY as_of, feature ORDER BY round(x, 6))
              + (count(*) OVER (PARTITION BY as_of, feature, round(x, 6)) - 1) / 2 AS mid_rank
    FROM cells
)
SELECT as_of, feature, avg(x) FILTER (label = 1) AS mean_churned, avg(x) FILTER (label = 0) AS mean_active,
       (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM (SELECT as_of, unnest({list(FEATURES)}) AS feature FROM ({_BOTH_CUTOFFS}))
LEFT JOIN ranked USING (as_of, feature)
GROUP BY as_of, feature
"""

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT as_of = '2024-03-31' AS earlier, unnest({list(FEATURES)}) AS feature,
           unnest([{", ".join(FEATURES)}]::DOUBLE[]) AS x
    FROM ({features_sql_at(_BOTH_CUTOFFS)}) WHERE orders_90d > 0
), binned AS (
    SELECT *, least(9, 10 * count(*) FILTER (earlier) OVER (PARTITION BY feature ORDER BY round(x, 6)
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
                       // nullif(count(*) FILTER (earlier) OVER (PARTITION BY feature), 0)) AS bin,
           10 * count(*) FILTER (earlier) OVER (PARTITION BY feature, round(x, 6))
               >= count(*) FILTER (earlier) OVER (PARTITION BY feature) AS is_dominant
    FROM cells
), shares AS (
    SELECT feature, a / sum(a) OVER (PARTITION BY feature) AS p, b / sum(b) OVER (PARTITION BY feature) AS q
    FROM (
        SELECT feature, count(*) FILTER (earlier) + 0.5::DOUBLE AS a, count(*) FILTER (NOT earlier) + 0.5::DOUBLE AS b
        FROM binned GROUP BY feature, bin, is_dominant
    )
)
SELECT feature, avg(x) FILTER (earlier) AS mean_before, avg(x) FILTER (NOT earlier) AS mean_after,
       (SELECT sum((q - p) * ln(q / p)) FROM shares WHERE feature = cells.feature) AS stability_index
FROM cells GROUP BY feature
"""

CLASS_BALANCE = f"""
SELECT (SELECT count(*) FROM sellers) AS total_sellers, churned, active,
       greatest(churned, active) / greatest(least(churned, active), 1) AS imbalance, imbalance > 3 AS oversample
FROM (SELECT count(*) FILTER (is_active = 0) AS churned, count(*) FILTER (is_active <> 0) AS active FROM ({SCORES_AT_CUTOFF}))
"""

MINORITY_NEIGHBOURS = f"""
WITH cohort AS (SELECT * FROM ({FEATURES_AT_CUTOFF}) WHERE orders_90d > 0),
minority AS (SELECT * FROM cohort WHERE label = (SELECT (2 * sum(label) <= count(*))::INT FROM cohort)),
pairs AS (
    SELECT a.seller_id, b.seller_id AS neighbour_id, sqrt(
        {" + ".join(f"(a.{name} - b.{name}) ** 2" for name in FEATURES)}
        + CASE WHEN a.category IS DISTINCT FROM b.category
               THEN (a.category IS NOT NULL)::INT + (b.category IS NOT NULL)::INT ELSE 0 END
    ) AS distance
    FROM minority a JOIN minority b ON a.seller_id <> b.seller_id
)
SELECT seller_id, (row_number() OVER (PARTITION BY seller_id ORDER BY distance, neighbour_id))::INT AS neighbour_rank,
       neighbour_id, distance
FROM pairs QUALIFY neighbour_rank <= 5
"""
