"""DuckDB reference queries for risk tiers, recommended actions and evaluation metrics."""

from stallwatch.plans.shared_sql import (
    FEATURES_AT_CUTOFF,
    SCORES_AT_CUTOFF,
    rounded_division_sql,
    scores_sql_at,
)

SELLER_RISK_SCORES = f"""
SELECT seller_id, f.category, gmv_30d, orders_30d,
       {rounded_division_sql("100 * returns_90d", "orders_90d", 1, half_even=True)} AS return_rate,
       p::DOUBLE AS churn_probability, risk_tier,
       CASE WHEN risk_tier = 'Low' THEN 'No action needed'
            WHEN risk_tier = 'Medium' THEN 'Monitor closely'
            WHEN 5 * returns_90d >= orders_90d THEN 'Quality audit + account review'
            WHEN gmv_trend_slope < 0 OR price_above_competitor_pct <= 50 THEN 'Engagement call + growth incentive'
            ELSE 'Pricing strategy review' END AS recommended_action
FROM ({SCORES_AT_CUTOFF}) JOIN ({FEATURES_AT_CUTOFF}) f USING (seller_id)
"""

RISK_SUMMARY = f"""
SELECT count(*) FILTER (risk_tier = 'High') AS high_sellers,
       count(*) FILTER (risk_tier = 'Medium') AS medium_sellers,
       count(*) FILTER (risk_tier = 'Low') AS low_sellers,
       count(*) AS scored_sellers,
       coalesce(sum(recent_gmv) FILTER (risk_tier = 'High'), 0)::DOUBLE AS gmv_at_risk,
       count(*) FILTER (risk_tier = 'High' AND churned) AS high_churned
FROM ({SCORES_AT_CUTOFF})
"""

RISK_TIER_MIGRATION = f"""
SELECT coalesce(a.risk_tier, 'Unscored') AS from_tier, coalesce(b.risk_tier, 'Unscored') AS to_tier,
       count(*) AS seller_count,
       coalesce(sum(a.recent_gmv), 0)::DOUBLE AS gmv_30d_before,
       coalesce(sum(b.recent_gmv), 0)::DOUBLE AS gmv_30d_after
FROM sellers LEFT JOIN ({SCORES_AT_CUTOFF}) a USING (seller_id) LEFT JOIN ({scores_sql_at("2024-06-30")}) b USING (seller_id)
GROUP BY 1, 2
"""

ROC_AUC = f"""
WITH scored AS ({SCORES_AT_CUTOFF})
SELECT count(*) FILTER (is_active = 0) AS churned, count(*) FILTER (is_active <> 0) AS active,
       count(DISTINCT p) AS distinct_scores,
       (SELECT avg((sign(a.p - b.p) + 1) / 2) FROM scored a JOIN scored b ON a.churned AND NOT b.churned) AS auc
FROM scored
"""

BINARY_METRICS = f"""
SELECT *, coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS churn_precision, coalesce(tp / nullif(tp + fn, 0), 0) AS churn_recall
FROM (
    SELECT count(*) FILTER (NOT churned AND p < 0.5) AS tn, count(*) FILTER (NOT churned AND p >= 0.5) AS fp,
           count(*) FILTER (churned AND p < 0.5) AS fn, count(*) FILTER (churned AND p >= 0.5) AS tp
    FROM ({SCORES_AT_CUTOFF})
)
"""

CLASSIFICATION_REPORT = f"""
WITH counts AS ({BINARY_METRICS}),
classes AS (
    SELECT class_name, coalesce(hits / nullif(predicted, 0), 0) AS class_precision,
           coalesce(hits / nullif(support, 0), 0) AS class_recall,
           coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) AS f1, support
    FROM (
        SELECT 'active' AS class_name, tn AS hits, tn + fn AS predicted, tn + fp AS support FROM counts
        UNION ALL SELECT 'churned', tp, tp + fp, tp + fn FROM counts
    )
)
SELECT * FROM classes
UNION ALL
SELECT 'macro avg', avg(class_precision), avg(class_recall), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', coalesce(sum(class_precision * support) / nullif(sum(support), 0), 0),
       coalesce(sum(class_recall * support) / nullif(sum(support), 0), 0),
       coalesce(sum(f1 * support) / nullif(sum(support), 0), 0), sum(support)::BIGINT
FROM classes
"""

THRESHOLD_SWEEP = f"""
WITH scored AS ({SCORES_AT_CUTOFF})
SELECT threshold, tp, fp, tp / (tp + fp) AS churn_precision,
       coalesce(tp / nullif(max(tp) OVER (), 0), 0) AS churn_recall,
       coalesce(fp / nullif(max(fp) OVER (), 0), 0) AS false_positive_rate, flagged_gmv
FROM (
    SELECT threshold, count(*) FILTER (churned) AS tp, count(*) FILTER (NOT churned) AS fp,
           sum(recent_gmv)::DOUBLE AS flagged_gmv
    FROM (SELECT DISTINCT p AS threshold FROM scored) JOIN scored ON p >= threshold
    GROUP BY threshold
)
"""
