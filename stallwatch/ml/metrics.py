"""Classification metrics for DataFrames with `label` and `churn_probability` columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, exp, lit, log, when

from stallwatch.functions.numbers import (
    WIDE_INTEGER_TYPE,
    clip,
    probability_bin,
    safe_divide,
    total,
)
from stallwatch.operators.ranking import with_running_totals
from stallwatch.operators.reshape import (
    explode_records,
    create_literal_table,
    union_all,
)

DECISION_THRESHOLD = 0.5
CALIBRATION_BINS = 10
_PROBABILITY_EPSILON = 1e-15


def is_predicted_churn(threshold: float = DECISION_THRESHOLD) -> Column:
    """Return whether a seller's churn probability is at or above `threshold`."""
    return col("churn_probability") >= threshold


def log_loss(log_odds: Column) -> Column:
    """Return an aggregate expression for the mean negative log-likelihood of the true label."""
    true_label_log_odds = when(col("label") == 1, log_odds).otherwise(-log_odds)
    probability = clip(
        1 / (1 + exp(-true_label_log_odds)),
        _PROBABILITY_EPSILON,
        1 - _PROBABILITY_EPSILON,
    )
    return avg(-log(probability))


def cumulative_counts_by_score(
    scored_df: DataFrame, score_col: str, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Aggregate `churned`, `active` and `extra_aggs` per distinct score, with running totals by descending score."""
    aggs = {
        "churned": count_if(col("label") == 1),
        "active": count_if(col("label") == 0),
        **extra_aggs,
    }
    counts_df = scored_df.groupBy(*by, score_col).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return with_running_totals(counts_df, [desc(score_col)], list(aggs), by)


def roc_auc_aggregate() -> Column:
    """Aggregate `cumulative_counts_by_score` rows into exact ROC AUC. Ties count as half; null with one class."""
    doubled_u_terms = col("active").cast(WIDE_INTEGER_TYPE) * (
        col("churned_so_far") * 2 - col("churned")
    )
    return safe_divide(
        F.sum(doubled_u_terms),
        F.sum("churned").cast(WIDE_INTEGER_TYPE) * F.sum("active") * 2,
    )


def compute_roc_auc(scored_df: DataFrame) -> DataFrame:
    """Return a single row with the class counts, number of distinct scores and ROC AUC."""
    return cumulative_counts_by_score(scored_df, "churn_probability").agg(
        total("churned").alias("churned"),
        total("active").alias("active"),
        count("*").alias("distinct_scores"),
        roc_auc_aggregate().alias("auc"),
    )


def _confusion_aggregates(
    churned: Column, active: Column, threshold: float
) -> list[Column]:
    predicted_churn = is_predicted_churn(threshold)
    return [
        total(active, ~predicted_churn).alias("tn"),
        total(active, predicted_churn).alias("fp"),
        total(churned, ~predicted_churn).alias("fn"),
        total(churned, predicted_churn).alias("tp"),
    ]


def _classification_rates() -> list[Column]:
    tn, fp, fn, tp = map(col, ("tn", "fp", "fn", "tp"))
    return [
        safe_divide(tp + tn, tn + fp + fn + tp, default=0).alias("accuracy"),
        safe_divide(tp, tp + fp, default=0).alias("churn_precision"),
        safe_divide(tp, tp + fn, default=0).alias("churn_recall"),
    ]


def confusion_metrics(
    scored_df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return a single row with the confusion matrix, accuracy, precision and recall."""
    return scored_df.agg(
        *_confusion_aggregates(col("label"), 1 - col("label"), threshold)
    ).select("*", *_classification_rates())


def class_report(
    scored_df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with macro and support-weighted averages."""
    tn, fp, fn, tp = map(col, ("tn", "fp", "fn", "tp"))

    def compute_class_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> dict[str, Column]:
        return {
            "class_precision": safe_divide(true_pos, true_pos + false_pos, default=0),
            "class_recall": safe_divide(true_pos, true_pos + false_neg, default=0),
            "f1": safe_divide(
                true_pos * 2, true_pos * 2 + false_pos + false_neg, default=0
            ),
        }

    active = compute_class_metrics(tn, fn, fp)
    churned = compute_class_metrics(tp, fp, fn)
    total_support = tn + fp + fn + tp
    macro_avg = {name: (active[name] + churned[name]) / 2 for name in active}
    weighted_avg = {
        name: safe_divide(
            active[name] * (tn + fp) + churned[name] * (fn + tp),
            total_support,
            default=0,
        )
        for name in active
    }
    report_rows = [
        {"class_name": "active", **active, "support": tn + fp},
        {"class_name": "churned", **churned, "support": fn + tp},
        {"class_name": "macro avg", **macro_avg, "support": total_support},
        {"class_name": "weighted avg", **weighted_avg, "support": total_support},
    ]
    return confusion_metrics(scored_df, threshold).select(explode_records(report_rows))


def threshold_curve(scored_df: DataFrame) -> DataFrame:
    """Compute classification metrics and flagged `gmv_30d`, using each distinct score as an inclusive threshold."""
    return cumulative_counts_by_score(
        scored_df, "churn_probability", gmv=total("gmv_30d")
    ).select(
        col("churn_probability").cast("decimal(5,4)").alias("threshold"),
        col("churned_so_far").alias("tp"),
        col("active_so_far").alias("fp"),
        safe_divide(
            "churned_so_far", col("churned_so_far") + col("active_so_far"), default=0
        ).alias("churn_precision"),
        safe_divide("churned_so_far", "churned_total", default=0).alias("churn_recall"),
        safe_divide("active_so_far", "active_total", default=0).alias(
            "false_positive_rate"
        ),
        col("gmv_so_far").alias("flagged_gmv"),
    )


def calibration_curve(
    scored_df: DataFrame, num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compare predicted and observed churn rates in equal-width probability bins.

    Oversampling trains the model on a 50% churn rate, so it tends to overestimate churn probabilities.
    """
    return scored_df.groupBy(
        probability_bin("churn_probability", num_bins).alias("band")
    ).agg(
        count("*").alias("seller_count"),
        F.sum("label").alias("churned"),
        avg("churn_probability").alias("predicted_rate"),
        avg("label").alias("observed_rate"),
    )


def evaluate(score_sets: Mapping[Any, DataFrame], key_col: str) -> DataFrame:
    """Return one row of counts, confusion matrix, rates and ROC AUC per score set, including empty sets."""
    scored_df = union_all(
        scores.select(lit(name).alias(key_col), "label", "churn_probability")
        for name, scores in score_sets.items()
    )
    all_keys_df = create_literal_table(
        scored_df.sparkSession, ({key_col: name} for name in score_sets)
    )
    metrics_df = (
        union_all(
            [
                cumulative_counts_by_score(
                    scored_df, "churn_probability", by=[key_col]
                ),
                all_keys_df,
            ]
        )
        .groupBy(key_col)
        .agg(
            total(col("churned") + col("active")).alias("seller_count"),
            total("churned").alias("churned"),
            *_confusion_aggregates(col("churned"), col("active"), DECISION_THRESHOLD),
            roc_auc_aggregate().alias("roc_auc"),
        )
    )
    return metrics_df.select(
        *metrics_df.columns[:-1], *_classification_rates(), "roc_auc"
    )
