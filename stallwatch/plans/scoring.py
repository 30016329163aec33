"""Jobs that map churn probabilities to risk tiers and recommended actions, and compute evaluation metrics.

`scores` has one `churn_probability` per `seller_id`, from `churn_risk_run` or any other model. If it is omitted,
the jobs fall back to the decline score, which needs no training.
"""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from stallwatch.ml import metrics
from stallwatch.operators import scoring
from stallwatch.operators.features import (
    DEFAULT_CUTOFF,
    NEXT_CUTOFF,
    compute_quarter_activity,
    select_active_cohort,
)
from stallwatch.operators.reshape import cast_decimals_to_double
from stallwatch.sources.csv_files import read_csv
from stallwatch.sources.outputs import Outputs
from stallwatch.sources.tables import read_marketplace, read_table, read_tables

SCORES_REPORT = "seller_risk_scores"


def export_scores(outputs: Outputs, scores: DataFrame) -> DataFrame:
    """Overwrite the scores CSV, sorted by churn probability descending."""
    return cast_decimals_to_double(
        outputs.write_report(
            SCORES_REPORT, scores, [desc("churn_probability"), "seller_id"]
        )
    )


def read_scores(spark: SparkSession, scores_dir: str) -> DataFrame:
    """Read the scores CSV written by `export_scores`."""
    path = posixpath.join(scores_dir, f"{SCORES_REPORT}.csv")
    return read_csv(spark, path, scoring.SCORES_SCHEMA, keep_empty_text=True)


def build_labelled_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    scores: DataFrame | None = None,
) -> DataFrame:
    """Return the active seller cohort with master data, label, recent activity, churn probability and risk tier."""
    cohort_df = select_active_cohort(
        compute_quarter_activity(
            *read_tables(spark, data_dir, "sellers", "seller_orders"), cutoff
        )
    )
    return scoring.with_probabilities(cohort_df, scores)


def seller_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    scores: DataFrame | None = None,
) -> DataFrame:
    """Export the risk tier and recommended action for each seller in the active cohort."""
    risk_scores_df = scoring.compute_risk_scores(
        read_marketplace(spark, data_dir), cutoff, scores
    )
    return export_scores(Outputs(spark, output_dir), risk_scores_df)


def risk_summary(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    scores: DataFrame | None = None,
) -> DataFrame:
    """Summarise the scores: sellers per tier, GMV at risk and the number of high-risk sellers that churned."""
    return cast_decimals_to_double(
        scoring.summarise_risk(build_labelled_scores(spark, data_dir, cutoff, scores))
    )


def risk_tier_migration(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    later: date = NEXT_CUTOFF,
    scores: DataFrame | None = None,
    later_scores: DataFrame | None = None,
) -> DataFrame:
    """Compute the seller count and GMV for each risk tier transition between two scoring dates."""
    before_df = build_labelled_scores(spark, data_dir, cutoff, scores)
    after_df = build_labelled_scores(spark, data_dir, later, later_scores)
    return cast_decimals_to_double(
        scoring.compute_tier_migration(
            read_table(spark, data_dir, "sellers"), before_df, after_df
        )
    )


def roc_auc(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    scores: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact area under the ROC curve of the scores."""
    return metrics.compute_roc_auc(
        build_labelled_scores(spark, data_dir, cutoff, scores)
    )


def binary_metrics(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    scores: DataFrame | None = None,
) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision and recall at a threshold of 0.5."""
    return metrics.confusion_metrics(
        build_labelled_scores(spark, data_dir, cutoff, scores)
    )


def classification_report(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    scores: DataFrame | None = None,
) -> DataFrame:
    """Report precision, recall, F1 and support for active and churned sellers."""
    return metrics.class_report(build_labelled_scores(spark, data_dir, cutoff, scores))


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    scores: DataFrame | None = None,
) -> DataFrame:
    """Compute precision, recall, false positive rate and flagged GMV at every threshold, to tune tier boundaries."""
    curve_df = metrics.threshold_curve(
        build_labelled_scores(spark, data_dir, cutoff, scores)
    )
    return cast_decimals_to_double(curve_df, keep=["threshold"])
