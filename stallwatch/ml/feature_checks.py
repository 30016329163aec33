"""Univariate feature checks: class separation and drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, least, lit, log

from stallwatch.functions.numbers import safe_divide, total
from stallwatch.ml.metrics import roc_auc_aggregate, cumulative_counts_by_score
from stallwatch.operators.ranking import with_running_totals
from stallwatch.operators.reshape import (
    sum_by_keys,
    explode_records,
    create_literal_table,
    union_all,
)

# Feature values are rounded to this many decimal places before comparison.
FEATURE_DECIMAL_PLACES = 6
DRIFT_BINS = 10

# Additive smoothing keeps the log ratio finite when a bin is empty in one cohort.
_PSEUDO_COUNT = 0.5


def _unpivot_features(
    cohort: DataFrame, features: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot to one row per seller and feature, with the `value` and its rounded `level`."""
    feature_values = explode_records(
        {"feature": name, "value": col(name).cast("double")} for name in features
    )
    return cohort.select(*id_cols, feature_values).withColumn(
        "level", F.round("value", FEATURE_DECIMAL_PLACES)
    )


def compute_class_separation(
    cohorts: Mapping[date, DataFrame], features: Sequence[str]
) -> DataFrame:
    """Compute the per-class means and univariate ROC AUC for each cohort date and feature."""
    long_df = union_all(
        _unpivot_features(cohort, features, lit(as_of).alias("as_of"), "label")
        for as_of, cohort in cohorts.items()
    )
    counts_df = cumulative_counts_by_score(
        long_df,
        "level",
        by=["as_of", "feature"],
        churned_sum=total("value", col("label") == 1),
        active_sum=total("value", col("label") == 0),
    )
    all_keys = (
        {"as_of": as_of, "feature": feature}
        for as_of in cohorts
        for feature in features
    )
    return (
        union_all([counts_df, create_literal_table(long_df.sparkSession, all_keys)])
        .groupBy("as_of", "feature")
        .agg(
            safe_divide(F.sum("churned_sum"), F.sum("churned")).alias("mean_churned"),
            safe_divide(F.sum("active_sum"), F.sum("active")).alias("mean_active"),
            roc_auc_aggregate().alias("auc"),
        )
    )


def compute_feature_drift(
    before_df: DataFrame,
    after_df: DataFrame,
    features: Sequence[str],
    num_bins: int = DRIFT_BINS,
) -> DataFrame:
    """Compute each feature's mean in both cohorts and its population stability index (PSI).

    Bins are the exact quantiles of `before_df`. A value frequent enough to fill a whole quantile, such as the
    mode of a binary flag, gets its own bin. By convention, a PSI below 0.1 indicates little drift and one above
    0.25 calls for retraining.
    """
    is_before = col("is_before")
    long_df = union_all(
        _unpivot_features(cohort, features, lit(is_baseline).alias("is_before"))
        for is_baseline, cohort in [(True, before_df), (False, after_df)]
    )
    counts_df = long_df.groupBy("feature", "level").agg(
        count_if(is_before).alias("before"),
        count_if(~is_before).alias("after"),
        total("value", is_before).alias("before_sum"),
        total("value", ~is_before).alias("after_sum"),
    )
    quantile = floor(
        safe_divide((col("before_so_far") - col("before")) * num_bins, "before_total")
    )
    fills_quantile = col("before") * num_bins >= col("before_total")
    bin_number = least(quantile, lit(num_bins - 1)) * 2 + fills_quantile.cast("int")
    binned_df = with_running_totals(
        counts_df, ["level"], ["before"], by=["feature"]
    ).select(
        "feature", bin_number.alias("bin"), "before", "after", "before_sum", "after_sum"
    )

    def bin_fraction(count_col: str) -> Column:
        smoothed = col(count_col) + _PSEUDO_COUNT
        return smoothed / F.sum(smoothed).over(Window.partitionBy("feature"))

    return (
        sum_by_keys(binned_df, ["feature", "bin"])
        .withColumn(
            "shift",
            (bin_fraction("after") - bin_fraction("before"))
            * log(bin_fraction("after") / bin_fraction("before")),
        )
        .groupBy("feature")
        .agg(
            safe_divide(F.sum("before_sum"), F.sum("before")).alias("mean_before"),
            safe_divide(F.sum("after_sum"), F.sum("after")).alias("mean_after"),
            F.sum("shift").alias("stability_index"),
        )
    )
