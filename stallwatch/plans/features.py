"""Data preparation jobs for the churn model: features, cohort selection, splits and oversampling."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stallwatch.functions.dates import month_ends
from stallwatch.ml import feature_checks, smote
from stallwatch.ml.inputs import INPUT_COLUMNS, ModelInputs, model_cohort
from stallwatch.ml.neighbours import nearest_neighbours
from stallwatch.ml.projection_trees import (
    ProjectionForestConfig,
    approximate_nearest_neighbours,
)
from stallwatch.ml.sampling import (
    ClassCounts,
    assign_stratified_splits,
    describe_class_balance,
)
from stallwatch.operators import features
from stallwatch.operators.features import DEFAULT_CUTOFF, FEATURES, NEXT_CUTOFF
from stallwatch.operators.reshape import cast_decimals_to_double
from stallwatch.sources.outputs import Outputs
from stallwatch.sources.tables import read_marketplace, read_table, read_tables
from stallwatch.workspace import checkpoint

BACKFILL_CUTOFFS = tuple(month_ends(NEXT_CUTOFF, 13))

HISTORY_COLUMNS = (
    "gmv_30d",
    "gmv_60d",
    "gmv_90d",
    "gmv_prev30",
    "gmv_mom_change",
    "orders_30d",
    "orders_90d",
    "gmv_trend_slope",
    "order_trend_slope",
    "return_rate",
    "quality_return_pct",
    "account_tenure_days",
)


def churn_feature_matrix(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Build the feature matrix for all sellers as of the cutoff."""
    matrix = features.build_feature_matrix(read_marketplace(spark, data_dir), cutoff)
    return cast_decimals_to_double(
        matrix.select("seller_id", "category", *FEATURES, "orders_90d")
    )


def category_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each seller's category using the vocabulary found in the data."""
    sellers = read_table(spark, data_dir, "sellers")
    return ModelInputs.discover(sellers).indicators(sellers)


def _build_cohort_inputs(
    spark: SparkSession, data_dir: str, cutoff: date
) -> tuple[DataFrame, ModelInputs]:
    market = read_marketplace(spark, data_dir)
    inputs = ModelInputs.discover(market.sellers)
    return (
        model_cohort(market, cutoff, inputs).select(
            "seller_id", "orders_90d", "label", *INPUT_COLUMNS
        ),
        inputs,
    )


def _write_training_set(
    outputs: Outputs, name: str, rows: DataFrame, inputs: ModelInputs
) -> DataFrame:
    """Write the training set and a companion table of its model input names."""
    outputs.write_parquet(f"{name}_input_names", inputs.names)
    return outputs.write_parquet(name, rows)


def labelled_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Write the training set of sellers active at the cutoff, with their labels and model inputs."""
    cohort, inputs = _build_cohort_inputs(spark, data_dir, cutoff)
    training_set = _write_training_set(
        Outputs(spark, output_dir), "training_set", cohort, inputs
    )
    return training_set.select(
        "seller_id", "orders_90d", "label", lit(inputs.width).alias("input_count")
    )


def feature_backfill_month_ends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = BACKFILL_CUTOFFS,
) -> DataFrame:
    """Backfill the history table with event features as of each cutoff, preserving other date partitions."""
    sellers, orders, returns = read_tables(
        spark, data_dir, "sellers", "seller_orders", "order_returns"
    )
    history = features.build_feature_history(
        sellers, features.build_seller_activity(orders, returns), cutoffs
    )
    backfill = cast_decimals_to_double(
        history.select("seller_id", "as_of", *HISTORY_COLUMNS)
    )
    return Outputs(spark, output_dir).write_partitioned(
        "feature_history", backfill, "as_of", keep_others=True
    )


def feature_leakage_auc(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    later: date = NEXT_CUTOFF,
) -> DataFrame:
    """Compute each feature's univariate AUC for churn as of `cutoff` and `later` to detect target leakage."""
    market = read_marketplace(spark, data_dir)
    activity = features.build_seller_activity(market.orders, market.returns)
    active_sellers = features.select_active_cohort(
        features.compute_quarter_activity(market.sellers, market.orders, cutoff)
    )
    base_cohort = features.with_snapshot_features(
        active_sellers.select(*market.sellers.columns, "label"), market.listings
    )
    cohorts = {
        as_of: features.with_event_features(base_cohort, activity, as_of)
        for as_of in (cutoff, later)
    }
    return feature_checks.compute_class_separation(cohorts, FEATURES)


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    later: date = NEXT_CUTOFF,
) -> DataFrame:
    """Measure feature drift between the training cohort at `cutoff` and the scoring cohort at `later`."""
    market = read_marketplace(spark, data_dir)
    training_cohort, scoring_cohort = (
        features.select_active_cohort(features.build_feature_matrix(market, as_of))
        for as_of in (cutoff, later)
    )
    return feature_checks.compute_feature_drift(
        training_cohort, scoring_cohort, FEATURES
    )


def _load_quarter_activity(
    spark: SparkSession, data_dir: str, cutoff: date
) -> DataFrame:
    return features.compute_quarter_activity(
        *read_tables(spark, data_dir, "sellers", "seller_orders"), cutoff
    )


def class_balance(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Count the cohort's churned and active sellers and decide whether training needs oversampling."""
    return describe_class_balance(_load_quarter_activity(spark, data_dir, cutoff))


def _assign_cohort_samples(
    spark: SparkSession, data_dir: str, cutoff: date
) -> DataFrame:
    cohort = features.select_active_cohort(
        _load_quarter_activity(spark, data_dir, cutoff)
    )
    return assign_stratified_splits(cohort.select("seller_id", "label"))


def stratified_split(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Split the cohort 80/20 into training and test sets, stratified by label."""
    return _assign_cohort_samples(spark, data_dir, cutoff).drop("fold")


def stratified_folds(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Split the cohort into five shuffled folds, stratified by label."""
    return _assign_cohort_samples(spark, data_dir, cutoff).drop("split")


def _load_minority_class(spark: SparkSession, data_dir: str, cutoff: date) -> DataFrame:
    cohort = checkpoint(_build_cohort_inputs(spark, data_dir, cutoff)[0])
    return cohort.filter(col("label") == ClassCounts.of(cohort).minority_label)


def minority_neighbours(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Find the five nearest neighbours of each seller within the minority class, for SMOTE oversampling."""
    return nearest_neighbours(
        _load_minority_class(spark, data_dir, cutoff), [lit(True)]
    ).drop("subset")


def approx_minority_neighbours(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    forest: ProjectionForestConfig = ProjectionForestConfig(),
) -> DataFrame:
    """Find approximate nearest neighbours at a fixed cost per seller, for a minority class of many millions."""
    return approximate_nearest_neighbours(
        _load_minority_class(spark, data_dir, cutoff), forest=forest
    )


def smote_oversample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Balance the cohort's classes with SMOTE, write the training set and return the synthetic rows."""
    cohort, inputs = _build_cohort_inputs(spark, data_dir, cutoff)
    cohort = checkpoint(cohort)
    counts = ClassCounts.of(cohort)
    num_synthetic = (
        smote.count_required_synthetic_rows(counts) if counts.is_imbalanced else 0
    )
    neighbours = nearest_neighbours(
        cohort, [(col("label") == counts.minority_label) & lit(num_synthetic > 0)]
    )
    balanced = smote.with_synthetic_rows(
        cohort, smote.generate_synthetic_rows(cohort, neighbours, counts, num_synthetic)
    )
    training_set = _write_training_set(
        Outputs(spark, output_dir), "balanced_training_set", balanced, inputs
    )
    return training_set.filter("is_synthetic").select(
        "synthetic_id",
        "label",
        "base_id",
        "neighbour_id",
        "weight",
        *(col("inputs")[index].alias(name) for index, name in enumerate(FEATURES)),
    )
