"""Model explanations based on SHAP values, and learning curves over boosting iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    avg,
    col,
    collect_list,
    desc,
    inline,
    lit,
    log,
    log1p,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from stallwatch.ml.experiment import FitResult
from stallwatch.ml.inputs import INPUT_COLUMNS, input_value, select_input_values
from stallwatch.ml.leaves import Leaves
from stallwatch.ml.metrics import log_loss
from stallwatch.ml.model import ChurnModel
from stallwatch.operators.features import FEATURES
from stallwatch.operators.reshape import create_literal_table

TOP_DRIVERS = 10
TOP_REASONS = 3


def _compute_shap_values(
    model: ChurnModel, sellers: DataFrame, num_unused: int = 0
) -> tuple[DataFrame, list[int]]:
    """Return the scored sellers with `base_value` and `contributions`, and the input indices included.

    Indicators that no tree splits on have a SHAP value of 0, so only the first `num_unused` are needed to pad a
    ranking that breaks ties by name. The remaining inputs are bounded by model size, not vocabulary size.
    """
    leaves = (
        Leaves.of(sellers.sparkSession, model.trees)
        if model.trees is not None
        else None
    )
    used_indices = leaves.inputs_used() if leaves else []
    indices = sorted(
        {
            *used_indices,
            *range(
                min(len(FEATURES) + len(used_indices) + num_unused, model.inputs.width)
            ),
        }
    )
    names = dict(
        model.inputs.names.filter(col("input_index").isin(indices))
        .drop("category")
        .collect()
    )
    shap_values = (
        leaves.shapley_values(indices)
        if leaves
        else array_repeat(lit(0.0), len(indices))
    )
    zipped = arrays_zip(
        lit([names[index] for index in indices]),
        select_input_values(indices),
        "shapley",
    )
    explanation_cols = {
        "base_value": lit(leaves.base_value() if leaves else None).cast("double"),
        "contributions": zipped.cast(
            "array<struct<feature: string, feature_value: double, shapley_value: double>>"
        ),
    }
    return (
        model.score(sellers)
        .withColumn("shapley", shap_values)
        .withColumns(explanation_cols),
        indices,
    )


def shapley_values(model: ChurnModel, sellers: DataFrame) -> DataFrame:
    """Return one SHAP value per seller and input. A seller's values plus the base value sum to its log-odds.

    Returns no rows for a model without trees, since its log-odds are not finite.
    """
    shap_df, included_indices = _compute_shap_values(
        model, sellers if model.trees is not None else sellers.limit(0)
    )
    probability = col("churn_probability")
    index = col("input_index")
    shap_df = shap_df.withColumn("log_odds", log(probability) - log1p(-probability))
    unused_indicators_df = model.inputs.per_indicator(shap_df).filter(
        ~index.isin(included_indices)
    )
    return shap_df.select(
        "seller_id", inline("contributions"), "base_value", "log_odds"
    ).union(
        unused_indicators_df.select(
            "seller_id",
            "feature",
            input_value(index),
            lit(0.0),
            "base_value",
            "log_odds",
        )
    )


def top_feature_importances(
    model: ChurnModel, sellers: DataFrame, top_n: int = TOP_DRIVERS
) -> DataFrame:
    """Return the `top_n` inputs by mean absolute SHAP value over `sellers`, or no rows if the model has no trees."""
    shap_df, _ = _compute_shap_values(
        model, sellers if model.trees is not None else sellers.limit(0), top_n
    )
    top_features_df = (
        shap_df.select(inline("contributions"))
        .groupBy("feature")
        .agg(avg(F.abs("shapley_value")).alias("mean_abs_shapley"))
        .orderBy(desc("mean_abs_shapley"), "feature")
        .limit(top_n)
    )
    ranking = sort_array(
        collect_list(struct(-col("mean_abs_shapley"), "feature", "mean_abs_shapley"))
    )
    return (
        top_features_df.agg(ranking.alias("ranking"))
        .select(posexplode("ranking").alias("index", "entry"))
        .select(
            (col("index") + 1).alias("driver_rank"),
            "entry.feature",
            "entry.mean_abs_shapley",
        )
    )


def risk_reasons(
    model: ChurnModel, sellers: DataFrame, top_n: int = TOP_REASONS
) -> DataFrame:
    """Return each seller's `top_n` inputs by SHAP value. They are ranked within the row to avoid a shuffle."""
    sortable = transform(
        "contributions", lambda x: struct(-x["shapley_value"], x.alias("part"))
    )
    top_contributions = F.slice(sort_array(sortable), 1, top_n)
    shap_df, _ = _compute_shap_values(model, sellers, top_n)
    reasons = shap_df.select(
        "seller_id",
        "churn_probability",
        posexplode(top_contributions).alias("index", "reason"),
    )
    return reasons.select(
        "seller_id",
        (col("index") + 1).alias("reason_rank"),
        "churn_probability",
        "reason.part.*",
    )


def learning_curve(fit: FitResult) -> DataFrame:
    """Compute the training and held-out log loss after each boosting iteration."""
    spark = fit.held_out.sparkSession
    if fit.model.trees is None:
        return create_literal_table(
            spark, [{"trees": 0, "train_log_loss": 0.0, "test_log_loss": 0.0}]
        ).limit(0)
    train_df = fit.training.rows.withColumn("fitted", lit(True))
    combined_df = train_df.unionByName(
        fit.held_out.select("label", *INPUT_COLUMNS, lit(False).alias("fitted"))
    )
    return (
        combined_df.withColumn(
            "stages", Leaves.of(spark, fit.model.trees).staged_log_odds()
        )
        .select("label", "fitted", posexplode("stages").alias("index", "log_odds"))
        .groupBy((col("index") + 1).alias("trees"))
        .agg(
            log_loss(when(col("fitted"), col("log_odds"))).alias("train_log_loss"),
            log_loss(when(~col("fitted"), col("log_odds"))).alias("test_log_loss"),
        )
    )
