"""Jobs that train, evaluate, explain and apply the churn model.

Jobs that take `model_dir` can reuse the `models` directory of `churn_risk_run`, given the same tables, cutoff and seed.
They then skip training and load the models that produced the published scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stallwatch.functions.dates import month_ends
from stallwatch.ml import explain, metrics, tuning
from stallwatch.ml.experiment import Experiment, pooled_scores
from stallwatch.ml.inputs import INPUT_COLUMNS, ModelInputs, model_cohort
from stallwatch.ml.logistic import fit_logistic_baseline
from stallwatch.ml.model import Boosting, ChurnModel
from stallwatch.ml.sampling import TRAIN, ClassCounts, describe_class_balance
from stallwatch.operators import features, scoring
from stallwatch.operators.features import (
    DEFAULT_CUTOFF,
    FEATURES,
    NEXT_CUTOFF,
    build_feature_matrix,
    select_active_cohort,
)
from stallwatch.operators.reshape import union_all
from stallwatch.plans.scoring import export_scores
from stallwatch.sources.outputs import Outputs
from stallwatch.sources.tables import read_marketplace
from stallwatch.workspace import checkpoint, run_concurrently, staged

MODEL_FOLDER = "churn_model"
FITS_FOLDER = "models"
BACKTEST_CUTOFFS = tuple(month_ends(DEFAULT_CUTOFF, 10)[::3])


def _prepare_experiment(
    spark: SparkSession,
    data_dir: str,
    cutoff: date,
    settings: Boosting | None,
    model_dir: str | None = None,
) -> Experiment:
    return replace(
        Experiment.prepare(read_marketplace(spark, data_dir), cutoff, settings),
        model_dir=model_dir,
    )


def churn_risk_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    settings: Boosting | None = None,
) -> DataFrame:
    """Run the early-warning pipeline and export each active seller's out-of-fold churn probability, tier and action.

    Also writes all models and the class balance, evaluation, calibration, churn driver and risk summary reports.
    """
    outputs = Outputs(spark, output_dir)
    marketplace = read_marketplace(spark, data_dir)
    experiment = Experiment.prepare(marketplace, cutoff, settings)
    holdout, folds = experiment.fit_holdout_and_folds()
    oof_scores, holdout_scores = run_concurrently(
        spark, checkpoint, [pooled_scores(folds), holdout.held_out_scores()]
    )
    tiered_scores = scoring.with_risk_tiers(oof_scores)

    all_sellers = marketplace.sellers.join(
        experiment.cohort.select("seller_id", "orders_90d"), "seller_id", "left"
    )
    reports = {
        "class_balance": describe_class_balance(all_sellers),
        "model_evaluation": metrics.evaluate(
            {"cross_validation": oof_scores, "holdout": holdout_scores}, "evaluation"
        ),
        "classification_report": metrics.class_report(holdout_scores),
        "score_calibration": metrics.calibration_curve(tiered_scores).orderBy("band"),
        "churn_drivers": explain.top_feature_importances(
            holdout.model, holdout.held_out
        ),
        "risk_summary": scoring.summarise_risk(tiered_scores),
    }

    def publish_report(name: str) -> None:
        outputs.write_preview(
            name, outputs.write_report(name, reports[name]), limit=explain.TOP_DRIVERS
        )

    run_concurrently(spark, publish_report, reports)
    run_concurrently(
        spark, lambda fit: fit.save(outputs.path(FITS_FOLDER)), [holdout, *folds]
    )
    return export_scores(outputs, scoring.format_published_scores(tiered_scores))


def holdout_churn_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    settings: Boosting | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on 80% of the cohort and return every seller's churn probability and predicted class."""
    experiment = _prepare_experiment(spark, data_dir, cutoff, settings, model_dir)
    scores = experiment.fit_holdout().model.score(experiment.cohort)
    predicted = metrics.is_predicted_churn().cast("int").alias("predicted")
    return scores.select("seller_id", "label", "split", "churn_probability", predicted)


def out_of_fold_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    settings: Boosting | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every cohort seller with the model trained on the other folds."""
    fits = _prepare_experiment(spark, data_dir, cutoff, settings, model_dir).fit_folds()
    return pooled_scores(fits).select("seller_id", "label", "fold", "churn_probability")


def score_calibration(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    settings: Boosting | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare predicted and observed churn in ten out-of-fold score bins. Oversampling biases the scores upward."""
    return metrics.calibration_curve(
        scoring.with_risk_tiers(
            out_of_fold_scores(spark, data_dir, cutoff, settings, model_dir)
        )
    )


def churn_model_evaluation(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    settings: Boosting | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate the model by five-fold cross-validation and on the holdout."""
    holdout, folds = _prepare_experiment(
        spark, data_dir, cutoff, settings, model_dir
    ).fit_holdout_and_folds()
    score_sets = {
        "cross_validation": pooled_scores(folds),
        "holdout": holdout.held_out_scores(),
    }
    return metrics.evaluate(score_sets, "evaluation")


def churn_shapley_values(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    settings: Boosting | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Decompose each holdout seller's churn log-odds into per-feature Shapley values."""
    holdout = _prepare_experiment(
        spark, data_dir, cutoff, settings, model_dir
    ).fit_holdout()
    return explain.shapley_values(holdout.model, holdout.held_out)


def churn_drivers(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    settings: Boosting | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank the holdout model's top ten features by importance."""
    holdout = _prepare_experiment(
        spark, data_dir, cutoff, settings, model_dir
    ).fit_holdout()
    return explain.top_feature_importances(holdout.model, holdout.held_out)


def seller_risk_reasons(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    settings: Boosting | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the three features that raise each seller's published score most, using the fold model that scored it."""
    fits = _prepare_experiment(spark, data_dir, cutoff, settings, model_dir).fit_folds()
    return union_all(
        run_concurrently(
            spark, lambda fit: explain.risk_reasons(fit.model, fit.held_out), fits
        )
    )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    as_of: date = NEXT_CUTOFF,
    settings: Boosting | None = None,
) -> DataFrame:
    """Train and save a model at the cutoff, then reload it to score the sellers active at `as_of`."""
    outputs = Outputs(spark, output_dir)
    experiment = _prepare_experiment(spark, data_dir, cutoff, settings)
    experiment.fit_everyone().save(spark, outputs.path(MODEL_FOLDER))
    training_sellers = experiment.cohort.select(
        "seller_id", lit(True).alias("in_training")
    )
    scores = (
        apply_saved_model(spark, data_dir, outputs.path(MODEL_FOLDER), as_of)
        .join(training_sellers, "seller_id", "left")
        .fillna(False, ["in_training"])
        .select(
            "seller_id", "orders_90d", "in_training", "churn_probability", "risk_tier"
        )
    )
    return outputs.write_parquet("model_scores", scores)


def apply_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str, as_of: date
) -> DataFrame:
    """Load a saved model and return features, churn probability and risk tier for the sellers active at `as_of`."""
    model = ChurnModel.load(spark, model_dir)
    return scoring.with_risk_tiers(
        model.score(
            model_cohort(read_marketplace(spark, data_dir), as_of, model.inputs)
        )
    )


def leakage_model_comparison(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    later: date = NEXT_CUTOFF,
    settings: Boosting | None = None,
) -> DataFrame:
    """Measure how much leakage from post-cutoff features inflates ROC AUC, on the same cohort and split."""
    marketplace = read_marketplace(spark, data_dir)
    baseline = Experiment.prepare(marketplace, cutoff, settings)
    fits = run_concurrently(
        spark,
        Experiment.fit_holdout,
        [baseline, baseline.with_features_at(marketplace, later)],
    )
    evaluation = metrics.evaluate(
        {as_of: fit.held_out_scores() for as_of, fit in zip((cutoff, later), fits)},
        "as_of",
    )
    return evaluation.select(
        "as_of",
        lit(baseline.cohort.filter(col("split") == TRAIN).count())
        .cast("long")
        .alias("train_sellers"),
        col("seller_count").alias("test_sellers"),
        col("churned").alias("test_churned"),
        "roc_auc",
    )


def boosting_learning_curve(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    settings: Boosting | None = None,
) -> DataFrame:
    """Compute training and holdout loss after each boosting iteration to help choose the number of trees."""
    return explain.learning_curve(
        _prepare_experiment(spark, data_dir, cutoff, settings).fit_holdout()
    )


def churn_logistic_baseline(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Fit a regularised logistic regression on the full cohort as an interpretable baseline."""
    return fit_logistic_baseline(
        select_active_cohort(
            build_feature_matrix(read_marketplace(spark, data_dir), cutoff)
        ),
        FEATURES,
    )


def churn_model_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    grid: tuning.SearchGrid = tuning.SearchGrid(),
    settings: Boosting | None = None,
) -> DataFrame:
    """Rank the hyperparameters in `grid` by cross-validation, then refit the best on the full cohort and save it."""
    outputs = Outputs(spark, output_dir)
    experiment = Experiment.prepare(
        read_marketplace(spark, data_dir), cutoff, settings, grid.folds
    )
    search_experiment = replace(
        experiment,
        settings=settings or Boosting.for_session(spark, grid.fits_side_by_side()),
    )
    ranking = outputs.write_report(
        "model_tuning", tuning.search(search_experiment, grid), ["candidate_rank"]
    )
    if best := ranking.first():
        settings = replace(
            experiment.settings,
            trees=best.trees,
            depth=best.depth,
            learning_rate=best.learning_rate,
        )
        model = replace(
            experiment, settings=settings, oversample=best.oversample
        ).fit_everyone()
        model.save(spark, outputs.path(MODEL_FOLDER))
    return ranking.withColumn("is_best", col("candidate_rank") == 1)


def churn_walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = BACKTEST_CUTOFFS,
    settings: Boosting | None = None,
) -> DataFrame:
    """Backtest quarterly retraining to measure how well the model predicts next-quarter seller inactivity.

    `cutoffs` are ascending quarter ends. At each but the first, active sellers are scored by a model trained on the
    previous cutoff's cohort, whose labels are known by then. Metrics for each date are exported as a report.
    """
    settings = settings or Boosting.for_session(spark)
    marketplace = read_marketplace(spark, data_dir)
    inputs = ModelInputs.discover(marketplace.sellers)
    sellers = features.with_snapshot_features(marketplace.sellers, marketplace.listings)
    history = features.build_feature_history(
        sellers,
        features.build_seller_activity(marketplace.orders, marketplace.returns),
        cutoffs,
    )
    labelled = features.label_next_quarter_inactivity(
        select_active_cohort(history), marketplace.orders, cutoffs
    )
    encoded = inputs.encode(labelled).select(
        "as_of", "seller_id", "orders_90d", "label", *INPUT_COLUMNS
    )
    # Each step scans its two cohorts many times. Partitioning by date lets Spark prune the others.
    cohorts = staged(encoded, partition_by=["as_of"]).select(*encoded.columns)

    def train_and_score(cutoff_pair: tuple[date, date]) -> DataFrame:
        train_cohort, test_cohort = (
            cohorts.filter(col("as_of") == cutoff) for cutoff in cutoff_pair
        )
        model = Experiment(
            train_cohort, inputs, ClassCounts.of(train_cohort).is_imbalanced, settings
        ).fit_everyone()
        return checkpoint(model.score(test_cohort).drop(*INPUT_COLUMNS))

    scores = dict(
        zip(cutoffs[1:], run_concurrently(spark, train_and_score, pairwise(cutoffs)))
    )
    outputs = Outputs(spark, output_dir)
    evaluation = outputs.write_report(
        "backtest_quality", metrics.evaluate(scores, "as_of"), ["as_of"]
    )
    outputs.write_preview("backtest_quality", evaluation)
    return union_all(scores.values()).withColumnRenamed("label", "went_silent")
