"""A labelled cohort with its train/test split and cross-validation folds, and the models fitted on them."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from stallwatch.ml.inputs import INPUT_COLUMNS, ModelInputs, model_cohort
from stallwatch.ml.model import Boosting, ChurnModel, TrainingSet
from stallwatch.ml.neighbours import nearest_neighbours
from stallwatch.ml.sampling import (
    NUM_FOLDS,
    TEST,
    ClassCounts,
    assign_stratified_splits,
)
from stallwatch.ml.smote import (
    count_required_synthetic_rows,
    generate_synthetic_rows,
    with_synthetic_rows,
)
from stallwatch.operators.features import build_feature_matrix
from stallwatch.operators.reshape import union_all
from stallwatch.sources.tables import Marketplace
from stallwatch.workspace import checkpoint, run_concurrently, staged


@dataclass(frozen=True)
class FitResult:
    """A fitted model with its held-out sellers and training set. `training` is None for a loaded model."""

    name: str
    model: ChurnModel
    held_out: DataFrame
    training: TrainingSet | None = None

    def held_out_scores(self) -> DataFrame:
        """Return the held-out sellers with their `churn_probability`."""
        return self.model.score(self.held_out)

    def save(self, model_dir: str) -> None:
        """Save the model so that an experiment with the same `model_dir` can load it."""
        self.model.save(
            self.held_out.sparkSession, posixpath.join(model_dir, self.name)
        )


def pooled_scores(fits: Sequence[FitResult]) -> DataFrame:
    """Union the out-of-sample predictions of all `fits`."""
    return union_all(fit.held_out_scores() for fit in fits)


@dataclass(frozen=True)
class Experiment:
    """Fits models on a cohort computed once. The full cohort's class balance decides oversampling for every fit.

    If `model_dir` is set, models saved by an earlier run on the same cohort are loaded instead of fitted.
    """

    cohort: DataFrame
    inputs: ModelInputs
    oversample: bool
    settings: Boosting
    folds: int = NUM_FOLDS
    model_dir: str | None = None

    @classmethod
    def prepare(
        cls,
        market: Marketplace,
        cutoff: date,
        settings: Boosting | None,
        num_folds: int = NUM_FOLDS,
    ) -> Experiment:
        """Build the cohort at `cutoff` and assign splits and folds. `settings` defaults to the session's settings."""
        settings = settings or Boosting.for_session(market.sellers.sparkSession)
        inputs = ModelInputs.discover(market.sellers)
        # Checkpoint to avoid building features twice: split assignment makes an extra pass to choose range bounds.
        sellers = checkpoint(model_cohort(market, cutoff, inputs))
        # Stage the cohort: every fit scans it several times, and each scan needs only a few columns.
        cohort = staged(
            assign_stratified_splits(sellers, folds=num_folds, seed=settings.seed)
        )
        return cls(
            cohort, inputs, ClassCounts.of(cohort).is_imbalanced, settings, num_folds
        )

    def with_features_at(self, market: Marketplace, as_of: date) -> Experiment:
        """Return a copy with inputs recomputed at `as_of`, keeping the same sellers, labels, splits and folds."""
        inputs_df = self.inputs.encode(build_feature_matrix(market, as_of)).select(
            "seller_id", *INPUT_COLUMNS
        )
        assignments_df = self.cohort.select("seller_id", "label", "split", "fold")
        return replace(
            self, cohort=checkpoint(assignments_df.join(inputs_df, "seller_id"))
        )

    def training_sets(self, holdout_conditions: Sequence[Column]) -> list[TrainingSet]:
        """Build one training set per holdout condition from the sellers that do not match it.

        SMOTE uses only each set's training rows to avoid leakage. All sets share one nearest-neighbour search.
        """
        spark = self.cohort.sparkSession
        train_dfs = [self.cohort.filter(~condition) for condition in holdout_conditions]
        class_counts = run_concurrently(spark, ClassCounts.of, train_dfs)
        synthetic_counts = [
            count_required_synthetic_rows(counts) if self.oversample else 0
            for counts in class_counts
        ]
        minority_filters = [
            ~cond & (col("label") == counts.minority_label)
            for cond, counts in zip(holdout_conditions, class_counts)
        ]
        neighbours = (
            checkpoint(nearest_neighbours(self.cohort, minority_filters))
            if any(synthetic_counts)
            else None
        )

        def build_training_set(index: int) -> TrainingSet:
            train_df = train_dfs[index]
            counts = class_counts[index]
            if synthetic_counts[index]:
                subset_neighbours = neighbours.filter(col("subset") == index)
                synthetic_df = generate_synthetic_rows(
                    train_df,
                    subset_neighbours,
                    counts,
                    synthetic_counts[index],
                    self.settings.seed,
                )
                train_df = with_synthetic_rows(train_df, synthetic_df)
                counts = ClassCounts(counts.majority, counts.majority)
            return TrainingSet.lay_out(
                train_df, self.inputs, counts, self.settings.partitions
            )

        return run_concurrently(spark, build_training_set, range(len(train_dfs)))

    def _fit_each(self, holdout_conditions: Mapping[str, Column]) -> list[FitResult]:
        spark = self.cohort.sparkSession
        training_sets = (
            {}
            if self.model_dir
            else dict(
                zip(
                    holdout_conditions,
                    self.training_sets(list(holdout_conditions.values())),
                )
            )
        )

        def fit_or_load(name: str) -> FitResult:
            if self.model_dir:
                model = ChurnModel.load(spark, posixpath.join(self.model_dir, name))
            else:
                model = training_sets[name].fit(self.settings)
            return FitResult(
                name,
                model,
                self.cohort.filter(holdout_conditions[name]),
                training_sets.get(name),
            )

        # A fit is a long sequence of short Spark jobs, so several concurrent fits take little longer than one.
        return run_concurrently(spark, fit_or_load, holdout_conditions)

    def _holdout(self) -> dict[str, Column]:
        return {"holdout": col("split") == TEST}

    def _each_fold(self) -> dict[str, Column]:
        return {f"fold_{fold}": col("fold") == fold for fold in range(self.folds)}

    def fit_everyone(self) -> ChurnModel:
        """Fit a model on the full cohort for future scoring."""
        return self._fit_each({"everyone": lit(False)})[0].model

    def fit_holdout(self) -> FitResult:
        """Fit a model with the test split held out."""
        return self._fit_each(self._holdout())[0]

    def fit_folds(self) -> list[FitResult]:
        """Fit one model per cross-validation fold, with that fold held out."""
        return self._fit_each(self._each_fold())

    def fit_holdout_and_folds(self) -> tuple[FitResult, list[FitResult]]:
        """Fit the holdout and cross-validation models concurrently."""
        holdout_fit, *fold_fits = self._fit_each(self._holdout() | self._each_fold())
        return holdout_fit, fold_fits
