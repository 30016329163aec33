"""Maintain a live risk table by applying a saved churn model to the order and return streams."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallwatch.functions.dates import to_date_column, month_ends, month_number
from stallwatch.ml.experiment import Experiment
from stallwatch.ml.model import Boosting, ChurnModel
from stallwatch.operators import features
from stallwatch.operators.reports import anchor_date
from stallwatch.operators.reshape import sum_by_keys, union_all
from stallwatch.operators.scoring import with_risk_tiers
from stallwatch.plans.churn_model import MODEL_FOLDER
from stallwatch.sources.outputs import Outputs
from stallwatch.sources.tables import FILES_PER_BATCH, read_marketplace
from stallwatch.streaming.batches import (
    process_available_batches,
    split_orders_and_returns,
    stream_orders_and_returns,
)
from stallwatch.workspace import staged


def _aggregate_daily_activity(activity: DataFrame) -> DataFrame:
    return sum_by_keys(activity.dropna(subset=["day"]), ["seller_id", "day"])


def _earliest_required_month(as_of: date | None) -> int:
    """Return the earliest `month_number` needed to compute features for this or any later as-of date."""
    if as_of is None:
        return 0
    first_month_end = month_ends(as_of, features.TREND_MONTHS)[0]
    return first_month_end.year * 100 + first_month_end.month


def stream_churn_rescoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    model_dir: str | None = None,
    settings: Boosting | None = None,
) -> DataFrame:
    """Rescore active sellers as of the latest order date after each micro-batch, dropping inactive sellers.

    Daily aggregates are partitioned by month and retained for six months. If the as-of date is unchanged, only the
    sellers in the batch are rescored. When it advances, every seller's features change, so all are rescored.

    The model is loaded from `model_dir`. If that is omitted, a model is trained on the first call and saved for reuse.
    """
    outputs = Outputs(spark, output_dir)
    marketplace = read_marketplace(spark, data_dir)
    if model_dir is None:
        model_dir = outputs.path(MODEL_FOLDER)
        if not ChurnModel.is_stored(spark, model_dir):
            Experiment.prepare(
                marketplace, features.DEFAULT_CUTOFF, settings
            ).fit_everyone().save(spark, model_dir)
    model = ChurnModel.load(spark, model_dir)
    sellers = staged(
        features.with_snapshot_features(marketplace.sellers, marketplace.listings)
    )
    activity_table = outputs.table(
        "recent_activity", month_number("day"), _aggregate_daily_activity
    )
    scores_table = outputs.table("live_risk_scores")

    def process_batch(events: DataFrame, batch_id: int) -> None:
        new_activity = staged(
            _aggregate_daily_activity(
                features.build_seller_activity(*split_orders_and_returns(events))
            )
        )
        previous_as_of = (
            date.fromisoformat(scores_table.note()) if scores_table.note() else None
        )
        as_of = max(
            filter(
                None,
                [
                    previous_as_of,
                    anchor_date(new_activity.filter(col("order_rows") > 0), "day"),
                ],
            ),
            default=None,
        )
        first_month = _earliest_required_month(as_of)
        expired_months = {
            month for month in activity_table.partitions() if month < first_month
        }
        activity_table.append(
            new_activity.filter(month_number("day") >= first_month),
            batch_id,
            expired_months,
        )

        affected_sellers, activity, unchanged_scores = (
            sellers,
            activity_table.read(),
            [],
        )
        if scores_table.exists() and as_of == previous_as_of:
            seller_ids = staged(new_activity.select("seller_id").distinct())
            affected_sellers, activity = (
                df.join(seller_ids, "seller_id", "left_semi")
                for df in (affected_sellers, activity)
            )
            unchanged_scores = [
                scores_table.read().join(seller_ids, "seller_id", "left_anti")
            ]
        cohort = features.select_active_cohort(
            features.with_event_features(affected_sellers, activity, as_of)
        )
        new_scores = with_risk_tiers(model.score(model.inputs.encode(cohort))).select(
            "seller_id",
            to_date_column(as_of).alias("as_of"),
            "orders_90d",
            "return_rate",
            "churn_probability",
            "risk_tier",
        )
        scores_table.replace(
            union_all([new_scores, *unchanged_scores]),
            batch_id,
            note=as_of and as_of.isoformat(),
        )

    process_available_batches(
        stream_orders_and_returns(outputs, data_dir, files_per_batch),
        outputs,
        "churn_rescoring",
        process_batch,
    )
    return scores_table.read()
