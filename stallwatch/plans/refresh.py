"""Resumable full refresh of the reports, churn model and dashboard datasets."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from stallwatch.functions.numbers import total
from stallwatch.ml.model import Boosting
from stallwatch.operators.features import DEFAULT_CUTOFF
from stallwatch.operators.reshape import cast_decimals_to_double, combine_single_rows
from stallwatch.operators.scoring import MEDIUM, is_high_risk
from stallwatch.plans.churn_model import churn_risk_run
from stallwatch.plans.dashboard import dashboard_refresh
from stallwatch.plans.reports import read_report, read_reports, seller_reports_run
from stallwatch.plans.scoring import read_scores
from stallwatch.sources.folders import Journal
from stallwatch.sources.outputs import Outputs

STAGES = ("reports", "churn", "dashboard")
REPORTS, CHURN, DASHBOARD = STAGES
_REPORT_SUMMARY = f"{REPORTS}/summary"

log = logging.getLogger(__name__)


def marketplace_full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    settings: Boosting | None = None,
    rerun: Sequence[str] = (),
) -> DataFrame:
    """Run the three stages and return a single row that reconciles their outputs.

    Each stage writes to a directory named after it and is marked complete only once all its files are written.
    After an interruption, a call with the same arguments resumes at the incomplete stage; after a complete refresh
    it starts over. `rerun` names the stages to repeat instead. The dashboard is then rebuilt too, so that it never
    shows stale scores or reports.
    """
    if unknown_stages := set(rerun) - set(STAGES):
        raise ValueError(
            f"Unknown stages {sorted(unknown_stages)}; choose from {STAGES}."
        )
    outputs = Outputs(spark, output_dir)
    stages: dict[str, Callable[[str], DataFrame]] = {
        REPORTS: lambda path: outputs.write_parquet(
            _REPORT_SUMMARY, seller_reports_run(spark, data_dir, path)
        ),
        CHURN: lambda path: churn_risk_run(spark, data_dir, path, cutoff, settings),
        DASHBOARD: lambda path: dashboard_refresh(
            spark,
            data_dir,
            path,
            read_scores(spark, outputs.path(CHURN)),
            read_reports(spark, outputs.path(REPORTS)),
        ),
    }

    journal = Journal(spark, outputs.path("_progress"))
    arguments = [data_dir, cutoff.isoformat(), repr(settings)]
    latest_entry = journal.latest()
    completed_stages = (
        latest_entry["finished"]
        if latest_entry and latest_entry["arguments"] == arguments
        else []
    )
    if rerun:
        completed_stages = [
            stage for stage in completed_stages if stage not in (*rerun, DASHBOARD)
        ]
    elif DASHBOARD in completed_stages:
        completed_stages = []
    journal.add({"arguments": arguments, "finished": completed_stages})

    for name, run_stage in stages.items():
        if name in completed_stages:
            log.info("Stage %s is already finished.", name)
            continue
        run_stage(outputs.path(name))
        completed_stages.append(name)
        journal.add({"arguments": arguments, "finished": completed_stages})
    return _reconcile(outputs)


def _reconcile(outputs: Outputs) -> DataFrame:
    spark = outputs.spark
    summary_df = combine_single_rows(
        spark.read.parquet(outputs.path(f"{_REPORT_SUMMARY}.parquet")).agg(
            F.max("anchor_date").alias("anchor_date")
        ),
        read_report(spark, outputs.path(REPORTS), "seller_gmv_summary").agg(
            count("*").alias("reported_sellers")
        ),
        read_scores(spark, outputs.path(CHURN)).agg(
            count("*").alias("scored_sellers"),
            total("gmv_30d").alias("gmv_30d"),
            count_if(is_high_risk()).alias("high_sellers"),
            count_if(col("risk_tier") == MEDIUM).alias("medium_sellers"),
            total("gmv_30d", is_high_risk()).alias("gmv_at_risk"),
        ),
        spark.read.parquet(outputs.path(f"{DASHBOARD}/watchlist.parquet")).agg(
            count("*").alias("watchlist_rows")
        ),
    )
    return cast_decimals_to_double(summary_df)
