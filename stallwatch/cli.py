"""Command-line interface. Run with `python -m stallwatch <command>` or through `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
import logging
import tempfile
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallwatch.ml.model import Boosting
from stallwatch.operators.scoring import RISK_TIERS
from stallwatch.plans import (
    analytics,
    churn_model,
    dashboard,
    features,
    ingest,
    monthly_close,
    refresh,
    reports,
    scoring,
)
from stallwatch.session import build_session
from stallwatch.sources.outputs import Outputs
from stallwatch.streaming import catalogue, orders, rescoring, returns
from stallwatch.workspace import enable_local_folder_fallback

Job = Callable[..., DataFrame]


def _required_arguments(job: Job) -> list[str]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


STREAMING_JOBS: dict[str, Job] = {
    "stream-orders": orders.stream_order_ingest,
    "stream-seller-gmv": orders.stream_seller_gmv_windows,
    "stream-category-gmv": orders.stream_category_rolling_gmv,
    "stream-silences": orders.stream_seller_silences,
    "stream-matches": returns.stream_order_return_match,
    "stream-alerts": returns.stream_return_rate_alerts,
    "stream-catalogue": catalogue.stream_catalogue_health,
    "stream-scores": rescoring.stream_churn_rescoring,
}

BATCH_JOBS: dict[str, Job] = {
    name: job
    for module in (
        analytics,
        churn_model,
        dashboard,
        features,
        ingest,
        monthly_close,
        refresh,
        reports,
        scoring,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__
    and not name.startswith("_")
    and _required_arguments(job) == ["spark", "data_dir"]
}


def run_job(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a batch job by name with its default settings and write the result as Parquet."""
    job = BATCH_JOBS[name]
    output_kwargs = (
        {"output_dir": output_dir}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    return Outputs(spark, output_dir).write_parquet(
        name, job(spark, data_dir, **output_kwargs)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stallwatch", description="Seller analytics and churn early warning."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Job, writes_output: bool = True
    ) -> argparse.ArgumentParser:
        summary = job.__doc__.splitlines()[0]
        # Suppress omitted options so that the job's own defaults apply.
        subparser = subparsers.add_parser(
            name,
            help=summary.replace("%", "%%"),
            description=summary,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        if writes_output:
            subparser.add_argument("output_dir", help="folder to write to")
        return subparser

    add_command("load", ingest.load_csv_files)
    add_command("load-lines", ingest.load_marketplace_tables)
    add_command("close", monthly_close.delivery_to_reports_run).add_argument(
        "--delivery-dir", help="folder of `csv_lines`"
    )
    add_command("audit", analytics.input_quality_audit, writes_output=False)
    add_command("reports", reports.seller_reports_run)

    sql_parser = add_command("sql", reports.anchored_sql_report, writes_output=False)
    sql_parser.add_argument("query", help="Spark SQL, which may use :as_of")
    sql_parser.add_argument("--as-of", type=date.fromisoformat)

    churn_parser = add_command("churn", churn_model.churn_risk_run)
    model_dashboard_parser = add_command(
        "model-dashboard", dashboard.filtered_model_dashboard
    )
    for subparser in (
        add_command("dashboard", dashboard.dashboard_refresh),
        model_dashboard_parser,
    ):
        subparser.add_argument("--scores-dir", help="output folder of `churn`")
        subparser.add_argument(
            "--categories", nargs="+", help="seller categories to show"
        )
        subparser.add_argument(
            "--risk-tiers", nargs="+", choices=RISK_TIERS, help="risk tiers to show"
        )
    refresh_parser = add_command("refresh", refresh.marketplace_full_refresh)
    refresh_parser.add_argument(
        "--rerun", nargs="+", choices=refresh.STAGES, help="stages to repeat"
    )
    for subparser in (churn_parser, refresh_parser):
        subparser.add_argument(
            "--cutoff", type=date.fromisoformat, help="last date that features may see"
        )
    for subparser in (churn_parser, refresh_parser, model_dashboard_parser):
        subparser.add_argument("--trees", type=int, help="number of boosted trees")
        subparser.add_argument(
            "--partitions",
            type=int,
            help="number of tasks that share the training rows",
        )
        subparser.add_argument(
            "--model-store", help="folder in which fits are kept and reused"
        )

    add_command("run", run_job).add_argument(
        "--job",
        dest="name",
        required=True,
        choices=sorted(BATCH_JOBS),
        metavar="NAME",
        help="one of %(choices)s",
    )
    for name, job in STREAMING_JOBS.items():
        add_command(name, job).add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stallwatch").setLevel(logging.INFO)
    enable_local_folder_fallback(tempfile.mkdtemp)
    spark = build_session()
    job = options.pop("job")
    if boosting_overrides := {
        name: options.pop(name)
        for name in ("trees", "partitions", "model_store")
        if name in options
    }:
        options["settings"] = replace(Boosting.for_session(spark), **boosting_overrides)
    if "scores_dir" in options:
        options["scores"] = scoring.read_scores(spark, options.pop("scores_dir"))
    job(spark, **options).show(truncate=40)
