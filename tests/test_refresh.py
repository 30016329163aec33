"""End-to-end tests for the refresh from CSV exports to dashboard datasets, including the CLI and failure recovery."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from stallwatch import cli
from stallwatch.ml.model import Boosting
from stallwatch.plans import refresh
from stallwatch.sources.csv_files import write_csv
from stallwatch.sources.tables import CSV_NAMES, read_marketplace
from tests.support import Stopped, read_csv_records, require_dataset_dir


def test_cli_refresh_builds_dashboard_from_csv_exports(spark, tmp_path, capsys):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for name, df in (
        read_marketplace(spark, require_dataset_dir("sf0.01")).by_name().items()
    ):
        write_csv(df, str(data_dir / CSV_NAMES[name]))
    cli.main(["refresh", str(data_dir), str(output_dir), "--trees", "3"])
    assert "watchlist_rows" in capsys.readouterr().out

    scores = read_csv_records(output_dir / "churn" / "seller_risk_scores.csv")
    probabilities = [float(record["churn_probability"]) for record in scores]
    assert len(scores) > 400 and probabilities == sorted(probabilities, reverse=True)
    watchlist = (
        spark.read.parquet(str(output_dir / "dashboard" / "watchlist.parquet"))
        .orderBy("list_position")
        .collect()
    )
    at_risk_ids = [
        record["seller_id"] for record in scores if record["risk_tier"] != "Low"
    ]
    assert [row.seller_id for row in watchlist] == at_risk_ids

    expected_counts = {
        "class_balance": 1,
        "model_evaluation": 2,
        "classification_report": 4,
        "churn_drivers": 10,
        "risk_summary": 1,
    }
    assert {
        name: len(read_csv_records(output_dir / "churn" / f"{name}.csv"))
        for name in expected_counts
    } == expected_counts


def test_cli_runs_batch_job_by_name(spark, three_sellers, tmp_path):
    cli.main(["run", three_sellers, str(tmp_path), "--job", "seller_risk_scores"])
    assert spark.read.parquet(str(tmp_path / "seller_risk_scores.parquet")).count() == 2
    cli.main(
        [
            "dashboard",
            three_sellers,
            str(tmp_path / "dashboard"),
            "--scores-dir",
            str(tmp_path),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "dashboard" / "portfolio_kpis.parquet"))
        .first()
        .gmv_30d
        == 300
    )


def test_stages_resume_after_failure_and_can_be_rerun(
    spark, three_sellers, tmp_path, monkeypatch
):
    stages = []
    for name in ("seller_reports_run", "churn_risk_run", "dashboard_refresh"):
        stages.append(Mock(wraps=getattr(refresh, name)))
        monkeypatch.setattr(refresh, name, stages[-1])

    def run_refresh(**options):
        options["settings"] = Boosting(trees=1)
        result = refresh.marketplace_full_refresh(
            spark, three_sellers, str(tmp_path), **options
        ).first()
        assert (str(result.anchor_date), *result[1:]) == (
            "2024-06-30",
            3,
            2,
            300,
            1,
            0,
            300,
            1,
        )
        return [stage.call_count for stage in stages]

    stages[2].side_effect = Stopped
    with pytest.raises(Stopped):
        run_refresh()
    stages[2].side_effect = None
    assert run_refresh() == [1, 1, 2]
    assert run_refresh(rerun=["reports"]) == [2, 1, 3]
    assert run_refresh() == [3, 2, 4]


def test_empty_tables_reconcile_to_zero(spark, empty):
    assert refresh.marketplace_full_refresh(spark, empty).collect() == [
        (None, 0, 0, 0, 0, 0, 0, 0)
    ]
