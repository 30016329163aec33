"""Tests for report metrics against hand-calculated values, and for the exported files."""

from __future__ import annotations

import json
import logging
from datetime import date

import pytest

from stallwatch.operators.reports import catalogue_health
from stallwatch.plans import reports
from stallwatch.sources.csv_files import write_csv
from tests.support import collect_by_key, read_csv_records


def collect_report_metrics(report, skip):
    return collect_by_key(report, *report.columns[skip:])


def test_gmv_summary(spark, three_sellers):
    assert collect_report_metrics(
        reports.seller_gmv_summary(spark, three_sellers), skip=3
    ) == {
        "a": (500, 900, 900, 1, 500, 400, 25.0),
        "b": (0, 70, 70, 0, 0, 70, None),
        "c": (0, 0, 0, 0, 0, 0, None),
    }


def test_gmv_summary_ignores_orders_after_anchor_date(spark, three_sellers):
    summary = reports.seller_gmv_summary(spark, three_sellers, anchor=date(2024, 3, 30))
    assert collect_report_metrics(summary, skip=3)["a"] == (
        200,
        200,
        300,
        1,
        200,
        0,
        None,
    )


def test_return_rates(spark, three_sellers):
    assert collect_report_metrics(
        reports.seller_return_rates(spark, three_sellers), skip=3
    ) == {
        "a": (5, 1, 20.0, 0, 0, 1),
        "b": (3, 2, 66.7, 1, 1, 0),
        "c": (0, 0, None, 0, 0, 0),
    }


def test_pricing_benchmark(spark, three_sellers):
    assert collect_report_metrics(
        reports.category_pricing_benchmark(spark, three_sellers), skip=1
    ) == {
        "Shoes": (120, 110, 133.33, -10.0, 3),
        "Scarves": (900, 900, 900, 0.0, 1),
    }


def test_monthly_trend_includes_months_without_orders(spark, three_sellers):
    assert collect_report_metrics(
        reports.seller_monthly_trend(spark, three_sellers), skip=1
    ) == {
        "a": ("2024-01", 100, 0, 500, 0, 400, 500),
        "b": ("2024-01", 0, 50, 0, 0, 70, 0),
    }


def test_catalogue_percentages_round_half_up(table):
    listings = [
        (f"l{index}", "a", "Hat", "Hats", "2.00" if index < 10 else "1.00", "1.00")
        for index in range(32)
    ]
    health = catalogue_health(
        table("sellers", [("a",), ("b",)]), table("product_listings", listings)
    )
    assert collect_report_metrics(health, skip=3) == {
        "a": (32, 1.31, 31.3, 0.0),
        "b": (0, None, None, None),
    }


@pytest.fixture(scope="module")
def exported(spark, awkward, three_sellers, tmp_path_factory):
    """Overwrite an earlier export with the edge-case dataset's reports and return the directory and row counts."""
    output_dir = tmp_path_factory.mktemp("reports")
    reports.seller_reports_run(spark, three_sellers, str(output_dir))
    return output_dir, collect_by_key(
        reports.seller_reports_run(spark, awkward, str(output_dir)), "row_count"
    )


def test_exported_files_match_reported_row_counts(exported):
    output_dir, row_counts = exported
    assert {
        name: len(read_csv_records(output_dir / f"{name}.csv")) for name in row_counts
    } == row_counts


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("seller_gmv_summary", "gmv_last_30d"),
        ("seller_return_rates", "return_rate_pct"),
        ("category_pricing_benchmark", "price_gap_pct"),
        ("seller_catalogue_health", "total_listings"),
    ],
)
def test_exported_files_are_sorted_descending_with_nulls_last(exported, name, column):
    values = [
        float(record[column] or "-inf")
        for record in read_csv_records(exported[0] / f"{name}.csv")
    ]
    assert values == sorted(values, reverse=True)


def test_trend_file_header_contains_month_labels(exported):
    header = list(read_csv_records(exported[0] / "seller_monthly_trend.csv")[0])
    assert header == [
        "seller_id",
        "2024-01",
        "2024-02",
        "2024-03",
        "2024-04",
        "2024-05",
        "2024-06",
    ]


def test_report_previews_are_logged(spark, three_sellers, caplog):
    with caplog.at_level(logging.INFO, logger="stallwatch"):
        reports.seller_reports_run(spark, three_sellers)
    assert (
        "seller_gmv_summary: 3 rows, 10 columns" in caplog.text
        and "a | Twin | Shoes | 500.0" in caplog.text
    )


def test_report_previews_are_saved_regardless_of_log_level(exported):
    output_dir, row_counts = exported
    for name, row_count in row_counts.items():
        preview = json.loads((output_dir / "previews" / f"{name}.json").read_text())
        first_keys = [
            record[preview["columns"][0]]
            for record in read_csv_records(output_dir / f"{name}.csv")[:5]
        ]
        assert (
            preview["row_count"] == row_count
            and [row[0] for row in preview["first_rows"]] == first_keys
        )


def test_row_counts_come_from_the_written_files(spark, three_sellers, monkeypatch):
    monkeypatch.setattr(
        "stallwatch.sources.outputs.write_csv",
        lambda df, path: write_csv(df.limit(1), path),
    )
    assert set(
        collect_by_key(
            reports.seller_reports_run(spark, three_sellers), "row_count"
        ).values()
    ) == {1}


def test_sql_report_accepts_custom_query_and_anchor_date(spark, three_sellers):
    query = "SELECT count(*) FROM seller_orders WHERE order_date <= :as_of"
    assert (
        reports.anchored_sql_report(
            spark, three_sellers, query, date(2024, 1, 1)
        ).first()[0]
        == 2
    )


def test_sql_report_supports_table_aliases(spark, three_sellers):
    query = "SELECT count(*) FROM orders JOIN returns USING (order_id)"
    assert reports.anchored_sql_report(spark, three_sellers, query).first()[0] == 3
