"""Tests that streaming jobs match batch results regardless of arrival order, batch boundaries and restarts."""

from __future__ import annotations

import json
import os
from datetime import date, timedelta
from itertools import count, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stallwatch.ml.model import Boosting
from stallwatch.plans.churn_model import apply_saved_model
from stallwatch.sources.outputs import Outputs
from stallwatch.streaming import catalogue, orders, rescoring, results_sql, returns
from stallwatch.streaming.batches import BucketedTable
from tests import marketplaces
from tests.marketplaces import RECORDED_AT
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    fail_before_commit,
)

LOG_TABLES = ("seller_orders", "order_returns", "listing_changes")

JOBS = [
    orders.stream_order_ingest,
    orders.stream_seller_gmv_windows,
    orders.stream_category_rolling_gmv,
    orders.stream_seller_silences,
    returns.stream_order_return_match,
    returns.stream_return_rate_alerts,
    catalogue.stream_catalogue_health,
]


class StreamingInputFolder:
    """Input folder seeded with the static edge-case tables. Log tables are written one file at a time."""

    def __init__(self, base_dir):
        self.tables = marketplaces.make_edge_case_tables()
        self.folder = base_dir / "in"
        self.numbers = count()
        self.folders = str(self.folder), str(base_dir / "out")
        for name in LOG_TABLES:
            (self.folder / f"{name}.parquet").mkdir(parents=True)
        for name in ("sellers", "product_listings"):
            pq.write_table(
                make_arrow_table(name, self.tables[name]),
                self.folder / f"{name}.parquet",
            )

    def deliver(self, table_name, rows):
        path = self.folder / f"{table_name}.parquet" / f"{next(self.numbers)}.parquet"
        pq.write_table(make_arrow_table(table_name, rows), path)
        return path

    def deliver_third(self, offset):
        for name in LOG_TABLES:
            self.deliver(name, self.tables[name][offset::3])


@pytest.fixture
def inbox(tmp_path):
    return StreamingInputFolder(tmp_path)


def run_with_interruptions(run_job):
    """Retry a job until it succeeds, injecting a failure before each attempt's second table commit."""
    for failure_count in range(20):
        try:
            with fail_before_commit(2):
                return run_job(), failure_count
        except StreamingQueryException as error:
            assert "Stopped" in str(error)
    raise AssertionError("The job makes no progress between stops.")


@pytest.mark.parametrize("job", JOBS)
def test_stream_matches_batch_result_after_new_files_and_restarts(spark, inbox, job):
    sql = getattr(results_sql, job.__name__.upper())
    job(spark, *inbox.folders).collect()

    inbox.deliver_third(0)
    inbox.deliver_third(1)
    assert_matches_sql(
        job(spark, *inbox.folders, files_per_batch=1), sql, inbox.folders[0]
    )

    inbox.deliver_third(2)
    result, failure_count = run_with_interruptions(lambda: job(spark, *inbox.folders))
    assert failure_count > 0
    assert_matches_sql(result, sql, inbox.folders[0])
    assert_matches_sql(job(spark, *inbox.folders), sql, inbox.folders[0])


def make_order_row(id_suffix, order_date, seller="s1"):
    return (f"o{id_suffix}", seller, order_date, "1.00", 1, "Knit", RECORDED_AT)


def test_ingests_file_with_old_modification_time(spark, inbox):
    inbox.deliver("seller_orders", [make_order_row(1, "2024-01-01")])
    orders.stream_order_ingest(spark, *inbox.folders)
    os.utime(
        inbox.deliver("seller_orders", [make_order_row(2, "2024-01-01")]),
        (10**9, 10**9),
    )
    assert orders.stream_order_ingest(spark, *inbox.folders).count() == 2


def test_return_is_matched_to_late_arriving_order(spark, inbox):
    inbox.deliver(
        "order_returns", [("r1", "o1", "s1", "2024-01-31", "damaged", RECORDED_AT)]
    )
    assert collect_by_key(
        returns.stream_order_return_match(spark, *inbox.folders), "status"
    ) == {"r1": "no_order"}
    inbox.deliver("seller_orders", [make_order_row(1, "2024-01-01")])
    matches = returns.stream_order_return_match(spark, *inbox.folders)
    assert matches.select("return_id", "delay_days", "status").collect() == [
        ("r1", 30, "matched")
    ]


def test_later_orders_retract_return_rate_alert(spark, inbox):
    inbox.deliver(
        "order_returns", [("r1", "o1", "s1", "2024-01-31", "damaged", RECORDED_AT)]
    )
    inbox.deliver("seller_orders", [make_order_row(i, "2024-01-01") for i in range(5)])
    assert collect_by_key(
        returns.stream_return_rate_alerts(spark, *inbox.folders), "return_rate"
    ) == {"s1": 20}
    inbox.deliver("seller_orders", [make_order_row(5, "2024-01-02")])
    assert returns.stream_return_rate_alerts(spark, *inbox.folders).count() == 0


def test_inactivity_gap_is_split_by_late_order_and_extended_by_other_sellers_orders(
    spark, inbox
):
    def get_inactive_days():
        gaps_df = orders.stream_seller_silences(spark, *inbox.folders).orderBy(
            "last_order_date"
        )
        return [row.silent_days for row in gaps_df.collect()]

    inbox.deliver(
        "seller_orders",
        [make_order_row(1, "2024-01-01"), make_order_row(2, "2024-03-03")],
    )
    assert get_inactive_days() == [61]
    inbox.deliver(
        "seller_orders",
        [make_order_row(3, "2024-02-01"), make_order_row(4, "2024-04-03", seller="s2")],
    )
    assert get_inactive_days() == [30, 30, 31]


def test_streaming_scores_match_batch_scores(spark, inbox):
    def run_job():
        return rescoring.stream_churn_rescoring(
            spark, *inbox.folders, files_per_batch=1, settings=Boosting(trees=3)
        )

    inbox.deliver_third(0)
    run_job()
    inbox.deliver_third(1)
    inbox.deliver_third(2)
    stream_scores, _ = run_with_interruptions(run_job)

    data_dir, output_dir = inbox.folders
    assert (
        str(stream_scores.first().as_of) == "2024-06-17"
        and stream_scores.select("churn_probability").distinct().count() > 1
    )
    batch_scores = apply_saved_model(
        spark, data_dir, f"{output_dir}/churn_model", stream_scores.first().as_of
    )
    columns = stream_scores.drop("as_of").columns
    assert_same_rows(
        stream_scores.select(*columns).collect(),
        batch_scores.select(*columns).collect(),
    )

    inbox.deliver("seller_orders", [make_order_row("much later", "2025-01-01")])
    assert collect_by_key(run_job(), "orders_90d") == {"s1": 1}


@pytest.mark.parametrize(
    ("job", "state", "result", "retires"),
    [
        (
            orders.stream_seller_gmv_windows,
            "recent_seller_days",
            "seller_gmv_windows",
            True,
        ),
        (rescoring.stream_churn_rescoring, "recent_activity", "live_risk_scores", True),
        (
            catalogue.stream_catalogue_health,
            "listing_prices",
            "catalogue_health",
            False,
        ),
        (returns.stream_order_return_match, "order_index", "waiting_returns", False),
    ],
)
def test_micro_batches_do_not_rewrite_state_or_accumulate_output_folders(
    spark, inbox, tmp_path, job, state, result, retires
):
    for batch in range(10):
        days = [
            date(2023, 6, 1) + timedelta(23 * batch - days_late)
            for days_late in (0, 1, 29, 30, 60, 89)
        ]
        inbox.deliver(
            "seller_orders",
            [
                make_order_row(f"{batch} {i}", day, f"s{i % 2}")
                for i, day in enumerate(days)
            ],
        )
        inbox.deliver(
            "order_returns",
            [(f"r{batch}", f"o{9 - batch} 0", "s1", days[0], "damaged", RECORDED_AT)],
        )
        inbox.deliver(
            "listing_changes",
            inbox.tables["listing_changes"][5 * batch : 5 * batch + 5],
        )
    if job is rescoring.stream_churn_rescoring:
        assert job(spark, *inbox.folders, files_per_batch=1).count() == 2
    else:
        sql = getattr(results_sql, job.__name__.upper())
        assert_matches_sql(
            job(spark, *inbox.folders, files_per_batch=1), sql, inbox.folders[0]
        )

    entries = [
        json.loads(path.read_text())
        for path in sorted(tmp_path.glob(f"out/{state}/_journal/*.json"))
    ]
    assert [entry["batch"] for entry in entries[-10:]] == list(range(10))
    for before, after in pairwise(entry["folders"] for entry in entries):
        assert all(
            before[folder] < min(after.values())
            for folder in before.keys() - after.keys()
        )
    assert (entries[0]["folders"].keys() <= entries[-1]["folders"].keys()) != retires
    assert len(list(tmp_path.glob(f"out/{result}/rows-*"))) <= 2


def test_lookup_reads_only_matching_buckets(spark, tmp_path):
    BucketedTable(
        Outputs(spark, str(tmp_path)), "index", "id", 8, lambda df: df
    ).append(spark.range(200))
    matched_df = BucketedTable(
        Outputs(spark, str(tmp_path)), "index", "id", 3, lambda df: df
    ).look_up(spark.range(7, 8))
    assert (
        matched_df.collect() == [(7,)]
        and sum("/index/" in path for path in matched_df.inputFiles()) == 1
    )
