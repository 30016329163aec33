"""Tests for the output and idempotency of load and merge jobs."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from stallwatch.functions.dates import month_number
from stallwatch.operators import deliveries
from stallwatch.plans import ingest, ingest_sql, monthly_close
from stallwatch.sources.stored_table import StoredTable
from tests.marketplaces import THREE_SELLERS
from tests.support import (
    Stopped,
    assert_matches_sql,
    collect_by_key,
    read_csv_records,
    fail_before_commit,
    write_tables,
)


def test_invalid_lines_are_quarantined_with_reason(spark, awkward, tmp_path):
    for _ in range(2):
        row_counts = collect_by_key(
            ingest.load_marketplace_tables(spark, awkward, str(tmp_path)), "rows_loaded"
        )
    assert {name: spark.table(name).count() for name in row_counts} == row_counts

    rejected_rows = (
        spark.table("quarantined_lines")
        .filter("file_name = 'seller_orders.csv'")
        .collect()
    )
    reasons = {row.line_text.split(",")[0]: row.reason for row in rejected_rows}
    assert reasons == {
        **dict.fromkeys(['broken"header', "y3", "y4", "y5", "y6", "y7"], "malformed"),
        **dict.fromkeys(["", '""'], "missing_id"),
        **dict.fromkeys([*(f"x{i}" for i in range(1, 10)), "y1", "y2"], "bad_value"),
    }


def test_seller_upsert_is_idempotent(spark, awkward, tmp_path):
    first_run_df = ingest.seller_master_upsert(spark, awkward, str(tmp_path))
    second_run_df = ingest.seller_master_upsert(spark, awkward, str(tmp_path))
    outcomes = collect_by_key(first_run_df, "outcome")
    expected = {
        "same": "unchanged",
        "s1": "updated",
        "s2": "unchanged",
        "fresh": "inserted",
    }
    assert {seller_id: outcomes[seller_id] for seller_id in expected} == expected
    assert set(collect_by_key(second_run_df, "outcome").values()) == {"unchanged"}
    stored_df = StoredTable(spark, str(tmp_path / "seller_master")).read()
    assert set(stored_df.collect()) == set(first_run_df.drop("outcome").collect())


def test_order_date_correction_removes_row_from_old_partition(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        seller_orders=[
            ("o1", "a", "2024-01-05", "1.00", 1, "Hats", "2024-01-05T00:00:00")
        ],
        csv_lines=[(1, "seller_orders", "july.csv", "o1,a,2024-02-05,1.00,1,Hats")],
    )
    merged_df = ingest.orders_delivery_merge(spark, data_dir).select(
        "order_id", "order_date", "origin"
    )
    assert merged_df.collect() == [("o1", date(2024, 2, 5), "corrected")]


@pytest.mark.parametrize(
    ("job", "sql", "commit"),
    [
        (ingest.orders_delivery_merge, ingest_sql.ORDERS_DELIVERY_MERGE, 2),
        (ingest.listing_snapshot_upsert, ingest_sql.LISTING_SNAPSHOT_UPSERT, 1),
        (
            ingest.monthly_gmv_incremental_merge,
            ingest_sql.MONTHLY_GMV_INCREMENTAL_MERGE,
            3,
        ),
    ],
    ids=["orders", "listings", "monthly_gmv"],
)
def test_merge_recovers_from_failure_and_is_idempotent(
    spark, awkward, tmp_path, job, sql, commit
):
    with fail_before_commit(commit), pytest.raises(Stopped):
        job(spark, awkward, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(job(spark, awkward, str(tmp_path)), sql, awkward)


def test_out_of_order_upsert_does_not_restore_deleted_listing(spark, tmp_path):
    snapshot = [("l1", "a", "Hat", "Hats", "1.00", "1.00")]
    for change in [
        (1, "2024-07-09T00:00:00", "delete", "l1"),
        (2, "2024-07-02T00:00:00", "upsert", *snapshot[0]),
    ]:
        data_dir = write_tables(
            tmp_path / "in", product_listings=snapshot, listing_changes=[change]
        )
        assert (
            ingest.listing_snapshot_upsert(
                spark, data_dir, str(tmp_path / "out")
            ).count()
            == 0
        )


def test_incremental_monthly_gmv_matches_full_recompute(spark, tmp_path):
    def run_merge(recorded_days, delivery_starts=ingest.DELIVERY_STARTS):
        orders = [
            (day, "a", "2024-04-05", "1.50", 1, "Hats", f"2024-{day}T00:00:00")
            for day in recorded_days
        ]
        data_dir = write_tables(tmp_path / "in", seller_orders=orders)
        (row,) = ingest.monthly_gmv_incremental_merge(
            spark, data_dir, str(tmp_path / "out"), delivery_starts
        ).collect()
        return row[2:]

    assert run_merge(["08-02"]) == (1, 1.5, 4, 4)
    assert run_merge(["08-02", "07-09"]) == (2, 3, 4, 4)
    assert run_merge(
        ["08-02", "07-09"], [*ingest.DELIVERY_STARTS, date(2024, 8, 1)]
    ) == (2, 3, 4, 5)
    assert run_merge(["08-02", "07-09", "04-05"]) == (3, 4.5, 1, 4)
    num_commits = len(list(tmp_path.glob("out/monthly_gmv/_journal/*.json")))
    assert run_merge(["08-02", "07-09", "04-05"]) == (3, 4.5, 1, 4)
    assert len(list(tmp_path.glob("out/monthly_gmv/_journal/*.json"))) == num_commits


def test_monthly_gmv_requires_recorded_at(spark, awkward, tmp_path):
    ingest.load_marketplace_tables(spark, awkward, str(tmp_path / "loaded"))
    (tmp_path / "orders.csv").write_text(
        "order_id,seller_id,order_date,gmv,num_items,category\n"
    )
    for data_dir in (tmp_path / "loaded", tmp_path):
        with pytest.raises(ValueError, match="recorded_at"):
            ingest.monthly_gmv_incremental_merge(spark, str(data_dir))


def test_monthly_close_resumes_interrupted_delivery_before_next(spark, tmp_path):
    def write_delivery(name, *lines):
        numbered_lines = [
            (line_id, table, f"{name}.csv", text)
            for line_id, (table, text) in enumerate(lines)
        ]
        return write_tables(tmp_path / name, **THREE_SELLERS, csv_lines=numbered_lines)

    july_dir = write_delivery(
        "july",
        ("seller_orders", "o7,c,2024-07-02,8.00,1,Sports"),
        ("seller_orders", "o9,c,someday,1.00,1,Sports"),
        ("product_listings", "l4,c,Shawl,Sports,3.00,2.00"),
    )
    august_dir = write_delivery(
        "august", ("seller_orders", "o9,c,2024-08-01,2.00,1,Sports")
    )
    output_dir = str(tmp_path / "out")
    with fail_before_commit(8), pytest.raises(Stopped):
        monthly_close.delivery_to_reports_run(spark, july_dir, output_dir)
    assert not (tmp_path / "out" / "reports").exists()

    for _ in range(2):
        result_df = monthly_close.delivery_to_reports_run(
            spark, july_dir, output_dir, delivery_dir=august_dir
        )
        metrics = collect_by_key(
            result_df,
            "total_orders",
            "total_returns",
            "total_listings",
            "gmv_prev_month",
            "gmv_six_months",
        )
        assert metrics == {
            "a": (5, 1, 3, 0, 1400),
            "b": (2, 1, 0, 0, 70),
            "c": (2, 1, 1, 8, 10),
        }
    assert (
        len(read_csv_records(tmp_path / "out" / "reports" / "seller_gmv_summary.csv"))
        == 3
    )
    quarantine_df = StoredTable(spark, f"{output_dir}/quarantined_lines").read()
    assert quarantine_df.select("file_name", "line_id", "reason").collect() == [
        ("july.csv", 1, "bad_value")
    ]


def test_initial_close_deduplicates_and_partitions_by_month_in_one_shuffle(
    spark, table, tmp_path, monkeypatch, capsys
):
    orders = [
        ("o1", "a", "2024-01-05"),
        ("o2", "a", "2024-02-05"),
        ("o3", "b", None),
        ("o4", "b", "2024-01-06"),
    ]
    data_dir = write_tables(tmp_path / "in", seller_orders=orders * 3)
    validated_lines = deliveries.validate_lines(
        table("csv_lines", [(1, "seller_orders", "july.csv", "o2,c,2024-03-01,,,")])
    )
    orders_table = StoredTable(
        spark, str(tmp_path / "orders"), month_number("order_date")
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path, **options):
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    monthly_close._merge_feed(orders_table, validated_lines, data_dir, "seller_orders")
    assert sorted(row[:3] for row in orders_table.read().collect()) == [
        ("o1", "a", date(2024, 1, 5)),
        ("o2", "c", date(2024, 3, 1)),
        ("o3", "b", None),
        ("o4", "b", date(2024, 1, 6)),
    ]
    assert orders_table.partitions() == {0, 202401, 202403}
    assert plans[0].count("Exchange") == 1
