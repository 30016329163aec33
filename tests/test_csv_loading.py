"""Tests for loading CSV files, including records that span lines and splits. All malformed records are synthetic."""

from __future__ import annotations

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from stallwatch import cli
from stallwatch.plans import ingest, reports
from stallwatch.sources import csv_records
from stallwatch.sources.schemas import FEED_SCHEMAS
from stallwatch.sources.tables import CSV_NAMES, read_table
from stallwatch.workspace import get_shared_folder
from tests.marketplaces import EDGE_CASE_TEXTS, THREE_SELLERS
from tests.support import collect_by_key


def record(fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


@pytest.fixture
def in_small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1500)
    return session


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_are_preserved_across_input_splits(in_small_splits, tmp_path, line_end):
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('ab,"\n\r', k=rng.randrange(6))) for _ in range(3)]
        for _ in range(900)
    ]
    rows.insert(400, ["longer than a split", "line\n" * 700, ""])
    path = tmp_path / "large.csv"
    path.write_text(line_end.join(map(record, rows)), newline="")

    assert (
        csv_records._read_numbered_lines(in_small_splits, str(path))
        .select("split")
        .distinct()
        .count()
        > 8
    )
    records = csv_records.read_records(in_small_splits, str(path)).collect()
    assert [text for *_, text in sorted(records)] == list(map(record, rows))


def test_unmatched_quote_affects_only_its_own_line(spark, tmp_path):
    records = [
        '1,in"side',
        "2,good",
        '3,"never closed',
        "4,good",
        '5,"two\nlines"',
        '6,"open at the end',
        "7,good",
    ]
    (tmp_path / "a.csv").write_text("\n".join(records))
    (tmp_path / "b.csv").write_text('8,closes nothing"\n')
    actual = sorted(csv_records.read_records(spark, str(tmp_path)).collect())
    assert [row[1:] for row in actual] == [
        *zip([1, 2, 3, 4, 5, 7, 8], records),
        (1, '8,closes nothing"'),
    ]


def test_load_creates_typed_tables_compatible_with_reports(
    spark, three_sellers, tmp_path
):
    extra_lines = {
        "seller_orders": [
            "",
            "x1,a,2024-06-31,1,1,Hats",
            'x2,a,"open',
            ",a,2024-06-01,1,1,Hats",
        ],
        "product_listings": [
            record([f"n{i}", "", name, "", "", ""])
            for i, name in enumerate(EDGE_CASE_TEXTS)
        ],
    }
    for table, schema in FEED_SCHEMAS.items():
        rows = [schema.names, *(row[: len(schema)] for row in THREE_SELLERS[table])]
        lines = [*map(record, rows), *extra_lines.get(table, [])]
        (tmp_path / CSV_NAMES[table]).write_text(
            "\r\n".join(lines), encoding="utf-8-sig", newline=""
        )
    output_dir = str(tmp_path / "loaded")

    cli.main(["load", str(tmp_path), output_dir])
    totals = collect_by_key(
        ingest.load_csv_files(spark, str(tmp_path), output_dir),
        "rows_rejected",
        "rows_loaded",
        "money_total",
    )
    assert totals == {
        "sellers": (0, 3, 0),
        "orders": (3, 8, 2220),
        "returns": (0, 3, 0),
        "product_listings": (0, 4 + len(EDGE_CASE_TEXTS), 2560),
    }
    product_names = collect_by_key(spark.table("product_listings"), "product_name")
    assert [product_names[f"n{i}"] for i in range(len(EDGE_CASE_TEXTS))] == [
        text or None for text in EDGE_CASE_TEXTS
    ]
    rejected_df = (
        spark.table("quarantined_lines")
        .filter("endswith(file_name, 'orders.csv')")
        .select("line_id", "reason")
    )
    assert collect_by_key(rejected_df, "reason") == {
        11: "bad_value",
        12: "malformed",
        13: "missing_id",
    }
    assert spark.table("orders").count() == 8 and spark.table("returns").count() == 3
    actual_df, expected_df = (
        reports.seller_return_rates(spark, data_dir)
        for data_dir in (output_dir, three_sellers)
    )
    assert actual_df.collect() == expected_df.collect()


def test_staged_data_is_under_a_third_of_input_size(spark, tmp_path):
    rng = random.Random(2)
    orders = [
        (
            f"order-{i:08d}",
            f"seller-{rng.randrange(500)}",
            "2024-06-01",
            rng.randrange(9999),
            1,
            "Hats",
        )
        for i in range(40_000)
    ]
    for table, schema in FEED_SCHEMAS.items():
        rows = [
            schema.names,
            *(orders + orders[:5] if table == "seller_orders" else []),
        ]
        (tmp_path / CSV_NAMES[table]).write_text("\n".join(map(record, rows)))
    scratch_dir = Path(get_shared_folder(spark), "stallwatch")
    existing_dirs = set(scratch_dir.glob("staged-*"))

    totals_df = ingest.load_csv_files(spark, str(tmp_path), str(tmp_path / "loaded"))
    expected = (40_005, 40_000, sum(order[3] for order in orders + orders[:5]))
    assert (
        collect_by_key(totals_df, "rows_loaded", "distinct_ids", "money_total")[
            "orders"
        ]
        == expected
    )
    staged_files = (
        path
        for staging_dir in set(scratch_dir.glob("staged-*")) - existing_dirs
        for path in staging_dir.rglob("*.parquet")
    )
    assert (
        sum(path.stat().st_size for path in staged_files)
        < (tmp_path / "orders.csv").stat().st_size / 3
    )


def test_direct_csv_read_raises_on_malformed_record(spark, tmp_path):
    (tmp_path / "returns.csv").write_text(
        ",".join(FEED_SCHEMAS["order_returns"].names) + '\nr1,,,,"a\nb"\nr2,short\n'
    )
    with pytest.raises(PySparkException, match="Line 4 of .*returns.csv"):
        read_table(spark, str(tmp_path), "order_returns").collect()
