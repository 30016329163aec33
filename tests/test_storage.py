"""Tests for stored tables, CSV I/O and the shared checkpoint folder."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, floor

from stallwatch.operators.reshape import sum_by_keys
from stallwatch.sources.csv_files import read_csv, write_csv
from stallwatch.sources.stored_table import StoredTable
from stallwatch.sources.tables import read_table
from stallwatch.workspace import (
    checkpoint,
    run_concurrently,
    new_folder_path,
    get_shared_folder,
    staged,
    staging_scope,
)
from tests.marketplaces import EDGE_CASE_TEXTS
from tests.support import collect_by_key, read_csv_records


@pytest.fixture
def amounts(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key int, amount long")


@pytest.fixture
def stored(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), partition=floor(col("key") / 10))


def test_merge_rewrites_only_affected_partitions(stored, amounts):
    stored.replace(amounts((1, 1), (11, 1)))
    untouched_files = stored.read({0}).inputFiles()
    stored.merge(amounts((11, 5), (21, 5)), lambda df: sum_by_keys(df, ["key"]))
    assert collect_by_key(stored.read(), "amount") == {1: 1, 11: 6, 21: 5}
    assert stored.read({0}).inputFiles() == untouched_files


def test_replace_with_empty_dataframe_clears_partitions(stored, amounts):
    stored.replace(amounts((1, 1), (11, 1)))
    stored.replace(amounts(), partitions={1})
    assert collect_by_key(stored.read(), "amount") == {1: 1}
    stored.replace(amounts())
    assert stored.read().collect() == [] and stored.read().columns == ["key", "amount"]


def test_batch_append_is_idempotent_across_runs(spark, tmp_path, stored, amounts):
    stored.append(amounts((1, 1)), batch=0)
    stored.append(amounts((2, 1)), batch=1)
    reopened_table = StoredTable(spark, str(tmp_path))
    for batch_id in (0, 1):
        reopened_table.append(amounts((3, 1)), batch_id)
    assert sorted(reopened_table.read().collect()) == [(1, 1), (2, 1)]


def test_failed_write_leaves_table_unchanged(stored, amounts):
    stored.replace(amounts((1, 1)))
    with pytest.raises(PySparkException):
        stored.replace(
            amounts((1, 2), (2, 2)).filter(assert_true(col("key") == 1).isNull()),
            batch=0,
        )
    assert collect_by_key(stored.read(), "amount") == {1: 1} and not stored.has_batch(0)


def test_cleanup_removes_only_superseded_folders_from_current_run(
    spark, tmp_path, amounts
):
    StoredTable(spark, str(tmp_path)).replace(amounts((0, 0)))
    (previous_run_folder,) = tmp_path.glob("rows-*")
    reopened_table = StoredTable(spark, str(tmp_path))
    for version in range(1, 5):
        reopened_table.replace(amounts((version, 0)))
    assert previous_run_folder.exists() and len(list(tmp_path.glob("rows-*"))) == 3


def test_append_unseen_deduplicates_and_returns_same_rows_on_replay(stored, amounts):
    stored.append_unseen(amounts((1, 1), (1, 1), (11, 2)), "key", batch=0)
    for _ in range(2):
        assert stored.append_unseen(
            amounts((1, 1), (2, 3), (2, 3)), "key", batch=1
        ).collect() == [(2, 3)]
    assert sorted(stored.read().collect()) == [(1, 1), (2, 3), (11, 2)]


def test_partition_fragmented_by_appends_is_compacted(stored, amounts, monkeypatch):
    monkeypatch.setattr("stallwatch.sources.stored_table.MAX_FOLDERS_PER_PARTITION", 3)
    for key in range(4):
        assert (
            stored.append_unseen(amounts((key, 1), (11, 1)), "key", batch=key)
            .filter("key < 10")
            .count()
            == 1
        )
    assert (
        sorted(collect_by_key(stored.read(), "amount")) == [0, 1, 2, 3, 11]
        and stored.read().count() == 5
    )
    assert len(stored.read({0}).inputFiles()) == 2


def test_obsolete_folders_lists_only_unreferenced_folders(stored, amounts):
    stored.replace(amounts((1, 1), (11, 1)))
    (superseded_file,) = stored.read({1}).inputFiles()
    stored.replace(amounts((11, 2)), partitions={1})
    (obsolete,) = stored.obsolete_folders()
    assert obsolete in superseded_file and not any(
        obsolete in file for file in stored.read().inputFiles()
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rows = [(text, index, text) for index, text in enumerate([*EDGE_CASE_TEXTS, None])]
    df = spark.createDataFrame(rows, "first string, number int, last string")
    for _ in range(2):
        write_csv(df, str(tmp_path / "out"))
    reloaded_df = read_csv(
        spark, str(tmp_path / "out"), df.schema, keep_empty_text=True
    )
    assert reloaded_df.orderBy("number").collect() == rows
    assert [record["last"] for record in read_csv_records(tmp_path / "out")] == [
        *EDGE_CASE_TEXTS,
        "",
    ]


def test_csv_types_can_be_inferred(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        'id,price,name\r\n1,2.5,"a,b"\r\n2,,c\r\n', newline=""
    )
    df = read_csv(spark, str(tmp_path / "in.csv"))
    assert df.dtypes == [("id", "int"), ("price", "double"), ("name", "string")]
    assert df.collect() == [(1, 2.5, "a,b"), (2, None, "c")]


def test_csv_exports_are_read_by_column_name(spark, tmp_path):
    (tmp_path / "returns.csv").write_text(
        "return_reason,note,return_date,seller_id,order_id,return_id\ndamaged,ignored,2024-01-05,s1,o1,r1\n"
    )
    returns = read_table(spark, str(tmp_path), "order_returns")
    assert returns.count() == 1 and returns.collect() == [
        ("r1", "o1", "s1", date(2024, 1, 5), "damaged")
    ]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    paths_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - paths_before
        and checkpointed_df.count() == 3
    )
    assert new_folder_path(spark, "test").startswith(checkpoint_dir)


def test_staging_scope_removes_only_tables_staged_inside_it(spark):
    outer_df = staged(spark.range(3))
    staging_dir = Path(spark.conf.get("spark.checkpoint.dir")) / "stallwatch"
    paths_before = set(staging_dir.iterdir())
    with staging_scope(spark):
        assert (
            staged(spark.range(2)).count() == 2
            and set(staging_dir.iterdir()) > paths_before
        )
    assert set(staging_dir.iterdir()) == paths_before and outer_df.count() == 3


@pytest.mark.parametrize(
    ("master", "allowed"), [("yarn", True), ("local[2]", False), ("local[2]", True)]
)
def test_shared_folder_fallback_requires_local_master_and_opt_in(
    monkeypatch, master, allowed
):
    monkeypatch.setattr(
        "stallwatch.workspace._make_local_folder",
        (lambda: "scratch") if allowed else None,
    )
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    if allowed and master != "yarn":
        assert get_shared_folder(session) == "scratch"
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(session)


def test_concurrent_jobs_inherit_caller_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "me")
    try:
        owners = run_concurrently(
            spark, lambda item: (item, context.getLocalProperty("owner")), [1, 2]
        )
        assert owners == [(1, "me"), (2, "me")]
    finally:
        context.setLocalProperty("owner", None)
