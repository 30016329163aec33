"""Helpers for building marketplace test data and comparing results."""

from __future__ import annotations

import csv
import math
import os
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from stallwatch.sources.folders import Journal
from stallwatch.sources.schemas import SCHEMAS

_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def require_dataset_dir(scale: str) -> str:
    """Return the dataset directory for a scale factor, or skip the test if `TEST_DATA_DIR` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(name: str, rows: Iterable[Sequence[Any]]) -> pa.Table:
    """Build an Arrow input table. Dates, timestamps and decimals may be strings; trailing nulls may be omitted."""
    schema = SCHEMAS[name]
    records = [
        {
            field.name: (
                _PARSERS.get(field.dataType.typeName(), str)(value)
                if isinstance(value, str)
                else value
            )
            for field, value in zip(schema, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(data_dir: Path, **tables: Iterable[Sequence[Any]]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _sort_key(row: Sequence[Any]) -> tuple[list[str], list[float]]:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the DuckDB result for `sql`."""
    with connect_duckdb(data_dir) as connection:
        duckdb_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        expected_rows = connection.execute(sql).fetchall()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)


def collect_by_key(df: DataFrame, *columns: str) -> dict[Any, Any]:
    """Collect `df` into a dict keyed by its first column. Values are scalars for one column, tuples for several."""
    rows = df.select(df.columns[0], *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def read_csv_records(csv_dir: Path) -> list[dict[str, str]]:
    """Read the CSV files in `csv_dir` in file name order, as an external consumer would."""
    records = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as stream:
            records.extend(csv.DictReader(stream, strict=True))
    return records


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def fail_before_commit(commit_number: int) -> AbstractContextManager[Any]:
    """Inject a failure at the given commit (1-based), after its data files are written but before its journal entry."""
    commit_counter = count(1)
    original_add = Journal.add

    def add_or_fail(journal: Journal, entry: dict[str, Any]) -> None:
        if next(commit_counter) == commit_number:
            raise Stopped
        original_add(journal, entry)

    return patch.object(Journal, "add", add_or_fail)


def pairwise_auc(labelled_scores: Iterable[Sequence[float]]) -> float:
    """Compute ROC AUC by comparing the scores of every (churned, active) seller pair."""
    pairs = list(labelled_scores)
    churned_scores, active_scores = (
        [score for label, score in pairs if label == target] for target in (1, 0)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in churned_scores
        for neg in active_scores
    )
    return concordant_pairs / (len(churned_scores) * len(active_scores))
