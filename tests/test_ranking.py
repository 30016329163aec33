"""Tests for distributed row numbers, running totals and medians against plain Python references."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc

from stallwatch.operators.ranking import (
    compute_exact_median,
    with_row_numbers,
    with_running_totals,
)
from tests.support import assert_same_rows, collect_by_key

GROUPS = ["hot"] * 6 + ["a", "b", None]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [
        (rng.choice(GROUPS), key, Decimal(rng.randint(-20, 20)) / 100)
        for key in range(501)
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, "team string, key int, amount decimal(18,2)")


def test_running_totals_accumulate_across_partitions(frame, rows):
    expected = []
    for team in set(GROUPS):
        group_rows = sorted(
            (row for row in rows if row[0] == team), key=lambda row: (-row[2], row[1])
        )
        totals = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, running_total, totals[-1])
            for row, running_total in zip(group_rows, totals)
        ]
    result = with_running_totals(
        frame, [desc("amount"), "key"], ["amount"], by=["team"]
    )
    assert sorted(result.collect(), key=lambda row: row[1]) == sorted(
        expected, key=lambda row: row[1]
    )


def test_rows_are_numbered_without_gaps(frame, rows):
    sorted_rows = sorted(rows, key=lambda row: (row[2], row[1]))
    result = with_row_numbers(frame, ["amount", "key"]).select(
        "key", "position", "group_size"
    )
    assert_same_rows(
        result.collect(),
        [
            (row[1], position, len(rows))
            for position, row in enumerate(sorted_rows, start=1)
        ],
    )


def test_medians_are_exact(spark, frame, rows):
    extra_rows = [
        ("pair", 0, Decimal("1.01")),
        ("pair", 1, Decimal("1.02")),
        ("one", 0, Decimal("5.00")),
    ]
    combined_df = frame.union(
        spark.createDataFrame(
            [*extra_rows, ("one", 1, None), ("none", 0, None)], frame.schema
        )
    )
    expected = {
        team: statistics.median(row[2] for row in rows + extra_rows if row[0] == team)
        for team in {*GROUPS, "pair", "one"}
    }
    assert (
        collect_by_key(compute_exact_median(combined_df, ["team"], "amount"), "median")
        == expected
    )
