"""Tests for column expressions against Python reference implementations."""

from __future__ import annotations

import csv
import io
import math
from datetime import date
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, corr, date_add, lit

from stallwatch.functions.csv_fields import split_record
from stallwatch.functions.dates import in_trailing_months, in_trailing_days, month_ends
from stallwatch.functions.draws import SeededSampler
from stallwatch.functions.numbers import rounded_ratio, trend_slope

hypothesis_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)
whole_numbers = st.one_of(st.integers(-400, 400), st.integers(-(2**62), 2**62))


@hypothesis_settings
@given(st.lists(st.tuples(whole_numbers, whole_numbers), min_size=200, max_size=200))
@example(
    [
        (1, 8),
        (3, 8),
        (-1, 8),
        (1, -8),
        (1005, 1000),
        (5, 0),
        (-1, 1000),
        (5 * 10**15 - 1, 10**18),
    ]
)
def test_rounded_ratio_matches_exact_arithmetic(spark, pairs):
    rounded_df = spark.createDataFrame(pairs, "top long, bottom long").select(
        "*",
        rounded_ratio("top", "bottom", 2),
        rounded_ratio("top", "bottom", 2, half_even=True),
    )
    for numerator, denominator, half_up, half_even in rounded_df.collect():
        if denominator == 0:
            assert half_up is None and half_even is None
            continue
        exact = Fraction(numerator * 100, denominator)
        assert half_up == pytest.approx(
            math.copysign(math.floor(abs(exact) + Fraction(1, 2)), exact) / 100,
            rel=1e-15,
        )
        assert half_even == pytest.approx(round(exact) / 100, rel=1e-15)
        assert repr(half_up) != "-0.0"


@pytest.mark.parametrize("series", [[60, 50, 40, 0, 0, 0], [0, 7, 0, 1, 9], [3, 8]])
def test_trend_slope_matches_least_squares_fit(spark, series):
    slope_df = spark.range(1).select(trend_slope([lit(value) for value in series]))
    assert slope_df.first()[0] == pytest.approx(
        np.polyfit(range(len(series)), series, 1)[0]
    )


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.text('a,"\\\n\r é'), min_size=2, max_size=5),
        min_size=100,
        max_size=100,
    ),
    st.booleans(),
)
def test_split_record_round_trips_csv_writer_output(spark, records, quote_all):
    def to_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    lines_df = spark.createDataFrame(
        [(to_csv_record(fields),) for fields in records], "line string"
    )
    assert [
        row[0] for row in lines_df.select(split_record(col("line"))).collect()
    ] == records


def test_trailing_windows_are_left_open_and_right_closed(spark):
    days_df = spark.range(400).select(
        date_add(lit(date(2023, 6, 1)), col("id").cast("int")).alias("day")
    )

    def get_date_bounds(predicate):
        return tuple(days_df.filter(predicate).agg(F.min("day"), F.max("day")).first())

    assert get_date_bounds(in_trailing_days("day", date(2024, 3, 31), 30)) == (
        date(2024, 3, 2),
        date(2024, 3, 31),
    )
    assert get_date_bounds(in_trailing_months("day", date(2024, 3, 15), 6)) == (
        date(2023, 10, 1),
        date(2024, 3, 15),
    )
    assert get_date_bounds(in_trailing_days("day", None, 30)) == (None, None)


def test_month_ends_handles_year_boundaries_and_leap_days():
    assert month_ends(date(2024, 2, 3), 3) == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]


def test_samples_are_uncorrelated_across_salts_and_seeds(spark):
    baseline = SeededSampler(["id"]).uniform("a")
    other_salt = SeededSampler(["id"]).uniform("b")
    other_seed = SeededSampler(["id"], seed=1).uniform("a")
    correlations_df = spark.range(20_000).agg(
        *(corr(baseline, other) for other in (other_salt, other_seed, "id"))
    )
    assert max(map(abs, correlations_df.first())) < 0.03
