"""Shared helpers for reshaping and aggregating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct
from pyspark.sql.types import DecimalType

from stallwatch.sources.schemas import MONEY_SUM


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned = union_all(dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return an expression that explodes each input row into one row per record. Values are columns or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return inline(array(*structs))


def create_literal_table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame from literals without starting Python workers."""
    return spark.range(1, numPartitions=1).select(explode_records(records))


def sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns by `keys`, casting decimals to `MONEY_SUM` so re-aggregation keeps the same type."""
    measure_fields = [field for field in df.schema if field.name not in keys]
    totals = df.groupBy(*keys).agg(
        *(F.sum(field.name).alias(field.name) for field in measure_fields)
    )
    decimal_cols = [
        field.name
        for field in measure_fields
        if isinstance(field.dataType, DecimalType)
    ]
    return totals.withColumns(
        {name: col(name).cast(MONEY_SUM) for name in decimal_cols}
    )


def compute_conditional_sums(
    df: DataFrame, keys: Sequence[str], sum_specs: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    """Group by `keys` and compute a sum for each `name: (column, condition)` spec; null if no rows match.

    `sum(when(...))` updates every decimal aggregate for every row. SQL's FILTER clause updates only those
    whose condition matches, which halves the runtime of a scan with many date windows.
    """
    conditions = {
        f"_in_{name}": condition for name, (_, condition) in sum_specs.items()
    }
    sum_exprs = (
        expr(f"sum({column}) FILTER (WHERE _in_{name})").alias(name)
        for name, (column, _) in sum_specs.items()
    )
    return df.withColumns(conditions).groupBy(*keys).agg(*sum_exprs)


def cast_decimals_to_double(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast decimal columns not in `keep` to double. Apply this last, after all aggregation."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: col(name).cast("double") for name in decimal_cols if name not in keep}
    )
