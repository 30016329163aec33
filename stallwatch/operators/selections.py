"""Dashboard filters on category and risk tier. An empty list matches all values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    lit,
    size,
    transform,
    when,
)

from stallwatch.operators.scoring import RISK_TIERS

_CATEGORY_WILDCARD = "*"


def select_sellers(
    scores: DataFrame, categories: Sequence[str] = (), risk_tiers: Sequence[str] = ()
) -> DataFrame:
    """Filter scored sellers to the given categories and risk tiers."""
    for column, allowed_values in (("category", categories), ("risk_tier", risk_tiers)):
        if allowed_values:
            scores = scores.filter(col(column).isin(*allowed_values))
    return scores


def apply_filters(df: DataFrame, filters: DataFrame, by_tier: bool = True) -> DataFrame:
    """Return each row of `df` once per matching saved filter, tagged with its `filter_id`.

    Filters are exploded into the keys they accept, and rows into their category key and the wildcard.
    This allows an equi-join instead of a cross join of all rows and filters.
    """
    category_keys = transform(array_distinct("categories"), _category_key)
    exploded_filters = filters.withColumn(
        "_category", explode(_default_if_empty(category_keys, [_CATEGORY_WILDCARD]))
    )
    join_keys = ["_category"]
    if by_tier:
        exploded_filters = exploded_filters.withColumn(
            "risk_tier",
            explode(_default_if_empty(array_distinct("risk_tiers"), RISK_TIERS)),
        )
        join_keys.append("risk_tier")
    exploded_rows = df.withColumn(
        "_category",
        explode(array(_category_key(col("category")), lit(_CATEGORY_WILDCARD))),
    )
    return exploded_rows.join(
        exploded_filters.select("filter_id", *join_keys), join_keys
    ).select("filter_id", *df.columns)


def _category_key(category: Column) -> Column:
    """Build a category join key, prefixed so that it cannot collide with the wildcard."""
    return concat(lit("="), category)


def _default_if_empty(values: Column, defaults: Sequence[str]) -> Column:
    return when(size(values) > 0, values).otherwise(lit(list(defaults)))
