"""Model inputs: the fixed features followed by the one-hot encoded seller category.

The number of categories is unbounded, so inputs are stored in two columns: `inputs`, a dense array of the fixed
features, and `indicators`, a sparse array with the `index` and `value` of each non-zero indicator, sorted by index.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_from_entries,
    sequence,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from stallwatch.operators.features import (
    FEATURES,
    build_feature_matrix,
    select_active_cohort,
)
from stallwatch.operators.ranking import with_row_numbers
from stallwatch.operators.reshape import create_literal_table, union_all
from stallwatch.sources.tables import Marketplace
from stallwatch.workspace import staged

INDICATOR_PREFIX = "cat_"
INPUT_COLUMNS = ("inputs", "indicators")

# Up to this width a dense vector takes at most twice the space of a sparse one.
_MAX_DENSE_WIDTH = 48


@dataclass(frozen=True)
class ModelInputs:
    """Lookup table of all `width` inputs, with `input_index`, the `feature` name and, for indicators, `category`."""

    names: DataFrame
    width: int

    @classmethod
    def discover(cls, sellers: DataFrame) -> ModelInputs:
        """Build the category vocabulary from all sellers, in code point order. Spellings are not normalised."""
        fixed_features = (
            {"input_index": index, "feature": name}
            for index, name in enumerate(FEATURES)
        )
        vocabulary = with_row_numbers(
            sellers.select("category").dropna().distinct(), ["category"]
        ).select(
            (col("position") + (len(FEATURES) - 1)).cast("int").alias("input_index"),
            concat(lit(INDICATOR_PREFIX), "category").alias("feature"),
            "category",
        )
        names_df = staged(
            union_all(
                [create_literal_table(sellers.sparkSession, fixed_features), vocabulary]
            )
        )
        return cls(names_df, names_df.count())

    def encode(self, features_df: DataFrame) -> DataFrame:
        """Add the `inputs` and `indicators` columns. An unknown category sets no indicator."""
        index = col("input_index")
        indicator = when(
            index.isNotNull(), struct(index.alias("index"), lit(1.0).alias("value"))
        )
        return features_df.join(
            self.names.select("category", "input_index"), "category", "left"
        ).select(
            *features_df.columns,
            array(*(col(name).cast("double") for name in FEATURES)).alias("inputs"),
            array_compact(array(indicator)).alias("indicators"),
        )

    def per_indicator(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per indicator, adding `input_index` and `feature`."""
        indices = when(
            lit(self.width > len(FEATURES)),
            sequence(lit(len(FEATURES)), lit(self.width - 1)),
        )
        return df.withColumn("input_index", explode(indices)).join(
            self.names.drop("category"), "input_index"
        )

    def indicators(self, sellers: DataFrame) -> DataFrame:
        """Return the category indicators in long format: one row per seller and vocabulary entry."""
        category_feature = concat(lit(INDICATOR_PREFIX), "category")
        return self.per_indicator(sellers).select(
            "seller_id",
            "feature",
            (col("input_index") - len(FEATURES)).alias("feature_index"),
            col("feature").eqNullSafe(category_feature).cast("int").alias("indicator"),
        )


def _indicator_value(index: Column) -> Column:
    return coalesce(try_element_at(map_from_entries("indicators"), index), lit(0.0))


def input_value(index: Column) -> Column:
    """Return the row's input value at `index`."""
    return when(index < len(FEATURES), get("inputs", index)).otherwise(
        _indicator_value(index)
    )


def select_input_values(indices: Sequence[int]) -> Column:
    """Return an array of the row's input values at `indices`."""
    return transform(lit(list(indices)), input_value)


def assemble_input_vector(width: int) -> Column:
    """Assemble all of a row's inputs into an MLlib vector.

    Dense vectors are faster to build, and trees can index them directly. A large vocabulary needs a sparse
    vector, and `from_json` is the only way to build one without a Python UDF.
    """
    if width <= _MAX_DENSE_WIDTH:
        indicators = (
            _indicator_value(lit(index)) for index in range(len(FEATURES), width)
        )
        return array_to_vector(concat("inputs", array(*indicators)))
    sparse_vector = struct(
        lit(0).alias("type"),
        lit(width).alias("size"),
        concat(sequence(lit(0), lit(len(FEATURES) - 1)), "indicators.index").alias(
            "indices"
        ),
        concat("inputs", "indicators.value").alias("values"),
    )
    return from_json(
        to_json(struct(sparse_vector.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def model_cohort(market: Marketplace, cutoff: date, inputs: ModelInputs) -> DataFrame:
    """Return the sellers active at `cutoff`, with their features, `label` and model inputs."""
    return inputs.encode(select_active_cohort(build_feature_matrix(market, cutoff)))
