"""Minority class oversampling by interpolating between nearest neighbours (SMOTE; Chawla et al., 2002)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_entries,
    map_from_entries,
    map_zip_with,
    sort_array,
    struct,
    zip_with,
)

from stallwatch.functions.draws import SEED, SeededSampler
from stallwatch.ml.inputs import INPUT_COLUMNS
from stallwatch.ml.neighbours import NEIGHBOURS
from stallwatch.ml.sampling import ClassCounts
from stallwatch.operators.ranking import with_row_numbers


def count_required_synthetic_rows(counts: ClassCounts) -> int:
    """Return the number of synthetic rows needed to balance the classes, or 0 with fewer than two minority rows."""
    return counts.majority - counts.minority if counts.minority >= 2 else 0


def _interpolate(base: Column, neighbour: Column) -> Column:
    base = coalesce(base, lit(0.0))
    neighbour = coalesce(neighbour, lit(0.0))
    return base + col("weight") * (neighbour - base)


def generate_synthetic_rows(
    train: DataFrame,
    neighbours: DataFrame,
    counts: ClassCounts,
    num_rows: int,
    seed: int = SEED,
) -> DataFrame:
    """Sample `num_rows` points, each interpolated between a minority seller and one of its nearest neighbours.

    `train` has `seller_id`, `label` and the model inputs, `counts` are its class sizes, and `neighbours` is the
    output of `nearest_neighbours` for its minority class.
    """
    minority = train.filter(col("label") == counts.minority_label).select(
        "seller_id", struct(*INPUT_COLUMNS)
    )
    # Every seller has the same number of neighbours, so one uniform draw over all pairs selects both endpoints.
    pair_count = max(counts.minority * min(NEIGHBOURS, counts.minority - 1), 1)
    pairs = (
        with_row_numbers(neighbours, ["seller_id", "neighbour_rank"])
        .select("position", col("seller_id").alias("base_id"), "neighbour_id")
        .join(minority.toDF("base_id", "base"), "base_id")
        .join(minority.toDF("neighbour_id", "neighbour"), "neighbour_id")
    )
    sampler = SeededSampler(["id"], seed)
    samples = train.sparkSession.range(1, num_rows + 1).select(
        col("id").alias("synthetic_id"),
        (sampler.integer("pair", pair_count) + 1).alias("position"),
        sampler.uniform("weight").alias("weight"),
    )
    indicator_maps = map_from_entries("base.indicators"), map_from_entries(
        "neighbour.indicators"
    )
    indicators = map_entries(
        map_zip_with(
            *indicator_maps, lambda _, base, neighbour: _interpolate(base, neighbour)
        )
    )
    return samples.join(pairs, "position").select(
        "synthetic_id",
        lit(counts.minority_label).alias("label"),
        "base_id",
        "neighbour_id",
        "weight",
        zip_with("base.inputs", "neighbour.inputs", _interpolate).alias("inputs"),
        sort_array(indicators)
        .cast("array<struct<index: int, value: double>>")
        .alias("indicators"),
    )


def with_synthetic_rows(train: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Union the real rows with the synthetic ones, which are flagged `is_synthetic` and have a null `seller_id`."""
    real = train.select(
        "seller_id", "label", *INPUT_COLUMNS, lit(False).alias("is_synthetic")
    )
    return real.unionByName(
        synthetic.withColumn("is_synthetic", lit(True)), allowMissingColumns=True
    )
