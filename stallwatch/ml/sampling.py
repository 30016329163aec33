"""Class balance, and exactly stratified splits and folds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit, pmod, when

from stallwatch.functions.draws import SEED, SeededSampler
from stallwatch.operators.features import churn_label
from stallwatch.operators.ranking import with_row_numbers

TRAIN = "train"
TEST = "test"
TEST_FRACTION = 0.2
NUM_FOLDS = 5

# Training rows are oversampled when the majority-to-minority ratio exceeds this value.
MAX_IMBALANCE_RATIO = 3


@dataclass(frozen=True)
class ClassCounts:
    """Row counts per class label."""

    churned: int
    active: int

    @classmethod
    def of(cls, labelled: DataFrame) -> ClassCounts:
        """Count the rows in each class."""
        return cls(
            *labelled.agg(
                count_if(col("label") == 1), count_if(col("label") == 0)
            ).first()
        )

    @property
    def minority_label(self) -> int:
        """The label of the minority class; churned on a tie."""
        return int(self.churned <= self.active)

    @property
    def minority(self) -> int:
        """The size of the minority class."""
        return min(self.churned, self.active)

    @property
    def majority(self) -> int:
        """The size of the majority class."""
        return max(self.churned, self.active)

    @property
    def is_imbalanced(self) -> bool:
        """Whether the classes are imbalanced enough to require oversampling."""
        return self.majority > MAX_IMBALANCE_RATIO * max(self.minority, 1)


def describe_class_balance(features: DataFrame) -> DataFrame:
    """Return one row: total sellers, the class balance of those with recent orders, and whether to oversample."""
    has_recent_orders = col("orders_90d") > 0
    return (
        features.agg(
            count("*").alias("total_sellers"),
            count_if(has_recent_orders & (churn_label() == 1)).alias("churned"),
            count_if(has_recent_orders & (churn_label() == 0)).alias("active"),
        )
        .withColumn(
            "imbalance",
            greatest("churned", "active")
            / greatest(least("churned", "active"), lit(1)),
        )
        .withColumn("oversample", col("imbalance") > MAX_IMBALANCE_RATIO)
    )


def assign_stratified_splits(
    cohort: DataFrame,
    test_fraction: float = TEST_FRACTION,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add each seller's `split` and cross-validation `fold`, both exactly stratified by label.

    Each class is shuffled by a hash of the seller id and assigned to folds round-robin. The two classes cycle
    through the folds in opposite directions, so their remainders do not accumulate in the same folds.
    """
    hashed = cohort.withColumn(
        "shuffle", SeededSampler(["seller_id"], seed).bits("shuffle")
    )
    shuffled = with_row_numbers(hashed, ["shuffle", "seller_id"], by=["label"])
    position = col("position")
    split = when(
        position <= F.round(col("group_size") * test_fraction), TEST
    ).otherwise(TRAIN)
    fold = pmod(when(col("label") == 0, position - 1).otherwise(-position), lit(folds))
    return shuffled.select(
        *cohort.columns, split.alias("split"), fold.cast("int").alias("fold")
    )
