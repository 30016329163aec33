"""Incrementally update per-seller catalogue health from the listing change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallwatch.functions.numbers import safe_divide
from stallwatch.functions.prices import PRICE_SUM_COLUMNS, price_aggregates
from stallwatch.operators.catalogue import (
    VERSION_COLUMNS,
    filter_valid_changes,
    latest_versions,
    filter_live_versions,
    snapshot_to_versions,
)
from stallwatch.operators.reshape import sum_by_keys
from stallwatch.sources.outputs import Outputs
from stallwatch.sources.tables import FILES_PER_BATCH, read_table, stream_table
from stallwatch.streaming.batches import (
    KEY_BUCKETS,
    BucketedTable,
    process_available_batches,
)
from stallwatch.workspace import checkpoint, staged

_TRACKED = (
    "listing_id",
    *VERSION_COLUMNS,
    "change_type",
    "seller_id",
    "listed_price",
    "competitor_price",
)


def _sum_prices_by_seller(versions: DataFrame) -> DataFrame:
    return (
        filter_live_versions(versions)
        .dropna(subset=["seller_id"])
        .groupBy("seller_id")
        .agg(*price_aggregates())
    )


def _sum_net_contributions(contributions: DataFrame) -> DataFrame:
    return sum_by_keys(contributions, ["seller_id"]).filter(col("listings") > 0)


def stream_catalogue_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Incrementally update each seller's listing count and price position, bootstrapping from the snapshot.

    For each listing in a batch, its previous contribution to the seller's totals is retracted and its new
    contribution is added. Latest versions are looked up in a `BucketedTable`; the snapshot is read only once.
    """
    outputs = Outputs(spark, output_dir)
    versions = BucketedTable(
        outputs, "listing_prices", "listing_id", buckets, latest_versions
    )
    health_table = outputs.table("catalogue_health")
    if not versions.table.exists():
        versions.append(
            snapshot_to_versions(
                read_table(spark, data_dir, "product_listings")
            ).select(*_TRACKED)
        )
    if not health_table.exists():
        health_table.replace(_sum_prices_by_seller(versions.table.read()))

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        latest_changes = staged(latest_versions(changes.select(*_TRACKED)))
        previous_versions = checkpoint(versions.look_up(latest_changes))
        current_versions = latest_versions(
            previous_versions.unionByName(latest_changes)
        )
        retractions = _sum_prices_by_seller(previous_versions).withColumns(
            {name: -col(name) for name in PRICE_SUM_COLUMNS}
        )
        health_table.merge(
            _sum_prices_by_seller(current_versions).unionByName(retractions),
            _sum_net_contributions,
            batch_id,
        )
        versions.append(latest_changes, batch_id)

    stream = filter_valid_changes(
        stream_table(spark, data_dir, "listing_changes", files_per_batch)
    )
    process_available_batches(stream, outputs, "catalogue_health", process_batch)
    return health_table.read().select(
        "seller_id",
        col("listings").alias("total_listings"),
        "listings_above",
        "listings_below",
        safe_divide("listed_sum", "listed_count").alias("avg_listed_price"),
    )
