"""Helpers for writing streaming micro-batches to stored tables.

Spark replays interrupted batches, and table writes are idempotent because they skip batches that are already
committed. A job that writes several tables stays correct as long as it commits each table only after every
step that depends on that table's pre-batch state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from stallwatch.functions.dates import month_number
from stallwatch.sources.folders import Folder, Journal
from stallwatch.sources.outputs import Outputs
from stallwatch.sources.schemas import SCHEMAS
from stallwatch.sources.stored_table import StoredTable
from stallwatch.sources.tables import stream_table
from stallwatch.workspace import staged, staging_scope

KEY_BUCKETS = 16

_NO_BATCH_ID = -1


def process_available_batches(
    stream: DataFrame,
    outputs: Outputs,
    job_name: str,
    on_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `on_batch` for each micro-batch of data that has arrived since the job's last checkpoint."""

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        with staging_scope(outputs.spark):
            on_batch(batch_df, batch)

    checkpoint_path = outputs.path(f"{job_name}_checkpoint")
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not Folder(outputs.spark, checkpoint_path).names("commits"):
        # No files have arrived yet. Process an empty batch to initialise the job's table schemas.
        process_batch(outputs.spark.createDataFrame([], stream.schema), _NO_BATCH_ID)


def open_log_table(outputs: Outputs, name: str) -> StoredTable:
    """Open an event log table partitioned by `recorded_at` month, so duplicates share their original's partition."""
    return outputs.table(name, month_number("recorded_at"))


class BucketedTable:
    """An append-only table, hash-bucketed by `key` for per-batch lookups.

    A lookup scans only the buckets for its keys, so `buckets` should scale with table size; about one per
    ten million rows keeps them small. The bucket count is fixed when the table is created.
    """

    def __init__(
        self,
        outputs: Outputs,
        name: str,
        key: str,
        buckets: int,
        condense: Callable[[DataFrame], DataFrame],
    ) -> None:
        layout = Journal(outputs.spark, outputs.path(f"{name}/_layout"))
        if layout.latest() is None:
            layout.add({"buckets": buckets})
        self._key, self._condense = key, condense
        self.table = outputs.table(
            name, pmod(xxhash64(key), lit(layout.latest()["buckets"])), condense
        )

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append `df`, writing one file per bucket unless the file would be too large."""
        self.table.append(df, batch, rebalance=True)

    def look_up(self, df: DataFrame) -> DataFrame:
        """Return the stored rows matching the keys in `df`, with `condense` applied."""
        keys = staged(df.select(self._key).dropna().distinct())
        return self._condense(
            self.table.read(self.table.partitions_of(keys)).join(
                keys, self._key, "left_semi"
            )
        )


def stream_orders_and_returns(
    outputs: Outputs, data_dir: str, files_per_batch: int
) -> DataFrame:
    """Union orders and returns into a single stream so that they share one checkpoint."""
    orders, returns = (
        stream_table(outputs.spark, data_dir, name, files_per_batch)
        for name in ("seller_orders", "order_returns")
    )
    return orders.unionByName(returns, allowMissingColumns=True)


def split_orders_and_returns(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch from `stream_orders_and_returns` into orders and returns."""
    is_return = col("return_id").isNotNull()
    return (
        batch.filter(~is_return).select(*SCHEMAS["seller_orders"].names),
        batch.filter(is_return).select(*SCHEMAS["order_returns"].names),
    )
