"""Batch and streaming readers for the input tables in a data directory."""

from __future__ import annotations

import posixpath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stallwatch.sources.csv_files import read_csv_columns
from stallwatch.sources.folders import Folder
from stallwatch.sources.schemas import FEED_SCHEMAS, SCHEMAS

# Analyst-facing names of the four feeds, used in SQL queries and CSV export file names.
FEED_NAMES = {
    "sellers": "sellers",
    "seller_orders": "orders",
    "order_returns": "returns",
    "product_listings": "product_listings",
}
CSV_NAMES = {table: f"{feed}.csv" for table, feed in FEED_NAMES.items()}

FILES_PER_BATCH = 1000

# By default, the file stream source ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


class Marketplace(NamedTuple):
    """The four marketplace tables, in `FEED_SCHEMAS` order."""

    sellers: DataFrame
    orders: DataFrame
    returns: DataFrame
    listings: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return dict(zip(FEED_SCHEMAS, self))

    def register_views(self) -> None:
        """Create or replace temp views for each table under its table name and its `FEED_NAMES` alias."""
        for name, table in self.by_name().items():
            for view_name in {name, FEED_NAMES[name]}:
                table.createOrReplaceTempView(view_name)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether `<name>.parquet` exists as a file or directory."""
    return Folder(spark, data_dir).has(f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema from Parquet, falling back to its CSV export if Parquet is missing."""
    if (
        name in CSV_NAMES
        and not has_table(spark, data_dir, name)
        and Folder(spark, data_dir).has(CSV_NAMES[name])
    ):
        return read_csv_columns(
            spark, posixpath.join(data_dir, CSV_NAMES[name]), FEED_SCHEMAS[name]
        )
    table = spark.read.schema(SCHEMAS[name]).parquet(
        posixpath.join(data_dir, f"{name}.parquet")
    )
    # Restore the declared column order, since Spark moves partition columns to the end.
    return table.select(*SCHEMAS[name].names)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order of `names`."""
    return [read_table(spark, data_dir, name) for name in names]


def read_marketplace(spark: SparkSession, data_dir: str) -> Marketplace:
    """Read sellers, orders, returns and listings."""
    return Marketplace(*read_tables(spark, data_dir, *FEED_SCHEMAS))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table's Parquet files as a stream, oldest first."""
    relative_path = f"{name}.parquet"
    if Folder(spark, data_dir).has_file(relative_path):
        # The file stream source only accepts a single file as a glob pattern.
        relative_path = f"{{{relative_path}}}"
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader.schema(SCHEMAS[name])
        .parquet(posixpath.join(data_dir, relative_path))
        .select(*SCHEMAS[name].names)
    )
