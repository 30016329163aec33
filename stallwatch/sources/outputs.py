"""Write job results as tables, reports and previews."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from stallwatch.sources.csv_files import write_csv
from stallwatch.sources.folders import Folder
from stallwatch.sources.stored_table import StoredTable
from stallwatch.workspace import checkpoint, new_folder_path

PREVIEW_ROWS = 5

log = logging.getLogger(__name__)


class Outputs:
    """A job's output directory: `output_dir` if given, otherwise a new one under the shared directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = output_dir or new_folder_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return posixpath.join(self.folder, name)

    def table(
        self,
        name: str,
        partition: Column | None = None,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StoredTable:
        """Open a table that supports incremental updates."""
        return StoredTable(self.spark, self.path(name), partition, condense)

    def write_parquet(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite `<name>.parquet` and read it back."""
        path = self.path(f"{name}.parquet")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_partitioned(
        self, name: str, df: DataFrame, partition_col: str, keep_others: bool = False
    ) -> DataFrame:
        """Overwrite `<name>.parquet`, partitioned by `partition_col`, and read it back.

        With `keep_others`, use dynamic partition overwrite to preserve partitions that are absent from `df`.
        """
        path = self.path(f"{name}.parquet")
        writer = (
            df.hint("rebalance", partition_col)
            .write.mode("overwrite")
            .partitionBy(partition_col)
        )
        writer.option(
            "partitionOverwriteMode", "dynamic" if keep_others else "static"
        ).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def write_report(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[Column | str] = (),
        header: Sequence[str] | None = None,
    ) -> DataFrame:
        """Overwrite `<name>.csv` with `df` sorted by `order_by` and return it, checkpointed to avoid recomputation."""
        df = checkpoint(df)
        sorted_df = df.orderBy(*order_by) if order_by else df
        write_csv(
            sorted_df.toDF(*header) if header else sorted_df, self.path(f"{name}.csv")
        )
        return sorted_df

    def write_preview(
        self,
        name: str,
        df: DataFrame,
        row_count: int | None = None,
        limit: int = PREVIEW_ROWS,
    ) -> None:
        """Write the row count, columns and first rows of `df` to `previews/<name>.json`, and log them."""
        row_count = df.count() if row_count is None else row_count
        first_rows = [
            [None if value is None else str(value) for value in row]
            for row in df.take(limit)
        ]
        preview = {
            "row_count": row_count,
            "columns": df.columns,
            "first_rows": first_rows,
        }
        Folder(self.spark, self.path("previews")).write_json(f"{name}.json", preview)
        text = "\n".join(
            "  " + " | ".join(map(str, line)) for line in [df.columns, *first_rows]
        )
        log.info("%s: %d rows, %d columns\n%s", name, row_count, len(df.columns), text)
