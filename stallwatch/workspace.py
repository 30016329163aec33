"""Materialise intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import posixpath
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stallwatch.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

# The Parquet v2 writer uses delta encoding, which suits counters and sorted strings.
_COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

Item = TypeVar("Item")
Result = TypeVar("Result")

_setup_lock = threading.Lock()
_make_local_folder: Callable[[], str] | None = None
_staged_in_scope: ContextVar[list[str] | None] = ContextVar(
    "staged_in_scope", default=None
)


def enable_local_folder_fallback(folder_factory: Callable[[], str]) -> None:
    """Let local sessions fall back to `folder_factory` when no shared folder is configured."""
    global _make_local_folder
    _make_local_folder = folder_factory


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors.

    It must be configured unless the session is local and `enable_local_folder_fallback` has been called.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not folder:
            if _make_local_folder is None or not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            folder = _make_local_folder()
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return posixpath.join(
        get_shared_folder(spark), "stallwatch", f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise `rows` and truncate its lineage. Use this for results that are read more than once."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(
    rows: DataFrame, partition_by: Sequence[str] = (), compact: bool = False
) -> DataFrame:
    """Write `rows` to a Parquet staging table and read it back, with the `partition_by` columns last.

    Unlike a checkpoint, the table has size statistics. In a join it is broadcast only if it is under Spark's
    broadcast threshold; otherwise both sides are shuffled and adaptive query execution splits skewed partitions.
    A `compact` table is slightly slower to write but much smaller, which is worthwhile for large text columns.
    """
    spark = rows.sparkSession
    path = new_folder_path(spark, "staged")
    if (staged_paths := _staged_in_scope.get()) is not None:
        staged_paths.append(path)
    rows.write.options(**(_COMPACT_PARQUET_OPTIONS if compact else {})).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's staging tables on exit, so that they do not accumulate in a streaming job."""
    staged_paths: list[str] = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for parent, name in map(posixpath.split, staged_paths):
            Folder(spark, parent).remove(name)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on each item in a thread pool, keeping its Spark jobs in the caller's job group."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
