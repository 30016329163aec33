"""A Parquet table with atomic commits that stays consistent if a job is interrupted.

Overwriting a directory in place loses the table if a job fails between the delete and the write. Instead,
each update is written to a new directory and committed by a journal entry that references it. The entry
also records the batch ID, so replayed batches are detected and skipped.
Concurrent writers are not supported.
"""

from __future__ import annotations

import posixpath
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from stallwatch.sources.folders import Folder, Journal
from stallwatch.workspace import checkpoint

MAX_FOLDERS_PER_PARTITION = 100

_PARTITION_COLUMN = "part"
_ROWS_PREFIX = "rows-"


class StoredTable:
    """A journaled Parquet table at `path`.

    `partition` is a low-cardinality integer expression, such as a month. When set, updates read and rewrite
    only the affected partitions. Partitions fragmented by many appends are compacted, applying `condense`,
    if given, to reduce them to fewer equivalent rows. Readers only need the path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._journal = Journal(spark, posixpath.join(path, "_journal"))
        self._partition = partition
        self._condense = condense or (lambda rows: rows)
        self._written_in_this_run: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has a commit, even an empty one."""
        return self._journal.latest() is not None

    def has_batch(self, batch: int | None) -> bool:
        """Return whether `batch` has already been committed. Assumes batch IDs arrive in ascending order."""
        entry = self._journal.latest()
        return (
            batch is not None
            and entry is not None
            and entry["batch"] is not None
            and batch <= entry["batch"]
        )

    def note(self) -> Any:
        """Return the latest writer-supplied commit metadata, or None."""
        return (self._journal.latest() or {}).get("note")

    def partitions(self) -> set[int]:
        """Return the non-empty partitions."""
        return set(self._committed()["folders"].values()) if self.exists() else set()

    def partitions_of(self, rows: DataFrame) -> set[int] | None:
        """Return the distinct partition values of `rows`, or None if the table is not partitioned."""
        if self._partition is None:
            return None
        return {row[0] for row in rows.select(self._partition).distinct().collect()}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the committed rows, optionally restricted to `partitions`."""
        entry = self._committed()
        folders = entry["folders"]
        return self._scan(
            entry,
            [
                name
                for name in folders
                if partitions is None or folders[name] in partitions
            ],
        )

    def replace(
        self,
        rows: DataFrame,
        batch: int | None = None,
        partitions: Collection[int] | None = None,
        note: Any = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the whole table, or only `partitions`, with `rows`. This may leave some partitions empty.

        `rebalance` is unnecessary if `rows` is already range-partitioned by the partition expression.
        """
        if not self.has_batch(batch):
            self._commit(
                rows.schema, self._write(rows, rebalance), batch, partitions, note
            )

    def append(
        self,
        rows: DataFrame,
        batch: int | None = None,
        drop_partitions: Collection[int] = (),
        rebalance: bool = False,
    ) -> None:
        """Append `rows` and drop the existing data in `drop_partitions`.

        Set `rebalance` to avoid small files, unless `rows` spans only a few recent partitions.
        """
        if not self.has_batch(batch):
            self._compact()
            self._commit(
                rows.schema, self._write(rows, rebalance), batch, drop_partitions
            )

    def upsert(self, rows: DataFrame, key: str) -> None:
        """Upsert `rows` by `key`, replacing matching rows in any partition."""
        keys = rows.select(key)
        affected_partitions = self.partitions_of(
            self.read().join(keys, key, "left_semi").unionByName(rows)
        )
        self.replace(
            self.read(affected_partitions)
            .join(keys, key, "left_anti")
            .unionByName(rows),
            partitions=affected_partitions,
        )

    def append_unseen(self, rows: DataFrame, key: str, batch: int) -> DataFrame:
        """Deduplicate `rows`, append those with a new `key`, and return the rows inserted by this batch.

        Rows with the same key must be identical. Duplicates therefore always share a partition, however
        late they arrive, so other partitions are not scanned.
        """
        if not self.exists():
            self.append(rows.distinct(), batch)
        elif not self.has_batch(batch):
            existing_keys = self.read(self.partitions_of(rows)).select(key)
            self.append(
                rows.dropDuplicates([key])
                .join(existing_keys, key, "left_anti")
                .select(*rows.columns),
                batch,
            )
        entry = self._committed()
        return self._scan(entry, entry["added"] if entry["batch"] == batch else [])

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Rewrite the affected partitions by applying `combine` to the union of their rows and `changes`."""
        if not self.exists():
            self.replace(combine(changes), batch)
        elif not self.has_batch(batch):
            changes = changes if self._partition is None else checkpoint(changes)
            affected_partitions = self.partitions_of(changes)
            self.replace(
                combine(self.read(affected_partitions).unionByName(changes)),
                batch,
                affected_partitions,
            )

    def obsolete_folders(self) -> list[str]:
        """List directories orphaned by earlier or interrupted runs. Safe to delete while no job uses the table."""
        live_folders = self._committed()["folders"]
        live_parents = {posixpath.dirname(folder) for folder in live_folders}
        candidates = [
            folder
            for name in self._folder.names()
            if name.startswith(_ROWS_PREFIX)
            for folder in (
                self._partition_folders(name) if name in live_parents else [name]
            )
        ]
        return [
            posixpath.join(self._folder.path, folder)
            for folder in candidates
            if folder not in live_folders
        ]

    def _compact(self) -> None:
        """Compact partitions that appends have fragmented across many directories, to keep reads fast."""
        folder_counts = Counter(
            self._committed()["folders"].values() if self.exists() else ()
        )
        if fragmented := {
            partition
            for partition, count in folder_counts.items()
            if count >= MAX_FOLDERS_PER_PARTITION
        }:
            self.replace(self._condense(self.read(fragmented)), partitions=fragmented)

    def _committed(self) -> dict[str, Any]:
        entry = self._journal.latest()
        if entry is None:
            raise FileNotFoundError(f"No table has been stored at {self._folder.path}.")
        return entry

    def _scan(self, entry: dict[str, Any], folders: list[str]) -> DataFrame:
        paths = (posixpath.join(self._folder.path, folder) for folder in folders)
        return self._spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            *paths
        )

    def _partition_folders(self, name: str) -> dict[str, int | None]:
        prefix = f"{_PARTITION_COLUMN}="
        children = (
            child for child in self._folder.names(name) if child.startswith(prefix)
        )
        return {
            f"{name}/{child}": int(child.removeprefix(prefix)) for child in children
        }

    def _write(self, rows: DataFrame, rebalance: bool) -> dict[str, int | None]:
        """Write `rows` to a new directory and return a mapping from each data directory to its partition value."""
        name = _ROWS_PREFIX + uuid.uuid4().hex
        path = posixpath.join(self._folder.path, name)
        if self._partition is None:
            rows.write.parquet(path)
            return {name: None}
        rows = rows.withColumn(_PARTITION_COLUMN, self._partition)
        # Rebalancing avoids small files and splits skewed partitions across several tasks.
        (
            rows.hint("rebalance", _PARTITION_COLUMN) if rebalance else rows
        ).write.partitionBy(_PARTITION_COLUMN).parquet(path)
        return self._partition_folders(name)

    def _commit(
        self,
        schema: StructType,
        added_folders: dict[str, int | None],
        batch: int | None,
        replaced_partitions: Collection[int] | None,
        note: Any = None,
    ) -> None:
        previous = self._journal.latest() or {"folders": {}, "batch": None}
        retained_folders = {
            folder: partition
            for folder, partition in previous["folders"].items()
            if replaced_partitions is not None and partition not in replaced_partitions
        }
        self._journal.add(
            {
                "batch": previous["batch"] if batch is None else batch,
                "schema": schema.jsonValue(),
                "folders": retained_folders | added_folders,
                "added": [] if batch is None else list(added_folders),
                "note": previous.get("note") if note is None else note,
            }
        )
        # Retain the previous version for readers that are still scanning it.
        for folder in self._written_in_this_run - previous["folders"].keys():
            self._folder.remove(folder)
        self._written_in_this_run = (
            self._written_in_this_run & previous["folders"].keys()
        ) | added_folders.keys()
