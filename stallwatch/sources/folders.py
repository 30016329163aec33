"""Read and write small metadata files on any file system that Spark can write to."""

from __future__ import annotations

import json
import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _locate(self, name: str) -> Any:
        return self._hadoop_path(posixpath.join(self.path, name))

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._locate(name))

    def has_file(self, name: str) -> bool:
        """Return whether `name` exists and is a regular file."""
        return self.has(name) and self._files.getFileStatus(self._locate(name)).isFile()

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in this directory or in `subfolder`, without recursing."""
        if not self.has(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(subfolder))
        )

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._files.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a JSON file, overwriting any existing file."""
        stream = self._files.create(self._locate(name), True)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Atomically create a new JSON file."""
        temp_name = f"draft-{uuid.uuid4().hex}"
        self.write_json(temp_name, content)
        if self.has(name) or not self._files.rename(
            self._locate(temp_name), self._locate(name)
        ):
            raise FileExistsError(f"Another writer has added {name} to {self.path}.")

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Callers must only pass directories they wrote earlier in the same run."""
        self._files.delete(self._locate(name), True)


class Journal:
    """A log of sequentially numbered JSON entries. The latest entry holds a job's current state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        versions = [
            int(name.removesuffix(".json"))
            for name in self._folder.names()
            if name.endswith(".json")
        ]
        self._number = max(versions, default=0)

    @staticmethod
    def _file(version: int) -> str:
        return f"{version:012d}.json"

    def _catch_up(self) -> None:
        while self._folder.has(self._file(self._number + 1)):
            self._number += 1

    def latest(self) -> dict[str, Any] | None:
        """Return the latest entry, or None if the journal is empty."""
        self._catch_up()
        return (
            self._folder.read_json(self._file(self._number)) if self._number else None
        )

    def add(self, entry: dict[str, Any]) -> None:
        """Atomically append an entry."""
        self._catch_up()
        self._folder.publish_json(self._file(self._number + 1), entry)
