"""Folders and small JSON records on any file system that Spark is configured to access."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

Record = dict[str, Any]

# Codec for stored Parquet tables. Size matters because every backup and restore rewrites them.
COMPRESSION = "zstd"

# For sorted rows, where the codec already compresses repeats. Dictionary encoding is slower.
PARQUET_OPTIONS = {"compression": COMPRESSION, "parquet.enable.dictionary": "false"}


def generate_unique_name() -> str:
    return uuid.uuid4().hex[:16]


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or object-store folder. It need not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def location(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self) -> Any:
        return self.location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.location)

    def create(self) -> None:
        self.file_system.mkdirs(self.location)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, excluding hidden ones."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self.file_system.listStatus(self.location)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self.file_system.getContentSummary(self.location).getLength()

    def paths_other_than(self, excluded: Iterable[str]) -> list[str]:
        return [
            (self / name).path
            for name in sorted(set(self.names()).difference(excluded))
        ]

    def read_bytes(self, name: str) -> bytes:
        stream = self.file_system.open((self / name).location)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def put_file(self, name: str, temp_file: Folder) -> None:
        """Atomically rename a fully written `temp_file` to `name`, replacing any existing file."""
        target = (self / name).location
        if self.file_system.exists(target) or not self.file_system.rename(
            temp_file.location, target
        ):
            hadoop = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            uri = self.file_system.getUri()
            conf = self.file_system.getConf()
            hadoop.FileContext.getFileContext(uri, conf).rename(
                temp_file.location, target, options
            )

    def put_bytes(self, name: str, content: bytes) -> None:
        self.put_file(name, self._draft(content))

    def put_text(self, name: str, content: str) -> None:
        self.put_bytes(name, content.encode())

    def _draft(self, content: bytes) -> Folder:
        temp_file = self / f".{generate_unique_name()}"
        stream = self.file_system.create(temp_file.location, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return temp_file

    def add_text(self, name: str, content: str) -> bool:
        """Atomically create a file if it is absent. Return False if it already exists."""
        temp_path = self._draft(content.encode()).location
        target = (self / name).location
        if not self.file_system.exists(target) and self.file_system.rename(
            temp_path, target
        ):
            return True
        self.file_system.delete(temp_path, False)
        if not self.file_system.exists(target):
            raise OSError(f"cannot write {name} in {self.path}")
        return False


class VersionedRecord:
    """A JSON record that is updated atomically.

    Each version is a new numbered file and the highest number is current, so readers never
    see a partially written or missing record, and no file is ever overwritten.
    """

    def __init__(self, folder: Folder):
        self._folder = folder

    def current_path(self) -> str | None:
        version = self._latest_version()
        return (self._folder / self._name(version)).path if version else None

    def current(self) -> Record:
        """Return the current record, or an empty one if none has been written."""
        return self._latest()[1]

    def update(self, update_fn: Callable[[Record], Record]) -> Record:
        """Commit `update_fn(current)`. On a write conflict, retry against the latest record."""
        while True:
            version, record = self._latest()
            updated = update_fn(record)
            if updated == record:
                return record
            if self._folder.add_text(self._name(version + 1), json.dumps(updated)):
                return updated

    def _latest(self) -> tuple[int, Record]:
        version = self._latest_version()
        return version, (
            json.loads(self._folder.read_text(self._name(version))) if version else {}
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so this takes few existence checks even after years of batches.
        """

        def is_missing(version: int) -> bool:
            return not (self._folder / self._name(version)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"
