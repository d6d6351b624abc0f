"""Folder utilities and a JSON journal for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from contextlib import closing
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> Folder:
        return Folder(self.spark, self._system.makeQualified(self._location).toString())

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            e.getPath().getName() for e in self._system.listStatus(self._location)
        )

    def data_files(self) -> list[tuple[str, int, int]]:
        """Return the URI, size and modification time of each data file under this path or glob."""
        files = []
        entries = list(self._system.globStatus(self._location) or [])
        while entries:
            entry = entries.pop()
            location = entry.getPath()
            if entry.isDirectory():
                children = self._system.listStatus(location)
                entries += (
                    e
                    for e in children
                    if not e.getPath().getName().startswith(("_", "."))
                )
            else:
                files.append(
                    (str(location.toUri()), entry.getLen(), entry.getModificationTime())
                )
        return sorted(files)

    def has_parquet_rows(self) -> bool:
        """Return whether a Parquet folder that Spark has just written contains any rows."""
        part_files = [name for name in self.names() if name.endswith(".parquet")]
        # Only the first task can write an empty file.
        if len(part_files) != 1:
            return bool(part_files)
        reader_cls = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        with closing(
            reader_cls.open(self._system.getConf(), (self / part_files[0])._location)
        ) as reader:
            return reader.getRecordCount() > 0

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        stream = self._system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_file = self / f".{uuid.uuid4().hex}"
        target = self / name
        stream = self._system.create(temp_file._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if target.exists() or not self._system.rename(
            temp_file._location, target._location
        ):
            raise FileExistsError(target.path)

    def remove(self) -> None:
        """Recursively delete a folder created by this run."""
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Mark a folder created by this run for deletion when the application exits."""
        self._system.deleteOnExit(self._location)


class Journal:
    """An append-only log of numbered JSON records. The latest record holds the current state."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest sequence number and record, or ``(0, {})`` if the journal is empty."""
        # Sequence numbers are contiguous, so exponential search needs few probes on a long journal.
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._lacks
            )
            - 1
        )
        return number, (
            json.loads(self.folder.read_text(_file_name(number))) if number else {}
        )

    def add(self, number: int, record: dict[str, Any]) -> None:
        """Append a record. Fail if another writer has already committed ``number``."""
        self.folder.write_bytes(
            _file_name(number), json.dumps(record, indent=1).encode()
        )

    def _lacks(self, number: int) -> bool:
        return not (self.folder / _file_name(number)).exists()


def _file_name(number: int) -> str:
    return f"{number:010d}.json"
