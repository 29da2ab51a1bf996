"""File utilities and a journal of small JSON entries, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def _to_hadoop_path(spark: SparkSession, path: str) -> Any:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = _to_hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that the catalog and all tasks resolve it to the same location."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file, directory or glob, or 0 if the path does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path) or []
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they are missing."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def _glob_relative_paths(
    spark: SparkSession, path: str, level_patterns: list[str]
) -> list[str]:
    fs, pattern = get_filesystem_and_path(spark, "/".join([path, *level_patterns]))
    matches = (status.getPath().toString() for status in fs.globStatus(pattern) or [])
    return sorted(
        "/".join(match.split("/")[-len(level_patterns) :]) for match in matches
    )


def list_entries(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's entries."""
    return _glob_relative_paths(spark, path, ["*"])


def list_partition_folders(spark: SparkSession, path: str, depth: int) -> list[str]:
    """Return the sorted relative paths of the `column=value` directories `depth` levels below `path`."""
    return _glob_relative_paths(spark, path, ["*=*"] * depth)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise if the target exists, so nothing is overwritten."""
    fs, target_path = get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_to_hadoop_path(spark, source), target_path):
        raise OSError(f"could not move {source} to {target}")


@dataclass(frozen=True)
class Journal:
    """An append-only log of JSON files, numbered from 1. Entries are immutable and written atomically."""

    spark: SparkSession
    folder: str

    def _file(self, number: int) -> str:
        return f"{self.folder}/{number:08d}.json"

    def last_number(self) -> int:
        """Return the latest entry number, or 0. Numbers are contiguous, so no directory listing is needed."""
        upper_bound = 1
        while exists(self.spark, self._file(upper_bound)):
            upper_bound *= 2
        first_missing = bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2 + 1,
            key=lambda n: not exists(self.spark, self._file(n)),
        )
        return first_missing - 1

    def read(self, number: int) -> dict[str, Any]:
        """Read the entry with the given number."""
        fs, hadoop_path = get_filesystem_and_path(self.spark, self._file(number))
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(self._file(number))
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def last(self) -> dict[str, Any] | None:
        """Return the latest entry, or None if the journal is empty."""
        number = self.last_number()
        return self.read(number) if number else None

    def append(self, entry: dict[str, Any], after: int | None = None) -> int:
        """Append an entry and return its number. Fail if `after` is given and is no longer the latest number."""
        number = (self.last_number() if after is None else after) + 1
        temp_path = f"{self.folder}/draft-{uuid4().hex}"
        fs, hadoop_path = get_filesystem_and_path(self.spark, temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        move(self.spark, temp_path, self._file(number))
        return number
