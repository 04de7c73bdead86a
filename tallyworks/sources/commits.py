"""File-based commit log for atomic overwrites.

Replaceable data has two copies under `_rows`. A writer overwrites the inactive copy, then
commits by adding a small numbered file that records which copies are active. Data is written
only once, a failure at any point leaves the old table intact, and a reader that started before
a commit can still finish. Each table directory supports only one writer at a time.
"""

import json
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import SparkSession

from tallyworks.sources.folders import Folder


class PartitionVersion(NamedTuple):
    """A partition's active `copy` (0 or 1) and the commit that last changed it (`changed_in`)."""

    copy: int
    changed_in: int
    has_rows: bool


class Commit(NamedTuple):
    """A snapshot of table state. Commits are numbered from 1; 0 means no table exists yet."""

    number: int
    name: str | None
    partitions: dict[str, PartitionVersion]

    def changed_after(self, commit_number: int) -> set[str]:
        """Return the partitions replaced after `commit_number`, up to and including this commit."""
        return {
            partition
            for partition, version in self.partitions.items()
            if version.changed_in > commit_number
        }


class CommitLog:
    """A table's commit log. Commit files are never listed, so it scales to many commits."""

    def __init__(self, spark: SparkSession, table_path: str):
        self._table = Folder(spark, table_path)
        self._files = Folder(spark, f"{table_path}/_commits")
        self._known_number = 0

    def latest(self) -> Commit:
        """Find the latest commit using exponential search."""
        number, step = self._known_number, 1
        while self._files.has(str(number + step)):
            number, step = number + step, 2 * step
        while step := step // 2:
            number += step * self._files.has(str(number + step))
        self._known_number = number
        return self._read(number) if number else Commit(0, None, {})

    def named(self, name: str) -> Commit | None:
        """Return the commit with the given name, or None if there is none."""
        if self._files.has(_get_marker_name(name)):
            return self._read(int(self._files.read(_get_marker_name(name))))
        latest = self.latest()
        return latest if latest.name == name else None

    def add(
        self,
        previous: Commit,
        name: str | None,
        changed_partitions: dict[str, PartitionVersion],
    ) -> None:
        """Commit new partition versions. Fails if a concurrent writer committed first."""
        if previous.name is not None and not self._files.has(
            _get_marker_name(previous.name)
        ):
            self._files.write(_get_marker_name(previous.name), str(previous.number))
        content = {"name": name, "partitions": previous.partitions | changed_partitions}
        self._files.write(str(previous.number + 1), json.dumps(content))

    def claim(self) -> None:
        """Mark the directory as a table. Fails if it is non-empty and has no commit log."""
        if not self._table.has("_commits"):
            if self._table.names():
                raise FileExistsError(f"{self._table.uri()} already holds other files")
            self._files.write("claimed", "")

    def _read(self, commit_number: int) -> Commit:
        content = json.loads(self._files.read(str(commit_number)))
        versions = {
            partition: PartitionVersion(*fields)
            for partition, fields in content["partitions"].items()
        }
        return Commit(commit_number, content["name"], versions)


def _get_marker_name(name: str) -> str:
    return f"named-{quote(name, safe='')}"
