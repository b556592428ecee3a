"""Atomic commits and versioned directories on plain file storage.

Data is always written to a new directory and becomes visible only when a numbered manifest file referencing it is
published atomically. A writer can therefore fail at any point without exposing partial writes, and nothing relies
on Spark's success markers. Only one writer at a time is supported; a commit based on a stale version is rejected.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tilth.sources import storage


@dataclass(frozen=True)
class Manifest:
    """The commit log for ``path``. Commits are numbered consecutively from 1 and are never modified or deleted."""

    spark: SparkSession
    path: str

    def version(self) -> int:
        """Return the latest committed version, or 0 if none. Uses exponential search to avoid a directory listing."""

        def is_missing(version: int) -> bool:
            return not storage.exists(self.spark, self._file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def state(self, version: int) -> dict[str, Any]:
        """Return the state committed at ``version``, or an empty dict for version 0."""
        return (
            json.loads(storage.read_text(self.spark, self._file(version)))
            if version
            else {}
        )

    def commit(self, version: int, **state: Any) -> None:
        """Commit ``state`` as ``version``, which must be the change's base version plus one."""
        storage.publish_text(self.spark, self._file(version), json.dumps(state))

    def _file(self, version: int) -> str:
        return f"{self.path}/_manifest/{version:012d}.json"


def make_attempt_dir_name(version: int) -> str:
    """Return a unique directory name for a commit attempt."""
    return f"{version:012d}-{uuid.uuid4().hex}"


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new directory path and commit it as the current version of ``path`` if the block succeeds."""
    manifest = Manifest(spark, path)
    version = manifest.version() + 1
    dir_name = make_attempt_dir_name(version)
    yield f"{path}/{dir_name}"
    manifest.commit(version, folder=dir_name)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a committed version."""
    return Manifest(spark, path).version() > 0


def get_version_dir(spark: SparkSession, path: str, version: int | None = None) -> str:
    """Return the directory for ``version`` of ``path`` (default: latest). It remains readable after later commits."""
    manifest = Manifest(spark, path)
    latest = manifest.version()
    if not 0 < (version := latest if version is None else version) <= latest:
        raise FileNotFoundError(
            f"{path} has no version {version}."
            if latest
            else f"Nothing is saved at {path}."
        )
    return f"{path}/{manifest.state(version)['folder']}"


def restore_version(spark: SparkSession, path: str, version: int) -> None:
    """Roll back to an earlier version with a new metadata-only commit."""
    manifest = Manifest(spark, path)
    manifest.commit(
        manifest.version() + 1,
        folder=get_version_dir(spark, path, version).rpartition("/")[2],
    )
