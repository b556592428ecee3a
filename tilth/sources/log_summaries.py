"""Summary metadata stored alongside a log so that batches can avoid scanning it.

A summary is initialized on first use and updated on every subsequent append. Its manifest is cleared during an
append, so an interrupted append causes the summary to be rebuilt rather than left stale.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tilth.operators.passes import run_concurrently
from tilth.sources.manifest import Manifest


@dataclass(frozen=True)
class LogSummary:
    """Base class for a log summary stored in the directory ``path``."""

    spark: SparkSession
    path: str

    def state(self) -> dict[str, Any]:
        """Return the current summary state, or an empty dict if the summary is inactive."""
        return self._manifest.state(self._manifest.version())

    def distrust(self) -> None:
        """Invalidate the summary because it may be out of sync with the log."""
        if self.state():
            self._commit()

    def _commit(self, **state: Any) -> None:
        self._manifest.commit(self._manifest.version() + 1, **state)

    @property
    def _manifest(self) -> Manifest:
        return Manifest(self.spark, self.path)


class LogRowCount(LogSummary):
    """The cached row count of a log."""

    def rows(self, count_rows: Callable[[], int]) -> int:
        """Return the log's row count, calling ``count_rows`` only if it is not cached."""
        if not (state := self.state()):
            self._commit(**(state := {"rows": count_rows()}))
        return state["rows"]

    def follow(self, df: DataFrame, append_to_log: Callable[[], None]) -> None:
        """Call ``append_to_log`` to write ``df``, and update the cached row count if there is one."""
        if not (state := self.state()):
            return append_to_log()
        self.distrust()
        appended_count, _ = run_concurrently(df.count, append_to_log)
        return self._commit(rows=state["rows"] + appended_count)
