"""A day-partitioned index of a log's keys, used to deduplicate batches without listing or scanning the log.

A manifest lists the fully indexed months. It is cleared during an append and restored once the new keys are also
indexed. If the append is interrupted, months are reindexed from the log on demand. Lookups therefore never miss a
logged key or return a key that is not in the log.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.operators.passes import run_concurrently
from tilth.sources import storage
from tilth.sources.log_summaries import LogSummary
from tilth.sources.manifest import make_attempt_dir_name


@dataclass(frozen=True)
class KeyIndex(LogSummary):
    """An index stored at ``path`` and partitioned by the day of ``time_column``.

    Only one set of key columns is indexed at a time.
    """

    time_column: str | None

    def days_of(self, df: DataFrame) -> list[int]:
        """Return the distinct days in ``df`` as yyyyMMdd integers, such as 20240305."""
        return df.agg(F.collect_set(self._day())).first()[0]

    def folders(
        self,
        key_columns: Sequence[str],
        days: Collection[int],
        read_months: Callable[[set[int]], DataFrame],
    ) -> list[str]:
        """Return the Parquet partition paths that index ``key_columns`` for ``days``.

        Months that are not yet indexed are backfilled once using ``read_months``.
        """
        state = self.state()
        if state.get("key") != list(key_columns):
            state = {
                "key": list(key_columns),
                "folder": make_attempt_dir_name(self._manifest.version() + 1),
                "months": [],
            }
        if missing_months := {day // 100 for day in days}.difference(state["months"]):
            self._change(
                state | {"months": sorted(missing_months.union(state["months"]))},
                read_months(missing_months),
            )
        partition_paths = (f"{self.path}/{state['folder']}/day={day}" for day in days)
        return [path for path in partition_paths if storage.exists(self.spark, path)]

    def follow(self, df: DataFrame, append_to_log: Callable[[], None]) -> None:
        """Call ``append_to_log`` to write ``df``, and index its keys if the index is active."""
        return (
            self._change(state, df, append_to_log)
            if (state := self.state())
            else append_to_log()
        )

    def _change(
        self,
        state: dict[str, Any],
        df: DataFrame,
        *concurrent_writes: Callable[[], None],
    ) -> None:
        self.distrust()
        keys = df.select(*state["key"], self._day().alias("day")).hint(
            "rebalance", "day"
        )
        run_concurrently(
            lambda: keys.write.parquet(
                f"{self.path}/{state['folder']}", "append", "day"
            ),
            *concurrent_writes,
        )
        self._commit(**state)

    def _day(self) -> Column:
        return (
            F.year(self.time_column) * 10_000
            + F.month(self.time_column) * 100
            + F.dayofmonth(self.time_column)
        )
