"""Write-ahead journal for exactly-once ingestion of submissions into append-only logs.

Sequence numbers, generated IDs and timestamps would change on a retry. These values are therefore committed to a
journal first, keyed by submission, and the logs are written from the journal. This makes ingestion idempotent and
independent of how the submissions are batched.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from tilth.operators.bounded import broadcast_if_small
from tilth.operators.passes import run_concurrently
from tilth.sources.keyed_table import KeyedTable
from tilth.sources.logs import AppendOnlyLog
from tilth.sources.manifest import Manifest


@dataclass(frozen=True)
class Journal:
    """A write-ahead journal with one entry per ``key``.

    ``logs`` maps each target log to a function that transforms entries into log rows, unique by ``log_key``.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    logs: Mapping[AppendOnlyLog, Callable[[DataFrame], DataFrame]]
    log_key: str

    @property
    def entries(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path, self.schema, (self.key,), resolve=lambda df: df
        )

    def take_in(
        self,
        submissions: DataFrame,
        build_entries: Callable[[DataFrame], DataFrame],
        predicate: Column | str = "true",
    ) -> DataFrame:
        """Journal and log new submissions using ``build_entries``, and return the entries for all ``submissions``.

        ``submissions`` must be deduplicated. ``predicate`` limits the journal scan and must match all of their existing
        entries. The batch's keys are broadcast when small enough, which avoids shuffling unrelated entries.
        """
        self.catch_up()
        keys = broadcast_if_small(submissions.select(self.key))
        existing_keys = self._entries_of(keys, predicate).select(self.key)
        self.entries.upsert(
            build_entries(submissions.join(existing_keys, self.key, "left_anti"))
        )
        self._write_logs(self.entries.manifest.version(), resumed=False)
        return self._entries_of(keys, predicate)

    def catch_up(self) -> None:
        """Create any missing logs and replay the rows that an interrupted batch left unwritten."""
        run_concurrently(*(log.create for log in self.logs))
        if (batch_id := self.entries.manifest.version()) > self._logged.version():
            self._write_logs(batch_id, resumed=True)

    def _entries_of(self, keys: DataFrame, predicate: Column | str) -> DataFrame:
        return self.entries.read().where(predicate).join(keys, self.key, "left_semi")

    @property
    def _logged(self) -> Manifest:
        return Manifest(self.spark, f"{self.path}/logged")

    def _write_logs(self, batch_id: int, resumed: bool) -> None:
        def append_to_log(log: AppendOnlyLog, df: DataFrame) -> None:
            log.append(log.unseen(df, [self.log_key]) if resumed else df)

        batch_entries = self.entries.changes(batch_id)
        run_concurrently(
            *(
                partial(append_to_log, log, transform(batch_entries))
                for log, transform in self.logs.items()
            )
        )
        self._logged.commit(batch_id)
