"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

An insert adds a document's count, a delete subtracts it, and an update does both. Each batch of deltas is
aggregated and stored as one small table, so the cost depends on the size of the batch, not of the corpus.

A null or empty text has no tokens but counts as a document, and texts are not truncated. A null source or language
forms its own group. Duplicate rows are counted each time, extra columns are ignored, and an empty batch leaves the
totals unchanged. A group is dropped once all its documents are deleted; deleting documents that were never inserted
shows up as a negative total.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tilth.llm.tokenizing import Tokenizer, token_count
from tilth.operators.bounded import create_local_df
from tilth.sources.manifest import Manifest, make_attempt_dir_name
from tilth.sources.storage import exists, publish_text

GROUP_COLUMNS = ("source", "lang", "tokenizer")
_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, the ``tokenizer`` version and ``n_tokens`` for each row.

    Store these counts: a later delete or update needs them to subtract the original values.
    """
    n_tokens = token_count(tokenizer.encode("text")).alias("n_tokens")
    return docs.select(
        "doc_id",
        "source",
        "lang",
        F.lit(tokenizer.version).alias("tokenizer"),
        n_tokens,
    )


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    group_exprs = (f"string({name}) AS {name}" for name in GROUP_COLUMNS)
    return counts.selectExpr(
        *group_exprs,
        f"{sign}L AS documents",
        f"{sign} * bigint(coalesce(n_tokens, 0)) AS tokens",
    )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for inserting documents with these counts."""
    return _signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for deleting documents that were inserted with these counts."""
    return _signed_deltas(counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for updating counts. A document's source, language or tokenizer may also change."""
    return delete_deltas(before).unionByName(insert_deltas(after))


def _aggregate_deltas(changes: DataFrame) -> DataFrame:
    totals = changes.groupBy(*GROUP_COLUMNS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    return totals.where("documents != 0 OR tokens != 0")


@dataclass(frozen=True)
class TokenLedger:
    """A directory of committed delta batches that supports one writer at a time and any number of readers.

    Each write attempt goes to a new directory and becomes visible only once the manifest references it. A writer can
    therefore crash at any point, retries are idempotent, and no overwrites or directory listings are needed. Totals
    are snapshotted after ``snapshot_every`` batches, so a read never opens more than that many tables.
    """

    spark: SparkSession
    path: str
    snapshot_every: int = 32

    @property
    def _manifest(self) -> Manifest:
        return Manifest(self.spark, self.path)

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [
            self._manifest.state(version + 1)["batch"]
            for version in range(self._manifest.version())
        ]

    def commit(self, batch: str | int, *changes: DataFrame) -> bool:
        """Apply ``changes`` atomically. Return False without evaluating them if ``batch`` is already committed."""
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", str(batch)):
            raise ValueError(
                "A batch is named by letters, digits, dots, hyphens and underscores."
            )
        latest_state = self._manifest.state(version := self._manifest.version())
        # Each commit writes the previous batch's marker, so a crash cannot leave one missing for the check below.
        if latest_state and not exists(self.spark, self._marker(latest_state["batch"])):
            publish_text(self.spark, self._marker(latest_state["batch"]), str(version))
        if exists(self.spark, self._marker(batch)):
            return False
        tables = [
            *latest_state.get("tables", ()),
            f"batches/{make_attempt_dir_name(version + 1)}",
        ]
        delta = _aggregate_deltas(
            reduce(
                DataFrame.unionByName, changes, create_local_df(self.spark, [], _SCHEMA)
            )
        )
        delta.write.parquet(f"{self.path}/{tables[-1]}")
        if len(tables) > self.snapshot_every:
            totals = self._sum_of(tables)
            tables = [f"snapshots/{make_attempt_dir_name(version + 1)}"]
            totals.write.parquet(f"{self.path}/{tables[-1]}")
        self._manifest.commit(version + 1, batch=str(batch), tables=tables)
        return True

    def follow(self, stream_name: str, changes: DataFrame) -> DataStreamWriter:
        """Return a writer that commits each micro-batch of the ``changes`` stream exactly once.

        The checkpoint is stored in the ledger under ``stream_name``, so a restarted stream resumes where it stopped.
        """
        writer = changes.writeStream.option(
            "checkpointLocation", f"{self.path}/streams/{stream_name}"
        )
        return writer.foreachBatch(
            lambda batch, batch_id: self.commit(f"{stream_name}.{batch_id}", batch)
        )

    def totals(self) -> DataFrame:
        """Return the committed ``documents`` and ``tokens`` totals per ``source``, ``lang`` and ``tokenizer``."""
        return self._sum_of(
            self._manifest.state(self._manifest.version()).get("tables", [])
        )

    def _marker(self, batch: str | int) -> str:
        return f"{self.path}/names/{batch}.committed"

    def _sum_of(self, tables: list[str]) -> DataFrame:
        if not tables:
            return create_local_df(self.spark, [], _SCHEMA)
        return _aggregate_deltas(
            self.spark.read.schema(_SCHEMA).parquet(
                *(f"{self.path}/{table}" for table in tables)
            )
        )
