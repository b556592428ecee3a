"""Upserts into plain Parquet directories."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.operators.bounded import create_local_df
from tilth.sources.manifest import Manifest, make_attempt_dir_name
from tilth.sources.storage import get_size_bytes


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key. Each batch is written as a separate segment.

    Reads return the latest row per key, unless ``resolve`` provides custom deduplication. A manifest tracks the active
    segments and their sizes, so an interrupted write leaves the table unchanged and the cost of a batch does not grow
    with the number of earlier batches. Above ``max_segments``, the newest segments are compacted. An older segment is
    included only if it is no larger than their combined size, so each row is rewritten a logarithmic number of times.
    The caller is responsible for expiring segments replaced by compaction.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    resolve: Callable[[DataFrame], DataFrame] | None = None
    max_segments: int = 16

    @property
    def manifest(self) -> Manifest:
        return Manifest(self.spark, self.path)

    def read(self) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame if nothing has been written."""
        return self._resolved(
            list(self.manifest.state(self.manifest.version()).get("segments", ()))
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows of a batch as originally written. Batch IDs start at 1."""
        return self._resolved([self.manifest.state(batch_id)["changes"]])

    def upsert(self, changes: DataFrame) -> None:
        """Insert new keys and update existing ones. ``changes`` must contain at most one row per key."""
        batch_id = self.manifest.version() + 1
        new_segment = self._write(changes, batch_id)
        segments = [
            *self.manifest.state(batch_id - 1).get("segments", {}).items(),
            new_segment,
        ]
        if len(segments) > self.max_segments:
            (names, sizes), num_to_compact = zip(*segments), 2
            while num_to_compact < len(sizes) and sizes[-num_to_compact - 1] <= sum(
                sizes[-num_to_compact:]
            ):
                num_to_compact += 1
            segments[-num_to_compact:] = [
                self._write(self._resolved(names[-num_to_compact:]), batch_id)
            ]
        self.manifest.commit(batch_id, changes=new_segment[0], segments=dict(segments))

    def _write(self, df: DataFrame, batch_id: int) -> tuple[str, int]:
        segment_name = make_attempt_dir_name(batch_id)
        df.withColumn("batch", F.lit(batch_id).cast("bigint")).write.parquet(
            f"{self.path}/{segment_name}"
        )
        return segment_name, get_size_bytes(self.spark, f"{self.path}/{segment_name}")

    def _resolved(self, segments: Sequence[str]) -> DataFrame:
        if not segments:
            return create_local_df(self.spark, [], self.schema)
        df = self.spark.read.schema(f"{self.schema}, batch bigint").parquet(
            *(f"{self.path}/{name}" for name in segments)
        )
        columns = df.columns[:-1]
        if len(segments) == 1:
            return df.select(columns)
        if self.resolve:
            return self.resolve(df.select(columns))
        return (
            df.groupBy(*self.key)
            .agg(F.max_by(F.struct(*columns), "batch").alias("latest"))
            .select("latest.*")
        )
