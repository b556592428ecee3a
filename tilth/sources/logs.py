"""Append-only logs with a fixed schema. Each log has one writer at a time; all writes must use ``AppendOnlyLog``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tilth.operators.bounded import create_local_df, broadcast_if_small
from tilth.operators.passes import run_concurrently
from tilth.sources import schemas, storage
from tilth.sources.key_index import KeyIndex
from tilth.sources.log_summaries import LogRowCount
from tilth.sources.sinks import CSV_DIALECT, CSV_READ_OPTIONS

# Multiline CSV is not splittable, so keep each file small enough for a single task.
MAX_ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class AppendOnlyLog:
    """An append-only table, partitioned by the month of ``time_column`` if set."""

    spark: SparkSession
    path: str
    schema: str
    time_column: str | None = None
    format: str = "parquet"

    @property
    def index(self) -> KeyIndex:
        return KeyIndex(self.spark, f"{self.path}_keys", self.time_column)

    @property
    def tally(self) -> LogRowCount:
        return LogRowCount(self.spark, f"{self.path}_size")

    def distrust(self) -> None:
        """Invalidate the key index and cached row count. Use when the log's files may have changed externally."""
        self.index.distrust()
        self.tally.distrust()

    def exists(self) -> bool:
        return storage.exists(self.spark, self.path)

    def create(self) -> None:
        """Create an empty log with the declared schema if it does not exist."""
        if not self.exists():
            self.distrust()
            target_dir = f"{self.path}/month=0" if self.time_column else self.path
            empty_df = create_local_df(self.spark, [], self.schema)
            empty_df.write.save(target_dir, self.format, "append", **self._dialect)

    def read(self) -> DataFrame:
        """Read the full log with the declared schema."""
        if not self.exists():
            return create_local_df(self.spark, [], self.schema)
        return self._scan().drop("month")

    def size(self) -> int:
        """Return the row count, which is cached and only recomputed after invalidation or an interrupted append."""
        if not self.exists():
            return 0
        self.recover()
        return self.tally.rows(lambda: self.read().count())

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without deduplicating, creating the log if it does not exist."""
        if not self.exists():
            self.distrust()
        df = df.select(StructType.fromDDL(self.schema).names)
        if self.index.state() or self.tally.state():
            # Checkpoint so the key index and row count see exactly the rows that are written.
            df = storage.checkpoint(df)
        self.tally.follow(df, lambda: self.index.follow(df, lambda: self._write(df)))

    def _write(self, df: DataFrame) -> None:
        if self.time_column:
            # Rebalance to spread skewed months across tasks and avoid small files for low-volume months.
            writer = (
                df.withColumn("month", self._month())
                .hint("rebalance", "month")
                .write.partitionBy("month")
            )
        else:
            writer = df.write
        writer.save(
            self.path,
            self.format,
            "append",
            maxRecordsPerFile=MAX_ROWS_PER_FILE,
            **self._dialect,
        )

    def recover(self) -> None:
        """Commit pending files left by the completed tasks of an interrupted append.

        The next commit would pick them up anyway. An empty append forces that now, before the log is checked
        for missing rows.
        """
        if storage.exists(self.spark, f"{self.path}/_temporary"):
            self.distrust()
            self.append(create_local_df(self.spark, [], self.schema))

    def missing_copies(self, df: DataFrame) -> DataFrame:
        """Return the multiset difference (``EXCEPT ALL``) of ``df`` and the log, for rows without a key."""
        self.recover()
        return df.exceptAll(self.read()) if self.exists() else df

    def unseen(
        self, df: DataFrame, key_cols: Sequence[str], same_time: bool = False
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the log.

        Keys are checked against the log itself, so appending the result is safe to retry after any failure
        and needs no watermark, which would drop late data. Set ``same_time`` if rows with the same key share a
        timestamp: only keys for the dates in ``df`` are then read, from the index. Otherwise all keys are scanned,
        but only matching keys are shuffled if the batch is small enough to broadcast.
        """
        if not self.exists():
            return df
        self.recover()
        if same_time:
            existing_df = self._keys_on_days_of(df, key_cols)
        else:
            existing_df = self._scan().join(
                broadcast_if_small(df.select(*key_cols)), list(key_cols), "left_semi"
            )
        return df.join(
            existing_df.select(*key_cols).distinct(), list(key_cols), "left_anti"
        )

    def _keys_on_days_of(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        index_dirs = self.index.folders(
            key_cols, self.index.days_of(df), self._read_months
        )
        key_schema = StructType(
            [StructType.fromDDL(self.schema)[name] for name in key_cols]
        )
        return (
            self.spark.read.schema(key_schema).parquet(*index_dirs)
            if index_dirs
            else df.select(*key_cols).limit(0)
        )

    def _read_months(self, months: Iterable[int]) -> DataFrame:
        partition_dirs = (f"{self.path}/month={month}" for month in months)
        existing_dirs = [
            path for path in partition_dirs if storage.exists(self.spark, path)
        ]
        return (
            self._load(existing_dirs)
            if existing_dirs
            else create_local_df(self.spark, [], self.schema)
        )

    @property
    def _dialect(self) -> dict[str, str]:
        return CSV_DIALECT if self.format == "csv" else {}

    def _month(self) -> Column:
        return F.year(self.time_column) * 100 + F.month(self.time_column)

    def _load(self, paths: list[str], schema: str | None = None) -> DataFrame:
        options = CSV_READ_OPTIONS if self.format == "csv" else {}
        return self.spark.read.load(
            paths, self.format, schema or self.schema, **options
        )

    def _scan(self) -> DataFrame:
        return self._load(
            [self.path], f"{self.schema}, month int" if self.time_column else None
        )


def interaction_log(spark: SparkSession, out_dir: str) -> AppendOnlyLog:
    """Return the log of farmers' responses to recommendations."""
    return AppendOnlyLog(
        spark,
        f"{out_dir}/interaction_log",
        schemas.TABLE_SCHEMAS["interactions"],
        "logged_at",
        "csv",
    )


def rating_log(spark: SparkSession, out_dir: str) -> AppendOnlyLog:
    """Return the log of explicit and implicit crop ratings."""
    return AppendOnlyLog(
        spark, f"{out_dir}/rating_log", schemas.RATING_LOG_SCHEMA, "rated_at"
    )


def get_submitted_rating_log(spark: SparkSession, out_dir: str) -> AppendOnlyLog:
    """Return the rating log with a ``submission`` column that identifies batch-ingested ratings (null otherwise)."""
    return replace(
        rating_log(spark, out_dir),
        schema=f"{schemas.RATING_LOG_SCHEMA}, submission string",
    )


def training_log(spark: SparkSession, out_dir: str) -> AppendOnlyLog:
    """Return the log of rating model training runs, with one row per run."""
    return AppendOnlyLog(
        spark, f"{out_dir}/training_log", schemas.TRAINING_LOG_SCHEMA, format="csv"
    )


def get_expert_log(spark: SparkSession, out_dir: str) -> AppendOnlyLog:
    """Return the log of expert feedback on recommendations."""
    return AppendOnlyLog(
        spark, f"{out_dir}/expert_log", schemas.TABLE_SCHEMAS["expert_feedback"]
    )


def get_advice_log(spark: SparkSession, out_dir: str) -> AppendOnlyLog:
    """Return the log of recommendations for streamed requests."""
    return AppendOnlyLog(
        spark, f"{out_dir}/advice_log", schemas.ADVICE_LOG_SCHEMA, "requested_at"
    )


def create_logs(spark: SparkSession, out_dir: str) -> None:
    """Create the interaction, rating and training logs if they do not exist."""
    run_concurrently(
        *(
            get_log(spark, out_dir).create
            for get_log in (interaction_log, rating_log, training_log)
        )
    )
