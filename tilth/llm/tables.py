"""Corpus table readers and the size check used for this package's broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.sources.storage import checkpoint, get_size_bytes

BROADCAST_ROWS = 500_000
# A Parquet file up to this size is usually one row group, which only one task can read.
ROW_GROUP_BYTES = 128 * 2**20
TASK_BYTES = 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` with its stored schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning for parallelism only if the corpus is a single small file."""
    docs = read_corpus_table(spark, data_dir, "documents")
    size_bytes = get_size_bytes(spark, f"{data_dir}/documents.parquet")
    if 2 * TASK_BYTES <= size_bytes <= ROW_GROUP_BYTES and len(docs.inputFiles()) == 1:
        return docs.repartition(
            min(spark.sparkContext.defaultParallelism, size_bytes // TASK_BYTES)
        )
    return docs


def prepare_join_side(rows: DataFrame) -> DataFrame:
    """Checkpoint the narrow side of a join and broadcast it if it has at most ``BROADCAST_ROWS`` rows.

    Otherwise the join shuffles two plain scans, the plan shape that lets adaptive query execution split skewed keys.
    """
    checkpointed = checkpoint(rows)
    return (
        F.broadcast(checkpointed)
        if checkpointed.count() <= BROADCAST_ROWS
        else checkpointed
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name
