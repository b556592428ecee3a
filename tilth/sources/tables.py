"""Readers for the input tables. Each table is a file or directory named ``<name>.parquet`` or ``<name>.csv``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.measurements import MEASUREMENTS
from tilth.operators.bounded import create_local_df, broadcast_if_small
from tilth.session import task_count
from tilth.sources.schemas import TABLE_SCHEMAS, conform_to_schema
from tilth.sources.storage import exists

# Accepted names for the crop label column in a sample table, in order of preference.
CROP_COLUMN_CANDIDATES = (
    "label",
    "Label",
    "LABEL",
    "crop",
    "Crop",
    "target",
    "class",
    "recommendation",
)

# Resource requirements for five common crops, in the crop_resources schema. Used when that table is missing.
DEFAULT_RESOURCES = (
    ("rice", 30, 90, 80, True, 4, "HIGH"),
    ("maize", 15, 45, 40, False, 4, "HIGH"),
    ("chickpea", 20, 20, 30, False, 3, "MEDIUM"),
    ("cotton", 40, 110, 120, False, 6, "MEDIUM"),
    ("coffee", 60, 140, 100, True, 36, "LOW"),
)


def _resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    for path in (f"{data_dir}/{name}.parquet", f"{data_dir}/{name}.csv"):
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def _read_raw(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".csv"):
        # Multiline CSV is not splittable, so disable it for samples, which have no free-text fields.
        return spark.read.csv(
            path,
            header=True,
            escape='"',
            multiLine=not path.endswith("/soil_samples.csv"),
        )
    return spark.read.parquet(path)


def _add_file_order_index(df: DataFrame, id_col: str) -> DataFrame:
    """Add a zero-based index to a file scan, ordered by file path and row position regardless of input splits."""
    split = F.expr("struct(_metadata.file_path, _metadata.file_block_start)")
    indexed_df = df.withColumns(
        {"split": split, id_col: F.monotonically_increasing_id()}
    )
    split_stats_df = indexed_df.groupBy("split").agg(
        F.count("*").alias("rows"), F.min(id_col).alias("first")
    )
    offsets_df = split_stats_df.selectExpr(
        "split", "sum(rows) OVER (ORDER BY split) - rows - first AS shift"
    )
    return indexed_df.join(broadcast_if_small(offsets_df), "split").withColumn(
        id_col, F.col(id_col) + F.col("shift")
    )


def _apply_table_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns. Samples without a ``sample_id`` column are assigned IDs in file order."""
    if name == "soil_samples" and "sample_id" not in df.columns:
        df = _add_file_order_index(df, "sample_id")
    return conform_to_schema(df, TABLE_SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = _resolve_table_path(spark, data_dir, name)
    if path.endswith(".csv"):
        return _apply_table_schema(_read_raw(spark, path), name)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet input table as a streaming file source."""
    if not _resolve_table_path(spark, data_dir, name).endswith(".parquet"):
        raise ValueError(f"Only Parquet tables can be streamed, and {name} is CSV.")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob; using a glob also supports single-file tables.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all soil samples, including incomplete and unlabelled ones."""
    return read_table(spark, data_dir, "soil_samples")


def find_crop_column(
    columns: Sequence[str], candidates: Sequence[str] = CROP_COLUMN_CANDIDATES
) -> str:
    """Return the first name in ``candidates`` that appears in ``columns``."""
    for name in candidates:
        if name in columns:
            return name
    raise ValueError(
        f"No crop column: expected one of {list(candidates)}, found {list(columns)}."
    )


def read_samples_with_inferred_label(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[str] = CROP_COLUMN_CANDIDATES,
) -> DataFrame:
    """Read all soil samples, detecting the crop column by name and returning it as ``label``."""
    raw_df = _read_raw(spark, _resolve_table_path(spark, data_dir, "soil_samples"))
    crop_col = find_crop_column(raw_df.columns, candidates)
    return _apply_table_schema(
        raw_df.withColumn("label", F.col(crop_col)), "soil_samples"
    )


def filter_complete_samples(samples_df: DataFrame) -> DataFrame:
    """Keep samples usable for classifier training: those with a label and all seven measurements."""
    return samples_df.where(
        " AND ".join(f"{name} IS NOT NULL" for name in (*MEASUREMENTS, "label"))
    )


def read_requests(
    spark: SparkSession, data_dir: str, condition: Column | str = "true"
) -> DataFrame:
    """Read farm requests matching ``condition``, deduplicated by ``request_id``."""
    return (
        read_table(spark, data_dir, "farm_requests")
        .where(condition)
        .dropDuplicates(["request_id"])
    )


def read_scored_requests(
    spark: SparkSession,
    data_dir: str,
    score: Column,
    condition: Column | str = "true",
    keep_unscored: bool = False,
) -> DataFrame:
    """Read deduplicated requests joined with ``score``, an expression over their logged class probabilities.

    The probability arrays are large, so ``score`` is projected before the shuffle.
    """
    scores_df = read_table(spark, data_dir, "request_scores").select(
        "request_id", score
    )
    # Downstream work is expensive per byte, so pin the partition count to stop AQE from coalescing small partitions.
    scores_df = scores_df.repartition(task_count(spark), "request_id").hint("merge")
    return read_requests(spark, data_dir, condition).join(
        scores_df, "request_id", "left" if keep_unscored else "inner"
    )


def read_interactions(
    spark: SparkSession, data_dir: str, condition: Column | str = "true"
) -> DataFrame:
    """Read interactions matching ``condition``, deduplicated by ``interaction_id``."""
    return (
        read_table(spark, data_dir, "interactions")
        .where(condition)
        .dropDuplicates(["interaction_id"])
    )


def read_new_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``new_reactions.parquet``, deriving a missing ``submission_key`` from file path, row index and row hash."""
    df = spark.read.parquet(f"{data_dir}/new_reactions.parquet")
    fallback_key = F.concat_ws(
        "#", "_metadata.file_path", "_metadata.row_index", F.xxhash64(*df.columns)
    )
    provided_key = (
        F.col("submission_key").cast("string")
        if "submission_key" in df.columns
        else F.lit(None)
    )
    return df.withColumn("submission_key", F.coalesce(provided_key, fallback_key))


def read_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read crop resource requirements, falling back to ``DEFAULT_RESOURCES`` if the table is missing."""
    try:
        return read_table(spark, data_dir, "crop_resources")
    except FileNotFoundError:
        return create_local_df(
            spark, DEFAULT_RESOURCES, TABLE_SCHEMAS["crop_resources"]
        )
