"""Writers for tables, CSV reports and model parameters. Each overwrites the previous run's output."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from tilth.operators.bounded import create_local_df
from tilth.operators.passes import run_concurrently
from tilth.sources.storage import resolve_save_mode

# Shared CSV read/write options that preserve whitespace, quotes, line breaks and microsecond precision.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Spark reads quoted empty strings as null by default; a nullValue sentinel that matches no data prevents this.
CSV_READ_OPTIONS = {
    **CSV_DIALECT,
    "nullValue": uuid.uuid4().hex,
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and return a DataFrame backed by the written files."""
    rows.write.mode(resolve_save_mode(rows.sparkSession, path)).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as CSV with a header, serializing nested columns to JSON."""
    nested_cols = [
        f.name
        for f in rows.schema
        if isinstance(f.dataType, (ArrayType, MapType, StructType))
    ]
    serialized_df = (
        rows.withColumns({name: F.to_json(name) for name in nested_cols})
        if nested_cols
        else rows
    )
    serialized_df.write.mode(resolve_save_mode(rows.sparkSession, path)).options(
        **CSV_DIALECT
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by ``write_csv``, failing on any header or value that does not match ``schema``."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_reports(out_dir: str, reports: Mapping[str, DataFrame]) -> None:
    """Write ``reports`` concurrently, each to a CSV directory named after its key."""
    run_concurrently(
        *(partial(write_csv, df, f"{out_dir}/{name}") for name, df in reports.items())
    )


def save_parameters(
    spark: SparkSession, path: str, parameters: Mapping[str, Any]
) -> None:
    """Save fitted parameters as a single JSON document, converting NumPy arrays to lists."""
    payload = json.dumps(parameters, default=lambda array: array.tolist())
    create_local_df(spark, [(payload,)], "value string").write.mode(
        resolve_save_mode(spark, path)
    ).text(path)


def load_parameters(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load parameters written by ``save_parameters``."""
    return json.loads(spark.read.text(path).first().value)
