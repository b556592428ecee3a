"""Size checks that guard every broadcast and every collect of per-crop data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tilth.sources.storage import checkpoint

# The crop catalog does not grow with the data. Operators that rely on this fail if it exceeds the limit.
MAX_CROPS = 1_000
MAX_BROADCAST_ROWS = 200_000


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its exact size."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def collect_bounded(
    rows: DataFrame, description: str, limit: int = MAX_CROPS
) -> list[Row]:
    """Collect ``rows`` to the driver, raising an error rather than truncating if there are more than ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"Found more than {limit} {description}.")
    return collected


def collect_crop_names(rows: DataFrame, crop: Column | str) -> list[str]:
    """Return the distinct non-null crop names, sorted bytewise."""
    names = rows.select(crop).toDF("crop").where("crop IS NOT NULL").distinct()
    return sorted(row.crop for row in collect_bounded(names, "crops"))


def _try_local_relation(rows: DataFrame, limit: int) -> DataFrame | None:
    head = rows.limit(limit + 1).toArrow()
    return (
        rows.sparkSession.createDataFrame(head, rows.schema)
        if head.num_rows <= limit
        else None
    )


def broadcast_if_small(rows: DataFrame, limit: int | None = None) -> DataFrame:
    """Broadcast ``rows`` if it is within the row limit; otherwise return it unchanged for a shuffle join."""
    local_df = _try_local_relation(rows, limit or MAX_BROADCAST_ROWS)
    return rows if local_df is None else F.broadcast(local_df)


def materialize(summary: DataFrame) -> DataFrame:
    """Materialize an aggregate shared by several outputs: as a local relation if small, otherwise as a checkpoint."""
    local_df = _try_local_relation(summary, MAX_BROADCAST_ROWS)
    return checkpoint(summary) if local_df is None else local_df.coalesce(1)
