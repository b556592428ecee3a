"""Joins and row numbering that stay parallel on data with skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilth.operators.bounded import materialize, broadcast_if_small
from tilth.session import task_count

# Keys with more rows than this are salted so that their join runs in multiple tasks.
HOT_KEY_ROWS = 500_000


def salted_join(
    rows: DataFrame,
    details: DataFrame,
    key: str,
    salt: str,
    how: str = "left",
    at_most: float = math.inf,
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to ``details``, which has one row per key.

    Rows with a hot key are split into salt buckets by hashing the ``salt`` column. Only the detail rows
    of hot keys are replicated, once per bucket. Pass a known upper bound on the row count as ``at_most``
    to skip hot key detection for small inputs.
    """
    if at_most <= HOT_KEY_ROWS:
        return rows.join(details, key, how)
    num_buckets = F.ceil(F.count("*") / HOT_KEY_ROWS).alias("slices")
    hot_keys = materialize(rows.groupBy(key).agg(num_buckets).where("slices > 1"))
    if hot_keys.isEmpty():
        return rows.join(details, key, how)
    hot_keys = broadcast_if_small(hot_keys)
    # Null keys never match, so their rows can go to any partition.
    salt_expr = f"if({key} IS NULL, xxhash64({salt}), pmod(xxhash64({salt}), coalesce(slices, 1)))"
    explode_salts_expr = "explode(sequence(0L, coalesce(slices, 1) - 1))"
    left = (
        rows.join(hot_keys, key, "left")
        .withColumn("slice", F.expr(salt_expr))
        .drop("slices")
    )
    right = (
        details.join(hot_keys, key, "left")
        .withColumn("slice", F.expr(explode_salts_expr))
        .drop("slices")
    )
    return left.join(right, [key, "slice"], how).drop("slice")


def add_row_numbers(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each group, and ``group_rows``, the group's row count.

    A plain window would sort a whole group in one task. Instead, the first order column, which must be
    numeric, is split into quantile buckets. Rows are numbered within each bucket and offset by the
    cumulative count of the preceding buckets. Group and order columns must not be null.
    """
    num_buckets = task_count(rows.sparkSession)
    quantiles = rows.approxQuantile(
        order[0],
        [i / num_buckets for i in range(1, num_buckets + 1)],
        0.25 / num_buckets,
    )
    splits = [-math.inf, *sorted(set(quantiles or [0.0])), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=order[0], outputCol="key_range"
    ).transform(rows)
    partition_cols = [*groups, "key_range"]
    group_window = Window.partitionBy(*groups)
    offsets = (
        bucketed.groupBy(partition_cols)
        .count()
        .select(
            *partition_cols,
            (
                F.sum("count").over(group_window.orderBy("key_range")) - F.col("count")
            ).alias("rows_before"),
            F.sum("count").over(group_window).alias("group_rows"),
        )
    )
    row_no = F.col("rows_before") + F.row_number().over(
        Window.partitionBy(partition_cols).orderBy(*order)
    )
    return bucketed.join(broadcast_if_small(offsets), partition_cols).select(
        *rows.columns, row_no.alias("row_no"), "group_rows"
    )
