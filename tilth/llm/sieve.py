"""Bloom filter pre-filtering, to avoid shuffling texts that cannot match a join.

Join keys are inserted into a blocked Bloom filter (Putze, Sanders and Singler, 2007), which is built and probed
with built-in functions. Its size is bounded, so it can be broadcast regardless of the number of keys. Rows that
the filter rejects match no key and skip the shuffle; the rest go on to an exact join.

The filter has no false negatives, so it never changes a result. The false positive rate is about 0.5% for up to
2^25 keys. With ten times as many keys it is 60%, and beyond that nearly all rows are shuffled.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.llm import tables
from tilth.sources.storage import checkpoint

BITS_PER_KEY = 16
# Each block is a 4 KiB Spark bitmap, so the maximum filter size is 64 MiB.
MAX_BLOCKS = 2**14
_BIT_INDEX_BITS = 15
_NUM_PROBES = 3


class BloomSplit(NamedTuple):
    """Rows split by a Bloom filter: those that ``may_match`` a key, and the ``others``, which definitely do not."""

    may_match: DataFrame
    others: DataFrame


def split_by_bloom_filter(rows: DataFrame, column: str, keys: DataFrame) -> BloomSplit:
    """Split ``rows`` by whether ``column`` may be in ``keys``, a materialised single column of distinct values.

    Null is treated as a regular key. Each row goes to exactly one side, with all its columns.
    """
    num_blocks = min(
        MAX_BLOCKS, max(1, math.ceil(keys.count() * BITS_PER_KEY / 2**_BIT_INDEX_BITS))
    )
    hash_col, block_col, bitmap_col = (
        tables.unique_column_name(rows, name) for name in ("digest", "block", "bitmap")
    )
    # Cast to a common type, because equal numbers of different types hash differently.
    common_type = rows.select(column).union(keys).schema[0].dataType
    block_id = F.expr(f"pmod(xxhash64({hash_col}), {num_blocks})")
    positions = [
        f"(shiftright({hash_col}, {probe * _BIT_INDEX_BITS}) & {2**_BIT_INDEX_BITS - 1})"
        for probe in range(_NUM_PROBES)
    ]

    hashed_keys = keys.select(
        F.xxhash64(keys[0].cast(common_type)).alias(hash_col)
    ).withColumn(block_col, block_id)
    # Repartition the keys before building the bitmaps; otherwise every task would shuffle a full filter.
    bits = hashed_keys.repartition(block_col).selectExpr(
        block_col, f"explode(array({', '.join(positions)})) AS place"
    )
    bitmaps = checkpoint(
        bits.groupBy(block_col).agg(F.bitmap_construct_agg("place").alias(bitmap_col))
    )

    bit_test_template = f"getbit(int(conv(hex(substr({bitmap_col}, int({{0}} DIV 8) + 1, 1)), 16, 10)), int({{0}} % 8)) <=> 1"
    may_match = F.expr(" AND ".join(map(bit_test_template.format, positions)))
    hashed_rows = rows.withColumn(hash_col, F.xxhash64(F.col(column).cast(common_type)))
    probed = hashed_rows.join(
        F.broadcast(bitmaps), block_id == F.col(block_col), "left"
    )
    return BloomSplit(
        *(
            probed.where(condition).drop(hash_col, block_col, bitmap_col)
            for condition in (may_match, ~may_match)
        )
    )


def join_details(
    rows: DataFrame, column: str, details: DataFrame, keep_unmatched: bool = True
) -> DataFrame:
    """Null-safe join wide ``rows`` to narrow ``details``, matching ``column`` to the unique first column of ``details``.

    ``details`` is broadcast if it is small enough. Otherwise only the rows that pass a Bloom filter are shuffled, in
    a join where adaptive query execution splits skewed keys.
    """
    details, join_type = checkpoint(details), "left" if keep_unmatched else "inner"
    join_key = F.col(details.columns[0])
    row_count, non_null_count = details.select(F.count("*"), F.count(join_key)).first()
    # If there are no null keys, plain equality lets Spark use a hash table of half the size.
    condition = (
        F.col(column) == join_key
        if non_null_count == row_count
        else F.col(column).eqNullSafe(join_key)
    )
    if row_count <= tables.BROADCAST_ROWS:
        return rows.join(F.broadcast(details), condition, join_type)
    candidates, unmatched = split_by_bloom_filter(
        rows, column, details.select(join_key)
    )
    joined = candidates.join(details, condition, join_type)
    null_cols = (F.lit(None).cast(field.dataType) for field in details.schema)
    return joined.union(unmatched.select("*", *null_cols)) if keep_unmatched else joined
