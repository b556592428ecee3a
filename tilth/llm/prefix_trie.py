"""Build a prefix trie of conversation turns and estimate the savings from caching each shared prefix.

Each distinct prefix is a node, identified by its depth and a 128-bit rolling hash. Texts are read once, in full,
and only their digests are shuffled. Subtree totals are computed with ``time_forward`` sweeps: first within shards,
then across shard roots, and finally within the few shards that have child shards.

A shard ends after ``shard_size`` levels, or where a node's conversation count drops below a power of the branch
limit, which is the smaller of ``shard_size`` and the number of conversations per task. Each shard therefore has
fewer branches than that limit, so neither a common first turn nor a very long conversation lands in a single task.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

- Turn numbers are only used for ordering, nulls first. Ties are broken by role and then by text, and a duplicate
  row counts as an additional turn.
- A null role or text is treated as an empty string. Rows with a null ``conv_id`` are dropped.
- An input with no conversations produces no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilth.llm.columns import null_to_empty
from tilth.llm.tables import prepare_join_side
from tilth.llm.time_forward import DEFAULT_QUEUE_CAPACITY, sweep
from tilth.operators.skew import salted_join
from tilth.session import task_count
from tilth.sources.storage import checkpoint

SHARD_SIZE = 2**14
_HASH_LANES = ("low", "high")
_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")
_NODE_SCHEMA = "struct<depth: long, low: long, high: long>"
# Turn numbers and the conversation ids hashed into a digest are bucketed into ranges of size 2**_RANGE_BITS.
_RANGE_BITS = 12


def _hash_listings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each node's SHA-256 incrementally from its pre-sorted ``listing`` chunks, without buffering them all."""

    def hash_node(node: dict, chunks: Iterator[dict]) -> dict:
        hasher = hashlib.sha256(next(chunks)["listing"])
        for chunk in chunks:
            hasher.update(b"," + chunk["listing"])
        return {"node": node, "ends_sha256": hasher.hexdigest()}

    schema = pa.schema(
        {
            "node": pa.struct(dict.fromkeys(("depth", *_HASH_LANES), pa.int64())),
            "ends_sha256": pa.string(),
        }
    )
    rows_by_node = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("node")
    )
    for digests in batched(
        (hash_node(*group) for group in rows_by_node), 2**_RANGE_BITS
    ):
        yield pa.RecordBatch.from_pylist(list(digests), schema)


class PrefixTrie(NamedTuple):
    """A prefix trie: ``nodes`` has one row per node, and ``ends`` maps each ``conv_id`` to its terminal ``node``.

    Each ``node`` has a ``depth``, a ``conv_id`` (the smallest with that prefix, whose turn at that depth ends the
    prefix) and a ``parent_conv_id``. ``n_convs`` counts its conversations and ``n_children`` its children.
    ``n_leaves`` and ``saved_tokens`` are subtree totals; a node saves its last text's UTF-8 size ``n_convs - 1`` times.
    """

    nodes: DataFrame
    ends: DataFrame

    def summary(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-separated ids that end at each node."""
        listing = (
            F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
            .cast("binary")
            .alias("listing")
        )
        chunks = self.ends.groupBy(
            "node", F.shiftright("conv_id", _RANGE_BITS).alias("range")
        ).agg(listing)
        sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "range")
        digests = sorted_chunks.mapInArrow(
            _hash_listings, f"node {_NODE_SCHEMA}, ends_sha256 string"
        )
        return (
            self.nodes.join(digests, "node", "left")
            .drop("node")
            .fillna(hashlib.sha256().hexdigest(), "ends_sha256")
        )


def build_trie_steps(turns: DataFrame) -> DataFrame:
    """Return one row per turn: ``conv_id``, 1-based ``depth``, ``digest`` of role and text, and the text's ``n_bytes``."""
    turns = turns.where("conv_id IS NOT NULL").select(
        F.struct(F.col("conv_id").cast("long"), "turn")
        .cast("struct<conv_id: long, turn: long>")
        .alias("place"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    duplicate_keys = turns.groupBy("place").count().where("count > 1")
    hashed_turns = turns.join(
        prepare_join_side(duplicate_keys), "place", "left"
    ).select(
        "place.*",
        F.expr(f"coalesce(shiftright(place.turn, {_RANGE_BITS}), {-(2**62)}) AS range"),
        F.when(F.col("count") > 1, F.struct("role", "text")).alias("tie_break"),
        F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))).alias(
            "digest"
        ),
        F.octet_length("text").cast("long").alias("n_bytes"),
    )
    offset_expr = (
        "sum(count) OVER (PARTITION BY conv_id ORDER BY range) - count AS earlier"
    )
    offsets = (
        hashed_turns.groupBy("conv_id", "range")
        .count()
        .selectExpr("conv_id", "range", offset_expr)
    )
    depth_expr = "earlier + row_number() OVER (PARTITION BY conv_id, range ORDER BY turn, tie_break) AS depth"
    return checkpoint(
        hashed_turns.join(offsets, ["conv_id", "range"]).selectExpr(
            "conv_id", depth_expr, "digest", "n_bytes"
        )
    )


def _build_prefixes(
    steps: DataFrame, conv_ids: DataFrame, band_depth: int
) -> DataFrame:
    """Return each conversation's ``node`` at every depth from 0, with its ``parent`` and an ``is_last`` flag."""
    lane_hashes = (
        F.xxhash64(F.lit(lane), "depth", "digest").alias(lane) for lane in _HASH_LANES
    )
    hashed = steps.select("conv_id", "depth", "n_bytes", *lane_hashes).union(
        conv_ids.select("conv_id", *[F.lit(0)] * 4)
    )
    hashed = hashed.withColumn("band", F.expr(f"depth DIV {band_depth}"))
    band_keys = ["conv_id", "band"]
    conv_window = Window.partitionBy("conv_id").orderBy("band")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    bands = hashed.groupBy(band_keys).agg(
        F.max("depth").alias("depth"),
        *(F.bit_xor(lane).alias(lane) for lane in _HASH_LANES),
    )
    bands = bands.select(
        *band_keys,
        F.when(F.lead("band").over(conv_window).isNull(), F.col("depth")).alias(
            "last_depth"
        ),
        *(
            F.coalesce(F.bit_xor(lane).over(preceding_window), F.lit(0)).alias(
                f"earlier_{lane}"
            )
            for lane in _HASH_LANES
        ),
    )
    running_window = (
        Window.partitionBy(band_keys)
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rolling_hashes = (
        F.bit_xor(lane).over(running_window).bitwiseXOR(F.col(f"earlier_{lane}"))
        for lane in _HASH_LANES
    )
    prefixes = hashed.join(bands, band_keys).withColumn(
        "node", F.struct("depth", *rolling_hashes).cast(_NODE_SCHEMA)
    )
    parent = F.struct(
        F.col("depth") - 1, *(F.expr(f"node.{lane} ^ {lane}") for lane in _HASH_LANES)
    ).cast(_NODE_SCHEMA)
    return prefixes.select(
        *band_keys,
        "node",
        parent.alias("parent"),
        "n_bytes",
        F.expr("depth <=> last_depth AS is_last"),
    )


def _build_sharded_nodes(prefixes: DataFrame, branch_limit: int) -> DataFrame:
    """Return one row per node with its own contribution to the totals, its ``shard`` and its parent's shard."""
    hot_nodes = (
        prefixes.groupBy("node")
        .count()
        .where((F.col("count") >= branch_limit) | (F.col("node.depth") == 0))
    )
    tiers = hot_nodes.selectExpr(
        "node", f"if(node.depth = 0, -1, floor(log({branch_limit}, count))) AS tier"
    )
    shard = F.first("node").over(
        Window.partitionBy("conv_id", "band", "tier").orderBy("node.depth")
    )
    agg_exprs = (
        "min(conv_id) AS conv_id",
        "count(*) AS n_convs",
        "0L AS n_children",
        "bigint(every(is_last)) AS n_leaves",
        "(count(*) - 1) * max(n_bytes) AS saved_tokens",
    )
    sharded = prefixes.join(prepare_join_side(tiers), "node", "left").withColumn(
        "shard", shard
    )
    nodes = checkpoint(
        sharded.groupBy("node", "parent", "shard").agg(*map(F.expr, agg_exprs))
    )
    parents = nodes.where("n_leaves = 0").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id", "shard AS above"
    )
    return salted_join(nodes, parents, "parent", salt="node")


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _aggregate_descendant_shards(shard_roots: DataFrame, queue_items: int) -> DataFrame:
    """For each ``node`` with child shards, return their count and the totals over them and their descendants.

    ``shard_roots`` holds each shard's root with that shard's totals. Siblings are pre-aggregated, so only shards
    that have child shards take part in the sweep.
    """
    child_shards = shard_roots.where("above IS NOT NULL").groupBy("above", "parent")
    child_shards = checkpoint(
        child_shards.agg(
            F.count("*").alias("n_children"), *_sum_columns(*_TOTAL_COLUMNS)
        )
    )
    child_totals = child_shards.groupBy(F.col("above").alias("node")).agg(
        *_sum_columns(*_TOTAL_COLUMNS)
    )
    parent_shards = shard_roots.select(
        "node", "above", F.col("parent").alias("hook")
    ).join(child_totals, "node")
    global_shard = F.expr(f"CAST(struct(0, 0, 0) AS {_NODE_SCHEMA}) AS shard")
    parent_shards = parent_shards.select(
        "node", "hook", F.col("above").alias("parent"), global_shard, *_TOTAL_COLUMNS
    )
    subtree_totals = sweep(
        parent_shards.withColumn("n_children", F.lit(0).cast("long")),
        _TOTAL_COLUMNS,
        1,
        queue_items,
    )
    indirect_totals = subtree_totals.selectExpr(
        "parent AS above", "hook AS parent", "0L AS n_children", *_TOTAL_COLUMNS
    )
    totals = child_shards.union(indirect_totals.where("above IS NOT NULL")).toDF(
        "shard", "node", "n_children", *_TOTAL_COLUMNS
    )
    return checkpoint(
        totals.groupBy("shard", "node").agg(
            *_sum_columns("n_children", *_TOTAL_COLUMNS)
        )
    )


def build_trie(
    steps: DataFrame,
    conv_ids: DataFrame | None = None,
    shard_size: int = SHARD_SIZE,
    queue_items: int = DEFAULT_QUEUE_CAPACITY,
) -> PrefixTrie:
    """Build the prefix trie from ``steps``, whose depths must be consecutive from 1 (see ``build_trie_steps``).

    ``conv_ids`` can supply additional conversations, which have no turns and end at the root.
    """
    if shard_size < 2:
        raise ValueError("A shard must have room for two nodes.")
    all_conv_ids = steps.where("depth = 1").select("conv_id")
    all_conv_ids = (
        all_conv_ids
        if conv_ids is None
        else all_conv_ids.union(conv_ids.select("conv_id").dropna()).distinct()
    )
    prefixes = checkpoint(_build_prefixes(steps, all_conv_ids, shard_size))
    num_tasks = task_count(steps.sparkSession)
    branch_limit = min(
        shard_size, max(2, prefixes.where("is_last").count() // num_tasks)
    )
    local_totals = checkpoint(
        sweep(
            _build_sharded_nodes(prefixes, branch_limit),
            _TOTAL_COLUMNS,
            num_tasks,
            queue_items,
        )
    )

    deltas = _aggregate_descendant_shards(
        local_totals.where("node = shard"), queue_items
    )
    delta_cols = ("n_children", *_TOTAL_COLUMNS)
    affected = local_totals.select("shard", "node", "parent").join(
        prepare_join_side(deltas.select("shard").distinct()), "shard"
    )
    propagated = sweep(
        affected.join(deltas, ["shard", "node"], "left").fillna(0),
        _TOTAL_COLUMNS,
        num_tasks,
        queue_items,
    )
    cross_shard_totals = prepare_join_side(
        propagated.select("node", F.struct(*delta_cols).alias("extra"))
    )
    nodes = local_totals.join(cross_shard_totals, "node", "left").selectExpr(
        "node",
        "conv_id",
        "node.depth",
        "parent_conv_id",
        "n_convs",
        "coalesce(extra.n_children, n_children) AS n_children",
        *(f"{name} + coalesce(extra.{name}, 0) AS {name}" for name in _TOTAL_COLUMNS),
    )
    return PrefixTrie(nodes, prefixes.where("is_last").select("conv_id", "node"))
