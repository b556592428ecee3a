"""Near-duplicate detection using 64-bit SimHash and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

When split into ``max_distance + key_blocks`` blocks, two fingerprints that differ in at most ``max_distance`` bits
share at least ``key_blocks`` identical blocks. Each combination of that many blocks forms the key of one hash
table. Near-duplicate pairs collide in a bucket of at least one table, where their Hamming distance is verified.

Only distinct fingerprints are compared, so exact duplicates collapse to one row. A large bucket is split into
tiles of bounded size, which together compare all its members but emit only a spanning forest of their edges.

A null or blank text has fingerprint zero and is matched like any other. Texts are never truncated. Rows with a null
or duplicate ``doc_id`` are grouped by their own text. An empty input produces an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.llm.batches import SLICE_BYTES, map_texts, pieces
from tilth.llm.sieve import split_by_bloom_filter
from tilth.llm.tables import prepare_join_side, unique_column_name
from tilth.operators.components import connected_components, union_components
from tilth.operators.skew import salted_join
from tilth.sources.storage import checkpoint

HASH_SEED = 42
# Buckets up to this size are self-joined; larger ones are split into slices of about SLICE_MEMBERS fingerprints.
MAX_SELF_JOIN_BUCKET_SIZE = 32
SLICE_MEMBERS = 1_024

_BUCKET_KEY = ["table", "bucket"]
_WHITESPACE_PATTERN = re.compile(rb"\s")


def _iter_shingle_batches(text: bytes, size: int) -> Iterator[Iterable[bytes]]:
    """Yield the text's word shingles in batches of bounded size."""
    words, is_short = [], True
    for chunk in pieces(text, SLICE_BYTES, _WHITESPACE_PATTERN):
        words = words[max(0, len(words) - size + 1) :] + chunk.lower().split()
        is_short &= len(words) < size
        yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
    if is_short and words:
        yield [b" ".join(words)]


def _simhash_text(text: bytes, shingle_words: int) -> bytes:
    bit_counts = num_shingles = 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return np.packbits(bit_counts > num_shingles // 2).tobytes()


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes, duplicates included.

    Words are split on ASCII whitespace and only A-Z are lower-cased. A text under ``shingle_words`` words is one shingle.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _simhash_text(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(text, "long", lambda: hash_batch)


def build_table_masks(max_distance: int, key_blocks: int) -> list[int]:
    """Return a signed 64-bit mask for each hash table that selects its key bits."""
    num_blocks = max_distance + key_blocks
    if max_distance < 0 or key_blocks < 1 or num_blocks > 64:
        raise ValueError(
            "A fingerprint has room for 64 blocks, and a key needs at least one."
        )
    block_masks = [
        (1 << high) - (1 << low)
        for low, high in pairwise(64 * i // num_blocks for i in range(num_blocks + 1))
    ]
    return [
        int.from_bytes(sum(subset).to_bytes(8), signed=True)
        for subset in combinations(block_masks, key_blocks)
    ]


def _find_edges_by_self_join(
    entries: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Self-join each bucket to find pairs within ``max_distance``, emitting each from the first table it collides in."""
    left, right = (
        entries.select(*_BUCKET_KEY, F.col("fingerprint").alias(side)) for side in "ab"
    )
    diff_bits = F.col("a").bitwiseXOR(F.col("b"))
    first_table = F.coalesce(
        *(
            F.when(diff_bits.bitwiseAND(mask) == 0, table)
            for table, mask in enumerate(masks)
        )
    )
    is_edge = (
        (F.col("a") < F.col("b"))
        & (F.bit_count(diff_bits) <= max_distance)
        & (F.col("table") == first_table)
    )
    return left.join(right, _BUCKET_KEY).where(is_edge).select("a", "b")


def _find_edges_by_tiling(entries: DataFrame, max_distance: int) -> DataFrame:
    """Compare large buckets tile by tile, returning edges with the same connectivity as all their near-duplicate pairs."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        fingerprints = tile["fingerprint"].to_numpy()
        slice_ids = tile["own"].to_numpy()
        left, right = (
            np.flatnonzero(slice_ids == tile[side][0].as_py())
            for side in ("low", "high")
        )
        a, b = np.nonzero(
            np.bitwise_count(
                (fingerprints[left, None] ^ fingerprints[right]).view(np.uint64)
            )
            <= max_distance
        )
        roots = np.arange(len(fingerprints))
        union_components(roots, left[a], right[b])
        is_non_root = fingerprints != fingerprints[roots]
        return pa.table(
            {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
        )

    num_slices = f"ceil(members / {SLICE_MEMBERS})"
    replicated = entries.selectExpr(
        "*",
        f"pmod(xxhash64(fingerprint), {num_slices}) AS own",
        f"explode(sequence(0L, {num_slices} - 1)) AS other",
    )
    tiles = replicated.selectExpr(
        *_BUCKET_KEY,
        "fingerprint",
        "own",
        "least(own, other) AS low",
        "greatest(own, other) AS high",
    )
    return tiles.groupBy(*_BUCKET_KEY, "low", "high").applyInArrow(
        build_spanning_forest, "a long, b long"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 3, key_blocks: int = 3
) -> DataFrame:
    """Given distinct ``fingerprint`` values, return edges (``a``, ``b``) that connect all those within ``max_distance``.

    The defaults give 20 tables with keys of about 32 bits, which keeps random collisions rare up to about 10^10 rows.
    """
    masks = build_table_masks(max_distance, key_blocks)
    keys = F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    entries = fingerprints.select(F.posexplode(keys).alias(*_BUCKET_KEY), "fingerprint")
    bucket_sizes = entries.groupBy(_BUCKET_KEY).agg(F.count("*").alias("members"))
    large_buckets = prepare_join_side(
        bucket_sizes.where(F.col("members") > MAX_SELF_JOIN_BUCKET_SIZE)
    )
    small_bucket_edges = _find_edges_by_self_join(
        entries.join(large_buckets, _BUCKET_KEY, "left_anti"), masks, max_distance
    )
    return small_bucket_edges.unionByName(
        _find_edges_by_tiling(entries.join(large_buckets, _BUCKET_KEY), max_distance)
    )


def _assign_component_ids(members: DataFrame, max_distance: int) -> DataFrame:
    """Map each ``fingerprint`` in ``members`` to the smallest ``member`` in its connected component."""
    fingerprints = checkpoint(
        members.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    roots = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    joined = fingerprints.join(roots, "fingerprint", "left")
    components = checkpoint(
        joined.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives = components.groupBy("root").agg(F.min("member").alias("leader"))
    return salted_join(components, representatives, "root", salt="fingerprint").select(
        "fingerprint", "leader"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    """
    members = docs.select(
        F.col("doc_id").alias("member"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    members = checkpoint(members.withColumn("row", F.monotonically_increasing_id()))
    component_ids = checkpoint(_assign_component_ids(members, max_distance))
    joined = salted_join(members, component_ids, "fingerprint", salt="row")
    return joined.selectExpr(
        "member AS doc_id", "fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns: the smallest ``doc_id``, nulls last.

    A text is shuffled only if a row with its id must be dropped, or if it is a Bloom filter false positive.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )
    members = checkpoint(
        docs.select(
            row_key.alias("member"), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    key_col = unique_column_name(docs, "identity")
    keys_to_keep = checkpoint(
        _assign_component_ids(members, max_distance)
        .select(F.col("leader").alias(key_col))
        .distinct()
    )
    count_deltas = members.selectExpr("member.doc_id", "1 AS rows").union(
        keys_to_keep.selectExpr(f"{key_col}.doc_id", "-1")
    )
    affected_ids = (
        count_deltas.groupBy("doc_id")
        .agg(F.sum("rows").alias("surplus"))
        .where("surplus > 0")
        .select("doc_id")
    )
    candidates, unaffected = split_by_bloom_filter(
        docs, "doc_id", checkpoint(affected_ids)
    )
    # Duplicate rows are collapsed before the only shuffle of the texts, and the join reuses that partitioning.
    return unaffected.union(
        candidates.withColumn(key_col, row_key)
        .dropDuplicates([key_col])
        .join(keys_to_keep, key_col, "semi")
        .drop(key_col)
    )
