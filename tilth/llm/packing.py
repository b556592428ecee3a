"""Best-fit packing of documents into training sequences (Ding et al., 2024).

Only documents longer than a sequence are split. Chunks are placed longest first, each into the open sequence with
the smallest remaining capacity that fits it. A segment tree over the remaining capacities finds that sequence.

Chunks of equal length are interchangeable, as are sequences with equal remaining capacity. The packing of the whole
corpus can therefore be computed from the length histogram, as a short list of runs whose size is bounded by the
sequence length alone. Spark builds the histogram, numbers the chunks within each length, and joins them to their
runs. The result exactly matches global best-fit decreasing, without the wasted space of packing shards separately.

A null or empty text produces one chunk containing the end id. Rows with a null or duplicate ``doc_id`` are packed
like any other. Chunks of equal length are ordered by a hash of their columns, so packing is deterministic
regardless of partitioning or row order. Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilth.llm.tokenizing import ID_TYPE, Tokenizer, token_count
from tilth.operators.bounded import collect_bounded, create_local_df
from tilth.session import task_count
from tilth.sources.storage import checkpoint

DEFAULT_SEQUENCE_LENGTH = 4_096


class OpenSequences:
    """Runs of consecutive sequence ids, indexed by remaining capacity with a max segment tree."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.largest = [0] * (2 * self.leaves)
        self.runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, sequences: range) -> None:
        """Add ``sequences`` that each have ``free_space`` tokens of capacity left. Full sequences are ignored."""
        if free_space and sequences:
            self.runs[free_space].append(sequences)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop a run with the least free space that fits ``length``, in logarithmic time. Such a run must exist."""
        node = 1
        while node < self.leaves:
            node = 2 * node if self.largest[2 * node] >= length else 2 * node + 1
        free_space = node - self.leaves
        sequences = self.runs[free_space].pop()
        self._refresh(free_space)
        return free_space, sequences

    def _refresh(self, free_space: int) -> None:
        node = self.leaves + free_space
        self.largest[node] = free_space if self.runs[free_space] else 0
        while node := node // 2:
            self.largest[node] = max(self.largest[2 * node], self.largest[2 * node + 1])


class PlacementRun(NamedTuple):
    """Assignment of the chunks of one ``length`` numbered ``first`` to ``stop`` (exclusive) to consecutive sequences
    starting at ``sequence``. Every sequence already holds ``filled`` tokens and receives ``each`` chunks.
    """

    length: int
    first: int
    stop: int
    each: int
    sequence: int
    filled: int


def best_fit_runs(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[PlacementRun]:
    """Yield best-fit decreasing placements for a histogram of chunk lengths.

    A sequence remains the best fit as long as the next chunk fits, so it takes as many chunks as it can. Each length
    splits runs of sequences at most twice, and otherwise at least halves the free space of those it uses, so there
    are at most about ``2 * capacity * log2(capacity)`` runs regardless of the number of chunks.
    """
    open_sequences = OpenSequences(capacity)
    open_sequences.add(capacity, range(sum(length_counts.values())))
    for length in sorted(length_counts, reverse=True):
        placed = 0
        while remaining := length_counts[length] - placed:
            free_space, sequences = open_sequences.take_tightest(length)
            per_sequence = min(free_space // length, remaining)
            used = sequences[: remaining // per_sequence]
            yield PlacementRun(
                length,
                placed,
                placed + per_sequence * len(used),
                per_sequence,
                used.start,
                capacity - free_space,
            )
            placed += per_sequence * len(used)
            open_sequences.add(free_space, sequences[len(used) :])
            open_sequences.add(free_space - per_sequence * length, used)


def chunk_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the ids into chunks.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and binary ``ids``; other input columns are dropped.
    Every chunk except a document's last has exactly ``capacity`` tokens.
    """
    ids = F.concat(tokenizer.encode("text"), F.lit(np.array(end_id, ID_TYPE).tobytes()))
    starts = F.sequence(F.lit(0), token_count("ids") - 1, F.lit(capacity))
    exploded_df = docs.select("doc_id", ids.alias("ids")).select(
        "*", F.posexplode(starts).alias("piece", "start")
    )
    chunk = F.substring(
        "ids",
        (F.col("start") * ID_TYPE.itemsize + 1).cast("int"),
        F.lit(capacity * ID_TYPE.itemsize),
    )
    return exploded_df.select(
        "doc_id",
        "piece",
        "start",
        token_count(chunk).alias("length"),
        chunk.alias("ids"),
    )


def _number_within_length(chunks: DataFrame) -> DataFrame:
    """Add a zero-based row ``number`` within each length, using a salted window to avoid partition skew."""
    keys = ["length", "salt"]
    salt_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    offsets_df = chunks.groupBy(keys).count().select(*keys, salt_offset.alias("before"))
    index_in_salt = F.row_number().over(Window.partitionBy(keys).orderBy("row")) - 1
    return chunks.join(offsets_df, keys).withColumn(
        "number", F.col("before") + index_in_salt
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``. Every row must have a ``length`` from 1 to ``capacity``.

    Sequence ids start at 0, and each sequence is filled contiguously from offset 0. All other columns are preserved.
    """
    spark, chunks = chunks.sparkSession, chunks.drop("sequence_id", "offset")
    row_hash = F.xxhash64(
        *(
            chunks[i]
            for i, (_, dtype) in enumerate(chunks.dtypes)
            if "map<" not in dtype
        )
    )
    hashed_df = chunks.select(
        F.struct("*").alias("given"),
        F.col("length").cast("long"),
        row_hash.alias("row"),
    )
    # Each salt is a contiguous hash range, so the number of salts does not affect the ordering.
    hashed_df = checkpoint(hashed_df).withColumn(
        "salt", F.shiftright("row", 64 - max(1, (task_count(spark) - 1).bit_length()))
    )
    length_counts = dict(
        collect_bounded(
            hashed_df.groupBy("length").count(), "different lengths", capacity
        )
    )
    if not all(
        length is not None and 1 <= length <= capacity for length in length_counts
    ):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    runs_df = create_local_df(
        spark,
        best_fit_runs(length_counts, capacity),
        ", ".join(f"{name} long" for name in PlacementRun._fields),
    )
    assigned_df = (
        _number_within_length(hashed_df)
        .join(F.broadcast(runs_df), "length")
        .where("number >= first AND number < stop")
    )
    return assigned_df.selectExpr(
        "given.*",
        "sequence + (number - first) div each AS sequence_id",
        "filled + (number - first) % each * length AS offset",
    )


def manifest(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
) -> DataFrame:
    """Return the packed chunks with ``ids_crc32`` in place of ``ids``, to avoid storing or shuffling tokens."""
    chunks = chunk_documents(docs, tokenizer, end_id, capacity)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.expr("pieces.doc_id AS doc_ids"),
            F.expr("pieces.offset AS offsets"),
        )
    )
