"""Helpers for running NumPy and Arrow code over a text column in bounded slices, independent of table size."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.operators.passes import raise_malloc_thresholds

# Small enough for a slice's per-character arrays to fit in the CPU cache.
SLICE_BYTES = 2**18
# A task flushes its feature counts once it has buffered this many.
MAX_BUFFERED_COUNTS = 2**24

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def iter_text_batches(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, replacing nulls with empty strings.

    Each slice holds at most ``slice_bytes`` bytes, excluding its last text.
    """
    texts = texts.fill_null("")
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // slice_bytes, prepend=-1)
    )
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:stop]


def pieces[Text: (str, bytes)](
    text: Text, min_length: int, separator: re.Pattern[Text]
) -> Iterator[Text]:
    """Split a long text into chunks, each ending at the first ``separator`` after ``min_length`` characters."""
    start = 0
    while match := separator.search(text, start + min_length):
        yield text[start : (start := match.start())]
    yield text[start:]


def map_texts(
    text: Column | str,
    result_type: str,
    make_mapper: Callable[[], Callable[[pa.Array], pa.Array]],
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Map each text to one value with an Arrow UDF.

    Each task calls ``make_mapper`` once and applies the returned function to every slice.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        raise_malloc_thresholds()
        mapper = make_mapper()
        for batch in batches:
            for texts in iter_text_batches(batch, slice_bytes):
                yield mapper(texts)
                pa.default_memory_pool().release_unused()
        # Python workers are reused, so release Arrow's pooled memory for NumPy code in the next task.
        del mapper
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, result_type)(text)


def count_features(
    examples: DataFrame,
    num_features: int,
    make_extractor: Callable[[], Callable[[pa.Array], np.ndarray]],
) -> DataFrame:
    """Count feature occurrences per label, returning ``label``, ``feature`` and ``count``.

    ``examples`` must have a string ``label`` and a ``text`` column. ``make_extractor`` returns a function that lists
    the feature indices in a slice, all below ``num_features``. Tasks pre-aggregate per label before the shuffle, so
    frequent labels or features do not cause skew.
    """

    def flush(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        while totals:
            label, counts = totals.popitem()
            indices = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, len(indices)),
                    "feature": indices,
                    "count": counts[indices],
                }
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raise_malloc_thresholds()
        extract, totals = make_extractor(), {}
        for batch in batches:
            for label in batch["label"].unique().to_pylist():
                if label not in totals:
                    totals[label] = np.zeros(num_features, np.int64)
                for texts in iter_text_batches(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    totals[label] += np.bincount(extract(texts), minlength=num_features)
                if len(totals) * num_features >= MAX_BUFFERED_COUNTS:
                    yield from flush(totals)
        yield from flush(totals)

    partial_counts = examples.select("label", "text").mapInArrow(
        count_partition, "label string, feature int, count long"
    )
    return partial_counts.groupBy("label", "feature").agg(F.sum("count").alias("count"))


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, joined and padded with spaces, and each text's start offset."""
    strings = texts.to_pylist()
    lengths = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
    joined = " ".join(["", *strings, ""])
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        np.cumsum(lengths) - lengths + 1,
    )


def combine_hashes(*arrays: np.ndarray, seed: int = 0) -> np.ndarray:
    """Combine uint32 arrays element-wise into an order-sensitive 32-bit hash."""
    hashes = np.uint32(seed << 24)
    for array in arrays:
        hashes = (hashes ^ array) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        hashes *= _HASH_MULTIPLIER
    return hashes


def hash_words(code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each word, given the words' concatenated code points and their lengths."""
    starts = np.cumsum(lengths) - lengths
    positions = np.arange(len(code_points), dtype=np.uint32) - np.repeat(
        starts.astype(np.uint32), lengths
    )
    return combine_hashes(
        np.add.reduceat(
            combine_hashes(code_points + (positions << 21)), starts, dtype=np.uint32
        )
    )
