"""Group spelling variants: rare words at edit distance 1 from a much more frequent word.

Neighbours are found with a permuterm index (Garfield, 1976). Each word gets a terminator and is rotated so that each
character comes last in turn: ``cart$`` gives ``rt$ca``. Dropping that character gives the prefix ``rt$c``. Rotations
that extend the prefix by one character are substitutions at that position (``rt$cu`` from *curt*), and a rotation
equal to the prefix is a deletion (*crt*). Every rotation is therefore indexed in two prefix ranges, with and without
its last character. Spark sorts the rotations by range, and a scan of each range gives every member its neighbour
count and its most frequent neighbour in that range.

A range holds at most one word per character of the alphabet, plus one. Word pairs are never materialised, and
occurrences are aggregated map-side, so frequent words do not skew the shuffle.

Null and empty texts have no words, and texts are not truncated. Duplicate rows are counted each time, extra columns
are ignored, and empty input gives an empty result. Frequency ties are broken by code point order.
There is no limit on word length.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.session import task_count
from tilth.sources.storage import checkpoint

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
# A word is a variant of a neighbour that is at least this many times as frequent.
MIN_FREQUENCY_RATIO = 10
# Longer prefixes are indexed by their hash; otherwise the rotations of a long word would take quadratic space.
MAX_UNHASHED_WORD_LENGTH = 64

# This byte never occurs in valid UTF-8.
_TERMINATOR = b"\xff"
# A rotation's role in a prefix range. Skipping any character of a run such as "ll" gives the same shorter word.
_WHOLE, _SKIPPING, _SKIPPING_A_REPEAT = range(3)
_DIGEST_BYTES = 16
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letter_pattern: str = LETTER_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, lower-casing only A-Z."""
    runs = F.regexp_extract_all(
        "text", F.lit(f"{letter_pattern}{{{max(min_length, 1)},}}"), 0
    )
    lowercase_expr = f"if(octet_length(run) = length(run), lower(run), translate(run, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}'))"
    return docs.select("doc_id", F.explode(runs).alias("run")).selectExpr(
        "doc_id", f"{lowercase_expr} AS word"
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each ``word`` and its count ``n``, filtered by ``min_length`` (in code points) and ``min_count``."""
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # A single predicate keeps the length filter from being pushed below the aggregate and evaluated per occurrence.
    return counts.where(F.when(F.col("n") >= min_count, F.length("word")) >= min_length)


def _iter_long_word_ranges(word: str) -> Iterator[tuple[bytes, int]]:
    """Yield the same ranges as for a short word, keyed by incremental hashes of the text before and after each cut."""
    suffix_hash, suffix_digests = hashlib.md5(), bytearray(hashlib.md5().digest())
    for letter in reversed(word):
        suffix_hash.update(letter.encode())
        suffix_digests += suffix_hash.digest()

    def make_prefix_key(prefix_end: int, suffix_start: int) -> bytes:
        if prefix_end + len(word) - suffix_start <= MAX_UNHASHED_WORD_LENGTH:
            return (
                word[suffix_start:].encode() + _TERMINATOR + word[:prefix_end].encode()
            )
        offset = (len(word) - suffix_start) * _DIGEST_BYTES
        return prefix_hash.digest() + suffix_digests[offset : offset + _DIGEST_BYTES]

    prefix_hash = hashlib.md5()
    for i, letter in enumerate(word):
        yield make_prefix_key(i, i), _WHOLE
        yield make_prefix_key(i, i + 1), (
            _SKIPPING_A_REPEAT if i and letter == word[i - 1] else _SKIPPING
        )
        prefix_hash.update(letter.encode())
    yield make_prefix_key(len(word), len(word)), _WHOLE


def _index_long_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for entries in batched(
        (
            (row["rank"], *entry)
            for row in rows
            for entry in _iter_long_word_ranges(row["word"])
        ),
        2**14,
    ):
        ranks, prefixes, roles = map(list, zip(*entries))
        yield pa.record_batch(
            {"rank": ranks, "prefix": prefixes, "role": pa.array(roles, pa.int32())}
        )


def _build_rotation_index(words: DataFrame) -> DataFrame:
    """Index each rotation of each word in its two ranges, returning ``rank``, ``prefix`` and ``role``."""
    is_short = F.length("word") <= MAX_UNHASHED_WORD_LENGTH
    words = words.select("rank", "word")
    format_rotation = f"concat(binary(substr(word, cut + 1)), X'{_TERMINATOR.hex()}', binary(left(word, {{}})))".format
    is_repeat = "cut > 1 AND substr(word, cut, 1) = substr(word, cut - 1, 1)"
    # The rotation that ends with the terminator has no character to skip, which leaves an odd number of entries.
    entries = words.where(is_short).selectExpr(
        "*", "explode(sequence(1, 2 * length(word) + 1)) AS entry"
    )
    short_word_index = entries.selectExpr(
        "*", "shiftright(entry, 1) AS cut", "1 - entry % 2 AS skipped"
    ).selectExpr(
        "rank",
        f"{format_rotation('cut - skipped')} AS prefix",
        f"CASE WHEN skipped = 0 THEN {_WHOLE} WHEN {is_repeat} THEN {_SKIPPING_A_REPEAT} ELSE {_SKIPPING} END AS role",
    )
    return short_word_index.union(
        words.where(~is_short).mapInArrow(
            _index_long_words, "rank long, prefix binary, role int"
        )
    )


def _find_neighbors(words: DataFrame) -> DataFrame:
    """Return ``rank``, the neighbour count ``n_near`` and ``best`` for each word that has neighbours.

    ``best`` is the minimum rank among the word and its neighbours.
    """
    aggregates = {
        "longer": f"count_if(role != {_WHOLE})",
        "insertions": f"count_if(role = {_SKIPPING})",
        "shorter": f"count_if(role = {_WHOLE})",
        "best": "min(rank)",
    }
    rotations = _build_rotation_index(words).repartition(
        task_count(words.sparkSession), "prefix"
    )
    prefix_stats = rotations.selectExpr(
        "*",
        *(
            f"{expr} OVER (PARTITION BY prefix) AS {name}"
            for name, expr in aggregates.items()
        ),
    )
    count_expr = f"CASE role WHEN {_WHOLE} THEN insertions WHEN {_SKIPPING} THEN longer - 1 + shorter ELSE longer - 1 END"
    neighbor_counts = prefix_stats.selectExpr(
        "rank", "best", f"{count_expr} AS near"
    ).where("near > 0")
    return neighbor_counts.groupBy("rank").agg(
        F.sum("near").alias("n_near"), F.min("best").alias("best")
    )


def _resolve_roots(forms: DataFrame, max_chain_length: int) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form by pointer jumping. Each join doubles the hops covered."""
    links = forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    for _ in range(math.ceil(math.log2(max(max_chain_length, 1)))):
        joined = links.join(links.toDF("root", "further"), "root", "left")
        links = checkpoint(joined.selectExpr("word", "coalesce(further, root) AS root"))
    return links


def group_variants(
    counts: DataFrame, min_ratio: float = MIN_FREQUENCY_RATIO
) -> DataFrame:
    """Group the distinct words from ``count_words`` into spelling variants.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Two words are neighbours if they differ by
    one inserted, deleted or substituted code point. A word's ``form`` is its most frequent neighbour, provided that
    is at least ``min_ratio`` times as frequent. The chain of forms ends at the ``root``, which identifies the group;
    a word without a form is its own root.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, so the ratio must exceed 1."
        )
    sort_order = F.desc("n"), F.asc("word")
    counts = counts.select("word", "n").where("word IS NOT NULL AND n > 0")
    sorted_counts = counts.repartitionByRange(
        task_count(counts.sparkSession), *sort_order
    ).sortWithinPartitions(*sort_order)
    words = checkpoint(
        sorted_counts.withColumn("rank", F.monotonically_increasing_id())
    )
    (max_ratio,) = words.selectExpr("coalesce(max(n) / min(n), 1)").first()

    candidates = words.where(F.col("n") >= min_ratio).selectExpr(
        "rank AS best", "word AS form", "n AS form_n"
    )
    with_neighbors = words.join(
        _find_neighbors(words).join(candidates, "best", "left"), "rank", "left"
    )
    is_variant = F.col("form_n") >= min_ratio * F.col("n")
    with_forms = with_neighbors.withColumns(
        {name: F.when(is_variant, F.col(name)) for name in ("form", "form_n")}
    )
    forms = checkpoint(with_forms.select("word", "form", "n", "n_near", "form_n"))
    with_roots = forms.join(
        _resolve_roots(forms, math.ceil(math.log(max_ratio, min_ratio))), "word", "left"
    )
    return with_roots.selectExpr(
        "word",
        "form",
        "coalesce(root, word) AS root",
        "n",
        "nvl(n_near, 0) AS n_near",
        "form_n",
    )
