"""Document fingerprints from closed syncmers (Edgar, 2021), using only built-in Spark functions.

A text is split into words. A k-mer (``k`` consecutive words) is a closed syncmer if its minimum-hash s-mer
(``s`` consecutive words) is its first or last. Selection depends only on the k-mer, so a passage has the same
anchors wherever it appears, and at least one of any ``k - s`` consecutive k-mers is selected.

A fingerprint depends only on the text: ids, duplicate rows and other columns have no effect, and empty input
gives an empty result. Texts are not truncated. A null or blank text has no anchors; a text too short to contain a
syncmer gets one anchor covering all its words. A first or last s-mer that ties for the minimum hash qualifies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.llm.columns import let, null_to_empty

# Scripts up to U+0DFF separate words with spaces; any higher code point is its own word. Long runs are split.
WORD_PATTERN = r"[!-\u0DFF]{1,32}|\S"


def _anchor_struct(hash_value: Column, position: Column) -> Column:
    return F.struct(hash_value.alias("hash"), position.alias("position"))


def fingerprint(text: Column | str, k: int = 5, s: int = 2) -> Column:
    """Return the lower-cased text's anchors in order: each syncmer's ``hash`` and its first word's ``position``."""
    if not 0 < s < k:
        raise ValueError(
            "The inner runs must be shorter than the k-mers, and not empty."
        )
    last_offset = k - s

    def select_syncmers(smer_hashes: Column) -> Column:
        def is_closed(i: Column) -> Column:
            edge_min = F.least(smer_hashes[i], smer_hashes[i + last_offset])
            middle_hashes = [
                smer_hashes[i + offset] for offset in range(1, last_offset)
            ] or [edge_min]
            return edge_min <= (
                F.least(*middle_hashes) if len(middle_hashes) > 1 else middle_hashes[0]
            )

        starts = F.filter(
            F.sequence(F.lit(0), F.size(smer_hashes) - last_offset - 1), is_closed
        )
        covering_offsets = sorted({*range(0, last_offset, s), last_offset})
        return F.transform(
            starts,
            lambda i: _anchor_struct(
                F.xxhash64(*(smer_hashes[i + offset] for offset in covering_offsets)), i
            ),
        )

    def build_anchors(words: Column) -> Column:
        smer_hashes = F.transform(
            F.slice(words, 1, F.size(words) - s + 1),
            lambda word, i: F.xxhash64(
                word, *(words[i + offset] for offset in range(1, s))
            ),
        )
        fallback = F.array_repeat(
            _anchor_struct(F.xxhash64(words), F.lit(0)),
            F.least(F.size(words), F.lit(1)),
        )
        syncmers = F.when(F.size(words) >= k, let(smer_hashes, select_syncmers))
        return let(
            syncmers,
            lambda anchors: F.when(F.size(anchors) > 0, anchors).otherwise(fallback),
        )

    return let(
        F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(WORD_PATTERN), 0),
        build_anchors,
    )


def with_fingerprints(docs: DataFrame, k: int = 5, s: int = 2) -> DataFrame:
    """Add or replace the ``anchors`` column with the fingerprint of ``text``. Does not shuffle."""
    return docs.withColumn("anchors", fingerprint("text", k, s))


def aligned_anchors(left: Column, right: Column) -> Column:
    """Align two fingerprints, returning each aligned anchor's ``shift`` (right minus left) and left ``position``.

    The first occurrences of each shared anchor are paired. A pair is aligned if its shift is zero or equals that of
    another pair, which excludes isolated phrases shared by chance. The result is sorted by shift and position.
    """

    def pair_anchors(merged: Column) -> Column:
        def pair_with_next(anchor: Column, i: Column) -> Column:
            next_anchor = F.get(merged, i + 1)
            position = -1 - anchor.position
            is_match = (
                (anchor.position < 0)
                & (next_anchor.hash == anchor.hash)
                & (next_anchor.position >= 0)
            )
            return F.when(
                is_match,
                F.struct(
                    (next_anchor.position - position).alias("shift"),
                    position.alias("position"),
                ),
            )

        return F.sort_array(F.array_compact(F.transform(merged, pair_with_next)))

    def filter_aligned(pairs: Column) -> Column:
        def is_aligned(pair: Column, i: Column) -> Column:
            return (pair.shift == 0) | pair.shift.isin(
                F.get(pairs, i - 1).shift, F.get(pairs, i + 1).shift
            )

        return F.filter(pairs, is_aligned)

    # Negate the left positions so that sorting makes an anchor's first occurrences on both sides adjacent.
    negated_left = F.transform(
        left, lambda anchor: _anchor_struct(anchor.hash, -1 - anchor.position)
    )
    return let(
        let(F.sort_array(F.concat(negated_left, right)), pair_anchors), filter_aligned
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of distinct anchors that are aligned. Identical fingerprints score 1, even if empty."""
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    similarity = F.when(
        F.arrays_overlap(left["hash"], right["hash"]),
        F.size(aligned_anchors(left, right)) / union_size,
    )
    return similarity.otherwise((F.size(left) + F.size(right) == 0).cast("double"))
