"""BPE merging with a priority queue of adjacent symbol pairs: highest score first, leftmost on ties.

A merge affects only its two neighbouring pairs, so only those are looked up again. Short segments are merged in a
vectorised batch, with each segment's pair ranks stored as a matrix row. Long segments use a heap.
"""

from __future__ import annotations

import heapq
import sys
from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

# Longer segments use a heap, since each merge in a matrix copies the whole row.
LONGEST_ROW = 48
_SYMBOL_BITS, _PLACE_BITS = 24, 32
_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """Lookup table of mergeable symbol ``pairs``, each with its ``rank`` by score and its ``merged`` piece id.

    A symbol is a piece id, or ``size`` plus the code point for an out-of-vocabulary character. ``letters`` holds the
    code points (row 0) and ids (row 1) of single-character pieces. ``bonds`` holds the character bigrams of all pieces.
    """

    size: int
    letters: np.ndarray
    bonds: np.ndarray
    pairs: np.ndarray
    rank: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, ids: Mapping[str, int], scores: np.ndarray) -> MergeTable:
        """Build a table from the ``ids`` of the mergeable pieces and the ``scores`` of the full vocabulary."""

        def pack_pair(left: str, right: str) -> int:
            left_symbol, right_symbol = (
                ids[part] if part in ids else len(scores) + ord(part)
                for part in (left, right)
            )
            return left_symbol << _SYMBOL_BITS | right_symbol

        splits = ((piece[:i], piece[i:]) for piece in ids for i in range(1, len(piece)))
        symbols = ids.keys() | set("".join(ids))
        merges = {
            pack_pair(left, right): ids[left + right]
            for left, right in splits
            if left in symbols and right in symbols
        }
        bigrams = [
            pack_pair(*bigram)
            for bigram in {bigram for piece in ids for bigram in pairwise(piece)}
        ]
        char_pieces = np.array(
            [
                (ord(piece), piece_id)
                for piece, piece_id in ids.items()
                if len(piece) == 1
            ],
            int,
        )
        merged_ids = np.array([*merges.values(), 0], np.int32)
        # The last entries are sentinels for pairs that cannot be merged.
        ranks = np.append(
            np.unique(-scores, return_inverse=True)[1][merged_ids[:-1]], _NO_MERGE
        ).astype(np.int32)
        return cls(
            len(scores),
            char_pieces.T,
            np.array(bigrams, int),
            np.array(list(merges), int),
            ranks,
            merged_ids,
        )

    @cached_property
    def _symbol_of(self) -> np.ndarray:
        symbols = np.arange(self.size, self.size + sys.maxunicode + 1, dtype=np.int32)
        symbols[self.letters[0]] = self.letters[1]
        return symbols

    @cached_property
    def _indexes(self) -> dict[str, pd.Index]:
        return {"pairs": pd.Index(self.pairs), "bonds": pd.Index(self.bonds)}

    @cached_property
    def _merges(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self.pairs.tolist(), zip(self.rank.tolist(), self.merged.tolist()))
        )

    def _find(
        self, left: np.ndarray, right: np.ndarray, index_name: str = "pairs"
    ) -> np.ndarray:
        return self._indexes[index_name].get_indexer(
            left.astype(np.int64) << _SYMBOL_BITS | right
        )

    def merge(
        self, points: np.ndarray, word_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the words at ``word_starts`` in the code ``points``. Return the symbols and each word's new offset."""
        symbols = self._symbol_of.take(points)
        # A merge cannot cross a bigram that occurs in no piece, so split there and merge each segment independently.
        is_start = np.append(True, self._find(symbols[:-1], symbols[1:], "bonds") < 0)
        is_start[word_starts] = True
        segment_starts = np.flatnonzero(is_start)
        lengths = np.diff(segment_starts, append=len(symbols))
        result = np.full(len(symbols), -1, np.int32)
        for start, rows in self._side_by_side(symbols, segment_starts, lengths):
            result[start[:, None] + np.arange(rows.shape[1])] = rows
        for start, length in zip(
            segment_starts[lengths > LONGEST_ROW], lengths[lengths > LONGEST_ROW]
        ):
            result[start : start + length] = self._by_heap(
                symbols[start : start + length]
            )
        valid_indices = np.flatnonzero(result >= 0)
        return result.take(valid_indices), np.searchsorted(valid_indices, word_starts)

    def _side_by_side(
        self, symbols: np.ndarray, segment_starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield fully merged short segments as (start offsets, rows). Each merge moves a row to the next shorter batch."""
        initial_ranks = self.rank.take(self._find(symbols[:-1], symbols[1:]))
        max_length = min(lengths.max(), LONGEST_ROW)
        starts, rows, ranks = (
            segment_starts[:0],
            np.empty((0, max_length), np.int32),
            np.empty((0, max_length - 1), np.int32),
        )
        for length in range(max_length, 0, -1):
            positions = segment_starts[lengths == length, None] + np.arange(length)
            starts, rows = np.append(starts, positions[:, 0]), np.vstack(
                [rows, symbols.take(positions)]
            )
            if length == 1:
                yield starts, rows
                return
            ranks = np.vstack([ranks, initial_ranks.take(positions[:, :-1])])
            merge_pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(merge_pos)), merge_pos] == _NO_MERGE
            yield starts[done], rows[done]
            starts, rows, ranks, merge_pos = (
                arr.compress(~done, axis=0) for arr in (starts, rows, ranks, merge_pos)
            )
            row_idx = np.arange(len(merge_pos))
            is_before_merge = np.arange(length - 1) < merge_pos[:, None]
            merged_ids = self.merged.take(
                self._find(rows[row_idx, merge_pos], rows[row_idx, merge_pos + 1])
            )
            rows = np.where(is_before_merge, rows[:, :-1], rows[:, 1:])
            ranks = np.where(is_before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            rows[row_idx, merge_pos] = merged_ids
            for left, in_bounds in (
                (merge_pos - 1, merge_pos > 0),
                (merge_pos, merge_pos < length - 2),
            ):
                update_idx = row_idx[in_bounds]
                left = left[in_bounds]
                ranks[update_idx, left] = self.rank.take(
                    self._find(rows[update_idx, left], rows[update_idx, left + 1])
                )

    def _by_heap(self, segment: np.ndarray) -> array:
        """Merge one segment using a heap. Return each piece at its first character's position, and -1 elsewhere."""
        merges = self._merges
        length = len(segment)
        heap = []
        symbols = array("i", np.append(segment, np.int32(-1)).tobytes())
        prev_pos = array("i", range(-1, length))
        next_pos = array("i", range(1, length + 2))

        def lookup_merge(left: int) -> tuple[int, int]:
            return merges.get(
                symbols[left] << _SYMBOL_BITS | symbols[next_pos[left]], (_NO_MERGE, 0)
            )

        def push_candidate(left: int) -> None:
            if left >= 0 and (rank := lookup_merge(left)[0]) != _NO_MERGE:
                heapq.heappush(heap, rank << _PLACE_BITS | left)

        for left in range(length - 1):
            push_candidate(left)
        while heap:
            queued_rank, left = divmod(heapq.heappop(heap), 2**_PLACE_BITS)
            rank, merged_id = lookup_merge(left)
            if rank == queued_rank:
                right = next_pos[left]
                (
                    symbols[left],
                    symbols[right],
                    next_pos[left],
                    prev_pos[next_pos[right]],
                ) = (merged_id, -1, next_pos[right], left)
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols[:-1]
