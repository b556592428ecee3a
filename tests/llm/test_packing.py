"""Tests for best-fit packing against the textbook algorithm, and for round-tripping tokens through packed sequences."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_extra_columns,
)
from tests.support import read_records
from tilth.llm import jobs, packing
from tilth.llm.packing import (
    assemble_sequences,
    best_fit_runs,
    chunk_documents,
    manifest,
    pack_chunks,
)
from tilth.operators.bounded import create_local_df


def reference_best_fit(lengths, capacity):
    """Run best-fit decreasing and return each chunk's (length, offset) and the number of sequences."""
    fill_levels, placements = [], []
    for length in sorted(lengths, reverse=True):
        offset = max(
            (used for used in fill_levels if used + length <= capacity), default=0
        )
        if offset:
            fill_levels.remove(offset)
        fill_levels.append(offset + length)
        placements.append((length, offset))
    return sorted(placements), len(fill_levels)


def assert_best_fit(placements, capacity):
    fill_levels = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fill_levels[sequence_id]
        fill_levels[sequence_id] += length
    expected, num_sequences = reference_best_fit(
        [length for *_, length in placements], capacity
    )
    assert sorted(
        (length, offset) for _, offset, length in placements
    ) == expected and list(fill_levels) == list(range(num_sequences))


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 31), max_size=80), st.integers(31, 33))
def test_runs_match_best_fit_decreasing(lengths, capacity):
    placements = [
        (
            run.sequence + i // run.each,
            run.filled + i % run.each * run.length,
            run.length,
        )
        for run in best_fit_runs(Counter(lengths), capacity)
        for i in range(run.stop - run.first)
    ]
    assert len(placements) == len(lengths)
    assert_best_fit(placements, capacity)


def test_run_count_is_bounded_for_large_corpus():
    counts = dict(
        enumerate(np.random.default_rng(6).integers(1, 10**9, 4_096).tolist(), 1)
    )
    runs = list(best_fit_runs(counts, 4_096))
    assert len(runs) < 30_000 and sum(run.stop - run.first for run in runs) == sum(
        counts.values()
    )


def test_edge_case_documents_round_trip_through_packed_sequences(
    spark, word_bpe, word_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(random_text(num_words) for num_words in range(40)),
        *["one length"] * 90,
    ]
    doc_ids = [None, *range(len(texts) - 91), *[-1] * 90]
    docs = with_extra_columns(
        make_documents_df(spark, texts, doc_ids), "ids", "piece", "start", "length"
    )
    packed_df = pack_chunks(
        with_extra_columns(
            chunk_documents(docs, word_bpe, 1, 64), "number", "row", "first", "offset"
        ),
        64,
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert_best_fit([(row.sequence_id, row.offset, row.length) for row in rows], 64)
    tokens = {
        sequence_id: np.frombuffer(sequence.ids, "<u4")
        for sequence_id, sequence in sequences.items()
    }
    actual = Counter(
        (*row[:3], *tokens[row.sequence_id][row.offset :][: row.length]) for row in rows
    )
    tokenized_docs = [
        (doc_id, [*word_ids(text), 1]) for doc_id, text in zip(doc_ids, texts)
    ]
    assert actual == Counter(
        (doc_id, start // 64, start, *ids[start : start + 64])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )
    assert all(
        (row.doc_id, row.offset) in zip(*sequences[row.sequence_id][2:]) for row in rows
    )
    assert manifest(docs.limit(0), word_bpe, 1).collect() == []


def test_packing_is_independent_of_row_order_and_parallelism(spark, monkeypatch):
    rows = [(i // 2, i % 2, i % 7 + 1) for i in range(300)]
    schema = "doc_id long, piece int, length long"
    expected = sorted(pack_chunks(create_local_df(spark, rows, schema), 16).collect())
    monkeypatch.setattr(packing, "task_count", lambda _: 100)
    assert (
        sorted(
            pack_chunks(
                create_local_df(spark, rows[::-1], schema).repartition(3), 16
            ).collect()
        )
        == expected
    )


def test_raises_when_chunk_exceeds_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_chunks(create_local_df(spark, [(3,), (9,)], "length int"), 8)


def test_plan_sequences_job_packs_every_token(spark, medium, word_ids):
    rows = jobs.plan_sequences(spark, medium).collect()
    tokenized_docs = [
        (doc["doc_id"], np.array([*word_ids(doc["text"]), 1], "<u4"))
        for doc in read_records(medium, "documents")
    ]
    chunks = [
        (doc_id, start, ids[start : start + 4_096])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 4_096)
    ]
    expected = [
        (doc_id, start // 4_096, start, len(ids), zlib.crc32(ids))
        for doc_id, start, ids in chunks
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert_best_fit([(row.sequence_id, row.offset, row.length) for row in rows], 4_096)
