"""Tests for SentencePiece encoding and decoding of full texts against the reference library."""

import hashlib
import random
import struct
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_extra_columns,
)
from tests.support import read_records
from tilth.llm import jobs, merge_agenda
from tilth.llm.piece_bpe import PieceBpe
from tilth.llm.tokenizing import pack_ids, vocabulary_path
from tilth.operators.bounded import create_local_df

BPE_EDGE_CASE_TEXTS = [
    *(text or "" for text in EDGE_CASE_TEXTS),
    *(" " * length + "x" + " " * length for length in range(70)),
    "▁a ▁▁ <0x41> </s>",
    "=" * 1_001 + "-" * 999,
    random_text(3_000).replace(" ", ""),
    "".join(
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ),
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(vocabulary_path(jobs.SENTENCEPIECE_MODEL_FILE))
    )


@pytest.fixture(scope="module")
def pieces():
    """Load the tokenizer without its built-in SentencePiece cross-check, so tests exercise only the merge logic."""
    return PieceBpe.load(vocabulary_path(jobs.SENTENCEPIECE_MODEL_FILE), checked=False)


@pytest.fixture(scope="module")
def codec(pieces):
    return pieces.encoder(), pieces.decoder()


def assert_matches_sentencepiece(codec, library, texts):
    expected = library.encode(texts, add_bos=True, add_eos=True, num_threads=1)
    ids = codec[0](pa.array(texts))
    assert ids == pack_ids(expected)
    assert codec[1](ids).to_pylist() == library.decode(expected, num_threads=1)


@pytest.mark.parametrize("longest_row", [1, 48])
def test_both_merge_strategies_match_sentencepiece(
    pieces, library, monkeypatch, longest_row
):
    monkeypatch.setattr(merge_agenda, "LONGEST_ROW", longest_row)
    rng = random.Random(0)
    vocabulary = library.id_to_piece(list(range(len(library))))
    concatenated_pieces = ["".join(rng.choices(vocabulary, k=5)) for _ in range(2_000)]
    assert_matches_sentencepiece(
        (pieces.encoder(), pieces.decoder()),
        library,
        [*BPE_EDGE_CASE_TEXTS, *concatenated_pieces, *vocabulary],
    )


@settings(deadline=None, database=None, max_examples=60)
@given(texts=st.lists(st.text() | st.text(" ▁\nthe."), min_size=1, max_size=6))
def test_arbitrary_text_matches_sentencepiece(codec, library, texts):
    assert_matches_sentencepiece(codec, library, texts)


@settings(deadline=None, database=None, max_examples=300)
@given(
    rows=st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 35, 133, 172, 198, 229, 240, 259, 272, 28705])
        ),
        min_size=1,
    )
)
def test_decoding_matches_sentencepiece_including_invalid_utf8(codec, library, rows):
    assert codec[1](pack_ids(rows)).to_pylist() == [
        library.decode(ids) if ids else "" for ids in rows
    ]


def test_handles_edge_case_rows(spark, pieces, library):
    docs = with_extra_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS * 2), "ids", "coded", "decoded"
    )
    round_trip_df = docs.select("text", pieces.encode("text").alias("ids")).withColumn(
        "decoded", pieces.decode("ids")
    )
    rows = round_trip_df.collect()
    for text, ids, decoded in rows:
        expected = library.encode(text or "", add_bos=True, add_eos=True)
        assert (np.frombuffer(ids, "<u4").tolist(), decoded) == (
            expected,
            library.decode(expected),
        )
    assert (
        len(rows) == 2 * len(EDGE_CASE_TEXTS)
        and docs.limit(0).select(pieces.round_trip("text")).collect() == []
    )
    edge_case_ids_df = create_local_df(
        spark, [(None,), (b"",), (struct.pack("<2I", 272, 32_000),)], "ids binary"
    )
    assert [
        text for (text,) in edge_case_ids_df.select(pieces.decode("ids")).collect()
    ] == ["", "", None]


def test_bos_and_eos_ids_are_optional(library):
    tokenizer = PieceBpe.load(
        vocabulary_path(jobs.SENTENCEPIECE_MODEL_FILE), begin_and_end=False
    )
    assert tokenizer.encoder()(pa.array(["", "Sow in May."])) == pack_ids(
        [[], library.encode("Sow in May.")]
    )


def test_checked_encoder_raises_on_sentencepiece_mismatch(pieces):
    rank = pieces.agenda.rank.copy()
    rank[:-1] = rank[:-1].max() - rank[:-1]
    reversed_rank_tokenizer = replace(
        pieces, agenda=replace(pieces.agenda, rank=rank), checked=True
    )
    with pytest.raises(RuntimeError, match="encodes .* differently"):
        reversed_rank_tokenizer.encoder()(pa.array([random_text(50)]))


def test_load_rejects_unsupported_model(byte_bpe, tmp_path):
    (tmp_path / "other.model").write_bytes(byte_bpe.model)
    with pytest.raises(ValueError, match="must fall back to bytes"):
        PieceBpe.load(tmp_path / "other.model")


def test_round_trip_job_digests_match_sentencepiece(spark, small, library):
    def compute_digests(text):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        payloads = np.array(ids, "<u4").tobytes(), library.decode(ids).encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = [
        (doc["doc_id"], *compute_digests(doc["text"]))
        for doc in read_records(small, "documents")
    ]
    assert sorted(jobs.round_trip_pieces(spark, small).collect()) == sorted(expected)
