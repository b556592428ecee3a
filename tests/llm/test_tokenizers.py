"""Tests that both tokenizers match their reference libraries and that byte-level BPE round-trips losslessly."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_extra_columns,
)
from tests.support import read_records
from tilth.llm import jobs, tokenizing
from tilth.llm.batches import iter_text_batches
from tilth.llm.byte_bpe import ByteBpe
from tilth.llm.pre_tokens import SPLIT_PATTERN, make_pre_tokenizer
from tilth.llm.word_bpe import WordBpe

CHARACTERS = (
    st.characters(max_codepoint=0x24F)
    | st.sampled_from("'stl \n\u2003\u3000Σσς\u0301中文かな한🌾")
    | st.just(" ")
)
FRAGMENTS = [*"' \n\x1c\x85\u3000.stmdrevlSé中7½🌾", "'", " ", "'ll", "'r", "'ve"]


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.fixture(scope="module")
def coders(byte_bpe, word_bpe):
    return byte_bpe.encoder(), byte_bpe.decoder(), word_bpe.encoder()


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.text(CHARACTERS), min_size=1, max_size=5))
def test_encoding_matches_reference_libraries(coders, byte_ids, word_ids, texts):
    encode, decode, encode_words = coders
    encoded = encode(pa.array(texts))
    assert [unpacked(ids) for ids in encoded.to_pylist()] == [
        byte_ids(text) for text in texts
    ]
    assert decode(encoded).to_pylist() == [text.encode() for text in texts]
    assert [unpacked(ids) for ids in encode_words(pa.array(texts)).to_pylist()] == [
        word_ids(text) for text in texts
    ]


@pytest.fixture(scope="module")
def split():
    return make_pre_tokenizer()


@settings(max_examples=1_000, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5)
)
def test_pre_tokenizer_matches_split_pattern_per_text(split, texts):
    assert split(pa.array(texts)).to_pylist() == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


def test_character_classes_match_tiktoken(coders, byte_ids):
    characters = list(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    texts = [
        "'s ".join(characters[start : start + 256]) + "'s"
        for start in range(0, len(characters), 256)
    ]
    encoded = coders[0](pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, encoded)
        if unpacked(ids) != byte_ids(text)
    ] == []


def test_custom_split_pattern_sets_merge_boundaries():
    tokenizer = ByteBpe.from_tokens(
        [*(bytes([byte]) for byte in range(256)), b"23"], "tiny", r"\d{1,2}|\D+"
    )
    encoded = tokenizer.encoder()(pa.array(["123", "231", ""]))
    assert [unpacked(ids) for ids in encoded.to_pylist()] == [
        [49, 50, 51],
        [256, 49],
        [],
    ]


def test_edge_case_rows_are_encoded_and_decoded_losslessly(
    spark, byte_bpe, word_bpe, byte_ids, word_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(100_000),
        " ".join(f"a{chr(code)}1{chr(code)}" for code in range(0x250)),
    ]
    docs = with_extra_columns(
        make_documents_df(spark, texts, [None] * len(texts)), "ids"
    )
    columns = (
        byte_bpe.encode("text"),
        byte_bpe.decode(byte_bpe.encode("text")),
        word_bpe.encode("text"),
    )
    byte_encoded, decoded, word_encoded = (
        [row[0] for row in docs.select(column).collect()] for column in columns
    )
    assert list(map(unpacked, byte_encoded)) == list(map(byte_ids, texts))
    assert decoded == [(text or "").encode() for text in texts]
    assert list(map(unpacked, word_encoded)) == list(map(word_ids, texts))
    assert docs.limit(0).select(*columns).collect() == []


def test_pre_token_in_vocabulary_is_one_token_even_without_merge_path():
    tokenizer = ByteBpe.from_tokens(
        [*(bytes([byte]) for byte in range(256)), b"bc", b"ab", b"xyz"], "tiny"
    )
    encoded = tokenizer.encoder()(pa.array(["abc", "xyz", "xyzx"]))
    assert [unpacked(ids) for ids in encoded.to_pylist()] == [
        [97, 256],
        [258],
        [120, 121, 122, 120],
    ]
    assert tokenizer.decoder()(
        pa.array([np.array([97, 259], "<u4").tobytes(), b""])
    ).to_pylist() == [None, b""]


def test_word_cache_eviction_does_not_change_token_ids(
    monkeypatch, byte_bpe, word_bpe, byte_ids, word_ids
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 10)
    monkeypatch.setattr("tilth.llm.word_bpe.FREQUENT_WORDS", 4)
    texts = [random_text(30, seed, "abAé,") for seed in range(20)]
    for encode, reference_encode in (byte_bpe.encoder(), byte_ids), (
        word_bpe.encoder(),
        word_ids,
    ):
        encoded = [
            ids
            for batch in iter_text_batches(pa.array(texts), 400)
            for ids in encode(batch).to_pylist()
        ]
        assert list(map(unpacked, encoded)) == list(map(reference_encode, texts))


def test_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe.from_tokens([b"a", b"b"], "tiny")
    with pytest.raises(ValueError, match="word ends"):
        WordBpe.load(tokenizing.vocabulary_path("byte_bpe_50k.json"))


def test_job_hashes_token_ids_and_decoded_bytes(spark, medium, byte_ids):
    def build_expected_row(doc):
        ids = np.array(byte_ids(doc["text"]), "<u4")
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())),
        )

    assert sorted(jobs.round_trip_tokens(spark, medium).collect()) == sorted(
        map(build_expected_row, read_records(medium, "documents"))
    )
