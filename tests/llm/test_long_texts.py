"""Tests that processing long texts in chunks gives the same results as a single pass, with bounded working memory."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, random_text
from tilth.llm import language, quality, simhash
from tilth.llm.language import LanguageModel, filter_by_language_score
from tilth.llm.scripts import OTHER_SCRIPT, build_script_ranges, build_script_table

TEXTS = [
    *(text[:900] for text in EDGE_CASE_TEXTS if text),
    "a a a b  b" + " " * 99 + "b c c\n" + "12 " * 40 + random_text(150),
    " ".join(
        random_text(12, seed, letters)
        for seed, letters in enumerate(["abc", "xyz", "где", "abc", "é\u0301o"] * 3)
    ),
    "".join(
        f"{letter * 3} " * (i % 7 + 1)
        for i, letter in enumerate("abcdefghijklmnopqrsгде")
    ),
]


def make_random_model(num_languages):
    """Build a random model with ``num_languages`` languages, each of which uses every script."""
    likelihoods = (
        np.random.default_rng(0)
        .normal(-11, 2, (2**language.HASH_BITS, num_languages))
        .astype(np.float32)
    )
    script_mask = np.ones((OTHER_SCRIPT + 1, num_languages), bool)
    priors = -np.arange(1, num_languages + 1.0)
    return LanguageModel(
        [f"l{i}" for i in range(num_languages)],
        priors,
        likelihoods,
        script_mask,
        build_script_ranges(),
    )


def measure_peak_bytes(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("size", [1, 40])
def test_fingerprints_and_ngrams_are_independent_of_chunk_size(monkeypatch, size):
    def compute_features():
        fingerprints = [
            simhash._simhash_text(text.encode(), shingle_words)
            for text in TEXTS
            for shingle_words in (1, 3)
        ]
        return fingerprints, [
            np.array(
                quality._extract_binary_features(pa.array(["so", text]), shape_table)
            ).tolist()
            for text in TEXTS
        ]

    shape_table = quality._build_shape_table()
    unchunked = compute_features()
    monkeypatch.setattr(simhash, "SLICE_BYTES", size)
    monkeypatch.setattr(quality, "SLICE_BYTES", size)
    assert compute_features() == unchunked


def test_languages_and_spans_are_independent_of_chunk_size(spark, monkeypatch):
    docs = make_documents_df(spark, TEXTS)
    model = make_random_model(4)
    unchunked = [
        result
        for (result,) in docs.select(model.identify("text", penalty=2.0)).collect()
    ]
    monkeypatch.setattr(language, "DECODED_BYTES", 8 * 20)
    chunked = [
        tuple(result)
        for (result,) in docs.select(model.identify("text", penalty=2.0)).collect()
    ]
    assert (
        chunked
        == [
            (result.lang, pytest.approx(result.score), result.spans)
            for result in unchunked
        ]
        and len(unchunked[-1].spans) > 5
    )


def test_memory_overhead_is_bounded_for_long_texts():
    text = f"{random_text(1_000)} " * 700
    shape_table = quality._build_shape_table()
    encoded, column = text.encode(), pa.array([text])
    assert measure_peak_bytes(lambda: simhash._simhash_text(encoded, 3)) < 12e6
    assert measure_peak_bytes(
        lambda: quality._extract_binary_features(column, shape_table)
    ) < 25e6 + len(text)
    model = make_random_model(100)
    script_table = build_script_table(model.ranges)
    unchunked_bytes = 100_000 * 100 * 4
    assert (
        measure_peak_bytes(
            lambda: model._decode_long(text[:100_000], 2_000, script_table, 12.0)
        )
        < unchunked_bytes / 8
    )


def test_language_filter_keeps_all_documents_when_none_are_labelled(spark, caplog):
    docs = make_documents_df(
        spark, EDGE_CASE_TEXTS, langs=[None] * len(EDGE_CASE_TEXTS)
    )
    assert filter_by_language_score(
        docs, language.fit_language_model(docs)
    ).count() == len(EDGE_CASE_TEXTS)
    assert "No text was labelled with a language" in caplog.text
