"""Tests for language identification: Viterbi decoding, spans, scripts and held-out accuracy, on synthetic languages."""

import zlib
from itertools import product

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_extra_columns,
)
from tests.support import read_pandas
from tilth.llm import jobs
from tilth.llm.language import (
    LanguageModel,
    fit_language_model,
    filter_by_language_score,
    viterbi,
    with_language,
)

ALPHABETS = {"north": "aeiklmnst", "south": "aouébdgmr", "east": "абвгдеиок"}


def random_text_in_language(lang, num_words, seed=99):
    return random_text(num_words, seed, ALPHABETS[lang])


def identify(spark, model, texts):
    return [
        row.language
        for row in with_language(make_documents_df(spark, texts), model).collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    langs = ["north", *list(ALPHABETS) * 10]
    texts = [
        random_text_in_language(lang, 200, seed) for seed, lang in enumerate(langs)
    ]
    docs = make_documents_df(
        spark,
        [*texts, None, "unlabelled", "unknown"],
        langs=[*langs, "north", None, "und"],
    )
    return fit_language_model(with_extra_columns(docs, "label", "feature", "count"))


def test_viterbi_finds_optimal_path_for_each_sequence():
    rng = np.random.default_rng(8)
    lengths = np.array([3, 0, 6, 1, 6, 5, 0, 2])
    scores = rng.normal(0, 2, (lengths.sum(), 3))
    scores[::4, 1] = -np.inf

    def score_path(emissions, path):
        return emissions[
            np.arange(len(emissions)), list(path)
        ].sum() - 1.5 * np.count_nonzero(np.diff(path))

    boundaries = np.cumsum(lengths)[:-1]
    for emissions, path in zip(
        np.split(scores, boundaries),
        np.split(viterbi(scores, lengths, 1.5), boundaries),
    ):
        assert score_path(emissions, path) == pytest.approx(
            max(
                score_path(emissions, candidate)
                for candidate in product(range(3), repeat=len(emissions))
            )
        )


def test_splits_mixed_text_at_language_boundaries(spark, model):
    parts = [
        ("south", random_text_in_language("south", 12)),
        ("north", random_text_in_language("north", 40).upper()),
        ("east", random_text_in_language("east", 1)),
    ]
    text = "🌾 " + ". ".join(part for _, part in parts) + "!"
    mixed, with_foreign_name = identify(
        spark,
        model,
        [
            text,
            f"{random_text_in_language('north', 9)} bourgoudébo {random_text_in_language('north', 9)}",
        ],
    )
    assert [(span.lang, text[span.start : span.end]) for span in mixed.spans] == parts
    assert mixed.lang == "north" and 0.6 < mixed.score < 0.85
    assert [span.lang for span in with_foreign_name.spans] == [
        "north"
    ] and with_foreign_name.score > 0.99


def test_falls_back_to_script_for_unseen_letters(spark, model):
    cyrillic, greek = identify(spark, model, ["щ", "λόγος"])
    assert (cyrillic.lang, cyrillic.score) == ("east", 1)
    assert (greek.lang, greek.score, [tuple(span) for span in greek.spans]) == (
        "north",
        0,
        [(0, 5, "und")],
    )


def test_handles_edge_case_rows(spark, model, out):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 34",
        "\u0301",
        random_text_in_language("south", 100_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_extra_columns(
        make_documents_df(spark, texts, [None] * len(texts), [None] * len(texts)),
        "language",
        "score",
    )
    model.save(spark, out)
    results = [
        row.language
        for row in with_language(docs, LanguageModel.load(spark, out)).collect()
    ]
    assert model.languages == ["north", "east", "south"]
    assert [result.lang != "und" for result in results] == [
        any(map(str.isalpha, text or "")) for text in texts
    ]
    assert (
        all(0 <= result.score <= 1 for result in results)
        and results[: len(EDGE_CASE_TEXTS)] == results[-len(EDGE_CASE_TEXTS) :]
    )
    confident_docs = [
        doc for doc, result in zip(docs.collect(), results) if result.score >= 0.5
    ]
    assert filter_by_language_score(docs, model).collect() == confident_docs
    assert (
        identify(spark, model, [None, "..."]) == [("und", 0, [])] * 2
        and identify(spark, model, []) == []
    )


def test_empty_model_returns_undetermined(spark):
    results = identify(
        spark, fit_language_model(make_documents_df(spark, [])), ["some text", None]
    )
    assert [(result.lang, result.score) for result in results] == [("und", 0)] * 2


def test_identify_languages_job_is_accurate_on_held_out_documents(
    spark, medium, tmp_path
):
    docs = read_pandas(medium, "documents")
    held_out = docs.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1)
    docs.assign(lang=docs.lang.where(~held_out, "hidden")).to_parquet(
        tmp_path / "documents.parquet"
    )
    result = docs.merge(jobs.identify_languages(spark, str(tmp_path)).toPandas())
    assert result.held_out.equals(held_out) and "hidden" not in set(result.lang_pred)
    assert (result.lang_pred == result.lang)[held_out].mean() >= 0.97
