"""Tests for the quality classifier: solver, held-out accuracy and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_extra_columns,
)
from tests.support import read_pandas
from tilth.llm import jobs, quality, tables
from tilth.operators.bounded import create_local_df


def repetitive_text(seed):
    return " ".join(word for word in random_text(6, seed).split() for _ in range(12))


def make_examples_df(spark, rows):
    return create_local_df(spark, rows, "text string, label int").coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *((random_text(70, seed), 1) for seed in range(150)),
        *((repetitive_text(seed), 0) for seed in range(50)),
    ]
    edge_case_rows = [
        (None, 0),
        ("", 0),
        ("unlabelled", None),
        ("mislabelled", 7),
        rows[0],
        rows[0],
    ]
    return quality.fit_quality_model(
        with_extra_columns(
            make_examples_df(spark, rows + edge_case_rows), "good", "draw", "feature"
        ),
        max_rows=100,
    )


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(7)
    feature_mask = rng.random((80, 6)) < 0.4
    ratios = rng.normal(size=6)
    signs = rng.choice([-1.0, 1.0], 80)
    vectors = feature_mask * ratios
    design_matrix = np.column_stack(
        [
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-12),
            np.ones(80),
        ]
    )
    rows = [np.flatnonzero(row) for row in feature_mask]
    weights, bias, margins = quality.dual_coordinate_descent(
        rows, ratios, signs, 0.5, tolerance=1e-8, epochs=5_000
    )

    def objective(coefficients):
        return (
            coefficients @ coefficients / 2
            + 0.5 * np.maximum(0, 1 - signs * (design_matrix @ coefficients)).sum()
        )

    solution = np.append(weights, bias)
    assert np.allclose(margins, design_matrix @ solution)
    assert all(
        objective(solution) <= objective(solution + step) + 1e-6
        for step in rng.normal(0, 0.01, (500, 7))
    )


def test_model_generalizes_to_unseen_words(model):
    scorer = model.scorer()
    assert (
        min(
            scorer(
                pa.array([random_text(70, seed, "äöüwxyz") for seed in range(20)])
            ).to_pylist()
        )
        > quality.DEFAULT_THRESHOLD
    )
    assert (
        max(
            scorer(
                pa.array([repetitive_text(seed) for seed in range(900, 920)])
            ).to_pylist()
        )
        < 0.3
    )


def test_edge_case_scores_depend_only_on_text(spark, model, out):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text(200_000)]
    docs = with_extra_columns(
        make_documents_df(spark, texts, [None] * len(texts)),
        "score",
        "predicted",
        "label",
    )
    model.save(spark, out)
    rows = quality.with_quality(docs, quality.QualityModel.load(spark, out)).collect()
    scorer = model.scorer()
    assert [row.score for row in rows] == [
        scorer(pa.array([text or ""]))[0].as_py() for text in texts
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert quality.filter_by_quality_score(docs, model).collect() == [
        doc for doc, row in zip(docs.collect(), rows) if row.predicted
    ]
    assert quality.with_quality(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "score"),
    [
        ([], 1),
        ([("fine", 1)], 1),
        ([("poor", 0)], 0),
        ([("same", 0), ("same", 1)], 0.5),
    ],
)
def test_degenerate_training_data_gives_constant_score(spark, rows, score):
    scores = quality.fit_quality_model(make_examples_df(spark, rows)).scorer()(
        pa.array(["", "any text"])
    )
    assert scores.to_pylist() == pytest.approx([score, score])


def test_heavy_duplication_does_not_empty_training_sample(spark):
    rows = [
        *((random_text(70, seed), 1) for seed in range(10)),
        *((repetitive_text(seed), 0) for seed in range(10)),
    ]
    scorer = quality.fit_quality_model(
        make_examples_df(spark, rows * 200), max_rows=40
    ).scorer()
    assert [
        value >= 0.7
        for value in scorer(
            pa.array([random_text(70, 77), repetitive_text(77)])
        ).to_pylist()
    ] == [True, False]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_examples_use_only_unambiguous_labels(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    rows = [(0, 1), (0, 1), (0, None), (1, 0), (1, 1), (2, None), (None, 1), (9, 0)]
    docs = with_extra_columns(
        make_documents_df(spark, ["a", "b", "c", "d"], [0, 1, 2, None]),
        "label",
        "quality",
    )
    labels = create_local_df(spark, rows, "doc_id long, quality int")
    assert quality.build_labelled_examples(docs, labels).collect() == [("a", 1)]


def test_job_is_accurate_on_held_out_labels_without_leakage(spark, medium, tmp_path):
    labels = read_pandas(medium, "labels")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    labels.assign(
        quality=labels.quality.where(~held_out, 1 - labels.quality)
    ).to_parquet(tmp_path / "labels.parquet")
    read_pandas(medium, "documents").to_parquet(tmp_path / "documents.parquet")
    result, flipped_result = (
        jobs.score_quality(spark, data_dir).orderBy("doc_id").toPandas()
        for data_dir in (medium, str(tmp_path))
    )
    test_set = result.merge(labels[held_out])
    assert result.equals(flipped_result) and test_set.held_out.all()
    assert (test_set.predicted == test_set.quality).groupby(
        test_set.quality
    ).mean().min() >= 0.9
