"""The corpus pipeline, stage by stage. The credentials are made up for the test."""

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import read_pandas

CONFLICTING_COLUMNS = [
    "score",
    "language",
    "label",
    "quality",
    "fingerprint",
    "identity",
    "secrets",
    "row",
    "ids",
    "length",
]


def run_pipeline(spark, data_dir, docs, labels):
    docs.to_parquet(data_dir / "documents.parquet", index=False)
    labels.to_parquet(data_dir / "labels.parquet", index=False)
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    return [
        pd.read_parquet(data_dir / "out" / name) for name, _ in corpus_pipeline.STAGES
    ]


@pytest.fixture(scope="module")
def corpus(medium):
    docs = read_pandas(medium, "documents")
    labels = read_pandas(medium, "labels")
    good_texts = (
        docs.merge(labels.query("quality == 1")).sort_values("n_chars").text.tolist()
    )
    injected_texts = {
        -1: "1234 5678",
        -2: "λόγος και γλώσσα " * 20,
        -3: " ".join(f"{word.upper()}!!" for word in good_texts[-2].split()),
        -4: " ".join(reversed(good_texts[-3].split()))
        + ' api_key = "made-up-0000" end',
        -5: good_texts[-1],
        -6: f"{good_texts[-1]} the",
        -7: " ".join(docs.sort_values("n_chars").groupby("lang").text.last().str[:500]),
    }
    extra_docs = pd.DataFrame(
        {
            "doc_id": [*injected_texts, *[None] * len(EDGE_CASE_TEXTS)],
            "text": [*injected_texts.values(), *EDGE_CASE_TEXTS],
        }
    )
    docs = pd.concat([docs, extra_docs, docs[:30]]).astype(
        {"doc_id": "Int64", "n_chars": "Int64"}
    )
    return (
        docs.assign(**dict.fromkeys(CONFLICTING_COLUMNS, "extra")).convert_dtypes(),
        labels,
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, corpus, word_ids):
    docs, labels = corpus
    language_filtered, quality_filtered, deduplicated, masked, packed = run_pipeline(
        spark, tmp_path, docs, labels
    )
    assert all(
        list(output.columns) == list(docs.columns)
        for output in (language_filtered, quality_filtered, deduplicated, masked)
    )
    rejected_ids = set(docs.doc_id.dropna()) - set(language_filtered.doc_id)
    assert {doc_id for doc_id in rejected_ids if doc_id < 0} == {-1, -2, -7} and len(
        rejected_ids
    ) < 0.01 * len(docs)
    assert language_filtered.text.str.strip().str.len().min() > 0
    retention_by_label = (
        labels.doc_id.isin(quality_filtered.doc_id).groupby(labels.quality).mean()
    )
    assert (
        retention_by_label[1] >= 0.99
        and retention_by_label[0] <= 0.05
        and -3 not in set(quality_filtered.doc_id)
    )
    assert (
        {-5, -6} <= set(quality_filtered.doc_id)
        and {-5, -6} & set(deduplicated.doc_id) == {-6}
        and deduplicated.text.is_unique
    )
    assert len(masked) == len(deduplicated) and (
        masked[CONFLICTING_COLUMNS] == "extra"
    ).all(axis=None)
    assert masked.query("doc_id == -4").text.item().endswith(' [REDACTED]" end')
    assert packed.length.sum() == sum(len(word_ids(text)) + 1 for text in masked.text)
    assert len(packed.query("piece == 0")) == len(masked)


def test_empty_input_produces_empty_output_at_every_stage(spark, tmp_path, corpus):
    docs, labels = corpus
    assert all(
        output.empty for output in run_pipeline(spark, tmp_path, docs[:0], labels[:0])
    )
