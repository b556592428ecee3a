"""Tests for closed syncmer fingerprints and anchor alignment."""

import re

import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    random_text,
    uses_python_udf,
    with_extra_columns,
)
from tilth.llm import jobs
from tilth.llm.syncmers import (
    WORD_PATTERN,
    aligned_anchors,
    fingerprint,
    fingerprint_similarity,
    with_fingerprints,
)
from tilth.operators.bounded import create_local_df


def reference_spark_hash(words):
    state = 42
    for word in words:
        state = xxhash.xxh64_intdigest(word.encode(), state)
    return int.from_bytes(state.to_bytes(8), signed=True)


def closed_syncmer_positions(text, k, s):
    words = re.findall(WORD_PATTERN, (text or "").lower(), re.ASCII)
    smer_hashes = [
        reference_spark_hash(words[i : i + s]) for i in range(len(words) - s + 1)
    ]
    windows = [smer_hashes[i : i + k - s + 1] for i in range(len(words) - k + 1)]
    positions = [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]
    return positions or [0] * bool(words)


def compare_fingerprints(spark, pairs):
    texts = create_local_df(spark, pairs, "left string, right string")
    fingerprints = texts.select(
        fingerprint("left").alias("left"), fingerprint("right").alias("right")
    )
    return fingerprints.select(
        fingerprint_similarity(fingerprints.left, fingerprints.right),
        aligned_anchors(fingerprints.left, fingerprints.right),
    ).collect()


@pytest.mark.parametrize(("k", "s"), [(5, 2), (8, 3), (3, 1), (2, 1)])
def test_anchors_match_reference_closed_syncmers(spark, k, s):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            random_text(num_words, num_words)
            for num_words in (*range(3, 12), 300, 30_000)
        ),
        "one",
    ]
    docs = with_extra_columns(
        make_documents_df(spark, texts, [None] * len(texts)),
        "anchors",
        "hash",
        "position",
    )
    result = with_fingerprints(docs, k, s)
    assert [
        [anchor.position for anchor in row.anchors] for row in result.collect()
    ] == [closed_syncmer_positions(text, k, s) for text in texts]
    assert with_fingerprints(docs.limit(0)).collect() == []


def test_passage_anchors_are_shift_invariant(spark):
    passage = random_text(80)
    ((similarity, aligned),) = compare_fingerprints(
        spark,
        [(passage, f"{random_text(33, 1)} {passage.upper()} {random_text(47, 2)}")],
    )
    assert [tuple(pair) for pair in aligned] == [
        (33, position) for position in closed_syncmer_positions(passage, 5, 2)
    ]
    assert 0.35 < similarity < 0.6


def test_similarity_reflects_text_overlap(spark):
    head = random_text(200, 1)
    tail = random_text(200, 2)
    matching_pairs = [(text, text) for text in EDGE_CASE_TEXTS] + [(None, " ")]
    disjoint_pairs = [(head, tail), (head, None), ("one", "two")]
    similarities = [
        row[0]
        for row in compare_fingerprints(
            spark,
            [
                *matching_pairs,
                *disjoint_pairs,
                (f"{head} {tail}", f"{head} inserted words {tail}"),
            ],
        )
    ]
    assert similarities[:-1] == [1.0] * len(matching_pairs) + [0.0] * len(
        disjoint_pairs
    )
    assert 0.95 < similarities[-1] < 1


def test_single_shared_phrase_at_different_offset_is_not_aligned(spark):
    words = random_text(60).split()
    start = closed_syncmer_positions(" ".join(words), 5, 2)[10]
    assert compare_fingerprints(
        spark, [(" ".join(words), " ".join(words[start : start + 5]))]
    ) == [(0.0, [])]


def test_job_uses_no_python_udf_or_shuffle(spark, small):
    result = jobs.fingerprint_documents(spark, small)
    assert not uses_python_udf(result) and "Exchange" not in get_executed_plan(result)
    assert (
        result.where("size(anchors) > 0").count()
        == spark.read.parquet(f"{small}/documents.parquet").count()
    )
