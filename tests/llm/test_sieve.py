"""Tests that Bloom filter pre-filtering preserves results and keeps most texts out of the shuffle."""

from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    uses_python_udf,
    with_extra_columns,
)
from tilth.llm import sieve, tables
from tilth.operators.bounded import create_local_df


@pytest.mark.parametrize(
    ("max_blocks", "stray_share"), [(sieve.MAX_BLOCKS, 0.01), (1, 0.7)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_blocks, stray_share
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", max_blocks)
    keys = spark.range(0, 100_000, 5).selectExpr("int(id)")
    split_result = sieve.split_by_bloom_filter(spark.range(100_000), "id", keys)
    candidate_ids, rejected_ids = (
        df.toArrow()["id"].to_pylist() for df in split_result
    )
    assert sorted(candidate_ids + rejected_ids) == list(range(100_000)) and all(
        value % 5 for value in rejected_ids
    )
    assert len(candidate_ids) - 20_000 < stray_share * 80_000 and not uses_python_udf(
        split_result.others
    )


@pytest.mark.parametrize("keep_unmatched", [True, False])
@pytest.mark.parametrize("broadcast_rows", [-1, 100])
@pytest.mark.parametrize(
    "notes", [{None: "none", 1: "one", 99: "absent"}, {1: "one"}, {}]
)
def test_join_details_returns_same_rows_with_either_join_strategy(
    spark, monkeypatch, notes, broadcast_rows, keep_unmatched
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    ids = [i // 2 or None for i in range(len(EDGE_CASE_TEXTS))]
    docs = with_extra_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS, ids),
        "digest",
        "Block",
        "bitmap",
        "place",
        "a.b",
    )
    details = create_local_df(spark, notes.items(), "noted_id long, note string")
    joined = sieve.join_details(docs, "doc_id", details, keep_unmatched)
    expected = [
        (key, text, notes.get(key))
        for key, text in zip(ids, EDGE_CASE_TEXTS)
        if keep_unmatched or key in notes
    ]
    assert joined.columns == [*docs.columns, *details.columns]
    assert Counter(
        map(tuple, joined.select("doc_id", "text", "note").collect())
    ) == Counter(expected)
