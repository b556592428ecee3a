"""Tests for spelling variant grouping against an all-pairs reference. Words and misspellings are synthetic."""

import os
import random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, with_extra_columns
from tests.support import assert_same_rows, run_sql
from tilth.llm import jobs, jobs_sql
from tilth.llm.spelling import count_words, group_variants, extract_words
from tilth.operators.bounded import create_local_df


def is_one_edit_apart(first, second):
    longer, shorter = sorted((first, second), key=len, reverse=True)
    prefix_length = len(os.path.commonprefix([first, second]))
    return (
        first != second
        and longer[prefix_length + 1 :]
        == shorter[prefix_length + (len(first) == len(second)) :]
    )


def reference_variant_groups(counts, ratio=10):
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    parents = {
        word: min(
            (other for other in neighbors[word] if counts[other] >= ratio * n),
            key=lambda other: (-counts[other], other),
            default=None,
        )
        for word, n in counts.items()
    }

    def find_root(word):
        return word if parents[word] is None else find_root(parents[word])

    return sorted(
        (
            word,
            parents[word],
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(parents[word]),
        )
        for word in counts
    )


@pytest.mark.parametrize("stem, ratio", [("", 10), ("ab" * 30, 2)])
def test_groups_match_reference_for_short_words_and_around_digest_length_threshold(
    spark, stem, ratio
):
    rng, counts = random.Random(5), {}
    for _ in range(900):
        letters = "".join(rng.choices("ab$é🌾", [4, 2, 1, 1, 1], k=rng.randint(0, 7)))
        split_index = rng.randint(0, 3)
        counts[letters[:split_index] + stem + letters[split_index:]] = rng.choice(
            [1, 2, 3]
        ) * 10 ** rng.randint(0, 9)
    counts |= {"z" * length: ratio**length for length in range(2, 14)}
    counts_df = create_local_df(spark, counts.items(), "word string, n long")
    expected = reference_variant_groups(counts, ratio)
    assert sorted(group_variants(counts_df, ratio).collect()) == expected
    assert sum(row[1] not in (None, row[2]) for row in expected) > 20


def test_group_variants_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS * 20,
        *[
            "Harvest,HARVEST;harvest9 harvest_Harvest harvesd-harvesd harvesd harvesd harvesd"
        ]
        * 4,
        *["harvesx harves ÉCOLIER×É " + "x" * 19_999] * 2,
        "harvests",
    ]
    docs = with_extra_columns(
        make_documents_df(spark, texts, ids=[None, 1] * len(texts)),
        "word",
        "run",
        "n",
        "rank",
    )
    assert sorted(group_variants(count_words(extract_words(docs))).collect()) == [
        ("endoftext", None, "endoftext", 40, 0, None),
        ("harvesd", None, "harvesd", 20, 2, None),
        ("harvest", None, "harvest", 20, 2, None),
        ("harvesx", "harvesd", "harvesd", 2, 2, 20),
        ("stanbul", None, "stanbul", 20, 0, None),
        ("startoftext", None, "startoftext", 20, 0, None),
        ("x" * 19_999, "x" * 20_000, "x" * 20_000, 2, 1, 20),
        ("x" * 20_000, None, "x" * 20_000, 20, 1, None),
        ("Écolier×É", None, "Écolier×É", 2, 0, None),
    ]
    assert group_variants(count_words(extract_words(docs.limit(0)))).collect() == []


def test_rejects_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="must exceed 1"):
        group_variants(create_local_df(spark, [], "word string, n long"), 1)


def test_job_matches_sql(spark, medium):
    actual = jobs.group_spelling_variants(spark, medium).toArrow()
    assert_same_rows(actual, run_sql(medium, jobs_sql.SPELLING_VARIANTS))
    assert actual["form"].null_count < len(actual)
