"""Tests for SimHash fingerprints, near-duplicate edges and groups against a brute-force reference."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_extra_columns,
)
from tests.support import read_records
from tilth.llm import jobs, simhash
from tilth.operators import skew
from tilth.operators.bounded import create_local_df


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_close_pairs(values, distance=3):
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and ((a ^ b) % 2**64).bit_count() <= distance
    ]


@pytest.mark.parametrize(("distance", "key_blocks"), [(3, 3), (3, 1), (0, 1), (5, 2)])
def test_edges_give_same_connected_components_as_brute_force(
    spark, monkeypatch, distance, key_blocks
):
    monkeypatch.setattr(simhash, "SLICE_MEMBERS", 100)
    rng, values = random.Random(5), set()
    for cluster_size, num_variable_bits in [(700, 20), *[(6, 64)] * 60]:
        centre, bits = rng.getrandbits(64), rng.sample(range(64), num_variable_bits)
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 6)))
            for _ in range(cluster_size)
        }
    values = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    edges = simhash.find_near_duplicate_edges(
        create_local_df(spark, zip(values), "fingerprint long"), distance, key_blocks
    ).collect()
    assert reference_components(values, edges) == reference_components(
        values, brute_force_close_pairs(values, distance)
    )


def test_edge_case_and_hot_key_rows_are_grouped_by_text(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    long_text = random_text(20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} more",
        *["a copy of many"] * 100,
        "no id",
        "one id",
        "one id twice",
    ]
    ids = [*range(len(texts) - 3), None, 500, 500]
    docs = with_extra_columns(
        make_documents_df(spark, texts, ids),
        "fingerprint",
        "member",
        "row",
        "identity",
        "leader",
    )
    canonical_ids = [
        0,
        0,
        0,
        *range(3, len(EDGE_CASE_TEXTS)),
        12,
        12,
        *[14] * 100,
        None,
        500,
        500,
    ]
    actual = [
        (row[0], row[1] % 2**64, row[2])
        for row in simhash.find_near_duplicate_groups(docs).collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        zip(ids, map(plain_simhash, texts), canonical_ids), key=repr
    )
    deduplicated = simhash.drop_near_duplicates(docs.unionAll(docs))
    assert deduplicated.columns == docs.columns
    assert sorted(
        map(repr, ((row.doc_id, row.text) for row in deduplicated.collect()))
    ) == sorted(
        repr((doc_id, text))
        for doc_id, text, canonical_id in zip(ids, texts, canonical_ids)
        if doc_id == canonical_id
    )


def test_empty_input_returns_no_groups(spark):
    docs = make_documents_df(spark, [])
    assert (
        simhash.find_near_duplicate_groups(docs).count()
        == simhash.drop_near_duplicates(docs).count()
        == 0
    )


def test_job_matches_brute_force(spark, small):
    fingerprints = {
        doc["doc_id"]: plain_simhash(doc["text"])
        for doc in read_records(small, "documents")
    }
    groups = reference_components(
        fingerprints.values(), brute_force_close_pairs(set(fingerprints.values()))
    )
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in groups[value]
            ),
        )
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert sorted(jobs.group_near_duplicates(spark, small).collect()) == expected
    assert any(doc_id != canonical_id for doc_id, _, canonical_id in expected)
