"""Tests for the conversation trie against an in-memory reference implementation. All chat turns are synthetic."""

import hashlib
import random
import tempfile
from collections import defaultdict
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.llm.support import with_extra_columns
from tests.support import read_records
from tilth.llm import jobs, prefix_trie
from tilth.llm.prefix_trie import build_trie, build_trie_steps
from tilth.llm.time_forward import SpillingPriorityQueue
from tilth.operators.bounded import create_local_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def group_turns_by_conversation(rows):
    conversations = defaultdict(tuple)
    normalized_rows = (
        (turn is not None, turn or 0, role or "", text or "", conv_id)
        for conv_id, turn, role, text in rows
    )
    for *_, role, text, conv_id in sorted(
        row for row in normalized_rows if row[-1] is not None
    ):
        conversations[conv_id] += ((role, text),)
    return dict(conversations)


def reference_trie(conversations):
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    subtree_stats = {}
    nodes = []
    for conv_id, conv in sorted(conversations.items()):
        for depth in range(len(conv) + 1):
            ids_by_prefix[conv[:depth]].append(conv_id)
    for path in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, child_stats = ids_by_prefix[path], [
            subtree_stats[child] for child in children[path]
        ]
        saved_bytes = (len(conv_ids) - 1) * len(path[-1][1].encode()) if path else 0
        subtree_stats[path] = sum(
            stats[0] for stats in child_stats
        ) or 1, saved_bytes + sum(stats[1] for stats in child_stats)
        children[path[:-1]].append(path)
        terminal_ids_digest = hashlib.sha256(
            ",".join(
                str(conv_id) for conv_id in conv_ids if conversations[conv_id] == path
            ).encode()
        ).hexdigest()
        parent_id = ids_by_prefix[path[:-1]][0] if path else None
        nodes.append(
            (
                conv_ids[0],
                len(path),
                parent_id,
                len(conv_ids),
                len(child_stats),
                *subtree_stats[path],
                terminal_ids_digest,
            )
        )
    return sorted(nodes)


def make_branching_turns(num_conversations=300):
    """Generate turns with a common first turn, many duplicates, prefix snapshots and a very long conversation."""
    rng = random.Random(2)
    conversations = [
        ["hello", *rng.choices("abc", k=rng.randint(0, 6))][i % 4 == 0 :]
        for i in range(num_conversations)
    ]
    conversations[::3] = [["hello", "é🌾", "bye"]] * len(conversations[::3])
    conversations += [["long"] * length for length in (150, 149, 70, 70)]
    return [
        ((i - 9) * 977, 1_500 * position, "user", text)
        for i, conv in enumerate(conversations)
        for position, text in enumerate(conv)
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_size": 4, "queue_items": 2}])
def test_trie_matches_reference_regardless_of_sharding(spark, sizes):
    rows = make_branching_turns()
    trie = build_trie(
        build_trie_steps(create_local_df(spark, rows[::-1], TURNS_SCHEMA)), **sizes
    )
    assert sorted(trie.summary().collect()) == reference_trie(
        group_turns_by_conversation(rows)
    )
    depths = {row.conv_id: row.node.depth for row in trie.ends.collect()}
    assert depths == {
        conv_id: len(conv)
        for conv_id, conv in group_turns_by_conversation(rows).items()
    }


def test_common_prefixes_and_long_conversations_do_not_skew_shards(spark, monkeypatch):
    def raise_with_shard_sizes(nodes, *_):
        raise InterruptedError(nodes.groupBy("shard").count().toPandas()["count"])

    monkeypatch.setattr(prefix_trie, "sweep", raise_with_shard_sizes)
    with pytest.raises(InterruptedError) as exc_info:
        build_trie(
            build_trie_steps(
                create_local_df(spark, make_branching_turns(), TURNS_SCHEMA)
            ),
            shard_size=8,
        )
    (shard_sizes,) = exc_info.value.args
    assert (
        shard_sizes.sum()
        == len(reference_trie(group_turns_by_conversation(make_branching_turns())))
        and shard_sizes.max() < 40
    )


def test_handles_edge_case_turns(spark):
    long_text = "é🌾 " * 100_000
    rows = [
        *[(1, 0, "user", long_text)] * 2,
        (1, None, None, None),
        (2, -(2**63), "", ""),
        (2, 2**63 - 1, "user", long_text),
        *((3, 5, "user", f"{long_text}{suffix}") for suffix in "badc"),
        *((4, i, "user", f"{long_text}{suffix}") for i, suffix in enumerate("abc")),
        (5, 0, "us", "er:x"),
        (6, 0, "us:er", "x"),
        (None, 0, "user", "lost"),
    ]
    turns = with_extra_columns(
        create_local_df(spark, rows, TURNS_SCHEMA),
        "depth",
        "node",
        "place",
        "count",
        "digest",
        "n_convs",
    )
    trie = build_trie(
        build_trie_steps(turns),
        create_local_df(spark, [(0,), (0,), (1,), (None,)], "conv_id long"),
    )
    assert sorted(trie.summary().collect()) == reference_trie(
        group_turns_by_conversation(rows) | {0: ()}
    )
    assert build_trie(build_trie_steps(turns.limit(0))).summary().collect() == []


def test_index_conversations_job_matches_reference(spark, small):
    rows = [tuple(row.values()) for row in read_records(small, "conversations")]
    assert sorted(jobs.index_conversations(spark, small).collect()) == reference_trie(
        group_turns_by_conversation(rows)
    )


@pytest.mark.parametrize("capacity", [1, 16, 2_000])
def test_queue_delivers_messages_on_time_with_bounded_memory(capacity):
    rng = random.Random(0)
    queue = SpillingPriorityQueue(capacity)
    pending = defaultdict(list)
    for now in range(1_000):
        assert sorted(queue.receive(now)) == sorted(pending.pop(now, []))
        for delivery_time in (
            rng.choices(range(now + 1, 1_000), k=10) if now < 999 else ()
        ):
            queue.send(delivery_time, [now])
            pending[delivery_time].append([now])
        assert len(queue.held) <= capacity and len(queue.runs) <= 64
    assert queue.spills and not queue.held and not queue.runs


def test_queue_spills_to_spark_local_dirs(spark):
    def get_spill_dirs(_):
        with patch(
            "tempfile.TemporaryFile", wraps=tempfile.TemporaryFile
        ) as mock_temp_file:
            queue = SpillingPriorityQueue(2)
            for time in range(9):
                queue.send(time, [time])
        return [call.kwargs["dir"] for call in mock_temp_file.call_args_list]

    spill_dirs = spark.range(1, numPartitions=1).rdd.flatMap(get_spill_dirs).collect()
    assert spill_dirs and all(
        Path(spill_dir).name.startswith("blockmgr-") for spill_dir in spill_dirs
    )
