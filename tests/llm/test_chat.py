"""Tests for conversation snapshot deduplication and chat template rendering. All chat turns are synthetic."""

import random
from collections import Counter

import pytest

from tests.llm.support import uses_python_udf, with_extra_columns
from tests.support import read_pandas
from tilth.llm import jobs
from tilth.llm.chat import ChatTemplate, format_conversations
from tilth.operators.bounded import create_local_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("part_turns", [1_024, 3])
def test_drops_duplicate_and_prefix_conversations(spark, part_turns):
    rng = random.Random(1)
    conversations = {
        conv_id: tuple(
            (rng.choice(["user", "assistant"]), rng.choice("ab"))
            for _ in range(rng.randint(1, 5))
        )
        for conv_id in range(300)
    }
    rows = [
        (conv_id, conv_id % 4 + 2 * i, *turn)
        for conv_id, conv in conversations.items()
        for i, turn in enumerate(conv)
    ]
    counts = Counter(conversations.values())
    prefixes = {
        conv[:end] for conv in conversations.values() for end in range(len(conv))
    }
    first_ids = {
        conv: conv_id
        for conv_id, conv in reversed(conversations.items())
        if conv not in prefixes
    }
    result = format_conversations(
        create_local_df(spark, rows, TURNS_SCHEMA), part_turns=part_turns
    )
    texts = (
        result.toPandas()
        .sort_values("part")
        .groupby(["conv_id", "n_turns", "copies"])
        .text.sum()
    )
    assert texts.to_dict() == {
        (conv_id, len(conv), counts[conv]): render_chatml(conv)
        for conv, conv_id in first_ids.items()
    }
    assert 20 < len(texts) < len(counts) and not uses_python_udf(result)


def test_handles_edge_case_turns(spark):
    long_answer = "é🌾 " * 100_000
    rows = [
        *[(1, 0, "user", "hi")] * 3,
        (1, 1, "assistant", long_answer),
        (1, 2, None, None),
        (1, 3, "assistant", ""),
        (1, None, "system", "be brief"),
        (2, 0, "user", "left"),
        (2, 0, "user", "right"),
        (3, 0, "us", "er:x"),
        (4, 0, "us:er", "x"),
        (None, 0, "user", "lost"),
    ]
    turns = with_extra_columns(
        create_local_df(spark, rows, TURNS_SCHEMA),
        "part",
        "digest",
        "prefix",
        "messages",
        "copies",
    )
    result = {row.conv_id: row for row in format_conversations(turns).collect()}
    expected_turns = [
        ("system", "be brief"),
        ("user", "hi"),
        ("assistant", long_answer),
        ("unknown", ""),
        ("assistant", ""),
    ]
    assert result[1].text == render_chatml(expected_turns)
    assert [result[1].text[start:end] for start, end in result[1].trained_spans] == [
        f"{long_answer}<|im_end|>\n",
        "<|im_end|>\n",
    ]
    assert {conv_id: row.n_turns for conv_id, row in result.items()} == {
        1: 5,
        2: 2,
        3: 1,
        4: 1,
    }
    assert format_conversations(turns.limit(0)).collect() == []


@pytest.mark.parametrize("numbers", [range(5), [-7, 1_023, 1_024, 90_000, 2**40]])
def test_turn_numbers_only_affect_ordering(spark, numbers):
    conv = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(5)]
    turns = create_local_df(
        spark,
        [(1, number, *turn) for number, turn in zip(numbers, conv)] * 2,
        TURNS_SCHEMA,
    )
    assert [row[:5] for row in format_conversations(turns).collect()] == [
        (1, 0, 5, 1, render_chatml(conv))
    ]
    parts_df = format_conversations(turns, max_turns=2).select("part", "text")
    assert sorted(parts_df.collect()) == [
        (0, render_chatml(conv[:2])),
        (1, render_chatml(conv[2:4])),
        (2, render_chatml(conv[4:])),
    ]


def test_renders_custom_template(spark):
    turns = create_local_df(
        spark, [(1, 0, "farmer", "When?"), (1, 1, "adviser", "May.")], TURNS_SCHEMA
    )
    (row,) = format_conversations(
        turns, ChatTemplate("", ": ", "\n", "adviser")
    ).collect()
    assert (row.text, [tuple(span) for span in row.trained_spans]) == (
        "farmer: When?\nadviser: May.\n",
        [(23, 28)],
    )


def test_format_chats_job_renders_all_conversations(spark, small):
    conversations = (
        read_pandas(small, "conversations").sort_values("turn").groupby("conv_id")
    )
    expected = {
        conv_id: render_chatml(zip(turns.role, turns.text))
        for conv_id, turns in conversations
    }
    assert {
        row.conv_id: row.text for row in jobs.format_chats(spark, small).collect()
    } == expected
