"""Chat formatting: deduplicate the cumulative snapshots in a chat log, then apply a chat template.

A service that logs every request stores a conversation once per exchange, each time with its full history.
Training on such a log would repeat the early turns many times. A rolling hash identifies every prefix of every
conversation, and an anti-join drops conversations that are a strict prefix of another.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

- Turn numbers are used only for ordering, so logs that differ only in numbering are still duplicates.
- Rows with a null ``conv_id`` are dropped. A null turn number sorts before turn 0, a null role becomes
  ``unknown`` and null text becomes empty.
- Exact duplicate rows are deduplicated. Distinct rows sharing a turn number are all kept, ordered by content hash.
- Texts are never truncated, and empty input gives empty output.

Rolling hashes are computed in parts of ``part_turns`` turn numbers, which avoids skew from very long conversations
without affecting the result. Only built-in Spark functions are used.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilth.llm.columns import null_to_empty, prefix_sums
from tilth.sources.storage import checkpoint

TURNS_PER_PART = 1_024
_PART_KEY = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """The markup around each turn (ChatML by default) and the role whose turns are training targets."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def _normalize_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    role = F.coalesce("role", F.lit("unknown"))
    text = null_to_empty("text")
    return turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        F.expr(f"coalesce(turn div {part_turns}, 0) AS part"),
        "turn",
        F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )


def _add_running_totals(
    turns: DataFrame,
    columns: Sequence[str],
    agg_fn: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add each column's running total per conversation, combining the within-part total with all preceding parts."""
    turn_window = (
        Window.partitionBy(_PART_KEY)
        .orderBy("turn", "digest")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    part_window = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    part_totals = turns.groupBy(_PART_KEY).agg(
        *(agg_fn(name).alias(name) for name in columns)
    )
    offsets = F.struct(
        *(
            F.coalesce(agg_fn(name).over(part_window), F.lit(0)).alias(name)
            for name in columns
        )
    )
    rolling = {
        f"rolling_{name}": combine(
            F.col(f"before.{name}"), agg_fn(name).over(turn_window)
        )
        for name in columns
    }
    return (
        turns.join(part_totals.select(*_PART_KEY, offsets.alias("before")), _PART_KEY)
        .withColumns(rolling)
        .drop("before")
    )


def compute_prefix_hashes(
    turns: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Compute each turn's inclusive (``prefix``) and exclusive (``continues``) prefix as a length and 128-bit hash."""
    digests = checkpoint(
        _normalize_turns(turns, part_turns).drop("role", "text").distinct()
    )
    numbered = _add_running_totals(
        digests.withColumn("turns", F.lit(1)), ["turns"], F.sum, operator.add
    )
    position = F.col("rolling_turns")
    lanes = ["low", "high"]
    turn_hashes = numbered.withColumns(
        {lane: F.xxhash64(F.lit(lane), position, "digest") for lane in lanes}
    )
    rolling_hashes = _add_running_totals(
        turn_hashes, lanes, F.bit_xor, lambda acc, x: acc.bitwiseXOR(x)
    )
    inclusive_hash = [F.col(f"rolling_{lane}").alias(lane) for lane in lanes]
    exclusive_hash = [
        F.col(f"rolling_{lane}").bitwiseXOR(F.col(lane)).alias(lane) for lane in lanes
    ]
    return rolling_hashes.select(
        "conv_id",
        F.struct("turn", "digest").alias("message"),
        F.struct(position.alias("turns"), *inclusive_hash).alias("prefix"),
        F.struct((position - 1).alias("turns"), *exclusive_hash).alias("continues"),
    )


def find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``copies`` for conversations that are not a strict prefix of another.

    ``prefixes`` is the output of ``compute_prefix_hashes``. Identical conversations are deduplicated by keeping the
    smallest id.
    """
    full_hashes = prefixes.groupBy("conv_id").agg(F.max("prefix").alias("prefix"))
    deduplicated = full_hashes.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    strict_prefixes = prefixes.select(F.col("continues").alias("prefix")).distinct()
    return deduplicated.join(strict_prefixes, "prefix", "left_anti").selectExpr(
        "conv_id", "prefix.turns AS n_turns", "copies"
    )


def _render_messages(messages: Column, template: ChatTemplate) -> list[Column]:
    def render_message(message: Column) -> Column:
        header = F.concat(
            F.lit(template.before_role), message.role, F.lit(template.after_role)
        )
        return F.concat(header, message.text, F.lit(template.after_text))

    def get_trained_span(message: Column, end: Column) -> Column:
        start = end - F.length(message.text) - len(template.after_text)
        return F.when(
            message.role == template.trained_role,
            F.struct(start.alias("start"), end.alias("end")),
        )

    rendered_turns = F.transform(messages, render_message)
    end_offsets = prefix_sums(F.transform(rendered_turns, lambda turn: F.length(turn)))
    return [
        F.array_join(rendered_turns, "").alias("text"),
        F.array_compact(F.zip_with(messages, end_offsets, get_trained_span)).alias(
            "trained_spans"
        ),
    ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
    max_turns: int | None = None,
) -> DataFrame:
    """Render the maximal conversations: ``conv_id``, ``part``, ``n_turns``, ``copies``, ``text``, ``trained_spans``.

    By default each conversation is one row with ``part`` 0. If ``max_turns`` is set, it is split every ``max_turns``
    turns, regardless of turn numbering. ``trained_spans`` are the end-exclusive code point ranges of the row's text
    that cover the trained role's content and closing markup. Build the loss mask from these spans, because message
    text is inserted verbatim and may itself contain markup.
    """
    prefixes = checkpoint(compute_prefix_hashes(turns, part_turns))
    normalized = _normalize_turns(turns, part_turns)
    maximal = find_maximal_conversations(prefixes)
    if max_turns:
        maximal = maximal.withColumn(
            "part", F.expr(f"explode(sequence(0, (n_turns - 1) DIV {max_turns}))")
        )
        ranked = normalized.withColumn("message", F.struct("turn", "digest")).join(
            prefixes, ["conv_id", "message"]
        )
        normalized = ranked.withColumn(
            "part", F.expr(f"(prefix.turns - 1) DIV {max_turns}")
        )
    join_keys, part = (
        (_PART_KEY, "part") if max_turns else (["conv_id"], F.expr("0L AS part"))
    )
    messages = F.array_sort(F.collect_set(F.struct("turn", "digest", "role", "text")))
    conversations = (
        normalized.groupBy(join_keys)
        .agg(messages.alias("messages"))
        .join(maximal, join_keys)
    )
    return conversations.select(
        "conv_id",
        part,
        "n_turns",
        "copies",
        *_render_messages(F.col("messages"), template),
    )
