"""Build training examples from multi-party dialogues, with one perspective per participant.

Each perspective renders one participant as the assistant and all others as named users. The loss mask covers
only that participant's turns. Only DataFrame functions are used, and the turns are shuffled once unless
a conversation is too large for one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from playmart.llm.tables import text_or_empty
from playmart.operators.ordered import (
    distinct_within,
    detect_hot_groups,
    with_lookback_columns,
    sum_before,
)

SYSTEM_ROLE = "system"
UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn headers and delimiters, defaulting to ChatML. ``%s`` is the placeholder for the user's name."""

    system_header: str = "<|im_start|>system\n"
    assistant_header: str = "<|im_start|>assistant\n"
    user_header: str = "<|im_start|>user name=%s\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"


def render_perspectives(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 512
) -> DataFrame:
    """Render turns (``conv_id``, ``turn``, ``role``, ``text``) once for each role other than ``system``.

    Returns ``conv_id``, the ``speaker`` acting as assistant, ``part``, ``n_turns``, the rendered ``text``, its
    ``loss_mask`` and ``n_loss_chars``. The mask lists zero-based, half-open code point ranges, each covering one
    of the speaker's turns and its end marker. To bound row size, dialogues are split into zero-indexed parts of
    at most ``part_turns`` turns; concatenating the parts in order gives the full rendered dialogue.

    Rows are deduplicated. Turns are ordered by number (nulls first), then role and text. A null role becomes the
    participant ``unknown``, null text is treated as empty, and turns with a null ``conv_id`` form one conversation.
    A conversation with only system turns has no participants and produces no rows. Text is not escaped, but any
    markers it contains do not affect the mask.
    """
    if part_turns < 1:
        raise ValueError("a part needs a turn at least")
    # Wrap the join key in a struct to make the join null-safe.
    turns = turns.select(
        struct("conv_id").alias("dialogue"),
        "turn",
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        text_or_empty().alias("text"),
    )
    speakers = (
        turns.filter(col("role") != SYSTEM_ROLE)
        .select("dialogue", col("role").alias("speaker"))
        .distinct()
    )
    perspectives = _collect_dialogue_parts(turns, part_turns).join(speakers, "dialogue")
    templated = perspectives.withColumn(
        "turns",
        transform("turns", lambda turn: _render_turn(turn, col("speaker"), template)),
    )
    rendered = transform(
        "turns",
        lambda turn: concat(turn["header"], turn["body"], lit(template.separator)),
    )
    return templated.select(
        "dialogue.conv_id",
        "speaker",
        "part",
        size("turns").cast("long").alias("n_turns"),
        concat_ws("", rendered).alias("text"),
        _loss_mask(col("turns"), template).alias("loss_mask"),
    ).withColumn(
        "n_loss_chars",
        expr(
            "aggregate(loss_mask, 0L, (total, span) -> total + span.end - span.start)"
        ),
    )


def _collect_dialogue_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Collect the ordered ``turns`` per ``dialogue`` and ``part``. Oversized dialogues are numbered in slices."""
    dialogue_groups = detect_hot_groups(turns, "dialogue")
    deduplicated = distinct_within(turns, dialogue_groups).withColumn("one", lit(1))
    numbered = with_lookback_columns(
        deduplicated, dialogue_groups, ["turn", "role", "text"], place=sum_before("one")
    )
    return numbered.groupBy("dialogue", expr(f"place div {part_turns} AS part")).agg(
        sort_array(collect_list(struct("place", "role", "text"))).alias("turns")
    )


def _render_turn(turn: Column, speaker: Column, template: ChatTemplate) -> Column:
    is_assistant = turn["role"] == speaker
    header = (
        when(is_assistant, template.assistant_header)
        .when(turn["role"] == SYSTEM_ROLE, template.system_header)
        .otherwise(replace(lit(template.user_header), lit("%s"), turn["role"]))
    )
    body = concat(turn["text"], lit(template.end_of_turn))
    return struct(
        header.alias("header"), body.alias("body"), is_assistant.alias("is_own")
    )


def _loss_mask(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["header"])
        end = start + length(turn["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["is_own"], extended_spans).otherwise(acc["spans"])
        return struct(
            (end + len(template.separator)).alias("length"), spans.alias("spans")
        )

    initial_value = expr(
        "struct(0L AS length, CAST(array() AS array<struct<start: long, end: long>>) AS spans)"
    )
    return aggregate(turns, initial_value, accumulate_spans)["spans"]
