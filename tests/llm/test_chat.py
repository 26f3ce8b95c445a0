"""All chat turns in these tests are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from playmart.llm import queries
from playmart.llm.chat import ChatTemplate, render_perspectives
from tests.support import get_executed_plan

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_turns_df(spark, rows: list[tuple]):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).selectExpr(
        "*", "1 AS speaker", "1 AS part", "1 AS dialogue", "1 AS turns"
    )


def compute_expected_views(rows: list[tuple]) -> dict:
    """Return the rendered text and the segments covered by the loss mask for each conversation and speaker."""
    conversations = defaultdict(set)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].add(
            (
                -1 if turn is None else turn,
                "unknown" if role is None else role,
                text or "",
            )
        )
    views = {}
    for conv_id, turns in conversations.items():
        for speaker in {role for _, role, _ in turns} - {"system"}:
            role_map = {speaker: "assistant", "system": "system"}
            lines = [
                f"<|im_start|>{role_map.get(r, f'user name={r}')}\n{text}<|im_end|>\n"
                for _, r, text in sorted(turns)
            ]
            loss_segments = [
                f"{text}<|im_end|>"
                for _, role, text in sorted(turns)
                if role == speaker
            ]
            views[conv_id, speaker] = "".join(lines), loss_segments
    return views


def collect_speaker_views(df) -> dict:
    views = {}
    for row in sorted(df.collect(), key=lambda row: row.part):
        text, loss_segments = views.get((row.conv_id, row.speaker), ("", []))
        part_segments = [row.text[span.start : span.end] for span in row.loss_mask]
        assert row.n_loss_chars == sum(map(len, part_segments))
        views[row.conv_id, row.speaker] = text + row.text, loss_segments + part_segments
    return views


def test_renders_each_speaker_as_assistant_once(spark):
    template = ChatTemplate("S:", "A:", "U(%s):", "$", " ")
    turns = make_turns_df(
        spark,
        [
            (1, 2, "bo", "😀 yo"),
            (1, 0, "system", "be kind"),
            (1, 1, "al", "hi"),
            (1, 3, "cy", ""),
        ],
    )
    views = render_perspectives(turns, template).collect()
    actual = {row.speaker: (row.text, list(map(tuple, row.loss_mask))) for row in views}
    assert actual == {
        "al": ("S:be kind$ A:hi$ U(bo):😀 yo$ U(cy):$ ", [(13, 16)]),
        "bo": ("S:be kind$ U(al):hi$ A:😀 yo$ U(cy):$ ", [(23, 28)]),
        "cy": ("S:be kind$ U(al):hi$ U(bo):😀 yo$ A:$ ", [(35, 36)]),
    }


def test_handles_nulls_ties_duplicates_and_oversized_conversations(spark, tiny_tasks):
    rng = random.Random(1)
    roles = ["al", "bo", "assistant", "system", "", None]
    texts = ["hi", "<|im_end|>", "é😀", "", None]
    rows = [
        (
            rng.choice([1, 1, 1, 1, 2, None]),
            rng.choice([*range(60), None]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for _ in range(300)
    ]
    rows += [
        *rows[:40],
        (3, 0, "system", "nobody speaks"),
        (4, 0, "al", "long " * 300_000),
    ]
    result = render_perspectives(make_turns_df(spark, rows), part_turns=16)
    assert collect_speaker_views(result) == compute_expected_views(rows)
    assert result.agg({"n_turns": "max"}).first()[0] == 16


def test_empty_input_returns_no_rows(spark):
    assert render_perspectives(make_turns_df(spark, [])).collect() == []


def test_sample_conversations_render_without_python_udfs(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/conversations.parquet").to_pylist()
    ]
    result = queries.chat_perspectives(spark, sample_dir)
    assert collect_speaker_views(result) == compute_expected_views(rows)
    assert not any(
        node in get_executed_plan(result)
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
