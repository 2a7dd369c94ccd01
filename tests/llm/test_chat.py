"""Test chat formatting. All conversations are synthetic."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    row_multiset,
    get_physical_plan,
    add_conflicting_columns,
)
from wordloom.llm.chat import (
    EVENT_KINDS,
    TURNS_PER_PART,
    ChatTemplate,
    fold_events,
    format_chats,
)
from wordloom.llm.queries import chat_digests

SCHEMA = "conv_id long, turn long, message_id int, seq long, kind string, role string, text string"
CHATML = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", reserved=())


def create_events_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_merges_deltas_edits_and_regenerations_into_final_messages(spark):
    events = [
        (1, 0, 0, 0, "message", "user", "Helo"),
        (1, 1, 0, 1, "message", "assistant", ""),
        (1, 1, 0, 2, "delta", None, "What?"),
        (1, 0, 0, 3, "edit", None, "Hello"),
        (1, 1, 0, 4, "regenerate", None, None),
        (1, 1, 0, 6, "delta", None, " there"),
        (1, 1, 0, 5, "delta", None, "Hi"),
        (1, 1, 0, 5, "delta", None, "Hi"),
        (1, 2, 0, 7, "message", "user", "oops"),
        (1, 2, 0, 8, "delete", None, None),
        (1, 1, 0, 9, "thumbs_up", None, "ignored"),
        (1, 1, 0, 10, None, None, "ignored"),
    ]
    (row,) = format_chats(
        add_conflicting_columns(create_events_df(spark, events))
    ).collect()
    assert row.formatted == "<s>user<|text|>Hello</s><s>assistant<|text|>Hi there</s>"
    assert [row.formatted[start : start + n] for start, n in row.loss_spans] == [
        "Hi there"
    ]


def test_blockwise_fold_matches_sequential_event_replay(spark):
    rng, events, expected = Random(1), [], Counter()
    for turn in range(60):
        role, text, is_deleted = "", "", False
        for seq in sorted(rng.sample(range(-2000, 5000), rng.randrange(1, 40))):
            kind = rng.choices(EVENT_KINDS, [1, 1, 1, 1, 20])[0]
            new_role = rng.choice([None] * 8 + ["user", "assistant"])
            payload = f"{seq};"
            events.append((7, turn, 0, seq, kind, new_role, payload))
            role = new_role or role
            text, is_deleted = (
                (text + payload, is_deleted)
                if kind == "delta"
                else (payload, kind == "delete")
            )
        expected[7, turn, 0, role, text] += not is_deleted
    rng.shuffle(events)
    assert row_multiset(fold_events(create_events_df(spark, events))) == +expected


@pytest.mark.parametrize("template", [ChatTemplate(), CHATML])
def test_arbitrary_text_round_trips_through_template(spark, template):
    rng = Random(2)
    fragments = [*template.controls, "\\", "<", "/s>", "|", "\n", "$1", "🙂", "ok"]
    texts = [*EDGE_CASE_TEXTS, "x" * 300_000]
    texts += ["".join(rng.choices(fragments, k=8)) for _ in range(400)]
    roles = ["user", "assistant", "system", None, template.end]
    turns = [(rng.choice(roles), text) for text in texts]
    events_df = create_events_df(
        spark, [(None, i, None, None, "message", *turn) for i, turn in enumerate(turns)]
    )

    parts = sorted(
        format_chats(events_df, template).collect(), key=lambda part: part.part
    )
    rendered = "".join(part.formatted for part in parts)
    assert len(parts) == 4
    assert [rendered.count(control) for control in template.controls[:3]] == [
        len(turns)
    ] * 3
    assert not any(control in rendered for control in template.reserved)

    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    turns_hash, loss_hash = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    assert list(row_multiset(chat_digests(events_df, template))) == [
        (None, len(turns), turns_hash, len(loss_text), loss_hash, len(rendered))
    ]


def test_deltas_sort_last_on_ties_and_null_turns_sort_first(spark):
    events = [
        (1, 0, 0, 3, "delta", "user", "b"),
        (1, 0, 0, 3, "message", "user", "a"),
        (1, None, 0, 9, "message", "system", "s"),
    ]
    parts = (
        format_chats(create_events_df(spark, events), turns_per_part=1)
        .orderBy("part")
        .collect()
    )
    assert [p.formatted for p in parts] == [
        "<s>system<|text|>s</s>",
        "<s>user<|text|>ab</s>",
    ]


def test_splits_turn_with_many_messages_into_bounded_parts(spark):
    constant_columns = {"conv_id": None, "turn": None, "seq": 0}
    events_df = spark.range(50_000).select(
        *(
            F.lit(value).cast("long").alias(name)
            for name, value in constant_columns.items()
        ),
        F.col("id").alias("message_id"),
        F.lit("message").alias("kind"),
        F.lit("assistant").alias("role"),
        F.col("id").cast("string").alias("text"),
    )
    parts = format_chats(events_df).orderBy("part").collect()
    assert max(len(part.loss_spans) for part in parts) == TURNS_PER_PART
    texts = [
        part.formatted[start : start + n]
        for part in parts
        for start, n in part.loss_spans
    ]
    assert texts == list(map(str, range(50_000)))


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    assert chat_digests(create_events_df(spark, [])).collect() == []
    plan = get_physical_plan(
        chat_digests(create_events_df(spark, [(1, 0, 0, 0, "message", "user", "hi")]))
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


@pytest.mark.parametrize(
    "markers", [("<", "<b>", "<c>"), ("<a>", "\\b", "<c>"), ("<a>", "<b>", "##")]
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
