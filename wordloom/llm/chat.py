"""Convert chat logs to training text: replay each message's events, then render the messages.

A log has one row per event, with these columns:

- ``conv_id``, ``turn`` and ``message_id`` form the message key. Messages are ordered by ``turn``
  and then ``message_id``.
- ``seq`` orders the events of a message.
- ``kind`` is ``message``, ``edit`` or ``regenerate``, which set the text; ``delta``, which appends
  to it; or ``delete``, which hides the message until its text is set again.
- ``role`` and ``text``. The last non-null role is used.

Only built-in Spark expressions are used. Long conversations are rendered in parts and long delta
streams are compacted in blocks, so neither has to fit in one task.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.columns import let, text_or_empty
from wordloom.scaling.joins import skew_join
from wordloom.scaling.ordering import with_row_number
from wordloom.scaling.scratch import materialize

EVENT_KINDS = ("message", "edit", "regenerate", "delete", "delta")
TURNS_PER_PART = 128

_MESSAGE_KEY_COLUMNS = ("conv_id", "turn", "message_id")
_EVENT_BLOCK_BITS = 10


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start + role + separator + text + end``.

    Markers and ``reserved`` strings in a role or text are escaped with a backslash after their
    first character, and backslashes are doubled, so content cannot be mistaken for a marker.
    """

    start: str = "<s>"
    separator: str = "<|text|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters and cannot hold a backslash"
            )
        for first, second in product(self.controls[:3], repeat=2):
            if any(
                second.startswith(first[offset:]) for offset in range(1, len(first))
            ):
                raise ValueError(
                    f"the end of {first!r} could be read as the start of {second!r}"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that must be escaped within a turn."""
        return (self.start, self.separator, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape every control string and backslash in ``text``."""
        control_pattern = "|".join(
            re.escape(control) for control in ("\\", *self.controls)
        )
        return F.regexp_replace(text, f"(?s)(?={control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into an array of ``(role, text)`` structs."""

        def parse_turn(parts: Column) -> Column:
            role = self.unescape(parts[0])
            text = self.unescape(parts[1])
            return F.struct(role.alias("role"), text.alias("text"))

        turn_pattern = f"(?s){re.escape(self.start)}(.*?){re.escape(self.end)}"
        return F.transform(
            F.regexp_extract_all(formatted, F.lit(turn_pattern), 1),
            lambda body: let(F.split(body, re.escape(self.separator), 2), parse_turn),
        )

    def loss_text(self, formatted: Column, spans: Column) -> Column:
        """Return all text covered by the loss spans, concatenated and unescaped."""
        span_texts = F.transform(
            spans, lambda s: formatted.substr(s["start"] + 1, s["length"])
        )
        return self.unescape(F.array_join(span_texts, ""))


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the final messages of an event log as ``(conv_id, part, formatted, loss_spans)``.

    Each conversation is split into ordered parts of up to ``turns_per_part`` messages, regardless
    of their turn numbers. A message is never split across parts. Each span gives the ``start`` and
    ``length``, in code points, of the text of a message from a trained role.

    A null text or role is treated as empty. Rows with a null ``conv_id`` form one conversation,
    and a null ``turn``, ``message_id`` or ``seq`` sorts first. Events are deduplicated. Among
    events with equal ``seq``, deltas sort last and remaining ties are broken by content. Events of
    null or unknown kind are ignored, as are other columns. An empty log returns no rows.
    """
    if turns_per_part < 1:
        raise ValueError(f"a part needs room for a message, got {turns_per_part}")
    blocks = _compact_event_blocks(events).withColumn(
        "message", F.struct(*_MESSAGE_KEY_COLUMNS)
    )
    overflow_parts = _assign_overflow_parts(events, turns_per_part)
    blocks = skew_join(blocks, overflow_parts, "message", "left", spread_by="block")
    blocks = blocks.fillna(0, "part").repartition("conv_id", "part")
    turn = F.struct(
        "turn",
        "message_id",
        F.concat(
            F.lit(template.start),
            template.escape(F.col("role")),
            F.lit(template.separator),
        ).alias("head"),
        template.escape(F.col("text")).alias("body"),
        F.col("role").isin(*template.trained_roles).alias("trained"),
    )
    parts = (
        _resolve_final_messages(blocks, "part")
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )
    rendered = F.transform(
        "turns", lambda t: F.concat(t["head"], t["body"], F.lit(template.end))
    )
    return parts.select(
        "conv_id",
        "part",
        F.array_join(rendered, "").alias("formatted"),
        _loss_spans(F.col("turns"), len(template.end)).alias("loss_spans"),
    )


def fold_events(events: DataFrame) -> DataFrame:
    """Replay events into the final messages that ``format_chats`` renders.

    Returns ``(conv_id, turn, message_id, role, text)``.
    """
    return _resolve_final_messages(_compact_event_blocks(events))


def _assign_overflow_parts(events: DataFrame, turns_per_part: int) -> DataFrame:
    """Return ``(message, part)`` for messages beyond the first part of their conversation.

    Only the keys of long conversations are ranked, using range partitioning. Keys are wrapped in
    structs to make the joins null-safe.
    """
    event_keys = events.where(F.col("kind").isin(*EVENT_KINDS)).select(
        *_MESSAGE_KEY_COLUMNS
    )
    messages = materialize(
        event_keys.distinct().withColumn("chat", F.struct("conv_id"))
    )
    long_chats = materialize(
        messages.groupBy("chat").count().where(F.col("count") > turns_per_part)
    )
    long_chat_messages = skew_join(
        messages, long_chats, "chat", "left_semi", spread_by=_MESSAGE_KEY_COLUMNS
    )
    ranked = with_row_number(
        long_chat_messages, _MESSAGE_KEY_COLUMNS[1:], "rank", within="chat"
    )
    part = F.call_function("div", F.col("rank"), F.lit(turns_per_part)).alias("part")
    return materialize(
        ranked.select(F.struct(*_MESSAGE_KEY_COLUMNS).alias("message"), part).where(
            "part > 0"
        )
    )


def _compact_event_blocks(events: DataFrame) -> DataFrame:
    """Compact each block of a message's consecutive events into one equivalent event."""
    event = _event_struct(F.col("seq"), F.col("kind"), F.col("role"), text_or_empty())
    block_id = F.shiftright("seq", _EVENT_BLOCK_BITS).alias("block")
    return (
        events.where(F.col("kind").isin(*EVENT_KINDS))
        .groupBy(*_MESSAGE_KEY_COLUMNS, block_id)
        .agg(
            let(F.sort_array(F.collect_set(event)), _fold_sorted_events).alias("event")
        )
    )


def _resolve_final_messages(blocks: DataFrame, *extra_keys: str) -> DataFrame:
    final_event = let(F.sort_array(F.collect_list("event")), _fold_sorted_events)
    messages = blocks.groupBy(*_MESSAGE_KEY_COLUMNS, *extra_keys).agg(
        final_event.alias("event")
    )
    return messages.where(F.col("event.kind") != "delete").select(
        *_MESSAGE_KEY_COLUMNS,
        *extra_keys,
        text_or_empty("event.role").alias("role"),
        "event.text",
    )


def _event_struct(seq: Column, kind: Column, role: Column, text: Column) -> Column:
    """Build an event struct whose field order defines the event sort order."""
    fields = {
        "seq": seq,
        "appends": kind == "delta",
        "kind": kind,
        "role": role,
        "text": text,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _fold_sorted_events(events: Column) -> Column:
    """Reduce sorted ``events`` to one equivalent event: the last reset plus subsequent deltas."""

    def merge_from(start_index: Column) -> Column:
        role = F.try_element_at(F.array_compact(events["role"]), F.lit(-1))
        text = F.array_join(
            F.slice(events["text"], start_index + 1, F.size(events)), ""
        )
        return _event_struct(events[0]["seq"], events[start_index]["kind"], role, text)

    reset_indices = F.transform(
        events, lambda event, i: F.when(event["appends"], 0).otherwise(i)
    )
    return let(F.array_max(reset_indices), merge_from)


def _loss_spans(turns: Column, end_marker_length: int) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["head"])
        length = F.length(turn["body"])
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(turn["trained"], F.concat(acc["spans"], F.array(span)))
        return F.struct(
            (start + length + end_marker_length).alias("at"),
            spans.otherwise(acc["spans"]).alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial_state = F.struct(F.lit(0).alias("at"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial_state, accumulate_spans, lambda acc: acc["spans"])
