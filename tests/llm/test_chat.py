"""Tests for message reconstruction from event logs and lossless formatting. All chat turns are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from studylake.llm.chat import (
    EVENT_KINDS,
    ChatTemplate,
    reconstruct_messages,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from tests.llm.corpus import uses_python_worker, table, with_colliding_columns
from tests.support import to_multiset

NUMBER, TEXT = pa.int64(), pa.string()


def log(spark, events):
    return table(
        spark,
        events,
        conv_id=NUMBER,
        seq=NUMBER,
        turn=NUMBER,
        kind=TEXT,
        role=TEXT,
        text=TEXT,
    )


def parse_formatted_chat(formatted_df):
    text_col = col("formatted")
    return formatted_df.withColumns(
        {
            "turns": parse_turns(text_col),
            "trained": extract_loss_texts(text_col, col("loss_spans")),
        }
    )


@pytest.mark.parametrize("turns_per_part", [None, 2])
def test_shuffled_and_duplicated_events_match_ordered_replay(spark, turns_per_part):
    rng, events, expected = random.Random(0), [], []
    for conv_id in range(200):
        texts = {}
        for seq in range(rng.randint(1, 25)):
            turn, text = rng.randrange(5), f"<{seq}>"
            kind = (
                rng.choice([*EVENT_KINDS, "delta", "delta"])
                if turn in texts
                else "message"
            )
            events.append(
                (
                    conv_id,
                    seq,
                    turn,
                    kind,
                    f"role{turn}" if kind == "message" else None,
                    text,
                )
            )
            texts[turn] = texts[turn] + text if kind == "delta" else text
            if kind == "regenerate":
                texts = {
                    turn_index: turn_text
                    for turn_index, turn_text in texts.items()
                    if turn_index <= turn
                }
            if kind == "delete":
                del texts[turn]
        expected += [
            (conv_id, turn, f"role{turn}", text) for turn, text in texts.items()
        ]
    delivered_events = events + rng.sample(events, 300)
    rng.shuffle(delivered_events)
    assert to_multiset(
        reconstruct_messages(log(spark, delivered_events), turns_per_part).drop("part")
    ) == to_multiset(expected)


def test_control_tokens_are_escaped_and_round_trip(spark):
    rng, template = random.Random(1), ChatTemplate()
    fragments = [
        *template.controls,
        *"<\\[|\n é😀",
        "/s>",
        "|im_end|>",
        "INST]",
        "<\\/s>",
        "$1",
    ]

    def generate_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", generate_random_text()]),
                generate_random_text(),
            )
            for _ in range(4)
        ]
        for conv_id in range(300)
    }
    events = [
        (conv_id, turn, turn, "message", *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    parsed_df = parse_formatted_chat(format_conversations(log(spark, events)))
    assert not uses_python_worker(parsed_df)
    rows = parsed_df.collect()
    assert {row.conv_id: list(map(tuple, row.turns)) for row in rows} == conversations
    for row in rows:
        assert row.trained == [
            text for role, text in conversations[row.conv_id] if role == "assistant"
        ]
        assert [row.formatted.count(token) for token in template.controls] == [
            4,
            4,
            4,
            0,
            0,
            0,
            0,
            0,
        ]


def test_handles_nulls_ties_and_long_texts(spark):
    events = [
        (None, 1, 0, "message", None, None),
        (1, None, 0, "message", "user", "first"),
        (1, 2, 0, "delta", None, "b"),
        (1, 2, 0, "delta", None, "a"),
        (1, 2, 0, "edit", None, "edited "),
        (1, 3, None, "message", "user", "no turn"),
        (1, 4, 1, "delta", "assistant", "x" * 2_000_000),
        (1, 5, 1, None, "user", "no kind"),
        (2, 1, 0, "typing", "user", "unknown kind"),
    ]
    rows = parse_formatted_chat(
        format_conversations(with_colliding_columns(log(spark, events)))
    ).collect()
    assert {row.conv_id: list(map(tuple, row.turns)) for row in rows} == {
        None: [("", "")],
        1: [("user", "edited ab"), ("assistant", "x" * 2_000_000), ("user", "no turn")],
    }


def test_concatenated_parts_match_unsplit_conversation(spark):
    events_df = log(
        spark,
        [
            (1, n, n, "message", ["user", "assistant"][n % 2], f"é{n}")
            for n in range(250)
        ],
    )
    unsplit = parse_formatted_chat(format_conversations(events_df)).first()
    parts = (
        parse_formatted_chat(format_conversations(events_df, turns_per_part=100))
        .orderBy("part")
        .collect()
    )
    assert [len(part.turns) for part in parts] == [100, 100, 50]
    assert "".join(part.formatted for part in parts) == unsplit.formatted
    assert [text for part in parts for text in part.trained] == unsplit.trained


def test_empty_log_returns_no_rows(spark):
    assert format_conversations(log(spark, [])).collect() == []


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="overlaps"):
        ChatTemplate(turn_start="###")
