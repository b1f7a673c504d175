"""Tests for chat event resolution and formatting. All chat turns are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import col, lit

from priceloom.llm.chat import (
    ChatTemplate,
    resolve_final_messages,
    format_conversations,
)
from priceloom.llm.digests import conversation_digests
from tests.support import values

EVENTS_SCHEMA = (
    "conv_id BIGINT, seq BIGINT, turn BIGINT, kind STRING, role STRING, text STRING"
)


def make_events_df(spark, events):
    shuffled_events = Random(0).sample(events, len(events))
    conflicting_columns = dict.fromkeys(("cell", "part", "step"), lit("clash"))
    return spark.createDataFrame(shuffled_events, EVENTS_SCHEMA).withColumns(
        conflicting_columns
    )


def replay_events(events):
    """Compute the expected messages by applying events sequentially, as a chat client would."""
    turns = {}
    for conv_id, _, turn, kind, role, text in sorted(set(events)):
        if kind == "regenerate":
            turns = {
                key: message for key, message in turns.items() if key <= (conv_id, turn)
            }
        if kind == "delta":
            previous_text = turns.get((conv_id, turn), (role, ""))[1]
            text = None if previous_text is None else previous_text + text
        turns[conv_id, turn] = (role, None if kind == "delete" else text)
    return sorted(
        (*key, *message) for key, message in turns.items() if message[1] is not None
    )


@pytest.mark.parametrize("turns_per_part", [2, 512])
def test_resolved_messages_match_sequential_replay(spark, turns_per_part):
    rng = Random(1)
    kinds = ["delta"] * 6 + ["message", "message", "edit", "regenerate", "delete"]
    events = [
        (conv_id, seq, rng.randrange(7), rng.choice(kinds), rng.choice("ua"), f"{seq};")
        for conv_id in range(60)
        for seq in range(30)
    ]
    events += rng.sample(events, 400)
    assert values(
        resolve_final_messages(make_events_df(spark, events), turns_per_part)
    ) == replay_events(events)


def test_renders_text_and_loss_mask(spark):
    events = [
        (1, 0, 0, "message", "user", "Hi"),
        (1, 1, 1, "message", "assistant", "No"),
        (1, 2, 2, "message", "user", "Why?"),
        (1, 3, 0, "edit", None, "🙂</turn>"),
        (1, 4, 1, "regenerate", None, None),
        (1, 5, 1, "delta", None, "a\\"),
        (1, 6, 1, "delta", None, "b"),
    ]
    [row] = format_conversations(make_events_df(spark, events)).collect()
    assert (
        row.text
        == "<turn>user<says>🙂<\\/turn></turn>\n<turn>assistant<says>a\\\\b</turn>\n"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "a\\\\b"
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|a|>", "<|b.*|>", "<|c|>")]
)
def test_arbitrary_roles_and_text_round_trip(spark, template):
    rng = Random(2)
    markers = [template.opening, template.separator, template.closing]
    fragments = [
        *markers,
        *(marker[1:] for marker in markers),
        "<",
        "\\",
        "\n",
        "$1",
        "é",
        "",
    ]
    messages = [
        tuple("".join(rng.choices(fragments, k=6)) for _ in range(2))
        for _ in range(300)
    ]
    messages.append(("assistant", "long " * 200_000))
    events = [
        (1, turn, turn, "message", *message) for turn, message in enumerate(messages)
    ]
    formatted_df = format_conversations(make_events_df(spark, events), template)
    assert (
        list(map(tuple, formatted_df.select(template.parse(col("text"))).first()[0]))
        == messages
    )


def test_splitting_long_conversation_preserves_digest(spark):
    events = [
        (1, n, n, "message", ("user", "assistant")[n % 2], f"text {n}")
        for n in range(1000)
    ]
    unsplit_df, split_df = (
        format_conversations(make_events_df(spark, events), turns_per_part=n)
        for n in (1000, 64)
    )
    assert max(values(split_df, "n_turns")) == 64
    assert values(conversation_digests(split_df)) == values(
        conversation_digests(unsplit_df)
    )


def test_handles_nulls_ties_and_unknown_event_kinds(spark):
    events = [
        (None, None, None, "message", None, None),
        (1, None, 0, "message", "user", "first"),
        (1, 5, 0, "delta", None, "+"),
        (1, 5, 0, "edit", None, "a"),
        (1, 5, 0, "edit", None, "b"),
        (1, 6, 0, None, "user", "ignored"),
        (2, 0, 0, "typing", "user", "ignored"),
    ]
    messages_df = resolve_final_messages(make_events_df(spark, events))
    assert values(messages_df) == [(None, None, "", ""), (1, 0, "user", "b+")]
    assert values(format_conversations(make_events_df(spark, events)), "n_turns") == [
        1,
        1,
    ]
    assert format_conversations(make_events_df(spark, [])).isEmpty()


def test_rejects_ambiguous_markers():
    with pytest.raises(ValueError):
        ChatTemplate(separator="\n")
