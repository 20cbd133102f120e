"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.chat_format import audit_tagged_chats, format_chats, locate_turns
from millrace.llm.chat_templates import (
    Turn,
    escape_control_strings,
    parse_tagged,
    tagged_template,
    unescape,
)
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support.events import table
from tests.support.results import assert_rows

adversarial_texts = st.lists(
    st.sampled_from(
        ["<turn>", "</turn>", "<text>", "\\", "<", "turn>", "\n", "a", "b", "😀"]
    )
)
adversarial_turns = st.builds(
    Turn, adversarial_texts.map("".join), adversarial_texts.map("".join)
)


def _make_turns_df(spark, rows):
    return table(spark, "conv_id BIGINT, turn INT, role STRING, text STRING", rows)


def _expected_audit_row(conv_id, turns):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        sha256_hex(full_text),
        len(loss_text),
        sha256_hex(loss_text),
        len(tagged_template(turns)),
        False,
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(adversarial_turns, min_size=1, max_size=5))
def test_arbitrary_turns_are_located_and_round_trip(turns):
    rendered, rewrites_history, spans = locate_turns(tagged_template, turns)
    assert parse_tagged(rendered) == turns and not rewrites_history
    for turn, (start, end, text_start, text_end) in zip(turns, spans, strict=True):
        assert (
            parse_tagged(rendered[start:end]) == [turn]
            and unescape(rendered[text_start:text_end]) == turn.text
        )
        assert not any(
            control in escape_control_strings(turn.text)
            for control in ("<turn>", "</turn>", "<text>")
        )


def test_detects_history_rewriting_template_and_still_locates_text_spans(spark):
    def strip_reasoning_template(turns):
        texts = [text.rpartition("</think>")[2] for _, text in turns[:-1]] + [
            turns[-1].text
        ]
        return "".join(
            f"[{role}] {text}\n"
            for (role, _), text in zip(turns, texts, strict=True)
            if role != "hidden"
        )

    messages = [
        ("assistant", "hm</think>one"),
        ("hidden", "x"),
        ("user", "more"),
        ("assistant", "so</think>two"),
    ]
    chat = format_chats(
        _make_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(messages)]),
        strip_reasoning_template,
    ).first()
    assert chat.rewrites_history
    texts = [chat.formatted[turn.text_start : turn.text_end] for turn in chat.turns]
    assert texts == ["one", "", "more", "so</think>two"]


@pytest.mark.parametrize("n_turns", [8, 9, 23])
def test_long_conversation_parts_concatenate_to_full_rendering(spark, n_turns):
    def alternating_template(turns):
        assert all(
            (role == "user") == (i % 2 == 0) for i, (role, _) in enumerate(turns)
        )
        return "<s>" + " | ".join(f"{role}: {text}" for role, text in turns)

    messages = [Turn(("user", "assistant")[i % 2], f"text {i}") for i in range(n_turns)]
    rows = [(1, 3000 * (i - 4), *turn) for i, turn in enumerate(messages[:-1])] + [
        (1, None, *messages[-1])
    ]
    parts = (
        format_chats(
            _make_turns_df(spark, rows[::-1]), alternating_template, part_turns=4
        )
        .orderBy("part")
        .collect()
    )
    assert "".join(part.formatted for part in parts) == alternating_template(messages)
    assert max(len(part.turns) for part in parts) == 4
    loss_texts = [
        part.formatted[turn.text_start : turn.text_end]
        for part in parts
        for turn in part.turns
        if turn.in_loss
    ]
    assert loss_texts == [turn.text for turn in messages[1::2]]


@pytest.mark.parametrize("part_turns", [64, 2])
def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(
    spark, part_turns
):
    long_text = random_text(1, 100_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "x"),
        *[(1, 1, "assistant", "\\</turn>")] * 2,
    ]
    turns_df = with_conflicting_columns(
        _make_turns_df(spark, [*rows, *[(None, 0, "assistant", long_text)] * 3]),
        "part",
        "position",
    )
    expected_turns = [
        ("", ""),
        *[("assistant", "\\</turn>")] * 2,
        ("user", "x"),
        ("user", "last"),
    ]
    audit_df = audit_tagged_chats(format_chats(turns_df, part_turns=part_turns))
    assert_rows(
        audit_df,
        [
            _expected_audit_row(1, expected_turns),
            _expected_audit_row(None, [("assistant", long_text)] * 3),
        ],
    )


def test_handles_empty_input(spark):
    assert_rows(audit_tagged_chats(format_chats(_make_turns_df(spark, []))), [])
