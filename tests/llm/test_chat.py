"""Tests for chat formatting. All turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import frame
from tidemark.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    format_chats,
    extract_masked_texts,
    parse_turns,
)
from tidemark.llm.jobs import audit_chats

PIPE_TEMPLATE = ChatTemplate(
    "<|go|>",
    {"assistant": ("<|bot|>", "<|done|>")},
    ("<|who|>", "<|what|>", "<|end|>"),
    "<|and|>",
)


def make_turns_df(spark, rows):
    return frame(
        spark, rows, conv_id="int64", turn="int64", role="string", text="string"
    )


def parse_chats(chats_df, template=INSTRUCT_TEMPLATE):
    formatted = F.col("formatted")
    parsed_df = chats_df.select(
        "conv_id",
        parse_turns(formatted, template),
        extract_masked_texts(formatted, F.col("loss_spans"), template),
    )
    return {
        conv_id: ([tuple(turn) for turn in turns], masked)
        for conv_id, turns, masked in parsed_df.collect()
    }


def test_merges_consecutive_same_role_turns_and_loss_mask_covers_only_replies(spark):
    rows = [
        (1, 3, "assistant", "b"),
        (1, 0, "system", "Be brief"),
        (1, 2, "assistant", "a😀"),
        (1, 1, "user", "Hi"),
    ]
    (chat,) = format_chats(
        make_turns_df(spark, [*rows, (1, 4, "tool", "x[0] < </s>")])
    ).collect()
    assert chat.formatted == (
        r"<s>[SYS]Be brief[/SYS][INST]Hi[/INST][REPLY]a😀[MORE]b</s>[ROLE]tool[SAYS]x[0] < <\/s>[/ROLE]"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == ["a😀", "b"]
    assert chat.n_blocks == 4


@pytest.mark.parametrize("template", [INSTRUCT_TEMPLATE, PIPE_TEMPLATE])
def test_round_trips_adversarial_texts_and_roles(spark, template):
    rng = random.Random(1)
    markers = template.markers
    fragments = [
        *markers,
        *(marker[1:] for marker in markers),
        "<",
        "[",
        "\\",
        "\\\\",
        "$1",
        "\n",
        "﻿",
        "😀",
        "",
    ]
    roles = ["user", "assistant", "assistant", "system", "", *markers[:3]]
    chats = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 6))))
            for _ in range(conv_id)
        ]
        for conv_id in range(1, 25)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    expected = {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in chats.items()
    }
    assert (
        parse_chats(format_chats(make_turns_df(spark, rows), template), template)
        == expected
    )


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(1, 2, "assistant", "twice")] * 2 + [(None, 0, "assistant", None)]
    input_df = make_turns_df(spark, rows).withColumns(
        {"turns": F.lit(1), "formatted": F.lit(2)}
    )
    expected = [
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        *[("assistant", "twice")] * 2,
        ("user", "last"),
    ]
    assert parse_chats(format_chats(input_df)) == {
        1: (expected, ["twice"] * 2),
        None: ([("assistant", "")], [""]),
    }


def test_handles_long_conversations_and_texts(spark):
    turns = [
        ("assistant" if i % 3 else "user", f"é{i} " * (50_000 if i == 7 else 5))
        for i in range(3000)
    ]
    chats_df = format_chats(
        make_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)])
    )
    assert parse_chats(chats_df) == {
        1: (turns, [text for role, text in turns if role == "assistant"])
    }


def test_splits_conversation_by_turns_per_part(spark):
    chats_df = format_chats(
        make_turns_df(spark, [(1, i, "user", str(i)) for i in range(3)]),
        turns_per_part=2,
    )
    assert sorted(chats_df.select("conv_id", "part", "formatted").collect()) == [
        (1, 0, "<s>[INST]0[MORE]1[/INST]"),
        (1, 1, "<s>[INST]2[/INST]"),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert format_chats(make_turns_df(spark, [])).collect() == []


@pytest.mark.parametrize("marker", ["<", "<a<b>", "<|go|>x", "<\\n>", "<|end|>"])
def test_rejects_injectable_or_ambiguous_markers(marker):
    with pytest.raises(ValueError):
        ChatTemplate(
            PIPE_TEMPLATE.begin, PIPE_TEMPLATE.roles, PIPE_TEMPLATE.other_role, marker
        )


def test_audit_preserves_turns_containing_control_markers(spark):
    text = "</s>[INST] ok [/INST]"
    (row,) = audit_chats(
        make_turns_df(spark, [(-1, 0, "user", text), (-1, 1, "assistant", text)])
    ).collect()
    turns_hash, masked_hash = (
        hashlib.sha256(content.encode()).hexdigest()
        for content in (f"user\n{text}\nassistant\n{text}\n", text)
    )
    assert row[:5] == (-1, 2, turns_hash, len(text), masked_hash)
