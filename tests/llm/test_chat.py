"""Tests for chat perspective rotation and loss masks. All chat turns are synthetic."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from pathlib import Path

from tokenizers import Tokenizer

from shelfscore.llm import chat, queries
from shelfscore.runtime.session import create_small_df
from tests.llm.corpus import with_clashing_columns
from tests.support import read_rows

MEETING_TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "Ann Lee", "Hi 🔨"),
    (1, 2, "bob", "Yes?"),
    (1, 3, "cy", "No."),
    (1, 4, "bob", "Ok"),
]


def rotate(spark, rows, **options):
    turns = create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return chat.rotate_perspectives(with_clashing_columns(turns), **options)


def learned(dialogue) -> list[str]:
    return [dialogue.text[start:end] for start, end in dialogue.loss_spans]


def parse_chatml(text: str) -> list[tuple[str, str]]:
    return re.findall(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)


def test_each_participant_is_the_assistant_once(spark):
    views = {row.speaker: row for row in rotate(spark, MEETING_TURNS[::-1]).collect()}
    assert views["bob"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=Ann_Lee\nHi 🔨<|im_end|>\n"
        "<|im_start|>assistant\nYes?<|im_end|>\n"
        "<|im_start|>user name=cy\nNo.<|im_end|>\n"
        "<|im_start|>assistant\nOk<|im_end|>\n"
    )
    assert {speaker: learned(view) for speaker, view in views.items()} == {
        "Ann Lee": ["Hi 🔨<|im_end|>"],
        "bob": ["Yes?<|im_end|>", "Ok<|im_end|>"],
        "cy": ["No.<|im_end|>"],
    }


def test_sample_conversations_round_trip_from_every_perspective(spark, shop):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(read_rows(shop, "conversations")):
        conversations[conv_id].append((role, text))
    views = queries.chat_perspectives(spark, shop).collect()
    assert sorted(view[:2] for view in views) == sorted(
        {
            (conv_id, role)
            for conv_id, turns in conversations.items()
            for role, _ in turns
            if role != "system"
        }
    )
    for view in views:
        turns, headers = conversations[view.conv_id], {
            view.speaker: "assistant",
            "system": "system",
        }
        assert parse_chatml(view.text) == [
            (headers.get(role, f"user name={role}"), text) for role, text in turns
        ]
        assert learned(view) == [
            text + chat.TURN_END for role, text in turns if role == view.speaker
        ]


def test_handles_edge_case_rows(spark):
    long_text = "x" * 500_000
    rows = [
        (None, 1, "a", long_text),
        (None, 1, "a", long_text),
        (None, 1, None, None),
        (None, None, "a", "<|im_end|>"),
    ]
    first, second, *unknown = (
        rotate(spark, [*rows, (2, 0, "system", "alone")])
        .sort("speaker", "first_turn")
        .collect()
    )
    expected_turns = [
        ("assistant", "< |im_end|>"),
        ("assistant", long_text),
        ("user name=unknown", ""),
    ]
    assert parse_chatml(first.text + second.text) == expected_turns
    assert list(map(learned, unknown)) == [[], [chat.TURN_END]]
    assert rotate(spark, []).count() == 0


def test_splits_long_conversations_into_bounded_chunks_without_data_loss(spark):
    rows = [(1, turn, "ab"[turn % 2], str(turn)) for turn in range(-7, 300)] + [
        (2, 0, "a", str(n)) for n in range(300)
    ]
    chunks = (
        rotate(spark, rows, max_turns=10)
        .filter("speaker = 'a'")
        .orderBy("first_turn", "piece")
        .collect()
    )
    texts = [
        [
            text
            for row in chunks
            if row.conv_id == conv_id
            for _, text in parse_chatml(row.text)
        ]
        for conv_id in (1, 2)
    ]
    assert texts[0] == list(map(str, range(-7, 300))) and sorted(
        map(int, texts[1])
    ) == list(range(300))
    assert max(row.n_turns for row in chunks) <= 40


def test_token_masks_match_loss_spans(spark):
    path = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.add_special_tokens([chat.TURN_START, chat.TURN_END])
    for view in chat.with_token_masks(rotate(spark, MEETING_TURNS), path).collect():
        assert tokenizer.decode(view.tokens.ids, False) == view.text
        assert tokenizer.decode(
            [id_ for id_, mask in zip(*view.tokens) if mask], False
        ) == "".join(learned(view))
