"""Tests for chat formatting. All conversations are synthetic, including the special-token injection attempts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.chat import (
    PART_KEY,
    find_multi_section_conversations,
    format_conversations,
    decode_conversations,
)
from riskframe.llm.chat_template import ChatTemplate
from riskframe.llm.documents import tokenizer_path
from riskframe.sources.tables import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<",
    "\\",
    "|im_end|>",
    "\n",
    "\\n",
    "assistant",
    " ",
    "🧬",
]
CONTENT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=8
).map("".join)


@pytest.fixture(scope="module")
def template():
    return ChatTemplate(tokenizer_path(BPE_RANKS_FILE))


def make_turns_df(spark, rows):
    return create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.just("assistant") | CONTENT_STRATEGY, CONTENT_STRATEGY),
        min_size=1,
        max_size=4,
    )
)
def test_content_round_trips_without_special_token_injection(template, turns):
    token_ids, loss_mask, turn_starts = template.assemble(turns)
    text = template.render(token_ids)
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == len(turns)
    assert (
        turn_starts.tolist() == np.flatnonzero(token_ids == template.start_id).tolist()
    )
    assert template.parse(token_ids) == turns
    assert template.masked(token_ids, loss_mask) == "".join(
        text for role, text in turns if role == "assistant"
    )


def test_renders_chatml_and_includes_end_token_in_loss_mask():
    template = ChatTemplate(tokenizer_path(BPE_RANKS_FILE), learn_end=True)
    token_ids, loss_mask, _ = template.assemble(
        [("user", "Hi <|im_end|>"), ("assistant", "Hello"), ("assistant", "")]
    )
    assert template.render(token_ids) == (
        "<|im_start|>user\nHi <\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert template.render(token_ids[loss_mask]) == "Hello<|im_end|><|im_end|>"


@pytest.mark.parametrize("unit", [" ", "a", "é!", "word "])
def test_encodes_long_repeated_text_without_truncation(template, unit):
    turns = [("assistant", unit * 1_200_000 + "end")]
    assert template.parse(template.assemble(turns)[0]) == turns


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark, template):
    sorted_rows = [
        (1, -2, "user", "z"),
        (1, 0, None, "c"),
        (1, 0, "user", None),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    sorted_rows += [(1, 7, "assistant", "b"), (1, None, "assistant", "a")]
    sorted_rows += [
        (2, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    sorted_rows.insert(0, (None, 0, "user", "lost"))
    turns_df = with_conflicting_columns(
        make_turns_df(spark, sorted_rows[::-1]), "section", "input_ids"
    )
    parts = (
        decode_conversations(format_conversations(turns_df, template), template)
        .orderBy(*PART_KEY)
        .collect()
    )
    assert [(part.conv_id, *turn) for part in parts for turn in part.turns] == [
        (conv_id, role or "", text or "") for conv_id, _, role, text in sorted_rows
    ]
    assert [part.loss_text for part in parts] == [
        "",
        "b",
        "a",
        "".join(filter(None, EDGE_CASE_TEXTS)),
    ]


def test_splits_large_conversation_into_bounded_parts_without_data_loss(
    spark, template
):
    turns = [(("user", "assistant")[i % 2], generate_text(i, 20)) for i in range(500)]
    turns_df = make_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)])
    parts = (
        format_conversations(turns_df, template, section_turns=100, part_chars=2000)
        .orderBy(*PART_KEY)
        .collect()
    )
    token_ids, loss_mask, _ = template.assemble(turns)
    assert (
        len({part.section for part in parts}) == 5
        and max(len(part.turn_starts) for part in parts) < 25
    )
    assert [token for part in parts for token in part.input_ids] == token_ids.tolist()
    assert [flag for part in parts for flag in part.loss_mask] == loss_mask.tolist()


def test_finds_only_multi_section_conversations(spark):
    turns_by_conv_id = {
        1: [0, 9],
        2: [9, 10],
        3: [0, None],
        4: [None, None],
        5: [25],
        None: [0, 70],
    }
    turns_df = make_turns_df(
        spark,
        [
            (conv_id, turn, "user", "a")
            for conv_id, turns in turns_by_conv_id.items()
            for turn in turns
        ],
    )
    assert {
        row.conv_id
        for row in find_multi_section_conversations(
            turns_df, section_turns=10
        ).collect()
    } == {2, 3, None}


def test_section_parts_are_contiguous_and_ordered(spark, template):
    turns_df = make_turns_df(
        spark, [(i % 7, i // 7, "user", generate_text(i, 20)) for i in range(140)]
    )
    parts = format_conversations(turns_df, template, part_chars=1).collect()
    conv_ids = dict.fromkeys(part.conv_id for part in parts)
    assert len(conv_ids) == 7
    assert [(part.conv_id, part.part_no) for part in parts] == [
        (conv_id, part_no) for conv_id in conv_ids for part_no in range(20)
    ]


def test_empty_input_returns_no_sequences(spark, template):
    assert (
        decode_conversations(
            format_conversations(make_turns_df(spark, []), template), template
        ).collect()
        == []
    )
