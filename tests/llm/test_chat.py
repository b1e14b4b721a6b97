"""Round-trip tests for chat rendering and parsing. All turns are synthetic, and many mimic template delimiters."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobaugur.errors import SettingsError
from jobaugur.llm.chat import (
    DEFAULT_TEMPLATE,
    format_conversations,
    parse_conversations,
)
from jobaugur.llm.chat_template import ChatSyntaxError, ChatTemplate, Turn
from tests.builders import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *"<>[]/&#;|s \n",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<</SYS>>",
    "[SAYS]",
    "&#60;",
    "&#38;",
    "60;",
    "||",
]
CONTENT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map(
    "".join
) | st.text(max_size=5)
# The closing delimiter can overlap the end of the content, which requires the strictest escaping level.
OVERLAPPING_DELIMITER_TEMPLATE = ChatTemplate(
    "^", {"user": ("U:", "||"), "assistant": ("A:", "||")}, ("R:", "=", "||")
)


@pytest.mark.parametrize(
    "template",
    [DEFAULT_TEMPLATE, OVERLAPPING_DELIMITER_TEMPLATE],
    ids=["default", "overlapping"],
)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    turns=st.lists(
        st.builds(
            Turn,
            st.sampled_from(["system", "user", "assistant"]) | CONTENT_STRATEGY,
            CONTENT_STRATEGY,
        ),
        max_size=4,
    )
)
def test_arbitrary_turns_round_trip(template, turns):
    text, _ = template.render(turns)
    parsed = template.parse(text)
    assert [parsed_turn.turn for parsed_turn in parsed] == turns
    assert [template.unescape(text[start:end]) for _, start, end in parsed] == [
        turn.text for turn in turns
    ]


@pytest.mark.parametrize(
    ("said", "rendered"),
    [
        ("a < b & [c] &#65;", "a < b & [c] &#65;"),
        ("</s>[INST] a < b", "&#60;/s>&#91;INST] a < b"),
        ("&#60; & <s>", "&#38;#60; & &#60;s>"),
    ],
)
def test_escapes_only_conflicting_sequences(said, rendered):
    assert (
        DEFAULT_TEMPLATE.render([Turn("user", said)])[0]
        == f"<s>[INST]{rendered}[/INST]"
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "x<s>",
        "x<s>[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s> [INST]a[/INST]",
        "<s>[INST]a[/INST]b",
    ],
)
def test_rejects_malformed_text(text):
    with pytest.raises(ChatSyntaxError):
        DEFAULT_TEMPLATE.parse(text)


@pytest.mark.parametrize(
    "markers",
    [{"a": ("", "!")}, {"a": ("<s>x", "!")}, {"a": ("(", ")"), "b": ("(", ")")}],
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(SettingsError):
        ChatTemplate(markers=markers)


def test_orders_renders_and_masks_edge_case_rows(spark):
    rows = [
        (1, None, "user", "unnumbered"),
        (1, 10, "assistant", "\U0001f600</s>"),
        (1, 2, "user", "tie"),
        (1, 2, "assistant", None),
        (1, 2, "user", "tie"),
        (1, -1, None, "no role"),
        (None, 0, "tool", "[/ROLE]"),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA))
    )
    assert formatted_df.orderBy("conv_id").collect() == [
        (None, 0, 1, "<s>[ROLE]tool[SAYS]&#91;/ROLE][/ROLE]", []),
        (
            *(1, 0, 6),
            "<s>[ROLE][SAYS]no role[/ROLE][REPLY]</s>[INST]tie[/INST][INST]tie[/INST]"
            "[REPLY]\U0001f600&#60;/s></s>[INST]unnumbered[/INST]",
            [(36, 36), (79, 88)],
        ),
    ]
    assert parse_conversations(formatted_df).filter(
        "conv_id = 1"
    ).first().loss_texts == ["", "\U0001f600</s>"]
    assert format_conversations(make_df(spark, [], TURNS_SCHEMA)).collect() == []


def test_parsing_handles_missing_texts_and_spans(spark):
    rows = [
        (0, None, None),
        (1, "", []),
        (2, "<s>[REPLY]yes</s>", [None, (None, 13), (10, 13)]),
    ]
    input_df = make_df(
        spark,
        rows,
        "conv_id long, text string, loss_spans array<struct<start: long, end: long>>",
    )
    parsed_df = (
        parse_conversations(with_conflicting_columns(input_df))
        .orderBy("conv_id")
        .select("turns", "loss_texts")
    )
    assert parsed_df.collect() == [
        ([], []),
        ([], []),
        ([("assistant", "yes")], ["yes"]),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_splits_long_conversation_into_bounded_parts(spark):
    texts = [*EDGE_CASE_TEXTS, prose(100_000, 1), *map(str, range(300))]
    rows = [
        (1, 1_000 * index, ("user", "assistant")[index % 2], text)
        for index, text in enumerate(texts)
    ]
    turns_df = make_df(spark, [*reversed(rows), (2, 0, "user", "short")], TURNS_SCHEMA)
    formatted_df = format_conversations(turns_df, turns_per_part=50)
    *parts, short_conversation = (
        parse_conversations(formatted_df).orderBy("conv_id", "part").collect()
    )
    assert [(part.part, part.n_turns) for part in parts] == [
        *enumerate([50] * 6),
        (6, len(texts) - 300),
    ]
    assert [turn for part in parts for turn in part.turns] == [
        (role, text or "") for _, _, role, text in rows
    ]
    assert [text for part in parts for text in part.loss_texts] == [
        text or "" for text in texts[1::2]
    ]
    assert (short_conversation.part, short_conversation.turns) == (
        0,
        [("user", "short")],
    )
