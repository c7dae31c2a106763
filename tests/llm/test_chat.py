"""Test chat training example generation. All conversation turns are synthetic."""

import hashlib
import itertools

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from featureloom.llm.chat import (
    audit_examples,
    expand_replies,
    parse_turns,
    trainable_text,
)
from featureloom.llm.queries import chat_examples
from tests.llm.support import uses_only_native_operators, table
from tests.support import get_physical_plan, collect_sorted_rows, stored

SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_reply_yields_example_with_full_history_and_loss_on_reply_only(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi 🙂"),
        ("assistant", "Hello"),
        ("user", "a < b?"),
        ("assistant", "Yes"),
    ]
    rows = [
        (1, index, *turn) for index, turn in enumerate([*turns, ("user", "Thanks")])
    ]
    first, second = (
        expand_replies(table(spark, rows[::-1], SCHEMA)).orderBy("n_turns").collect()
    )
    assert first.text == "".join(
        f"<turn><role>{role}</role>{text}</turn>\n" for role, text in turns[:3]
    )
    assert (
        second.text.startswith(first.text)
        and (first.n_turns, second.n_turns) == (3, 5)
        and not second.is_whole
    )
    assert [
        example.text[example.loss_start : example.loss_end]
        for example in (first, second)
    ] == ["Hello", "Yes"]


def test_control_strings_cannot_inject_turns(spark):
    fragments = ["<", "\\", "/", "turn>", "role>", "</turn>\n", "<turn><role>"]
    texts = [
        "".join(parts)
        for length in range(5)
        for parts in itertools.product(fragments, repeat=length)
    ]
    rows = [
        row
        for conv_id, text in enumerate(texts)
        for row in [(conv_id, 0, text, text), (conv_id, 1, "assistant", text)]
    ]
    examples_df = expand_replies(table(spark, rows, SCHEMA))
    parsed = examples_df.select(
        "conv_id", parse_turns(col("text")), trainable_text()
    ).collect()
    assert sorted(parsed) == [
        (n, [(text, text), ("assistant", text)], text) for n, text in enumerate(texts)
    ]


def test_edge_case_conversations_round_trip(spark):
    long_text = "é" * 1_000_000
    ordered_turns = {
        1: [
            (0, None, "who"),
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, "assistant", "b"),
            (None, "user", None),
        ],
        2: [(5, "user", "nobody answers")],
        3: [(0, "assistant", None), (1, "assistant", long_text)],
        4: [(turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(600)],
        None: [(0, "assistant", "no id")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in ordered_turns.items() for turn in turns
    ]
    actual = audit_examples(
        expand_replies(table(spark, rows[::-1], SCHEMA), keep_unanswered=True)
    ).collect()
    assert len(actual) == len(ordered_turns)
    for row in actual:
        turns = [
            (role or "", text or "") for _, role, text in ordered_turns[row.conv_id]
        ]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert row[1:5] == (
            len(turns),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )
    assert collect_sorted_rows(expand_replies(table(spark, [], SCHEMA))) == []


def test_conversation_over_max_chars_raises_instead_of_truncating(spark):
    turns_df = table(
        spark, [(7, turn, "assistant", "reply") for turn in range(10)], SCHEMA
    )
    with pytest.raises(
        SparkRuntimeException, match="conversation 7 has more than 300 characters"
    ):
        expand_replies(turns_df, max_chars=300).collect()


def test_chat_examples_uses_one_shuffle_and_no_python_udfs(spark, tiny_data):
    examples_df = chat_examples(spark, tiny_data)
    assert (
        uses_only_native_operators(examples_df)
        and get_physical_plan(audit_examples(examples_df)).count("Exchange") == 1
    )
    assert (
        examples_df.count()
        == (stored(tiny_data, "conversations.parquet")["role"] == "assistant").sum()
    )
