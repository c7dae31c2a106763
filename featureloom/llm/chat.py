"""Chat formatting by prefix-target expansion, in built-in expressions only.

A turn is written ``<turn><role>user</role>Hello</turn>`` and ends its line. Where a role or a text holds
one of these four tags, a backslash goes in after the ``<``, as it does where the tag already has
backslashes there. So no content can forge a turn, all other text is untouched, and reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    format_string,
    inline,
    left,
    length,
    lit,
    raise_error,
    regexp_replace,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from featureloom.functions.values import named

TURN_START = "<turn><role>"
ROLE_END = "</role>"
TURN_END = "</turn>\n"
TAG_NAME_LOOKAHEAD = r"(?=\\*+/?(?:turn|role)>)"


def escape(text: Column) -> Column:
    """Defuse the template's tags in ``text``."""
    return regexp_replace(text, "<" + TAG_NAME_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return regexp_replace(text, r"<\\" + TAG_NAME_LOOKAHEAD, "<")


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``(role, text)`` with their original contents."""

    def parsed(turn: Column) -> Column:
        role = substr(substring_index(turn, ROLE_END, 1), lit(len(TURN_START) + 1))
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(turn, ROLE_END, -1)).alias("text"),
        )

    return transform(array_remove(split(formatted, TURN_END), ""), parsed)


def trainable_text() -> Column:
    """The original text under an example's loss mask."""
    return unescape(
        substr("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def expand_replies(
    turns: DataFrame,
    *,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    max_chars: int = 1 << 27,
    conversation_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One example for each turn of ``target_role``: all earlier turns as context, then that reply.

    Returns ``conv_id``, ``n_turns``, ``text``, the mask ``loss_start`` to ``loss_end`` (code points from 0,
    end exclusive), which covers the reply's text alone, and ``is_whole``, true if the example ends its
    conversation. With ``keep_unanswered``, a conversation that doesn't end in a reply gives one more
    example with an empty mask, so that every turn is in the output.

    A null role or text is empty. Turns without a number come last, ties go by role and text, and a
    repeated row is a repeated turn. Rows without a conversation id form one conversation. Other
    columns are ignored, and no rows give no examples.

    The turns are shuffled once, and examples are cut one at a time. An example is one string, so its
    conversation has to fit in a task. One of more than ``max_chars`` is an error, raised while its turns
    still stream by; nothing is ever truncated.
    """
    rows = turns.select(
        named(conversation_col).alias("conv_id"),
        named(order_col).alias("turn"),
        coalesce(named(role_col), lit("")).alias("role"),
        coalesce(named(text_col), lit("")).alias("text"),
    )
    body = escape(col("text"))
    rendered = concat(
        lit(TURN_START), escape(col("role")), lit(ROLE_END), body, lit(TURN_END)
    )
    in_order = Window.partitionBy("conv_id").orderBy(
        col("turn").asc_nulls_last(), "role", "text"
    )
    stop = F.sum(length(rendered)).over(
        in_order.rowsBetween(Window.unboundedPreceding, 0)
    )
    complaint = format_string(
        f"conversation %s has more than {max_chars} characters", col("conv_id")
    )
    placed = rows.select(
        "conv_id",
        rendered.alias("rendered"),
        (col("role") == target_role).alias("is_reply"),
        when(col("role") == target_role, length(body)).otherwise(0).alias("trainable"),
        row_number().over(in_order).cast("long").alias("n_turns"),
        stop.alias("stop"),
    ).withColumn(
        "stop",
        when(col("stop") <= max_chars, col("stop")).otherwise(raise_error(complaint)),
    )
    conversations = placed.groupBy("conv_id").agg(
        array_join(
            sort_array(collect_list(struct("n_turns", "rendered")))["rendered"], ""
        ).alias("whole"),
        collect_list(struct("n_turns", "stop", "trainable", "is_reply")).alias("marks"),
        count("*").alias("all_turns"),
    )
    is_whole = col("n_turns") == col("all_turns")
    loss_end = col("stop") - len(TURN_END)
    return (
        conversations.select("conv_id", "whole", "all_turns", inline("marks"))
        .where(col("is_reply") | (is_whole & lit(keep_unanswered)))
        .select(
            "conv_id",
            "n_turns",
            left("whole", col("stop").cast("int")).alias("text"),
            (loss_end - col("trainable")).cast("int").alias("loss_start"),
            loss_end.cast("int").alias("loss_end"),
            is_whole.alias("is_whole"),
        )
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Read examples made with ``keep_unanswered`` back, into one row of counts and digests per conversation.

    ``turns_sha256`` covers each turn's role and text, a line break after each. ``loss_sha256`` and
    ``loss_chars`` cover all text under the masks, in order. ``formatted_chars`` sums all examples.
    """
    turns = when(col("is_whole"), parse_turns(col("text")))
    read = examples.select(
        "conv_id",
        turns.alias("turns"),
        struct("n_turns", trainable_text().alias("text")).alias("loss"),
        length("text").alias("chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss = array_join(sort_array(collect_list("loss"))["text"], "")
    return read.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        length(loss).cast("long").alias("loss_chars"),
        sha2(loss, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
