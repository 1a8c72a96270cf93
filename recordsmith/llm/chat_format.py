"""Chat formatting: one training example per reply, with all turns before it as context.

A turn is written as `<|start|>role<|text|>text<|end|>`. Inside roles and texts
`<|` becomes `<\\|`, and `<\\|` gets one more backslash, so no text can open or
close a turn and every text can be restored; all else stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
REPLY_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def restored(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def examples(conversations: DataFrame, reply_role: str = REPLY_ROLE) -> DataFrame:
    """(conv_id, turns, text, loss_start, loss_length, whole) for every reply.

    An example holds the first `turns` turns, the last of them a reply, whose text
    alone is trained on: `loss_length` characters after the first `loss_start`.
    Turns after the last reply follow in one more example without anything to
    train on, so the example marked `whole` always holds the full conversation.

    Turns are ordered by `turn`, then role and text, nulls first; repeated rows are
    repeated turns. Null roles and texts are empty. Rows without `conv_id` form one
    conversation. A conversation has to fit into a row, as its last example does.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("all"))
    written = grouped.select(
        "conv_id",
        F.transform("all", lambda t: F.concat(F.lit(START), escaped(t["role"]), F.lit(TEXT), escaped(t["text"]), F.lit(END))).alias("written"),
        F.transform("all", lambda t: F.when(t["role"] == reply_role, F.length(escaped(t["text"]))).otherwise(-1)).alias("replies"))
    ends = F.filter(F.transform("replies", lambda n, i: F.when(n >= 0, i + 1)), lambda i: i.isNotNull())
    one_each = written.withColumn("turns", F.explode(F.array_union(ends, F.array(F.size("replies")))))
    reply = F.element_at("replies", F.col("turns"))
    joined = one_each.select(
        "conv_id", "turns", F.array_join(F.slice("written", F.lit(1), F.col("turns")), "").alias("text"),
        F.greatest(reply, F.lit(0)).alias("loss_length"), (F.col("turns") == F.size("written")).alias("whole"))
    return joined.select(
        "conv_id", "turns", "text", (F.length("text") - len(END) - F.col("loss_length")).alias("loss_start"),
        "loss_length", "whole")


def trained_text() -> Column:
    """The text under the loss mask of a row of `examples`, as it was before formatting."""
    return restored(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_length")))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    turns = F.filter(F.split(text, r"<\|end\|>"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        restored(F.substring_index(F.substring(t, len(START) + 1, 2 ** 31 - 1), TEXT, 1)).alias("role"),
        restored(F.substring_index(t, TEXT, -1)).alias("text")))
