r"""Conversations as training text, with a loss mask, by Spark expressions alone.

    <|turn|>user<|text|>Hello<|end|><|turn|>assistant<|text|>Hi<|next|>How are you?<|end|>

Adjacent turns of one role are merged into one block and stay apart by
``<|next|>``.  Control strings of this and other common templates that stand in a
role or a text get a backslash after their first character, and backslashes are
doubled, so that the conversation can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
#: Where a control string begins: <| <s> </s> <<SYS>> <</SYS>> [INST] [/INST].
_CONTROL = r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$0\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_runs``.

    ``loss_runs`` holds a ``skip`` and a ``take`` for each turn: so many
    characters to pass over, then so many to learn from.  Only texts of the
    assistant are learned, without the marks around them.

    Turns go by number, then role and text; null numbers come first.  Null roles
    and texts count as empty, repeated rows as turns of their own.  Other
    columns are ignored.
    """
    turns = F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn"),
        F.coalesce(F.col("role"), F.lit("")).alias("role"), F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )))
    rows = conversations.groupBy("conv_id").agg(turns.alias("t"))

    def marked(turn: Column, i: Column) -> Column:
        new = (i == 0) | ~F.get("t", i - 1)["role"].eqNullSafe(turn["role"])
        last = ~F.get("t", i + 1)["role"].eqNullSafe(turn["role"])
        return F.struct(
            F.when(new, F.concat(F.lit(TURN), escaped(turn["role"]), F.lit(TEXT))).otherwise(NEXT).alias("before"),
            escaped(turn["text"]).alias("text"),
            F.when(last, F.lit(END)).otherwise("").alias("after"),
            (turn["role"] == LEARNED_ROLE).alias("learned"),
        )

    pieces = rows.select("conv_id", F.transform("t", marked).alias("p"))

    def run(p: Column, i: Column) -> Column:
        passed = F.coalesce(F.length(F.get("p", i - 1)["after"]), F.lit(0)) + F.length(p["before"])
        size = F.length(p["text"])
        return F.struct((passed + F.when(p["learned"], 0).otherwise(size)).alias("skip"), F.when(p["learned"], size).otherwise(0).alias("take"))

    return pieces.select(
        "conv_id",
        F.array_join(F.transform("p", lambda p: F.concat(p["before"], p["text"], p["after"])), "").alias("formatted"),
        F.transform("p", run).alias("loss_runs"),
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What the formatted text says: ``turns`` (role and text) and ``learned``, the texts under the loss mask."""
    blocks = F.slice(F.split("formatted", r"<\|end\|>"), 1, F.size(F.split("formatted", r"<\|end\|>")) - 1)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, TEXT, 1)
        texts = F.split(F.substring_index(block, TEXT, -1), r"<\|next\|>")
        return F.transform(texts, lambda t: F.struct(unescaped(F.replace(role, F.lit(TURN), F.lit(""))).alias("role"), unescaped(t).alias("text")))

    walked = F.aggregate(
        "loss_runs", F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("texts")),
        lambda a, r: F.struct(
            (a["at"] + r["skip"] + r["take"]).alias("at"),
            F.when(r["take"] > 0, F.array_append(a["texts"], F.substring(F.col("formatted"), a["at"] + r["skip"], r["take"]))).otherwise(a["texts"]).alias("texts"),
        ),
    )
    return formatted.select(
        "conv_id", "formatted", F.flatten(F.transform(blocks, turns)).alias("turns"), F.transform(walked["texts"], unescaped).alias("learned")
    )
