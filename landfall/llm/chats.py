"""Conversations as training examples, one for each reply of the assistant.

An example has all turns before the reply as context, ``prompt``, and only the
``reply`` is trained on.  Contexts of a conversation begin alike, so the text of
its examples grows with the square of its replies.

A turn reads ``<turn ROLE>``, a line end, its text, and ``</turn>`` with a line end.
Where a text itself says ``<turn`` or ``</turn``, a backslash goes in after the ``<``, and
one more if there are some already, so that removing one gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</turn>\n"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    """``text`` without anything that could be taken for the start or end of a turn."""
    return F.regexp_replace(text, r"<(\\*+/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undoes :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+/?turn)", r"<$1")


def turn_start(role: Column) -> Column:
    return F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">\n"))


def format_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                    text_col: str = "text") -> DataFrame:
    """One row per reply: conv_id, example (from 0), prompt (everything said before), reply.

    Turns stand in the order of their number, nulls first, and those that repeat it by role and
    text.  A null text or role counts as empty.  The last row of a conversation has no reply, and
    all of its turns as prompt.  A null conversation id is a
    conversation like any other; an empty table gives an empty result.
    """
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    is_reply = F.col("role") == ASSISTANT
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    numbered = rows.withColumn("example", F.coalesce(F.count_if(is_reply).over(before), F.lit(0)))
    # What each example adds to the one before it; the end of a reply's turn comes first.
    whole = F.concat(turn_start(F.col("role")), escape(F.col("text")), F.lit(TURN_END))
    parts = F.when(is_reply, F.array(
        F.struct("example", F.lit(1).alias("place"), "turn", "role", "text", turn_start(F.col("role")).alias("prompt"),
                 escape(F.col("text")).alias("reply")),
        F.struct((F.col("example") + 1).alias("example"), F.lit(-1).alias("place"), "turn", "role", "text",
                 F.lit(TURN_END).alias("prompt"), F.lit(None).cast("string").alias("reply")))).otherwise(F.array(
        F.struct("example", F.lit(0).alias("place"), "turn", "role", "text", whole.alias("prompt"),
                 F.lit(None).cast("string").alias("reply"))))
    in_order = F.sort_array(F.collect_list(F.struct("place", "turn", "role", "text", "prompt")))
    added = (numbered.select("conv_id", F.inline(parts)).groupBy("conv_id", "example")
             .agg(F.array_join(F.transform(in_order, lambda part: part["prompt"]), "").alias("added"),
                  F.max("reply").alias("reply")))
    earlier = Window.partitionBy("conv_id").orderBy("example").rowsBetween(Window.unboundedPreceding, -1)
    said = F.collect_list(F.concat("added", F.coalesce("reply", F.lit("")))).over(earlier)
    return added.select("conv_id", "example", F.concat(F.array_join(said, ""), "added").alias("prompt"), "reply")


def with_context(examples: DataFrame) -> DataFrame:
    """The examples to train on, those with a reply: conv_id, example, context, reply."""
    return examples.where("reply is not null").select("conv_id", "example", F.col("prompt").alias("context"), "reply")


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted conversation, as an array of role and text."""
    turns = F.split(formatted, TURN_END)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda turn: F.struct(
        F.url_decode(F.regexp_extract(turn, "^<turn ([^>]*)>", 1)).alias("role"),
        unescape(F.regexp_replace(turn, "^<turn [^>]*>\n", "")).alias("text")))


def digest_examples(examples: DataFrame) -> DataFrame:
    """What each conversation's examples say, read back from them.

    Columns: conv_id, n_turns, turns_sha256 (of role, line end, text and line end of every
    turn), loss_chars and loss_sha256 (of all replies, one after the other), formatted_chars (of all
    turns, each once).
    """
    whole = F.max(F.when(F.col("reply").isNull(), F.col("prompt"))).alias("formatted")
    joined = examples.groupBy("conv_id").agg(whole, F.sort_array(F.collect_list(F.struct("example", "reply"))).alias("all"))
    trained = F.array_join(F.transform("all", lambda e: unescape(e["reply"])), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (joined.select("conv_id", "formatted", trained.alias("trained"))
            .select("conv_id", read_turns(F.col("formatted")).alias("turns"), "trained",
                    F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"),
                    F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"), "formatted_chars"))
