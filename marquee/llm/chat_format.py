"""Conversations as training text: every assistant turn becomes an example of its own.

An example holds all turns up to the reply and marks only that reply as
trainable. Turns are delimited by control strings; where a text contains one,
it is escaped, and ``unescape`` restores the text exactly. Everything runs as
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """Double every backslash, then break up ``<|``, so that no control string is left."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Inverse of ``escape``: only a single backslash between ``<`` and ``|`` was put in."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def prefix_target_examples(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role",
                           text_col: str = "text", target_role: str = "assistant") -> DataFrame:
    """``(id_col, n_turns, text, loss_start, loss_end)``: one row per turn of ``target_role``.

    ``text`` holds the first ``n_turns`` turns; characters from ``loss_start``
    up to ``loss_end`` (counted from 0) are trainable. Turns after the last
    reply form one more row with an empty span, so nothing is lost.

    Turns go by ``order_col``, nulls first; ties go by role, then text. Null
    roles and texts are empty; turns with a null id form one conversation.
    """
    turn = F.struct(F.col(order_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    talks = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    parts = F.transform("turns", lambda t: F.concat(F.lit(ROLE), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END)))
    wanted = F.filter(F.sequence(F.lit(1), F.size("turns")),
                      lambda k: (F.element_at("turns", k)["role"] == target_role) | (k == F.size("turns")))
    # One position per row first: a long conversation then never holds all its examples at once.
    rows = talks.select("id", "turns", parts.alias("parts"), wanted.alias("wanted")).select("id", "turns", "parts", F.explode("wanted").alias("k"))
    last = F.element_at("turns", F.col("k"))
    rows = rows.select("id", F.col("k").alias("n_turns"), F.array_join(F.slice("parts", 1, F.col("k")), "").alias("text"),
                       F.when(last["role"] == target_role, F.length(escape(last["text"]))).alias("trained"))
    stop = F.length("text") - len(END)
    return rows.select(F.col("id").alias(id_col), "n_turns", "text", F.when(F.col("trained").isNotNull(), stop - F.col("trained")).otherwise(0).alias("loss_start"),
                       F.when(F.col("trained").isNotNull(), stop).otherwise(0).alias("loss_end"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of ``(role, text)``, unescaped."""
    turns = F.filter(F.split(text, r"<\|end\|>"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(ROLE) + 1, 1 << 30), TEXT, 1)).alias("role"),
        unescape(F.substring_index(t, TEXT, -1)).alias("text")))


def read_loss(text: Column, start: Column, end: Column) -> Column:
    """The trainable text of an example, unescaped."""
    return unescape(F.substring(text, start + 1, end - start))


def conversation_digests(examples: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Read examples back: per conversation its turns and its trainable text as counts and SHA-256 digests."""
    loss = F.struct("n_turns", read_loss(F.col("text"), F.col("loss_start"), F.col("loss_end")).alias("text"))
    talks = examples.groupBy(id_col).agg(F.max_by("text", "n_turns").alias("whole"), F.sort_array(F.collect_list(loss)).alias("losses"),
                                         F.sum(F.length("text").cast("long")).alias("formatted_chars"), F.count("*").alias("n_examples"))
    talks = talks.select(id_col, read_turns(F.col("whole")).alias("turns"), F.array_join("losses.text", "").alias("loss"), "formatted_chars", "n_examples")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return talks.select(id_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars", "n_examples")
