"""Formatting conversations as training text, with Spark expressions only.

The template puts each role's words between control strings:

    <|begin|>user<|text|>Hello<|end|>
    <|begin|>assistant<|text|>Hi<|next|>How can I help?<|end|>

Adjacent turns of one role share a block and are parted by ``<|next|>``.
Control strings start with ``<|``.  Where a text or role has a less-than sign,
backslashes and a bar, one more backslash is put in, so it cannot be taken for
a control string, and removing one gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, TEXT, NEXT, END = "<|begin|>", "<|text|>", "<|next|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _literally(mark: str) -> str:
    return mark.replace("|", r"\|")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, segments``.

    ``turns`` has ``conv_id, turn, role, text``.  Turns are ordered by number,
    then role and text; null numbers come first, null roles and texts count as
    empty, and repeated rows stay.  Rows without ``conv_id`` form one
    conversation.  Other columns are ignored.

    ``segments`` cuts ``formatted`` into pieces with a ``loss`` flag: true for
    the texts of ``trained_role``, false for all else, control strings included.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce(F.col("role").cast("string"), empty).alias("role"),
                    F.coalesce(F.col("text").cast("string"), empty).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def role_at(i: Column) -> Column:
        return F.get("turns", i)["role"]

    def pieces(t: Column, i: Column) -> Column:
        follows = F.coalesce(role_at(i - 1) == t["role"], F.lit(False))
        goes_on = F.coalesce(role_at(i + 1) == t["role"], F.lit(False))
        before = F.when(follows, NEXT).otherwise(F.concat(F.lit(BEGIN), escaped(t["role"]), F.lit(TEXT)))
        after = F.when(goes_on, "").otherwise(END + "\n")
        return F.array(F.struct(before.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escaped(t["text"]).alias("text"), (t["role"] == trained_role).alias("loss")),
                       F.struct(after.alias("text"), F.lit(False).alias("loss")))

    cut = sorted_turns.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
    return cut.select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The turns in ``formatted`` texts, as an array of ``role, text`` in order.

    Adds ``turns``; blocks of several turns are taken apart again.
    """
    def turns_of(block: Column) -> Column:
        role = F.substring_index(block, TEXT, 1)
        body = F.substring_index(F.substring_index(block, TEXT, -1), END, 1)
        return F.transform(F.split(body, _literally(NEXT), -1),
                           lambda t: F.struct(unescaped(role).alias("role"), unescaped(t).alias("text")))

    blocks = F.split("formatted", _literally(BEGIN), -1)
    return formatted.withColumn("turns", F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), turns_of)))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and sum up what can be read back from the result.

    Returns ``conv_id, n_turns, turns_sha256`` (role, line feed, text, line feed
    of each turn), ``loss_chars, loss_sha256`` (all text that counts for the
    loss, without escapes) and ``formatted_chars``.
    """
    read = read_conversations(format_conversations(turns))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
