"""Chats as training text: turns between control strings, with the parts that the loss counts.

A turn is written ``<|im_start|>role``, a line feed, the text and ``<|im_end|>``.  Neighbouring
turns of one role share a message, in which ``<|im_next|>`` parts their texts.  Control strings
inside texts are escaped, so that a chat can be read back from its training text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>"


def escape_text(text: Column) -> Column:
    """``text`` with a backslash more in each ``<|``, ``<\\|``, ``<\\\\|`` and so on, so that no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escape_role(role: Column) -> Column:
    """``role`` on one line and without ``<|``."""
    return F.replace(F.replace(role, F.lit("<"), F.lit("<lt>")), F.lit("\n"), F.lit("<nl>"))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("<nl>"), F.lit("\n")), F.lit("<lt>"), F.lit("<"))


def format_chats(turns: DataFrame, trained: Sequence[str] = ("assistant",), id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``id_col``, formatted, segments: one row per conversation.

    ``formatted`` is the training text; ``segments`` holds the same text in pieces,
    array<struct<text, trained>>, where ``trained`` marks the texts of the roles in
    ``trained`` and nothing else.

    Turns stand in the order of ``turn_col``, null last; equal ones by role, then text.
    Repeated rows are repeated turns.  A null role or text counts as empty.  Rows with a
    null id form one conversation; other columns are ignored; an empty table gives no row.
    """
    order = F.col(turn_col)
    turn = F.struct(order.isNull().alias("last"), order.alias("at"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    chats = turns.groupBy(id_col).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    before = F.concat(F.array(F.get("turns", F.lit(-1))), "turns")  # null before the first turn

    def pieces(now: Column, before: Column) -> Column:
        opened = F.concat(F.lit(START), escape_role(now["role"]), F.lit("\n"))
        mark = F.when(before.isNull(), opened).when(before["role"] == now["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(f"{END}\n"), opened))
        return F.when(now.isNull(), F.array(_segment(F.lit(f"{END}\n"), F.lit(False)))).otherwise(
            F.array(_segment(mark, F.lit(False)), _segment(escape_text(now["text"]), now["role"].isin(*trained))))

    segments = F.flatten(F.zip_with("turns", before, pieces))
    return chats.select(id_col, segments.alias("segments")).select(id_col, F.array_join(F.transform("segments", lambda x: x["text"]), "").alias("formatted"), "segments")


def _segment(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def read_chat(formatted: Column) -> Column:
    """The turns of a training text made by ``format_chats``, as array<struct<role, text>>."""

    def turns(message: Column) -> Column:
        head = F.substring_index(message, "\n", 1)
        body = F.substring(message, F.length(head) + 2, F.length(message) - F.length(head) - 2 - len(END))
        return F.transform(F.split(body, r"<\|im_next\|>", -1), lambda x: F.struct(unescape_role(head).alias("role"), unescape_text(x).alias("text")))

    messages = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda _, place: place > 0)
    return F.flatten(F.transform(messages, turns))


def trained_text(segments: Column) -> Column:
    """All text that the loss counts, as it was before it was escaped."""
    return F.array_join(F.transform(F.filter(segments, lambda x: x["trained"]), lambda x: unescape_text(x["text"])), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: number and digest of the turns read back, length and digest of the trained text, length of the training text."""
    chats = format_chats(turns).select("conv_id", read_chat(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("trained"), F.length("formatted").alias("chars"))
    listed = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), F.col("chars").cast("long").alias("formatted_chars"))
