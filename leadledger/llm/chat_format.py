"""Formatting chats with typed content parts as marked-up training text.

A message is a list of parts: text, image, audio or document. The visitor writes text parts
with control characters escaped, and puts one placeholder for each attachment, in order.
What an attachment refers to, and how many tokens its placeholder expands to, is kept beside
the text. Only assistant messages are under the loss mask.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings. Each holds an unescaped ``|``, which no escaped text does.
TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
#: Tokens for each unit of an attachment: image tile, second of audio, document page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 768}
PART = "struct<type: string, text: string, ref: string, units: double>"


def escape(text: Column) -> Column:
    """``text`` (null: empty) with a backslash before each backslash and ``|``."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")),
                     F.lit("|"), F.lit("\\|"))


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_part(text: Column) -> Column:
    """A message of one text part."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), none.cast("string").alias("ref"),
                            none.cast("double").alias("units")))


def _visit(part: Column, unit_tokens: Mapping[str, int]) -> Column:
    """What one part writes, and the attachment it refers to."""
    tokens, placeholder = F.lit(None).cast("bigint"), escape(part["text"])
    for kind, per_unit in unit_tokens.items():
        here = part["type"] == kind
        tokens = F.when(here, F.ceil(F.coalesce(part["units"], F.lit(1.0)) * per_unit)).otherwise(tokens)
        placeholder = F.when(here, F.lit(f"<|{kind}|>")).otherwise(placeholder)
    attachment = F.when(tokens.isNotNull(), F.struct(
        part["type"].alias("type"), part["ref"].alias("ref"), tokens.alias("tokens")))
    return F.struct(placeholder.alias("written"), attachment.alias("attachment"))


def format_chats(messages: DataFrame, unit_tokens: Mapping[str, int] = UNIT_TOKENS,
                 trained_role: str = "assistant", id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", parts_col: str = "parts") -> DataFrame:
    """One row per conversation: ``id_col``, ``segments``, ``attachments`` and ``attachment_tokens``.

    ``messages`` has one row per turn; ``parts_col`` is an array of :data:`PART`. ``segments`` is the
    formatted text in pieces of ``text`` and ``trained`` (under the loss mask); joined they are
    the whole text, see :func:`formatted_text`. ``attachments`` lists type, reference and expanded
    tokens in the order of the placeholders.

    Turns are in order of ``turn_col``, null first; rows of the same turn follow role and parts,
    repeated rows stay. Null roles, texts and part lists are empty. Parts of unknown type are
    written as text. An empty table gives an empty one; other columns are not read. A
    conversation is one training text, so all its turns meet in one row.
    """
    visited = F.transform(F.coalesce(parts_col, F.array().cast(f"array<{PART}>")),
                          lambda part: _visit(part, unit_tokens))
    role = F.coalesce(role_col, F.lit(""))
    turns = messages.select(F.col(id_col), F.struct(
        F.col(turn_col).alias("turn"), role.alias("role"),
        F.array_join(F.transform(visited, lambda v: v["written"]), "").alias("body"),
        F.filter(F.transform(visited, lambda v: v["attachment"]), lambda a: a.isNotNull())
        .alias("attachments")).alias("_turn"))
    chats = turns.groupBy(id_col).agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    segments = F.flatten(F.transform("_turns", lambda t: F.array(
        piece(F.concat(F.lit(TURN), escape(t["role"]), F.lit(BODY)), F.lit(False)),
        piece(t["body"], t["role"] == trained_role),
        piece(F.lit(END), F.lit(False)))))
    attachments = F.flatten(F.transform("_turns", lambda t: t["attachments"]))
    return chats.select(id_col, segments.alias("segments"), attachments.alias("attachments")).select(
        "*", F.aggregate("attachments", F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"])
        .alias("attachment_tokens"))


def formatted_text(segments: Column) -> Column:
    """The whole formatted text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]),
                                             lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """Roles and texts read back from a formatted text, as an array of structs."""
    turns = F.slice(F.split(formatted, r"<\|turn\|>"), 2, 1 << 30)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(t, BODY, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, BODY, -1), END, 1)).alias("text")))


def chat_digests(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Turn count, lengths and digests of formatted chats, all read back from their text."""
    read = chats.select(id_col, "segments", "attachment_tokens", formatted_text(F.col("segments")).alias("_text"))
    read = read.select("*", read_turns(F.col("_text")).alias("_turns"),
                       trained_text(F.col("segments")).alias("_trained"))
    lines = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        id_col, F.size("_turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("_trained").cast("bigint").alias("loss_chars"),
        F.sha2("_trained", 256).alias("loss_sha256"),
        F.char_length("_text").cast("bigint").alias("formatted_chars"), "attachment_tokens")
