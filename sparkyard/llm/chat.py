r"""Chat conversations as training text with a loss mask.

Messages consist of typed parts: text, and image, audio or document parts that
refer to an attachment. Parts are flattened in order; an attachment leaves a
placeholder such as ``<image>`` and is recorded with the tokens it expands to.

A turn is written as ``### role: content</turn>`` and a line end. Backslashes
break up what could pass for a control string inside texts and roles:
``</turn>`` becomes ``<\/turn>`` and ``###`` becomes ``#\#\#``. A backslash itself
is doubled, so every text can be read back. The output keeps a conversation as segments, each inside or outside the
loss; joined, they are the formatted text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTACHMENTS = ("image", "audio", "document")
END = "</turn>\n"
PART = "struct<type: string, text: string, ref: string, tokens: int>"


def _escape(text: F.Column, more: str = "") -> F.Column:
    return F.regexp_replace(text, r"\\|(?<=<)[/a-z]|(?<=#)#" + more, r"\\$0")


def unescape(text: F.Column) -> F.Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_part(text: str | F.Column) -> F.Column:
    """A message of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(0).alias("tokens")))


def _flattened(parts: F.Column) -> F.Column:
    def flat(part: F.Column, i: F.Column) -> F.Column:
        text = F.coalesce(part["text"], F.lit(""))
        # A control string could also form where one text meets the next.
        text = F.when(i == 0, _escape(text)).otherwise(_escape(text, "|^[/a-z#]"))
        return F.when(part["type"].isin(*ATTACHMENTS), F.concat(F.lit("<"), part["type"], F.lit(">"))).otherwise(text)

    return F.array_join(F.transform(parts, flat), "")


def format_conversations(messages: DataFrame) -> DataFrame:
    """``conv_id, segments, attachments, attachment_tokens`` for each conversation.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of
    ``type, text, ref, tokens``); other columns are not read. Messages follow
    each other by ``turn``, ties by role and content; repeated rows are repeated
    turns. Null roles, texts and part lists are empty; parts of an unknown type
    count as text. A null ``conv_id`` is one conversation. ``segments`` holds
    ``text, loss``; assistants' contents are inside the loss.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    role = F.coalesce("role", F.lit(""))
    header = F.concat(F.lit("### "), F.replace(_escape(role), F.lit(":"), F.lit("\\:")), F.lit(": "))
    turns = messages.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", role.alias("role"), _flattened(parts).alias("content"), header.alias("header"),
                 F.transform(F.filter(parts, lambda p: p["type"].isin(*ATTACHMENTS)),
                             lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"),
                                                F.coalesce(p["tokens"], F.lit(0)).alias("tokens"))).alias("attachments"),
                 ).alias("t"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(t["header"].alias("text"), F.lit(False).alias("loss")),
        F.struct(t["content"].alias("text"), (t["role"] == "assistant").alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    attachments = F.flatten(F.col("turns.attachments"))
    return whole.select("conv_id", segments.alias("segments"), attachments.alias("attachments")).withColumn(
        "attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda s, a: s + a["tokens"]))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``conv_id, turns, loss_text, formatted`` read from formatted segments:
    ``turns`` holds each turn's ``role, text`` and ``loss_text`` everything under
    the loss, both as they were before escaping."""
    text = F.array_join("segments.text", "")
    pieces = F.filter(F.split("formatted", END, -1), lambda p: p != "")
    pattern = r"(?s)^### ((?:[^\\:]|\\.)*+): (.*)$"
    return formatted.select("conv_id", "segments", text.alias("formatted")).select(
        "conv_id", "formatted",
        F.transform(pieces, lambda p: F.struct(
            unescape(F.regexp_extract(p, pattern, 1)).alias("role"),
            unescape(F.regexp_extract(p, pattern, 2)).alias("text"))).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("loss_text"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what :func:`read_conversations` finds."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_conversations(formatted).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
