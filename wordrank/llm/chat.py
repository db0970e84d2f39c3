r"""Chat formatting: one training text per conversation, which a fixed parser reads back exactly.

A turn is written as ``<|im_start|>role\ntext<|im_end|>\n``. Each turn is first
written with its text unchanged and parsed again. Where the parser doesn't
return the same turn, because the text holds a control string or what looks
like an escaped one, the text is escaped: every ``<|`` with any number of
backslashes inside gets one backslash more, and the parser takes one away.
Roles are URL-encoded, which leaves ordinary names as they are.

All of it is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def write_turn(role: Column, body: Column) -> Column:
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"), body, F.lit(END + "\n"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text as ``array<struct<role, text>>``."""

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        body = F.substring_index(F.substring(part, F.length(head) + 2, F.length(part)), END, 1)
        return F.struct(F.try_url_decode(head).alias("role"), unescape(body).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def format_chats(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """``[conv_id, formatted, loss_spans, round_trip]`` from ``[conv_id, turn, role, text]``.

    ``loss_spans`` are the ``[start, length]`` of the texts to learn from, those
    of ``learn_role``, in code points of ``formatted``; ``round_trip`` tells that
    the parser gives back all the turns. Turns are ordered by ``turn``, then by
    role and text, nulls first. Null roles and texts count as empty, repeated
    rows are all kept, rows without ``conv_id`` form one conversation, and no
    rows give no rows. Other columns are ignored. A conversation is one text,
    so its turns meet in one task; a text can't be split.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    same = F.array(F.struct("role", "text")) == parse_turns(write_turn(F.col("role"), F.col("text")))
    rows = rows.withColumn("body", F.when(same, F.col("text")).otherwise(escape(F.col("text"))))
    rows = rows.withColumn("written", write_turn(F.col("role"), F.col("body")))
    rows = rows.withColumn("start", F.coalesce(F.sum(F.length("written")).over(order), F.lit(0)))
    turn = F.struct("start", "role", "text", "body", "written")
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    chats = chats.withColumn("formatted", F.array_join(F.col("turns.written"), ""))
    head = len(START) + 1

    def span(t: Column) -> Column:
        start = t["start"] + head + F.length(F.url_encode(t["role"]))
        return F.struct(start.alias("start"), F.length(t["body"]).cast("long").alias("length"))

    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return chats.select(
        "conv_id",
        "formatted",
        F.transform(F.filter("turns", lambda t: t["role"] == learn_role), span).alias("loss_spans"),
        (source == parse_turns(F.col("formatted"))).alias("round_trip"),
    )


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, read from the formatted text and unescaped."""
    texts = F.transform(
        loss_spans,
        lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))),
    )
    return F.array_join(texts, "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """What every formatted conversation holds, read back from the text: counts and SHA-256 digests.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn;
    ``loss_sha256`` the text under the loss mask.
    """
    chats = format_chats(turns).withColumn("parsed", parse_turns(F.col("formatted")))
    listed = F.transform("parsed", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    chats = chats.withColumn("loss", loss_text(F.col("formatted"), F.col("loss_spans")))
    return chats.select(
        "conv_id",
        F.size("parsed").cast("long").alias("n_turns"),
        F.sha2(F.array_join(listed, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "round_trip",
    )
