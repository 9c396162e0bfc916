r"""Chat transcripts as training text, with typed content parts, on column expressions only.

A conversation becomes one text: `<|turn|>role<|text|>content<|end|>` for each turn in
order. Content is a list of typed parts. Text parts are copied; image, audio and document
parts become the placeholders `<|image|>`, `<|audio|>` and `<|document|>`, in place, and
their references and expanded token counts are listed in the same order.

Strings in a text or role that would read as a control string (these markers, or those of
other common templates: <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>) are escaped by a
backslash after their first character. Where backslashes already stand there, one more is
added, so that removing one restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_CONTROL = r"(\||/?s>|/?SYS>>|/?INST\])"
ATTACHMENTS = ("image", "audio", "document")
IMAGE_PATCH = 28  # pixels to a side of one image token
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 1024
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def text_part(text: Column) -> Column:
    """A list of one text part, for messages that are plain text."""
    null = F.lit(None)
    fields = [F.lit("text"), text, null, null, null, null, null]
    return F.array(F.struct(*fields)).cast(f"array<{PART}>")


def _content(parts: Column) -> Column:
    """What stands in the transcript for a message's parts; an unknown kind is shown by its text.

    Texts that follow each other are escaped as one, as a control string may be split among them.
    """
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))

    def add(state: Column, part: Column) -> Column:
        placeholder = F.concat(state["done"], escape(state["text"]), F.lit("<|"), part["kind"], F.lit("|>"))
        attached = F.coalesce(part["kind"].isin(*ATTACHMENTS), F.lit(False))
        text = F.concat(state["text"], F.coalesce(part["text"], F.lit("")))
        return F.struct(
            F.when(attached, placeholder).otherwise(state["done"]).alias("done"), F.when(attached, "").otherwise(text).alias("text")
        )

    return F.aggregate(parts, start, add, lambda state: F.concat(state["done"], escape(state["text"])))


def _token_count(part: Column) -> Column:
    """Tokens that an attachment takes once expanded; 0 where its measures are missing."""
    patches = F.ceil(part["width"] / IMAGE_PATCH) * F.ceil(part["height"] / IMAGE_PATCH)
    count = (
        F.when(part["kind"] == "image", patches)
        .when(part["kind"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND))
        .when(part["kind"] == "document", part["pages"].cast("long") * DOCUMENT_TOKENS_PER_PAGE)
    )
    return F.coalesce(count, F.lit(0)).cast("long")


def format_chats(messages: DataFrame) -> DataFrame:
    """One row per conv_id: formatted, segments and attachments.

    messages: conv_id, turn, role and parts (an array of PART). segments cuts `formatted`
    into pieces and says of each whether the loss covers it: it covers what the assistant
    said, without markers. attachments lists kind, ref and n_tokens in the order of the
    placeholders.

    Null roles, texts and parts count as empty. Turns go by number, null first; rows that
    share a number go by role, then by content, and repeated rows are all kept. Rows with
    a null conv_id form one conversation. Other columns are ignored. A conversation is one
    value, so it must fit in a row.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(TURN), escape(role), F.lit(TEXT))
    attached = F.filter(parts, lambda p: p["kind"].isin(*ATTACHMENTS))
    turns = messages.select(
        "conv_id",
        F.struct(
            "turn",
            role.alias("role"),
            _content(parts).alias("content"),
            head.alias("head"),
            F.transform(
                attached, lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), _token_count(p).alias("n_tokens"))
            ).alias("attachments"),
        ).alias("turn"),
    )
    turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def pieces(turn: Column) -> Column:
        return F.array(
            F.struct(turn["head"].alias("text"), F.lit(False).alias("loss")),
            F.struct(turn["content"].alias("text"), (turn["role"] == "assistant").alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        )

    return turns.select(
        "conv_id",
        F.flatten(F.transform("turns", pieces)).alias("segments"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"),
    ).select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments", "attachments")


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted conversation, texts unescaped."""
    turns = F.split(F.substring(formatted, len(TURN) + 1, 2**31 - 1), r"<\|turn\|>")

    def read(turn: Column) -> Column:
        sides = F.split(turn, r"<\|text\|>")
        return F.struct(
            unescape(sides[0]).alias("role"),
            unescape(F.regexp_replace(sides[1], r"<\|end\|>$", "")).alias("text"),
        )

    return F.transform(turns, read)


def loss_text(segments: Column) -> Column:
    """All text that the loss covers, unescaped, with nothing in between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
