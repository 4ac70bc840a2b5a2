"""Format conversations with typed content parts into one training text each.

A turn's content is a list of parts: text, or an image, audio clip or document.
Texts are escaped and set down in order; every other part leaves a placeholder
in its place and is recorded as an attachment with the number of tokens it
expands to. All work is in DataFrame expressions.

    <|turn|>user<|says|>What is this?<|image|><|end|>

Strings that could be taken for control marks are escaped inside texts and
roles with one more backslash after their first character, so reading back is
exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewatch.llm.shared import starts_of

TURN, SAYS, END, TEXT = "<|turn|>", "<|says|>", "<|end|>", "<|text|>"
#: Kinds of parts other than text; an unknown kind is a document.
IMAGE, AUDIO, DOCUMENT = "image", "audio", "document"
PARTS = "array<struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>>"

#: How parts expand: an image patch's side in pixels, tokens a second and a page.
PATCH_PIXELS = 28
SECOND_TOKENS = 25
PAGE_TOKENS = 1024

#: What follows the first character of a control mark of this or other common templates.
MARK = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)" + MARK, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + MARK, "$1")


def text_part(text: Column) -> Column:
    """A content list with one text part."""
    nothing = F.lit(None)
    return F.array(F.struct(F.lit("text"), text, *[nothing] * 5)).cast(PARTS)


def is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def media_kind(part: Column) -> Column:
    return F.when(part["kind"].isin(IMAGE, AUDIO), part["kind"]).otherwise(DOCUMENT)


def expanded_tokens(part: Column) -> Column:
    """Tokens an attachment takes in place of its placeholder, one at least."""

    def patches(side: str) -> Column:
        return F.ceil(F.coalesce(part[side], F.lit(1)) / PATCH_PIXELS)

    tokens = (
        F.when(part["kind"] == IMAGE, patches("width") * patches("height"))
        .when(part["kind"] == AUDIO, F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * SECOND_TOKENS))
        .otherwise(F.coalesce(part["pages"], F.lit(1)) * PAGE_TOKENS)
    )
    return F.greatest(tokens.cast("long"), F.lit(1).cast("long"))


def flatten_parts(parts: Column) -> Column:
    """The parts as one text; each text part after the first part has its own mark."""

    def visit(part: Column, place: Column) -> Column:
        text = F.concat(F.when(place > 0, TEXT).otherwise(""), escape(F.coalesce(part["text"], F.lit(""))))
        return F.when(is_text(part), text).otherwise(F.concat(F.lit("<|"), media_kind(part), F.lit("|>")))

    return F.array_join(F.transform(F.coalesce(parts, F.array().cast(PARTS)), visit), "")


def attachments(parts: Column) -> Column:
    """(kind, uri, tokens) of the parts that left a placeholder, in order."""
    return F.transform(
        F.filter(F.coalesce(parts, F.array().cast(PARTS)), lambda p: ~is_text(p)),
        lambda p: F.struct(media_kind(p).alias("kind"), p["uri"].alias("uri"), expanded_tokens(p).alias("tokens")),
    )


def format_chats(
    turns: DataFrame,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    parts: str = "parts",
    learned_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: key, ``formatted``, ``loss_spans``, ``attachments``.

    ``parts`` has the type PARTS. ``loss_spans`` are (start, end) code points of
    the contents of ``learned_role``. Turns are ordered by number; equal and
    null numbers (which come first) by role, then content, so repeated rows
    stay, next to each other. Null roles, contents and texts count as empty.
    Other columns are not read.
    """
    said = F.struct(
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        flatten_parts(F.col(parts)).alias("content"),
        attachments(F.col(parts)).alias("attachments"),
    )
    chats = turns.groupBy(F.col(key).alias("key")).agg(F.array_sort(F.collect_list(said)).alias("turns"))
    pieces = F.transform(
        "turns",
        lambda t: F.struct(
            (t["role"] == learned_role).alias("learned"),
            F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS)).alias("head"),
            t["content"].alias("content"),
        ),
    )

    def span(piece: Column, before: Column) -> Column:
        start = before.cast("int") + F.length(piece["head"])
        return F.struct(piece["learned"].alias("learned"), start.alias("start"), (start + F.length(piece["content"])).alias("end"))

    sizes = F.transform("pieces", lambda p: (F.length(p["head"]) + F.length(p["content"]) + len(END)).cast("long"))
    learned = F.filter(F.zip_with("pieces", starts_of(sizes), span), lambda s: s["learned"])
    return chats.select("key", "turns", pieces.alias("pieces")).select(
        F.col("key").alias(key),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["content"], F.lit(END))), "").alias("formatted"),
        F.transform(learned, lambda s: F.struct(s["start"], s["end"])).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"),
    )


def read_parts(content: Column) -> Column:
    """(kind, text) of each part of a turn's formatted content."""

    def read(piece: Column) -> Column:
        mark = F.regexp_extract(piece, r"^<\|(text|image|audio|document)\|>", 1)
        text = unescape(F.regexp_replace(piece, r"^<\|(text|image|audio|document)\|>", ""))
        return F.struct(F.when(mark == "", "text").otherwise(mark).alias("kind"), text.alias("text"))

    return F.transform(F.split(content, r"(?=<\|(?:text|image|audio|document)\|>)"), read)


def read_text(content: Column) -> Column:
    """The texts of a turn's formatted content, joined."""
    return F.array_join(F.transform(read_parts(content), lambda p: p["text"]), "")


def read_turns(formatted: Column) -> Column:
    """(role, content) of each turn of a formatted conversation."""
    turns = F.slice(F.split(formatted, r"<\|turn\|>"), 2, 2_000_000_000)

    def read(turn: Column) -> Column:
        head = F.substring_index(turn, SAYS, 1)
        start = F.length(head) + len(SAYS) + 1
        content = turn.substr(start, F.length(turn) - start + 1 - len(END))
        return F.struct(unescape(head).alias("role"), content.alias("content"))

    return F.transform(turns, read)
