"""Format conversations of typed content parts as training text with a loss mask.

A turn's parts are visited in order: text is escaped, and each image, audio or
document becomes a numbered placeholder, with its reference and the number of
tokens that it expands to recorded beside the text.  Built from column
functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,ref:string,units:double>"
# Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256.0, "audio": 25.0, "document": 512.0}
TURN_END = "</turn>"
# Escaped text has no < or >, so markers can't be mistaken for it; the backslash goes first and comes back last.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escape(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def text_part(text: Column) -> Column:
    """Content of a turn that is plain text: one part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units")))


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["kind"].isin(*TOKENS_PER_UNIT), F.lit(False))


def _expanded(part: Column) -> Column:
    rate = F.coalesce(*(F.when(part["kind"] == k, F.lit(v)) for k, v in TOKENS_PER_UNIT.items()))
    return F.ceil(rate * F.coalesce(part["units"], F.lit(1.0))).cast("long")


def _visit(parts: Column, first: Column) -> Column:
    """The text of a turn; placeholders are numbered from ``first`` + 1 on."""
    kinds = F.transform(parts, lambda p: _is_attachment(p).cast("int"))

    def flatten(part: Column, i: Column) -> Column:
        number = first + F.aggregate(F.slice(kinds, 1, i + 1), F.lit(0), lambda a, b: a + b)
        return F.when(_is_attachment(part), F.concat(F.lit("<"), part["kind"], F.lit(" "), number.cast("string"), F.lit(">"))
                      ).otherwise(escape(F.coalesce(part["text"], F.lit(""))))

    return F.array_join(F.transform(parts, flatten), "")


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         parts: Column | None = None, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_spans``, ``attachments``, ``attachment_tokens``.

    ``parts`` is an array of ``PART`` structs, by default the column ``text`` as
    one part.  ``loss_spans`` has the start (from 1) and length in code points
    of every text of ``learn_role``.  ``attachments`` lists number, kind, ref
    and tokens in order.  NULL parts, texts and roles count as empty, a part of
    unknown kind as text.  Turns come by number, NULL first; turns of equal
    number by role, then text.  A repeated row is a turn of its own.
    """
    parts = text_part(F.col("text")) if parts is None else parts
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                        F.filter(F.coalesce(parts, F.array().cast(f"array<{PART}>")), lambda p: p.isNotNull()).alias("parts"))
    said = F.array_join(F.transform("parts", lambda p: F.coalesce(p["text"], F.lit(""))), "")
    # The order of rows with the same turn number must be the same wherever it is used.
    order = Window.partitionBy("conv_id").orderBy("turn", "role", said, F.to_json("parts"))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    attached = F.filter("parts", _is_attachment)
    rows = rows.withColumn("at", F.row_number().over(order)) \
        .withColumn("first", F.coalesce(F.sum(F.size(attached)).over(earlier), F.lit(0)))
    rows = rows.withColumn("head", F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">"))) \
        .withColumn("body", _visit(F.col("parts"), F.col("first")))
    length = F.length("head") + F.length("body") + len(TURN_END)
    rows = rows.withColumn("start", F.coalesce(F.sum(length).over(earlier), F.lit(0)) + F.length("head") + 1)
    found = F.transform(attached, lambda p, i: F.struct(
        (F.col("first") + i + 1).alias("number"), p["kind"].alias("kind"), p["ref"].alias("ref"), _expanded(p).alias("tokens")))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "at", F.concat("head", "body", F.lit(TURN_END)).alias("text"), "role", "start",
        F.length("body").alias("length"), found.alias("found")))).alias("turns"))
    learnt = F.filter("turns", lambda t: t["role"] == learn_role)
    attachments = F.flatten("turns.found")
    return whole.select(
        "conv_id", F.array_join("turns.text", "").alias("formatted"),
        F.transform(learnt, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda a, b: a + b["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text; placeholders stay as they are."""
    def read(turn: Column) -> Column:
        head = F.substring_index(turn, ">", 1)
        return F.struct(unescape(F.substring(head, F.lit(len("<turn ") + 1), F.length(head))).alias("role"),
                        unescape(F.substring(turn, F.length(head) + 2, F.length(turn))).alias("text"))

    pieces = F.split(formatted, TURN_END)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), read)


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, s["start"].cast("int"), s["length"].cast("int")))), "")
