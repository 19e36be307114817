"""Chat formatting: turns with typed content parts become one training string per conversation.

A turn is written as ``<|im_start|>role``, a line break, its content and ``<|im_end|>``. Parts that are
not text leave an ordered placeholder such as ``<|image:0|>``, an attachment record and the number of
tokens the placeholder expands to. Control strings inside texts are escaped, so no text can open or close
a turn, and `read_back` restores every character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
KINDS = ("image", "audio", "document")


def escape(text: Column) -> Column:
    r"""Put a backslash into every ``<|``; one that has backslashes already gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_parts(text: Column) -> Column:
    """The content of a turn that is only text."""
    return F.array(F.struct(
        F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
        F.lit(None).cast("string").alias("reference"), F.lit(0).alias("tokens"),
    ))


def placeholder(part: Column, place: Column) -> Column:
    """What stands for a part that is not text; unknown kinds are treated as documents."""
    kind = F.when(part["kind"].isin(*KINDS), part["kind"]).otherwise("document")
    return F.concat(F.lit("<|"), kind, F.lit(":"), place.cast("string"), F.lit("|>"))


def flatten(parts: Column) -> Column:
    """The content of a turn as written.

    Neighbouring texts are joined before they are escaped, so a control string split over them stays text.
    """

    def add(written: Column, x: Column) -> Column:
        part, text = x["part"], written["text"]
        return F.when(part["kind"] == "text", F.struct(
            written["done"].alias("done"), F.concat(text, F.coalesce(part["text"], F.lit(""))).alias("text")
        )).otherwise(F.struct(
            F.concat(written["done"], escape(text), placeholder(part, x["at"])).alias("done"), F.lit("").alias("text")
        ))

    numbered = F.transform(parts, lambda part, at: F.struct(part.alias("part"), at.alias("at")))
    nothing = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(numbered, nothing, add, lambda written: F.concat(written["done"], escape(written["text"])))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows of conv_id, turn, role and ``parts``.

    ``parts`` is an array of (kind, text, reference, tokens). Returns conv_id, ``n_turns``, ``formatted``,
    ``attachments`` (turn place, part place, kind, reference, tokens, in order), ``attachment_tokens``
    and ``loss``: the spans (start, length) in code points of the contents of ``trained_role``.
    Turns are ordered by turn, nulls first, then role and content, so repeated rows and ties
    have a fixed order; a null role is empty, and a null or empty list of parts is an empty turn.
    """
    parts = F.coalesce("parts", F.array().cast(turns.schema["parts"].dataType))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"))
    rows = rows.select("*", flatten(F.col("parts")).alias("content"))
    head = F.concat(F.lit(START), escape(F.replace("role", F.lit("\n"), F.lit("\\n"))), F.lit("\n"))
    rows = rows.withColumn("head", head)
    length = F.length("head") + F.length("content") + F.lit(len(END))
    line = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    ahead = F.coalesce(F.sum(length).over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.select("*", F.row_number().over(line).alias("place"), ahead.alias("ahead"))
    turn = F.struct(
        "place", F.concat("head", "content", F.lit(END)).alias("written"),
        F.when(F.col("role") == trained_role, F.struct(
            (F.col("ahead") + F.length("head")).alias("start"), F.length("content").alias("length")
        )).alias("loss"),
        F.filter(
            F.transform("parts", lambda part, at: F.struct(
                F.col("place").alias("turn_place"), at.alias("part_place"), part["kind"].alias("kind"),
                part["reference"].alias("reference"), F.coalesce(part["tokens"], F.lit(0)).alias("tokens"),
            )),
            lambda part: ~part["kind"].eqNullSafe("text"),
        ).alias("attachments"),
    )
    done = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    done = done.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join("turns.written", "").alias("formatted"),
        F.flatten("turns.attachments").alias("attachments"), F.array_compact("turns.loss").alias("loss"),
    )
    tokens = F.aggregate("attachments", F.lit(0).cast("bigint"), lambda total, part: total + part["tokens"])
    return done.withColumn("attachment_tokens", tokens)


def read_back(formatted: Column) -> Column:
    """The (role, content) turns that a formatted string holds, unescaped."""
    written = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda turn: turn != "")
    return F.transform(written, lambda turn: F.struct(
        unescape(F.substring_index(turn, "\n", 1)).alias("role"),
        unescape(F.regexp_replace(turn, r"(?s)\A[^\n]*\n|<\|im_end\|>\n\z", "")).alias("content"),
    ))


def under_loss(formatted: Column, loss: Column) -> Column:
    """The unescaped text of all loss spans, one after another."""
    spans = F.transform(loss, lambda span: F.struct(formatted.alias("all"), span.alias("span")))
    return F.array_join(F.transform(spans, lambda x: unescape(
        F.substring(x["all"], (x["span"]["start"] + 1).cast("int"), x["span"]["length"].cast("int"))
    )), "")
