r"""Chat formatting with a round trip through the template's own grammar.

A conversation becomes one text of turns, each ``### Assistant: <text>\n</turn>\n``. Texts may
hold the same control strings, so every rendered turn is parsed back by the template's parser
and compared with its source; where they differ, each control string of the text gets a
backslash in front and the turn is parsed again. The parser takes exactly one backslash off, so
a text that already has some is recovered as well. A turn that still differs ends the job.

Beside the text stands its loss mask, the spans of code points that the assistant wrote.

Turns are ordered by turn number, those without one last, then by role and text. A null text or
role is empty. Repeated rows are repeated turns. Rows without a conversation id form one
conversation. Roles other than system, user and assistant are kept in encoded form. An empty
table gives no conversations, and other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import run_dir

#: Roles with a label of their own.
LABELS = {"system": "System", "user": "User", "assistant": "Assistant"}
#: Whose texts the loss is taken on.
LEARNED = "assistant"

_HEADER = r"### (?:[A-Za-z]+|=[A-Za-z0-9%+*._-]*): "
_CONTROL = rf"(?:{_HEADER}|</turn>)"
_BREAK = rf"(?<!\\)(?:</turn>\n?|(?={_HEADER}))"
_END = "\n</turn>\n"


def _header(role: Column) -> Column:
    label = F.concat(F.lit("="), F.url_encode(role))
    for name, own in LABELS.items():
        label = F.when(role == name, F.lit(own)).otherwise(label)
    return F.concat(F.lit("### "), label, F.lit(": "))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"(\\*{_CONTROL})", r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\(\\*{_CONTROL})", "$1")


def parsed(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""

    def turn(piece: Column) -> Column:
        label = F.regexp_extract(piece, "^### ([^:]*): ", 1)
        skip = F.length(label) + 6
        role = F.when(label.startswith("="), F.url_decode(F.substr(label, F.lit(2)))).otherwise(F.lower(label))
        body = F.substr(piece, skip + 1, F.greatest(F.length(piece) - skip - 1, F.lit(0)))
        return F.struct(role.alias("role"), unescaped(body).alias("text"))

    return F.transform(F.filter(F.split(formatted, _BREAK), lambda piece: piece != ""), turn)


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (``role``, ``text``) with ``header``, ``body`` and ``rendered``, proven to parse back."""

    def faithful(rendered: Column) -> Column:
        return parsed(rendered) == F.array(F.struct(F.col("role"), F.col("text")))

    plain = turns.withColumns({"header": _header(F.col("role")), "body": F.col("text")})
    tried = plain.withColumn("rendered", F.concat("header", "body", F.lit(_END)))
    mended = tried.withColumn("body", F.when(faithful(F.col("rendered")), F.col("text")).otherwise(escaped(F.col("text"))))
    final = mended.withColumn("rendered", F.concat("header", "body", F.lit(_END)))
    failure = F.raise_error(F.concat(F.lit("turn does not parse back: "), F.left("rendered", F.lit(200))))
    return final.withColumn("rendered", F.when(faithful(F.col("rendered")), F.col("rendered")).otherwise(failure.cast("string")))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` text and ``loss_spans``: start (from 0) and length in code points."""
    empty = F.lit("")
    turns = format_turns(
        conversations.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    before = F.coalesce(F.sum(F.length("rendered")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    span = F.struct((before + F.length("header")).alias("start"), F.length("body").cast("bigint").alias("length"))
    placed = turns.select(
        "conv_id", F.row_number().over(order).alias("place"), "rendered", F.when(F.col("role") == LEARNED, span).alias("span")
    )
    return placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "rendered", "span"))).alias("turns")).select(
        "conv_id",
        F.array_join(F.col("turns.rendered"), "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
    )


def digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say when read back: turn count and checksums of all turns
    (role and text, each ended by a line feed) and of the text under the loss mask."""
    learned = F.transform("loss_spans", lambda s: unescaped(F.substr("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    line = F.lit("\n")
    read = formatted.select(
        "conv_id", parsed(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("loss"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line)), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Formats all conversations, writes them below the shared folder, and reads them back."""
    spark = conversations.sparkSession
    folder = run_dir(spark, "chat")
    format_conversations(conversations).write.parquet(folder)
    return digests(spark.read.parquet(folder))
