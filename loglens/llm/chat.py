"""Write conversations as single training texts that parse back to exactly the same turns.

Grammar: ``<s>``, then for each turn an opening mark with the role, the text and ``</s>``.
Every turn is parsed back right after it is written; where the result differs from the source,
marks inside its text are escaped with a backslash until it is identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.texts import bind, hex_digest

START, END = "<s>", "</s>"
LOSS_ROLE = "assistant"
_OPENING = {"user": "[INST] ", LOSS_ROLE: "[/INST] "}
#: What may follow the first character of a mark.
_MARK = r"(/?s>|/?INST\]|ROLE[=\]])"


def escape(text: Column) -> Column:
    """One more backslash inside everything that is a mark, or an escaped one."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_MARK}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_MARK}", "$1$2$3")


def opening(role: Column) -> Column:
    """The mark that opens a turn; roles other than user and assistant are named in it."""
    named = F.concat(F.lit("[ROLE="), F.url_encode(role), F.lit("] "))
    mark = F.when(role.isNull(), F.lit("[ROLE] "))
    for name, text in _OPENING.items():
        mark = mark.when(role == name, F.lit(text))
    return mark.otherwise(named)


def _turn(piece: Column) -> Column:
    role = F.when(piece.startswith("[ROLE] "), F.lit(None).cast("string"))
    for name, text in _OPENING.items():
        role = role.when(piece.startswith(text), F.lit(name))
    role = role.otherwise(F.url_decode(F.regexp_extract(piece, r"^\[ROLE=([^\]]*)\] ", 1)))
    text = F.regexp_replace(piece, r"^\[(/?INST|ROLE(=[^\]]*)?)\] ", "")
    raw_marks_dropped = F.regexp_replace(text, rf"[<\[]{_MARK}", "")
    return F.struct(role.alias("role"), unescape(raw_marks_dropped).alias("text"))


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    body = F.substring(formatted, len(START) + 1, 2**31 - 1)
    return bind(F.split(body, END), lambda p: F.transform(F.slice(p, 1, F.size(p) - 1), _turn))


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, formatted and loss_spans (start and length in characters) of every conversation.

    Turns go by ``turn``, nulls first and ties by role and text; all rows count, repeated ones too.
    Null texts are written as empty; a null role keeps a mark of its own.  Rows without conv_id form
    one conversation.  Other columns are ignored; an empty table gives no rows.
    """
    rows = turns.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    opened = rows.withColumn("opening", opening(F.col("role")))

    def written(text: Column) -> Column:
        return F.concat("opening", text, F.lit(END))

    source = F.array(F.struct("role", "text"))
    recovered = parse(F.concat(F.lit(START), written(F.col("text"))))
    inside = F.when(recovered.eqNullSafe(source), F.col("text")).otherwise(escape(F.col("text")))
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        opened.withColumn("inside", inside)
        .withColumn("written", written(F.col("inside")))
        .withColumn("at", F.coalesce(F.sum(F.length("written")).over(so_far), F.lit(0)) + len(START))
    )
    span = F.when(F.col("role") == LOSS_ROLE, F.struct(
        (F.col("at") + F.length("opening")).alias("start"), F.length("inside").alias("length")))
    parts = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "written", span.alias("span")))).alias("parts"))
    return parts.select(
        "conv_id",
        F.concat(F.lit(START), F.array_join(F.col("parts.written"), "")).alias("formatted"),
        F.filter("parts.span", lambda s: s.isNotNull()).alias("loss_spans"),
    )


def digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turns, and text under the loss mask."""
    under_mask = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"])))
    lines = F.transform("turns", lambda t: F.concat(F.coalesce(t["role"], F.lit("")), F.lit("\n"), t["text"], F.lit("\n")))
    return (
        formatted.withColumn("turns", parse(F.col("formatted")))
        .withColumn("loss_text", F.array_join(under_mask, ""))
        .select(
            "conv_id", F.size("turns").cast("long").alias("n_turns"),
            hex_digest(F.array_join(lines, "")).alias("turns_sha256"),
            F.length("loss_text").cast("long").alias("loss_chars"), hex_digest(F.col("loss_text")).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The ``conversations`` table: conv_id, turn, role, text."""
    return spark.read.parquet(f"{folder}/conversations.parquet")
