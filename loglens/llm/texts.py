"""Column expressions and readers that the text operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import checkpoint_root

#: White space that separates words: space, and tab to carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Most bytes that are broadcast at a time.
BROADCAST_BYTES = 48 << 20

#: Tasks that share the occurrences of one word when they meet a long word list.
SPREAD = 16


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    checkpoint_root(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def whole_text(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case and every other character kept.

    ``lower`` also changes letters beyond ASCII, so it serves only texts without any.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: Column, separators: str) -> Column:
    """The pieces between runs of ``separators``, without the empty one that a leading run gives."""
    trimmed = F.regexp_replace(text, f"^{separators}", "")
    return F.filter(F.split(trimmed, separators), lambda word: word != "")


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(numbers: Column, add: Callable[[Column, Column], Column] = Column.__add__, block: int = 256) -> Column:
    """For each number of an array, which must not be negative, the sum of those before it, or what else ``add`` gives.

    Growing an array copies it each time, so results grow within blocks and then from block to block.
    """
    def grown(values: Column) -> Column:
        none = F.struct(F.lit(0).alias("all"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(values, none, lambda so_far, n: F.struct(
            add(so_far["all"], n).alias("all"), F.concat(so_far["before"], F.array(so_far["all"])).alias("before")))

    def joined(blocks: Column) -> Column:
        starts = grown(F.transform(blocks, lambda b: b["all"]))["before"]
        return F.flatten(F.zip_with(blocks, starts, lambda b, start: F.transform(b["before"], lambda n: add(n, start))))

    def cut(values: Column) -> Column:
        count = F.ceil(F.size(values) / block).cast("int")
        return F.transform(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))), lambda i: grown(F.slice(values, i * block + 1, F.lit(block))))

    return bind(numbers, lambda values: bind(cut(values), joined))


def hex_digest(text: Column) -> Column:
    """SHA-256 of a string's UTF-8 bytes in lower-case hex."""
    return F.sha2(text.cast("binary"), 256)


def is_small(rows: DataFrame) -> bool:
    """Whether all values of ``rows`` fit into one broadcast.  They are computed for this, so store them before."""
    each = F.octet_length(F.to_json(F.struct("*"))) + 64  # what a row takes besides its values
    return (rows.agg(F.sum(each)).first()[0] or 0) <= BROADCAST_BYTES


def join_words(rows: DataFrame, listed: DataFrame, on: str, keep: list[str | Column] | None = None) -> DataFrame:
    """The columns ``keep`` of ``rows`` (all by default, ``on`` always among them) joined with a word list of any length.

    ``rows`` holds every word of the corpus and is read once.  It is not shuffled unless the list is too long to
    be broadcast; then the occurrences of each word are dealt to ``SPREAD`` tasks, so that no frequent word fills one.
    """
    keep = keep or rows.columns
    added = [c for c in listed.columns if c != on]
    if is_small(listed):
        return rows.join(F.broadcast(listed), on).select(*keep, *added)
    dealt = rows.select(*keep, F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)).cast("int").alias("_deal"))
    copies = listed.withColumn("_deal", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return dealt.join(copies, [on, "_deal"]).select(*[c for c in dealt.columns if c != "_deal"], *added)
