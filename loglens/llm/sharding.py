"""Deal rows into equal shards in a reproducible random order that can be computed.

Rows are numbered 0 to N-1 by id.  A Feistel network turns each number into a
position of a random-looking order of 0 to N-1; the position gives shard and slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.texts import documents, whole_text

#: Groups that number their rows apart; their counts are one small table.
NUMBERING_GROUPS = 4096
ROUNDS = 4


def numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``row_number`` (0 to N-1) and ``row_count`` (N).

    The numbers depend on the values of ``keys`` alone, not on files or tasks: hashing ``keys``
    gives each row a group, and rows are numbered by ``keys`` within it.  Rows equal in all
    ``keys`` share their numbers in any order.
    """
    grouped = rows.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(NUMBERING_GROUPS)))
    counts = grouped.groupBy("_group").agg(F.count("*").alias("_n"))
    running = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = counts.select(
        "_group",
        (F.sum("_n").over(running) - F.col("_n")).alias("_start"),
        F.sum("_n").over(Window.partitionBy()).alias("row_count"),
    )
    within = F.row_number().over(Window.partitionBy("_group").orderBy(*keys))
    return (
        grouped.withColumn("_within", within - 1)
        .join(F.broadcast(starts), "_group")  # at most NUMBERING_GROUPS rows
        .withColumn("row_number", F.col("_start") + F.col("_within"))
        .drop("_group", "_within", "_start")
    )


def shuffled_position(number: Column, count: Column, seed: int) -> Column:
    """Where row ``number`` of ``count`` stands in the order that ``seed`` fixes.

    The network permutes a grid of ``high`` x ``low`` cells, the smallest that holds ``count``.
    A cell beyond ``count`` is permuted again until it falls below (cycle walking).  There are
    fewer than ``low`` such cells and no cell comes twice, so ``low`` steps always suffice.
    """
    low = F.greatest(F.ceil(F.sqrt(count)), F.lit(1)).cast("long")
    high = F.ceil(count / low).cast("long")

    def one_round(cell: Column, key: Column) -> Column:
        left = F.pmod(cell["left"] + F.pmod(F.xxhash64(cell["right"], key), high), high)
        return F.struct(left.alias("left"), F.pmod(cell["right"] + F.pmod(F.xxhash64(left, key + 1), low), low).alias("right"))

    def permuted(value: Column) -> Column:
        cell = F.struct(F.floor(value / low).cast("long").alias("left"), F.pmod(value, low).alias("right"))
        keys = F.array(*[F.lit(seed * 1000 + 2 * k) for k in range(ROUNDS)])
        return F.aggregate(keys, cell, one_round, lambda c: c["left"] * low + c["right"])

    def walked(value: Column) -> Column:
        steps = F.sequence(F.lit(1).cast("long"), low)
        return F.aggregate(steps, value, lambda at, _: F.when(at < count, at).otherwise(permuted(at)))

    first = F.transform(F.array(permuted(number)), lambda at: F.when(at < count, at).otherwise(walked(at)))
    return F.element_at(first, 1)


def shard_rows(rows: DataFrame, shards: int, keys: list[str], seed: int = 7) -> DataFrame:
    """Adds ``shard`` (0 to shards-1) and ``slot`` (gapless from 0 within the shard).

    Shard sizes differ by one row at most.  Null keys and repeated rows get places like any other;
    an empty table stays empty.  ``keys`` should identify rows; the other columns are carried along.
    """
    position = shuffled_position(F.col("row_number"), F.col("row_count"), seed)
    return (
        numbered(rows, keys)
        .withColumn("_position", position)
        .withColumn("shard", F.pmod("_position", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("_position") / shards).cast("long"))
        .drop("_position", "row_number", "row_count")
    )


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with its size (UTF-8 bytes plus 1) and text checksum.

    Null texts count as empty.  Only these few columns are shuffled, never the text.
    """
    text = whole_text("text")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shard_rows(rows, shards, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 16 shards with equal row counts."""
    return shard_documents(documents(spark, folder))
