"""Message records as the Kafka source delivers them: decode, echo, offset ranges, key counts.

Every function takes a DataFrame with the Kafka source schema (``key`` and
``value`` BINARY, ``topic``, ``partition``, ``offset``, ``timestamp``), so the
same code serves batch reads and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.records import key_value_line, utf8_text
from loglens.functions.text import tokens
from loglens.operators.counting import salted_count
from loglens.sources.tables import read_table

TOPIC_TABLE = "topic_records"
DEFAULT_TOPICS = ("shop_orders",)


def subscribed(records: DataFrame, topics: tuple[str, ...] | list[str] = DEFAULT_TOPICS) -> DataFrame:
    """Records of the given topics only."""
    return records.where(F.col("topic").isin(list(topics)))


def decode_records(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, timestamp, key, value`` with key and value as UTF-8 text."""
    return records.select(
        "topic", "partition", "offset", "timestamp",
        utf8_text("key").alias("key"), utf8_text("value").alias("value"),
    )


def echo_lines(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, line``: each record as key, space, value."""
    decoded = decode_records(records)
    return decoded.select("topic", "partition", "offset", key_value_line("key", "value").alias("line"))


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic partition: first offset, last offset + 1, and distinct offsets read."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count_distinct("offset").alias("records"),
    )


def key_counts(records: DataFrame, salts: int = 4) -> DataFrame:
    """``key, count`` per decoded key (NULL keys form one group), salted in two stages."""
    keyed = records.select(
        utf8_text("key").alias("key"), "topic", "partition", "offset"
    )
    return salted_count(keyed, "key", salts=salts, identity=["topic", "partition", "offset"])


def value_word_counts(records: DataFrame) -> DataFrame:
    """``word, count`` over the decoded values' space-separated tokens."""
    values = records.select(utf8_text("value").alias("value")).where(F.col("value").isNotNull())
    return values.select(F.explode(tokens("value")).alias("word")).groupBy("word").count()


def latest_records(records: DataFrame) -> DataFrame:
    """Each key's latest record: greatest timestamp, then partition, then offset; its value is NULL if the key was deleted.

    Records without a key are left out.  Works on streams too, and copies of a record change nothing.
    """
    keyed = records.select(utf8_text("key").alias("key"), F.struct("timestamp", "partition", "offset", "value").alias("record"))
    latest = keyed.where(F.col("key").isNotNull()).groupBy("key").agg(F.max("record").alias("record"))
    return latest.select("key", utf8_text("record.value").alias("value"), "record.partition", "record.offset", "record.timestamp")


PROGRESS_KEYS = ["group_id", "topic", "partition"]


def start_positions(stored: DataFrame, ranges: DataFrame, group: str) -> DataFrame:
    """``topic, partition, offset``: where ``group`` goes on reading each topic partition of ``ranges``.

    That is its offset in ``stored`` (``group_id, topic, partition, offset``), or the first record if none is stored or
    the stored one lies outside the partition, as after a topic was created anew.  ``ranges`` is what
    :func:`offset_ranges` gives.
    """
    mine = stored.where(F.col("group_id") == group).groupBy("topic", "partition").agg(F.max("offset").alias("stored"))
    known = ranges.join(mine, ["topic", "partition"], "left")
    inside = F.col("stored").between(F.col("from_offset"), F.col("until_offset"))
    return known.select("topic", "partition", F.when(inside, F.col("stored")).otherwise(F.col("from_offset")).alias("offset"))


def from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after the position of their topic partition, and all of partitions without one."""
    starts = positions.select("topic", "partition", F.col("offset").alias("_start"))
    due = records.join(F.broadcast(starts), ["topic", "partition"], "left")  # one row for each partition
    return due.where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))).select(*records.columns)


def progress(records: DataFrame, group: str) -> DataFrame:
    """``group_id, topic, partition, offset``: the offset after the last record of each topic partition."""
    return records.groupBy("topic", F.col("partition").cast("bigint").alias("partition")).agg(
        (F.max("offset") + 1).alias("offset")).select(F.lit(group).alias("group_id"), "topic", "partition", "offset")


def furthest(offsets: DataFrame, earlier: DataFrame) -> DataFrame:
    """``offsets``, but where ``earlier`` was further, as before a redelivery, its offset."""
    columns = [*PROGRESS_KEYS, "offset"]
    before = earlier.select(*PROGRESS_KEYS, F.col("offset").alias("_before"))
    return offsets.join(before, PROGRESS_KEYS, "left").withColumn("offset", F.greatest("offset", "_before")).select(*columns)


def with_progress(stored: DataFrame, reached: DataFrame) -> DataFrame:
    """The table of stored offsets with those of ``reached`` in place; other rows stay as they are."""
    columns = [*PROGRESS_KEYS, "offset"]
    return stored.select(*columns).join(reached, PROGRESS_KEYS, "left_anti").unionByName(reached.select(*columns))


# Jobs over a folder of Parquet tables holding ``topic_records``.


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TOPIC_TABLE)


def decoded_records_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribed topic records with text keys and values."""
    return decode_records(subscribed(_records(spark, folder)))


def offset_ranges_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Offset range consumed per topic partition of the subscribed records."""
    return offset_ranges(subscribed(_records(spark, folder)))


def key_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Records per message key over all topics, salted in two stages."""
    return key_counts(_records(spark, folder))
