"""Streaming sources: socket text lines, Kafka topics, and file-backed replays.

The socket and Kafka builders only declare the source; the transformations
that follow them are shared with the file-backed replays, which deliver the
same schemas from Parquet files (one or more files per micro-batch).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SOCKET_LINE_SCHEMA = "arrived_at TIMESTAMP, value STRING"
KAFKA_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a text socket as ``arrived_at, value`` (arrival time added by the source).

    The socket source cannot replay, so it is for development use only.
    """
    raw = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", str(port))
        .option("includeTimestamp", "true")
        .load()
    )
    return raw.select(F.col("timestamp").alias("arrived_at"), "value")


def kafka_records(
    spark: SparkSession,
    brokers: str,
    topics: list[str],
    group: str | None = None,
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Records of the subscribed topics, from the earliest offset or from ``starting_offsets``.

    These count at a query's first start only; then its checkpoint keeps the progress.  ``group``
    names the consumer group used to read.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if group:
        reader = reader.option("kafka.group.id", group)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def starting_offsets(positions: DataFrame) -> str:
    """``topic, partition, offset`` rows as the Kafka source's ``startingOffsets``: one row for each topic partition."""
    offsets: dict[str, dict[str, int]] = {}
    for row in positions.collect():
        offsets.setdefault(row.topic, {})[str(row.partition)] = row.offset
    return json.dumps(offsets, sort_keys=True)


def replay(spark: SparkSession, path: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """A stream over Parquet files, ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", str(files_per_batch))
        .parquet(path)
    )
