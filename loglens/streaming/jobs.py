"""Structured Streaming jobs.

Per-batch jobs run inside ``foreachBatch`` and write each micro-batch to
``<sink>/batch_id=<n>`` with overwrite, so a batch replayed after a failure
replaces its own earlier output and the checkpoint records progress only after
the write succeeded (at-least-once delivery, idempotent output).

Running totals use a stateful aggregation in update mode: each batch writes
only the keys whose totals changed, and readers take the latest total per key
(see :mod:`loglens.sinks.changes`).  That keeps per-batch output proportional to
the batch, not to the state, and what readers read to the number of keys.

``trigger`` is passed straight to ``DataStreamWriter.trigger``; the default is
a 5-second processing-time trigger that runs until stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.text import tokens
from loglens.operators.ranges import RangeIndex
from loglens.plans import messages
from loglens.plans.geo import locate_lines
from loglens.sinks.changes import SNAPSHOT_EVERY, current_rows, is_finished, write_batch, write_changes

FIVE_SECONDS = {"processingTime": "5 seconds"}

BatchWriter = Callable[[DataFrame, int], None]


def _start(stream: DataFrame, handler: BatchWriter, checkpoint: str, trigger: dict | None,
           output_mode: str = "append") -> StreamingQuery:
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or FIVE_SECONDS))
        .start()
    )


def batch_start(ts: str = "arrived_at", seconds: int = 5) -> F.Column:
    """Start of the ``seconds``-long interval (aligned to the Unix epoch) holding ``ts``."""
    micros = F.unix_micros(F.col(ts))
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def batch_word_counts(lines: DataFrame, seconds: int = 5) -> DataFrame:
    """``batch_start, word, count`` for the lines of one micro-batch."""
    words = lines.select(batch_start("arrived_at", seconds).alias("batch_start"),
                         F.explode(tokens("value")).alias("word"))
    return words.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count"))


def preview_rows(counts: DataFrame, rows: int = 10) -> DataFrame:
    """Up to ``rows`` word counts per batch interval, most frequent first."""
    from pyspark.sql import Window

    w = Window.partitionBy("batch_start").orderBy(F.col("count").desc(), F.col("word"))
    return counts.where(F.col("count") > 0).select(
        "*", F.row_number().over(w).alias("_n")
    ).where(F.col("_n") <= rows).drop("_n")


def interval_counts(spark: SparkSession, sink: str) -> DataFrame:
    """``batch_start, word, count`` from a sink of per-batch counts: one row per interval and word.

    Lines of one interval may arrive in several micro-batches, late ones included; their counts add up.
    """
    return spark.read.parquet(sink).groupBy("batch_start", "word").agg(F.sum("count").alias("count"))


def latest_previews(spark: SparkSession, preview_sink: str) -> DataFrame:
    """The preview last written for each interval."""
    written = spark.read.parquet(preview_sink)
    last = written.groupBy("batch_start").agg(F.max("batch_id").alias("batch_id"))
    return written.join(last, ["batch_start", "batch_id"]).select("batch_start", "word", "count")


SLOT_SECONDS, WIDER, WIDTHS, FEW_SLOTS = 600, 16, 8, 32


def _add_to_slots(counts: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """File a micro-batch's counts by time; returns all counts so far of the slots it touches.

    Slots have several widths, each ``WIDER`` times the one before.  A micro-batch takes the first width at which it
    touches few slots.  So lines of many days at once make few files, and a live stream reads little beside its own time.
    """
    spark = counts.sparkSession
    slot = F.floor(F.unix_seconds("batch_start") / SLOT_SECONDS)
    touched = [row.slot for row in counts.select(slot.alias("slot")).where("slot IS NOT NULL").distinct().collect()]
    if not touched:
        return counts
    by_width = [sorted({number // WIDER**width for number in touched}) for width in range(WIDTHS)]
    own = next((width for width, slots in enumerate(by_width) if len(slots) <= FEW_SLOTS), WIDTHS - 1)
    # One task for each slot, or several for a large one, so that no task writes a file into every slot.
    slotted = counts.where("batch_start IS NOT NULL").withColumn("slot", F.floor(slot / WIDER**own)).hint("rebalance", "slot")
    slotted.withColumn("batch_id", F.lit(batch_id)).write.partitionBy("slot", "batch_id").mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").parquet(f"{folder}/width={own}")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    written = [
        name for width, slots in enumerate(by_width) if files.exists(path(f"{folder}/width={width}"))
        for name in (f"{folder}/width={width}/slot={number}" for number in slots) if files.exists(path(name))
    ]
    return spark.read.option("basePath", folder).schema(counts.schema).parquet(*written)


def _print_rows(rows: DataFrame, *order: Column | str) -> None:
    """Print rows of any number in order; the driver holds those of one partition at a time."""
    print("|".join(["", *rows.columns, ""]))
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in rows.columns]
    for line in rows.orderBy(*order).select(F.concat_ws("|", F.lit(""), *cells, F.lit(""))).toLocalIterator():
        print(line[0])


def start_socket_word_count(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    preview_sink: str | None = None,
    preview: int = 10,
    show: bool = True,
) -> StreamingQuery:
    """Count words within each 5-second interval of ``arrived_at, value`` lines.

    Nothing carries over between intervals.  Each micro-batch's counts go to ``sink``; read them
    with :func:`interval_counts`.  For every interval that a micro-batch touches, up to ``preview``
    counts of all its lines so far are printed and, when ``preview_sink`` is given, written there
    (see :func:`latest_previews`).  For this the counts are also filed by time, so that a micro-batch
    reads those of its own intervals and their neighbours alone.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch_word_counts(batch).persist()
        try:
            write_batch(counts, sink, batch_id)
            if show or preview_sink:
                near = _add_to_slots(counts, f"{sink.rstrip('/')}/_by_time", batch_id)
                so_far = near.join(counts.select("batch_start").distinct(), "batch_start", "left_semi")
                totals = so_far.groupBy("batch_start", "word").agg(F.sum("count").alias("count"))
                head = preview_rows(totals, preview).persist()
                if show:
                    _print_rows(head, "batch_start", F.desc("count"), "word")
                if preview_sink:
                    write_batch(head, preview_sink, batch_id)
                head.unpersist()
        finally:
            counts.unpersist()

    return _start(lines, handle, checkpoint, trigger)


def start_changes(
    table: DataFrame, keys: list[str], sink: str, checkpoint: str, trigger: dict | None = None, snapshot_every: int = SNAPSHOT_EVERY
) -> StreamingQuery:
    """Keep the rows of an aggregated stream in ``sink``, for :func:`loglens.sinks.changes.current_rows`."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, sink, batch_id, keys, snapshot_every)

    return _start(table, handle, checkpoint, trigger, output_mode="update")


def start_running_word_count(
    lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None, snapshot_every: int = SNAPSHOT_EVERY
) -> StreamingQuery:
    """Running word count over everything received; changed totals per batch go to ``sink``."""
    counts = lines.select(F.explode(tokens("value")).alias("word")).groupBy("word").count()
    return start_changes(counts, ["word"], sink, checkpoint, trigger, snapshot_every)


def latest_totals(spark: SparkSession, sink: str, key: str) -> DataFrame:
    """``key, count``: the most recent running total per key written to ``sink``."""
    return current_rows(spark, sink, [key]).select(key, "count")


def start_province_hits(
    log_lines: DataFrame, index: RangeIndex, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running hits per province as log lines arrive; rules are those of the index, stored when it was built."""
    hits = locate_lines(log_lines, index).groupBy("province").count()
    return start_changes(hits, ["province"], sink, checkpoint, trigger)


def start_located_lines(
    log_lines: DataFrame, index: RangeIndex, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every arriving log line with its province to a Parquet file sink.

    The file sink commits each batch's files in its metadata log, so a restart
    from the checkpoint neither loses nor repeats rows.
    """
    return (
        locate_lines(log_lines, index)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or FIVE_SECONDS))
        .start()
    )


def echo_batch_writer(sink: str, topics: tuple[str, ...] | list[str] = messages.DEFAULT_TOPICS) -> BatchWriter:
    """A batch writer emitting each subscribed record as 'key value' to ``sink``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(messages.echo_lines(messages.subscribed(batch, topics)), sink, batch_id)

    return handle


def start_record_echo(
    records: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    topics: tuple[str, ...] | list[str] = messages.DEFAULT_TOPICS,
    writer: BatchWriter | None = None,
) -> StreamingQuery:
    """Emit each record as key, space, value; progress is recorded after the batch is written."""
    return _start(records, writer or echo_batch_writer(sink, topics), checkpoint, trigger)


def start_offset_ranges(
    records: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    topics: tuple[str, ...] | list[str] = messages.DEFAULT_TOPICS,
) -> StreamingQuery:
    """Offset range per topic partition of every micro-batch, written per batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(messages.offset_ranges(messages.subscribed(batch, topics)), sink, batch_id)

    return _start(records, handle, checkpoint, trigger)


def start_value_word_counts(
    records: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    topics: tuple[str, ...] | list[str] = messages.DEFAULT_TOPICS,
) -> StreamingQuery:
    """Word counts of message values within each micro-batch, written per batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(messages.value_word_counts(messages.subscribed(batch, topics)), sink, batch_id)

    return _start(records, handle, checkpoint, trigger)


def start_latest_by_key(
    records: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    topics: tuple[str, ...] | list[str] = messages.DEFAULT_TOPICS,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Keep each key's latest record in ``sink``; read the table with :func:`latest_by_key`.

    Deleted keys stay in the state, so that an older record which arrives later cannot bring one back.
    """
    return start_changes(messages.latest_records(messages.subscribed(records, topics)), ["key"], sink, checkpoint, trigger, snapshot_every)


def latest_by_key(spark: SparkSession, sink: str) -> DataFrame:
    """``key, value, partition, offset, timestamp`` of every key that was not deleted last."""
    rows = current_rows(spark, sink, ["key"]).where(F.col("value").isNotNull())
    return rows.select("key", "value", "partition", "offset", "timestamp")


def start_group_echo(
    records: DataFrame,
    positions: DataFrame,
    group: str,
    sink: str,
    progress: str,
    checkpoint: str,
    trigger: dict | None = None,
    writer: BatchWriter | None = None,
) -> StreamingQuery:
    """Echo a consumer group's records from its ``positions`` on, and store how far it has come.

    ``positions`` (see :func:`loglens.plans.messages.start_positions`) are written beside the output at the first
    start, and a restart keeps to them.  Partitions without one are read from their first record.

    A micro-batch stores its progress in ``progress`` only once its lines are written.  So a failure between the two
    repeats lines but loses none.
    """
    spark = records.sparkSession
    begun = f"{sink.rstrip('/')}/_positions"
    if not is_finished(spark, begun):
        positions.write.mode("overwrite").parquet(begun)
    starts = spark.read.parquet(begun)
    normal = writer or (lambda batch, batch_id: write_batch(messages.echo_lines(batch), sink, batch_id))

    def handle(batch: DataFrame, batch_id: int) -> None:
        due = messages.from_positions(batch, starts).persist()
        try:
            normal(due, batch_id)
            reached = messages.progress(due, group)
            if batch_id:
                earlier = current_rows(spark, progress, messages.PROGRESS_KEYS, batch_id - 1)
                reached = messages.furthest(reached, earlier)
            write_changes(reached, progress, batch_id, messages.PROGRESS_KEYS)
        finally:
            due.unpersist()

    return _start(records, handle, checkpoint, trigger)


def run_to_end(query: StreamingQuery, timeout: float | None = None) -> None:
    """Wait for a query started with an ``availableNow`` trigger to finish."""
    query.awaitTermination(timeout)
    if query.isActive:
        query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def run_socket_word_count(
    spark: SparkSession,
    host: str,
    port: int,
    sink: str,
    checkpoint: str,
    preview_sink: str | None = None,
) -> StreamingQuery:
    """Entry point: per-batch word counts of a text socket, 5-second batches, until stopped."""
    from loglens.sources.streams import socket_lines

    return start_socket_word_count(socket_lines(spark, host, port), sink, checkpoint,
                                   FIVE_SECONDS, preview_sink=preview_sink)


def run_kafka_record_echo(
    spark: SparkSession,
    brokers: str,
    topics: list[str],
    group: str,
    sink: str,
    checkpoint: str,
) -> StreamingQuery:
    """Entry point: echo subscribed Kafka records as 'key value' in 5-second batches, until stopped.

    Reading starts at the earliest offset; afterwards the checkpoint records
    progress, only once each batch's output is written.
    """
    from loglens.sources.streams import kafka_records

    records = kafka_records(spark, brokers, topics, group=group)
    return start_record_echo(records, sink, checkpoint, FIVE_SECONDS, topics=topics)


def run_kafka_group_echo(
    spark: SparkSession, brokers: str, positions: DataFrame, group: str, sink: str, progress: str, checkpoint: str
) -> StreamingQuery:
    """Entry point: take over consumer group ``group`` at its ``positions``, until stopped."""
    from loglens.sources.streams import kafka_records, starting_offsets

    topics = sorted(row.topic for row in positions.select("topic").distinct().collect())
    records = kafka_records(spark, brokers, topics, group=group, starting_offsets=starting_offsets(positions))
    return start_group_echo(records, positions, group, sink, progress, checkpoint, FIVE_SECONDS)
