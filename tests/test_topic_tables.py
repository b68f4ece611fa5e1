"""Tables kept from a message topic, across restarts and redeliveries.  All records are made up."""

import datetime as dt
import json
import os
import random

import pytest

from loglens.plans import messages
from loglens.sinks.changes import current_rows, write_changes
from loglens.sources.streams import KAFKA_SCHEMA, replay, starting_offsets
from loglens.streaming import jobs

NOW = {"availableNow": True}
T0 = dt.datetime(2026, 11, 2)


def records(count, seed):
    draw, rows = random.Random(seed), []
    for offset in range(count):
        key = draw.choice([None, b"Key", b"key", b"key ", b"k\xff", *(b"k%d" % i for i in range(30))])
        value = draw.choice([None, b"", b"v%d" % offset, b"\xe4\xb8"])
        rows.append((key, value, draw.choice(["shop_orders"] * 3 + ["other"]), draw.randrange(3), offset, T0 + dt.timedelta(seconds=draw.randrange(40)), 0))
    rows += rows[::7]
    draw.shuffle(rows)
    return rows


def text(data):
    return None if data is None else data.decode("utf-8", "replace")


def test_latest_by_key_equals_a_loop(spark, scratch):
    rows, src, sink, cp = records(400, 1), *(os.path.join(scratch, n) for n in ("src", "sink", "cp"))
    for start in range(0, len(rows), 120):  # each run restarts on the checkpoint
        spark.createDataFrame(rows[start:start + 120], KAFKA_SCHEMA).repartition(2).write.mode("append").parquet(src)
        jobs.run_to_end(jobs.start_latest_by_key(replay(spark, src, KAFKA_SCHEMA), sink, cp, NOW, snapshot_every=3))
    latest = {}
    for key, value, topic, partition, offset, stamp, _ in rows:
        if topic == "shop_orders" and key is not None:
            latest[text(key)] = max(latest.get(text(key), (T0 - dt.timedelta(1), 0, 0, None)), (stamp, partition, offset, value), key=lambda r: r[:3])
    expected = sorted((k, text(v), p, o, t) for k, (t, p, o, v) in latest.items() if v is not None)
    found = sorted((r.key, r.value, r.partition, r.offset, r.timestamp.replace(tzinfo=None)) for r in jobs.latest_by_key(spark, sink).collect())
    assert [f[:4] for f in found] == [e[:4] for e in expected] and "" in {f[1] for f in found}
    assert os.path.exists(f"{sink}/_snapshots/batch_id=5/_SUCCESS")


def test_readers_take_the_last_snapshot_and_what_follows(spark, scratch):
    sink = os.path.join(scratch, "table")
    for batch in range(11):
        rows = spark.createDataFrame([(batch % 4, batch), (99, -batch)], "k int, v int")
        write_changes(rows, sink, batch, ["k"], snapshot_every=4)
    table = current_rows(spark, sink, ["k"])
    assert {r.k: r.v for r in table.collect()} == {0: 8, 1: 9, 2: 10, 3: 7, 99: -10}
    read = {os.path.basename(os.path.dirname(f)) + ("s" if "_snapshots" in f else "") for f in table.inputFiles()}
    assert read == {"batch_id=7s", "batch_id=8", "batch_id=9", "batch_id=10"}
    assert {r.k: r.v for r in current_rows(spark, sink, ["k"], upto=4).collect()} == {0: 4, 1: 1, 2: 2, 3: 3, 99: -4}


OFFSETS = "group_id string, topic string, partition long, offset long"


def test_start_positions(spark):
    ranges = spark.createDataFrame([("t", p, 10, 20, 10) for p in range(7)], "topic string, partition int, from_offset long, until_offset long, records long")
    stored = [("g", "t", 0, 15), ("g", "t", 0, 15), ("g", "t", 1, 9), ("g", "t", 2, 20), ("g", "t", 3, 21), ("G", "t", 4, 15), ("g", "T", 5, 15), ("g", "t", 6, 10)]
    positions = messages.start_positions(spark.createDataFrame(stored, OFFSETS), ranges, "g")
    assert {r.partition: r.offset for r in positions.collect()} == {0: 15, 1: 10, 2: 20, 3: 10, 4: 10, 5: 10, 6: 10}
    assert json.loads(starting_offsets(positions))["t"]["2"] == 20


class Stopped(RuntimeError):
    pass


@pytest.mark.parametrize("after_output", [False, True])
def test_group_goes_on_after_a_failure(spark, scratch, after_output):
    rows = [r for r in records(300, 2) if r[2] == "shop_orders"]
    src, sink, cp, progress = (os.path.join(scratch, n) for n in ("src", "sink", "cp", "progress"))
    for start in range(0, len(rows), 60):
        spark.createDataFrame(rows[start:start + 60], KAFKA_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    table = spark.createDataFrame(rows, KAFKA_SCHEMA)
    stored = spark.createDataFrame([("g", "shop_orders", 0, 150), ("g", "shop_orders", 1, 9999), ("h", "shop_orders", 0, 7)], OFFSETS)
    positions = messages.start_positions(stored, messages.offset_ranges(table), "g")

    def failing(batch, batch_id):
        if batch_id == 2 and not after_output:
            raise Stopped("made-up failure for the test")
        jobs.write_batch(messages.echo_lines(batch), sink, batch_id)
        if batch_id == 2:
            raise Stopped("made-up failure for the test")

    def start(starts, **options):
        return jobs.start_group_echo(replay(spark, src, KAFKA_SCHEMA), starts, "g", sink, progress, cp, NOW, **options)

    with pytest.raises(Exception, match="made-up failure"):
        start(positions, writer=failing).awaitTermination()
    moved = positions.withColumn("offset", positions["offset"] + 1000)  # a restart keeps to its first positions
    jobs.run_to_end(start(moved))
    lines = sorted((r.partition, r.offset) for r in spark.read.parquet(sink).collect())
    assert lines == sorted((r[3], r[4]) for r in rows if r[3] != 0 or r[4] >= 150)
    reached = current_rows(spark, progress, messages.PROGRESS_KEYS)
    after = {(r.group_id, r.partition): r.offset for r in messages.with_progress(stored, reached).collect()}
    assert after == {("h", 0): 7} | {("g", p): max(r[4] for r in rows if r[3] == p) + 1 for p in range(3)}
