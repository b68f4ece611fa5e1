import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loglens.plans.geo import province_hits, rule_index
from loglens.sources.streams import KAFKA_SCHEMA, SOCKET_LINE_SCHEMA, replay
from loglens.streaming import jobs
from tests.conftest import lines_df

NOW = {"availableNow": True}
T0 = dt.datetime(2026, 11, 2, 0, 0, 0)


def add_batch(folder, index, rows):
    """Write one file holding one micro-batch of (arrived_at, value) rows."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "arrived_at": pa.array([T0 + dt.timedelta(seconds=5 * index, milliseconds=i) for i, _ in enumerate(rows)],
                               pa.timestamp("us", tz="UTC")),
        "value": pa.array(rows, pa.string()),
    })
    pq.write_table(table, os.path.join(folder, f"batch-{index:03d}.parquet"))
    time.sleep(0.05)


def test_per_batch_counts_restart_and_running_total(spark, scratch):
    src = os.path.join(scratch, "src")
    sink, cp = os.path.join(scratch, "sink"), os.path.join(scratch, "cp")
    total_sink, total_cp = os.path.join(scratch, "total"), os.path.join(scratch, "total-cp")
    add_batch(src, 0, ["a b a"])
    add_batch(src, 1, ["a c"])

    def run():
        stream = replay(spark, src, SOCKET_LINE_SCHEMA)
        jobs.run_to_end(jobs.start_socket_word_count(stream, sink, cp, NOW, show=False))
        stream = replay(spark, src, SOCKET_LINE_SCHEMA)
        jobs.run_to_end(jobs.start_running_word_count(stream, total_sink, total_cp, NOW))

    run()
    add_batch(src, 2, ["b"])
    run()
    rows = spark.read.parquet(sink).collect()
    got = sorted((r.batch_start - T0.replace(tzinfo=None) if r.batch_start.tzinfo is None else r.batch_start, r.word, r["count"]) for r in rows)
    per_batch = sorted(((r.batch_start.replace(tzinfo=None) - T0).seconds, r.word, r["count"]) for r in rows)
    assert per_batch == [(0, "a", 2), (0, "b", 1), (5, "a", 1), (5, "c", 1), (10, "b", 1)]
    assert len(got) == 5
    assert sorted(os.listdir(sink)) == ["batch_id=0", "batch_id=1", "batch_id=2"]
    totals = {r.word: r["count"] for r in jobs.latest_totals(spark, total_sink, "word").collect()}
    assert totals == {"a": 3, "b": 2, "c": 1}


def test_preview_holds_true_counts(spark, scratch):
    src = os.path.join(scratch, "src")
    add_batch(src, 0, [" ".join(f"w{i}" for i in range(15)) + " w0 w0"])
    sink, cp, prev = (os.path.join(scratch, n) for n in ("sink", "cp", "preview"))
    jobs.run_to_end(jobs.start_socket_word_count(replay(spark, src, SOCKET_LINE_SCHEMA), sink, cp, NOW,
                                                 preview_sink=prev, show=False))
    rows = spark.read.parquet(prev).collect()
    assert len(rows) == 10
    assert {r.word: r["count"] for r in rows}["w0"] == 3


def test_interval_split_over_micro_batches(spark, scratch, capsys):
    src = os.path.join(scratch, "src")
    for index, lines in enumerate([["a b"], ["x"]]):
        add_batch(src, index, lines)
    late = pa.table({"arrived_at": pa.array([T0], pa.timestamp("us", tz="UTC")), "value": ["a c"]})
    pq.write_table(late, os.path.join(src, "batch-late.parquet"))
    sink, cp, prev = (os.path.join(scratch, n) for n in ("sink", "cp", "preview"))
    jobs.run_to_end(jobs.start_socket_word_count(replay(spark, src, SOCKET_LINE_SCHEMA), sink, cp, NOW, preview_sink=prev))
    for rows in (jobs.interval_counts(spark, sink), jobs.latest_previews(spark, prev)):
        got = sorted((r.batch_start.second % 10, r.word, r["count"]) for r in rows.collect())
        assert got == [(0, "a", 2), (0, "b", 1), (0, "c", 1), (5, "x", 1)]
    assert len({line.split("|")[1] for line in capsys.readouterr().out.splitlines() if "|20" in line}) == 2


def test_lines_of_many_days_make_few_files_and_live_lines_still_add_to_them(spark, scratch, capsys):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    days = [T0 + dt.timedelta(hours=i) for i in range(200)]
    for name, times in (("old", days), ("live", [days[150], days[150]]), ("next", [days[150], days[151]])):
        pq.write_table(pa.table({"arrived_at": pa.array(times, pa.timestamp("us", tz="UTC")), "value": ["a"] * len(times)}),
                       os.path.join(src, f"{name}.parquet"))
        time.sleep(0.05)
    sink, cp, prev = (os.path.join(scratch, n) for n in ("sink", "cp", "preview"))
    jobs.run_to_end(jobs.start_socket_word_count(replay(spark, src, SOCKET_LINE_SCHEMA), sink, cp, NOW, preview_sink=prev))
    got = {r.batch_start.replace(tzinfo=None): r["count"] for r in jobs.latest_previews(spark, prev).collect()}
    assert got == {day: 1 for day in days} | {days[150]: 4, days[151]: 2}
    assert sum(name.endswith(".parquet") for *_, names in os.walk(os.path.join(sink, "_by_time")) for name in names) < 50
    assert sum("|a|" in line for line in capsys.readouterr().out.splitlines()) == 200 + 1 + 2


class Boom(RuntimeError):
    pass


def test_failed_batch_replays_under_same_id(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    for i in range(3):
        table = pa.table({
            "key": pa.array([None if i == 1 else b"k"], pa.binary()),
            "value": pa.array([f"v{i}".encode()], pa.binary()),
            "topic": ["shop_orders"], "partition": pa.array([0], pa.int32()), "offset": pa.array([i], pa.int64()),
            "timestamp": pa.array([T0], pa.timestamp("us", tz="UTC")), "timestampType": pa.array([0], pa.int32()),
        })
        pq.write_table(table, os.path.join(src, f"r{i}.parquet"))
        time.sleep(0.05)
    sink, cp = os.path.join(scratch, "sink"), os.path.join(scratch, "cp")
    normal = jobs.echo_batch_writer(sink)
    calls = []

    def failing(batch, batch_id):
        calls.append(batch_id)
        normal(batch, batch_id)
        if batch_id == 1:
            raise Boom("made-up failure for the test")

    first = jobs.start_record_echo(replay(spark, src, KAFKA_SCHEMA), sink, cp, NOW, writer=failing)
    with pytest.raises(Exception):
        first.awaitTermination()
    assert calls == [0, 1]
    jobs.run_to_end(jobs.start_record_echo(replay(spark, src, KAFKA_SCHEMA), sink, cp, NOW))
    rows = sorted((r.offset, r.line, r.batch_id) for r in spark.read.parquet(sink).collect())
    assert rows == [(0, "k v0", 0), (1, "null v1", 1), (2, "k v2", 2)]


def test_province_stream_equals_batch(spark, scratch):
    rules = lines_df(spark, ["a|b|10|19|c|d|A|e", "a|b|20|29|c|d|B|e"])
    index = rule_index(rules)
    log_values = ["t|0.0.0.10|x", "t|0.0.0.25", "bad", "t|0.0.0.11", "t|0.0.0.99", "t|0.0.0.10|x"]
    src = os.path.join(scratch, "log")
    os.makedirs(src)
    sink, cp = os.path.join(scratch, "sink"), os.path.join(scratch, "cp")
    lines_sink, lines_cp = os.path.join(scratch, "lines"), os.path.join(scratch, "lines-cp")
    for i in range(0, len(log_values), 2):
        pq.write_table(pa.table({"value": log_values[i:i + 2]}), os.path.join(src, f"l{i}.parquet"))
        time.sleep(0.05)
        jobs.run_to_end(jobs.start_province_hits(replay(spark, src, "value STRING"), index, sink, cp, NOW))
        jobs.run_to_end(jobs.start_located_lines(replay(spark, src, "value STRING"), index, lines_sink, lines_cp, NOW))
    streamed = {r.province: r["count"] for r in jobs.latest_totals(spark, sink, "province").collect()}
    batch = {r.province: r["count"] for r in province_hits(lines_df(spark, log_values), index).collect()}
    assert streamed == batch
    assert sorted(r.value for r in spark.read.parquet(lines_sink).collect()) == sorted(log_values)


def test_socket_source_declares_arrival_and_line(spark):
    from loglens.sources.streams import socket_lines

    df = socket_lines(spark, "localhost", 9)  # declared only; never started, so nothing connects
    assert df.isStreaming and df.columns == ["arrived_at", "value"]


def test_kafka_replay_schema_matches_the_source(spark, scratch):
    from loglens.plans.messages import echo_lines

    stream = replay(spark, scratch, KAFKA_SCHEMA)
    assert stream.isStreaming
    assert echo_lines(stream).columns == ["topic", "partition", "offset", "line"]


def test_running_totals_with_rocksdb_state(spark, scratch):
    src, sink, cp = (os.path.join(scratch, n) for n in ("src", "sink", "cp"))
    add_batch(src, 0, ["a b a"])
    add_batch(src, 1, ["a c"])
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        for _ in range(2):  # the second run restarts on the same checkpoint and finds nothing new
            jobs.run_to_end(jobs.start_running_word_count(replay(spark, src, SOCKET_LINE_SCHEMA), sink, cp, NOW))
    finally:
        spark.conf.set(key, previous)
    assert {r.word: r["count"] for r in jobs.latest_totals(spark, sink, "word").collect()} == {"a": 3, "b": 1, "c": 1}
