import os
import uuid

import pytest
from pyspark.sql import functions as F
from loglens.sinks.text import parse_pair_lines, read_back_lines, write_in_order, write_pairs, write_rejected
from loglens.sources.text import read_lines

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def derby_url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"


def test_pair_lines_and_existing_path(spark, scratch):
    out = os.path.join(scratch, "pairs")
    pairs = spark.createDataFrame([("a", 2), ("", 5), ("x,y", 1)], "k STRING, n BIGINT")
    write_pairs(pairs, "k", "n", out, max_files=4)
    lines = sorted(r.line for r in read_back_lines(spark, out).collect())
    assert lines == ["(,5)", "(a,2)", "(x,y,1)"]
    parsed = {(r.key, r["count"]) for r in parse_pair_lines(read_back_lines(spark, out)).collect()}
    assert parsed == {("a", 2), ("", 5), ("x,y", 1)}
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) <= 4
    with pytest.raises(Exception):
        write_pairs(pairs, "k", "n", out)


def test_single_file_keeps_order_and_carriage_returns(spark, scratch):
    out = os.path.join(scratch, "one")
    values = [f"line {i}" for i in range(50)] + ["with\rreturn", "", "  "]
    df = spark.createDataFrame(list(enumerate(values)), "i INT, value STRING").repartition(5)
    write_in_order(df.select("value", "i"), out, order=[F.col("i")])
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    assert [r.value for r in read_lines(spark, out).collect()] == values


def test_rejected_lines_keep_repeats_and_line_ends(spark, scratch):
    lines = ["", "", "a\r", "b\nc", " "]
    frame = spark.createDataFrame([(v,) for v in lines], "value STRING")
    out = write_rejected(frame, os.path.join(scratch, "rejected"))
    assert sorted(r.value for r in out.collect()) == sorted(lines)
    with pytest.raises(Exception):
        write_rejected(frame, os.path.join(scratch, "rejected"))
