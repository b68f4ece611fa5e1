import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglens.llm.sharding import shard_documents, shard_rows, shuffled_position


@pytest.mark.parametrize("n", [1, 2, 3, 5, 16, 17, 99, 1000, 4097])
def test_positions_are_a_permutation(spark, n):
    at = shuffled_position(F.col("id"), F.lit(n).cast("long"), 3)
    found = [r[0] for r in spark.range(n).select(at).collect()]
    assert sorted(found) == list(range(n))
    if n > 100:
        assert sum(a == b for a, b in enumerate(found)) < 20


def test_shards_are_equal_gapless_and_reproducible(spark):
    rows = spark.range(1003).withColumn("shard_note", F.lit("kept"))
    first = shard_rows(rows.repartition(7), 16, ["id"]).collect()
    again = shard_rows(rows.coalesce(1), 16, ["id"]).collect()
    assert sorted(first) == sorted(again) and first[0].shard_note == "kept"
    sizes = Counter(r.shard for r in first)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and set(sizes) == set(range(16))
    for shard, size in sizes.items():
        assert sorted(r.slot for r in first if r.shard == shard) == list(range(size))


def test_odd_documents(spark):
    schema = "doc_id long, text string, shard string, slot int, _group int"
    rows = [(1, None, "x", 0, 0), (2, "", "x", 0, 0), (3, "é" * 9000, None, 0, 0), (3, "é" * 9000, None, 0, 0), (None, "a", "", 0, 0)]
    out = shard_documents(spark.createDataFrame(rows, schema), 2).collect()
    assert sorted((r.size, r.text_crc32) for r in out) == sorted(
        (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t, *_ in rows
    )
    assert sorted((r.slot, r.shard) for r in out) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0)]
    assert shard_documents(spark.createDataFrame([], schema)).count() == 0
