"""Best matches by inner product against a comparison of all pairs."""

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loglens.llm.exact_search import Search, best_matches, chosen, leading, reaching, whole_numbers


def expected(rows, k):
    def whole(vector):
        if vector is None or any(x is None or not math.isfinite(x) for x in vector):
            return None
        return [math.floor(64 * x) for x in vector]

    vectors = {i: whole(v) for i, v in rows if whole(v) is not None}
    found = []
    for query in vectors:
        if query % 3 == 0:
            scored = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query)
            found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(found)


def run(spark, rows, search):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string").repartition(3)
    vectors = table.select("vec_id", whole_numbers("embedding").alias("vector")).where("vector IS NOT NULL")
    return sorted(map(tuple, best_matches(vectors, vectors.where(F.col("vec_id") % 3 == 0), search).collect()))


@pytest.mark.parametrize("scale, parts", [(0.3, 2), (1e3, 3), (3e6, 2), (1e7, 1)])
def test_equals_all_pairs(spark, scale, parts):
    draw = random.Random(int(scale) + parts)
    rows = [(i, [draw.gauss(0, scale) for _ in range(7)]) for i in range(-20, 130)]
    rows += [(i, rows[4][1]) for i in range(200, 240)]  # ties
    rows += [(300, None), (301, [1.0, None]), (302, [math.inf] * 7), (303, [math.nan]), (306, []), (309, [scale] * 3), (312, [0.0] * 7)]
    found = run(spark, [(*r, "x") for r in rows], Search(k=5, parts=parts, block_bytes=2000))
    assert found == expected(rows, 5)


def test_few_rows_and_none(spark):
    rows = [(0, [1.0, 2.0]), (1, [0.5, 0.5]), (3, [-1.0, 0.0])]
    assert run(spark, [(*r, "x") for r in rows], Search(k=5)) == expected(rows, 5)
    assert run(spark, [(3, [1.0], "alone")], Search()) == []
    assert run(spark, [], Search()) == []


def test_scores_beyond_64_bits_do_not_fail(spark):
    rows = [(i, [1e30 * (i + 1)] * 4, "x") for i in range(6)]
    assert {score for *_, score in run(spark, rows, Search(k=3))} == {2**63 - 1}


def test_tiles_of_any_size_give_the_same(spark):
    draw = random.Random(5)
    rows = [(i, [draw.gauss(0, 1) for _ in range(6)], "x") for i in range(150)]
    for tile_scores in (1, 40, 700):
        assert run(spark, rows, Search(k=5, tile_scores=tile_scores)) == expected([r[:2] for r in rows], 5)


@pytest.mark.parametrize("choose", [
    lambda scores, ids, _: leading(scores, ids, 6), lambda scores, ids, some: reaching(scores, ids, np.full(3000, -10**6)[some])])
def test_memory_does_not_grow_with_queries_times_rows(choose):
    numbers = np.random.default_rng(1).integers(-50, 50, (3000, 8))
    batch = pa.RecordBatch.from_pydict({"vec_id": np.arange(3000), "vector": pa.array(list(numbers))})
    tracemalloc.start()
    found = chosen([batch], np.arange(3000), numbers, Search(k=5, tile_scores=1 << 16), choose)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found.query) == 5 * 3000
    assert peak < 3000 * 3000 * 4 / 2  # half of one matrix of all scores
