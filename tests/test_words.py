from collections import Counter

import pytest

from loglens.functions.text import tokens
from tests.conftest import lines_df

TOKEN_CASES = [
    ("a b a", ["a", "b", "a"]),
    ("a  b ", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("", [""]),
    (" ", []),
    ("   ", []),
    ("A a,\tb", ["A", "a,\tb"]),
    ("x y　z  ", ["x y　z"]),
    ("café café", ["café", "café"]),
]


def jvm_split(line):
    """Brute-force JVM String.split(" "): split, then drop trailing empty strings."""
    parts = line.split(" ")
    if line == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("line,expected", TOKEN_CASES)
def test_tokens_cases(spark, line, expected):
    got = spark.createDataFrame([(line,)], "value STRING").select(tokens("value").alias("t")).first().t
    assert got == expected
    assert jvm_split(line) == expected


def test_tokens_match_jvm_split_on_generated_lines(spark):
    import random

    rng = random.Random(11)
    alphabet = ["a", "b", " ", " ", "_", "\t", "é"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 9))) for _ in range(400)]
    rows = lines_df(spark, lines).select("value", tokens("value").alias("t")).collect()
    assert all(r.t == jvm_split(r.value) for r in rows)


def corpus(spark):
    return lines_df(spark, ["a b a", "a  b ", " ", "", "a_1 a_2 _x __ b", "a b a"])


def expected_counts():
    c = Counter()
    for line in ["a b a", "a  b ", " ", "", "a_1 a_2 _x __ b", "a b a"]:
        c.update(jvm_split(line))
    return c
