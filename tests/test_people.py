from loglens.operators.ordering import sort_columns
from loglens.plans.people import (
    first_people,
    sort_by_derived_key,
    sort_by_rule,
    sort_self_ordered,
    sorted_people_to_files,
    with_text,
)
from loglens.sources.people import parse_people, rejected_people_lines
from tests.conftest import lines_df

SAMPLE = ["laoduan 30 99", "laozhao 29 9999", "laozhang 28 98", "laoyang 28 99"]


def test_sample_order(spark):
    people = parse_people(lines_df(spark, SAMPLE))
    rows = sort_self_ordered(people).collect()
    assert [r.name for r in rows] == ["laozhao", "laoyang", "laoduan", "laozhang"]
    assert rows[0].text == "name: laozhao, age: 29, fv: 9999"
    assert [r.name for r in sort_by_derived_key(people).collect()] == [r.name for r in rows]
    assert [r.name for r in sort_by_rule(people).collect()] == [r.name for r in rows]
    by_age = sort_by_rule(people, (("age", "asc"), ("name", "desc"))).collect()
    assert [r.name for r in by_age] == ["laozhang", "laoyang", "laozhao", "laoduan"]


def test_extremes_nulls_and_ties(spark):
    lines = ["big 1 2147483647", "small 1 -2147483648", "nofv 5", "noage x 7", "t1 3 5", "t0 3 5", "mid 2 0"]
    people = parse_people(lines_df(spark, lines))
    rows = sort_by_rule(people).collect()
    assert [r.name for r in rows][:1] == ["big"]
    assert [r.name for r in rows][-2:] == ["small", "nofv"]
    top = first_people(people, k=20).collect()
    assert [r.rank for r in top] == list(range(1, 8))
    assert [r.name for r in top] == ["big", "noage", "t0", "t1", "mid", "small", "nofv"]


def test_delimited_columns_cases(spark):
    lines = ["a 30 99 extra", "a  30 99", " a 30 99", "a 2147483648 5", "a 30 12.5", "a -0 +7", "", "a\t30 99", "a 30 99  "]
    got = [tuple(r) for r in parse_people(lines_df(spark, lines)).collect()]
    assert got == [
        ("a", 30, 99), ("a", None, 30), ("", None, 30), ("a", None, 5), ("a", 30, None),
        ("a", 0, 7), ("", None, None), ("a\t30", 99, None), ("a", 30, 99),
    ]
    rejected = {r.value for r in rejected_people_lines(lines_df(spark, lines)).collect()}
    assert rejected == {"a  30 99", " a 30 99", "a 2147483648 5", "a 30 12.5", "", "a\t30 99"}


def test_text_renders_null(spark):
    people = parse_people(lines_df(spark, ["x y z", "-n -1 -2"]))
    assert [r.text for r in with_text(people).collect()] == [
        "name: x, age: null, fv: null", "name: -n, age: -1, fv: -2",
    ]


def test_sorted_file_is_one_file_in_order(spark, scratch):
    import os

    lines = SAMPLE * 3 + ["zed 1 1", "amy 1 1"]
    out = os.path.join(scratch, "sorted")
    rows = sorted_people_to_files(spark, parse_people(lines_df(spark, lines).repartition(3)), out).collect()
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as fh:
        assert fh.read().splitlines() == [r.text for r in sorted(rows, key=lambda r: r.pos)]
    assert [r.pos for r in rows] == list(range(len(lines)))
    names = [r.text.split(",")[0][6:] for r in sorted(rows, key=lambda r: r.pos)]
    assert names[:3] == ["laozhao"] * 3 and names[-2:] == ["amy", "zed"]


def test_sort_columns_rejects_unknown_direction():
    import pytest

    with pytest.raises(ValueError):
        sort_columns((("fv", "up"),))


def test_strict_integers_match_reference_on_random_text(spark):
    import random
    import re

    from loglens.functions.records import strict_int, strict_long

    def reference(text, signs, bits):
        if text is None or not re.fullmatch(signs + r"[0-9]+", text):
            return None
        value = int(text)
        return value if -(1 << (bits - 1)) <= value < (1 << (bits - 1)) else None

    rng = random.Random(9)
    texts = []
    for _ in range(500):
        digits = "".join(rng.choice("0123456789") for _ in range(rng.choice([1, 2, 9, 10, 11, 18, 19, 20])))
        texts.append(rng.choice(["", "-", "+", " ", "--"]) + digits + rng.choice(["", "", "", " ", ".5", "x"]))
    texts += ["2147483647", "2147483648", "-2147483648", "-2147483649", "9223372036854775807", "9223372036854775808",
              "-9223372036854775808", "-0", "+0", "0007", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING").select(
        "t", strict_int("t").alias("i"), strict_long("t").alias("l")
    ).collect()
    assert [r.i for r in rows] == [reference(r.t, "[+-]?", 32) for r in rows]
    assert [r.l for r in rows] == [reference(r.t, "-?", 64) for r in rows]
