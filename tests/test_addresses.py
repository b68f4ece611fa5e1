import pytest
from pyspark.sql import functions as F

from loglens.functions.addresses import ip_number, pipe_field
from loglens.sources.access_log import rejected_log_lines, with_ip_number
from tests.conftest import lines_df, plan_text

CASES = [
    ("1.0.1.0", 16777472),
    ("1.0.3.255", 16778239),
    ("47.104.77.11", 795364619),
    ("255.255.255.255", 4294967295),
    ("010.0.0.1", 167772161),
    ("1.2.3", 66051),
    ("1.2.3.256", 16909056),
    ("1.2.3.4.", 16909060),
    ("1.2.3.4.5", 4328719365),
    ("1.2.3.-1", -1),
    (" 1.2.3.4", 16909060),
    ("1.2.3.4  ", 16909060),
    ("300.1.1.1", (300 << 24) | (1 << 16) | (1 << 8) | 1),
    ("1..2.3", None),
    ("::1", None),
    ("", None),
    ("...", None),
    ("-", None),
    ("unknown", None),
    ("１.２.３.４", None),  # full-width digits
    ("1.2.3.4\t", None),
    ("99999999999999999999.1", None),
    (None, None),
]


def jvm_fold(text):
    """Brute-force fold with 64-bit wrap-around, as a JVM long loop does."""
    acc = 0
    for part in text.split("."):
        acc = ((acc << 8) | int(part)) & 0xFFFFFFFFFFFFFFFF
    return acc - (1 << 64) if acc >= (1 << 63) else acc


@pytest.mark.parametrize("text,expected", CASES)
def test_ip_number_cases(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t STRING").select(ip_number("t")).first()[0]
    assert got == expected


def test_ip_number_wraps_like_64_bit_fold(spark):
    texts = ["1.2.3.4.5.6.7.8.9", "255.255.255.255.255.255.255.255", "9223372036854775807.1", "-5.7"]
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING").select("t", ip_number("t").alias("n")).collect()
    assert {r.t: r.n for r in rows} == {t: jvm_fold(t) for t in texts}


def test_field_one_and_missing_field(spark):
    df = lines_df(spark, ["ts|1.2.3.4|host", "ts", "", "ts 1.2.3.4", "|", "a||b"])
    got = df.select(pipe_field("value", 1).alias("f")).collect()
    assert [r.f for r in got] == ["1.2.3.4", None, None, None, "", ""]


def test_every_line_kept_and_rejects(spark):
    values = ["t|1.0.1.0|x", "t|bad|x", "t|1.0.1.0|x", "t", "t|-|y|z"]
    df = lines_df(spark, values)
    loaded = with_ip_number(df).collect()
    assert [r.value for r in loaded] == values
    assert [r.ip_num for r in loaded] == [16777472, None, 16777472, None, None]
    assert sorted(r.value for r in rejected_log_lines(df).collect()) == sorted(["t|bad|x", "t", "t|-|y|z"])


def test_strict_mode_stops_on_bad_line(spark):
    df = lines_df(spark, ["t|1.0.1.0|x", "t|oops|x"])
    with pytest.raises(Exception, match="malformed log line"):
        with_ip_number(df, strict=True).collect()
    assert with_ip_number(lines_df(spark, ["t|1.0.1.0|x"]), strict=True).first().ip_num == 16777472


def test_no_python_in_address_plan(spark):
    df = lines_df(spark, ["t|1.2.3.4|x"])
    plan = plan_text(with_ip_number(df).where(F.col("ip_num") > 0))
    assert "EvalPython" not in plan and "ArrowEval" not in plan


def test_log_timestamp_is_zone_free_and_strict(spark):
    import datetime as dt

    from loglens.plans.geo import log_hour, log_timestamp

    values = [
        "20261102000250778|1.2.3.4",
        "20261399000250778|x",  # month 13
        "2026110200025077|x",  # 16 digits
        "20261102000250778 1.2.3.4",
        "-",
        "",
    ]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = lines_df(spark, values).select(log_timestamp().alias("t"), log_hour().alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.t for r in rows] == [dt.datetime(2026, 11, 2, 0, 2, 50, 778000), None, None, None, None, None]
    assert [r.h for r in rows] == [dt.datetime(2026, 11, 2, 0, 0), None, None, None, None, None]


MASK = (1 << 64) - 1


def reference_number(text):
    """Plain-Python statement of the rule: trim spaces, drop trailing dots, fold in 64 bits."""
    import re

    if text is None:
        return None
    cleaned = text.strip(" ").rstrip(".")
    if not re.fullmatch(r"-?[0-9]+(\.-?[0-9]+)*", cleaned):
        return None
    acc = 0
    for part in cleaned.split("."):
        value = int(part)
        if not -(1 << 63) <= value < (1 << 63):
            return None
        acc = ((acc << 8) | (value & MASK)) & MASK
    return acc - (1 << 64) if acc >= (1 << 63) else acc


def test_ip_number_matches_reference_on_random_text(spark):
    import random

    rng = random.Random(5)
    texts = []
    for _ in range(600):
        parts = []
        for _ in range(rng.randrange(1, 13)):
            digits = "".join(rng.choice("0123456789") for _ in range(rng.choice([1, 2, 3, 3, 19, 20, 22])))
            parts.append(("-" if rng.random() < 0.1 else "") + digits)
        text = ".".join(parts)
        roll = rng.random()
        if roll < 0.1:
            text = " " + text + ". "
        elif roll < 0.15:
            text = text.replace(".", "..", 1)
        elif roll < 0.2:
            text = text + rng.choice(["x", "\t", "+1", "１"])
        texts.append(text)
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING").select("t", ip_number("t").alias("n")).collect()
    mismatches = [(r.t, r.n, reference_number(r.t)) for r in rows if r.n != reference_number(r.t)]
    assert not mismatches, mismatches[:5]
