import random

import pytest

from loglens import UNKNOWN_LABEL
from loglens.operators.lookup_function import register_range_function
from loglens.operators.ranges import (
    BUCKET,
    OverlappingRulesError,
    assert_disjoint,
    build_range_index,
    choose_shift,
    overlapping_pairs,
    range_join,
)
from loglens.plans.geo import locate_lines, province_hits, rule_index
from tests.conftest import lines_df, plan_text

RULES = [(10, 19, "A"), (20, 20, "B"), (30, 39, ""), (65530, 131080, "C")]
PROBES = {10: "A", 19: "A", 20: "B", 35: "", 65530: "C", 65536: "C", 131080: "C",
          9: None, 21: None, 131081: None}


def rules_df(spark, rules):
    return spark.createDataFrame(rules, "start_num BIGINT, end_num BIGINT, province STRING")


def probes_df(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "ip_num BIGINT")


def lookup(spark, rules, keys, **opts):
    index = assert_disjoint(build_range_index(rules_df(spark, rules), **opts))
    rows = range_join(probes_df(spark, keys), "ip_num", index).collect()
    return {r.ip_num: r.province for r in rows}, len(rows)


@pytest.mark.parametrize("shift", [None, 0, 4, 16, 20, 40])
def test_probes_any_bucket_width(spark, shift):
    got, n = lookup(spark, RULES, list(PROBES), shift=shift)
    assert n == len(PROBES)
    assert got == PROBES


def test_rule_order_does_not_matter(spark):
    shuffled = RULES[:]
    random.Random(7).shuffle(shuffled)
    assert lookup(spark, shuffled, list(PROBES))[0] == PROBES


def test_no_rules_and_null_keys(spark):
    empty = spark.createDataFrame([], "start_num BIGINT, end_num BIGINT, province STRING")
    index = build_range_index(empty)
    keys = spark.createDataFrame([(5,), (None,)], "ip_num BIGINT")
    rows = range_join(keys, "ip_num", index).collect()
    assert len(rows) == 2 and all(r.province is None for r in rows)
    got, _ = lookup(spark, RULES, [None])
    assert got == {None: None}


@pytest.mark.parametrize("extra", [(19, 25, "X"), (10, 19, "Z"), (0, 1 << 40, "W")])
def test_overlaps_are_rejected(spark, extra):
    with pytest.raises(OverlappingRulesError):
        assert_disjoint(build_range_index(rules_df(spark, RULES + [extra])))


def test_overlapping_pairs_match_brute_force(spark):
    rng = random.Random(3)
    rules = set()
    for _ in range(60):
        s = rng.randrange(-(1 << 40), 1 << 40)
        rules.add((s, s + rng.choice([0, 5, 1 << 20, 1 << 38]), rng.choice("pqr")))
    rules.add((5, 9, "q"))
    rules.add((10, 12, "q"))  # adjacent to the previous one, not overlapping
    rules = sorted(rules)
    expected = {
        (a + b) for i, a in enumerate(rules) for b in rules[i + 1:] if b[0] <= a[1]
    }
    for shift in (None, 30, 40):
        got = {tuple(r) for r in overlapping_pairs(build_range_index(rules_df(spark, rules), shift=shift)).collect()}
        assert got == expected


def test_wide_signed_ranges_stay_bounded(spark):
    rules = [(-(1 << 62), -1, "neg"), (0, (1 << 62), "pos"), ((1 << 62) + 1, (1 << 63) - 1, "top")]
    index = assert_disjoint(build_range_index(rules_df(spark, rules)))
    assert sum(t.rows.count() for t in index.tables) <= 2 * 3 + 4 * 3 + 1
    keys = [-(1 << 62), -1, 0, 1 << 62, (1 << 63) - 1, -(1 << 63)]
    rows = {r.ip_num: r.province for r in range_join(probes_df(spark, keys), "ip_num", index).collect()}
    assert rows == {-(1 << 62): "neg", -1: "neg", 0: "pos", 1 << 62: "pos", (1 << 63) - 1: "top", -(1 << 63): None}


@pytest.mark.parametrize("bad", [(50, 40, "Y"), (None, 40, "N")])
def test_inverted_or_open_rules_are_rejected(spark, bad):
    with pytest.raises(ValueError, match="start above end"):
        build_range_index(rules_df(spark, RULES + [bad]))


def test_one_wide_rule_does_not_crowd_the_others(spark):
    narrow = spark.range(20_000).selectExpr("id * 300 AS start_num", "id * 300 + 255 AS end_num", "'n' AS province")
    wide = rules_df(spark, [(1 << 40, (1 << 63) - 1, "w")])
    index = assert_disjoint(build_range_index(narrow.union(wide)))
    crowd = [t.rows.groupBy(BUCKET).count().agg({"count": "max"}).first()[0] for t in index.tables]
    assert len(crowd) == 2 and max(crowd) <= 4
    keys = [0, 255, 256, 300 * 19_999, 1 << 40, (1 << 63) - 1, None]
    rows = range_join(probes_df(spark, keys), "ip_num", index, keep_bounds=True).collect()
    assert {r.ip_num: r.province for r in rows} == dict(zip(keys, ["n", "n", None, "n", "w", "w", None]))
    missed = range_join(probes_df(spark, keys), "ip_num", index, how="left_anti").collect()
    assert {r.ip_num for r in missed} == {256, None}
    register_range_function(spark, index, name="mixed_label", default="it's none")
    probes_df(spark, keys).createOrReplaceTempView("mixed_keys")
    got = {r.ip_num: r.label for r in spark.sql("SELECT ip_num, mixed_label(ip_num) AS label FROM mixed_keys").collect()}
    assert got == dict(zip(keys, ["n", "n", "it's none", "n", "w", "w", "it's none"]))


def test_overlap_across_tables(spark):
    narrow = [(300 * i, 300 * i + 255, "n") for i in range(500)]
    for wide in [(100, 1 << 60, "w"), (-(1 << 60), 20, "w")]:
        with pytest.raises(OverlappingRulesError):
            assert_disjoint(build_range_index(rules_df(spark, narrow + [wide])))


def test_new_rules_count_at_once(spark, scratch):
    rules, log = f"{scratch}/rules", lines_df(spark, ["t|0.0.0.12|x"])
    for province in ("old", "new"):
        lines_df(spark, [rule_line(10, 19, province)]).write.mode("overwrite").text(rules)
        hits = province_hits(log, rule_index(spark.read.text(rules))).collect()
        assert [r.province for r in hits] == [province]


def test_choose_shift():
    assert choose_shift(0, 0, 4) == 0
    assert choose_shift(10, 30, 4) == 0
    assert choose_shift(1, float(1 << 32), 4) == 30
    assert choose_shift(1, 2.0 ** 80, 4) == 62


def test_join_plans_as_hash_join(spark):
    index = build_range_index(rules_df(spark, RULES))
    plan = plan_text(range_join(probes_df(spark, [1, 2]), "ip_num", index))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan


def test_join_without_broadcast_splits_a_hot_address(spark):
    index = rule_index(lines_df(spark, [rule_line(*r) for r in RULES]), max_broadcast_bytes=0)
    joined = range_join(probes_df(spark, [*PROBES, None]), "ip_num", index)
    assert "NestedLoop" not in plan_text(joined)
    assert {r.ip_num: r.province for r in joined.collect()} == PROBES | {None: None}
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        keys = spark.range(0, 200_000, 1, 8).selectExpr("IF(id % 10 < 6, 15, id) AS ip_num", "uuid() AS note")
        hot = range_join(keys, "ip_num", index)
        hot.write.format("noop").mode("overwrite").save()
        hot.collect()
        assert "skew=true" in hot._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)


@pytest.mark.parametrize("size, join", [(1 << 20, "BroadcastHashJoin"), (0, "ShuffledHashJoin")])
def test_sql_function_plans_as_hash_join(spark, size, join):
    register_range_function(spark, build_range_index(rules_df(spark, RULES), max_broadcast_bytes=size), name="planned_label")
    probes_df(spark, [1, 2]).createOrReplaceTempView("planned_keys")
    counted = spark.sql("SELECT planned_label(ip_num), count(*) FROM planned_keys GROUP BY planned_label(ip_num)")
    plan = plan_text(counted)
    assert join in plan and "NestedLoop" not in plan


def test_sql_function_matches_join(spark):
    rules = rules_df(spark, RULES)
    register_range_function(spark, build_range_index(rules), name="probe_label")
    probes_df(spark, list(PROBES) + [None]).createOrReplaceTempView("probe_keys")
    got = {r.ip_num: r.label for r in spark.sql("SELECT ip_num, probe_label(ip_num) AS label FROM probe_keys").collect()}
    expected = {k: (v if v is not None else UNKNOWN_LABEL) for k, v in PROBES.items()}
    expected[None] = UNKNOWN_LABEL
    assert got == expected


def test_sql_function_without_rules(spark):
    empty = spark.createDataFrame([], "start_num BIGINT, end_num BIGINT, province STRING")
    register_range_function(spark, build_range_index(empty), name="empty_label")
    probes_df(spark, [1, None]).createOrReplaceTempView("probe_keys2")
    got = [r[0] for r in spark.sql("SELECT empty_label(ip_num) FROM probe_keys2").collect()]
    assert got == [UNKNOWN_LABEL, UNKNOWN_LABEL]


def rule_line(start, end, province):
    return f"a|b|{start}|{end}|c|d|{province}|e||f|0|g|h|0|0"


def test_locate_and_count_from_lines(spark):
    rule_lines = lines_df(spark, [rule_line(*r) for r in RULES] + [rule_line(*RULES[0]), "# comment", ""])
    log = lines_df(spark, ["t|0.0.0.10|x", "t|0.0.0.10|x", "t|0.0.0.20", "t|0.0.0.35|x", "t|junk|x", "t", "t|0.0.0.9|x"])
    index = rule_index(rule_lines)
    located = locate_lines(log, index).collect()
    assert len(located) == 7
    counts = {r.province: r["count"] for r in province_hits(log, index).collect()}
    assert counts == {"A": 2, "B": 1, "": 1, UNKNOWN_LABEL: 3}


def test_broadcast_bound_holds_for_the_hash_table(spark):
    """One rule in 100,000 buckets: Spark's hash table for them takes 8.8 MB."""
    rules = rules_df(spark, [(0, (100_000 << 10) - 1, "A")])
    for bound, broadcast in ((8 << 20, False), (16 << 20, True)):
        index = build_range_index(rules, shift=10, max_broadcast_bytes=bound)
        assert [table.broadcast for table in index.tables] == [broadcast]


def random_disjoint_rules(rng, count):
    """Made-up disjoint ranges with gaps, over a signed 64-bit span."""
    points = set()
    while len(points) < 2 * count:
        points.add(rng.randrange(-(1 << 62), 1 << 62))
    points = sorted(points)
    return [(points[2 * i], points[2 * i + 1] if rng.random() < 0.8 else points[2 * i], f"p{i % 5}")
            for i in range(count)]


@pytest.mark.parametrize("seed", range(6))
def test_range_join_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    rules = random_disjoint_rules(rng, rng.randrange(1, 40))
    probes = [rng.choice([s, e, s - 1, e + 1, (s + e) // 2]) for s, e, _ in rules]
    probes += [rng.randrange(-(1 << 63), 1 << 63) for _ in range(20)] + [None]
    shift = rng.choice([None, 40, 50, 62])

    def brute(k):
        if k is None:
            return None
        hits = [p for s, e, p in rules if s <= k <= e]
        return hits[0] if hits else None

    index = assert_disjoint(build_range_index(rules_df(spark, rules), shift=shift))
    got = range_join(probes_df(spark, probes), "ip_num", index).collect()
    assert len(got) == len(probes)
    assert sorted(((r.ip_num is None, r.ip_num or 0), r.province or "") for r in got) == sorted(
        ((k is None, k or 0), brute(k) or "") for k in probes
    )


def test_jobs_fail_on_overlapping_rule_lines(spark):
    rule_lines = lines_df(spark, [rule_line(10, 19, "A"), rule_line(15, 30, "B")])
    log = lines_df(spark, ["t|0.0.0.12|x"])
    with pytest.raises(Exception, match="overlap"):
        province_hits(log, rule_index(rule_lines)).collect()
    with pytest.raises(Exception, match="overlap"):
        locate_lines(log, rule_index(rule_lines)).collect()
