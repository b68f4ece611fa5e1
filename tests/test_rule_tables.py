"""Published rule tables against plain loops over the same rules."""

import ipaddress
import random

import pytest

from loglens.operators.ranges import OverlappingRulesError
from loglens.plans.geo import rule_index
from loglens.plans.rule_tables import merged_rules, merged_rules_from_tables, network_blocks, network_blocks_from_tables
from tests.conftest import lines_df


def rule_line(start, end, province):
    return f"a|b|{start}|{end}|c|d|{province}|x"


def chains(rules):
    """Touching rules of one province joined, by walking through all rules in order."""
    found = []
    for start, end, province in sorted(set(rules)):
        if found and found[-1][1] + 1 == start and found[-1][2] == province:
            found[-1][1:] = [end, province, found[-1][3] + 1]
        else:
            found.append([start, end, province, 1])
    return sorted(map(tuple, found))


def blocks(rules):
    found = []
    for start, end, province, _ in chains(rules):
        start, end = max(start, 0), min(end, 2**32 - 1)
        if start <= end:
            networks = ipaddress.summarize_address_range(ipaddress.IPv4Address(start), ipaddress.IPv4Address(end))
            found += [(str(n), province) for n in networks]
    return sorted(found)


def parsed(table):
    rules = set()
    for line in table:
        fields = line.split("|")
        try:
            start, end = int(fields[2]), int(fields[3])
        except (ValueError, IndexError):
            continue
        if len(fields) >= 7 and fields[2].lstrip("-").isascii() and fields[2] == fields[2].strip() == fields[2].lstrip("+") \
                and fields[3] == fields[3].strip().lstrip("+") and -2**63 <= start <= end < 2**63:
            rules.add((start, end, fields[6]))
    return rules


@pytest.mark.parametrize("parts", ["1", "7"])
def test_chains_and_blocks_equal_a_loop(spark, parts):
    draw = random.Random(11)
    rules, at = [(-2**63, -9, "low"), (-8, 5, "p"), (2**32 - 3, 2**40, "p"), (2**63 - 9, 2**63 - 2, "p"), (2**63 - 1, 2**63 - 1, "p")], 6
    for _ in range(400):
        length = draw.choice([1, 2, 3, 256, 1000, 65536])
        rules.append((at, at + length - 1, draw.choice(["p", "p", "q", "", "p\r"])))
        at += length + draw.choice([0, 0, 0, 1, 50])
    rules += rules[:5]
    draw.shuffle(rules)
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        index = rule_index(lines_df(spark, [rule_line(*r) for r in rules]))
        assert sorted(map(tuple, merged_rules(index).collect())) == chains(rules)
        assert sorted(map(tuple, network_blocks(index).collect())) == blocks(rules)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_tables(spark, small_dir):
    rules = parsed(r.value for r in spark.read.parquet(f"{small_dir}/ip_rule_lines.parquet").collect())
    assert sorted(map(tuple, merged_rules_from_tables(spark, small_dir).collect())) == chains(rules)
    assert sorted(map(tuple, network_blocks_from_tables(spark, small_dir).collect())) == blocks(rules)


def test_overlaps_and_no_rules(spark):
    with pytest.raises(OverlappingRulesError):
        merged_rules(rule_index(lines_df(spark, [rule_line(1, 5, "p"), rule_line(5, 9, "p")])))
    assert merged_rules(rule_index(lines_df(spark, ["# no rule"]))).collect() == []


def test_whole_space_is_one_block(spark):
    index = rule_index(lines_df(spark, [rule_line(0, 2**31 - 1, "p"), rule_line(2**31, 2**32 - 1, "p")]))
    assert [tuple(r) for r in network_blocks(index).collect()] == [("0.0.0.0/0", "p")]
