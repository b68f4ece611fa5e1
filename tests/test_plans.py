"""Physical plan properties that matter at scale."""

import re

from loglens.plans import geo, messages
from tests.conftest import plan_text


def test_province_hits_plan(spark, small_dir):
    plan = plan_text(geo.province_hits_from_tables(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan
    assert "partial_count" in plan
    assert "ReadSchema: struct<value:string>" in plan
    assert "EvalPython" not in plan


def test_address_jobs_aggregate_before_joining(spark, small_dir):
    plan = plan_text(geo.address_lookup_from_tables(spark, small_dir), mode="simple")
    join_line = next(i for i, line in enumerate(plan.splitlines()) if "BroadcastHashJoin" in line)
    below = "\n".join(plan.splitlines()[join_line:])
    assert "HashAggregate(keys=[ip_num" in below


def test_topic_filter_reaches_the_scan(spark, small_dir):
    plan = plan_text(messages.offset_ranges_from_tables(spark, small_dir))
    assert re.search(r"PushedFilters: \[.*EqualTo\(topic,shop_orders\)", plan)
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan


def test_sql_function_is_a_hash_join(spark, small_dir):
    plan = plan_text(geo.province_hits_sql_from_tables(spark, small_dir), mode="simple")
    assert plan.count("BroadcastHashJoin") == 1 and "EvalPython" not in plan and "NestedLoop" not in plan


def test_ordinary_rules_need_one_join(spark, data_root):
    plan = plan_text(geo.located_lines_from_tables(spark, f"{data_root}/sf0.1"), mode="simple")
    assert plan.count("BroadcastHashJoin") == 1
