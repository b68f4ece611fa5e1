"""Smaller and other forms of the address-range rules, for publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.ranges import RULE_END, RULE_START, RangeIndex
from loglens.operators.running import earlier_maximum, with_block_maxima
from loglens.plans.geo import RULE_TABLE, rule_index
from loglens.session import stored
from loglens.sources.tables import read_lines_table

FIRST_ADDRESS, LAST_ADDRESS = 0, (1 << 32) - 1


def merged_rules(index: RangeIndex) -> DataFrame:
    """``start_num, end_num, province, rules``: one row for each chain of touching rules of one province.

    The rules of ``index`` must be disjoint.  In order of their starts, a rule can then only touch the one
    before it.  Sorted partitions pass on their last rule and the start of their last chain, so neither a
    long chain nor a large province lies in one task.
    """
    sorted_rules = index.rules.select(
        F.col(RULE_START).alias("start_num"), F.col(RULE_END).alias("end_num"), "province"
    ).repartitionByRange("start_num").withColumn("_part", F.spark_partition_id())
    rules = stored(sorted_rules.withColumn("_rule", F.struct("end_num", "province")), "sorted-rules")
    last = earlier_maximum("_rule", ["_part"], ["start_num"])
    linked = with_block_maxima(rules, "_rule", ["_part"]).select("_part", "start_num", "end_num", "province", last.alias("_last"))
    touches = (F.col("_last.end_num") == F.try_subtract("start_num", F.lit(1))) & (F.col("_last.province") == F.col("province"))
    opened = linked.withColumn("_opens", F.when(~F.coalesce(touches, F.lit(False)), F.col("start_num")))
    chain = F.coalesce("_opens", earlier_maximum("_opens", ["_part"], ["start_num"]))
    return (
        with_block_maxima(opened, "_opens", ["_part"]).select(chain.alias("start_num"), "end_num", "province")
        .groupBy("start_num", "province").agg(F.max("end_num").alias("end_num"), F.count("*").alias("rules"))
        .select("start_num", "end_num", "province", "rules")
    )


def network_blocks(index: RangeIndex) -> DataFrame:
    """``network, province``: each province's IPv4 addresses as the fewest blocks such as 1.0.1.0/24.

    At every block size a chain of touching rules starts with at most one block that no larger one can
    take in, and ends with at most one.
    """
    inside = merged_rules(index).select(
        F.greatest("start_num", F.lit(FIRST_ADDRESS)).alias("first"), (F.least("end_num", F.lit(LAST_ADDRESS)) + 1).alias("end"), "province")
    sizes = inside.where("first < end").select("*", F.explode(F.sequence(F.lit(0), F.lit(32))).alias("bits")).selectExpr(
        "province", "bits", "shiftright(first + shiftleft(1L, bits) - 1, bits) AS low", "shiftright(end, bits) AS high").where("low < high")
    odd = "filter(array(if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL)), x -> x IS NOT NULL)"
    blocks = sizes.select("province", "bits", F.explode(F.expr(odd)).alias("number")).selectExpr(
        "province", "bits", "shiftleft(number, bits) AS address")
    parts = [F.shiftright("address", shift).bitwiseAND(F.lit(255)).cast("string") for shift in (24, 16, 8, 0)]
    return blocks.select(F.concat(F.concat_ws(".", *parts), F.lit("/"), 32 - F.col("bits")).alias("network"), "province")


def merged_rules_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The rule table with touching rules of a province joined, written and read back."""
    return stored(merged_rules(rule_index(read_lines_table(spark, folder, RULE_TABLE))), "merged-rules")


def network_blocks_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every province's network blocks, written and read back."""
    return stored(network_blocks(rule_index(read_lines_table(spark, folder, RULE_TABLE))), "network-blocks")
