"""Reusable multi-key ordering rules, global sorts and ranked top-k.

A rule is a sequence of ``(column, direction)`` pairs kept apart from the
data, so a different rule can be passed to the same job.  Directions compile
to ``asc_nulls_last`` / ``desc_nulls_last`` sort expressions: no arithmetic on
the keys, hence no overflow at the extremes of the value range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Rule = Sequence[tuple[str, str]]

# The default people rule: looks score high to low, then age low to high.
BY_FV_DESC_AGE_ASC: Rule = (("fv", "desc"), ("age", "asc"))


def sort_columns(rule: Rule) -> list[Column]:
    """Sort expressions for a rule; NULLs sort last in either direction."""
    cols = []
    for name, direction in rule:
        d = direction.lower()
        if d == "asc":
            cols.append(F.col(name).asc_nulls_last())
        elif d == "desc":
            cols.append(F.col(name).desc_nulls_last())
        else:
            raise ValueError(f"unknown sort direction {direction!r} for {name!r}")
    return cols


TIE_BREAK = "_tie"


def sort_by(df: DataFrame, rule: Rule) -> DataFrame:
    """Globally sort ``df`` by the rule (range-partitioned sort across tasks).

    A per-row id is the last sort key.  Rows tied on the rule may come in any
    order, but without it the range partitioner would send every row of one
    hot key to a single task; with it the tie is split across tasks.
    """
    return with_tie_break(df).orderBy(*sort_columns(rule), F.col(TIE_BREAK)).drop(TIE_BREAK)


def with_tie_break(df: DataFrame) -> DataFrame:
    """Add ``_tie``: a per-row id, stable for a given input partitioning."""
    return df.select("*", F.monotonically_increasing_id().alias(TIE_BREAK))


def top_k(df: DataFrame, rule: Rule, k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``rule``, with a 1-based INT ``rank`` column first.

    ``orderBy`` + ``limit`` plans as a per-task top-k followed by a merge of at
    most ``k`` rows per task, so only the k winners ever meet in one task.
    """
    order = sort_columns(rule)
    head = df.orderBy(*order).limit(k)
    numbered = head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), "*")
    return numbered.orderBy(rank)


def top_k_per_group(df: DataFrame, groups: Sequence[str], rule: Rule, k: int, rank: str = "rank", salts: int = 32) -> DataFrame:
    """The first ``k`` rows of every group under ``rule``, with a 1-based INT ``rank`` column last.

    ``rule`` should order all rows of a group; ties fall either way.  A group is first cut down in
    ``salts`` parts, so that at most ``salts * k`` rows of it meet in one task, whatever its size.
    """
    order = sort_columns(rule)
    names = df.columns
    columns = [F.col(c) for c in groups]
    part = F.pmod(F.xxhash64(*names), F.lit(salts))
    for window in (Window.partitionBy(*columns, "_part"), Window.partitionBy(*columns)):
        df = df.withColumn("_part", part).withColumn("_rank", F.row_number().over(window.orderBy(*order))).where(F.col("_rank") <= k)
        df = df.select(*names, F.col("_rank").cast("int").alias(rank))
    return df
