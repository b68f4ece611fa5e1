"""Range join: label each row with the closed interval that contains its key.

A plain ``BETWEEN`` join has no equality key, so Spark plans it as a nested
loop (rows x rules).  Instead every rule is exploded over the fixed-width
buckets its range touches, and rows join on ``key >> shift == bucket`` with
the ``BETWEEN`` test as a residual condition.  That plans as a hash join.

The bucket width follows the rules' lengths, so that a rule touches few buckets
and a bucket holds few rules.  Where some rules are so much longer than the rest
that one width would crowd many rules into a bucket, they get a bucket table of
their own, and rows join with each table in turn.  Usually there is one.

The rules are stored once for each index, so that later jobs and micro-batches
that use it do not parse them again.

Rules must be disjoint for a lookup to be unambiguous.  Of two overlapping rules
one holds the other's start, so looking up every start finds every overlap.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.session import stored

BUCKET = "_bucket"
RULE_START = "_rule_start"
RULE_END = "_rule_end"
MAX_SHIFT = 62
#: Where a bucket would hold more rules than this, rules of uneven length get tables of their own.
CROWDED = 32
#: Lengths are uneven if the shortest rules alone would have buckets this much narrower, in bits.
UNEVEN_BITS = 5
#: What a row takes in a broadcast hash table, beside its texts.  The table's memory doubles as it grows, so up to half is unused.
HASHED_ROW_BYTES = 64


class OverlappingRulesError(ValueError):
    """Raised when two distinct rules share at least one number."""


@dataclass(frozen=True)
class BucketTable:
    """Rules of similar length, one row for each bucket of ``2 ** shift`` numbers they touch."""

    rows: DataFrame
    shift: int
    broadcast: bool

    def side(self) -> DataFrame:
        """The table, hinted for a broadcast or for a sort-merge join.

        Beyond the broadcast bound the merge hint keeps adaptive execution from
        turning the join into a broadcast at run time: compressed shuffle
        bytes can look small while the in-memory hash table would not be.
        """
        return F.broadcast(self.rows) if self.broadcast else self.rows.hint("merge")


@dataclass(frozen=True)
class RangeIndex:
    """Rules (``_rule_start``, ``_rule_end`` and the payload columns) and their bucket tables."""

    rules: DataFrame
    tables: tuple[BucketTable, ...]
    payload: tuple[str, ...]


@dataclass(frozen=True)
class _Lengths:
    """Rules whose length has the same number of bits."""

    bits: int
    rules: int
    span: float
    text_bytes: int


def choose_shift(rule_count: int, total_span: float, buckets_per_rule: int) -> int:
    """Smallest shift whose bucket width keeps span/width <= buckets_per_rule * n."""
    if rule_count <= 0 or total_span <= 0:
        return 0
    target = total_span / (buckets_per_rule * rule_count)
    if target <= 1:
        return 0
    return min(MAX_SHIFT, math.ceil(math.log2(target)))


def _split(lengths: list[_Lengths], buckets_per_rule: int) -> list[tuple[int, list[_Lengths]]]:
    """(shift, lengths) of the tables needed; ``lengths`` ascends by bits."""
    def shift(part: list[_Lengths]) -> int:
        return choose_shift(sum(x.rules for x in part), sum(x.span for x in part), buckets_per_rule)

    for cut in range(len(lengths) - 1, 0, -1):
        if shift(lengths[:cut]) <= shift(lengths) - UNEVEN_BITS:
            return _split(lengths[:cut], buckets_per_rule) + _split(lengths[cut:], buckets_per_rule)
    return [(shift(lengths), lengths)]


def _buckets(rules: DataFrame, shift: int) -> DataFrame:
    """Each rule once for every bucket it touches."""
    return rules.select("*", F.explode(F.sequence(F.shiftright(RULE_START, shift), F.shiftright(RULE_END, shift))).alias(BUCKET))


def build_range_index(
    rules: DataFrame,
    start: str = "start_num",
    end: str = "end_num",
    payload: tuple[str, ...] = ("province",),
    shift: int | None = None,
    buckets_per_rule: int = 4,
    max_broadcast_bytes: int = 128 << 20,
) -> RangeIndex:
    """Explode ``rules`` (start <= end, BIGINT bounds) over buckets.

    Stores the rules as they are now in the checkpoint folder; an index built later sees
    changed rule files.  Small aggregates over them size the buckets: at most 65 rows come back.
    A table goes to the executors whole while its estimated size is below
    ``max_broadcast_bytes``; any larger one is joined by shuffle.  ``shift`` sets one width for all.
    """
    ranged = stored(rules.select(
        F.col(start).cast("bigint").alias(RULE_START),
        F.col(end).cast("bigint").alias(RULE_END),
        *[F.col(c) for c in payload],
    ), "rules")
    span = F.col(RULE_END).cast("double") - F.col(RULE_START).cast("double")
    bits = F.ceil(F.log2(span + 2)).cast("int")
    unusable = F.col(RULE_START).isNull() | F.col(RULE_END).isNull() | (F.col(RULE_START) > F.col(RULE_END))
    text_bytes = reduce(Column.__add__, [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in payload], F.lit(0))
    sizes = ranged.groupBy(F.when(~unusable, bits).alias("bits")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(span).alias("span"), F.sum(text_bytes).alias("text")).collect()
    if bad := sum(r["n"] for r in sizes if r["bits"] is None):
        raise ValueError(f"{bad} rules have a NULL bound or start above end")
    lengths = sorted((_Lengths(r["bits"], r["n"], r["span"], r["text"]) for r in sizes), key=lambda x: x.bits)
    if shift is not None and not 0 <= shift <= MAX_SHIFT:
        raise ValueError(f"shift must be in [0, {MAX_SHIFT}]")
    parts = [(shift, lengths)] if shift is not None else _split(lengths, buckets_per_rule)
    if len(parts) > 1:
        common = choose_shift(sum(x.rules for x in lengths), sum(x.span for x in lengths), buckets_per_rule)
        most = _buckets(ranged, common).groupBy(BUCKET).count().agg(F.max("count")).first()[0]
        parts = parts if most > CROWDED else [(common, lengths)]
    tables = []
    for width, part in parts:
        count = sum(x.rules for x in part)
        touched = 2 * count + sum(x.span for x in part) / 2.0**width
        size = touched * 2 * (HASHED_ROW_BYTES + sum(x.text_bytes for x in part) / max(count, 1))
        own = ranged if len(parts) == 1 else ranged.where(bits.between(part[0].bits, part[-1].bits))
        tables.append(BucketTable(_buckets(own, width), width, size <= max_broadcast_bytes))
    return RangeIndex(ranged, tuple(tables), tuple(payload))


def overlapping_pairs(index: RangeIndex, payload: str = "province") -> DataFrame:
    """Every unordered pair of distinct rules whose closed ranges share a number.

    Pairs are written smaller rule first in (start, end, payload) order.  Each
    pair is produced once, where the earlier rule holds the later one's start.
    """
    columns = (RULE_START, RULE_END, payload)
    b = index.rules.select(*[F.col(c).alias(f"b_{n}") for c, n in zip(columns, ("start", "end", "payload"))])
    pairs = []
    for table in index.tables:
        a = table.side().select(*[F.col(c).alias(f"a_{n}") for c, n in zip(columns, ("start", "end", "payload"))], BUCKET)
        a_before_b = F.struct("a_start", "a_end", "a_payload") < F.struct("b_start", "b_end", "b_payload")
        same_bucket = F.col(BUCKET) == F.shiftright("b_start", table.shift)
        pairs.append(b.join(a, same_bucket & F.col("b_start").between(F.col("a_start"), F.col("a_end")) & a_before_b))
    return reduce(DataFrame.union, pairs).select("a_start", "a_end", "a_payload", "b_start", "b_end", "b_payload")


def assert_disjoint(index: RangeIndex) -> RangeIndex:
    """Fail when two distinct rules overlap; returns the index for chaining.

    Runs one job over the rules and brings at most one row back.
    """
    if hit := overlapping_pairs(index, index.payload[0]).limit(1).collect():
        raise OverlappingRulesError(f"range rules overlap: {tuple(hit[0][:3])} and {tuple(hit[0][3:])}")
    return index


def range_join(
    df: DataFrame,
    key: str,
    index: RangeIndex,
    keep_bounds: bool = False,
    how: str = "left",
) -> DataFrame:
    """Join each row of ``df`` to the rule whose closed range contains ``df[key]``.

    With disjoint rules a key lies in at most one rule, so a left join keeps
    exactly one output row per input row; unmatched rows and NULL keys get NULL
    rule columns.  ``how='left_anti'`` keeps only rows that no rule covers.
    A table beyond the broadcast bound is joined by a sort-merge join on the bucket, in which
    adaptive execution splits a bucket that holds a large share of the rows.
    """
    if how not in ("left", "left_anti"):
        raise ValueError("how must be left or left_anti")
    columns = df.columns
    names = [RULE_START, RULE_END, *index.payload]
    found = [f"_found_{name}" for name in names]
    for k, table in enumerate(index.tables):
        rules = table.side().select(*[F.col(c).alias(f"_rule{k}_{c}") for c in names], F.col(BUCKET).alias(f"_bucket{k}"))
        bucket: Column = F.shiftright(F.col(key), table.shift)
        if not table.broadcast:  # rows without a key match nothing, wherever they go
            bucket = F.coalesce(bucket, F.xxhash64(*columns))
        inside = F.col(key).between(F.col(f"_rule{k}_{RULE_START}"), F.col(f"_rule{k}_{RULE_END}"))
        df = df.join(rules, (bucket == F.col(f"_bucket{k}")) & inside, how)
    if how == "left_anti":
        return df
    matched = [F.when(F.col(f"_rule{k}_{RULE_START}").isNotNull(), F.struct(*[F.col(f"_rule{k}_{c}").alias(f) for c, f in zip(names, found)]))
               for k in range(len(index.tables))]
    if len(matched) == 1:
        rule = {c: F.col(f"_rule0_{c}") for c in names}
    else:
        df = df.withColumn("_match", F.coalesce(*matched))
        rule = {c: F.col("_match")[f] for c, f in zip(names, found)}
    extra = [rule[c].alias(c) for c in index.payload]
    if keep_bounds:
        extra = [rule[RULE_START].alias("start_num"), rule[RULE_END].alias("end_num"), *extra]
    return df.select(*columns, *extra)
