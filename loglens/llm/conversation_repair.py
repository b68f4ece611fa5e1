"""Repair conversations whose turns are missing, doubled, cut short or under the wrong role.

A sound conversation may open with a system turn; then user and assistant speak in turn, and the
assistant has the last word.  :mod:`loglens.llm.turn_grammar` finds the cheapest edits that lead there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.turn_grammar import cheapest_repairs, turn_actions

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
FAULTS = (BLANK, DUPLICATE, TRUNCATED)
SOUND_PAIRS = ("su", "ua", "au")
_SPACES = " \t\n\v\f\r"
#: Turns of one conversation whose symbols are gathered at a time, as a power of two.
_SEGMENT_BITS = 12


def _same(a: DataFrame, b: DataFrame, key: str) -> Column:
    return a[key].eqNullSafe(b[key])


def examined(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, ``fault`` (null: none) and ``place``, which rises with the order of turns.

    Turns go by ``turn``, nulls first and ties by role and text.  Long conversations lie in several partitions.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(order[1])) > 1
    written = F.rtrim(F.col("text"), F.lit(_SPACES))
    fault = (
        F.when(written == "", BLANK).when(earlier, DUPLICATE)
        .when(~F.right(written, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    )
    judged = rows.withColumn("fault", fault)
    return (
        judged.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id()).checkpoint()
    )


def repairs(rows: DataFrame) -> DataFrame:
    """conv_id, cost, audit, illegal, and for each turn its ``place`` and ``action`` (see ``turn_actions``).

    A conversation takes one letter a turn here, as in its audit; its texts stay where they are.
    """
    initial = F.left("role", F.lit(1))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin(BLANK, DUPLICATE), "x").when(F.col("fault") == TRUNCATED, F.upper(role)).otherwise(role)

    def letters(field: str) -> Column:
        return F.array_join(F.transform("turns", lambda t: t[field]), "").alias(field)

    segments = (
        rows.select("conv_id", "place", role.alias("roles"), symbol.alias("symbols"))
        .groupBy("conv_id", F.shiftright("place", _SEGMENT_BITS).alias("segment"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "roles", "symbols"))).alias("turns"))
        .select("conv_id", F.struct(F.col("turns")[0]["place"].alias("place"), letters("roles"), letters("symbols")).alias("part"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
        .select("conv_id", "parts.place", "parts.roles", "parts.symbols")
    )
    conversation = segments.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, roles, symbols = (batch[c].to_pylist() for c in ("place", "roles", "symbols"))
            words = ["".join(parts) for parts in symbols]
            found = cheapest_repairs(words)
            actions = {word: turn_actions(word, edits) for word, (_, edits) in found.items()}
            spoken = ["".join(parts) for parts in roles]
            illegal = {r: sum(r[i:i + 2] not in SOUND_PAIRS for i in range(len(r) - 1)) for r in set(spoken)}
            places = [[start + i for start, part in zip(*pair) for i in range(len(part))] for pair in zip(starts, symbols)]
            yield pa.RecordBatch.from_arrays([
                batch["conv_id"], pa.array([found[w][0] for w in words], pa.int64()), pa.array([found[w][1] for w in words], pa.string()),
                pa.array([illegal[r] for r in spoken], pa.int64()), pa.array(places, pa.list_(pa.int64())),
                pa.array([actions[w] for w in words], pa.list_(pa.string())),
            ], names=["conv_id", "cost", "audit", "illegal", "place", "action"])

    return segments.mapInArrow(
        run, f"conv_id {conversation}, cost long, audit string, illegal long, place array<long>, action array<string>")


def applied(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place, step, role and text, in order of place and step."""
    actions = found.select(F.explode(F.arrays_zip("place", "action")).alias("to")).select("to.place", "to.action").where("action <> ''")

    def turn(letter: Column) -> Column:
        role = F.when(letter == "K", F.col("role")).when(F.lower(letter) == "u", "user").otherwise("assistant")
        return F.struct(role.alias("role"), F.when(letter.isin("u", "a"), "").otherwise(F.col("text")).alias("text"))

    return (
        rows.join(actions, "place")
        .select("conv_id", "place", F.posexplode(F.transform(F.split("action", ""), turn)).alias("step", "new"))
        .select("conv_id", "place", "step", "new.role", "new.text")
    )


def repaired(turns: DataFrame) -> DataFrame:
    """Sound conversations made from ``turns`` with the cheapest edits: conv_id, place, step, role and text.

    Null roles and texts count as one space, so such turns are renamed or go.  Repeated turns of a conversation go.
    Rows without conv_id form one conversation.  An empty table gives no rows; other columns are ignored.
    """
    rows = examined(turns)
    return applied(rows, repairs(rows))


def line_digests(lines: DataFrame, key: str, order: list[str], line: str) -> DataFrame:
    """``key`` and ``sha256`` of each group's lines in order, with line feeds between them.

    A group is read as a stream, so its length does not matter.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for group, text in zip(batch[key].to_pylist(), batch[line].to_pylist()):
                if digest is None or group != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = group, hashlib.sha256(text.encode())
                else:
                    digest.update(b"\n" + text.encode())
            yield pack(done)
        if digest is not None:
            yield pack([(current, digest.hexdigest())])

    kind = lines.schema[key].dataType.simpleString()

    def pack(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({key: [d[0] for d in done], "sha256": [d[1] for d in done]},
                                          pa.schema([(key, _ARROW[kind]), ("sha256", pa.string())]))

    return lines.repartition(key).sortWithinPartitions(key, *order).select(key, line).mapInArrow(run, f"{key} {kind}, sha256 string")


_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired.

    One row for every conv_id of ``conversations``, also where ``turns`` has none left: turn numbers missing in
    between (gaps), turns by their first fault, neighbours out of order (illegal), cost and audit of the edits, and a
    digest of the repaired turns.
    """
    rows = examined(turns)
    found = repairs(rows).checkpoint()
    counts = (
        rows.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("fault") == f).alias(f) for f in FAULTS])
        .groupBy("conv_id").agg(
            (F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"), *[F.sum(f).alias(f) for f in FAULTS])
    )
    lines = applied(rows, found).select("conv_id", "place", "step", F.concat_ws(":", "role", "text").alias("line"))
    digests = line_digests(lines, "conv_id", ["place", "step"], "line")
    every = conversations.select("conv_id").distinct()
    joined = every
    for part in (counts, found, digests):
        joined = joined.join(part, _same(every, part, "conv_id"), "left")
    numbers = [F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c) for c in ("gaps", *FAULTS, "illegal", "cost")]
    nothing = F.lit(hashlib.sha256().hexdigest())
    return joined.select(every["conv_id"], *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("sha256", nothing).alias("repaired_sha256"))
