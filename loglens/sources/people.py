"""People records: space-separated ``name age fv`` lines (fv is a looks score)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.records import space_fields, strict_int


def parse_people(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """One row per line: ``name`` (field 0, verbatim), ``age`` and ``fv`` as INT or NULL.

    Trailing spaces are dropped before splitting at each single space; extra
    fields are ignored.
    """
    fields = space_fields("value")
    cols = [
        F.get(fields, 0).alias("name"),
        strict_int(F.get(fields, 1)).alias("age"),
        strict_int(F.get(fields, 2)).alias("fv"),
    ]
    return lines.select(*(["value"] if keep_line else []), *cols)


def rejected_people_lines(lines: DataFrame) -> DataFrame:
    """Line occurrences without a non-empty name, an integer age and an integer fv."""
    people = parse_people(lines, keep_line=True)
    bad = F.col("age").isNull() | F.col("fv").isNull() | (F.coalesce(F.col("name"), F.lit("")) == "")
    return people.where(bad).select("value")
