"""Text folder sinks.  Every writer fails when the output path already exists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.text import pair_line
from loglens.operators.positions import with_file_positions
from loglens.sources.text import LINE_SEPARATOR, read_lines


def write_lines(lines: DataFrame, path: str, max_files: int | None = None) -> None:
    """Write a one-string-column DataFrame as text, at most ``max_files`` part files.

    Limiting files hash-repartitions the rows by their text, after any
    aggregation has run at full parallelism.
    """
    col = lines.columns[0]
    out = lines.repartition(max_files, col) if max_files else lines
    out.write.mode("errorifexists").option("lineSep", LINE_SEPARATOR).text(path)


def write_pairs(pairs: DataFrame, key: str, count: str, path: str, max_files: int = 4) -> None:
    """Write ``(key,count)`` lines, as a pair RDD's text output looks."""
    write_lines(pairs.select(pair_line(key, count).alias("line")), path, max_files=max_files)


def write_in_order(lines: DataFrame, path: str, order: list[Column]) -> None:
    """Write rows as text part files: by file name, then from top to bottom, they follow ``order``.

    Each task sorts and writes one range, so no task handles all rows.
    """
    col = lines.columns[0]
    out = lines.orderBy(*order).select(col)
    out.write.mode("errorifexists").option("lineSep", LINE_SEPARATOR).text(path)


def write_rejected(lines: DataFrame, path: str) -> DataFrame:
    """Write quarantined lines to a side output and return what was written.

    Parquet keeps them exactly, whatever line ends they hold.
    """
    lines.write.mode("errorifexists").parquet(path)
    return lines.sparkSession.read.schema(lines.schema).parquet(path)


def read_back_lines(spark: SparkSession, path: str, name: str = "line") -> DataFrame:
    """Lines of a text folder, as a multiset."""
    return read_lines(spark, path).withColumnRenamed("value", name)


def read_back_in_order(spark: SparkSession, path: str, name: str = "line") -> DataFrame:
    """``pos, <name>``: lines of a text folder in file order, numbered from 0."""
    return with_file_positions(read_lines(spark, path)).withColumnRenamed("value", name)


def parse_pair_lines(lines: DataFrame, line: str = "line", key: str = "key", count: str = "count") -> DataFrame:
    """Split '(key,count)' lines back into key and BIGINT count (key may hold commas)."""
    body = F.expr(f"substring({line}, 2, length({line}) - 2)")
    return lines.select(
        F.regexp_extract(body, r"(?s)\A(.*),(-?[0-9]+)\z", 1).alias(key),
        F.regexp_extract(body, r"(?s)\A(.*),(-?[0-9]+)\z", 2).cast("bigint").alias(count),
        F.col(line),
    )
