"""A folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    sep = "" if folder.endswith("/") else "/"
    return spark.read.parquet(f"{folder}{sep}{name}.parquet")


def read_lines_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table of text lines, keeping only its ``value`` column."""
    return read_table(spark, folder, name).select("value")
