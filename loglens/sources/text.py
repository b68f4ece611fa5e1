"""Line-oriented text files: one row per line, value exactly as written.

Only '\\n' ends a line, so a carriage return inside a line survives a
write/read round trip unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SEPARATOR = "\n"


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a text file or folder as ``value STRING``, one row per line."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.option("lineSep", LINE_SEPARATOR).text(paths)


def lines_from_values(spark: SparkSession, values: list[str], partitions: int | None = None) -> DataFrame:
    """A ``value STRING`` table from lines held in the program, in ``partitions`` slices.

    For small inputs only: every value passes through the Spark driver.
    """
    df = spark.createDataFrame([(v,) for v in values], "value STRING")
    return df.repartition(partitions) if partitions else df
