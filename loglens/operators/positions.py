"""Number the rows of a file scan in file order without a single-task window.

Rows of one file split arrive contiguously and in order inside a task, so a
row's position is the number of rows in earlier splits plus its offset inside
its own split.  Only the per-split counts (one row per split) are ordered
globally; the data itself is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_file_positions(scan: DataFrame, pos: str = "pos") -> DataFrame:
    """Add a 0-based BIGINT ``pos`` giving each row's place in file order.

    ``scan`` must be a plain file scan (no shuffle since reading), so that
    ``input_file_name`` and ``input_file_block_start`` describe each row.
    Files are ordered by name, splits by start offset.
    """
    tagged = scan.select(
        "*",
        F.input_file_name().alias("_file"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    blocks = tagged.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "_file", "_block", "_first",
        F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_offset"),
    )
    # One row per file split: adaptive execution broadcasts it when it is small.
    joined = tagged.join(offsets, ["_file", "_block"])
    return joined.select(
        (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint").alias(pos),
        *[F.col(c) for c in scan.columns],
    )


def table_order_key(scan: DataFrame) -> DataFrame:
    """Add ``_order`` (file, split start, row id) describing the scan's storage order."""
    return scan.select(
        "*",
        F.struct(
            F.input_file_name().alias("f"),
            F.input_file_block_start().alias("b"),
            F.monotonically_increasing_id().alias("m"),
        ).alias("_order"),
    )
