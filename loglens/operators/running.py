"""Running maxima over a whole table in order, without one task for all rows.

Rows lie in blocks that follow one another, such as the splits of files or the partitions of a sort.
Only the greatest value of each block is carried forward; then every block is judged on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BEFORE, TOP = "_before", "_top"


def with_block_maxima(rows: DataFrame, value: str, block: Sequence[str]) -> DataFrame:
    """Add ``_top``, the greatest ``value`` in the row's block, and ``_before``, that in all earlier blocks.

    ``block`` names one or two columns without NULLs that put the blocks in order.  One task orders the different values
    of the first (one row each), others those of the second.
    """
    outer = block[0]
    so_far = Window.orderBy(outer).rowsBetween(Window.unboundedPreceding, -1)
    tops = rows.groupBy(*block).agg(F.max(value).alias(TOP))
    if len(block) == 1:
        return rows.join(tops.withColumn(BEFORE, F.max(TOP).over(so_far)), outer)
    groups = tops.groupBy(outer).agg(F.max(TOP).alias("_group")).select(outer, F.max("_group").over(so_far).alias("_groups"))
    inside = Window.partitionBy(outer).orderBy(*block[1:]).rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.withColumn("_inside", F.max(TOP).over(inside)).join(groups, outer)
    return rows.join(carried.select(*block, TOP, F.greatest("_groups", "_inside").alias(BEFORE)), list(block))


def earlier_maximum(value: str, block: Sequence[str], order: Sequence[str]) -> F.Column:
    """The greatest ``value`` of all earlier rows, NULL if there is none.

    For rows of :func:`with_block_maxima`; ``order`` puts the rows of a block in order.
    """
    inside = Window.partitionBy(*block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.greatest(F.col(BEFORE), F.max(value).over(inside))
