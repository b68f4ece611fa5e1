"""A range lookup callable from SQL, which Spark plans as a hash join."""

from __future__ import annotations

from pyspark.sql import SparkSession

from loglens import UNKNOWN_LABEL
from loglens.operators.ranges import BUCKET, RULE_END, RULE_START, RangeIndex


def register_range_function(
    spark: SparkSession,
    index: RangeIndex,
    name: str = "ip_province",
    label: str = "province",
    default: str = UNKNOWN_LABEL,
) -> None:
    """Register ``name(key BIGINT) -> STRING`` as a session SQL function.

    The rules of ``index`` must be disjoint.  A key inside a range gets its label; other keys, and
    NULL, get ``default``.  The bucket tables become session views.  The hint matters: without it
    a table that is not broadcast would be searched row by row.
    """
    lookups = []
    for k, table in enumerate(index.tables):
        view = f"{name}_rules_{k}"
        table.rows.createOrReplaceTempView(view)
        hint = "broadcast" if table.broadcast else "shuffle_hash"
        lookups.append(
            f"(SELECT /*+ {hint}({view}) */ {label} FROM {view} WHERE {BUCKET} = shiftright(key, {table.shift}) "
            f"AND key BETWEEN {RULE_START} AND {RULE_END})"
        )
    text = default.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(key BIGINT) RETURNS STRING "
        f"RETURN coalesce({', '.join(lookups)}, '{text}')"
    )
