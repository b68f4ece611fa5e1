"""Address-range rules parsed from pipe-separated rule lines.

A rule line has at least 7 '|'-separated fields.  Fields 2 and 3 are the
start and end numbers of a closed range (optional '-' plus ASCII digits within
signed 64 bits, start <= end) and field 6 is the province, kept verbatim ('' is
a real province).  Other fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.addresses import pipe_fields
from loglens.functions.records import strict_long

MIN_FIELDS = 7
START_FIELD, END_FIELD, PROVINCE_FIELD = 2, 3, 6


def _with_rule_parts(lines: DataFrame) -> DataFrame:
    fields = pipe_fields("value")
    start = strict_long(F.get(fields, START_FIELD))
    end = strict_long(F.get(fields, END_FIELD))
    valid = (F.size(fields) >= MIN_FIELDS) & start.isNotNull() & end.isNotNull() & (start <= end)
    return lines.select(
        "value",
        start.alias("start_num"),
        end.alias("end_num"),
        F.get(fields, PROVINCE_FIELD).alias("province"),
        F.coalesce(valid, F.lit(False)).alias("_valid"),
    )


def parse_rules(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Distinct valid rules ``(start_num, end_num, province)``.

    Lenient mode (the default) skips lines that cannot be rules; strict mode
    fails the job on the first such line, quoting it.
    """
    parts = _with_rule_parts(lines)
    if strict:
        parts = parts.withColumn(
            "_valid",
            F.when(F.col("_valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("malformed rule line: "), F.col("value")))
            ),
        )
    return parts.where("_valid").select("start_num", "end_num", "province").distinct()


def rejected_rule_lines(lines: DataFrame) -> DataFrame:
    """Every line occurrence that cannot serve as a rule, value unchanged."""
    return _with_rule_parts(lines).where(~F.col("_valid")).select("value")
