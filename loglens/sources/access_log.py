"""Access-log lines: ``ts|ip|host|...``; only field 1, the client address, is used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.addresses import pipe_field, with_address_number

ADDRESS_FIELD = 1


def with_ip_number(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Keep every line and add ``ip_num BIGINT`` (NULL when missing or malformed).

    Strict mode fails the job on the first line without a well-formed address.
    """
    numbered = with_address_number(lines.select("value"), pipe_field("value", ADDRESS_FIELD))
    if strict:
        checked = F.when(F.col("ip_num").isNotNull(), F.col("ip_num")).otherwise(
            F.raise_error(F.concat(F.lit("malformed log line: "), F.col("value")))
        ).cast("bigint")
        return numbered.select("value", checked.alias("ip_num"))
    return numbered


def address_texts(lines: DataFrame) -> DataFrame:
    """Field 1 of every line that has one, exactly as written, as ``ip``."""
    return lines.select(pipe_field("value", ADDRESS_FIELD).alias("ip")).where(F.col("ip").isNotNull())


def rejected_log_lines(lines: DataFrame) -> DataFrame:
    """Every line occurrence whose client address is missing or malformed."""
    return with_ip_number(lines).where(F.col("ip_num").isNull()).select("value")
