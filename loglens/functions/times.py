"""Column expressions for the times of access-log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY, _HOUR, _MINUTE, _SECOND = 86_400_000, 3_600_000, 60_000, 1000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis(text: Column | str) -> Column:
    """Milliseconds from 1970 to a yyyyMMddHHmmssSSS time, whatever the session time zone.

    NULL unless the text is 17 ASCII digits that form a real time.
    """
    text = _col(text)

    def digits(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("bigint")

    zero = F.lit(0)
    date = F.try_make_timestamp_ntz(*[digits(*at).cast("int") for at in ((1, 4), (5, 2), (7, 2))], zero, zero, zero).cast("date")
    hour, minute, second = digits(9, 2), digits(11, 2), digits(13, 2)
    real = text.rlike(r"\A[0-9]{17}\z") & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(real, F.unix_date(date) * F.lit(_DAY).cast("bigint") + hour * _HOUR + minute * _MINUTE + second * _SECOND + digits(15, 3))


def line_millis(line: Column | str = "value") -> Column:
    """:func:`millis` of the text before a log line's first '|'."""
    return millis(F.substring_index(_col(line), "|", 1))
