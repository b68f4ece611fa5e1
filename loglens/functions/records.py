"""Column expressions for positional, delimited records and their rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
_MINUS_DIGITS = r"\A-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_fields(line: Column | str) -> Column:
    """Fields of a line after dropping trailing U+0020 spaces, split at each single space."""
    return F.split(F.rtrim(_col(line)), " ", -1)


def strict_int(text: Column | str) -> Column:
    """INT when the text is an optional sign plus ASCII digits within 32 bits, else NULL."""
    text = _col(text)
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("int"))


def strict_long(text: Column | str) -> Column:
    """BIGINT when the text is an optional '-' plus ASCII digits within 64 bits, else NULL."""
    text = _col(text)
    return F.when(text.rlike(_MINUS_DIGITS), text.try_cast("bigint"))


def or_null_text(value: Column | str) -> Column:
    """The value as text, with NULL written as 'null'."""
    return F.coalesce(_col(value).cast("string"), F.lit("null"))


def person_text(name: Column | str, age: Column | str, fv: Column | str) -> Column:
    """Render a person as 'name: N, age: A, fv: F'."""
    return F.concat(
        F.lit("name: "), or_null_text(name),
        F.lit(", age: "), or_null_text(age),
        F.lit(", fv: "), or_null_text(fv),
    )


def key_value_line(key: Column | str, value: Column | str) -> Column:
    """Render a message as key, one space, value; NULL parts print as 'null'."""
    return F.concat(or_null_text(key), F.lit(" "), or_null_text(value))


def utf8_text(data: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(_col(data).cast("string"))


def salt(buckets: int, *identity: Column | str) -> Column:
    """A deterministic salt in [0, buckets) hashed from the row's identity columns.

    Deterministic salts keep shuffle map output stable when a lost task is
    recomputed, unlike a random draw.
    """
    if buckets < 1:
        raise ValueError("salt buckets must be at least 1")
    return F.pmod(F.xxhash64(*[_col(c) for c in identity]), F.lit(buckets)).cast("int")
