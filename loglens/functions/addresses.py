"""Column expressions for dotted IPv4 address text.

An address is folded left to right into a signed 64-bit number: each
'.'-separated part is shifted in eight bits at a time and OR-ed, exactly as a
JVM ``(acc << 8) | part`` loop would do.  Parts are not range-checked, so
'1.2.3' and '1.2.3.256' still give numbers, while text that is not made of
optional-minus-plus-ASCII-digit parts gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A well-formed address after trimming: one or more '.'-separated parts, each an
# optional '-' and ASCII digits.  \A and \z anchor to the whole text.
_ADDRESS_SHAPE = r"\A-?[0-9]+(\.-?[0-9]+)*\z"


def pipe_fields(line: Column | str) -> Column:
    """The line split on every '|', empty fields kept."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, r"\|", -1)


def pipe_field(line: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a line split on every '|'; NULL when absent."""
    return F.get(pipe_fields(line), index)


def normalized_address(text: Column) -> Column:
    """Trim U+0020 spaces at both ends (Spark's trim removes only those), then drop trailing dots."""
    return F.rtrim(F.trim(text), F.lit("."))


def is_wellformed_address(text: Column) -> Column:
    """True when the text parses as an address, NULL-safe (NULL text is False)."""
    number = ip_number(text)
    return number.isNotNull()


# Eight 8-bit steps fill 64 bits, so a part followed by eight or more parts is
# shifted out entirely and only the last eight parts can reach the result.
_FOLD_WIDTH = 8
# A run of 19+ digits may not fit in 64 bits; such rows take the exact loop.
_MAYBE_OVERFLOW = r"[0-9]{19}"


def fold_parts(parts: Column, well_formed: Column, maybe_overflow: Column) -> Column:
    """Fold split address parts into a signed 64-bit number (NULL unless well formed).

    ``(acc << 8) | part`` distributes over OR, so when every part fits in 64
    bits the fold equals OR-ing each of the last eight parts shifted by 8 bits
    per later part.  The terms are unconditional, so the split is evaluated
    once per row and shared.  Validity is OR-ed in as a mask that is 0 or NULL;
    only texts with a 19+ digit run check every part with a higher-order
    function.
    """
    fast = F.lit(0).cast("bigint")
    for j in range(_FOLD_WIDTH):
        part = F.try_element_at(parts, F.lit(-(j + 1))).try_cast("bigint")
        fast = fast.bitwiseOR(F.coalesce(F.shiftleft(part, 8 * j), F.lit(0).cast("bigint")))
    overflow = F.exists(parts, lambda p: p.try_cast("bigint").isNull())
    mask = (
        F.when(~well_formed, F.lit(None).cast("bigint"))
        .when(maybe_overflow & overflow, F.lit(None).cast("bigint"))
        .otherwise(F.lit(0).cast("bigint"))
    )
    return fast.bitwiseOR(mask)


def ip_number(text: Column | str) -> Column:
    """Fold a dotted address into a signed 64-bit number, or NULL when malformed."""
    text = F.col(text) if isinstance(text, str) else text
    cleaned = normalized_address(text)
    return fold_parts(
        F.split(cleaned, r"\.", -1),
        F.coalesce(cleaned.rlike(_ADDRESS_SHAPE), F.lit(False)),
        cleaned.rlike(_MAYBE_OVERFLOW),
    )


def with_address_number(df: DataFrame, text: Column, name: str = "ip_num") -> DataFrame:
    """Add column ``name``: the address number of ``text``."""
    return df.select("*", ip_number(text).alias(name))


def log_ip_number(line: Column | str) -> Column:
    """Numeric client address of an access-log line (field 1), or NULL."""
    return ip_number(pipe_field(line, 1))
