"""Column expressions for space-separated text.

Tokens follow JVM ``String.split(" ")`` semantics: an empty line gives one
empty token, trailing spaces are dropped (a line of spaces gives no token),
and leading or doubled spaces yield empty tokens.  Only U+0020 splits; tabs,
no-break and ideographic spaces stay inside tokens, and nothing is normalized.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Array of the line's space-separated tokens."""
    line = _col(line)
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def prefix_before_underscore(token: Column | str) -> Column:
    """Text before the first '_' ('' when the token starts with '_')."""
    return F.substring_index(_col(token), "_", 1)


def pair_line(key: Column | str, count: Column | str) -> Column:
    """Render a key and a count as the text '(key,count)'."""
    return F.concat(F.lit("("), _col(key), F.lit(","), _col(count).cast("string"), F.lit(")"))
