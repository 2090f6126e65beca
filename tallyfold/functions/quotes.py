"""Parsing rules for raw quote lines and the wide quote layout.

A quote line holds three 7-field blocks (EURUSD, EURGBP, EURCHF), each
``date, time, open, max, min, close, volume``. Blocks of one line are not
aligned in time: each carries its own date and time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Instruments in block order, with the lower-case prefix of their columns.
SYMBOLS = ("EURUSD", "EURGBP", "EURCHF")
PREFIXES = ("eurusd", "eurgbp", "eurchf")
# Fields of one 7-field block, in order; "max" is the bar's high, "min" its low.
BLOCK_FIELDS = ("date", "time", "open", "max", "min", "close", "volume")
BLOCK_WIDTH = 7
LINE_FIELDS = 21
# Long-form names of the block fields.
LONG_NAMES = {"date": "date", "time": "time", "open": "open", "max": "high", "min": "low",
              "close": "close", "volume": "volume"}

WIDE_COLUMNS = tuple(f"{p}_{f}" for p in PREFIXES for f in BLOCK_FIELDS)
TEXT_FIELDS = ("date", "time")

# Characters up to U+0020 that numeric parsing ignores at both ends.
_EDGE_CHARS = "".join(chr(c) for c in range(0x21))
# A decimal literal: optional sign, digits with an optional dot, optional exponent.
_DECIMAL = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"
_NAN = "^[+-]?NaN\\z"
_INTEGER = "^[+-]?[0-9]+\\z"


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (zero-based) of a split line; null when missing."""
    return F.get(fields, F.lit(index))


def wide_schema_ddl() -> str:
    """DDL of the 21-column wide layout: dates and times text, numbers float."""
    parts = []
    for p in PREFIXES:
        for f in BLOCK_FIELDS:
            parts.append(f"{p}_{f} {'string' if f in TEXT_FIELDS else 'float'}")
    return ", ".join(parts)


def _edge_trimmed(text: Column) -> Column:
    return F.trim(text, F.lit(_EDGE_CHARS))


def lenient_number(text: Column, dtype: str = "float") -> Column:
    """Parse a decimal literal or NaN, ignoring characters up to U+0020 at both ends.

    Anything else (``x``, ``N/A``, ``null``, ``1.09O5``, a lone ``-``, empty)
    gives null.
    """
    t = _edge_trimmed(text)
    return (
        F.when(t.rlike(_DECIMAL), t.try_cast(dtype))
        .when(t.rlike(_NAN), F.lit(float("nan")).cast(dtype))
        .otherwise(F.lit(None).cast(dtype))
    )


def strict_number(text: Column, what: str, dtype: str = "double") -> Column:
    """Like :func:`lenient_number`, but an unusable value fails the job."""
    t = _edge_trimmed(text)
    bad = F.concat(F.lit(f"unusable {what}: '"), F.coalesce(text, F.lit("<missing>")), F.lit("'"))
    return (
        F.when(t.rlike(_DECIMAL), t.try_cast(dtype))
        .when(t.rlike(_NAN), F.lit(float("nan")).cast(dtype))
        .otherwise(F.raise_error(bad).cast(dtype))
    )


def strict_int(text: Column, what: str) -> Column:
    """A 32-bit integer (optional sign, then digits only); anything else fails the job."""
    parsed = F.when(text.rlike(_INTEGER), text.try_cast("int"))
    bad = F.concat(F.lit(f"unusable {what}: '"), F.coalesce(text, F.lit("<missing>")), F.lit("'"))
    return F.when(parsed.isNotNull(), parsed).otherwise(F.raise_error(bad).cast("int"))


def year_prefix(date: Column) -> Column:
    """The first four characters of a date text (all of it if shorter), unvalidated."""
    return F.substring(date, 1, 4)


def month_key(date: Column) -> Column:
    """``yyyy.MM`` from either ``yyyy.MM.dd`` or ``yyyy-MM-dd``; null if malformed."""
    m = F.regexp_replace(F.substring(date, 1, 7), "-", ".")
    return F.when(m.rlike("^[0-9]{4}\\.[0-9]{2}\\z"), m)


def java_split(line: Column, sep: str = ",") -> Column:
    """Split at every ``sep``, discarding empty fields at the end of the line."""
    stripped = F.rtrim(line, F.lit(sep))
    return F.when((stripped == F.lit("")) & (line != F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(stripped, sep, -1)
    )
