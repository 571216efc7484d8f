"""Lenient parsing of numbers reported as text.

Regulator extracts carry every measure as text.  A value counts when, after
trimming surrounding white space, it is a plain decimal number (optional sign,
optional fraction, optional exponent); anything else (``***``, ``N/A``,
``1,204.5``, empty text) is missing.  All parsing is built from JVM-side
expressions so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, white space around it allowed.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(c) -> Column:
    """The trimmed number text, or NULL when the value is not a number."""
    # One regex pass: no match gives '' (a match is never empty), which becomes NULL.
    return F.nullif(F.regexp_extract(_col(c), NUMBER_PATTERN, 1), F.lit(""))


def parse_number(c) -> Column:
    """Text → DOUBLE; anything that is not a plain number gives NULL."""
    return number_text(c).try_cast("double")


def parse_decimal(c, precision: int = 18, scale: int = 1) -> Column:
    """Text → DECIMAL(precision, scale), rounding halves away from zero."""
    return number_text(c).try_cast("decimal(38,18)").try_cast(f"decimal({precision},{scale})")


def parse_int(c) -> Column:
    """Text of an integer (zero padding allowed) → INT; anything else NULL."""
    return F.nullif(F.regexp_extract(_col(c), INTEGER_PATTERN, 1), F.lit("")).try_cast("int")


def is_blank(c) -> Column:
    """NULL or only white space."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^\s*$")


def month_index(month_text) -> Column:
    """``yyyy-MM`` → months since year 0, for month arithmetic on text months."""
    m = _col(month_text)
    return F.substring(m, 1, 4).try_cast("int") * 12 + F.substring(m, 6, 2).try_cast("int") - 1


def month_text(index) -> Column:
    """The ``yyyy-MM`` of a :func:`month_index`."""
    i = _col(index)
    return F.format_string("%04d-%02d", F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"))
