"""Building blocks for the equivalent DuckDB statements kept beside each plan.

Each plan module keeps a plain SQL statement that computes the same result
over the input tables registered as views; the tests run both and compare.
These helpers spell the shared parsing rules once, in DuckDB syntax.
"""

from __future__ import annotations


def num(col: str) -> str:
    """DuckDB expression: the text as a DOUBLE when it is a plain number, else NULL."""
    return (
        f"(CASE WHEN regexp_matches({col}, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$') "
        f"THEN CAST(trim({col}, ' \t\r\n') AS DOUBLE) END)"
    )


def integer(col: str) -> str:
    """DuckDB expression: integer text (zero padding allowed) as INTEGER, else NULL."""
    return f"(CASE WHEN regexp_matches({col}, '^\\s*[+-]?[0-9]+\\s*$') THEN CAST(trim({col}, ' \t\r\n') AS INTEGER) END)"


def contains_any(col: str, needles: tuple[str, ...]) -> str:
    return "(" + " OR ".join(f"contains({col}, '{n}')" for n in needles) + ")"
