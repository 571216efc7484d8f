"""Size-checked broadcast of dimension and lookup tables.

A side is broadcast only after counting it proves it small.  Above the bound the
DataFrame is returned unchanged and the planner (with adaptive execution) picks a
shuffle join instead, so a lookup that grows with the data cannot exhaust
executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` as it is."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
