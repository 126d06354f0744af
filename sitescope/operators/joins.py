"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (categories, business types, tracts) hold at most tens of
# thousands of rows; above this many rows a side is joined by shuffle instead.
BROADCAST_MAX_ROWS = 200_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most
    ``max_rows`` rows; otherwise return it unchanged for a shuffle join
    (which adaptive execution may still turn into a broadcast at run time)."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
