"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    The maximum is taken over a struct that starts with ``order_col`` and
    continues with every other column, so ties are broken the same way on any
    partitioning. Most keys have one row, so rows go to their key's task as they
    are: reducing them before the shuffle would sort the whole table once more.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(*[F.col(c) for c in [order_col, *rest]])
    return (df.repartition(*keys).groupBy(*keys)
              .agg(F.max(packed).alias("_row"))
              .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in [order_col, *rest]])
              .select(*df.columns))


def first_per_key(df: DataFrame, key: str | Sequence[str], order_col: str) -> DataFrame:
    """One row per ``key``: the row with the least ``order_col`` (ties broken
    by the remaining columns)."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(*[F.col(c) for c in [order_col, *rest]])
    return (df.groupBy(*keys)
              .agg(F.min(packed).alias("_row"))
              .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in [order_col, *rest]])
              .select(*df.columns))
