"""Whole-table statistics applied back to every row: fills and scalings.

Each pass computes all the statistics it needs in one aggregate, whose single
row is brought to the driver (a handful of numbers) and applied as literals.
Rows never move for this: the aggregate is partial per task, and the
literals are folded into the next projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_stats(df: DataFrame, exprs: dict[str, Column]) -> dict[str, object]:
    """Evaluate named aggregate expressions in one pass; returns name → value."""
    if not exprs:
        return {}
    row = df.agg(*[e.alias(n) for n, e in exprs.items()]).first()
    return row.asDict()


def fill_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with the column mean (as a double; all-null stays null)."""
    means = column_stats(df, {c: F.avg(F.col(c).cast("double")) for c in cols})
    return df.withColumns({
        c: F.coalesce(F.col(c).cast("double"), F.lit(means[c]).cast("double")) for c in cols})


def fill_median_approx(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Fill nulls with the column's approximate median, an observed value.

    ``percentile_approx`` keeps a mergeable summary per task, with a rank
    error of at most 1 / ``accuracy`` of the row count.
    """
    medians = column_stats(df, {c: F.percentile_approx(c, 0.5, accuracy) for c in cols})
    dtypes = dict(df.dtypes)
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(medians[c]).cast(dtypes[c])) for c in cols})


def minmax_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[object, object]]:
    stats = column_stats(df, {
        **{f"min_{c}": F.min(c) for c in cols}, **{f"max_{c}": F.max(c) for c in cols}})
    return {c: (stats[f"min_{c}"], stats[f"max_{c}"]) for c in cols}


def scaled(c: str, lo: object, hi: object) -> Column:
    """(x − min) / (max − min); a constant column gives 0, null stays null."""
    x = F.col(c).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def minmax_scale(df: DataFrame, cols: Sequence[str],
                 stats: dict[str, tuple[object, object]] | None = None) -> DataFrame:
    """Scale each column to [0, 1] over all rows (nulls skipped and kept)."""
    stats = stats or minmax_stats(df, cols)
    return df.withColumns({c: scaled(c, *stats[c]) for c in cols})


def rescale(df: DataFrame, col: str, out: str, lo: float, hi: float) -> DataFrame:
    """lo + (x − min) / (max − min) × (hi − lo); null everywhere when max = min."""
    mn, mx = minmax_stats(df, [col])[col]
    x = F.col(col)
    if mn is None or mx is None or mn == mx:
        return df.withColumn(out, F.lit(None).cast("double"))
    span = F.lit(float(mx) - float(mn))
    return df.withColumn(out, F.lit(float(lo)) + (x - F.lit(float(mn))) / span * F.lit(float(hi - lo)))
