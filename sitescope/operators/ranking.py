"""Positions in a sort order without moving all rows into one task.

``row_number()`` over a window with no ``partitionBy`` (or one partitioned by
a key that holds a third of the rows) sorts everything in a single task. The
operators here sort with range partitioning instead, count the rows of each
sorted partition, and add each partition's offset: the only data that meets
in one place is one count per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitescope.operators.joins import sized_broadcast

ColumnOrName = Column | str

_PID, _IDX, _OFF, _CNT = "_rk_pid", "_rk_idx", "_rk_off", "_rk_cnt"


def with_row_number(df: DataFrame, order: Sequence[ColumnOrName], name: str = "row_number") -> DataFrame:
    """Add the 1-based position of every row in the given total order.

    The sorted rows are checkpointed to the reliable checkpoint folder, which
    fixes their partitions and order; a recomputation after a lost executor
    then reads the same files and yields the same numbers.
    """
    ordered = df.orderBy(*order).checkpoint(eager=True)
    indexed = (ordered
               .withColumn(_PID, F.spark_partition_id())
               .withColumn(_IDX, F.monotonically_increasing_id()
                           - F.col(_PID).cast("long") * F.lit(1 << 33)))
    # One row per sorted partition: the running total gives each its offset.
    per_partition = indexed.groupBy(_PID).agg(F.count(F.lit(1)).alias(_CNT))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_partition.select(
        _PID, F.coalesce(F.sum(_CNT).over(before), F.lit(0)).alias(_OFF))
    return (indexed.join(F.broadcast(offsets), _PID)
                   .withColumn(name, F.col(_OFF) + F.col(_IDX) + 1)
                   .drop(_PID, _IDX, _OFF))


def among_first(df: DataFrame, draw: str, key: str, count: int, bins: int = 1 << 14) -> Column:
    """Whether a row is one of the first ``count`` by ``draw``, a number spread evenly over
    [0, 1), and ``key``. Counts per bin lead to the bin of the last such row, so that only
    the rows of that bin are sorted."""
    if count <= 0:
        return F.lit(False)
    bin_of = F.floor(F.col(draw) * bins)
    for b, n in sorted(df.groupBy(bin_of.alias("bin")).count().collect()):
        if n >= count:
            break
        count -= n
    last = df.where(bin_of == b).select(draw, key).orderBy(draw, key).limit(count).collect()[-1]
    return (F.col(draw) < last[0]) | ((F.col(draw) == last[0]) & (F.col(key) <= last[1]))


def with_group_row_number(df: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName],
                          name: str = "row_number") -> DataFrame:
    """1-based position of every row within its group, in the given order.

    Equivalent to ``row_number()`` partitioned by ``group`` but safe when one
    group holds most rows: positions come from one global sort, minus the
    first position of the group.
    """
    numbered = with_row_number(df, [*group, *order], "_rk_global")
    starts = numbered.groupBy(*group).agg(F.min("_rk_global").alias("_rk_start"))
    return (numbered.join(F.broadcast(starts), list(group), "left")
                    .withColumn(name, F.col("_rk_global") - F.col("_rk_start") + 1)
                    .drop("_rk_global", "_rk_start"))


def dense_codes(values: DataFrame, value_col: str, name: str, *, start: int = 0) -> DataFrame:
    """Code each distinct non-null value of ``value_col`` by its sorted position.

    Returns one row per value with codes ``start``, ``start + 1``, ... in
    ascending order (numbers numerically, strings by code point).
    """
    distinct = values.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    numbered = with_row_number(distinct, [F.col(value_col).asc()], "_rk_pos")
    return numbered.select(value_col, (F.col("_rk_pos") - 1 + start).cast("int").alias(name))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in the given order, with their rank.

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle,
    so each task sends at most ``k`` rows per group and a hot group stays
    cheap.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                    group: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Linearly interpolated quantiles of the non-null values, per group.

    The q-quantile of sorted values v0..v(n-1) lies at position q × (n − 1).
    A first pass finds, with ``percentile_approx``, values bracketing each
    target position. A second pass counts each distinct value inside its
    bracket, and all values below it as one; counts are partial sums per
    task, so no task receives the copies of a tied value. Running totals of
    these counts give the values at the target positions. If a bracket turns
    out not to contain its target, all distinct values are counted instead, so
    the result is exact either way. Returns one row per group with ``n`` and one
    column ``q_<i>`` per entry of ``probs``.
    """
    keyed = list(group) or ["_qg"]
    if not group:
        df = df.withColumn("_qg", F.lit(0))
    values = df.select(*keyed, F.col(value_col).cast("double").alias("_qv")).where(F.col("_qv").isNotNull())
    eps = 3.0 / accuracy
    stats = values.groupBy(*keyed).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_qv", [max(0.0, q - eps) for q in probs], accuracy).alias("_lo"),
        F.percentile_approx("_qv", [min(1.0, q + eps) for q in probs], accuracy).alias("_hi")).checkpoint()
    found = _values_at(values, stats, keyed, probs, True).checkpoint()
    if found.where("q is not null").count() < stats.count() * len(probs):
        found = _values_at(values, stats, keyed, probs, False)
    out = found.groupBy(*keyed, "n").agg(
        *[F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"q_{i}") for i in range(len(probs))])
    return out.drop("_qg")


def _values_at(values: DataFrame, stats: DataFrame, keyed: list[str], probs: Sequence[float],
               narrow: bool) -> DataFrame:
    """Per group and target ``i`` the interpolated value ``q``, null or absent where
    the bracket missed it; without ``narrow`` the bracket is the whole column."""
    rows = values.join(sized_broadcast(stats), keyed)
    # a null value stands for all those below the bracket
    in_bracket = [F.when(F.col("_qv") <= F.col("_hi")[i] if narrow and q < 1 else F.lit(True), F.struct(
        F.lit(i).alias("i"), (F.lit(float(q)) * (F.col("n") - 1)).alias("pos"),
        F.when(F.col("_qv") >= F.col("_lo")[i] if narrow and q > 0 else F.lit(True), F.col("_qv")).alias("v")))
        for i, q in enumerate(probs)]
    counted = (rows.select(*keyed, "n", F.explode(F.array_compact(F.array(*in_bracket))).alias("b"))
               .groupBy(*keyed, "n", "b.i", "b.pos", "b.v").agg(F.count(F.lit(1)).alias("c")))
    upto = F.sum("c").over(Window.partitionBy(*keyed, "i").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))

    def at(position: Column) -> Column:
        return F.max(F.when((F.col("upto") > position) & (F.col("upto") - F.col("c") <= position), F.col("v")))

    part = F.col("pos") - F.floor("pos")
    return (counted.withColumn("upto", upto).groupBy(*keyed, "n", "i", "pos")
            .agg(at(F.floor("pos")).alias("below"), at(F.ceil("pos")).alias("above"))
            .withColumn("q", F.col("below") + part * (F.col("above") - F.col("below"))))
