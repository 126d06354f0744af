"""Merge a batch into a keyed table where the newest row wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_newest(stored: DataFrame, batch: DataFrame, key: str, ts: str) -> DataFrame:
    """Return ``stored`` after merging ``batch`` by ``key``.

    A batch row replaces the stored row only if its ``ts`` is later; on a tie
    the stored row stays, so merging the same batch twice changes nothing.
    Unknown keys are inserted. One shuffle on ``key``; the aggregate is
    partial, so a key repeated across the batch is reduced before it moves.
    """
    cols = stored.columns
    rest = [c for c in cols if c not in (key, ts)]
    tagged = (stored.select(*cols).withColumn("_keep", F.lit(1))
              .unionByName(batch.select(*cols).withColumn("_keep", F.lit(0))))
    packed = F.struct(F.col(ts), F.col("_keep"), *[F.col(c) for c in rest])
    return (tagged.groupBy(key).agg(F.max(packed).alias("_row"))
                  .select(key, *[F.col(f"_row.{c}").alias(c) for c in [ts, *rest]])
                  .select(*cols))
