"""Reproducible per-row randomness from a key and a seed.

A value drawn from a hash of (seed, key) depends on nothing else: not on row
order, partitioning or the other rows, so reruns and added rows never change
an existing row's draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"


def uniform(key: Column, seed: int, salt: str = "") -> Column:
    """A draw in [0, 1) from 53 bits of xxhash64(seed, salt, key)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), key)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def holdout_side(key: Column, test_share: float = 0.2, seed: int = 42) -> Column:
    """'test' for about ``test_share`` of keys, 'train' for the rest."""
    return F.when(uniform(key, seed, "holdout") < test_share, TEST).otherwise(TRAIN)


def with_holdout(df: DataFrame, key: str = "competitor_id", test_share: float = 0.2,
                 seed: int = 42, col: str = "split") -> DataFrame:
    """Unstratified train/test split keyed on ``key``."""
    return df.withColumn(col, holdout_side(F.col(key), test_share, seed))


def fill_uniform(value: Column, key: Column, lo: float = 1.0, hi: float = 5.0,
                 seed: int = 42) -> Column:
    """Keep ``value``; where it is null draw from [lo, hi) keyed on ``key``."""
    return F.coalesce(value, F.lit(lo) + F.lit(hi - lo) * uniform(key, seed, "fill"))
