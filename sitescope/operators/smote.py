"""Synthetic minority oversampling (SMOTE) on Spark.

Every class smaller than the largest is grown to the largest class's size
with points x + u × (y − x), where x is a row of the class, y one of its k
exact nearest neighbours in the class, and u ∈ [0, 1]. The seeds x are spread
evenly over the class (each row seeds ⌊need / n⌋ or one more points, in a
seeded hash order); the neighbour and u come from hashes of (seed, row,
copy), so the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.operators.neighbours import knn_within
from sitescope.operators.ranking import among_first
from sitescope.operators.sampling import uniform


def _draw(seed: int, salt: str, *cols) -> F.Column:
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def smote(df: DataFrame, key: str, label: str, features: Sequence[str], k: int = 5,
          seed: int = 42) -> DataFrame:
    """Input rows (``synthetic`` false) plus synthetic rows (null ``key``,
    ``synthetic`` true) so that every class with at least two rows has as
    many rows as the largest class."""
    feats = list(features)
    base = df.select(key, label, *[F.col(f).cast("double").alias(f) for f in feats])
    counts = {r[label]: r["n"] for r in base.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = [base.withColumn("synthetic", F.lit(False))]
    if not counts:
        return parts[0].select(key, *feats, label, "synthetic")
    largest = max(counts.values())
    for cls, n in sorted(counts.items(), key=lambda kv: str(kv[0])):
        need = largest - n
        if need <= 0 or n < 2:
            continue
        members = base.where(F.col(label) == cls).drop(label)
        drawn = members.withColumn("_h", uniform(F.col(key), seed, "smote-order"))
        copies = F.lit(need // n) + F.when(among_first(drawn, "_h", key, need % n), 1).otherwise(0)
        chosen = drawn.withColumn("_copies", copies).where(F.col("_copies") > 0)
        # Only the rows that seed synthetic points need their neighbours.
        neighbours = knn_within(members, key, feats, k, probes=chosen)
        seeds = (chosen.join(neighbours, key)
                 .withColumn("_j", F.explode(F.sequence(F.lit(1), F.col("_copies")))))
        pick = (F.floor(_draw(seed, "smote-pick", F.col(key), F.col("_j"))
                        * F.size("neighbours")) + 1).cast("int")
        gap = _draw(seed, "smote-gap", F.col(key), F.col("_j"))
        seeds = seeds.withColumn("_y", F.try_element_at("neighbours", pick)).withColumn("_u", gap)
        synthetic = seeds.select(
            F.lit(None).cast(base.schema[key].dataType).alias(key), F.lit(cls).alias(label),
            *[(F.col(f) + F.col("_u") * (F.col(f"_y.{f}") - F.col(f))).alias(f) for f in feats],
            F.lit(True).alias("synthetic"))
        parts.append(synthetic)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(key, *feats, label, "synthetic")
