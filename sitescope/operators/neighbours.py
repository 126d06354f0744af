"""Exact nearest neighbours among the points of a table, by :mod:`~sitescope.operators.leaves`.

Of equal points only the first few can be among the nearest, so the others are left out
before the search, and many identical points cost no more than one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.operators.leaves import LEAF_ROWS, Leaves
from sitescope.operators.ranking import top_k_per_group


def knn_within(points: DataFrame, key: str, features: Sequence[str], k: int,
               per_cell: int = LEAF_ROWS, probes: DataFrame | None = None) -> DataFrame:
    """For every point (or those of ``probes``, some rows of ``points``): ``neighbours``, an array
    of up to ``k`` structs (key, distance, features…) of its nearest other
    points, nearest first, ties to the lower key. A point without others has no row.

    ``points`` holds one class: ``key`` and the numeric ``features``, all
    non-null. Leaves hold about ``per_cell`` points.
    """
    columns = F.lit(0).alias("group"), *[F.col(f).cast("double").alias(f) for f in features]
    searches = (points if probes is None else probes).select(F.col(key).alias("id"), *columns)
    points = points.select(F.col(key).alias("point"), *columns)
    # one more than k, since a point finds itself too
    first = top_k_per_group(points, ["group", *features], [F.col("point")], k + 1).drop("rank").checkpoint()
    found = Leaves(first, features, rows=per_cell).nearest(searches, k + 1, ["point", *features])
    best = top_k_per_group(found.where("id <> point"), ["id"], [F.col("distance"), F.col("point")], k)
    neighbour = F.struct(F.col("point").alias(key), "distance", *features)
    ranked = F.array_sort(F.collect_list(F.struct("rank", neighbour.alias("neighbour"))))
    return best.groupBy("id").agg(ranked["neighbour"].alias("neighbours")).withColumnRenamed("id", key)


def k_nearest(searches: DataFrame, points: DataFrame, key: str, features: Sequence[str], k: int) -> DataFrame:
    """The ``k`` points of its group nearest to each search, as rows ``id``, ``key``, ``distance``
    and ``rank`` (from 1, ties to the lower key); fewer if the group has fewer.

    ``searches`` has the columns id, group and the ``features``, ``points`` the columns
    ``key``, group and the features. Of equal points only the first ``k`` can count; the
    others are left out first.
    """
    points = top_k_per_group(points.select(key, "group", *features).where(F.col("group").isNotNull()),
                             ["group", *features], [F.col(key)], k).drop("rank").checkpoint()
    found = Leaves(points, features).nearest(searches, k, [key]).select("id", key, "distance")
    return top_k_per_group(found, ["id"], [F.col("distance"), F.col(key)], k)
