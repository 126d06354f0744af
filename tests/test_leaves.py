"""Leaves that searches in space are sent to."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sitescope.operators import neighbours
from sitescope.operators.leaves import Leaves


def test_searches_meet_few_leaves_however_many_points_there_are(spark):
    rng = np.random.default_rng(6)
    searches = spark.createDataFrame([(i, 0, *map(float, x)) for i, x in enumerate(rng.random((200, 2)))],
                                     "id long, group int, x double, y double")
    for size in (4000, 16000):
        points = rng.random((size, 2))
        table = spark.createDataFrame([(0, *map(float, x), 1.0) for x in points], "group int, x double, y double, value double")
        leaves = Leaves(table, ["x", "y"], "value", rows=size // 64)
        held = leaves.points.groupBy("leaf").count().agg(F.count("*"), F.max("count")).first()
        assert held[0] >= 64 and held[1] <= size // 32
        found = leaves.nearest(searches, 3, ["x", "y"]).groupBy("id").agg(F.array_sort(F.collect_list("distance")).alias("far"))
        best = {r.id: r.far[2] for r in found.collect()}
        x = np.array(searches.select("x", "y").collect())
        away = np.sort(np.sqrt(((x[:, None] - points) ** 2).sum(2)), axis=1)[:, 2]
        np.testing.assert_allclose([best[i] for i in range(200)], away)
        at = np.zeros(200, int)
        rows, *_ = leaves.tree.value.reached(at, x, away ** 2)
        assert len(rows) < 2 * 200
        # a wide circle is mostly added up from whole nodes
        rows, _, count, _ = leaves.tree.value.reached(at, x, np.full(200, 0.16), 0.16)
        assert len(rows) < 40 * 200 and count.mean() > size / 20


def test_many_identical_points_cost_no_more_than_a_few(spark, monkeypatch):
    searched = []

    def leaves(points, *args, **kwargs):
        searched.append(points.count())
        return Leaves(points, *args, **kwargs)

    monkeypatch.setattr(neighbours, "Leaves", leaves)
    points = spark.range(3000).select("id", F.when(F.col("id") < 2990, 0).otherwise(F.col("id")).cast("double").alias("x"))
    found = {r.id: [n.id for n in r.neighbours] for r in neighbours.knn_within(points, "id", ["x"], 2).collect()}
    assert searched == [3 + 10]
    assert found == {i: {0: [1, 2], 1: [0, 2]}.get(i, [0, 1]) for i in range(2990)} | {
        i: [i - 1, i + 1] for i in range(2991, 2999)} | {2990: [2991, 2992], 2999: [2998, 2997]}
