"""Operators against brute-force versions on small built rows, including
repartitioned inputs (results must not depend on the layout)."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitescope.operators.dedupe import latest_per_key
from sitescope.operators.merge import upsert_newest
from sitescope.operators.neighbours import knn_within
from sitescope.operators.ranking import (among_first, dense_codes, exact_quantiles, top_k_per_group,
                                         with_group_row_number, with_row_number)
from sitescope.operators.sampling import fill_uniform, holdout_side, uniform
from sitescope.operators.smote import smote
from sitescope.operators.stats import fill_mean, fill_median_approx, minmax_scale, rescale


def test_with_row_number_matches_sorted_positions(spark):
    rng = random.Random(7)
    vals = [(i, rng.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(vals, "id long, v int").repartition(7)
    got = {r.id: r.pos for r in with_row_number(df, [F.col("v"), F.col("id")], "pos").collect()}
    expected = {i: p + 1 for p, (i, _) in enumerate(sorted(vals, key=lambda t: (t[1], t[0])))}
    assert got == expected


def test_group_row_number_with_one_hot_group(spark):
    # One group holds most rows, as a busy property would.
    vals = [(i, "hot" if i % 10 else f"g{i % 3}", i * 7 % 101) for i in range(600)]
    df = spark.createDataFrame(vals, "id long, g string, v int").repartition(5)
    got = {r.id: r.pos for r in with_group_row_number(df, ["g"], [F.col("v"), F.col("id")], "pos").collect()}
    expected = {}
    for g in {v[1] for v in vals}:
        members = sorted((v for v in vals if v[1] == g), key=lambda t: (t[2], t[0]))
        expected.update({m[0]: p + 1 for p, m in enumerate(members)})
    assert got == expected


def test_dense_codes_numeric_order(spark):
    df = spark.createDataFrame([(33,), (2,), (10,), (2,), (None,)], "t long")
    got = {r.t: r.code for r in dense_codes(df, "t", "code").collect()}
    assert got == {2: 0, 10: 1, 33: 2}


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [(g, float(x)) for g in ("a", "b") for x in rng.normal(size=101 if g == "a" else 40)]
    rows += [("a", None), ("c", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(4)
    got = {r.g: r for r in exact_quantiles(df, "x", [0.25, 0.5, 0.75], ["g"]).collect()}
    for g in ("a", "b"):
        xs = np.array([x for gg, x in rows if gg == g and x is not None])
        assert got[g].n == len(xs)
        assert [got[g].q_0, got[g].q_1, got[g].q_2] == pytest.approx(np.quantile(xs, [0.25, 0.5, 0.75]))
    assert "c" not in got


def test_exact_quantiles_without_group(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    row = exact_quantiles(df, "x", [0.5]).first()
    assert row.n == 4 and row.q_0 == 2.5


def test_latest_per_key_sorts_rows_once(spark):
    rows = spark.range(10).select(F.col("id").alias("k"), F.col("id").cast("string").alias("v"), F.current_timestamp().alias("ts"))
    plan = latest_per_key(rows, "k", "ts")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and plan.count("Exchange ") == 1


def test_latest_per_key_is_layout_independent(spark):
    rows = [(1, 5, "old"), (1, 9, "new"), (1, 9, "new"), (2, 3, "only"), (3, 1, "a"), (3, 7, "b")]
    df = spark.createDataFrame(rows, "k long, ts long, v string")
    for parts in (1, 3):
        got = {r.k: r.v for r in latest_per_key(df.repartition(parts), "k", "ts").collect()}
        assert got == {1: "new", 2: "only", 3: "b"}


def test_upsert_newest_wins_and_is_idempotent(spark):
    stored = spark.createDataFrame([(1, 10, "a"), (2, 20, "b")], "k long, ts long, v string")
    batch = spark.createDataFrame([(1, 5, "late"), (2, 30, "newer"), (3, 1, "new"), (2, 20, "tie")],
                                  "k long, ts long, v string")
    once = upsert_newest(stored, batch, "k", "ts")
    twice = upsert_newest(once, batch, "k", "ts")
    expected = {1: (10, "a"), 2: (30, "newer"), 3: (1, "new")}
    assert {r.k: (r.ts, r.v) for r in once.collect()} == expected
    assert {r.k: (r.ts, r.v) for r in twice.collect()} == expected


def test_fills_and_scaling(spark):
    df = spark.createDataFrame([(1.0, 5, 2.0), (None, None, 2.0), (3.0, 7, 2.0), (None, 9, 2.0)],
                               "a double, b int, c double")
    filled = fill_mean(df, ["a"]).collect()
    assert [r.a for r in filled] == [1.0, 2.0, 3.0, 2.0]
    med = fill_median_approx(df, ["b"]).collect()
    assert [r.b for r in med] == [5, 7, 7, 9]
    scaled = minmax_scale(df, ["a", "c"]).collect()
    assert [r.a for r in scaled] == [0.0, None, 1.0, None]
    assert [r.c for r in scaled] == [0.0, 0.0, 0.0, 0.0]
    assert [r.s for r in rescale(df, "a", "s", 1, 10).collect()] == [1.0, None, 10.0, None]
    assert [r.s for r in rescale(df, "c", "s", 1, 10).collect()] == [None] * 4


def test_fill_mean_all_null_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "a double")
    assert [r.a for r in fill_mean(df, ["a"]).collect()] == [None, None]


def test_hash_draws_depend_only_on_key(spark):
    df = spark.range(2000).withColumn("u", uniform(F.col("id"), 42, "t")) \
        .withColumn("side", holdout_side(F.col("id"))) \
        .withColumn("d", fill_uniform(F.lit(None).cast("double"), F.col("id")))
    a = {r.id: (r.u, r.side, r.d) for r in df.collect()}
    b = {r.id: (r.u, r.side, r.d) for r in df.repartition(9).collect()}
    assert a == b
    us = [v[0] for v in a.values()]
    assert 0 <= min(us) and max(us) < 1
    test_share = sum(v[1] == "test" for v in a.values()) / len(a)
    assert abs(test_share - 0.2) <= 4 * math.sqrt(0.16 / len(a))
    assert all(1 <= v[2] < 5 for v in a.values())


def test_top_k_per_group(spark):
    rows = [("a", i, float(i % 7)) for i in range(50)] + [("b", 1, 1.0)]
    df = spark.createDataFrame(rows, "g string, id long, s double")
    got = top_k_per_group(df, ["g"], [F.col("s").desc(), F.col("id").asc()], 3).collect()
    by = {}
    for r in got:
        by.setdefault(r.g, []).append((r["rank"], r.id))
    assert sorted(by["a"]) == [(1, 6), (2, 13), (3, 20)]
    assert by["b"] == [(1, 1)]


def _brute_knn(points, k):
    out = {}
    for key, x in points:
        d = sorted((math.dist(x, y), other) for other, y in points if other != key)
        out[key] = [o for _, o in d[:k]]
    return out


@pytest.mark.parametrize("spread", [(1000.0, 5.0, 1.0, 1.0), (1.0, 1.0, 1.0, 1.0)])
def test_knn_within_is_exact(spark, spread):
    rng = random.Random(11)
    pts = [(i, tuple(rng.random() * s for s in spread)) for i in range(300)]
    pts.append((300, pts[0][1]))  # a duplicate point: distance 0, tie broken by key
    df = spark.createDataFrame([(i, *x) for i, x in pts], "id long, a double, b double, c double, d double")
    got = {r.id: [n.id for n in r.neighbours]
           for r in knn_within(df.repartition(3), "id", ["a", "b", "c", "d"], 5, per_cell=4).collect()}
    assert got == _brute_knn(pts, 5)


def test_smote_balances_classes_with_points_between_neighbours(spark):
    rng = random.Random(5)
    rows = [(i, "big", rng.random(), rng.random()) for i in range(60)]
    rows += [(100 + i, "small", 5 + rng.random(), 5 + rng.random()) for i in range(12)]
    rows += [(200, "single", 9.0, 9.0)]
    df = spark.createDataFrame(rows, "id long, label string, x double, y double")
    out = smote(df, "id", "label", ["x", "y"], k=3, seed=42).collect()
    counts = {}
    for r in out:
        counts[r.label] = counts.get(r.label, 0) + 1
    assert counts == {"big": 60, "small": 60, "single": 1}
    synth = [r for r in out if r.synthetic]
    assert len(synth) == 48 and all(r.id is None for r in synth)
    assert all(5 <= r.x <= 6 and 5 <= r.y <= 6 for r in synth)
    assert sum(1 for r in out if not r.synthetic) == len(rows)


@pytest.mark.parametrize("cut", ["2024-04-01", "2024-10-01"])
def test_load_then_merge_equals_whole_build(spark, odd_dir, cut):
    from sitescope import jobs

    listings = jobs.raw_feed(spark, odd_dir, "listings")
    early = F.col("listed_at") < F.lit(cut).cast("timestamp")
    jobs.load_properties(spark, odd_dir, listings.where(early))
    once = jobs.merge_properties(spark, odd_dir, listings.where(~early)).collect()
    twice = jobs.merge_properties(spark, odd_dir, listings.where(~early)).collect()
    whole = jobs.build_properties(spark, odd_dir).select(*once[0].__fields__).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, whole)) == sorted(map(tuple, twice))


def test_exact_quantiles_with_heavy_ties_and_coarse_sketch(spark):
    rng = np.random.default_rng(9)
    xs = np.concatenate([np.full(500, 3.0), rng.normal(size=257)])
    df = spark.createDataFrame([(float(x),) for x in xs], "x double").repartition(3)
    for accuracy in (10000, 50):
        row = exact_quantiles(df, "x", [0.25, 0.5, 0.75], accuracy=accuracy).first()
        assert [row.q_0, row.q_1, row.q_2] == pytest.approx(np.quantile(xs, [0.25, 0.5, 0.75]))


def test_first_rows_are_found_without_numbering_all(spark):
    rows = spark.range(500).select("id", uniform(F.col("id"), 1, "draw").alias("draw"))
    ordered = [r["id"] for r in rows.orderBy("draw", "id").collect()]
    for count in (0, 1, 17, 499, 500):
        found = rows.where(among_first(rows, "draw", "id", count, bins=8)).collect()
        assert {r["id"] for r in found} == set(ordered[:count])
