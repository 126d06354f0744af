"""Distance joins, listings over time, shared site features and scenarios."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitescope import jobs
from sitescope.functions.rules import CLASSES
from sitescope.ml import site_features
from sitescope.ml.site_features import SiteFeatures
from sitescope.operators import geo
from sitescope.operators.components import connected_components
from sitescope.operators.neighbours import k_nearest
from sitescope.operators.ranking import exact_quantiles
from sitescope.plans import duckdb_sql as Q
from sitescope.plans import listings, market, scenarios
from sitescope.plans.features import SITE9

from .conftest import assert_same_rows, duck


def _km(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.minimum(1, np.sqrt(a)))


@pytest.fixture(scope="module")
def globe():
    """Made-up points: a crowded spot, one exact location many times, poles, the date line."""
    rng = np.random.default_rng(2)

    def points(near, wide, spread):
        return np.column_stack([
            np.r_[34 + rng.normal(0, spread, near), rng.uniform(-90, 90, wide), 90, -90, 89.999, 0, 0],
            np.r_[-118 + rng.normal(0, spread, near), rng.uniform(-180, 180, wide), 0, 10, 179.9999, -179.9999, 179.9999]])

    searches, places = points(150, 30, 0.02), points(1500, 100, 0.01)
    places = np.r_[places, np.tile([34.001, -118.001], (500, 1))]
    return searches, rng.integers(0, 4, len(searches)), places, rng.integers(0, 3, len(places)), rng.random(len(places))


@pytest.mark.parametrize("km", [1.0, 25.0])
def test_distance_joins_match_brute_force(spark, globe, km):
    searches, own, places, groups, values = globe
    left = spark.createDataFrame([(i, int(g), float(a), float(o)) for i, (g, (a, o)) in enumerate(zip(own, searches))],
                                 "id long, group int, latitude double, longitude double")
    right = spark.createDataFrame([(int(g), float(a), float(o), float(v)) for g, (a, o), v in zip(groups, places, values)],
                                  "group int, latitude double, longitude double, value double")
    totals = {r.id: (r.n, r.total) for r in geo.totals_within(left, right, km).collect()}
    nearest = {r.id: r.km for r in geo.nearest_km(left, right).collect()}
    for i, (lat, lon) in enumerate(searches):
        away = _km(lat, lon, places[:, 0], places[:, 1])
        hit = (groups == own[i]) & (away <= km)
        assert totals.get(i, (0, 0)) == (hit.sum(), pytest.approx(values[hit].sum()))
        assert nearest.get(i) == (pytest.approx(away[groups == own[i]].min(), abs=1e-6) if own[i] < 3 else None)


def _components(close):
    """Smallest index reachable from each row of a matrix of links."""
    low = np.arange(len(close))
    while True:
        after = np.array([low[row].min() for row in close])
        if np.array_equal(after, low):
            return low
        low = after


def test_linked_places_match_brute_force(spark, globe):
    _, _, places, groups, _ = globe
    # made-up points: a line with steps just below and above the distance, and two facing rows of places
    step = np.degrees(0.1 / 6371)
    line = np.cumsum(np.r_[0, np.tile([0.999 * step, 0.999 * step, 1.001 * step], 20)])
    rows = [np.column_stack([np.linspace(40, 40 + step / 2, 60), np.full(60, gap)]) for gap in (0, 1.3049 * step, 2.63 * step)]
    points = np.r_[places[:600], places[-505:], np.column_stack([line, np.zeros(len(line))]), *rows]
    groups = np.r_[groups[:600], groups[-505:], np.full(len(line), 5), np.full(180, 6)]
    table = spark.createDataFrame([(i, int(g), float(a), float(o)) for i, (g, (a, o)) in enumerate(zip(groups, points))],
                                  "id long, group int, latitude double, longitude double")
    members, links = geo.linked_within(table, 0.1)
    lowest = {r.node: r.component for r in connected_components(links, "node", "other_node").collect()}
    found = {r.id: lowest.get(r.node, r.node) for r in members.collect()}
    away = _km(points[:, None, 0], points[:, None, 1], points[None, :, 0], points[None, :, 1])
    expected = _components((away <= 0.1) & (groups[:, None] == groups[None, :]))
    assert [found[i] for i in range(len(points))] == expected.tolist()
    assert 20 < len(set(expected[groups == 5])) < 25 and len(set(expected[groups == 6])) in (2, 3)


@pytest.mark.parametrize("k", [1, 7])
def test_nearest_points_match_brute_force(spark, k):
    rng = np.random.default_rng(4)
    names = ["a", "b", "c"]
    # made-up points: dense and thin parts, many equal ones, a group smaller than k, searches outside the range
    points = np.r_[rng.random((300, 3)) ** 4, np.tile([0.5, 0, 1], (200, 1)), rng.integers(0, 3, (100, 3)) / 2]
    groups = np.r_[rng.integers(0, 2, 597), 2, 2, 2]
    searches, own = np.r_[rng.normal(0.3, 0.6, (60, 3)), [[0.5, 0, 1]]], np.r_[rng.integers(0, 4, 60), 0]
    kind = "long, group int, a double, b double, c double"
    found = {}
    for r in k_nearest(spark.createDataFrame([(i, int(g), *map(float, x)) for i, (g, x) in enumerate(zip(own, searches))], f"id {kind}"),
                       spark.createDataFrame([(i, int(g), *map(float, x)) for i, (g, x) in enumerate(zip(groups, points))], f"key {kind}"),
                       "key", names, k).collect():
        found.setdefault(r.id, {})[r.rank] = (r.key, r.distance)
    for i, (g, x) in enumerate(zip(own, searches)):
        ids = np.flatnonzero(groups == g)
        away = np.sqrt(((points[ids] - x) ** 2) @ np.ones(3))
        best = np.lexsort([ids, away.round(12)])[:k]
        assert [found.get(i, {})[n + 1][1] for n in range(len(best))] == pytest.approx(away[best].tolist())
        assert [found.get(i, {})[n + 1][0] for n in range(len(best))] == ids[best].tolist()
        assert len(found.get(i, {})) == len(best)


def test_no_model_sees_the_tracts_it_predicts(spark, small_dir, monkeypatch):
    seen = []
    fit = jobs.BoostedSuccessModel.fit

    def short(train, features):
        seen.append({r[0] for r in train.select("fold").distinct().collect()})
        return fit(train, features, rounds=3, depth=3)

    monkeypatch.setattr(jobs.BoostedSuccessModel, "fit", short)
    rows = jobs.out_of_area_predictions(spark, small_dir).collect()
    labels = {r.competitor_id: r.success_label for r in jobs.success_labels(spark, small_dir).collect()}
    assert {r.competitor_id: r.success_label for r in rows} == labels and len(rows) == len(labels)
    tracts = sorted({r.census_tract for r in rows if r.census_tract})
    folds = {t: i % 5 for i, t in enumerate(tracts, 1)} | {None: 0}
    for r in rows:
        chances = (r.not_successful_prob, r.potential_prob, r.successful_prob)
        assert r.fold == folds[r.census_tract] and sum(chances) == pytest.approx(1, abs=1e-9)
        assert r.predicted_label == CLASSES[int(np.argmax(chances))]
    assert sorted(map(sorted, seen)) == [[f for f in range(5) if f != out] for out in (4, 3, 2, 1, 0)]


def test_removals_merge_in_any_order_and_relisting_reactivates(spark):
    t = datetime(2024, 1, 1)

    def listed(*rows):
        return spark.createDataFrame([(i, 10.0, 5, t + timedelta(d)) for i, d in rows],
                                     "property_id long, price double, square_foot int, listed_at timestamp")

    def notices(*rows):
        return spark.createDataFrame([(i, t + timedelta(d), r) for i, d, r in rows],
                                     "property_id long, removed_at timestamp, reason string")

    def state(table):
        return {r.property_id: (r.is_active, r.removed_at and (r.removed_at - t).days, r.removal_reason)
                for r in table.collect()}

    first = listings.merge_listings(None, listed((1, 0), (2, 5), (3, 5), (4, 5)))
    early, late = notices((1, 3, " Sold "), (2, 4, "sold"), (9, 9, "sold")), notices((1, 8, ""), (3, 5, None), (1, 2, "leased"))
    both = listings.merge_removals(first, early.union(late))
    expected = {1: (False, 8, None), 2: (True, None, None), 3: (False, 5, None), 4: (True, None, None)}
    assert state(both) == expected
    assert state(listings.merge_removals(listings.merge_removals(first, early), late)) == expected
    assert state(listings.merge_removals(listings.merge_removals(first, late), early)) == expected
    assert state(listings.merge_removals(both, early.union(late))) == expected
    again = listings.merge_listings(both, listed((1, 0), (3, 9), (5, 1)))   # 1 is the listing already stored
    assert state(again) == expected | {3: (True, None, None), 5: (True, None, None)}
    assert state(listings.merge_removals(again, early.union(late))) == state(again)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_history_is_open_exactly_where_listings_are_active(spark, small_dir, odd_dir, which):
    raw = small_dir if which == "small" else odd_dir
    last = {}
    for r in jobs.listing_history(spark, raw).orderBy("version").collect():
        assert last.get(r.property_id, r).valid_to is not None or r.version == 1
        last[r.property_id] = r
    active = {r.property_id: r.is_active for r in jobs.retire_removed_listings(spark, raw).collect()}
    assert active == {i: r.valid_to is None for i, r in last.items()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_category_recommendation_matches_sql(spark, small_dir, odd_dir, which):
    raw = small_dir if which == "small" else odd_dir
    result = market.category_recommendation(jobs.property_view(spark, raw), jobs.competitor_view(spark, raw), 0.17)
    assert_same_rows(result.collect(), duck(raw).execute(Q.CATEGORY_RECOMMENDATION_SQL, [0.17]).fetchall(), result.columns)


def test_quantiles_count_tied_values_and_recover_from_missed_brackets(spark, monkeypatch):
    rng = np.random.default_rng(8)
    groups = {"ties": rng.integers(0, 5, 701).astype(float), "one": np.array([4.0]), "few": np.array([1.0, 2.0])}
    df = spark.createDataFrame([(g, float(x)) for g, xs in groups.items() for x in xs] + [("none", None)], "g string, x double")

    def check():
        for r in exact_quantiles(df, "x", [0.0, 0.3, 0.5, 1.0], ["g"]).collect():
            assert [r.n, r.q_0, r.q_1, r.q_2, r.q_3] == pytest.approx([len(groups[r.g]), *np.quantile(groups[r.g], [0, 0.3, 0.5, 1])])

    check()
    monkeypatch.setattr(F, "percentile_approx", lambda *a: F.array(*[F.lit(-1.0)] * 4))   # brackets without any value
    check()


def test_site_features_do_not_depend_on_the_other_rows(spark, small_dir):
    wh = jobs.open_warehouse(spark, small_dir)
    train = site_features.competitor_inputs(jobs._categorised(wh), jobs._rollup(wh))
    prepared = SiteFeatures.fit(train.where("category <> 'office'"))
    rows = site_features.property_inputs(jobs.property_view(spark, small_dir))
    whole = {r.property_id: r for r in prepared.apply(rows).select("property_id", *SITE9).collect()}
    assert all(v is not None for r in whole.values() for v in r)
    for r in prepared.apply(rows.where("property_id % 7 = 0")).select("property_id", *SITE9).collect():
        assert r == whole[r.property_id]
    codes = {r.category: whole[r.property_id].business_type_encoded for r in rows.collect()}
    assert codes["office"] == codes[None] == len(prepared.codes) and "office" not in prepared.codes
    # densities of both sides are in people per square mile
    medians = [x.agg(F.median("population_density")).first()[0] for x in (train, rows)]
    assert 0.1 < medians[0] / medians[1] < 10


def test_scenarios_change_only_what_they_name(spark, small_dir):
    def predict(features):
        chance = F.lit(0.5) + features.spending_adjusted / 4
        return features.select("property_id", chance.alias("successful_prob"))

    view = jobs.property_view(spark, small_dir)
    rows = scenarios.score_scenarios(view, predict, 0.2).collect()
    by_name = {}
    for r in rows:
        by_name.setdefault(r.scenario, {})[r.property_id] = r
    base = by_name["default"]
    assert set(by_name) == set(scenarios.SCENARIOS) and all(set(s) == set(base) for s in by_name.values())
    for scenario in by_name.values():
        scored = sorted((r for r in scenario.values() if r.business_suitability_score is not None),
                        key=lambda r: (-r.business_suitability_score, r.property_id))
        assert [r.suitability_rank for r in scored] == list(range(1, len(scored) + 1))
        for r in scenario.values():
            before = base[r.property_id].suitability_rank
            assert r.rank_change == (before - r.suitability_rank if before and r.suitability_rank else None)
    assert any(r.rank_change for r in by_name["food_doubled"].values())


def test_linking_places_makes_few_copies(spark, monkeypatch):
    """Boxes are copied to the cells around them; wide cells need few copies."""
    touched, copies = geo._touched, []

    def counted(boxes, width, reach):
        out = touched(boxes, width, reach)
        copies.append(out.count() / boxes.count())
        return out

    monkeypatch.setattr(geo, "_touched", counted)
    places = spark.range(2000).select("id", F.lit("cafe").alias("group"), (40 + F.rand(1) / 5).alias("latitude"),
                                      (F.rand(2) / 5 - 74).alias("longitude"))
    geo.linked_within(places, 0.1)
    assert copies[0] < 3
