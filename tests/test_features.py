"""Feature jobs without a SQL statement, against pandas brute force."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pytest

from sitescope import jobs
from sitescope.functions.rules import SPENDING_COLUMNS
from sitescope.operators import stats
from sitescope.operators.stats import column_stats
from sitescope.plans import features as feats


def _labels(v: pd.DataFrame) -> pd.Series:
    r, n, s = v.rating, v.user_ratings_total, v.aggregate_sentiment
    a = v.business_age.fillna(0.0)
    successful = (((r >= 4.4) & (n >= 50) & (s >= 0.7) & (a >= 0.5))
                  | ((r >= 4.5) & (s >= 0.6) & (a < 0.2))
                  | ((r >= 4.2) & (n >= 200) & (s >= 0.65)))
    potential = (((r >= 3.5) & (r < 4.4) & (s >= 0.35) & (n > 10))
                 | ((a < 0.3) & (r >= 3.5) & (r < 4.5) & (s >= 0.3))
                 | ((a >= 0.5) & (r >= 3.8) & (n >= 20)) | ((s >= 0.45) & (n >= 30)))
    return pd.Series(np.where(successful, "Successful", np.where(potential, "Potential", "Not Successful")),
                     index=v.index)


def _spending(v: pd.DataFrame) -> pd.Series:
    z = {c: v[c].fillna(0.0) for c in SPENDING_COLUMNS}
    cat = v.category_name.str.strip().str.lower()
    out = v.total_spending_adjusted.copy()
    out[cat == "restaurant"] = z["food_and_beverages_adjusted"]
    out[cat == "retail"] = z["other_spending_adjusted"] + z["total_spending_adjusted"]
    out[cat == "services"] = z["healthcare_adjusted"] + z["other_spending_adjusted"]
    out[cat == "office"] = z["housing_adjusted"]
    out[cat == "mixed use"] = z["other_spending_adjusted"]
    return out


def _scale(x: pd.Series) -> pd.Series:
    lo, hi = x.min(), x.max()
    return (x - lo) * 0.0 if hi == lo else (x - lo) / (hi - lo)


def test_ranges_of_features_need_no_join_by_property(spark, small_dir, monkeypatch):
    """The passes for minima and maxima don't shuffle all competitors to their properties."""
    plans = []

    def first(df, exprs):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return column_stats(df, exprs)

    monkeypatch.setattr(stats, "column_stats", first)
    feats.competitor_features(jobs.competitor_view(spark, small_dir), jobs.raw_feed(spark, small_dir, "tract_areas"))
    assert plans and not any(re.search(r"Join LeftOuter, \(property_id", p) for p in plans)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_competitor_features_match_brute_force(spark, small_dir, odd_dir, which):
    raw = small_dir if which == "small" else odd_dir
    view = jobs.competitor_view(spark, raw).toPandas().set_index("competitor_id")
    density = jobs.fill_density_median(spark, raw).toPandas().set_index("competitor_id")
    got = jobs.competitor_features(spark, raw).toPandas().set_index("competitor_id").sort_index()
    v = view.sort_index()
    assert list(got.index) == list(v.index)

    counts = v.groupby("property_id").size()
    exp = pd.DataFrame(index=v.index)
    exp["success_label"] = _labels(v)
    exp["competitor_count"] = _scale(v.property_id.map(counts).astype(float))
    exp["business_age"] = _scale(v.business_age.fillna(0.0))
    exp["foot_traffic_proxy"] = v.foot_traffic_proxy.fillna(0.0)
    exp["weighted_rating"] = _scale(v.weighted_rating)
    exp["spending_adjusted"] = _scale(_spending(v))
    exp["total_population"] = _scale(v.total_population.astype(float))
    exp["median_household_income"] = _scale(v.median_household_income)
    exp["total_aadt"] = _scale(v.total_aadt)
    exp["population_density"] = density.population_density.reindex(v.index)
    codes = {t: i for i, t in enumerate(sorted(v.business_type_id.unique()))}
    exp["business_type_encoded"] = v.business_type_id.map(codes)
    exp["spending_per_capita"] = exp.spending_adjusted / (exp.total_population + 1.0)
    exp["traffic_weighted_spending"] = exp.spending_adjusted * exp.foot_traffic_proxy

    assert (got.success_label == exp.success_label).all()
    for col in exp.columns.drop("success_label"):
        a, b = got[col].astype(float), exp[col].astype(float)
        same = np.isclose(a, b, rtol=1e-9, atol=1e-12) | (a.isna() & b.isna())
        assert same.all(), f"{col} differs on {int((~same).sum())} rows"

    filled = v.distance_to_station_km.isna()
    kept = got.distance_to_station_km[~filled]
    assert np.allclose(kept, v.distance_to_station_km[~filled])
    drawn = got.distance_to_station_km[filled]
    assert ((drawn >= 1) & (drawn < 5)).all()


def test_holdout_and_uniform_fill_laws(spark):
    import os

    raw = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    split = jobs.holdout_split(spark, raw).toPandas()
    n = len(split)
    share = (split.split == "test").mean()
    assert abs(share - 0.2) <= 4 * math.sqrt(0.16 / n)
    again = jobs.holdout_split(spark, raw).toPandas()
    assert split.set_index("competitor_id").split.equals(again.set_index("competitor_id").split)

    fill = jobs.fill_station_distance_uniform(spark, raw).toPandas()
    drawn = fill[fill.filled].distance_to_station_km
    m = len(drawn)
    assert m > 0
    for lo in (1, 2, 3, 4):
        part = ((drawn >= lo) & (drawn < lo + 1)).mean()
        assert abs(part - 0.25) <= 4 * math.sqrt(0.1875 / m)
