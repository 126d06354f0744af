"""Profiles without a SQL statement, against NumPy brute force and their laws."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sitescope import jobs
from sitescope.plans.profiling import REVIEW_MEASURES


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_quartiles_are_observed_values_near_the_rank(spark, small_dir, odd_dir, which):
    raw = small_dir if which == "small" else odd_dir
    view = jobs.competitor_view(spark, raw).toPandas()
    got = jobs.approx_competitor_quartiles(spark, raw).toPandas()
    assert len(got) == view.category_name.nunique() * len(REVIEW_MEASURES)
    for row in got.itertuples():
        values = np.sort(view.loc[view.category_name == row.category_name, row.measure].dropna().to_numpy(float))
        assert row.count == len(values)
        for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            if len(values) == 0:
                assert v is None or math.isnan(v)
                continue
            assert v in values
            lo = np.searchsorted(values, v, side="left")
            hi = np.searchsorted(values, v, side="right")
            target = q * len(values)
            # Some copy of v sits within 1% of the rows of the exact rank.
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_density_curve_matches_brute_force(spark, odd_dir):
    x = jobs.competitor_view(spark, odd_dir).toPandas().aggregate_sentiment.to_numpy(float)
    got = jobs.sentiment_density_curve(spark, odd_dir).toPandas().sort_values("point")
    n, s = len(x), x.std(ddof=1)
    h = s * n ** (-1 / 5)
    grid = x.min() + np.arange(200) * (x.max() - x.min()) / 199
    expected = np.exp(-(((grid[:, None] - x[None, :]) / h) ** 2) / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert list(got.point) == list(range(200))
    assert np.allclose(got.x.to_numpy(), grid)
    assert np.allclose(got.density.to_numpy(), expected, rtol=1e-9)


def test_rating_histogram_law(spark, odd_dir):
    view = jobs.competitor_view(spark, odd_dir).toPandas()
    hist = jobs.rating_histogram(spark, odd_dir).toPandas()
    assert hist["count"].sum() == view.rating.notna().sum()
    assert sorted(hist.bin) == list(range(20))
