"""Model-based scores with made-up class probabilities and type weight,
against a pandas brute force of the formulas."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sitescope import jobs
from sitescope.plans import scoring


def _scale(x):
    lo, hi = x.min(), x.max()
    return (x - lo) * 0.0 if hi == lo else (x - lo) / (hi - lo)


def _rescale(x, lo_out, hi_out):
    lo, hi = x.min(), x.max()
    return x * np.nan if hi == lo else lo_out + (x - lo) / (hi - lo) * (hi_out - lo_out)


@pytest.fixture(scope="module")
def scored(spark, odd_dir):
    pf = jobs.property_features(spark, odd_dir)
    # Made-up probabilities for the test: a fixed function of the property id.
    preds = pf.select(
        "property_id",
        ((F.col("property_id") % 89) / 89.0 * 0.5 + 0.25).alias("successful_prob"),
        F.lit(0.1).alias("not_successful_prob"), F.lit(0.2).alias("potential_prob"),
        F.lit("Potential").alias("success_prediction"), F.lit(0.6).alias("prob_of_predicted_label"))
    out = scoring.score_properties(pf, preds, 0.15)
    return pf.toPandas().set_index("property_id"), out.toPandas().set_index("property_id")


def test_scores_follow_the_formulas(scored):
    pf, got = scored
    got = got.loc[pf.index]
    area = (pf.total_population / pf.population_density.replace(0, np.nan)).fillna(0.0)
    dens = (pf.competitor_count / area.replace(0, np.nan)).fillna(0.0) * 1000
    cdens, sent = _scale(dens), _scale(pf.avg_competitor_sentiment)
    msi = 10 * cdens * (1 - sent)
    tt = np.log1p(pf.total_aadt) * pf.foot_traffic_proxy
    p = (pf.index.to_series() % 89) / 89.0 * 0.5 + 0.25
    cheap = 1 / np.log1p(pf.price_per_sqft.replace(0, np.nan))
    score = p * (0.3 * cheap + 0.25 * pf.avg_competitor_weighted_rating + 0.2 * pf.competitor_count
                 + 0.15 * (1 - msi) + 0.1 * tt)
    longevity = p * (0.4 * _scale(pf.avg_competitor_age) + 0.3 * (1 - msi)
                     + 0.2 * pf.median_household_income + 0.1 * tt)
    fit = 0.15 * pf.spending_adjusted + 0.3 * sent / sent.max() + 0.2 * pf.competitor_count / pf.competitor_count.max()
    eft = (0.4 * pf.foot_traffic_proxy + 0.3 * np.log1p(pf.total_aadt) + 0.2 * pf.population_density
           + 0.1 * pf.competitor_count)
    expected = pd.DataFrame({
        "competitor_density": dens, "market_saturation_index": msi, "transformed_traffic": tt,
        "business_score": score, "business_suitability_score": _rescale(score, 1, 100),
        "longevity_score_raw": longevity, "longevity_score": _rescale(longevity, 1, 10),
        "raw_category_fit_score": fit, "category_fit_score": _rescale(fit, 1, 10),
        "raw_expected_foot_traffic": eft, "expected_foot_traffic_score": _rescale(eft, 1, 100),
    })
    for col in expected.columns:
        a, b = got[col].astype(float), expected[col].astype(float)
        same = np.isclose(a, b, rtol=1e-9, atol=1e-12) | (a.isna() & b.isna())
        assert same.all(), f"{col} differs on {int((~same).sum())} rows"
    for col, (lo, hi) in {"business_suitability_score": (1, 100), "longevity_score": (1, 10),
                          "category_fit_score": (1, 10)}.items():
        vals = got[col].dropna()
        assert ((vals >= lo - 1e-9) & (vals <= hi + 1e-9)).all()


def test_fact_and_merge(spark, odd_dir):
    pf = jobs.property_features(spark, odd_dir)
    preds = pf.select("property_id", F.lit(0.5).alias("successful_prob"),
                      F.lit(0.3).alias("not_successful_prob"), F.lit(0.2).alias("potential_prob"),
                      F.lit("Successful").alias("success_prediction"),
                      F.lit(0.5).alias("prob_of_predicted_label"))
    built_at = datetime(2024, 12, 1, tzinfo=timezone.utc)
    props = jobs.open_warehouse(spark, odd_dir).table("dim_properties")
    fact = scoring.property_fact(scoring.score_properties(pf, preds, 0.1), props, built_at)
    rescore = scoring.rescore_no_competitor_clipped(pf)
    merged_at = datetime(2024, 12, 2, tzinfo=timezone.utc)
    merged = scoring.merge_rescored(fact, rescore, merged_at)
    again = scoring.merge_rescored(merged, rescore, merged_at)
    f, m, a = (d.toPandas().set_index("property_id").sort_index() for d in (fact, merged, again))
    assert len(f) == len(m) == pf.count()
    hit = m.index.isin(rescore.toPandas().property_id)
    assert (m.updated_at[hit] > m.created_at[hit]).all()
    assert (m.updated_at[~hit] == f.updated_at[~hit]).all()
    assert (m.created_at == f.created_at).all()
    untouched = [c for c in f.columns if c not in scoring.RESCORED and c != "updated_at"]
    pd.testing.assert_frame_equal(m[untouched], f[untouched])
    pd.testing.assert_frame_equal(a, m)
