"""Property scores, the property fact table and the no-competitor rescores.

Scores are relative to the batch: every rescaling uses minima and maxima over
all properties scored together, so adding a property can move every score.
Each pass computes all the statistics it needs in one aggregate (see
:mod:`sitescope.operators.stats`); a scoring run makes three such passes over
the property features.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitescope.functions import cleaning as C
from sitescope.operators.stats import column_stats, scaled

FACT_COLUMNS = (
    "property_id", "business_suitability_score", "expected_foot_traffic", "longevity_score",
    "category_fit_score", "prob_of_predicted_label", "competitor_count",
    "market_saturation_index", "avg_competitor_sentiment", "success_prediction",
    "created_at", "updated_at", "demographic_id", "traffic_id",
)

# Blend weights of the model-based scores.
SUITABILITY_WEIGHTS = {"cheap": 0.3, "wr": 0.25, "cnt": 0.2, "unsaturated": 0.15, "tt": 0.1}
LONGEVITY_WEIGHTS = {"age": 0.4, "unsaturated": 0.3, "inc": 0.2, "tt": 0.1}
FOOT_TRAFFIC_WEIGHTS = {"ftp": 0.4, "log_aadt": 0.3, "dens": 0.2, "cnt": 0.1}
FIT_WEIGHTS = {"spending": None, "sentiment": 0.3, "cnt": 0.2}   # None: the model's weight of the category


class ScoreWeights(NamedTuple):
    """Weights of the terms of the three final scores."""

    suitability: dict[str, float] = SUITABILITY_WEIGHTS
    longevity: dict[str, float] = LONGEVITY_WEIGHTS
    fit: dict[str, float | None] = FIT_WEIGHTS

    def equal(self) -> ScoreWeights:
        """The same terms, each with an equal share."""
        return ScoreWeights(*[dict.fromkeys(terms, 1 / len(terms)) for terms in self])


def _rescaled(c: str, lo_out: float, hi_out: float, stats: dict) -> Column:
    mn, mx = stats[f"min_{c}"], stats[f"max_{c}"]
    if mn is None or mx is None or mn == mx:
        return F.lit(None).cast("double")
    return (F.lit(float(lo_out)) + (F.col(c) - F.lit(float(mn))) / F.lit(float(mx) - float(mn))
            * F.lit(float(hi_out - lo_out)))


def _minmax(cols: list[str]) -> dict[str, Column]:
    return {**{f"min_{c}": F.min(c) for c in cols}, **{f"max_{c}": F.max(c) for c in cols}}


def with_competitor_density(pf: DataFrame) -> DataFrame:
    """Estimated tract area from population and the scaled density, and the
    competitors per thousand of that area; both 0 where undefined."""
    area = F.coalesce(F.try_divide(F.col("total_population").cast("double"),
                                   F.col("population_density")), F.lit(0.0))
    return (pf.withColumn("estimated_area", area)
              .withColumn("competitor_density",
                          F.coalesce(F.try_divide(F.col("competitor_count").cast("double"),
                                                  F.col("estimated_area")), F.lit(0.0))
                          * F.lit(1000.0)))


def score_properties(pf: DataFrame, predictions: DataFrame | None, type_weight: float | None,
                     weights: ScoreWeights = ScoreWeights()) -> DataFrame:
    """All score columns for every property of the scoring features.

    ``predictions`` holds property_id, the three class probabilities,
    success_prediction and prob_of_predicted_label; ``type_weight`` is the
    model weight of the category code. Either may be None to compute only the
    model-free columns.
    """
    rows = with_competitor_density(pf)
    first = column_stats(rows, {
        **_minmax(["competitor_density", "avg_competitor_sentiment", "avg_competitor_age"]),
        "max_cnt": F.max("competitor_count")})
    rows = rows.withColumns({
        "competitor_density_scaled": scaled("competitor_density", first["min_competitor_density"],
                                            first["max_competitor_density"]),
        "sentiment_scaled": scaled("avg_competitor_sentiment",
                                   first["min_avg_competitor_sentiment"],
                                   first["max_avg_competitor_sentiment"]),
        "age_scaled": scaled("avg_competitor_age", first["min_avg_competitor_age"],
                             first["max_avg_competitor_age"]),
    })
    msi = F.lit(10.0) * F.col("competitor_density_scaled") * (F.lit(1.0) - F.col("sentiment_scaled"))
    tt = F.log1p(F.col("total_aadt")) * F.col("foot_traffic_proxy")
    w = FOOT_TRAFFIC_WEIGHTS
    eft = (w["ftp"] * F.col("foot_traffic_proxy") + w["log_aadt"] * F.log1p(F.col("total_aadt"))
           + w["dens"] * F.col("population_density") + w["cnt"] * F.col("competitor_count"))
    rows = rows.withColumns({"market_saturation_index": msi, "transformed_traffic": tt,
                             "raw_expected_foot_traffic": eft,
                             "cheap": C.cheapness("price_per_sqft")})
    raw_cols = ["raw_expected_foot_traffic"]
    if predictions is not None:
        rows = rows.join(predictions, "property_id", "left")
        s, lw = weights.suitability, weights.longevity
        p = F.col("successful_prob")
        unsat = F.lit(1.0) - F.col("market_saturation_index")
        rows = rows.withColumns({
            "business_score": p * (s["cheap"] * F.col("cheap")
                                   + s["wr"] * F.col("avg_competitor_weighted_rating")
                                   + s["cnt"] * F.col("competitor_count")
                                   + s["unsaturated"] * unsat
                                   + s["tt"] * F.col("transformed_traffic")),
            "longevity_score_raw": p * (lw["age"] * F.col("age_scaled") + lw["unsaturated"] * unsat
                                        + lw["inc"] * F.col("median_household_income")
                                        + lw["tt"] * F.col("transformed_traffic")),
        })
        raw_cols += ["business_score", "longevity_score_raw"]
    if type_weight is not None:
        fw = weights.fit
        spending_weight = float(type_weight if fw["spending"] is None else fw["spending"])
        max_sent = column_stats(rows, {"m": F.max("sentiment_scaled")})["m"]
        max_cnt = first["max_cnt"]
        sent_term = (F.lit(fw["sentiment"]) * F.col("sentiment_scaled") / F.lit(float(max_sent))
                     if max_sent else F.lit(None).cast("double"))
        cnt_term = (F.lit(fw["cnt"]) * F.col("competitor_count") / F.lit(float(max_cnt))
                    if max_cnt else F.lit(None).cast("double"))
        rows = rows.withColumns({
            "type_weight": F.lit(float(type_weight)),
            "raw_category_fit_score": F.lit(spending_weight) * F.col("spending_adjusted")
            + sent_term + cnt_term,
        })
        raw_cols.append("raw_category_fit_score")
    second = column_stats(rows, _minmax(raw_cols))
    out = {"expected_foot_traffic_score": _rescaled("raw_expected_foot_traffic", 1, 100, second)}
    if predictions is not None:
        out["business_suitability_score"] = _rescaled("business_score", 1, 100, second)
        out["longevity_score"] = _rescaled("longevity_score_raw", 1, 10, second)
    if type_weight is not None:
        out["category_fit_score"] = _rescaled("raw_category_fit_score", 1, 10, second)
    return rows.withColumns(out)


def property_fact(scores: DataFrame, properties: DataFrame, run_started: datetime) -> DataFrame:
    """The fact table: scores, prediction, audit times and dimension keys."""
    keys = properties.select("property_id", "demographic_id", "traffic_id")
    ts = F.lit(run_started).cast("timestamp")
    return (scores
            .withColumns({"expected_foot_traffic": F.col("expected_foot_traffic_score"),
                          "avg_competitor_sentiment": F.col("sentiment_scaled"),
                          "competitor_count": F.col("competitor_count").cast("bigint"),
                          "created_at": ts, "updated_at": ts})
            .join(keys, "property_id", "left")
            .select(*FACT_COLUMNS))


def with_changes(history: DataFrame) -> DataFrame:
    """Facts of several runs with each property's change since the run before; null
    where either run has no value."""
    before = history.select((F.col("run_number") + 1).alias("run_number"), "property_id",
                            F.col("business_suitability_score").alias("_suitability"),
                            F.col("longevity_score").alias("_longevity"))
    facts = [c for c in FACT_COLUMNS if c not in ("created_at", "updated_at")]
    return history.join(before, ["run_number", "property_id"], "left").select(
        "run_number", "run_time", *facts,
        (F.col("business_suitability_score") - F.col("_suitability")).alias("suitability_change"),
        (F.col("longevity_score") - F.col("_longevity")).alias("longevity_change"))


def _no_competitor_inputs(pf: DataFrame) -> DataFrame:
    return pf.where(F.col("competitor_count") == 0).withColumn("cheap", C.cheapness("price_per_sqft"))


def rescore_no_competitor_clipped(pf: DataFrame) -> DataFrame:
    """Scores of competitor-free properties from price, income and traffic,
    clipped to the score ranges."""
    inc, ftp = F.col("median_household_income"), F.col("foot_traffic_proxy")
    aadt, dens, spend = F.col("total_aadt"), F.col("population_density"), F.col("spending_adjusted")
    cheap = F.col("cheap")
    raw_fit = 0.5 * spend + 0.3 * ftp + 0.2 * inc
    return _no_competitor_inputs(pf).select(
        "property_id",
        C.clip(100.0 * (0.4 * cheap + 0.3 * inc + 0.3 * ftp), 1, 100)
        .alias("recalc_business_suitability_score"),
        C.clip(10.0 * (0.5 * inc + 0.3 * ftp + 0.2 * aadt), 1, 10).alias("recalc_longevity_score"),
        raw_fit.alias("raw_category_fit_score"),
        C.clip(raw_fit, 1, 10).alias("recalc_category_fit_score"),
        (10.0 * (0.5 * dens + 0.5 * spend)).alias("recalc_market_saturation_index"))


def rescore_no_competitor_raw(pf: DataFrame) -> DataFrame:
    """Unclipped alternative scores of competitor-free properties, each blend
    also weighing population density."""
    inc, ftp = F.col("median_household_income"), F.col("foot_traffic_proxy")
    aadt, dens, spend = F.col("total_aadt"), F.col("population_density"), F.col("spending_adjusted")
    cheap = F.col("cheap")
    return _no_competitor_inputs(pf).select(
        "property_id",
        (100.0 * (0.35 * cheap + 0.25 * inc + 0.2 * ftp + 0.2 * dens))
        .alias("raw_business_suitability_score"),
        (10.0 * (0.4 * inc + 0.3 * ftp + 0.2 * aadt + 0.1 * dens)).alias("raw_longevity_score"),
        (10.0 * (0.4 * spend + 0.3 * ftp + 0.2 * inc + 0.1 * dens)).alias("raw_category_fit_score"),
        (0.5 * dens + 0.5 * spend).alias("raw_market_saturation_index"))


# Fact columns the clipped rescore replaces, and the rescore column for each.
RESCORED = {
    "business_suitability_score": "recalc_business_suitability_score",
    "longevity_score": "recalc_longevity_score",
    "category_fit_score": "recalc_category_fit_score",
    "market_saturation_index": "recalc_market_saturation_index",
}


def merge_rescored(fact: DataFrame, rescore: DataFrame, merged_at: datetime) -> DataFrame:
    """Replace the four rescored columns of matched fact rows and stamp their
    updated_at; every other column and row is kept as it was."""
    r = rescore.select("property_id", *RESCORED.values()).withColumn("_hit", F.lit(True))
    joined = fact.join(r, "property_id", "left")
    hit = F.col("_hit").isNotNull()
    return (joined.withColumns({
                **{col: F.when(hit, F.col(src)).otherwise(F.col(col)) for col, src in RESCORED.items()},
                "updated_at": F.when(hit, F.lit(merged_at).cast("timestamp"))
                .otherwise(F.col("updated_at"))})
            .select(*FACT_COLUMNS))
