"""Score all properties again under other assumptions, without retraining.

A scenario changes spending rates, the spending that stands for each category, or
the weights of the scores. Spending is proportional to its rate, so other rates
scale the columns of the stored view instead of rebuilding the tract table, and
scenarios with equal rates and categories share features and predictions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.functions.rules import PROPERTY_SPENDING, SPENDING_RATES
from sitescope.operators.ranking import with_group_row_number
from sitescope.plans.features import property_features
from sitescope.plans.scoring import ScoreWeights, score_properties
from sitescope.plans.views import VIEW_SPENDING


class Scenario(NamedTuple):
    """``rates`` replaces some of the default spending rates."""

    rates: Mapping[str, float] = {}
    spending: Mapping[str, str] = PROPERTY_SPENDING
    weights: ScoreWeights = ScoreWeights()


SCENARIOS = {
    "default": Scenario(),
    "food_doubled": Scenario(rates={"food_and_beverages_adjusted": 2 * SPENDING_RATES["food_and_beverages_adjusted"]}),
    "total_spending": Scenario(spending=dict.fromkeys(PROPERTY_SPENDING, "demographic_spending")),
    "equal_weights": Scenario(weights=ScoreWeights().equal()),
}


def score_scenarios(pview: DataFrame, predict: Callable[[DataFrame], DataFrame], type_weight: float,
                    scenarios: Mapping[str, Scenario] = SCENARIOS, base: str = "default") -> DataFrame:
    """Final scores of every property in each scenario, its rank by suitability, and how many
    places that is above its rank in the ``base`` scenario.

    ``predict`` gives the predictions for a table of scoring features.
    """
    prepared: dict[tuple, tuple[DataFrame, DataFrame]] = {}
    scored = []
    for name, scenario in scenarios.items():
        key = tuple(sorted(scenario.rates.items())), tuple(sorted(scenario.spending.items()))
        if key not in prepared:
            changed = {view: F.col(view) * F.lit(scenario.rates[column] / SPENDING_RATES[column])
                       for view, column in VIEW_SPENDING.items() if column in scenario.rates}
            features = property_features(pview.withColumns(changed), scenario.spending).checkpoint()
            prepared[key] = features, predict(features).checkpoint()
        scored.append(score_properties(*prepared[key], type_weight, scenario.weights).select(
            F.lit(name).alias("scenario"), "property_id", "business_suitability_score", "longevity_score",
            "category_fit_score"))
    ranked = with_group_row_number(
        reduce(DataFrame.unionByName, scored), ["scenario"],
        [F.col("business_suitability_score").desc_nulls_last(), F.col("property_id")], "place")
    ranked = ranked.withColumn("suitability_rank", F.when(
        F.col("business_suitability_score").isNotNull(), F.col("place")).cast("long")).drop("place")
    before = ranked.where(F.col("scenario") == base).select("property_id", F.col("suitability_rank").alias("before"))
    return (ranked.join(before, "property_id", "left")
            .withColumn("rank_change", F.col("before") - F.col("suitability_rank"))
            .select("scenario", "property_id", "business_suitability_score", "longevity_score", "category_fit_score",
                    "suitability_rank", "rank_change"))
