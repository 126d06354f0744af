"""Joined views over the warehouse tables: the training view of competitors,
the scoring view of properties, and the per-property competitor summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.functions.rules import SPENDING_RATES
from sitescope.operators.joins import sized_broadcast

COMPETITOR_VIEW_COLUMNS = (
    "competitor_id", "property_id", "business_type_id", "weighted_rating",
    "aggregate_sentiment", "business_age", "rating", "user_ratings_total",
    "distance_to_station_km", "foot_traffic_proxy", "total_spending_adjusted",
    "food_and_beverages_adjusted", "healthcare_adjusted", "housing_adjusted",
    "gas_and_energy_adjusted", "other_spending_adjusted", "total_population",
    "median_household_income", "total_aadt", "census_tract", "category_id", "category_name",
)

ROLLUP_AVERAGES = {
    "avg_competitor_rating": "rating",
    "avg_competitor_sentiment": "aggregate_sentiment",
    "avg_competitor_age": "business_age",
    "avg_competitor_weighted_rating": "weighted_rating",
}

PROPERTY_VIEW_COLUMNS = (
    "property_id", "latitude", "longitude", "square_foot", "price_per_sqft", "size_category",
    "property_category", "total_aadt", "foot_traffic_proxy", "combined_traffic_accessibility",
    "total_population", "population_density", "median_household_income",
    "demographic_spending", "demographic_housing_spending", "demographic_food_spending",
    "demographic_healthcare_spending", "demographic_energy_spending", "competitor_count",
    *ROLLUP_AVERAGES,
)

# Spending columns of the tract dimension as the scoring view names them.
VIEW_SPENDING = {
    "demographic_spending": "total_spending_adjusted",
    "demographic_housing_spending": "housing_adjusted",
    "demographic_food_spending": "food_and_beverages_adjusted",
    "demographic_healthcare_spending": "healthcare_adjusted",
    "demographic_energy_spending": "gas_and_energy_adjusted",
}
assert set(VIEW_SPENDING.values()) <= set(SPENDING_RATES)


def competitor_rollup(competitors: DataFrame) -> DataFrame:
    """Per property: competitor count and mean rating, sentiment, age and
    weighted rating (nulls skipped).

    A hash aggregate with map-side partial results: the property holding a
    tenth of all competitors costs one partial row per task, not a hot task.
    """
    return (competitors.where(F.col("property_id").isNotNull())
            .groupBy("property_id")
            .agg(F.count(F.lit(1)).alias("competitor_count"),
                 *[F.avg(src).alias(name) for name, src in ROLLUP_AVERAGES.items()]))


def categorised_competitors(competitors: DataFrame, business_types: DataFrame,
                            categories: DataFrame) -> DataFrame:
    """Competitors whose type is known and mapped to a listed category, with
    that category attached (two broadcast inner joins)."""
    types = (business_types.where(F.col("category_id").isNotNull())
             .select("business_type_id", "category_id"))
    cats = categories.select("category_id", "category_name")
    return (competitors
            .join(sized_broadcast(types), "business_type_id", "inner")
            .join(sized_broadcast(cats), "category_id", "inner"))


def competitor_view(competitors: DataFrame, business_types: DataFrame,
                    categories: DataFrame) -> DataFrame:
    """The training view: the columns of categorised competitors that models use."""
    return categorised_competitors(competitors, business_types, categories).select(*COMPETITOR_VIEW_COLUMNS)


def property_view(properties: DataFrame, traffic: DataFrame, demographics: DataFrame,
                  rollup: DataFrame, categories: DataFrame) -> DataFrame:
    """Every property with its traffic, tract demographics, category name and
    competitor summary; no property is dropped.

    The rollup is aggregated before the join, so the join sees one row per
    property on each side; traffic and rollup are keyed by property id, and
    the tract and category dimensions are broadcast after a size check.
    """
    cats = categories.select("category_id", F.col("category_name").alias("property_category"))
    traffic_cols = traffic.select("traffic_id", "total_aadt", "foot_traffic_proxy",
                                  "combined_traffic_accessibility")
    demo_cols = demographics.select(
        "demographic_id", "total_population", "population_density", "median_household_income",
        *[F.col(src).alias(name) for name, src in VIEW_SPENDING.items()])
    return (properties.select("property_id", "latitude", "longitude", "square_foot",
                              "price_per_sqft", "size_category", "category_id",
                              "traffic_id", "demographic_id")
            .join(sized_broadcast(cats), "category_id", "left")
            .join(traffic_cols, "traffic_id", "left")
            .join(sized_broadcast(demo_cols), "demographic_id", "left")
            .join(rollup, "property_id", "left")
            .withColumn("competitor_count", F.coalesce(F.col("competitor_count"), F.lit(0)))
            .select(*PROPERTY_VIEW_COLUMNS))


def property_cost_and_competition(properties: DataFrame, rollup: DataFrame) -> DataFrame:
    """Per property: price per square foot, size class, competitor count and
    mean weighted rating of its competitors."""
    return (properties.select("property_id", "price_per_sqft", "size_category")
            .join(rollup.select("property_id", "competitor_count",
                                "avg_competitor_weighted_rating"), "property_id", "left")
            .withColumn("competitor_count",
                        F.coalesce(F.col("competitor_count"), F.lit(0)).cast("bigint")))
