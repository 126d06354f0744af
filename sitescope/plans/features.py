"""Feature tables: training features per competitor, scoring features per
property, and the single steps they are made of.

The two sides prepare features differently on purpose (type codes against
category codes, two spending maps, scaling before or after the per-capita
terms); they are kept as two functions rather than merged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescope.functions import cleaning as C
from sitescope.functions import rules
from sitescope.operators.joins import sized_broadcast
from sitescope.operators.ranking import dense_codes, exact_quantiles
from sitescope.operators.sampling import fill_uniform
from sitescope.operators.stats import minmax_scale, minmax_stats
from sitescope.plans.warehouse import tract_areas_by_tract

# Training-side density: population per (area × 1e15), no per-thousand factor.
TRAINING_AREA_SCALE = 1e15

# Feature sets, in model input order.
REVIEW10 = ("weighted_rating", "aggregate_sentiment", "business_age", "foot_traffic_proxy",
            "spending_adjusted", "population_density", "median_household_income", "total_aadt",
            "business_type_encoded", "competitor_count")
SITE7 = ("foot_traffic_proxy", "spending_adjusted", "median_household_income", "total_aadt",
         "business_type_encoded", "population_density", "competitor_count")
SITE9 = (*SITE7, "spending_per_capita", "traffic_weighted_spending")
FEATURE_SETS = {"review10": REVIEW10, "site7": SITE7, "site9": SITE9}

# Columns min-max scaled on the training side, before the per-capita terms.
TRAINING_SCALED = ("weighted_rating", "business_age", "spending_adjusted", "total_population",
                   "median_household_income", "competitor_count", "total_aadt",
                   "total_spending_adjusted")
# Columns min-max scaled on the scoring side, after the per-capita terms.
SCORING_SCALED = ("spending_adjusted", "median_household_income", "total_aadt",
                  "population_density", "spending_per_capita", "traffic_weighted_spending")

PROPERTY_FEATURE_COLUMNS = (
    "property_id", "latitude", "longitude", "price_per_sqft", "property_category",
    "total_population", "foot_traffic_proxy", "competitor_count", "avg_competitor_rating",
    "avg_competitor_sentiment", "avg_competitor_age", "avg_competitor_weighted_rating",
    "has_competitors", "spending_adjusted", "spending_per_capita", "traffic_weighted_spending",
    "business_type_encoded", "median_household_income", "total_aadt", "population_density",
)


# single steps ---------------------------------------------------------------
def with_success_label(view: DataFrame, col: str = "success_label") -> DataFrame:
    return view.withColumn(col, rules.success_label(
        F.col("rating"), F.col("user_ratings_total"), F.col("aggregate_sentiment"),
        F.col("business_age")))


def success_labels(view: DataFrame) -> DataFrame:
    return with_success_label(view).select("competitor_id", "success_label")


def label_counts(labels: DataFrame, label_col: str, count_col: str) -> DataFrame:
    """Rows per label value with its share of all rows."""
    counts = labels.groupBy(label_col).agg(F.count(F.lit(1)).alias(count_col))
    # At most one row per label value: the total is a window over a tiny table.
    total = F.sum(count_col).over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("share", F.col(count_col) / total)


def competitor_spending(view: DataFrame) -> DataFrame:
    return view.select("competitor_id", "category_name",
                       rules.competitor_spending(F.col("category_name")).alias("spending_adjusted"))


def property_spending(pview: DataFrame) -> DataFrame:
    return pview.select("property_id", "property_category",
                        rules.property_spending(F.col("property_category")).alias("spending_adjusted"))


def business_type_codes(view: DataFrame) -> DataFrame:
    """(business_type_id, business_type_encoded): 0-based sorted position."""
    return dense_codes(view, "business_type_id", "business_type_encoded")


def with_competitor_count(view: DataFrame) -> DataFrame:
    """Number of view rows of the same property on every row (null for a null
    property). Counted by a partial aggregate and joined back, so the property
    holding a tenth of the rows never lands in one window task; adaptive
    execution splits its side of the join."""
    return view.join(_competitor_counts(view), "property_id", "left")


def _competitor_counts(view: DataFrame) -> DataFrame:
    return (view.where(F.col("property_id").isNotNull())
            .groupBy("property_id").agg(F.count(F.lit(1)).alias("competitor_count")))


def competitor_count_per_row(view: DataFrame) -> DataFrame:
    return with_competitor_count(view).select("competitor_id", "property_id", "competitor_count")


def with_training_density(view: DataFrame, tract_areas: DataFrame) -> DataFrame:
    """Training-side density from the tract area; gaps and rows without a
    tract take the exact interpolated median density; ``filled`` flags them."""
    areas = tract_areas_by_tract(tract_areas)
    rows = view.join(sized_broadcast(areas), "census_tract", "left").withColumn(
        "_density", C.population_density("total_population", "area",
                                         area_scale=TRAINING_AREA_SCALE))
    median = exact_quantiles(rows, "_density", [0.5]).first()
    m = median["q_0"] if median else None
    filled = F.col("_density").isNull() | F.col("census_tract").isNull()
    return (rows.withColumn("filled", filled)
                .withColumn("population_density",
                            F.when(filled, F.lit(m).cast("double")).otherwise(F.col("_density")))
                .drop("_density", "area"))


def fill_density_median(view: DataFrame, tract_areas: DataFrame) -> DataFrame:
    return with_training_density(view, tract_areas).select(
        "competitor_id", "population_density", "filled")


def with_station_distance_fill(view: DataFrame, seed: int = 42) -> DataFrame:
    return (view.withColumn("filled", F.col("distance_to_station_km").isNull())
                .withColumn("distance_to_station_km",
                            fill_uniform(F.col("distance_to_station_km"),
                                         F.col("competitor_id"), 1.0, 5.0, seed)))


def fill_station_distance_uniform(view: DataFrame, seed: int = 42) -> DataFrame:
    return with_station_distance_fill(view, seed).select(
        "competitor_id", "distance_to_station_km", "filled")


# training features ----------------------------------------------------------
def competitor_features(view: DataFrame, tract_areas: DataFrame, seed: int = 42) -> DataFrame:
    """Labelled training features, one row per competitor of the view.

    Steps: density from tract area with median fill; uniform fill of missing station
    distance; zero fill of the foot-traffic proxy and age; success label (on unscaled
    values); spending by category; type code; competitor count per property; min-max
    scaling; per-capita and traffic-weighted spending from the scaled values.

    The count is joined last: medians, minima and maxima need passes over the rows, and
    would repeat the join.
    """
    rows = with_training_density(view, tract_areas).drop("filled")
    rows = with_station_distance_fill(rows, seed).drop("filled")
    rows = rows.fillna({"foot_traffic_proxy": 0.0, "business_age": 0.0})
    rows = with_success_label(rows)
    rows = rows.withColumn("spending_adjusted",
                           rules.competitor_spending(F.col("category_name")))
    codes = business_type_codes(view)
    rows = rows.join(sized_broadcast(codes), "business_type_id", "left")
    counts = _competitor_counts(view)
    ranges = minmax_stats(rows, [c for c in TRAINING_SCALED if c != "competitor_count"])
    rows = minmax_scale(rows.join(counts, "property_id", "left"), TRAINING_SCALED,
                        ranges | minmax_stats(counts, ["competitor_count"]))
    rows = rows.withColumns({
        "spending_per_capita": F.try_divide(F.col("spending_adjusted"),
                                            F.col("total_population") + 1.0),
        "traffic_weighted_spending": F.col("spending_adjusted") * F.col("foot_traffic_proxy"),
    })
    return rows.select(
        "competitor_id", "property_id", "business_type_id", "category_name", "success_label",
        "rating", "user_ratings_total", "weighted_rating", "aggregate_sentiment",
        "business_age", "distance_to_station_km", "foot_traffic_proxy", "spending_adjusted",
        "population_density", "median_household_income", "total_aadt", "total_population",
        "total_spending_adjusted", "business_type_encoded", "competitor_count",
        "spending_per_capita", "traffic_weighted_spending")


# scoring features -----------------------------------------------------------
def property_category_codes(pview: DataFrame) -> DataFrame:
    """(property_category, business_type_encoded) for the non-null categories."""
    return dense_codes(pview, "property_category", "business_type_encoded")


def property_features(pview: DataFrame, spending: Mapping[str, str] = rules.PROPERTY_SPENDING) -> DataFrame:
    """Scoring features, one row per property of the view, in step order
    (``spending`` names the spending column of each category): presence flag; zero fill of the competitor summary; spending by category;
    per-capita and traffic-weighted spending; category code (null last);
    zero fill of the spending terms; min-max scaling."""
    rows = pview.withColumn("has_competitors", C.has_competitors("competitor_count"))
    rows = rows.fillna({"competitor_count": 0, "avg_competitor_rating": 0.0,
                        "avg_competitor_sentiment": 0.0, "avg_competitor_age": 0.0})
    rows = rows.withColumn("spending_adjusted",
                           rules.property_spending(F.col("property_category"), spending))
    rows = rows.withColumns({
        "spending_per_capita": F.try_divide(F.col("spending_adjusted"),
                                            F.col("total_population") + 1.0),
        "traffic_weighted_spending": F.col("spending_adjusted") * F.col("foot_traffic_proxy"),
    })
    codes = property_category_codes(pview)
    n_codes = codes.count()
    rows = (rows.join(sized_broadcast(codes), "property_category", "left")
                .withColumn("business_type_encoded",
                            F.coalesce(F.col("business_type_encoded"), F.lit(n_codes).cast("int"))))
    rows = rows.fillna({"spending_adjusted": 0.0, "spending_per_capita": 0.0,
                        "traffic_weighted_spending": 0.0})
    rows = minmax_scale(rows, SCORING_SCALED)
    return rows.select(*PROPERTY_FEATURE_COLUMNS)
