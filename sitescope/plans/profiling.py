"""Profiles of the competitor and property tables: summary statistics,
distributions, correlations, map and chart data, and per-group summaries.

Each profile reduces the rows with aggregates that combine partial results
per task; the only data that meets in one place is the (small) result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.operators.ranking import exact_quantiles
from sitescope.operators.stats import column_stats

REVIEW_MEASURES = ("rating", "user_ratings_total", "aggregate_sentiment", "business_age",
                   "weighted_rating")
LABEL_MEASURES = ("rating", "aggregate_sentiment", "user_ratings_total", "business_age")


def long_measures(df: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``measures`` into (measure, value) rows, keeping ``keep``."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                      for m in measures])
    return (df.select(*keep, F.explode(pairs).alias("_m"))
              .select(*keep, F.col("_m.measure").alias("measure"), F.col("_m.value").alias("value")))


def _measure_names(spark: SparkSession, measures: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(m,) for m in measures], "measure string")


def describe(df: DataFrame, measures: Sequence[str] = REVIEW_MEASURES) -> DataFrame:
    """count, mean, sample standard deviation, min, interpolated quartiles and
    max of each measure over its non-null values; one row per measure."""
    long = long_measures(df, measures).where(F.col("value").isNotNull())
    basic = long.groupBy("measure").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quartiles = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["measure"]).select(
        "measure", F.col("q_0").alias("q25"), F.col("q_1").alias("q50"), F.col("q_2").alias("q75"))
    names = _measure_names(df.sparkSession, measures)
    return (names.join(basic, "measure", "left").join(quartiles, "measure", "left")
                 .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint"))
                 .select("measure", "count", "mean", "stddev", "min", "q25", "q50", "q75", "max"))


def approx_quartiles(df: DataFrame, group: str, measures: Sequence[str] = REVIEW_MEASURES,
                     accuracy: int = 10000) -> DataFrame:
    """Per (group, measure): exact count and approximate quartiles, each an
    observed value within 1 / ``accuracy`` of the exact rank."""
    long = long_measures(df, measures, [group])
    q = F.percentile_approx(F.col("value"), [0.25, 0.5, 0.75], accuracy)
    return (long.groupBy(group, "measure")
                .agg(F.count("value").alias("count"), q.alias("_q"))
                .select(group, "measure", "count", F.col("_q")[0].alias("q25"),
                        F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")))


def group_stats(df: DataFrame, by: str, measures: Sequence[str] = LABEL_MEASURES) -> DataFrame:
    """Per (group, measure): mean, sample standard deviation and interpolated
    median over the non-null values."""
    long = long_measures(df, measures, [by]).where(F.col("value").isNotNull())
    basic = long.groupBy(by, "measure").agg(F.avg("value").alias("mean"),
                                            F.stddev_samp("value").alias("stddev"))
    med = exact_quantiles(long, "value", [0.5], [by, "measure"]).select(
        by, "measure", F.col("q_0").alias("median"))
    return basic.join(med, [by, "measure"], "left").select(by, "measure", "mean", "stddev", "median")


def correlation_matrix(df: DataFrame, measures: Sequence[str] = LABEL_MEASURES) -> DataFrame:
    """Pearson correlation of every ordered pair over the rows where both are
    present; null with fewer than two such rows or a constant column there.
    All pairs are computed in one aggregate; (a, b) and (b, a) share a value."""
    exprs: dict[str, Column] = {}
    pairs = [(a, b) for i, a in enumerate(measures) for b in measures[i:]]
    for k, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        exprs[f"n{k}"] = F.count_if(both)
        exprs[f"r{k}"] = F.corr(x, y)
        exprs[f"vx{k}"] = F.var_samp(x)
        exprs[f"vy{k}"] = F.var_samp(y)
    stats = column_stats(df, exprs)
    values: dict[tuple[str, str], float | None] = {}
    for k, (a, b) in enumerate(pairs):
        defined = (stats[f"n{k}"] >= 2 and stats[f"vx{k}"] and stats[f"vy{k}"])
        r = (1.0 if a == b else max(-1.0, min(1.0, stats[f"r{k}"]))) if defined else None
        values[(a, b)] = values[(b, a)] = r
    rows = [(a, b, values[(a, b)]) for a in measures for b in measures]
    return df.sparkSession.createDataFrame(
        rows, "measure_a string, measure_b string, correlation double")


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max, the last bin closed;
    empty bins included. A constant column puts everything in bin 0."""
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    st = column_stats(values, {"lo": F.min("v"), "hi": F.max("v")})
    lo, hi = st["lo"], st["hi"]
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("count"))
    width = (hi - lo) / bins
    if width == 0:
        counts = values.agg(F.count(F.lit(1)).alias("n")).first()["n"]
        return grid.select("bin", F.lit(lo).alias("lower"), F.lit(lo).alias("upper"),
                           F.when(F.col("bin") == 0, F.lit(counts)).otherwise(F.lit(0))
                           .cast("bigint").alias("count"))
    def lower(b: Column) -> Column:
        return F.lit(lo) + b.cast("double") * F.lit(width)

    guess = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    # Correct the division's rounding so a value sits in [lower, upper) exactly.
    b = (F.when(F.col("v") < lower(guess), guess - 1)
          .when((guess < bins - 1) & (F.col("v") >= lower(guess + 1)), guess + 1)
          .otherwise(guess))
    counts = values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return (grid.join(counts, "bin", "left")
                .select("bin", lower(F.col("bin")).alias("lower"),
                        lower(F.col("bin") + 1).alias("upper"),
                        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def density_curve(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced values from min to
    max, bandwidth = sample standard deviation × n^(−1/5).

    Rows are first reduced to (distinct value, multiplicity). Each task then adds
    up one sum per grid point, so only these sums are shuffled.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    st = column_stats(values, {"n": F.count(F.lit(1)), "s": F.stddev_samp("v"),
                               "lo": F.min("v"), "hi": F.max("v")})
    n, s = st["n"], st["s"]
    schema = "point int, x double, density double"
    if n < 2 or not s:
        return df.sparkSession.createDataFrame([], schema)
    h = s * n ** (-1 / 5)
    lo, hi = st["lo"], st["hi"]
    step = (hi - lo) / (points - 1)
    norm = n * h * math.sqrt(2 * math.pi)
    grid = [lo + i * step for i in range(points)]
    counted = values.groupBy("v").agg(F.count(F.lit(1)).alias("m"))
    sums = counted.agg(*[F.sum(F.col("m") * F.exp(-F.pow((F.lit(x) - F.col("v")) / F.lit(h), 2) / 2)).alias(f"s{i}")
                         for i, x in enumerate(grid)])
    rows = F.inline(F.array(*[F.struct(F.lit(i).alias("point"), F.lit(x).alias("x"), (F.col(f"s{i}") / F.lit(norm)).alias("density"))
                              for i, x in enumerate(grid)]))
    return sums.select(rows)


def equal_width_bin(c: Column, lo: float | None, hi: float | None, bins: int) -> Column:
    """Bin index 0..bins−1 of equal-width bins over [lo, hi], last bin closed;
    a constant axis puts everything in bin 0."""
    if lo is None or hi is None or hi == lo:
        return F.lit(0)
    width = (hi - lo) / bins
    return F.least(F.floor((c - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")


def binned_2d(df: DataFrame, x: str, y: str, hue: str, bins: int = 20) -> DataFrame:
    """Counts and mean ``hue`` per occupied (x_bin, y_bin)."""
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    st = column_stats(rows, {"xl": F.min(x), "xh": F.max(x), "yl": F.min(y), "yh": F.max(y)})
    return (rows.groupBy(equal_width_bin(F.col(x), st["xl"], st["xh"], bins).alias("x_bin"),
                         equal_width_bin(F.col(y), st["yl"], st["yh"], bins).alias("y_bin"))
                .agg(F.count(F.lit(1)).alias("points"), F.avg(hue).alias("mean_fit")))


def grid_cells(df: DataFrame, weight: str, cell_deg: float = 0.01) -> DataFrame:
    """Points and summed weight per latitude/longitude grid cell; locations at
    exactly (0, 0), the fill for a missing location, are left out."""
    rows = df.where(~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    return (rows.groupBy(F.floor(F.col("latitude") / F.lit(cell_deg)).cast("bigint").alias("lat_cell"),
                         F.floor(F.col("longitude") / F.lit(cell_deg)).cast("bigint").alias("lon_cell"))
                .agg(F.count(F.lit(1)).alias("points"), F.sum(weight).alias("score_sum")))


def map_centre(df: DataFrame) -> DataFrame:
    """Number of located points and their mean latitude and longitude."""
    rows = df.where(~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    return rows.agg(F.count(F.lit(1)).alias("points"),
                    F.avg("latitude").alias("centre_latitude"),
                    F.avg("longitude").alias("centre_longitude"))


def competitors_by_category(labelled_view: DataFrame) -> DataFrame:
    """Per category: competitors, distinct properties, mean rating and
    weighted rating, and the share labelled successful."""
    return labelled_view.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("competitors"),
        F.countDistinct("property_id").alias("properties"),
        F.avg("rating").alias("mean_rating"),
        F.avg("weighted_rating").alias("mean_weighted_rating"),
        F.avg((F.col("success_label") == "Successful").cast("double")).alias("successful_share"))


def tract_market_summary(properties: DataFrame, demographics: DataFrame,
                         competitors: DataFrame) -> DataFrame:
    """Per tract of the property table: properties, priced properties and
    their mean price per square foot, competitors near them and their mean
    weighted rating, and the tract's income and density.

    Competitors are first reduced to one row per property (a partial
    aggregate, safe for a property holding a tenth of them), then summed per
    tract.
    """
    per_property = (competitors.where(F.col("property_id").isNotNull())
                    .groupBy("property_id")
                    .agg(F.count(F.lit(1)).alias("_c"), F.sum("weighted_rating").alias("_wr_sum"),
                         F.count("weighted_rating").alias("_wr_n")))
    rows = (properties.where(F.col("census_tract").isNotNull())
            .select("property_id", "census_tract", "price_per_sqft", "demographic_id")
            .join(per_property, "property_id", "left"))
    tracts = rows.groupBy("census_tract").agg(
        F.count(F.lit(1)).alias("properties"),
        F.count("price_per_sqft").alias("priced_properties"),
        F.avg("price_per_sqft").alias("mean_price_per_sqft"),
        F.coalesce(F.sum("_c"), F.lit(0)).alias("competitors"),
        F.try_divide(F.sum("_wr_sum"), F.sum("_wr_n")).alias("mean_weighted_rating"),
        F.max("demographic_id").alias("demographic_id"))
    demo = demographics.select("demographic_id", "median_household_income", "population_density")
    return (tracts.join(demo, "demographic_id", "left")
                  .select("census_tract", "properties", "priced_properties", "mean_price_per_sqft",
                          F.col("competitors").cast("bigint"), "mean_weighted_rating",
                          "median_household_income", "population_density"))


def category_market_summary(scores: DataFrame) -> DataFrame:
    """Per property category: candidate properties, those without any
    competitor, and mean price per square foot, expected foot-traffic score
    and market saturation (nulls skipped). Properties without a category are
    left out."""
    return (scores.where(F.col("property_category").isNotNull())
            .groupBy("property_category")
            .agg(F.count(F.lit(1)).alias("properties"),
                 F.count_if(F.col("competitor_count") == 0).alias("without_competitors"),
                 F.avg("price_per_sqft").alias("mean_price_per_sqft"),
                 F.avg("expected_foot_traffic_score").alias("mean_expected_foot_traffic"),
                 F.avg("market_saturation_index").alias("mean_market_saturation")))
