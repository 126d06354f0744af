"""Where a business has room: rivals around each property, unserved demand per
tract and what a new business would win of it, the category that fits a property best,
and comparable sites and businesses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitescope.functions.rules import PROPERTY_SPENDING
from sitescope.operators.geo import nearest_km, pairs_within, totals_within
from sitescope.operators.joins import sized_broadcast
from sitescope.operators.neighbours import k_nearest
from sitescope.operators.ranking import exact_quantiles
from sitescope.operators.stats import minmax_scale, minmax_stats
from sitescope.plans.views import VIEW_SPENDING


def _located(df: DataFrame) -> DataFrame:
    return df.where((F.col("latitude") != 0) & (F.col("longitude") != 0))


def trade_area_competition(properties: DataFrame, competitors: DataFrame, business_types: DataFrame,
                           categories: DataFrame, km: float = 1.0) -> DataFrame:
    """Places and rivals within ``km`` of each property, the rivals' mean weighted
    rating, and the distance to the nearest rival however far.

    A rival is a place of the property's category. Places count by where they are,
    not by the property they were collected for. A property without a location
    (latitude or longitude 0) has nulls.
    """
    searches = _located(properties).select(F.col("property_id").alias("id"), "latitude", "longitude", "category_id")
    types = (business_types.join(categories.select("category_id"), "category_id")
             .select("business_type_id", F.col("category_id").alias("group")))
    everyone = F.lit(0).cast("long").alias("group")
    places = (competitors.join(sized_broadcast(types), "business_type_id", "left")
              .select("latitude", "longitude", F.col("weighted_rating").alias("value"), "group")
              .where("latitude is not null and longitude is not null").checkpoint())
    rivals, own = places.where("group is not null"), searches.withColumnRenamed("category_id", "group").where("group is not null")
    near = totals_within(searches.select("*", everyone), places.drop("group").select("*", everyone), km)
    near_rivals = totals_within(own, rivals, km)
    nearest = nearest_km(own, rivals)
    known = searches.select("id", F.lit(0).cast("long").alias("none"))
    return (properties.select(F.col("property_id").alias("id")).join(known, "id", "left")
            .join(near.select("id", F.col("n").alias("places")), "id", "left")
            .join(near_rivals.select("id", F.col("n").alias("rivals"), "total"), "id", "left")
            .join(nearest, "id", "left")
            .select(F.col("id").alias("property_id"), F.coalesce("places", "none").alias("competitors_1km"),
                    F.coalesce("rivals", "none").alias("rivals_1km"),
                    F.try_divide("total", "rivals").alias("rival_mean_rating"), F.col("km").alias("nearest_rival_km")))


def tract_category_gap(demographics: DataFrame, view: DataFrame) -> DataFrame:
    """Residents' spending per tract and category against the competitors there.

    ``view`` holds the categorised competitors. Spending is divided by one more than
    their number, so that unserved tracts have a value too; rank 1 is the widest gap.
    """
    spending = F.inline(F.array(*[
        F.struct(F.lit(name).alias("category_name"), F.col(VIEW_SPENDING[column]).cast("double").alias("category_spending"))
        for name, column in PROPERTY_SPENDING.items()]))
    there = view.groupBy("census_tract", "category_name").agg(F.count(F.lit(1)).alias("competitors"))
    widest = Window.partitionBy("category_name").orderBy(F.desc_nulls_last("spending_per_competitor"), "census_tract")
    return (demographics.select("census_tract", spending).join(there, ["census_tract", "category_name"], "left")
            .withColumn("competitors", F.coalesce("competitors", F.lit(0)))
            .withColumn("spending_per_competitor", F.col("category_spending") / (F.col("competitors") + 1))
            .withColumn("gap_rank", F.when(F.col("category_spending").isNotNull(), F.row_number().over(widest))))


def estimate_missing_prices(properties: DataFrame) -> DataFrame:
    """Median price per square foot of the priced properties that compare with each
    unpriced one: those of its category and tract, else of its category, else all."""
    unpriced = F.coalesce(F.col("price_per_sqft"), F.lit(0.0)) == 0
    priced = properties.where(~unpriced)
    rows = properties.where(unpriced).select("property_id", "category_id", "census_tract")
    for basis, keys in (("tract", ["category_id", "census_tract"]), ("category", ["category_id"])):
        median = exact_quantiles(priced.dropna(subset=keys), "price_per_sqft", [0.5], keys)
        rows = rows.join(sized_broadcast(median.select(
            *keys, F.struct("q_0", "n", F.lit(basis).alias("basis")).alias(basis))), keys, "left")
    every = exact_quantiles(priced, "price_per_sqft", [0.5]).first()
    rest = F.struct(F.lit(every and every["q_0"]).cast("double").alias("q_0"), F.lit(every["n"] if every else 0).cast("long")
                    .alias("n"), F.lit("all" if every else None).cast("string").alias("basis"))
    best = F.coalesce("tract", "category", rest)
    return rows.select("property_id", best["q_0"].alias("estimated_price_per_sqft"), best["n"].alias("comparables"),
                       best["basis"].alias("basis"))


def category_recommendation(pview: DataFrame, view: DataFrame, type_weight: float) -> DataFrame:
    """Score and rank every category for each property.

    ``pview`` holds the properties with their tract's spending, ``view`` the
    categorised competitors. Spending and the mean sentiment of the category's
    competitors are scaled over all properties, one range per category, and blended
    with their number as for a property's own category; all ranges come from one
    aggregate over the property-by-category table. Rank 1 is the suggestion.
    """
    options = F.inline(F.array(*[F.struct(F.lit(name).alias("category_name"),
                                          F.coalesce(F.col(column).cast("double"), F.lit(0.0)).alias("spending"))
                                 for name, column in PROPERTY_SPENDING.items()]))
    near = view.where("property_id is not null").groupBy("property_id", "category_name").agg(
        F.count(F.lit(1)).alias("competitor_count"), F.avg("aggregate_sentiment").alias("sentiment"))
    rows = (pview.select("property_id", options)
            .join(near, ["property_id", "category_name"], "left")
            .fillna({"competitor_count": 0, "sentiment": 0.0}).checkpoint())
    ranges = rows.groupBy("category_name").agg(
        *[f(c).alias(f"{n}_{c}") for c in ("spending", "sentiment") for n, f in (("min", F.min), ("max", F.max))],
        F.max("competitor_count").alias("most"))

    def scale(c: str) -> Column:
        return F.coalesce(F.try_divide(F.col(c) - F.col(f"min_{c}"), F.col(f"max_{c}") - F.col(f"min_{c}")), F.lit(0.0))

    raw = (F.col("type_weight") * F.col("spending_scaled") + 0.3 * F.col("sentiment_scaled")
           + F.coalesce(F.try_divide(0.2 * F.col("competitor_count"), F.col("most")), F.lit(0.0)))
    scored = (rows.join(F.broadcast(ranges), "category_name")
              .withColumns({"spending_scaled": scale("spending"), "sentiment_scaled": scale("sentiment"),
                            "type_weight": F.lit(float(type_weight))})
              .withColumn("raw_category_fit_score", raw).checkpoint())
    least, most = scored.agg(F.min("raw_category_fit_score"), F.max("raw_category_fit_score")).first() or (None, None)
    fit = (1 + (F.col("raw_category_fit_score") - least) / (most - least) * 9 if least is not None and most > least
           else F.lit(None).cast("double"))
    best = Window.partitionBy("property_id").orderBy(F.desc("raw_category_fit_score"), "category_name")
    return scored.select("property_id", "category_name", F.col("competitor_count").cast("long"), "spending_scaled",
                         "sentiment_scaled", "type_weight", "raw_category_fit_score", fit.alias("category_fit_score"),
                         F.row_number().over(best).alias("category_rank"))


def spending_capture(properties: DataFrame, competitors: DataFrame, demographics: DataFrame, categories: DataFrame,
                     km: float = 10.0) -> DataFrame:
    """Spending that a new business at each property would win from the tracts around it.

    ``competitors`` holds the categorised ones. A business pulls customers of a tract at d km
    with (1 + rating) / (1 + d)², up to ``km`` away; a tract's spending on a category is shared
    by pull. A new business has the mean rating of its category. A tract lies at the mean
    location of its properties. Since pull grows evenly with rating, rivals at one spot are
    added up first; then their pull is added up per tract, so a property meets tracts, never rivals.
    """
    sites = _located(properties).join(sized_broadcast(categories.select("category_id", "category_name")), "category_id", "left")
    middle = (sites.where("census_tract is not null").groupBy("census_tract")
              .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")).checkpoint())
    falloff = F.pow(1 + F.col("km"), 2)
    rivals = (competitors.where("latitude is not null and longitude is not null")
              .groupBy("category_name", "latitude", "longitude").agg(F.sum(1 + F.col("weighted_rating")).alias("weight")))
    pulls = (pairs_within(rivals, middle.join(demographics.select("census_tract"), "census_tract"), km)
             .groupBy("census_tract", "category_name").agg(F.sum(F.col("weight") / falloff).alias("pull")))
    pulls = pulls.groupBy("census_tract").agg(F.map_from_entries(F.collect_list(F.struct("category_name", "pull"))).alias("pulls"))
    spending = F.create_map(*[x for name, column in PROPERTY_SPENDING.items() for x in (
        F.lit(name), F.coalesce(F.col(VIEW_SPENDING[column]).cast("double"), F.lit(0.0)))])
    tracts = (demographics.select("census_tract", spending.alias("spending")).join(middle, "census_tract")
              .join(pulls, "census_tract", "left").drop("census_tract").checkpoint())
    ratings = competitors.groupBy("category_name").agg((1 + F.avg("weighted_rating")).alias("weight"))
    new = (sites.where(F.col("category_name").isin(*PROPERTY_SPENDING)).join(F.broadcast(ratings), "category_name", "left")
           .select("property_id", "category_name", "latitude", "longitude", F.coalesce("weight", F.lit(1.0)).alias("weight")))
    demand, own = F.col("spending")[F.col("category_name")], F.col("weight") / falloff
    rival = F.coalesce(F.col("pulls")[F.col("category_name")], F.lit(0.0))
    won = pairs_within(new, tracts, km).groupBy("property_id").agg(
        F.count(F.lit(1)).alias("tracts"), F.sum(demand).alias("reachable_spending"),
        F.sum(demand * own / (own + rival)).alias("captured_spending"))
    known = new.join(won, "property_id", "left").fillna(0).select("property_id", *won.columns[1:])
    return properties.select("property_id").join(known, "property_id", "left")


SURROUNDINGS = ("total_aadt", "foot_traffic_proxy", "median_household_income", "total_population")


def comparable_businesses(pview: DataFrame, view: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` businesses of each property's category in the most similar surroundings.

    ``pview`` holds the properties, ``view`` the labelled, categorised competitors.
    Surroundings are compared by traffic, transit, income and population, each scaled by
    its range over all competitors. Rows that lack one of them are left out.
    """
    ranges = minmax_stats(view, SURROUNDINGS)
    searches = pview.select(F.col("property_id").alias("id"), F.col("property_category").alias("group"), *SURROUNDINGS)
    businesses = view.select("competitor_id", F.col("category_name").alias("group"), *SURROUNDINGS)
    found = k_nearest(minmax_scale(searches.dropna(), SURROUNDINGS, ranges),
                      minmax_scale(businesses.dropna(), SURROUNDINGS, ranges), "competitor_id", SURROUNDINGS, k)
    return (found.join(view.select("competitor_id", "success_label"), "competitor_id")
            .select(F.col("id").alias("property_id"), "rank", "competitor_id", "distance", "success_label"))
