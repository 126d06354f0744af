"""Warehouse builders: raw feeds to the six star-schema tables.

Dependency order: categories → business_types → competitors;
dim_demographics and dim_traffic → dim_properties. Each builder is a pure
DataFrame function; :mod:`sitescope.jobs` reads and writes the tables.
Step order matters where a whole-table statistic (a mean or median) depends
on which rows and fills came before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.functions import cleaning as C
from sitescope.functions.rules import SPENDING_RATES
from sitescope.operators.dedupe import first_per_key, latest_per_key
from sitescope.operators.joins import sized_broadcast
from sitescope.operators.ranking import dense_codes
from sitescope.operators.stats import column_stats, fill_mean

RACE_GROUPS = {
    "american": "white_alone",
    "african": "black_or_african_american_alone",
    "indian": "american_indian_and_alaska_native_alone",
    "pacific_islander": "native_hawaiian_and_other_pacific_islander_alone",
    "other_race": "some_other_race_alone",
    "mixed_race": "two_or_more_races",
}
AGE_GROUPS = {"teen": "age_0_17", "young_adult": "age_18_34",
              "adult": "age_35_64", "senior": "age_65_plus"}

DEMOGRAPHIC_COLUMNS = (
    "demographic_id", "census_tract", "total_population", "median_household_income",
    "population_density", "american", "african", "asian", "indian", "pacific_islander",
    "other_race", "mixed_race", "teen", "young_adult", "adult", "senior",
    *SPENDING_RATES,
)
TRAFFIC_COLUMNS = ("traffic_id", "property_id", "nearest_station", "distance_to_station_km",
                   "total_aadt", "foot_traffic_proxy", "combined_traffic_accessibility")
PROPERTY_COLUMNS = (
    "property_id", "price", "category_id", "square_foot", "price_per_sqft", "address", "city",
    "state", "zip_code", "property_link", "latitude", "longitude", "size_category",
    "demographic_id", "census_tract", "traffic_id", "listed_at",
)
COMPETITOR_COLUMNS = (
    "competitor_id", "property_id", "name", "business_type_id", "rating", "user_ratings_total",
    "weighted_rating", "aggregate_sentiment", "business_age", "latitude", "longitude",
    "distance_to_station_km", "foot_traffic_proxy", *SPENDING_RATES, "census_tract",
    "total_population", "total_aadt", "median_household_income", "population_per_sq_mile",
    "scraped_at",
)

# The census scale of tract land area in the demographics feed: densities are
# population per (area × 1e15), per thousand.
DEMOGRAPHIC_AREA_SCALE = 1e15
DEMOGRAPHIC_DENSITY_FACTOR = 1000.0


def with_adjusted_spending(df: DataFrame, income: str = "median_household_income",
                           population: str = "total_population",
                           rates: dict[str, float] = SPENDING_RATES, incomes: DataFrame | None = None) -> DataFrame:
    """Spending columns: income ÷ mean income × rate × population.

    The mean is over the non-null incomes of ``df`` as given, or of ``incomes``, which
    can hold the same incomes without the work behind the other columns.
    """
    mean_income = column_stats(df if incomes is None else incomes, {"m": F.avg(income)})["m"]
    if mean_income is None or mean_income == 0:
        return df.withColumns({name: F.lit(None).cast("double") for name in rates})
    m = F.lit(float(mean_income))
    return df.withColumns({
        name: F.col(income) / m * F.lit(rate) * F.col(population) for name, rate in rates.items()})


def tract_areas_by_tract(tract_areas: DataFrame) -> DataFrame:
    """One usable land area per tract: (census_tract, area), area > 0 or null."""
    return (tract_areas
            .select(C.tract_from_text("geoid").alias("census_tract"),
                    C.parse_area("area_sq_miles").alias("area"))
            .where(F.col("census_tract").isNotNull())
            .groupBy("census_tract").agg(F.max("area").alias("area")))


def build_categories(listings: DataFrame) -> DataFrame:
    """One row per distinct normalized property category, ids 1..k by name."""
    names = listings.select(C.nonempty_label("category").alias("category_name"))
    coded = dense_codes(names, "category_name", "category_id", start=1)
    return coded.select(F.col("category_id").cast("bigint"), "category_name")


def build_business_types(competitor_places: DataFrame, taxonomy: DataFrame,
                         categories: DataFrame) -> DataFrame:
    """One row per distinct normalized place type, linked to a category id
    through the taxonomy (null when unmapped or its category is unlisted)."""
    names = competitor_places.select(C.nonempty_label("type").alias("business_type_name"))
    coded = dense_codes(names, "business_type_name", "business_type_id", start=1)
    mapping = (taxonomy
               .select(C.label("business_type_name").alias("business_type_name"),
                       C.label("category_name").alias("category_name"))
               .groupBy("business_type_name").agg(F.min("category_name").alias("category_name")))
    cats = categories.select("category_name", "category_id")
    return (coded.join(sized_broadcast(mapping), "business_type_name", "left")
                 .join(sized_broadcast(cats), "category_name", "left")
                 .select(F.col("business_type_id").cast("bigint"), "business_type_name",
                         F.col("category_id").cast("bigint")))


def build_demographics(tract_demographics: DataFrame, tract_areas: DataFrame) -> DataFrame:
    """Census-tract dimension, one row per tract.

    Rows without a tract are dropped; copies count in every statistic. Per
    row: density, race and age groups and adjusted spending; then every null
    measure takes its column's median over the kept rows; finally the row of
    the tract's lowest property id represents it.
    """
    rows = (tract_demographics
            .withColumn("census_tract", C.tract_from_number("census_tract"))
            .where(F.col("census_tract").isNotNull())
            .join(sized_broadcast(tract_areas_by_tract(tract_areas)), "census_tract", "left"))
    rows = rows.withColumns({
        "population_density": C.population_density(
            "total_population", "area", area_scale=DEMOGRAPHIC_AREA_SCALE,
            factor=DEMOGRAPHIC_DENSITY_FACTOR),
        **{name: F.col(src).try_cast("int") for name, src in RACE_GROUPS.items()},
        "asian": (F.col("asian_alone")
                  + F.col("native_hawaiian_and_other_pacific_islander_alone")).try_cast("int"),
        **{name: F.col(src).try_cast("int") for name, src in AGE_GROUPS.items()},
    })
    rows = with_adjusted_spending(rows).select("property_id", *DEMOGRAPHIC_COLUMNS[1:])
    measures = list(DEMOGRAPHIC_COLUMNS[2:])
    # Medians over all kept rows; the fill is applied after picking one row
    # per tract, which gives the same values with far fewer rows to touch.
    per_tract = first_per_key(rows, "census_tract", "property_id")
    medians = _medians(rows, measures)
    dtypes = dict(rows.dtypes)
    filled = per_tract.withColumns({
        c: F.coalesce(F.col(c), F.lit(medians[c]).cast(dtypes[c])) for c in measures})
    return filled.withColumn("demographic_id", F.col("census_tract").cast("bigint")) \
                 .select(*DEMOGRAPHIC_COLUMNS)


def _medians(df: DataFrame, cols: list[str], accuracy: int = 10000) -> dict[str, object]:
    return column_stats(df, {c: F.percentile_approx(c, 0.5, accuracy) for c in cols})


def build_traffic(traffic_counts: DataFrame) -> DataFrame:
    """Traffic dimension, one row per property.

    Station distance in km; nulls in distance and both traffic directions take
    the column mean; then totals, the mean of both directions and the
    foot-traffic proxy 1 / (km + 1).
    """
    rows = first_per_key(traffic_counts, "property_id", "distance_to_station_m")
    rows = rows.withColumn("distance_to_station_km", C.meters_to_km("distance_to_station_m"))
    rows = fill_mean(rows, ["distance_to_station_km", "back_aadt", "ahead_aadt"])
    both = F.col("back_aadt") + F.col("ahead_aadt")
    return (rows.withColumns({
                "traffic_id": F.col("property_id"),
                "nearest_station": F.coalesce(F.col("nearest_station"), F.lit("Unknown")),
                "total_aadt": both,
                "combined_traffic_accessibility": both / 2.0,
                "foot_traffic_proxy": C.foot_traffic_proxy("distance_to_station_km"),
            })
            .select(*TRAFFIC_COLUMNS))


def clean_listings(listings: DataFrame, categories: DataFrame) -> DataFrame:
    """Listing rows cleaned as the property table stores them (no tract keys).

    Price parsed, area made positive, category id looked up, size class and
    price per square foot derived, then missing price, area and coordinates
    set to 0.
    """
    cats = categories.select(F.col("category_name").alias("_category_label"), "category_id")
    rows = (listings
            .withColumns({"price": C.parse_price("price"),
                          "square_foot": C.clean_square_feet("square_foot"),
                          "_category_label": C.label("category")})
            .join(sized_broadcast(cats), "_category_label", "left")
            .drop("_category_label"))
    rows = rows.withColumns({
        "size_category": C.size_category("square_foot"),
        "price_per_sqft": C.price_per_sqft("price", "square_foot"),
    })
    return rows.fillna({"price": 0.0, "square_foot": 0, "latitude": 0.0, "longitude": 0.0})


def property_tracts(tract_demographics: DataFrame) -> DataFrame:
    """(property_id, census_tract): each property's lowest non-null tract."""
    return (tract_demographics.where(F.col("census_tract").isNotNull())
            .groupBy("property_id").agg(F.min("census_tract").alias("_tract"))
            .select("property_id", C.tract_from_number("_tract").alias("census_tract")))


def build_properties(listings: DataFrame, tract_demographics: DataFrame, categories: DataFrame,
                     dim_demographics: DataFrame, dim_traffic: DataFrame) -> DataFrame:
    """Property dimension: the latest listing per property, cleaned, with its
    tract and the keys of its demographics and traffic rows."""
    latest = latest_per_key(listings, "property_id", "listed_at")
    rows = clean_listings(latest, categories)
    tracts = dim_demographics.select("census_tract", "demographic_id")
    traffic = dim_traffic.select("property_id", "traffic_id")
    return (rows.join(property_tracts(tract_demographics), "property_id", "left")
                .join(sized_broadcast(tracts), "census_tract", "left")
                .join(traffic, "property_id", "left")
                .select(*PROPERTY_COLUMNS))


def derive_competitor_rows(places: DataFrame, tract_areas: DataFrame,
                           business_types: DataFrame) -> DataFrame:
    """Per-scrape competitor columns that need no whole-table statistic."""
    types = business_types.select(F.col("business_type_name").alias("_type_label"),
                                  "business_type_id")
    rows = (places
            .withColumns({"census_tract": C.tract_from_text("census_tract"),
                          "_type_label": C.label("type")})
            .join(sized_broadcast(tract_areas_by_tract(tract_areas)), "census_tract", "left")
            .join(sized_broadcast(types), "_type_label", "left"))
    km = C.meters_to_km("distance_to_station")
    return rows.withColumns({
        "population_per_sq_mile": C.population_density("total_population", "area"),
        "distance_to_station_km": km,
        "foot_traffic_proxy": C.foot_traffic_proxy(km),
        "weighted_rating": C.weighted_rating("rating", "user_ratings_total"),
        "aggregate_sentiment": C.aggregate_sentiment("top_review_sentiment",
                                                     "low_review_sentiment"),
    })


def build_competitors(competitor_places: DataFrame, tract_areas: DataFrame,
                      business_types: DataFrame) -> DataFrame:
    """Competitor table: the latest scrape per place with its tract, type key,
    weighted rating, aggregate sentiment, spending and foot-traffic proxy."""
    latest = latest_per_key(competitor_places, "competitor_id", "scraped_at")
    rows = derive_competitor_rows(latest, tract_areas, business_types)
    incomes = latest_per_key(competitor_places.select("competitor_id", "scraped_at", "median_household_income"),
                             "competitor_id", "scraped_at")
    return with_adjusted_spending(rows, incomes=incomes).select(*COMPETITOR_COLUMNS)
