"""Raw feeds: declared schemas and readers.

Every feed is read with an explicit schema, never an inferred one, so a
changed upstream file fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _D, _S, _TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LISTINGS = _schema(
    ("property_id", _L), ("price", _S), ("square_foot", _L), ("category", _S),
    ("address", _S), ("city", _S), ("state", _S), ("zip_code", _S),
    ("property_link", _S), ("latitude", _D), ("longitude", _D), ("listed_at", _TS),
)

TRACT_DEMOGRAPHICS = _schema(
    ("property_id", _L), ("census_tract", _L), ("total_population", _L),
    ("median_household_income", _D),
    ("white_alone", _L), ("black_or_african_american_alone", _L),
    ("american_indian_and_alaska_native_alone", _L), ("asian_alone", _L),
    ("native_hawaiian_and_other_pacific_islander_alone", _L),
    ("some_other_race_alone", _L), ("two_or_more_races", _L),
    ("age_0_17", _L), ("age_18_34", _L), ("age_35_64", _L), ("age_65_plus", _L),
)

TRACT_AREAS = _schema(("geoid", _S), ("area_sq_miles", _S))

TRAFFIC_COUNTS = _schema(
    ("property_id", _L), ("nearest_station", _S), ("distance_to_station_m", _D),
    ("distance_to_traffic_point_m", _D), ("back_aadt", _D), ("ahead_aadt", _D),
)

COMPETITOR_PLACES = _schema(
    ("competitor_id", _L), ("property_id", _L), ("name", _S), ("type", _S),
    ("rating", _D), ("user_ratings_total", _L), ("top_review_sentiment", _D),
    ("low_review_sentiment", _D), ("business_age", _D), ("latitude", _D),
    ("longitude", _D), ("distance_to_station", _D), ("census_tract", _S),
    ("total_population", _L), ("median_household_income", _D),
    ("total_aadt", _D), ("scraped_at", _TS),
)

PLACE_TYPE_TAXONOMY = _schema(("business_type_name", _S), ("category_name", _S))

LISTING_REMOVALS = _schema(("property_id", _L), ("removed_at", _TS), ("reason", _S))

SCHEMAS: dict[str, T.StructType] = {
    "listings": LISTINGS,
    "tract_demographics": TRACT_DEMOGRAPHICS,
    "tract_areas": TRACT_AREAS,
    "traffic_counts": TRAFFIC_COUNTS,
    "competitor_places": COMPETITOR_PLACES,
    "place_type_taxonomy": PLACE_TYPE_TAXONOMY,
    "listing_removals": LISTING_REMOVALS,
}

# The feeds that the warehouse tables are built from.
FEEDS = tuple(name for name in SCHEMAS if name != "listing_removals")


def feed_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every double column.

    Spark orders NaN above every number, so a NaN rating would pass a
    ``rating >= 4.4`` rule; the feeds mean "missing" by it.
    """
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    if not doubles:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in doubles})


def read_feed(spark: SparkSession, raw_dir: str, name: str, *, keep_nan: bool = False) -> DataFrame:
    """Read one raw Parquet feed with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(feed_path(raw_dir, name))
    return df if keep_nan else nan_to_null(df)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, *,
             recursive: bool = False) -> DataFrame:
    """Read headed CSV files (an export of a feed) with a declared schema."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("recursiveFileLookup", recursive)
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              *, partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a warehouse table over JDBC, split on a numeric column when given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def snake_case(name: str) -> str:
    """'Census Tract' → 'census_tract', 'Age 0-17' → 'age_0_17'."""
    out = "".join(ch.lower() if ch.isalnum() else "_" for ch in name.strip())
    while "__" in out:
        out = out.replace("__", "_")
    return out.strip("_")


def standardize_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename raw headers: by ``mapping`` where given, else to snake case."""
    mapping = mapping or {}
    return df.withColumnsRenamed({c: mapping.get(c, snake_case(c)) for c in df.columns})


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast with ``try_cast`` so a bad
    value becomes null; a column the input lacks becomes all null."""
    cols = set(df.columns)
    return df.select(*[
        (F.col(f.name).try_cast(f.dataType) if f.name in cols else F.lit(None).cast(f.dataType))
        .alias(f.name) for f in schema.fields])


def read_csv_feed(spark: SparkSession, path: str, name: str, *, recursive: bool = False,
                  mapping: dict[str, str] | None = None) -> DataFrame:
    """Read a feed exported as headed CSV (text columns, original headers) and
    return it with the feed's declared names and types."""
    raw = (spark.read.option("header", True).option("recursiveFileLookup", recursive)
           .option("inferSchema", False).csv(path))
    return nan_to_null(conform(standardize_columns(raw, mapping), SCHEMAS[name]))
