"""Feed quality: rule checks with quarantine, coverage of the taxonomy and of
tract areas, and null counts per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitescope.functions import cleaning as C
from sitescope.operators.dedupe import latest_per_key
from sitescope.operators.stats import column_stats
from sitescope.plans.warehouse import tract_areas_by_tract


def _reasons(rules: dict[str, Column]) -> Column:
    """Names of the failed rules, in alphabetical order (null-safe: a rule
    whose check is null counts as passed)."""
    ordered = sorted(rules)
    return F.filter(F.array(*[F.when(F.coalesce(rules[n], F.lit(False)), F.lit(n)) for n in ordered]),
                    lambda x: x.isNotNull())


def listing_rules() -> dict[str, Column]:
    lat, lon = F.col("latitude"), F.col("longitude")
    return {
        "price": C.price_is_malformed("price"),
        "square_foot": F.col("square_foot").isNull() | (F.col("square_foot") == 0),
        "location": (lat.isNull() | lon.isNull() | ((lat == 0) & (lon == 0))
                     | (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)),
        "category": C.nonempty_label("category").isNull(),
    }


def competitor_place_rules() -> dict[str, Column]:
    rating, top, low = F.col("rating"), F.col("top_review_sentiment"), F.col("low_review_sentiment")
    tract = F.col("census_tract")
    return {
        "property": F.col("property_id").isNull(),
        "type": C.nonempty_label("type").isNull(),
        "rating": rating.isNotNull() & ((rating < 1) | (rating > 5)),
        "reviews": F.col("user_ratings_total") < 0,
        "sentiment": ((top.isNotNull() & ((top < -1) | (top > 1)))
                      | (low.isNotNull() & ((low < -1) | (low > 1)))),
        "tract": tract.isNotNull() & C.tract_number_from_text(tract).isNull(),
    }


def with_reasons(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    return df.withColumn("reasons", _reasons(rules))


def split_valid(df: DataFrame, rules: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, failing rows with their ``reasons``)."""
    checked = with_reasons(df, rules)
    valid = checked.where(F.size("reasons") == 0).drop("reasons")
    failing = checked.where(F.size("reasons") > 0)
    return valid, failing


def quarantine_summary(failing: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per distinct failing key with its reasons and how many
    identical rows it stands for."""
    return failing.groupBy(*key).agg(F.min("reasons").alias("reasons"),
                                     F.count(F.lit(1)).alias("copies"))


def taxonomy_coverage(places: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Place types the taxonomy does not map, with how many places (latest
    scrape per competitor) carry each and their share."""
    latest = latest_per_key(places.select("competitor_id", "scraped_at", "type"),
                            "competitor_id", "scraped_at")
    labelled = latest.select(C.nonempty_label("type").alias("business_type_name")) \
                     .where(F.col("business_type_name").isNotNull())
    known = taxonomy.select(C.label("business_type_name").alias("business_type_name")).distinct()
    total = column_stats(labelled, {"n": F.count(F.lit(1))})["n"]
    return (labelled.join(F.broadcast(known), "business_type_name", "left_anti")
                    .groupBy("business_type_name").agg(F.count(F.lit(1)).alias("places"))
                    .withColumn("share", F.col("places") / F.lit(float(total))))


def tract_area_coverage(demographics: DataFrame, places: DataFrame, areas: DataFrame) -> DataFrame:
    """Per tract named in demographics or competitor scrapes: raw rows in each
    and whether a usable land area exists. One union and one aggregate, so a
    busy tract is reduced map-side."""
    demo = demographics.select(C.tract_from_number("census_tract").alias("census_tract"),
                               F.lit(1).alias("d"), F.lit(0).alias("c"))
    comp = places.select(C.tract_from_text("census_tract").alias("census_tract"),
                         F.lit(0).alias("d"), F.lit(1).alias("c"))
    counts = (demo.unionByName(comp).where(F.col("census_tract").isNotNull())
              .groupBy("census_tract")
              .agg(F.sum("d").cast("bigint").alias("demographic_rows"),
                   F.sum("c").cast("bigint").alias("competitor_rows")))
    usable = tract_areas_by_tract(areas).where(F.col("area").isNotNull()).select("census_tract")
    return (counts.join(usable.withColumn("has_area", F.lit(True)), "census_tract", "left")
                  .withColumn("has_area", F.coalesce(F.col("has_area"), F.lit(False))))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, rows, nulls) for every column, in one pass."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                      for i, c in enumerate(cols)])
    return (agg.select(F.col("_rows").alias("rows"), F.explode(pairs).alias("_p"))
               .select(F.lit(table_name).alias("table_name"), F.col("_p.column_name").alias("column_name"),
                       "rows", F.col("_p.nulls").alias("nulls")))
