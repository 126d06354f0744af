"""Businesses behind the collected places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.functions import cleaning as C
from sitescope.operators.components import connected_components
from sitescope.operators.dedupe import latest_per_key
from sitescope.operators.geo import linked_within


def match_duplicate_places(scrapes: DataFrame, km: float = 0.1) -> DataFrame:
    """The business of each place: places of one name (but for case and white space) at most
    ``km`` apart, directly or over others, are one, named after its lowest id.

    The latest scrape of a place counts. A place without a name is a business of its own.
    """
    latest = latest_per_key(scrapes.select("competitor_id", "scraped_at", "name", "latitude", "longitude"),
                            "competitor_id", "scraped_at")
    named = (latest.select(F.col("competitor_id").alias("id"), "latitude", "longitude",
                           F.regexp_replace(C.nonempty_label("name"), r"\s+", " ").alias("group")).checkpoint())
    members, links = linked_within(named.where("group is not null"), km)
    lowest = connected_components(links, "node", "other_node")
    of_place = (named.select("id").join(members, "id", "left").join(lowest, "node", "left")
                .select(F.col("id").alias("competitor_id"), F.coalesce("component", "node", "id").alias("business_id"))
                .checkpoint())
    # the extra column makes Spark shuffle the counts, so that it can split a very large business
    size = of_place.groupBy("business_id", F.hash("business_id").alias("part")).agg(F.count(F.lit(1)).alias("places"))
    return of_place.join(size.drop("part"), "business_id").select("competitor_id", "business_id", "places")
