"""The life of listings: dated versions, removals and current state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitescope.functions import cleaning as C
from sitescope.operators.dedupe import latest_per_key

STATUS_COLUMNS = ("property_id", "price", "square_foot", "listed_at", "is_active", "removed_at", "removal_reason")


def listing_history(listings: DataFrame, removals: DataFrame) -> DataFrame:
    """Every listing of a property as a dated version.

    A version ends with the property's next listing or with the first removal
    notice at or after it, whichever comes first; a listing wins a tie. Listings
    and notices are put in one time order per property, so that each version sees
    its end by looking ahead: one shuffle, no join of the two.
    """
    rows = (listings.select("property_id", F.col("listed_at").alias("at"), C.parse_price("price").alias("price"))
            .groupBy("property_id", "at").agg(F.max("price").alias("price")).withColumn("is_listing", F.lit(True)))
    notices = (removals.select("property_id", F.col("removed_at").alias("at")).distinct()
               .withColumns({"price": F.lit(None).cast("double"), "is_listing": F.lit(False)}))
    in_time = Window.partitionBy("property_id").orderBy("at", F.desc("is_listing"))
    after = in_time.rowsBetween(1, Window.unboundedFollowing)
    versions = (rows.unionByName(notices)
                .withColumns({"relisted": F.min(F.when(F.col("is_listing"), F.col("at"))).over(after),
                              "removed": F.min(F.when(~F.col("is_listing"), F.col("at"))).over(after)})
                .where("is_listing"))
    before = F.lag("price").over(in_time)
    ended = F.least("relisted", "removed")
    return (versions
            .withColumns({"version": F.row_number().over(in_time), "before": before, "valid_to": ended})
            .select("property_id", "version", F.col("at").alias("listed_at"), "valid_to",
                    F.when(F.col("relisted") == F.col("valid_to"), "relisted")
                    .when(F.col("valid_to").isNotNull(), "removed").alias("ended_by"),
                    ((F.unix_micros("valid_to") - F.unix_micros("at")) / 86_400e6).alias("days_on_market"), "price",
                    (F.try_divide("price", "before") - 1).alias("price_change")))


def _status(removed_at: Column, reason: Column) -> dict[str, Column]:
    """Status columns of a listing whose property's latest notice is the given one."""
    gone = F.coalesce(removed_at >= F.col("listed_at"), F.lit(False))
    return {"is_active": ~gone, "removed_at": F.when(gone, removed_at), "removal_reason": F.when(gone, reason)}


def merge_listings(stored: DataFrame | None, listings: DataFrame) -> DataFrame:
    """Merge current listings (one per property) into the status table, the newest winning.
    A listing later than the stored removal makes its property active again."""
    fresh = listings.withColumns({"is_active": F.lit(True), "removed_at": F.lit(None).cast("timestamp"),
                                  "removal_reason": F.lit(None).cast("string")}).select(*STATUS_COLUMNS)
    if stored is None:
        return fresh
    # the stored row wins a tie, so merging a listing again keeps its removal
    both = stored.withColumn("order", F.struct("listed_at", F.lit(1))).unionByName(
        fresh.withColumn("order", F.struct("listed_at", F.lit(0))))
    return latest_per_key(both, "property_id", "order").select(*STATUS_COLUMNS)


def merge_removals(stored: DataFrame, notices: DataFrame) -> DataFrame:
    """Merge removal notices into the status table by property.

    A property has left the market if its latest notice, stored or new, is not older
    than its listing. Merging notices again changes nothing, and notices for
    unknown properties add no row.
    """
    reason = C.nonempty_label("reason").alias("reason")
    latest = latest_per_key(notices.select("property_id", "removed_at", reason), "property_id", "removed_at")
    rows = stored.join(latest.withColumnRenamed("removed_at", "noticed_at"), "property_id", "left")
    newer = F.col("noticed_at").isNotNull() & (F.col("removed_at").isNull() | (F.col("noticed_at") > F.col("removed_at")))
    return rows.withColumns(_status(
        F.when(newer, F.col("noticed_at")).otherwise(F.col("removed_at")),
        F.when(newer, F.col("reason")).otherwise(F.col("removal_reason")))).select(*STATUS_COLUMNS)
