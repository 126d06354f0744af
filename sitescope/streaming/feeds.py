"""Streaming ingestion of the competitor and listing feeds.

Both streams keep the newest row per key in Spark's own state store: a
streaming aggregate of the maximum of (timestamp, row) per key. A late row
older than the kept one loses the comparison, a copy changes nothing, and a
re-scrape with a later timestamp replaces the kept row. The state and the
source offsets live in the query's checkpoint folder, so a stopped query
restarted from it resumes where it stopped with no row counted twice.

Each micro-batch rewrites the output table from the complete state
(``outputMode("complete")``), so the table after any batch equals the batch
computation over all rows seen so far, whatever the batch sizes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitescope.functions import cleaning as C
from sitescope.plans import quality
from sitescope.plans.views import competitor_rollup
from sitescope.sources.feeds import COMPETITOR_PLACES, LISTINGS, nan_to_null

ROLLUP_INPUTS = ("property_id", "rating", "aggregate_sentiment", "business_age", "weighted_rating")
CURRENT_LISTING_COLUMNS = ("property_id", "price", "square_foot", "category_name", "latitude",
                           "longitude", "listed_at")


def _newest_per_key(stream: DataFrame, key: str, ts: str, cols: tuple[str, ...]) -> DataFrame:
    rest = [c for c in cols if c not in (key, ts)]
    packed = F.struct(F.col(ts), *[F.col(c) for c in rest])
    return (stream.groupBy(key).agg(F.max(packed).alias("_row"))
                  .select(key, *[F.col(f"_row.{c}").alias(c) for c in [ts, *rest]]))


def _file_stream(spark: SparkSession, schema, source: str, max_files: int | None) -> DataFrame:
    """Stream Parquet files: ``source`` is a folder of files or one file.

    The file source treats a plain path as the folder to list; a single file
    is therefore given as a glob that matches exactly that file.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = source.rstrip("/")
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[]{}"):
        path = f"{path[:-1]}[{path[-1]}]"
    return nan_to_null(reader.parquet(path))


def competitor_rows(stream: DataFrame) -> DataFrame:
    """The columns the rollup needs, derived per row as the competitor table
    derives them."""
    return stream.select(
        "competitor_id", "scraped_at", "property_id", "rating", "business_age",
        C.weighted_rating("rating", "user_ratings_total").alias("weighted_rating"),
        C.aggregate_sentiment("top_review_sentiment", "low_review_sentiment")
        .alias("aggregate_sentiment"))


def start_competitor_rollup(spark: SparkSession, source: str, save: Callable[[DataFrame], object], checkpoint: str, *,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Stream competitor scrapes from ``source`` (Parquet files) and keep the
    per-property competitor rollup current: ``save`` gets the whole rollup after each
    batch and replaces the table."""
    rows = competitor_rows(_file_stream(spark, COMPETITOR_PLACES, source, max_files_per_trigger))
    latest = _newest_per_key(rows, "competitor_id", "scraped_at",
                             ("competitor_id", "scraped_at", *ROLLUP_INPUTS))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        save(competitor_rollup(batch))

    writer = (latest.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def listing_rows(stream: DataFrame) -> DataFrame:
    return stream.select(
        "property_id", "listed_at", C.parse_price("price").alias("price"),
        C.clean_square_feet("square_foot").alias("square_foot"),
        C.label("category").alias("category_name"), "latitude", "longitude")


def start_listing_ingest(spark: SparkSession, source: str, save: Callable[[DataFrame], object], quarantine: str,
                         checkpoint: str, *, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Stream listings from ``source``: rows failing a rule are appended to the
    ``quarantine`` Parquet folder with their reasons; valid rows are upserted
    by property id, newest listing winning, and ``save`` gets all current listings.

    Returns the two running queries (quarantine, current)."""
    raw = _file_stream(spark, LISTINGS, source, max_files_per_trigger)
    checked = quality.with_reasons(raw, quality.listing_rules())
    failing = checked.where(F.size("reasons") > 0)
    valid = listing_rows(checked.where(F.size("reasons") == 0))
    latest = _newest_per_key(valid, "property_id", "listed_at", CURRENT_LISTING_COLUMNS)

    q_writer = (failing.writeStream.outputMode("append").format("parquet")
                .option("path", quarantine).option("checkpointLocation", f"{checkpoint}/quarantine"))

    def write_current(batch: DataFrame, batch_id: int) -> None:
        save(batch.select(*CURRENT_LISTING_COLUMNS))

    c_writer = (latest.writeStream.outputMode("complete").foreachBatch(write_current)
                .option("checkpointLocation", f"{checkpoint}/current"))
    if available_now:
        q_writer, c_writer = q_writer.trigger(availableNow=True), c_writer.trigger(availableNow=True)
    return q_writer.start(), c_writer.start()


def start_listing_stream(spark: SparkSession, source: str, handle: Callable[[DataFrame], object], checkpoint: str, *,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream listings from ``source`` and give each batch of raw rows to ``handle``. A batch
    comes again after a stop in the middle of it, so ``handle`` must allow for that."""
    writer = (_file_stream(spark, LISTINGS, source, max_files_per_trigger).writeStream
              .foreachBatch(lambda batch, batch_id: handle(batch)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
