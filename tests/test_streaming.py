"""Streams fed in several files and batch sizes, stopped and restarted from
the checkpoint, must end where the batch computation ends."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sitescope import jobs
from sitescope.jobs import open_warehouse
from sitescope.operators.dedupe import latest_per_key
from sitescope.plans import quality, views
from sitescope.plans import warehouse as wh_plans
from sitescope.sources.feeds import COMPETITOR_PLACES
from sitescope.sources.store import Warehouse
from sitescope.streaming import feeds as streams

from .conftest import assert_same_rows


def _split_feed(src: str, out_dir, parts: int, first: int = 0, last: int | None = None) -> None:
    """Write parts first..last-1 of the feed cut into ``parts`` files."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    out_dir.mkdir(parents=True, exist_ok=True)
    for i in range(first, parts if last is None else last):
        pq.write_table(table.slice(i * step, step), str(out_dir / f"part-{i:03d}.parquet"))


def _batch_rollup(spark, raw_dir):
    wh = open_warehouse(spark, raw_dir)
    places = wh.feed("competitor_places")
    comps = wh_plans.derive_competitor_rows(
        latest_per_key(places, "competitor_id", "scraped_at"),
        wh.feed("tract_areas"), wh.table("business_types"))
    return views.competitor_rollup(comps)


def test_competitor_rollup_stream_survives_restart(spark, odd_dir, tmp_path):
    feed = tmp_path / "feed"
    src = f"{odd_dir}/competitor_places.parquet"
    _split_feed(src, feed, 6, 0, 3)
    wh, ckpt = Warehouse(spark, odd_dir, root=str(tmp_path / "store")), str(tmp_path / "ckpt")

    def save(rollup):
        wh.write("rollup", rollup)

    streams.start_competitor_rollup(spark, str(feed), save, ckpt, max_files_per_trigger=1).awaitTermination()
    earlier = wh.read("rollup")
    _split_feed(src, feed, 6, 3)
    streams.start_competitor_rollup(spark, str(feed), save, ckpt, max_files_per_trigger=2).awaitTermination()
    assert earlier.count() > 0   # readers keep the version they opened
    got = wh.read("rollup")
    expected = _batch_rollup(spark, odd_dir)
    assert_same_rows(got.collect(), [tuple(r) for r in expected.select(*got.columns).collect()],
                     got.columns)


def test_listing_stream_matches_batch_and_quarantines(spark, odd_dir, tmp_path):
    feed = tmp_path / "feed"
    _split_feed(f"{odd_dir}/listings.parquet", feed, 4)
    wh = Warehouse(spark, odd_dir, root=str(tmp_path / "store"))
    quarantine, ckpt = str(tmp_path / "quarantine"), str(tmp_path / "ckpt")
    for q in streams.start_listing_ingest(spark, str(feed), lambda rows: wh.write("current", rows), quarantine, ckpt,
                                          max_files_per_trigger=1):
        q.awaitTermination()
    raw = open_warehouse(spark, odd_dir).feed("listings")
    valid, failing = quality.split_valid(raw, quality.listing_rules())
    expected = latest_per_key(streams.listing_rows(valid), "property_id", "listed_at")
    got = wh.read("current")
    assert_same_rows(got.collect(), [tuple(r) for r in expected.select(*got.columns).collect()],
                     got.columns)
    assert spark.read.parquet(quarantine).count() == failing.count()


def test_stream_reads_nan_as_null(spark, tmp_path):
    """Made-up scrapes with NaN where a value is missing."""
    place = spark.createDataFrame([(1, 7, float("nan"), 3), (2, 7, 4.0, 1)],
                                  "competitor_id long, property_id long, rating double, user_ratings_total long")
    for field in COMPETITOR_PLACES:
        if field.name not in place.columns:
            place = place.withColumn(field.name, F.lit(None).cast(field.dataType))
    place.select(*COMPETITOR_PLACES.names).write.parquet(str(tmp_path / "feed"))
    found = []
    streams.start_competitor_rollup(spark, str(tmp_path / "feed"), lambda rollup: found.extend(rollup.collect()),
                                    str(tmp_path / "ckpt")).awaitTermination()
    assert [(r.competitor_count, r.avg_competitor_rating) for r in found] == [(2, 4.0)]


def test_streamed_predictions_equal_those_of_the_whole_table(spark, odd_dir, tmp_path):
    wh = jobs.open_warehouse(spark, odd_dir)
    expected = {r.property_id: tuple(r) for r in jobs.aligned_site_predictions(spark, odd_dir).collect()}
    latest = {r.property_id: r.latest for r in
              wh.feed("listings").groupBy("property_id").agg(F.max("listed_at").alias("latest")).collect()}
    feed, src = tmp_path / "feed", f"{odd_dir}/listings.parquet"
    for first, last in ((0, 2), (2, 5)):   # stopped and started again
        _split_feed(src, feed, 5, first, last)
        streams.start_listing_stream(spark, str(feed), lambda batch: jobs.predict_arrived_listings(wh, batch),
                                     str(tmp_path / "ckpt"), max_files_per_trigger=2).awaitTermination()
    rows = wh.read("listing_predictions").collect()
    assert {r.property_id: r.listed_at for r in rows} == latest and len(rows) == len(latest)
    assert {r.property_id: (r[0], *r[2:]) for r in rows} == expected
