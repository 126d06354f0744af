"""Column functions on hand-built edge rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sitescope.functions import cleaning as C
from sitescope.functions import rules


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_label_trims_and_lowercases(spark):
    got = one_col(spark, ["  Mixed Use ", "RETAIL", "\tOffice\n", "", "   ", None, "café"],
                  "string", C.nonempty_label)
    assert got == ["mixed use", "retail", "office", None, None, None, "café"]


@pytest.mark.parametrize("text,expected", [
    ("$1,250,000", 1250000.0), (" 999999 ", 999999.0), ("Unpriced", None),
    ("Call for pricing", None), ("$1.2M", None), ("$31/SF/yr", None), (None, None),
    ("1.5d", None), ("Infinity", None), ("$0", 0.0),
])
def test_parse_price(spark, text, expected):
    assert one_col(spark, [text], "string", C.parse_price) == [expected]


@pytest.mark.parametrize("text,malformed", [
    ("$1.2M", True), ("$31/SF/yr", True), ("Unpriced", False), ("$1,250,000", False),
    (None, None),
])
def test_price_is_malformed(spark, text, malformed):
    assert one_col(spark, [text], "string", C.price_is_malformed) == [malformed]


@pytest.mark.parametrize("text,tract", [
    ("6901123456", "06901123456"), ("6901123456.0", "06901123456"),
    ("6.901123456e+09", "06901123456"), ("6.901123456E9", "06901123456"),
    ("6.9E9", "06900000000"), ("06901123456", "06901123456"), ("N/A", None), (None, None),
    ("123456789012", None), ("6.9011234565e+09", None), ("-5", None), ("abc", None),
])
def test_tract_from_text(spark, text, tract):
    assert one_col(spark, [text], "string", C.tract_from_text) == [tract]


def test_tract_text_is_parsed_once_per_row(spark):
    assert str(C.tract_from_text("tract")).lower().count("rlike") == 1


def test_tract_from_number(spark):
    assert one_col(spark, [6901123456, 12, None, 10 ** 11], "bigint", C.tract_from_number) == \
        ["06901123456", "00000000012", None, None]


@pytest.mark.parametrize("text,area", [
    ("0.4469", 0.4469), ("4.469000E-01", 0.4469), (" 0.4469", 0.4469), ("0", None),
    ("", None), (None, None), ("abc", None),
])
def test_parse_area(spark, text, area):
    got = one_col(spark, [text], "string", C.parse_area)[0]
    assert got == pytest.approx(area) if area is not None else got is None


def test_size_and_price_per_sqft(spark):
    df = spark.createDataFrame([(1000000.0, 5001), (1000000.0, 5000), (None, 3001), (500.0, 0),
                                (1.0, 3), (None, None)], "price double, sqft int")
    rows = df.select(C.size_category("sqft").alias("s"),
                     C.price_per_sqft("price", "sqft").alias("p")).collect()
    assert [r.s for r in rows] == ["Large", "Medium", "Medium", "Small", "Small", "Small"]
    assert [r.p for r in rows] == [199.96, 200.0, None, None, 0.33, None]


def test_clean_square_feet(spark):
    assert one_col(spark, [-2500, 0, None, 4000], "bigint", C.clean_square_feet) == [2500, 0, None, 4000]


def test_weighted_rating_and_sentiment(spark):
    df = spark.createDataFrame([(4.0, 3, 0.5, 0.1), (None, 3, None, -0.2), (4.0, None, None, None),
                                (0.0, 0, 0.4, None)], "r double, n bigint, t double, l double")
    rows = df.select(C.weighted_rating("r", "n").alias("w"),
                     C.aggregate_sentiment("t", "l").alias("s")).collect()
    assert [r.w for r in rows] == [3.0, 0.0, 0.0, 0.0]
    assert [r.s for r in rows] == pytest.approx([0.3, -0.2, 0.0, 0.4])


def test_foot_traffic_proxy_and_clip(spark):
    assert one_col(spark, [0.0, 1.0, None], "double", C.foot_traffic_proxy) == [1.0, 0.5, None]
    assert one_col(spark, [0.5, 50.0, 150.0, None], "double", lambda c: C.clip(c, 1, 100)) == \
        [1.0, 50.0, 100.0, None]


def test_cheapness_nulls_on_zero_price(spark):
    got = one_col(spark, [0.0, None, 99.0], "double", C.cheapness)
    assert got[0] is None and got[1] is None and got[2] == pytest.approx(1 / 4.605170185988092)


@pytest.mark.parametrize("r,n,s,a,label", [
    (4.4, 50, 0.7, 0.5, "Successful"), (4.4, 50, 0.7, None, "Potential"),
    (4.5, None, 0.6, 0.1, "Successful"), (4.2, 200, 0.65, 3.0, "Successful"),
    (4.0, 11, 0.35, 1.0, "Potential"), (4.0, 10, 0.35, 1.0, "Not Successful"),
    (3.4, 10, 0.35, 0.0, "Not Successful"), (3.8, 20, 0.0, 0.5, "Potential"),
    (None, 30, 0.45, None, "Potential"), (None, None, None, None, "Not Successful"),
    (4.49, 5, 0.3, 0.29, "Potential"), (0.0, 1000, 0.44, 0.0, "Not Successful"),
])
def test_success_label(spark, r, n, s, a, label):
    df = spark.createDataFrame([(r, n, s, a)], "r double, n bigint, s double, a double")
    got = df.select(rules.success_label(F.col("r"), F.col("n"), F.col("s"), F.col("a"))).first()[0]
    assert got == label


def test_competitor_spending_maps_case_insensitively(spark):
    cols = "category_name string, food_and_beverages_adjusted double, other_spending_adjusted double, " \
           "total_spending_adjusted double, healthcare_adjusted double, housing_adjusted double"
    df = spark.createDataFrame([
        (" Restaurant", 1.0, 2.0, 3.0, 4.0, 5.0), ("retail", None, 2.0, 3.0, 4.0, 5.0),
        ("services", None, None, None, None, None), ("OFFICE", 1.0, 2.0, 3.0, 4.0, 5.0),
        ("mixed use", 1.0, 2.0, 3.0, 4.0, 5.0), ("land", 1.0, 2.0, None, 4.0, 5.0),
        ("industrial", 1.0, 2.0, 3.0, 4.0, 5.0)], cols)
    got = [r[0] for r in df.select(rules.competitor_spending(F.col("category_name"))).collect()]
    assert got == [1.0, 5.0, 0.0, 5.0, 2.0, None, 3.0]


def test_property_spending_mapping(spark):
    cols = "property_category string, demographic_food_spending double, demographic_spending double, " \
           "demographic_healthcare_spending double, demographic_housing_spending double, " \
           "demographic_energy_spending double"
    df = spark.createDataFrame([("restaurant", 1.0, 2.0, 3.0, 4.0, 5.0), ("retail", 1.0, 2.0, 3.0, 4.0, 5.0),
                                ("services", 1.0, 2.0, 3.0, 4.0, 5.0), ("mixed use", 1.0, 2.0, 3.0, 4.0, 5.0),
                                ("office", 1.0, 2.0, 3.0, 4.0, 5.0), ("land", 1.0, 2.0, 3.0, 4.0, 5.0),
                                (None, 1.0, 2.0, 3.0, 4.0, 5.0), ("office", 1.0, 2.0, 3.0, 4.0, None)], cols)
    got = [r[0] for r in df.select(rules.property_spending(F.col("property_category"))).collect()]
    assert got == [1.0, 2.0, 3.0, 4.0, 5.0, None, None, None]


def test_csv_feed_with_original_headers(spark, tmp_path):
    from sitescope.sources.feeds import read_csv_feed, snake_case

    assert snake_case("Distance to Nearest Traffic Point (m)") == "distance_to_nearest_traffic_point_m"
    path = tmp_path / "areas.csv"
    path.write_text("GEOID,Area Sq Miles\n06901638786,0.1398\n06901840416,not a number\n")
    df = read_csv_feed(spark, str(path), "tract_areas", mapping={"Area Sq Miles": "area_sq_miles"})
    assert df.columns == ["geoid", "area_sq_miles"]
    assert [tuple(r) for r in df.collect()] == [("06901638786", "0.1398"), ("06901840416", "not a number")]
    path2 = tmp_path / "traffic.csv"
    path2.write_text("Property_ID,Nearest_Station,Back_AADT\n7,Station A,12.5\nx,,oops\n")
    t = read_csv_feed(spark, str(path2), "traffic_counts").collect()
    assert (t[0].property_id, t[0].nearest_station, t[0].back_aadt, t[0].ahead_aadt) == (7, "Station A", 12.5, None)
    assert (t[1].property_id, t[1].back_aadt) == (None, None)


def test_sql_over_committed_tables(spark, small_dir):
    from sitescope.jobs import open_warehouse

    wh = open_warehouse(spark, small_dir)
    rows = wh.sql("SELECT count(*) AS n FROM categories", ("categories",)).first()
    assert rows.n == wh.table("categories").count()
