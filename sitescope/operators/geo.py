"""Joins by distance on the globe.

Places have coordinates in a space around the globe, so there are no special cases at
poles or the date line.

* :func:`totals_within` and :func:`nearest_km` search the leaves of :mod:`~sitescope.operators.leaves`,
  so a crowded spot costs little more than the places on the rim of a search.
* :func:`pairs_within` puts rows beside the few centres around them.
* :func:`linked_within` finds which places are near each other without listing all pairs:
  cubic cells so small that all their places are near each other are linked as wholes.

Every step is a join on cell or leaf numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitescope.operators.joins import sized_broadcast
from sitescope.operators.leaves import Leaves

EARTH_KM = 6371.0
AXES = ("x", "y", "z")
SLACK = 1e-6   # km, covers rounding of space coordinates


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere of radius 6371 km; arguments in degrees."""
    a = (F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return F.lit(2 * EARTH_KM) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def _in_space(df: DataFrame) -> DataFrame:
    """Add the point's coordinates in km, all from 0 to twice the globe's radius."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return df.withColumns({"x": EARTH_KM * (1 + F.cos(lat) * F.cos(lon)), "y": EARTH_KM * (1 + F.cos(lat) * F.sin(lon)),
                           "z": EARTH_KM * (1 + F.sin(lat))})


def _cell(width: float, at: dict[str, Column]) -> Column:
    """Number of the cubic cell of this width that holds a point."""
    x, y, z = (F.floor(at[a] / width).cast("long") for a in AXES)
    return (x * (1 << 21) + y) * (1 << 21) + z


def _touched(df: DataFrame, width: float, reach: float) -> DataFrame:
    """Copy each point to all cells ``around`` it that hold a place up to ``reach`` away
    along every axis; cells must be wider than twice the reach."""
    columns = df.columns
    for a in AXES:   # the middles of these cells
        ends = F.array(F.greatest(F.col(a) - reach, F.lit(0.0)), F.col(a) + reach)
        df = df.withColumn(f"at_{a}", F.explode(F.array_distinct(
            F.transform(ends, lambda end: (F.floor(end / width) + 0.5) * width))))
    return df.select(*columns, _cell(width, {a: F.col(f"at_{a}") for a in AXES}).alias("around"))


def totals_within(searches: DataFrame, places: DataFrame, km: float) -> DataFrame:
    """Return ``id``, ``n`` and ``total``: the number of places at most ``km`` away and the sum of
    their values. Search points without any have no row.

    ``searches`` has the columns id, group, latitude and longitude, ``places`` the columns
    group, latitude, longitude and value. Only places of the search point's group count.
    """
    points = _in_space(places.where(F.col("group").isNotNull())).select("group", *AXES, "value").checkpoint()
    chord = 2 * EARTH_KM * math.sin(min(km / (2 * EARTH_KM), math.pi / 2))
    return (Leaves(points, AXES, "value").within(_in_space(searches), chord, "value")
            .groupBy("id").agg(F.sum("n").cast("long").alias("n"), F.sum("total").alias("total")))


def nearest_km(searches: DataFrame, places: DataFrame) -> DataFrame:
    """Return ``id`` and ``km``, the distance to the nearest place of the search point's group,
    however far; search points of groups without places have no row. Columns as in
    :func:`totals_within`."""
    spots = places.where(F.col("group").isNotNull()).select(
        "group", F.col("latitude").alias("place_latitude"), F.col("longitude").alias("place_longitude"), "latitude", "longitude")
    leaves = Leaves(_in_space(spots).drop("latitude", "longitude").checkpoint(), AXES)
    away = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("place_latitude"), F.col("place_longitude"))
    return (leaves.nearest(_in_space(searches), 1, ["place_latitude", "place_longitude"])
            .join(searches.select("id", "latitude", "longitude"), "id").groupBy("id").agg(F.min(away).alias("km")))


def pairs_within(places: DataFrame, centres: DataFrame, km: float) -> DataFrame:
    """Every row of ``places`` beside each row of ``centres`` at most ``km`` away, and their ``km``.

    Both have the columns latitude and longitude; other names must differ. Centres are the
    smaller side: they are copied to the cells around them and broadcast where they are few,
    so that the pairs can be added up where the places are.
    """
    width = 2.5 * km
    around = (_touched(_in_space(centres), width, km + SLACK).drop(*AXES)
              .withColumnsRenamed({"latitude": "centre_latitude", "longitude": "centre_longitude"}))
    rows = _in_space(places).withColumn("around", _cell(width, {a: F.col(a) for a in AXES})).drop(*AXES)
    away = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("centre_latitude"), F.col("centre_longitude"))
    return (rows.join(sized_broadcast(around, 1_000_000), "around").withColumn("km", away).where(F.col("km") <= km)
            .drop("around", "centre_latitude", "centre_longitude"))


def _boxes(points: DataFrame, width: float, *keys: str) -> DataFrame:
    """The box of the places of each combination of ``keys`` and ``cell`` of this width."""
    box = [f(a).alias(f"{n}_{a}") for a in AXES for n, f in (("lo", F.min), ("hi", F.max))]
    return points.groupBy(*keys, _cell(width, {a: F.col(a) for a in AXES}).alias("cell")).agg(*box)


def _other(df: DataFrame) -> DataFrame:
    """The same rows as the other side of a pair within a group and cell."""
    return df.withColumnsRenamed({c: f"other_{c}" for c in df.columns if c not in ("group", "around")})


def linked_within(places: DataFrame, km: float) -> tuple[DataFrame, DataFrame]:
    """Link places of one group that lie at most ``km`` apart.

    ``places`` has the columns id, group, latitude and longitude. Returns ``id`` and ``node``
    for every place, and the links ``node`` and ``other_node``. A node is a cell whose places
    are all within ``km`` of each other, named after its smallest id; two nodes are linked if
    any of their places are. Their boxes decide most pairs of nodes, boxes of smaller cells
    most others, and only places of small cells about ``km`` apart are compared one by one.
    """
    side = (km - 10 * SLACK) / math.sqrt(3)
    points = _in_space(places).withColumn("cell", _cell(side, {a: F.col(a) for a in AXES})).checkpoint()
    nodes = points.groupBy("group", "cell").agg(F.min("id").alias("node"))
    points = (points.join(nodes, ["group", "cell"])
              .withColumn("cell", _cell(side / 8, {a: F.col(a) for a in AXES})).checkpoint())
    gaps = [F.greatest(F.col(f"lo_{a}") - F.col(f"other_hi_{a}"), F.col(f"other_lo_{a}") - F.col(f"hi_{a}"), F.lit(0.0))
            for a in AXES]
    spans = [F.greatest(F.col(f"hi_{a}") - F.col(f"other_lo_{a}"), F.col(f"other_hi_{a}") - F.col(f"lo_{a}")) for a in AXES]
    may = sum((g * g for g in gaps[1:]), gaps[0] * gaps[0]) <= (km + SLACK) ** 2
    # the chord of an arc of km
    sure = sum((s * s for s in spans[1:]), spans[0] * spans[0]) <= (2 * EARTH_KM * math.sin(km / (2 * EARTH_KM)) - SLACK) ** 2
    ends = ["node", "other_node"]

    wide = 10 * km   # most boxes then touch one or two cells, so few copies are shuffled
    whole = _boxes(points, side, "group", "node").drop("cell").withColumns({a: F.col(f"lo_{a}") for a in AXES})
    own = whole.withColumn("around", _cell(wide, {a: F.col(a) for a in AXES})).drop(*AXES)
    pairs = (_touched(whole, wide, side + km + SLACK).join(_other(own), ["group", "around"])
             .where((F.col("node") < F.col("other_node")) & may).select(*ends, sure.alias("sure")).checkpoint())
    small = _boxes(points, side / 8, "node")
    closer = (pairs.where("not sure").select(*ends).join(small, "node").join(_other(small), "other_node")
              .where(may).select(*ends, "cell", "other_cell", sure.alias("sure")).checkpoint())
    decided = closer.where("sure").select(*ends).distinct()
    spots = points.select("node", "cell", "latitude", "longitude").distinct()
    single = (closer.join(decided, ends, "left_anti").join(spots, ["node", "cell"])
              .join(_other(spots), ["other_node", "other_cell"])
              .where(great_circle_km(F.col("latitude"), F.col("longitude"),
                                     F.col("other_latitude"), F.col("other_longitude")) <= km))
    links = pairs.where("sure").select(*ends).union(decided).union(single.select(*ends).distinct())
    return points.select("id", "node"), links
