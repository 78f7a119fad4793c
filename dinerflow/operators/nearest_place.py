"""The nearest known place for each of many locations, exactly and at any distance.

Locations are points on the unit sphere, so the 180th meridian and the poles need no care.
Space is cut into cubes, and these into smaller ones.  A search starts with the whole and
goes down: among the occupied cubes it still has, one known place in each bounds the distance
from above, and cubes that lie beyond the least such bound are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerflow.operators.joins import enrich
from dinerflow.plans.tables import durable

EARTH_KM = 6371.0
STEP = 3  # halvings of a cube's side from one level to the next
LEVELS = 5  # the smallest cubes are about 400 m wide
SLACK = 1e-9  # for rounding


def on_sphere(lat: str, lon: str) -> list[Column]:
    """x, y and z of a location on the unit sphere."""
    a, b = F.radians(lat), F.radians(lon)
    return [(F.cos(a) * F.cos(b)).alias("x"), (F.cos(a) * F.sin(b)).alias("y"), F.sin(a).alias("z")]


def _cube(level: int, x="x", y="y", z="z") -> Column:
    """The number of the cube of a level that holds a point."""
    side = 1 << (level * STEP)
    index = lambda c: F.least(F.floor((F.col(c) + 1) / 2 * side), F.lit(side - 1)).cast("long")
    return (index(x) * side + index(y)) * side + index(z)


def _distance(prefix: str) -> Column:
    return F.sqrt(sum((F.col(c) - F.col(f"{prefix}.{c}")) ** 2 for c in "xyz"))


def _gap(level: int, cube: Column) -> Column:
    """The distance between a point and the nearest point of a cube."""
    side = 1 << (level * STEP)
    places = dict(z=cube % side, y=F.floor(cube / side) % side, x=F.floor(cube / (side * side)))
    gaps = []
    for c, place in places.items():
        low = place / F.lit(float(side)) * 2 - 1
        gaps.append(F.greatest(low - F.col(c), F.col(c) - low - F.lit(2.0 / side), F.lit(0.0)))
    return F.sqrt(sum(g ** 2 for g in gaps))


def nearest_places(searching: DataFrame, known: DataFrame, lat: str = "lat", lon: str = "lon",
                   label: str = "label") -> DataFrame:
    """(lat, lon, label, km) for each distinct location of `searching`: the label of the nearest
    location in `known` (lat, lon, label), the smallest of equally near ones, and its
    great-circle distance.

    Coordinates must be numbers.  Without any known location the result is empty.
    """
    spark = searching.sparkSession
    at = [F.col(lat).cast("double").alias("lat"), F.col(lon).cast("double").alias("lon")]
    points = durable(spark, known.select(*at, F.col(label).alias("label")).groupBy("lat", "lon").agg(
        F.min("label").alias("label")).select("lat", "lon", "label", *on_sphere("lat", "lon")))
    left = searching.select(*at).distinct().select("lat", "lon", *on_sphere("lat", "lon"), F.lit(0).cast("long").alias("cube"))
    near = Window.partitionBy("lat", "lon")
    for level in range(1, LEVELS + 1):
        # The cubes inside each cube, with a known place of each.
        inner = points.groupBy(_cube(level - 1).alias("cube"), _cube(level).alias("inner")).agg(
            F.min(F.struct("x", "y", "z")).alias("place"))
        inside = inner.groupBy("cube").agg(F.collect_list(F.struct("inner", "place")).alias("inside"))
        opened = enrich(left, inside, "cube").select("lat", "lon", "x", "y", "z", F.explode("inside").alias("i"))
        judged = opened.select("lat", "lon", "x", "y", "z", F.col("i.inner").alias("cube"), _distance("i.place").alias("most"),
                               _gap(level, F.col("i.inner")).alias("least"))
        left = durable(spark, judged.withColumn("most", F.min("most").over(near)).where(
            F.col("least") <= F.col("most") + SLACK).select("lat", "lon", "x", "y", "z", "cube"))
    held = points.select(_cube(LEVELS).alias("cube"), F.struct("x", "y", "z").alias("p"), "label")
    km = 2 * EARTH_KM * F.asin(F.least(_distance("p") / 2, F.lit(1.0)))
    found = enrich(left, held, "cube").select("lat", "lon", km.alias("km"), "label")
    return found.groupBy("lat", "lon").agg(F.min(F.struct("km", "label")).alias("n")).select("lat", "lon", "n.label", "n.km")
