"""Places of restaurants: missing coordinates, and countries told from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.operators.history import latest_snapshot
from dinerflow.operators.joins import enrich
from dinerflow.operators.nearest_place import nearest_places
from dinerflow.operators.places import fill_locations, usable_coordinates
from dinerflow.plans.history import RESTAURANT_LATEST_SNAPSHOT_SQL
from dinerflow.plans.tables import durable
from dinerflow.tables import read_table


def missing_geocode_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A location for every restaurant: its own, or the median of its locality or city."""
    return fill_locations(latest_snapshot(read_table(spark, tables_dir, "raw_listings")))


_LOCATED = f"""
s AS (SELECT *, TRY_CAST(latitude AS DOUBLE) AS y, TRY_CAST(longitude AS DOUBLE) AS x FROM ({RESTAURANT_LATEST_SNAPSHOT_SQL})),
l AS (SELECT *, coalesce(y BETWEEN -90 AND 90 AND x BETWEEN -180 AND 180 AND NOT (y = 0 AND x = 0), false) AS ok FROM s)
"""
MISSING_GEOCODE_FILL_SQL = f"""
WITH {_LOCATED},
c AS (SELECT country_code, city, median(y) AS cy, median(x) AS cx FROM l
      WHERE ok AND country_code IS NOT NULL AND city != 'NA' GROUP BY ALL),
a AS (SELECT country_code, city, locality, median(y) AS ay, median(x) AS ax FROM l
      WHERE ok AND country_code IS NOT NULL AND city != 'NA' AND locality != 'NA' GROUP BY ALL)
SELECT restaurant_id, CASE WHEN ok THEN y ELSE coalesce(ay, cy) END AS latitude,
       CASE WHEN ok THEN x ELSE coalesce(ax, cx) END AS longitude,
       CASE WHEN ok THEN 'own' WHEN ay IS NOT NULL THEN 'locality' WHEN cy IS NOT NULL THEN 'city' ELSE 'none' END AS source
FROM l LEFT JOIN a USING (country_code, city, locality) LEFT JOIN c USING (country_code, city)
"""


def country_from_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country of the nearest known restaurant, for each one whose code is missing or
    unknown to the country table."""
    lat, lon = usable_coordinates()
    codes = read_table(spark, tables_dir, "country_dim").select("country_code").where("country_code is not null").distinct()
    restaurants = latest_snapshot(read_table(spark, tables_dir, "raw_listings")).select(
        "restaurant_id", "country_code", lat.alias("lat"), lon.alias("lon"))
    rows = durable(spark, enrich(restaurants, codes.withColumn("known", F.lit(True)), "country_code", "left"))
    lost = rows.where("known is null")
    known = rows.where("known and lat is not null").withColumnRenamed("country_code", "label")
    found = nearest_places(lost.where("lat is not null"), known)
    return enrich(lost.drop("known"), found, ["lat", "lon"], "left").select(
        "restaurant_id", "country_code", F.col("label").alias("nearest_code"), F.col("km").alias("distance_km"))


COUNTRY_FROM_LOCATION_SQL = f"""
WITH {_LOCATED},
p AS (SELECT *, country_code IN (SELECT country_code FROM country_dim WHERE country_code IS NOT NULL) AS known,
             [cos(radians(b)) * cos(radians(a)), cos(radians(b)) * sin(radians(a)), sin(radians(b))] AS v
      FROM (SELECT *, coalesce(x, 0) AS a, coalesce(y, 0) AS b FROM l)),
k AS (SELECT DISTINCT country_code AS code, v FROM p WHERE known AND ok),
d AS (SELECT restaurant_id, min((2 * 6371 * asin(least(1, list_distance(p.v, k.v) / 2)), code)) AS n
      FROM p, k WHERE p.ok AND NOT coalesce(known, false) GROUP BY 1)
SELECT restaurant_id, country_code, n[2] AS nearest_code, n[1] AS distance_km
FROM p LEFT JOIN d USING (restaurant_id) WHERE NOT coalesce(known, false)
"""
