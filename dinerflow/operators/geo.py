"""Spatial clustering of restaurant locations per country (k-means, Lloyd's algorithm).

All countries are clustered at once.  Centers are k rows per country, a table bounded by
k times the number of countries; each country's centers travel as one array, broadcast
after a size check, so assigning a point to its nearest center (k distance evaluations)
is a narrow map with no shuffle.  Each round then averages the points of each cluster
with one aggregation, combined map-side into k rows per country and task.  Distances are equirectangular: the
longitude difference is scaled by the cosine of the latitude, which is accurate for the
city-sized spreads that delivery zones have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dinerflow.functions.text import to_number_or_null
from dinerflow.operators.joins import fits_broadcast


def locations(rows: DataFrame) -> DataFrame:
    """(country_code, restaurant_id, lat, lon) of rows with a usable geocode."""
    lat, lon = to_number_or_null("latitude"), to_number_or_null("longitude")
    return rows.select("country_code", "restaurant_id", lat.alias("lat"), lon.alias("lon")).where(
        F.col("country_code").isNotNull() & F.col("restaurant_id").isNotNull()
        & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
        & ~((F.col("lat") == 0) & (F.col("lon") == 0)))


def initial_centers(points: DataFrame, k: int, seed: int) -> DataFrame:
    """k distinct locations per country, chosen by a seeded hash (reproducible).

    `row_number() <= k` gets a partial per-task limit before the shuffle, so a country
    with most of the points sends only k candidates per task.
    """
    distinct = points.select("country_code", "lat", "lon").distinct()
    w = Window.partitionBy("country_code").orderBy(F.xxhash64(F.lit(seed), "lat", "lon"), "lat", "lon")
    picked = distinct.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
    return picked.select("country_code", (F.col("rn") - 1).alias("cluster"), F.col("lat").alias("c_lat"),
                         F.col("lon").alias("c_lon"))


def _sq_dist(lat, lon, c_lat, c_lon):
    dx = (lon - c_lon) * F.cos(F.radians((lat + c_lat) / 2))
    dy = lat - c_lat
    return dx * dx + dy * dy


def assign(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Each point with its nearest center's cluster (ties: the lower cluster number)."""
    per_country = centers.groupBy("country_code").agg(
        F.collect_list(F.struct("cluster", "c_lat", "c_lon")).alias("cs"))
    side = F.broadcast(per_country) if fits_broadcast(per_country) else per_country
    j = points.join(side, "country_code")
    nearest = F.array_min(F.transform(
        "cs", lambda c: F.struct(_sq_dist(F.col("lat"), F.col("lon"), c["c_lat"], c["c_lon"]).alias("d"),
                                 c["cluster"].alias("cluster"))))
    return j.select("country_code", "restaurant_id", "lat", "lon", nearest["cluster"].alias("cluster"))


def kmeans(points: DataFrame, k: int = 8, tolerance: float = 1e-7, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(centers, assignment) after Lloyd rounds, which end when no center moves more than
    `tolerance` degrees squared."""
    points = points.checkpoint()
    centers = initial_centers(points, k, seed).checkpoint()
    while True:
        assigned = assign(points, centers)
        moved = assigned.groupBy("country_code", "cluster").agg(
            F.avg("lat").alias("n_lat"), F.avg("lon").alias("n_lon"))
        nxt = (centers.join(moved, ["country_code", "cluster"], "left")
               .select("country_code", "cluster", F.coalesce("n_lat", "c_lat").alias("c_lat"),
                       F.coalesce("n_lon", "c_lon").alias("c_lon"))).checkpoint()
        shift = nxt.join(centers.withColumnRenamed("c_lat", "o_lat").withColumnRenamed("c_lon", "o_lon"),
                         ["country_code", "cluster"]).agg(
            F.max(_sq_dist(F.col("c_lat"), F.col("c_lon"), F.col("o_lat"), F.col("o_lon")))).first()[0]
        centers = nxt
        if shift is None or shift <= tolerance:
            return centers, assign(points, centers)


def cluster_summary(centers: DataFrame, assignment: DataFrame) -> DataFrame:
    sizes = assignment.groupBy("country_code", "cluster").agg(
        F.count(F.lit(1)).alias("restaurants"))
    return centers.join(sizes, ["country_code", "cluster"], "left").select(
        "country_code", F.col("cluster").cast("int"), F.col("c_lat").alias("center_lat"),
        F.col("c_lon").alias("center_lon"), F.coalesce("restaurants", F.lit(0)).alias("restaurants"))
