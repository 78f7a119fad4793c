"""Locations for restaurants that came without usable coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerflow.functions.text import to_number_or_null
from dinerflow.operators.joins import enrich
from dinerflow.operators.medians import exact_medians
from dinerflow.plans.tables import durable
from dinerflow.schemas import NA


def usable_coordinates(latitude: str = "latitude", longitude: str = "longitude") -> tuple[Column, Column]:
    """Both coordinates as numbers, or both null: out of range, no number, or the 0, 0 that
    stands for a missing geocode."""
    lat, lon = to_number_or_null(latitude), to_number_or_null(longitude)
    good = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    return F.when(good, lat), F.when(good, lon)


def fill_locations(restaurants: DataFrame) -> DataFrame:
    """(restaurant_id, latitude, longitude, source) for each row of `restaurants`.

    A row with usable coordinates keeps them (source 'own').  Others get the medians of those
    in their locality, else in their city, within the same country; without any, NULL and
    'none'.  A NULL or placeholder place matches nothing.  Filled locations fill no others.
    """
    spark = restaurants.sparkSession
    lat, lon = usable_coordinates()
    named = lambda c: F.when(F.col(c) != NA, F.col(c))
    rows = durable(spark, restaurants.select(
        "restaurant_id", "country_code", named("city").alias("city"), named("locality").alias("locality"),
        lat.alias("lat"), lon.alias("lon")))
    located = rows.where("lat is not null and country_code is not null and city is not null")
    # Each location counts in its locality and in its city, once for each coordinate.
    areas = F.explode(F.array(F.struct(F.lit(True).alias("whole"), F.lit("").alias("area")),
                              F.struct(F.lit(False).alias("whole"), F.col("locality").alias("area")))).alias("a")
    axes = F.explode(F.array(F.struct(F.lit("lat").alias("axis"), F.col("lat").alias("v")),
                             F.struct(F.lit("lon").alias("axis"), F.col("lon").alias("v")))).alias("b")
    long = located.select("country_code", "city", areas, "lat", "lon").where("a.area is not null").select(
        "country_code", "city", "a.*", axes).select("country_code", "city", "whole", "area", "b.*")
    place = ["country_code", "city", "whole", "area"]
    medians = exact_medians(long, [*place, "axis"], "v").groupBy(*place).agg(
        F.max(F.when(F.col("axis") == "lat", F.col("median"))).alias("m_lat"),
        F.max(F.when(F.col("axis") == "lon", F.col("median"))).alias("m_lon"))
    medians = durable(spark, medians)
    lost = rows.where("lat is null").drop("lat", "lon")
    near = medians.where("not whole").select("country_code", "city", F.col("area").alias("locality"), "m_lat", "m_lon")
    wide = medians.where("whole").select("country_code", "city", F.col("m_lat").alias("c_lat"), F.col("m_lon").alias("c_lon"))
    filled = enrich(enrich(lost, near, ["country_code", "city", "locality"], "left"), wide, ["country_code", "city"], "left")
    source = F.when(F.col("m_lat").isNotNull(), "locality").when(F.col("c_lat").isNotNull(), "city").otherwise("none")
    return rows.where("lat is not null").select(
        "restaurant_id", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), F.lit("own").alias("source")).union(
        filled.select("restaurant_id", F.coalesce("m_lat", "c_lat"), F.coalesce("m_lon", "c_lon"), source))
