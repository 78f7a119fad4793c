"""Distinct restaurants over any range of dates, from one small sketch per date and country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRECISION = 14  # about 0.8 % error; small counts are exact


def daily_sketches(listings: DataFrame) -> DataFrame:
    """(filedate, country_code, restaurants): a mergeable sketch of the distinct restaurant_id of
    each date and country (NULL is a country of its own)."""
    return listings.groupBy("filedate", "country_code").agg(
        F.hll_sketch_agg("restaurant_id", F.lit(PRECISION)).alias("restaurants"))


def distinct_by_range(sketches: DataFrame) -> DataFrame:
    """(country_code, from_date, to_date, restaurants) for every pair of dates among `sketches`
    between which the country has any.

    For each first date, one sketch grows through the later ones.  A country's sketches are a
    row: their number is that of the dates, whatever its number of listings.
    """
    dates = sketches.select("filedate").distinct().agg(F.sort_array(F.collect_list("filedate")).alias("dates"))
    by_date = sketches.groupBy("country_code").agg(F.map_from_entries(F.collect_list(F.struct("filedate", "restaurants"))).alias("held"))
    # A single row, with an entry for each date.
    starts = by_date.join(F.broadcast(dates)).select("country_code", "held", "dates", F.explode("dates").alias("from_date"))
    start = F.struct(F.lit(None).cast("binary").alias("all"),
                     F.array().cast("array<struct<to_date:int,restaurants:bigint>>").alias("found"))

    def step(state, date):
        own, all_ = F.try_element_at("held", date), state["all"]
        merged = F.when(all_.isNull(), own).when(own.isNull(), all_).otherwise(F.hll_union(all_, own))
        row = F.struct(date.alias("to_date"), F.hll_sketch_estimate(merged).alias("restaurants"))
        return F.struct(merged.alias("all"), F.array_append(state["found"], row).alias("found"))

    later = F.filter("dates", lambda d: d >= F.col("from_date"))
    ranges = starts.select("country_code", "from_date", F.explode(F.aggregate(later, start, step)["found"]).alias("r"))
    return ranges.select("country_code", "from_date", "r.*").where(F.col("restaurants").isNotNull())
