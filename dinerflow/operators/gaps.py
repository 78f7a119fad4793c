"""Days on which a group delivers far less than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinerflow.functions.time import date_of_filedate, filedate_int

DAYS = 7  # days that tell what is usual; odd, so that their median is one of them
SHARE = 0.5  # of the usual number; below it a day is reported


def delivery_gaps(listings: DataFrame, by: str = "country_code", days: int = DAYS, share: float = SHARE) -> DataFrame:
    """(filedate, `by`, restaurants, usual, alert) for each group and calendar day of `listings`,
    from the first day that has `days` days before it.

    `usual` is the median of the distinct restaurants over the days before.  Days without rows
    count 0, for one group or for all, so they have a result too.  Rows without a valid date
    belong to no day, NULL is a group of its own, and without rows there is no result.
    """
    dated = listings.select(by, "restaurant_id", date_of_filedate("filedate").alias("day")).where(F.col("day").isNotNull())
    counts = dated.groupBy(by, "day").agg(F.count_distinct("restaurant_id").alias("n"))
    first, last = dated.agg(F.min("day"), F.max("day")).first()
    every_day = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    empty = dated.select(by).distinct().select(by, every_day.alias("day"), F.lit(0).cast("long").alias("n"))
    # One row for each group and day from here on, whatever the number of listings.
    filled = counts.unionByName(empty).groupBy(by, "day").agg(F.sum("n").alias("restaurants"))
    before = Window.partitionBy(by).orderBy("day").rowsBetween(-days, -1)
    recent = filled.withColumn("recent", F.sort_array(F.collect_list("restaurants").over(before)))
    usual = recent.where(F.size("recent") == days).withColumn("usual", F.get("recent", F.lit(days // 2)))
    return usual.select(filedate_int("day").alias("filedate"), by, "restaurants", "usual",
                        (F.col("restaurants") < F.col("usual") * share).alias("alert"))
