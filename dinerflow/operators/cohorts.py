"""How long restaurants stay listed, by the week in which they first appear."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerflow.functions.time import date_of_filedate

WORD = 63  # weeks that one number holds, a bit for each


def weekly_retention(listings: DataFrame) -> DataFrame:
    """(cohort_week, age, restaurants, listed, share) for every cohort and age in weeks, up to
    the last week of `listings` (restaurant_id, filedate).

    Weeks begin on Monday.  Each restaurant is reduced to the bits of the weeks in which it is
    listed, which combine before the shuffle whatever its number of rows; then restaurants
    with equal bits are counted together.
    """
    spark = listings.sparkSession
    monday = F.date_trunc("week", date_of_filedate("filedate")).cast("date")
    rows = listings.where(F.col("restaurant_id").isNotNull()).select("restaurant_id", monday.alias("week")).where(
        F.col("week").isNotNull())
    first, last = rows.agg(F.min("week"), F.max("week")).first()
    if first is None:
        return spark.createDataFrame([], "cohort_week date, age int, restaurants long, listed long, share double")
    weeks = (last - first).days // 7 + 1
    number = F.floor(F.datediff("week", F.lit(first)) / 7).cast("int")
    words = [f"w{i}" for i in range(-(-weeks // WORD))]
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("number") % WORD)
    # A number holds the bits of its own weeks; 0 leaves it as it is.
    seen = rows.withColumn("number", number).groupBy("restaurant_id").agg(*[
        F.bit_or(F.when(F.floor(F.col("number") / WORD) == i, bit).otherwise(F.lit(0))).alias(w) for i, w in enumerate(words)])
    alike = seen.groupBy(*words).agg(F.count("*").alias("n"))
    listed_in = F.filter(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda k: F.getbit(
        F.get(F.array(*words), F.floor(k / WORD).cast("int")), k % WORD) == 1)
    found = alike.select("n", listed_in.alias("weeks")).withColumn("cohort", F.array_min("weeks"))
    ages = F.sequence(F.lit(0), F.lit(weeks - 1) - F.col("cohort"))
    present = F.array_contains("weeks", F.col("cohort") + F.col("age"))
    return (found.select("*", F.explode(ages).alias("age")).groupBy("cohort", "age").agg(
        F.sum("n").alias("restaurants"), F.sum(F.when(present, F.col("n")).otherwise(0)).alias("listed"))
        .select(F.date_add(F.lit(first), F.col("cohort") * 7).alias("cohort_week"), "age", "restaurants", "listed",
                (F.col("listed") / F.col("restaurants")).alias("share")))
