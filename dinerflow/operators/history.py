"""Restaurant history over snapshot dates: latest state, versions, changes and growth.

Per-restaurant choices are aggregates (`min_by` over a sort key), never windows over raw
rows, so a chain listed a million times costs one partial row per task.  Windows run only
after rows are reduced to one per (restaurant, date), where a group holds at most one row
per snapshot day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dinerflow.functions.text import nonneg_int_or_null, to_number_or_null
from dinerflow.functions.time import date_of_filedate, filedate_int
from dinerflow.operators.ordering import first_per_key
from dinerflow.schemas import LISTING_NAMES, RAW_NAMES

TIE_BREAK_COLUMNS = [c for c in RAW_NAMES if c not in ("restaurant_id", "filedate", "votes", "aggregate_rating")]


def snapshot_order(extra_first: list[tuple] | None = None) -> list[tuple]:
    """Row preference within a restaurant: newest date, most votes (as an integer, text
    lowest), largest rating text, then the smallest remaining columns as text, NULL last."""
    parts = list(extra_first or [])
    parts += [
        (F.col("votes").try_cast("bigint"), True, True),
        ("aggregate_rating", True, True),
    ]
    parts += [(F.col(c).cast("string"), False, True) for c in TIE_BREAK_COLUMNS]
    return parts


def latest_snapshot(raw: DataFrame) -> DataFrame:
    """One row per non-NULL restaurant_id: its preferred row on its newest date."""
    rows = raw.where(F.col("restaurant_id").isNotNull()).select(*RAW_NAMES)
    picked = first_per_key(rows, ["restaurant_id"], snapshot_order([("filedate", True, True)]))
    return picked.select(*RAW_NAMES)


def snapshot_on(raw: DataFrame, d: int) -> DataFrame:
    """One row per restaurant on date `d`, chosen as in `latest_snapshot`."""
    return latest_snapshot(raw.where(F.col("filedate") == F.lit(d)))


def snapshot_diff(raw: DataFrame, d1: int, d2: int) -> DataFrame:
    """Restaurants added, removed and changed (with the differing columns) from d1 to d2."""
    a = snapshot_on(raw, d1).select(*[F.col(c).alias(f"a_{c}") for c in LISTING_NAMES])
    b = snapshot_on(raw, d2).select(*[F.col(c).alias(f"b_{c}") for c in LISTING_NAMES])
    j = a.join(b, a.a_restaurant_id == b.b_restaurant_id, "full_outer")
    diffs = F.filter(F.array(*[F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c))
                               for c in LISTING_NAMES]), lambda x: x.isNotNull())
    change = (F.when(F.col("a_restaurant_id").isNull(), F.lit("added"))
              .when(F.col("b_restaurant_id").isNull(), F.lit("removed"))
              .when(F.size(diffs) > 0, F.lit("changed")))
    out = j.select(F.coalesce("a_restaurant_id", "b_restaurant_id").alias("restaurant_id"),
                   change.alias("change"),
                   F.when(change == "changed", diffs).otherwise(F.array().cast("array<string>"))
                   .alias("changed_columns"))
    return out.where(F.col("change").isNotNull())


def daily_max(raw: DataFrame, value: Column, name: str) -> DataFrame:
    """Per (restaurant, date) the largest non-NULL value; dates without one are left out."""
    return (raw.where(F.col("restaurant_id").isNotNull())
            .select("restaurant_id", "filedate", value.alias(name))
            .groupBy("restaurant_id", "filedate").agg(F.max(name).alias(name))
            .where(F.col(name).isNotNull()))


def rating_changes(raw: DataFrame) -> DataFrame:
    """Changes of a restaurant's numeric rating between consecutive rated dates."""
    per = daily_max(raw, to_number_or_null("aggregate_rating"), "rating")
    w = Window.partitionBy("restaurant_id").orderBy("filedate")
    x = per.select("restaurant_id", "filedate", "rating",
                   F.lag("filedate").over(w).alias("prev_filedate"), F.lag("rating").over(w).alias("prev_rating"))
    return x.where(F.col("prev_rating").isNotNull() & (F.col("rating") != F.col("prev_rating"))).select(
        "restaurant_id", "filedate", "prev_filedate", "prev_rating", "rating",
        (F.col("rating") - F.col("prev_rating")).alias("delta"))


def votes_growth(raw: DataFrame) -> DataFrame:
    """Votes gained between a restaurant's first and last dates with parsed votes."""
    per = daily_max(raw, nonneg_int_or_null("votes"), "v")
    g = per.groupBy("restaurant_id").agg(
        F.min("filedate").alias("first_filedate"), F.max("filedate").alias("last_filedate"),
        F.min_by("v", "filedate").alias("first_votes"), F.max_by("v", "filedate").alias("last_votes"),
        F.count(F.lit(1)).alias("dates"))
    return g.select("restaurant_id", "first_filedate", "last_filedate", "first_votes", "last_votes",
                    (F.col("last_votes") - F.col("first_votes")).alias("growth"), "dates")


SCD2_ATTRIBUTES = ["restaurant_name", "country_code", "city", "address", "cuisines",
                   "average_cost_for_two", "price_range"]


def scd2_history(raw: DataFrame, attributes: list[str] = SCD2_ATTRIBUTES) -> DataFrame:
    """Validity intervals of each restaurant's tracked attributes across snapshot dates.

    A version starts on the first date and on every date whose attribute tuple (the
    smallest that date, as text with NULL last) differs from the previous present date's.
    valid_to is the day before the next version starts; the last version is current.
    """
    rows = raw.where(F.col("restaurant_id").isNotNull()).select("restaurant_id", "filedate", *attributes)
    daily = first_per_key(rows, ["restaurant_id", "filedate"],
                          [(F.col(c).cast("string"), False, True) for c in attributes])
    w = Window.partitionBy("restaurant_id").orderBy("filedate")
    same = None
    for c in attributes:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else same & eq
    starts = daily.withColumn("first", F.row_number().over(w) == 1).withColumn("same", same).where(
        F.col("first") | ~F.col("same"))
    nxt = F.lead("filedate").over(w)
    versions = starts.select(
        "restaurant_id", F.col("filedate").alias("valid_from"),
        filedate_int(F.date_sub(date_of_filedate(nxt), 1)).alias("valid_to"),
        nxt.isNull().alias("is_current"), *attributes)
    return versions.select("restaurant_id", F.col("valid_from").cast("int"), F.col("valid_to").cast("int"),
                           "is_current", *attributes)


__all__ = ["latest_snapshot", "rating_changes", "scd2_history", "snapshot_diff", "votes_growth"]
