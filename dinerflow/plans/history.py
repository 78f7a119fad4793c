"""History jobs over the raw listing table: current state, versions, changes, growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinerflow.operators import history as H
from dinerflow.operators.cohorts import weekly_retention
from dinerflow.operators.gaps import delivery_gaps
from dinerflow.operators.sketches import daily_sketches, distinct_by_range
from dinerflow.plans.tables import new_work_dir
from dinerflow.schemas import LISTING_NAMES
from dinerflow.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_listings")


def restaurant_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every restaurant's single latest listing row (21 columns)."""
    return H.latest_snapshot(_raw(spark, tables_dir))


_TIE = ", ".join(f"CAST({c} AS VARCHAR) ASC NULLS LAST" for c in H.TIE_BREAK_COLUMNS)
SNAPSHOT_ORDER_SQL = f"TRY_CAST(votes AS BIGINT) DESC NULLS LAST, aggregate_rating DESC NULLS LAST, {_TIE}"

RESTAURANT_LATEST_SNAPSHOT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY filedate DESC, {SNAPSHOT_ORDER_SQL}) AS rn
  FROM raw_listings WHERE restaurant_id IS NOT NULL) WHERE rn = 1
"""


def snapshot_diff_between_dates(spark: SparkSession, tables_dir: str, d1: int = 20190801,
                                d2: int = 20190802) -> DataFrame:
    """Restaurants added, removed and changed between snapshot dates d1 and d2."""
    return H.snapshot_diff(_raw(spark, tables_dir), d1, d2)


def _snap_sql(d: int) -> str:
    return (f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY "
            f"{SNAPSHOT_ORDER_SQL}) AS rn FROM raw_listings WHERE restaurant_id IS NOT NULL AND filedate = {d}) "
            f"WHERE rn = 1)")


_DIFFS = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in LISTING_NAMES)
SNAPSHOT_DIFF_BETWEEN_DATES_SQL = f"""
WITH a AS {_snap_sql(20190801)}, b AS {_snap_sql(20190802)},
j AS (SELECT coalesce(a.restaurant_id, b.restaurant_id) AS restaurant_id, a.restaurant_id IS NULL AS added,
             b.restaurant_id IS NULL AS removed, list_filter([{_DIFFS}], lambda x: x IS NOT NULL) AS d
      FROM a FULL OUTER JOIN b ON a.restaurant_id = b.restaurant_id)
SELECT restaurant_id,
       CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN added OR removed THEN [] ELSE d END AS changed_columns
FROM j WHERE added OR removed OR len(d) > 0
"""


def rating_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating changes between consecutive rated snapshot dates of each restaurant."""
    return H.rating_changes(_raw(spark, tables_dir))


RATING_CHANGE_EVENTS_SQL = """
WITH p AS (SELECT restaurant_id, filedate, max(TRY_CAST(aggregate_rating AS DOUBLE)) AS rating FROM raw_listings
           WHERE restaurant_id IS NOT NULL GROUP BY ALL HAVING max(TRY_CAST(aggregate_rating AS DOUBLE)) IS NOT NULL),
l AS (SELECT *, lag(filedate) OVER w AS prev_filedate, lag(rating) OVER w AS prev_rating FROM p
      WINDOW w AS (PARTITION BY restaurant_id ORDER BY filedate))
SELECT restaurant_id, filedate, prev_filedate, prev_rating, rating, rating - prev_rating AS delta FROM l
WHERE prev_rating IS NOT NULL AND rating <> prev_rating
"""


def votes_growth_by_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes gained by each restaurant between its first and last dates with votes."""
    return H.votes_growth(_raw(spark, tables_dir))


VOTES_GROWTH_BY_RESTAURANT_SQL = """
WITH p AS (SELECT restaurant_id, filedate, max(TRY_CAST(votes AS BIGINT)) FILTER (WHERE TRY_CAST(votes AS BIGINT) >= 0) AS v
           FROM raw_listings WHERE restaurant_id IS NOT NULL GROUP BY ALL),
q AS (SELECT * FROM p WHERE v IS NOT NULL)
SELECT restaurant_id, min(filedate) AS first_filedate, max(filedate) AS last_filedate,
       arg_min(v, filedate) AS first_votes, arg_max(v, filedate) AS last_votes,
       arg_max(v, filedate) - arg_min(v, filedate) AS growth, count(*) AS dates
FROM q GROUP BY restaurant_id
"""


def restaurant_scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity-interval versions of each restaurant's descriptive attributes."""
    return H.scd2_history(_raw(spark, tables_dir))


_ATTRS = ", ".join(H.SCD2_ATTRIBUTES)
_ATTR_ORDER = ", ".join(f"CAST({c} AS VARCHAR) ASC NULLS LAST" for c in H.SCD2_ATTRIBUTES)
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in H.SCD2_ATTRIBUTES)
RESTAURANT_SCD2_HISTORY_SQL = f"""
WITH d AS (SELECT restaurant_id, filedate, {_ATTRS} FROM (
             SELECT *, row_number() OVER (PARTITION BY restaurant_id, filedate ORDER BY {_ATTR_ORDER}) AS rn
             FROM raw_listings WHERE restaurant_id IS NOT NULL) WHERE rn = 1),
s AS (SELECT *, row_number() OVER w = 1 OR ({_CHANGED}) AS start FROM d
      WINDOW w AS (PARTITION BY restaurant_id ORDER BY filedate)),
v AS (SELECT *, lead(filedate) OVER (PARTITION BY restaurant_id ORDER BY filedate) AS nxt FROM s WHERE start)
SELECT restaurant_id, filedate AS valid_from,
       CAST(strftime(strptime(CAST(nxt AS VARCHAR), '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d') AS INT) AS valid_to,
       nxt IS NULL AS is_current, {_ATTRS}
FROM v
"""


def listing_retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the restaurants first listed in a week, the share still listed in each later week."""
    return weekly_retention(read_table(spark, tables_dir, "raw_listings"))


LISTING_RETENTION_BY_COHORT_SQL = """
WITH s AS (SELECT DISTINCT restaurant_id AS id, date_trunc('week', strptime(filedate::VARCHAR, '%Y%m%d'))::DATE AS week
           FROM raw_listings WHERE restaurant_id IS NOT NULL),
c AS (SELECT id, min(week) AS cohort_week FROM s GROUP BY id),
n AS (SELECT cohort_week, count(*) AS restaurants FROM c GROUP BY ALL),
a AS (SELECT *, unnest(range(0, (date_diff('day', cohort_week, (SELECT max(week) FROM s)) // 7 + 1)))::INT AS age FROM n),
p AS (SELECT cohort_week, date_diff('day', cohort_week, week) // 7 AS age, count(*) AS listed FROM s JOIN c USING (id) GROUP BY ALL)
SELECT cohort_week, age, restaurants, coalesce(listed, 0) AS listed, coalesce(listed, 0) / restaurants AS share
FROM a LEFT JOIN p USING (cohort_week, age)
"""


def store_sketches(listings: DataFrame, path: str) -> None:
    """Store a sketch of the distinct restaurants of each date and country under `path`; dates
    that `listings` lacks keep theirs."""
    (daily_sketches(listings).hint("rebalance", "filedate").write.option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").partitionBy("filedate").parquet(path))


def distinct_restaurants_by_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many distinct restaurants each country listed between any two dates, told from
    stored daily sketches alone."""
    path = new_work_dir(spark, "daily-restaurants")
    store_sketches(_raw(spark, tables_dir), path)
    return distinct_by_range(spark.read.parquet(path))


def delivery_gap_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a country has less than half of its usual restaurants."""
    return delivery_gaps(_raw(spark, tables_dir))


DELIVERY_GAP_ALERTS_SQL = """
WITH r AS (SELECT country_code, restaurant_id, strptime(filedate::VARCHAR, '%Y%m%d')::DATE AS day FROM raw_listings),
g AS (SELECT country_code, day::DATE AS day FROM (SELECT DISTINCT country_code FROM r),
      (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM r)),
c AS (SELECT g.country_code, g.day, count(DISTINCT restaurant_id) AS restaurants
      FROM g LEFT JOIN r ON r.day = g.day AND r.country_code IS NOT DISTINCT FROM g.country_code GROUP BY ALL),
u AS (SELECT *, median(restaurants) OVER w AS usual, count(*) OVER w AS days FROM c
      WINDOW w AS (PARTITION BY country_code ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT strftime(day, '%Y%m%d')::INT AS filedate, country_code, restaurants, usual::BIGINT AS usual,
       2 * restaurants < usual AS alert
FROM u WHERE days = 7
"""
