"""Reports over the raw listing table: loads, coverage, prices, ratings, places and quality.

Every job reads `raw_listings` (and `country_dim` where a country name is needed) from a
folder of Parquet tables and returns a DataFrame.  Each has a SQL twin, used as its test.

Skew: one listing id holds about a tenth of the rows and one country over half.  All
groupings here are aggregations, which Spark combines map-side before the shuffle, so a
hot key sends one partial row per task, never its raw rows.  Top-k per group uses
`row_number() <= k`, for which Spark inserts a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dinerflow.functions.classify import expected_rating_text, rating_colour
from dinerflow.functions.text import nonneg_int_or_null, normalize_text, to_number_or_null
from dinerflow.operators.joins import enrich, fits_broadcast
from dinerflow.operators.shuffles import distinct_rows
from dinerflow.schemas import LISTING_COLUMNS, NA, RAW_NAMES
from dinerflow.tables import read_table

WS = r"(?U)\s"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_listings")


def _countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_dim")


# ---------------------------------------------------------------- loads and snapshots


def listings_on_date(spark: SparkSession, tables_dir: str, d: int = 20190609) -> DataFrame:
    """Every raw row of snapshot date `d` (a partition filter, pushed to the scan)."""
    return _raw(spark, tables_dir).where(F.col("filedate") == F.lit(d)).select(*RAW_NAMES)


LISTINGS_ON_DATE_SQL = "SELECT * FROM raw_listings WHERE filedate = 20190609"


def load_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per snapshot date, repeats and all-NULL rows included."""
    return _raw(spark, tables_dir).groupBy("filedate").agg(F.count(F.lit(1)).alias("rows"))


LOAD_ROW_COUNTS_SQL = "SELECT filedate, count(*) AS rows FROM raw_listings GROUP BY filedate"


def first_listing_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, the smallest listing id and how many rows carry it that date."""
    per_id = _raw(spark, tables_dir).groupBy("filedate", "restaurant_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("filedate").agg(
        F.min("restaurant_id").alias("restaurant_id"),
        F.coalesce(F.min_by("n", "restaurant_id"), F.lit(0)).cast("bigint").alias("n"),
    )


FIRST_LISTING_PER_DATE_SQL = """
WITH d AS (SELECT filedate, min(restaurant_id) AS restaurant_id FROM raw_listings GROUP BY filedate)
SELECT d.filedate, d.restaurant_id,
       (SELECT count(*) FROM raw_listings r WHERE r.filedate = d.filedate AND r.restaurant_id = d.restaurant_id) AS n
FROM d
"""


def sampled_listing_audit(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                          seed: int = 20190609) -> DataFrame:
    """A reproducible Bernoulli sample: each raw row is kept with probability `fraction`.

    A row is kept by a hash of the seed and its place in its file, so the same seed gives
    the same rows on any number of cores.
    """
    draw = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index").bitwiseAND(F.lit(2**52 - 1))
    return _raw(spark, tables_dir).where(draw < F.lit(int(fraction * 2**52))).select(*RAW_NAMES)


def top_listed_restaurants(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k listing ids with the most rows, and their share of all raw rows."""
    raw = _raw(spark, tables_dir)
    total = raw.agg(F.count(F.lit(1)).alias("total"))
    counts = raw.where(F.col("restaurant_id").isNotNull()).groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.desc("rows"), F.asc("restaurant_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("restaurant_id"))))
    return ranked.crossJoin(F.broadcast(total)).select(
        F.col("rank").cast("int"), "restaurant_id", "rows", (F.col("rows") / F.col("total")).alias("share"))


TOP_LISTED_RESTAURANTS_SQL = """
WITH c AS (SELECT restaurant_id, count(*) AS rows FROM raw_listings WHERE restaurant_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, restaurant_id) AS INT) AS rank, restaurant_id, rows,
       rows / (SELECT count(*) FROM raw_listings) AS share
FROM c ORDER BY rows DESC, restaurant_id LIMIT 10
"""


# ---------------------------------------------------------------- ratings, prices, services


def country_rating_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, max and min numeric rating of distinct rated rows per (date, country name)."""
    raw = distinct_rows(_raw(spark, tables_dir).select(*RAW_NAMES))
    rated = raw.withColumn("r", to_number_or_null("aggregate_rating")).where(
        F.col("r").isNotNull() & (F.col("r") != 0)).select("filedate", "country_code", "r")
    dim = _countries(spark, tables_dir).select("country_code", F.coalesce("country", F.lit(NA)).alias("country"))
    joined = enrich(rated, dim, "country_code")
    return joined.groupBy("filedate", "country").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("r").alias("avg_rating"),
        F.max("r").alias("max_rating"), F.min("r").alias("min_rating"))


COUNTRY_RATING_AVERAGE_SQL = """
WITH r AS (SELECT DISTINCT * FROM raw_listings),
x AS (SELECT filedate, country_code, TRY_CAST(aggregate_rating AS DOUBLE) AS r FROM r)
SELECT filedate, coalesce(d.country, 'NA') AS country, count(*) AS listings, avg(r) AS avg_rating,
       max(r) AS max_rating, min(r) AS min_rating
FROM x JOIN country_dim d USING (country_code)
WHERE r IS NOT NULL AND r <> 0
GROUP BY filedate, coalesce(d.country, 'NA')
"""


def price_range_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current restaurants per (country, price range), from each id's latest date.

    When the latest date's rows disagree, the largest country code and price range win
    (NULL lowest): `max(struct(filedate, x))` picks both in one map-side-combined pass.
    """
    raw = _raw(spark, tables_dir).where(F.col("restaurant_id").isNotNull())
    latest = raw.groupBy("restaurant_id").agg(
        F.max(F.struct("filedate", "country_code")).alias("c"),
        F.max(F.struct("filedate", "price_range")).alias("p"))
    return latest.groupBy(F.col("c.country_code").alias("country_code"),
                          F.col("p.price_range").alias("price_range")).agg(
        F.count(F.lit(1)).alias("restaurants"))


PRICE_RANGE_BY_COUNTRY_SQL = """
WITH l AS (SELECT restaurant_id, max(filedate) AS fd FROM raw_listings WHERE restaurant_id IS NOT NULL GROUP BY 1),
c AS (SELECT r.restaurant_id, max(country_code) AS country_code, max(price_range) AS price_range
      FROM raw_listings r JOIN l ON r.restaurant_id = l.restaurant_id AND r.filedate = l.fd GROUP BY 1)
SELECT country_code, price_range, count(*) AS restaurants FROM c GROUP BY ALL
"""


def delivery_share_by_city_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of distinct listing rows offering online delivery and table booking."""
    raw = distinct_rows(_raw(spark, tables_dir).select(*RAW_NAMES))
    n = F.count(F.lit(1))
    return raw.groupBy("filedate", "country_code", "city").agg(
        n.alias("rows"),
        (F.count(F.when(F.col("has_online_delivery") == 1, 1)) / n).alias("online_share"),
        (F.count(F.when(F.col("has_table_booking") == 1, 1)) / n).alias("booking_share"))


DELIVERY_SHARE_BY_CITY_DATE_SQL = """
SELECT filedate, country_code, city, count(*) AS rows,
       count(CASE WHEN has_online_delivery = 1 THEN 1 END) / count(*) AS online_share,
       count(CASE WHEN has_table_booking = 1 THEN 1 END) / count(*) AS booking_share
FROM (SELECT DISTINCT * FROM raw_listings) GROUP BY ALL
"""


def locality_cost_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost-for-two statistics per (country, city, currency) over distinct rows.

    The median is exact (the lower median); its aggregate keeps a value-to-count map per
    group, which stays small because costs take few distinct values.
    """
    raw = distinct_rows(_raw(spark, tables_dir).select(*RAW_NAMES))
    c = F.col("average_cost_for_two")
    costed = raw.where(c.isNotNull() & (c != 0))
    return costed.groupBy("country_code", "city", "currency").agg(
        F.count(F.lit(1)).alias("listings"), F.min(c).alias("min_cost"), F.max(c).alias("max_cost"),
        F.avg(c).alias("avg_cost"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY average_cost_for_two)").cast("int").alias("median_cost"))


LOCALITY_COST_STATS_SQL = """
SELECT country_code, city, currency, count(*) AS listings, min(average_cost_for_two) AS min_cost,
       max(average_cost_for_two) AS max_cost, avg(average_cost_for_two) AS avg_cost,
       CAST(quantile_disc(average_cost_for_two, 0.5) AS INT) AS median_cost
FROM (SELECT DISTINCT * FROM raw_listings)
WHERE average_cost_for_two IS NOT NULL AND average_cost_for_two <> 0
GROUP BY ALL
"""


def currency_by_country_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every currency seen per country, with row counts, and whether exactly one occurs."""
    per = _raw(spark, tables_dir).groupBy("country_code", "currency").agg(F.count(F.lit(1)).alias("n"))
    g = per.groupBy("country_code").agg(
        F.array_sort(F.collect_list(F.when(F.col("currency").isNotNull(), F.struct("currency", "n")))).alias("cs"),
        F.coalesce(F.sum(F.when(F.col("currency").isNull(), F.col("n"))), F.lit(0)).alias("null_currency_rows"))
    return g.select(
        "country_code",
        F.transform("cs", lambda x: x["currency"]).alias("currencies"),
        F.transform("cs", lambda x: x["n"]).alias("rows_per_currency"),
        F.col("null_currency_rows").cast("bigint").alias("null_currency_rows"),
        (F.size("cs") == 1).alias("consistent"))


CURRENCY_BY_COUNTRY_CHECK_SQL = """
WITH p AS (SELECT country_code, currency, count(*) AS n FROM raw_listings GROUP BY ALL)
SELECT country_code,
       coalesce(list(currency ORDER BY currency) FILTER (WHERE currency IS NOT NULL), []) AS currencies,
       coalesce(list(n ORDER BY currency) FILTER (WHERE currency IS NOT NULL), []) AS rows_per_currency,
       coalesce(sum(n) FILTER (WHERE currency IS NULL), 0) AS null_currency_rows,
       count(currency) = 1 AS consistent
FROM p GROUP BY country_code
"""


def rating_text_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric ratings whose text disagrees with the text their band implies."""
    raw = _raw(spark, tables_dir)
    r = to_number_or_null("aggregate_rating")
    exp = expected_rating_text("aggregate_rating")
    bad = raw.where(r.isNotNull() & ~F.coalesce(F.col("rating_text") == exp, F.lit(False)))
    return bad.groupBy("country_code", "rating_text").agg(F.count(F.lit(1)).alias("mismatches"))


RATING_TEXT_MISMATCH_REPORT_SQL = """
WITH x AS (SELECT country_code, rating_text, TRY_CAST(aggregate_rating AS DOUBLE) AS r FROM raw_listings),
e AS (SELECT *, CASE WHEN r BETWEEN 1.9 AND 2.4 THEN 'Poor' WHEN r BETWEEN 2.5 AND 3.4 THEN 'Average'
                     WHEN r BETWEEN 3.5 AND 3.9 THEN 'Good' WHEN r BETWEEN 4.0 AND 4.4 THEN 'Very Good'
                     WHEN r BETWEEN 4.5 AND 5.0 THEN 'Excellent' WHEN r = 0 THEN 'Not rated' END AS t FROM x)
SELECT country_code, rating_text, count(*) AS mismatches FROM e
WHERE r IS NOT NULL AND NOT coalesce(rating_text = t, false)
GROUP BY ALL
"""


# ---------------------------------------------------------------- places


def top_restaurants_by_votes_per_city(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k most-voted restaurants per (country, city) on the newest snapshot date."""
    raw = _raw(spark, tables_dir)
    newest = raw.agg(F.max("filedate").alias("d"))
    v = nonneg_int_or_null("votes")
    rows = raw.join(F.broadcast(newest), raw.filedate == newest.d).where(
        v.isNotNull() & F.col("city").isNotNull() & F.col("country_code").isNotNull()
        & F.col("restaurant_id").isNotNull())
    per = rows.groupBy("country_code", "city", "restaurant_id").agg(F.max(v).alias("votes"))
    w = Window.partitionBy("country_code", "city").orderBy(F.desc("votes"), F.asc("restaurant_id"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("country_code", "city", F.col("rank").cast("int"), "restaurant_id", "votes")


TOP_RESTAURANTS_BY_VOTES_PER_CITY_SQL = """
WITH r AS (SELECT * FROM raw_listings WHERE filedate = (SELECT max(filedate) FROM raw_listings)),
v AS (SELECT country_code, city, restaurant_id, max(TRY_CAST(votes AS BIGINT)) AS votes FROM r
      WHERE TRY_CAST(votes AS BIGINT) >= 0 AND city IS NOT NULL AND country_code IS NOT NULL
        AND restaurant_id IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY country_code, city ORDER BY votes DESC, restaurant_id) AS rank FROM v)
SELECT country_code, city, CAST(rank AS INT) AS rank, restaurant_id, votes FROM k WHERE rank <= 5
"""


def top_localities_per_city(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k localities with the most distinct restaurants in each (country, city)."""
    raw = _raw(spark, tables_dir).where(
        F.col("restaurant_id").isNotNull() & F.col("city").isNotNull() & F.col("locality").isNotNull())
    per = raw.groupBy("country_code", "city", "locality").agg(F.count_distinct("restaurant_id").alias("restaurants"))
    w = Window.partitionBy("country_code", "city").orderBy(F.desc("restaurants"), F.asc("locality"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("country_code", "city", F.col("rank").cast("int"), "locality", "restaurants")


TOP_LOCALITIES_PER_CITY_SQL = """
WITH p AS (SELECT country_code, city, locality, count(DISTINCT restaurant_id) AS restaurants FROM raw_listings
           WHERE restaurant_id IS NOT NULL AND city IS NOT NULL AND locality IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY country_code, city ORDER BY restaurants DESC, locality)
      AS rank FROM p)
SELECT country_code, city, CAST(rank AS INT) AS rank, locality, restaurants FROM k WHERE rank <= 10
"""


def geo_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct restaurants and rows per one-degree latitude/longitude cell."""
    raw = _raw(spark, tables_dir)
    lat, lon = to_number_or_null("latitude"), to_number_or_null("longitude")
    located = raw.select("restaurant_id", lat.alias("lat"), lon.alias("lon")).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
        & ~((F.col("lat") == 0) & (F.col("lon") == 0))
        & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    return located.groupBy(F.floor("lat").cast("int").alias("cell_lat"),
                           F.floor("lon").cast("int").alias("cell_lon")).agg(
        F.count_distinct("restaurant_id").alias("restaurants"), F.count(F.lit(1)).alias("rows"))


GEO_GRID_DENSITY_SQL = """
WITH x AS (SELECT restaurant_id, TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon
           FROM raw_listings)
SELECT CAST(floor(lat) AS INT) AS cell_lat, CAST(floor(lon) AS INT) AS cell_lon,
       count(DISTINCT restaurant_id) AS restaurants, count(*) AS rows
FROM x WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
  AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
GROUP BY ALL
"""


def cuisine_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants and rows per cuisine label, after splitting, trimming and lower-casing."""
    raw = _raw(spark, tables_dir).select("restaurant_id", "cuisines")
    tokens = F.transform(F.split("cuisines", ","),
                         lambda t: F.lower(F.regexp_replace(t, rf"^{WS}+|{WS}+$", "")))
    labelled = raw.select("restaurant_id", F.array_distinct(F.filter(tokens, lambda t: t != "")).alias("ts"))
    exploded = labelled.select("restaurant_id", F.explode("ts").alias("cuisine"))
    return exploded.groupBy("cuisine").agg(
        F.count_distinct("restaurant_id").alias("restaurants"), F.count(F.lit(1)).alias("rows"))


CUISINE_TOKEN_COUNTS_SQL = r"""
WITH t AS (SELECT restaurant_id, row_number() OVER () AS rid,
                  unnest(string_split(cuisines, ',')) AS tok FROM raw_listings WHERE cuisines IS NOT NULL),
n AS (SELECT DISTINCT rid, restaurant_id, lower(regexp_replace(tok, '^\s+|\s+$', '', 'g')) AS cuisine FROM t)
SELECT cuisine, count(DISTINCT restaurant_id) AS restaurants, count(*) AS rows FROM n
WHERE cuisine <> '' GROUP BY cuisine
"""


def duplicate_name_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids sharing a normalized name in the same normalized city and country.

    Ids are made distinct per group before they are collected, so a chain's repeated
    rows never reach the collecting task more than once per id.
    """
    raw = _raw(spark, tables_dir).where(
        F.col("restaurant_id").isNotNull() & F.col("restaurant_name").isNotNull() & F.col("city").isNotNull())
    keyed = raw.select("country_code",
                       normalize_text("city", drop_quotes=True).alias("norm_city"),
                       normalize_text("restaurant_name", drop_quotes=True).alias("norm_name"),
                       "restaurant_id").distinct()
    g = keyed.groupBy("country_code", "norm_city", "norm_name").agg(
        F.array_sort(F.collect_list("restaurant_id")).alias("ids"), F.count(F.lit(1)).alias("n"))
    return g.where(F.col("n") >= 2)


DUPLICATE_NAME_CANDIDATES_SQL = r"""
WITH k AS (SELECT DISTINCT country_code,
                  trim(regexp_replace(replace(lower(city), '"', ''), '\s+', ' ', 'g')) AS norm_city,
                  trim(regexp_replace(replace(lower(restaurant_name), '"', ''), '\s+', ' ', 'g')) AS norm_name,
                  restaurant_id
           FROM raw_listings WHERE restaurant_id IS NOT NULL AND restaurant_name IS NOT NULL AND city IS NOT NULL)
SELECT country_code, norm_city, norm_name, list(restaurant_id ORDER BY restaurant_id) AS ids, count(*) AS n
FROM k GROUP BY ALL HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- countries


def unmatched_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing country codes (NULL included) that no country-table row resolves."""
    raw = _raw(spark, tables_dir)
    codes = _countries(spark, tables_dir).select("country_code").where(F.col("country_code").isNotNull()).distinct()
    side = F.broadcast(codes) if fits_broadcast(codes) else codes
    missing = raw.join(side, "country_code", "left_anti")
    return missing.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("restaurant_id").alias("restaurants"))


UNMATCHED_COUNTRY_CODES_SQL = """
SELECT country_code, count(*) AS rows, count(DISTINCT restaurant_id) AS restaurants FROM raw_listings r
WHERE NOT EXISTS (SELECT 1 FROM country_dim d WHERE d.country_code = r.country_code)
GROUP BY country_code
"""


def new_restaurants_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants first seen on each date, by their smallest country code that date."""
    raw = _raw(spark, tables_dir).where(F.col("restaurant_id").isNotNull())
    first = raw.groupBy("restaurant_id").agg(
        F.min(F.struct("filedate", F.col("country_code").isNull().alias("nc"), "country_code")).alias("f"))
    return first.groupBy(F.col("f.filedate").alias("filedate"), F.col("f.country_code").alias("country_code")).agg(
        F.count(F.lit(1)).alias("new_restaurants"))


NEW_RESTAURANTS_PER_DATE_SQL = """
WITH f AS (SELECT restaurant_id, min(filedate) AS fd FROM raw_listings WHERE restaurant_id IS NOT NULL GROUP BY 1),
c AS (SELECT f.restaurant_id, f.fd, min(r.country_code) AS country_code FROM f
      JOIN raw_listings r ON r.restaurant_id = f.restaurant_id AND r.filedate = f.fd GROUP BY ALL)
SELECT fd AS filedate, country_code, count(*) AS new_restaurants FROM c GROUP BY ALL
"""


# ---------------------------------------------------------------- quality


def raw_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and placeholder values of each listing column per snapshot date.

    The table is unpivoted and reduced to its distinct values per date and column, combined
    map-side, so that texts are tested once for each value, not for each row.
    """
    raw = _raw(spark, tables_dir)
    stack = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("v"),
                 F.lit(dtype.typeName() == "string").alias("is_text"))
        for name, dtype in LISTING_COLUMNS
    ])).alias("c")
    values = raw.select("filedate", stack).select("filedate", "c.*").groupBy(
        "filedate", "column_name", "is_text", "v").agg(F.count(F.lit(1)).alias("n"))
    rows = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return values.groupBy("filedate", "column_name").agg(
        F.sum("n").alias("rows"),
        rows(F.col("v").isNull()).alias("nulls"),
        rows(F.col("is_text") & F.col("v").rlike(rf"^{WS}*$")).alias("blanks"),
        rows(F.col("is_text") & (F.col("v") == NA)).alias("na"),
        F.count("v").alias("distinct_values"))


def _quality_sql() -> str:
    parts = []
    for name, dtype in LISTING_COLUMNS:
        is_text = dtype.typeName() == "string"
        blanks = rf"count(CASE WHEN regexp_matches({name}, '^\s*$') THEN 1 END)" if is_text else "0"
        na = f"count(CASE WHEN {name} = 'NA' THEN 1 END)" if is_text else "0"
        parts.append(
            f"SELECT filedate, '{name}' AS column_name, count(*) AS rows, count(*) - count({name}) AS nulls, "
            f"CAST({blanks} AS BIGINT) AS blanks, CAST({na} AS BIGINT) AS na, "
            f"count(DISTINCT {name}) AS distinct_values FROM raw_listings GROUP BY filedate")
    return "\nUNION ALL\n".join(parts)


RAW_QUALITY_PROFILE_SQL = _quality_sql()


def listing_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows, restaurants and ids with several distinct rows, per date."""
    raw = _raw(spark, tables_dir).select(*RAW_NAMES)
    distinct = raw.groupBy(*RAW_NAMES).agg(F.count(F.lit(1)).alias("m"))
    per_id = distinct.groupBy("filedate", "restaurant_id").agg(
        F.sum("m").alias("m"), F.count(F.lit(1)).alias("k"))
    return per_id.groupBy("filedate").agg(
        F.sum("m").cast("bigint").alias("rows"),
        F.sum("k").cast("bigint").alias("distinct_rows"),
        F.count("restaurant_id").alias("restaurants"),
        F.count(F.when(F.col("restaurant_id").isNotNull() & (F.col("k") > 1), 1)).alias("multi_row_restaurants"))


LISTING_DUPLICATE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM raw_listings),
k AS (SELECT filedate, restaurant_id, count(*) AS k FROM d GROUP BY ALL)
SELECT filedate,
       (SELECT count(*) FROM raw_listings r WHERE r.filedate = k.filedate) AS rows,
       sum(k) AS distinct_rows, count(restaurant_id) AS restaurants,
       count(CASE WHEN restaurant_id IS NOT NULL AND k > 1 THEN 1 END) AS multi_row_restaurants
FROM k GROUP BY filedate
"""


def label_drop_reasons(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Each raw row with the reason the summary would drop or leave uncoloured it (NULL: usable)."""
    codes = countries.select(F.col("country_code").alias("_code")).where(F.col("_code").isNotNull()).distinct()
    side = F.broadcast(codes) if fits_broadcast(codes) else codes
    joined = raw.join(side, raw.country_code == side._code, "left")
    reason = (F.when(F.col("cuisines").isNull(), F.lit("no_cuisines"))
              .when(F.col("_code").isNull(), F.lit("no_country"))
              .when(rating_colour("aggregate_rating", "rating_text").isNull(), F.lit("unrated_colour")))
    return joined.select(*raw.columns, reason.alias("reason"))


def listing_quarantine_split(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Rows per (date, drop reason); NULL reason counts the rows the summary can use.

    The dropped rows are first written with their reason to the quarantine (Parquet
    partitioned by date; a fresh folder under the shared folder unless a path is given,
    which must not exist yet), and the counts are read back from it, so the report and the
    quarantine always agree.  The usable rows are the rest of each date: counting them reads
    one column of the raw table and joins nothing.
    """
    from dinerflow.plans.tables import new_work_dir

    raw = _raw(spark, tables_dir).select(*RAW_NAMES)
    labelled = label_drop_reasons(raw, _countries(spark, tables_dir))
    path = quarantine_path or new_work_dir(spark, "listing-quarantine")
    (labelled.where(F.col("reason").isNotNull()).hint("rebalance", "filedate")
     .write.mode("errorifexists").partitionBy("filedate").parquet(path))
    dropped = spark.read.schema(labelled.schema).parquet(path).groupBy("filedate", "reason").agg(
        F.count(F.lit(1)).alias("rows"))
    whole = raw.groupBy("filedate").agg(F.count(F.lit(1)).alias("rows"))
    usable = whole.unionByName(dropped.select("filedate", (-F.col("rows")).alias("rows"))).groupBy("filedate").agg(
        F.sum("rows").alias("rows")).where("rows > 0")
    return usable.select("filedate", F.lit(None).cast("string").alias("reason"), "rows").unionByName(dropped)


LISTING_QUARANTINE_SPLIT_SQL = """
WITH x AS (SELECT r.*, TRY_CAST(aggregate_rating AS DOUBLE) AS v,
                  EXISTS (SELECT 1 FROM country_dim d WHERE d.country_code = r.country_code) AS known
           FROM raw_listings r)
SELECT filedate,
  CASE WHEN cuisines IS NULL THEN 'no_cuisines' WHEN NOT known THEN 'no_country'
       WHEN NOT coalesce((v BETWEEN 1.9 AND 2.4 AND rating_text = 'Poor') OR (v BETWEEN 2.5 AND 3.4 AND rating_text = 'Average')
         OR (v BETWEEN 3.5 AND 3.9 AND rating_text = 'Good') OR (v BETWEEN 4.0 AND 4.4 AND rating_text = 'Very Good')
         OR (v BETWEEN 4.5 AND 5 AND rating_text = 'Excellent') OR (v = 0 AND rating_text = 'Not rated'), false)
       THEN 'unrated_colour' END AS reason,
  count(*) AS rows
FROM x GROUP BY ALL
"""


# ---------------------------------------------------------------- approximate aggregates
#
# Sketches keep a fixed-size state per group, so these stay one map-side-combined pass at
# any scale.  Their SQL twins compute the exact values; the tests check the allowed error.


def approx_distinct_restaurants_by_country_date(spark: SparkSession, tables_dir: str,
                                                rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct listing ids per (date, country), and exact rows."""
    return _raw(spark, tables_dir).groupBy("filedate", "country_code").agg(
        F.approx_count_distinct("restaurant_id", rsd).alias("approx_restaurants"),
        F.count(F.lit(1)).alias("rows"))


APPROX_DISTINCT_RESTAURANTS_BY_COUNTRY_DATE_SQL = """
SELECT filedate, country_code, count(DISTINCT restaurant_id) AS approx_restaurants, count(*) AS rows
FROM raw_listings GROUP BY ALL
"""


def approx_rating_quantiles_by_country(spark: SparkSession, tables_dir: str,
                                       accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of numeric ratings (0 and text left out)."""
    raw = _raw(spark, tables_dir)
    rated = raw.select("country_code", to_number_or_null("aggregate_rating").alias("r")).where(
        F.col("r").isNotNull() & (F.col("r") != 0))
    g = rated.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("r", [0.5, 0.9], accuracy).alias("q"))
    return g.select("country_code", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


APPROX_RATING_QUANTILES_BY_COUNTRY_SQL = """
WITH x AS (SELECT country_code, TRY_CAST(aggregate_rating AS DOUBLE) AS r FROM raw_listings)
SELECT country_code, count(*) AS n, quantile_disc(r, 0.5) AS p50, quantile_disc(r, 0.9) AS p90
FROM x WHERE r IS NOT NULL AND r <> 0 GROUP BY ALL
"""


def approx_cost_percentiles_by_city(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of cost for two per (country, city, currency)."""
    c = F.col("average_cost_for_two")
    raw = _raw(spark, tables_dir).where(c.isNotNull() & (c != 0))
    g = raw.groupBy("country_code", "city", "currency").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy).alias("q"))
    return g.select("country_code", "city", "currency", "n",
                    F.col("q")[0].cast("int").alias("q25"), F.col("q")[1].cast("int").alias("q50"),
                    F.col("q")[2].cast("int").alias("q75"))


APPROX_COST_PERCENTILES_BY_CITY_SQL = """
SELECT country_code, city, currency, count(*) AS n,
       CAST(quantile_disc(average_cost_for_two, 0.25) AS INT) AS q25,
       CAST(quantile_disc(average_cost_for_two, 0.5) AS INT) AS q50,
       CAST(quantile_disc(average_cost_for_two, 0.75) AS INT) AS q75
FROM raw_listings WHERE average_cost_for_two IS NOT NULL AND average_cost_for_two <> 0 GROUP BY ALL
"""
