"""Summary jobs: the flagship listing summary and the reports built on its rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dinerflow.operators.summary import summarize, summarize_as_of
from dinerflow.plans.feed import PARSED_COUNTRY_FILE_SQL
from dinerflow.schemas import INDIAN, INDIAN_KEYWORDS, WORLD
from dinerflow.sources.countryfile import parse_country_lines
from dinerflow.tables import read_table

# Audit stamps of the reporting jobs.  They are pinned so a rerun reproduces its output
# exactly; production loads pass at=None and user=None to stamp the real time and user.
REPORT_AT = "2019-08-08 00:00:00"
REPORT_USER = "etl"


def listing_summary(spark: SparkSession, tables_dir: str, at: str | datetime | None = REPORT_AT,
                    user: str | None = REPORT_USER) -> DataFrame:
    """All raw listings of every date turned into summary rows (26 columns)."""
    raw = read_table(spark, tables_dir, "raw_listings")
    countries = read_table(spark, tables_dir, "country_dim")
    return summarize(raw, countries, at=at, user=user)


# The same rule in SQL, over views named raw_listings and country_dim.
LISTING_SUMMARY_SQL = f"""
SELECT DISTINCT
  restaurant_id, coalesce(restaurant_name, 'NA') AS restaurant_name, country_code,
  coalesce(city, 'NA') AS city, coalesce(address, 'NA') AS address, coalesce(locality, 'NA') AS locality,
  coalesce(locality_verbose, 'NA') AS locality_verbose, coalesce(longitude, 'NA') AS longitude,
  coalesce(latitude, 'NA') AS latitude, coalesce(cuisines, 'NA') AS cuisines, average_cost_for_two,
  coalesce(currency, 'NA') AS currency, has_table_booking, has_online_delivery, is_delivering_now,
  switch_to_order_menu, price_range, coalesce(aggregate_rating, 'NA') AS aggregate_rating,
  coalesce(rating_text, 'NA') AS rating_text, coalesce(votes, 'NA') AS votes,
  CASE
    WHEN TRY_CAST(aggregate_rating AS DOUBLE) BETWEEN 1.9 AND 2.4 AND rating_text = 'Poor' THEN 'Red'
    WHEN TRY_CAST(aggregate_rating AS DOUBLE) BETWEEN 2.5 AND 3.4 AND rating_text = 'Average' THEN 'Amber'
    WHEN TRY_CAST(aggregate_rating AS DOUBLE) BETWEEN 3.5 AND 3.9 AND rating_text = 'Good' THEN 'Light Green'
    WHEN TRY_CAST(aggregate_rating AS DOUBLE) BETWEEN 4.0 AND 4.4 AND rating_text = 'Very Good' THEN 'Green'
    WHEN TRY_CAST(aggregate_rating AS DOUBLE) BETWEEN 4.5 AND 5 AND rating_text = 'Excellent' THEN 'Gold'
    WHEN TRY_CAST(aggregate_rating AS DOUBLE) = 0 AND rating_text = 'Not rated' THEN 'NA'
  END AS m_rating_colour,
  CASE WHEN {' OR '.join(f"contains(cuisines, '{k}')" for k in INDIAN_KEYWORDS)}
       THEN '{INDIAN}' ELSE '{WORLD}' END AS m_cuisines,
  TIMESTAMP '{REPORT_AT}' AS create_datetime, '{REPORT_USER}' AS user_id,
  filedate AS p_filedate, coalesce(d.country, 'NA') AS p_country_name
FROM raw_listings r JOIN country_dim d USING (country_code)
WHERE r.cuisines IS NOT NULL
"""


def summary_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct restaurants per published partition (date, country)."""
    s = listing_summary(spark, tables_dir)
    return s.groupBy("p_filedate", "p_country_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("restaurant_id").alias("restaurants")
    )


SUMMARY_PARTITION_COUNTS_SQL = f"""
SELECT p_filedate, p_country_name, count(*) AS rows, count(DISTINCT restaurant_id) AS restaurants
FROM ({LISTING_SUMMARY_SQL}) s GROUP BY ALL
"""


def rating_colour_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating colours per (date, country), with each colour's share of the partition.

    The share's window runs over the aggregated rows, at most one per colour in each
    partition, so it never gathers a partition's listings in one task.
    """
    s = listing_summary(spark, tables_dir)
    per_colour = s.groupBy("p_filedate", "p_country_name", "m_rating_colour").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("p_filedate", "p_country_name")
    return per_colour.withColumn("share", F.col("rows") / F.sum("rows").over(w))


RATING_COLOUR_DISTRIBUTION_SQL = f"""
SELECT p_filedate, p_country_name, m_rating_colour, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY p_filedate, p_country_name) AS share
FROM ({LISTING_SUMMARY_SQL}) s GROUP BY p_filedate, p_country_name, m_rating_colour
"""


def cuisine_mix_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct Indian and world-cuisine restaurants per (country, city) over all dates.

    Rows are reduced to one per restaurant first, which both counts then share.
    """
    s = listing_summary(spark, tables_dir)
    per_restaurant = s.groupBy("p_country_name", "city", "restaurant_id").agg(
        F.max(F.col("m_cuisines") == INDIAN).alias("is_indian"), F.max(F.col("m_cuisines") == WORLD).alias("is_world"),
        F.count(F.lit(1)).alias("n"))
    restaurants = lambda kind: F.count(F.when(F.col(kind), F.col("restaurant_id")))
    return per_restaurant.groupBy("p_country_name", "city").agg(
        restaurants("is_indian").alias("indian"), restaurants("is_world").alias("world"), F.sum("n").alias("rows"))


CUISINE_MIX_BY_CITY_SQL = f"""
SELECT p_country_name, city,
       count(DISTINCT CASE WHEN m_cuisines = '{INDIAN}' THEN restaurant_id END) AS indian,
       count(DISTINCT CASE WHEN m_cuisines = '{WORLD}' THEN restaurant_id END) AS world,
       count(*) AS rows
FROM ({LISTING_SUMMARY_SQL}) s GROUP BY ALL
"""


def cuisine_keyword_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows matched by each Indian-cuisine keyword, and those matched by it alone.

    One pass: each row carries the array of keywords it contains, and the row is exploded
    only over its hits, so the work grows with the matches, not rows x keywords.
    """
    s = listing_summary(spark, tables_dir).select("cuisines")
    kw = F.array(*[F.lit(k) for k in INDIAN_KEYWORDS])
    hits = s.select(F.filter(kw, lambda k: F.col("cuisines").contains(k)).alias("hits"))
    exploded = hits.select(F.explode("hits").alias("keyword"), (F.size("hits") == 1).alias("alone"))
    counts = exploded.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("alone"), 1)).alias("only_hit")
    )
    all_kw = spark.createDataFrame([(k,) for k in INDIAN_KEYWORDS], "keyword string")
    return all_kw.join(counts, "keyword", "left").select(
        "keyword",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("only_hit", F.lit(0)).cast("bigint").alias("only_hit"),
    )


CUISINE_KEYWORD_HITS_SQL = f"""
WITH s AS ({LISTING_SUMMARY_SQL}),
k AS (SELECT unnest([{', '.join(f"'{k}'" for k in INDIAN_KEYWORDS)}]) AS keyword),
h AS (SELECT cuisines, {' + '.join(f"CAST(contains(cuisines, '{k}') AS INT)" for k in INDIAN_KEYWORDS)} AS n FROM s)
SELECT keyword, count(h.cuisines) AS rows, count(CASE WHEN h.n = 1 THEN 1 END) AS only_hit
FROM k LEFT JOIN h ON contains(h.cuisines, k.keyword)
GROUP BY keyword
"""


def summary_load_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot date, the rows left after each step of the summary rule: raw rows, rows
    with cuisines, rows that joined a country (one per matching name), and summary rows
    after the exact dedup.  Reconciles a load from the raw table to the summary.

    The first three counts come from one pass over the joined rows (a country-less row
    joins as NULL through a left join, so it is still counted as raw); the summary count
    comes from the deduplicated rows.  Both are per-date aggregates, joined on the date.
    """
    from dinerflow.operators.joins import enrich
    from dinerflow.operators.shuffles import distinct_rows
    from dinerflow.operators.summary import summary_rows

    raw = read_table(spark, tables_dir, "raw_listings")
    countries = read_table(spark, tables_dir, "country_dim")
    codes = countries.select(F.col("country_code").alias("_code")).where(F.col("_code").isNotNull())
    names = codes.groupBy("_code").agg(F.count(F.lit(1)).alias("_names"))
    stepped = enrich(raw.select("filedate", "cuisines", "country_code"), names,
                     on=raw.country_code == names._code, how="left")
    has_cuisines = F.col("cuisines").isNotNull()
    steps = stepped.groupBy("filedate").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(has_cuisines, 1)).alias("with_cuisines"),
        F.coalesce(F.sum(F.when(has_cuisines, F.col("_names"))), F.lit(0)).cast("bigint").alias("joined_rows"))
    summary = distinct_rows(summary_rows(raw, countries).drop("m_cuisines", "m_rating_colour")).groupBy(
        F.col("p_filedate").alias("filedate")).agg(F.count(F.lit(1)).alias("summary_rows"))
    return steps.join(summary, "filedate", "left").select(
        "filedate", "raw_rows", "with_cuisines", "joined_rows",
        F.coalesce("summary_rows", F.lit(0)).alias("summary_rows"))


SUMMARY_LOAD_FUNNEL_SQL = f"""
WITH s AS (SELECT p_filedate AS filedate, count(*) AS summary_rows FROM ({LISTING_SUMMARY_SQL}) GROUP BY 1),
j AS (SELECT r.filedate, count(*) AS joined_rows FROM raw_listings r JOIN country_dim d USING (country_code)
      WHERE r.cuisines IS NOT NULL GROUP BY 1),
r AS (SELECT filedate, count(*) AS raw_rows, count(cuisines) AS with_cuisines FROM raw_listings GROUP BY 1)
SELECT filedate, raw_rows, with_cuisines, coalesce(joined_rows, 0) AS joined_rows, coalesce(summary_rows, 0) AS summary_rows
FROM r LEFT JOIN j USING (filedate) LEFT JOIN s USING (filedate)
"""


def summary_country_as_of(spark: SparkSession, tables_dir: str, renamed_on: int = 20190708) -> DataFrame:
    """Summary rows that keep the country names of their own date: those of the country table,
    and from `renamed_on` those of the delivered country file."""
    old = read_table(spark, tables_dir, "country_dim").withColumn("valid_from", F.lit(0))
    new = parse_country_lines(read_table(spark, tables_dir, "country_file")).withColumn("valid_from", F.lit(renamed_on))
    return summarize_as_of(read_table(spark, tables_dir, "raw_listings"), old.unionByName(new), at=REPORT_AT, user=REPORT_USER)


SUMMARY_COUNTRY_AS_OF_SQL = f"""
SELECT * FROM ({LISTING_SUMMARY_SQL}) WHERE p_filedate < 20190708
UNION ALL SELECT * FROM ({LISTING_SUMMARY_SQL.replace("JOIN country_dim d", f"JOIN {PARSED_COUNTRY_FILE_SQL} d")}) WHERE p_filedate >= 20190708
"""
