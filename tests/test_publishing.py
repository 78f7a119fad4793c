"""Replacing published dates, resuming a day and feed lines that can't be read."""

import json

import pytest
from pyspark.sql import functions as F
from dinerflow.plans import tables as TB
from dinerflow.plans.spaced import ensure_spaced_table, stage_spaced_summary
from dinerflow.schemas import RAW_SCHEMA, SUMMARY_SCHEMA
from dinerflow.sources.files import write_csv


def _rows(spark, rows):
    """Summary rows (id, date, country); the other columns are NULL."""
    df = spark.createDataFrame(rows, "restaurant_id bigint, p_filedate int, p_country_name string")
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in SUMMARY_SCHEMA.fields])


def _published(spark, table):
    return sorted((r.restaurant_id, r.p_filedate, r.p_country_name or "") for r in spark.table(table).collect())


@pytest.fixture(params=["managed", "external"])
def summary_table(spark, request):
    w = TB.new_work_dir(spark, "test-publish")
    db = TB.create_database(spark, f"pub_{w.rsplit('-', 1)[1]}", f"{w}/db")
    TB.ensure_summary_table(spark, f"{db}.summary", location=f"{w}/ext" if request.param == "external" else None)
    return f"{db}.stage", f"{db}.summary"


def test_a_second_publish_leaves_no_old_row(spark, summary_table):
    stage, target = summary_table
    TB.write_stage(_rows(spark, [(1, 1, "Norland"), (2, 1, "Far'vik"), (3, 2, "Norland"), (4, 3, "Norland")]), stage)
    TB.publish_replace_dates(spark, stage, target)
    # Date 1 loses a country, date 2 gives no row any more, date 3 isn't built.
    TB.write_stage(_rows(spark, [(5, 1, "Norland")]), stage)
    TB.publish_replace_dates(spark, stage, target, dates=[1, 2])
    assert _published(spark, target) == [(4, 3, "Norland"), (5, 1, "Norland")]
    spark.catalog.recoverPartitions(target)
    assert _published(spark, target) == [(4, 3, "Norland"), (5, 1, "Norland")]


def test_a_failed_write_leaves_the_old_dates(spark, summary_table):
    stage, target = summary_table
    TB.write_stage(_rows(spark, [(1, 1, "Norland"), (2, 1, "Farvik")]), stage)
    TB.publish_replace_dates(spark, stage, target)
    spark.sql(f"DROP TABLE {stage}")
    broken = _rows(spark, [(5, 1, "Norland")]).withColumn("restaurant_id", F.raise_error(F.lit("broken")).cast("bigint"))
    broken.createOrReplaceTempView("broken_stage")
    with pytest.raises(Exception, match="broken"):
        TB.publish_replace_dates(spark, "broken_stage", target)
    assert _published(spark, target) == [(1, 1, "Norland"), (2, 1, "Farvik")]


# A made-up feed record with one listing, and one that was cut off.
RECORD = json.dumps({"results_found": 1, "restaurants": [{"restaurant": {
    "R": {"res_id": 7}, "name": "Inn", "location": {"country_id": 1, "city": "Aby"}, "cuisines": "Goan",
    "user_rating": {"aggregate_rating": "4.1", "rating_text": "Very Good"}}}]})


def test_texts_survive_a_table_with_spaces_in_its_column_names(spark):
    w = TB.new_work_dir(spark, "test-spaced")
    db = TB.create_database(spark, f"spaced_{w.rsplit('-', 1)[1]}", f"{w}/db")
    # Made-up texts that a CSV file could confuse with NULL, or break.
    texts = [None, "", "NA", "\\N", "\\\\N", ' "a", b\\', "two\nlines ", "é,日本"]
    small = spark.createDataFrame([(i, t, 1, "Goan", 20190609 + i % 2) for i, t in enumerate(texts)],
                                  "restaurant_id long, restaurant_name string, country_code int, cuisines string, filedate int")
    raw = small.select(*[F.col(f.name) if f.name in small.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in RAW_SCHEMA.fields])
    countries = spark.createDataFrame([(1, "")], "country_code int, country string")
    write_csv(raw, f"{w}/raw")
    for _ in range(2):
        ensure_spaced_table(spark, f"{db}.raw", f"{w}/raw")
        assert "average cost for two" in spark.table(f"{db}.raw").columns and spark.table(f"{db}.raw").count() == len(texts)
        spark.sql(f"DROP TABLE {db}.raw")  # the files stay, so declaring it again finds every date
    ensure_spaced_table(spark, f"{db}.raw", f"{w}/raw")
    stage_spaced_summary(spark, f"{db}.raw", countries, f"{db}.stage", at="2019-08-08 00:00:00", user="a")
    got = {r.restaurantid: (r.restaurantname, r.p_filedate, r.p_country_name) for r in spark.table(f"{db}.stage").collect()}
    assert got == {i: ("NA" if t is None else t, 20190609 + i % 2, None) for i, t in enumerate(texts)}
