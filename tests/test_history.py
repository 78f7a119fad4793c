import glob
import os

import pytest

from dinerflow.operators.cohorts import weekly_retention
from dinerflow.plans import history as Hs
from dinerflow.plans.tables import new_work_dir
from dinerflow.tables import read_table
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (Hs.restaurant_latest_snapshot, Hs.RESTAURANT_LATEST_SNAPSHOT_SQL),
    (Hs.snapshot_diff_between_dates, Hs.SNAPSHOT_DIFF_BETWEEN_DATES_SQL),
    (Hs.rating_change_events, Hs.RATING_CHANGE_EVENTS_SQL),
    (Hs.votes_growth_by_restaurant, Hs.VOTES_GROWTH_BY_RESTAURANT_SQL),
    (Hs.restaurant_scd2_history, Hs.RESTAURANT_SCD2_HISTORY_SQL),
    (Hs.delivery_gap_alerts, Hs.DELIVERY_GAP_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def test_descending_text_key_orders_bytes(spark):
    from pyspark.sql import functions as F

    from dinerflow.operators.ordering import first_per_key

    # Made-up values: the largest text under byte order must win, including non-ASCII.
    df = spark.createDataFrame([(1, "ab"), (1, "abc"), (1, "é"), (1, ""), (1, None), (2, "x"), (2, None)],
                               "k int, s string")
    got = {r.k: r.s for r in first_per_key(df, ["k"], [(F.col("s"), True, True)]).collect()}
    assert got == {1: "é", 2: "x"}


def test_distinct_restaurants_of_every_range_are_close_to_exact(spark, sf0001):
    rows = Hs.distinct_restaurants_by_range(spark, sf0001).collect()
    _, exact = duckdb_rows(sf0001, """
        WITH d AS (SELECT DISTINCT filedate FROM raw_listings)
        SELECT r.country_code, a.filedate, b.filedate, count(DISTINCT restaurant_id)
        FROM d a JOIN d b ON a.filedate <= b.filedate JOIN raw_listings r ON r.filedate BETWEEN a.filedate AND b.filedate GROUP BY ALL""")
    expected = {r[:3]: r[3] for r in exact}
    assert {(r.country_code, r.from_date, r.to_date) for r in rows} == set(expected) and len(rows) == len(expected)
    for r in rows:
        n = expected[r.country_code, r.from_date, r.to_date]
        assert abs(r.restaurants - n) <= (2 if n < 40 else 0.05 * n)


def test_a_new_date_leaves_the_sketches_of_others(spark, sf0001):
    path = new_work_dir(spark, "test-sketches").removeprefix("file:")
    raw = read_table(spark, sf0001, "raw_listings")
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/*/part-*")}
    Hs.store_sketches(raw.where("filedate < 20190801"), path)
    before = files()
    Hs.store_sketches(raw.where("filedate >= 20190801"), path)
    assert before and before.items() <= files().items() and len(files()) > len(before)


def test_retention_counts_returns_and_weeks_beyond_one_number(spark):
    # Made-up listings over 80 weeks: one restaurant returns, one is listed once, one has no id.
    rows = [(1, 20180101), (1, 20180102), (1, 20190708), (2, 20180107), (3, 20190701), (None, 20190715)]
    got = {(str(r.cohort_week), r.age): (r.restaurants, r.listed) for r in weekly_retention(
        spark.createDataFrame(rows, "restaurant_id long, filedate int")).collect()}
    assert len(got) == 80 + 2 and got["2018-01-01", 0] == (2, 2) and got["2018-01-01", 79] == (2, 1)
    assert got["2018-01-01", 40] == (2, 0) and got["2019-07-01", 1] == (1, 0)
    assert weekly_retention(spark.createDataFrame([], "restaurant_id long, filedate int")).count() == 0
