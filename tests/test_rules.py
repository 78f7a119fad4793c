"""Edge cases of the summary rule, the status-line parser and the run-log decisions, on
small rows built here (all values are made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from dinerflow.functions.classify import cuisine_class, rating_colour
from dinerflow.operators.runlog import expired_logs, latest_per_step
from dinerflow.operators.summary import summarize
from dinerflow.schemas import RAW_SCHEMA


def test_rating_colour_bands(spark):
    cases = [
        ("1.9", "Poor", "Red"), ("2.4", "Poor", "Red"), ("2.5", "Average", "Amber"), ("3.4", "Average", "Amber"),
        ("3.5", "Good", "Light Green"), ("3.9", "Good", "Light Green"), ("4", "Very Good", "Green"),
        ("4.0", "Very Good", "Green"), ("4.4", "Very Good", "Green"), ("4.5", "Excellent", "Gold"),
        ("5", "Excellent", "Gold"), ("0", "Not rated", "NA"), ("0.0", "Not rated", "NA"),
        ("1.8", "Poor", None), ("2.45", "Poor", None), ("2.45", "Average", None), ("4.7", "Good", None),
        ("4.7", "excellent", None), ("4.7", None, None), ("5.1", "Excellent", None), ("NEW", "Excellent", None),
        ("", "Excellent", None), (None, "Excellent", None), ("-", "Not rated", None),
    ]
    df = spark.createDataFrame([(r, t) for r, t, _ in cases], "r string, t string")
    got = [row[0] for row in df.select(rating_colour("r", "t")).collect()]
    assert got == [c for _, _, c in cases]


def test_cuisine_class_is_a_case_sensitive_substring_match(spark):
    indian = ["Andhra", "Goan", "Hyderabadi", "Bengali", "Bihari", "Indian", "Chettinad", "Gujarati", "Rajasthani",
              "Maharashtrian", "Mangalorean", "Mithai", "Mughlai", "Kerala", "Cafe, North Indian", "West Indian"]
    world = ["indian", "Biryani", "Kashmiri", "Italian, Pizza", ""]
    df = spark.createDataFrame([(c,) for c in indian + world], "c string")
    got = [r[0] for r in df.select(cuisine_class("c")).collect()]
    assert got == ["Indian"] * len(indian) + ["World Cuisines"] * len(world)


def _raw(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(RAW_SCHEMA.fieldNames())
        base.update(r)
        full.append(tuple(base[c] for c in RAW_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_summary_rule_drops_defaults_and_dedups(spark):
    base = dict(restaurant_id=1, restaurant_name="A", country_code=1, city="X", cuisines="Goan",
                aggregate_rating="4.1", rating_text="Very Good", votes="10", filedate=20190609)
    rows = [
        base,
        dict(base),                                   # an exact repeat: one row
        dict(base, city=None), dict(base, city="NA"),  # NULL versus 'NA': one row
        dict(base, filedate=20190610),                # another date: kept
        dict(base, votes="11"),                       # other votes: kept
        dict(base, cuisines=None),                    # no cuisines: dropped
        dict(base, country_code=None),                # no country: dropped
        dict(base, country_code=404),                 # unknown country: dropped
        dict(base, country_code=17, restaurant_id=2),  # a country with a NULL name: 'NA'
        dict(base, country_code=208, restaurant_id=3),  # a code with two names: two rows
        dict(base, average_cost_for_two=None, restaurant_id=4),  # NULL cost stays NULL
        dict(base, cuisines="", restaurant_id=5),     # '' stays ''
    ]
    countries = spark.createDataFrame([(1, "Norland"), (17, None), (208, "Lunaria"), (208, "Lunaria Republic")],
                                      "country_code int, country string")
    out = summarize(_raw(spark, rows), countries, at="2024-01-05 10:00:00", user="tester").collect()
    by_id = {}
    for r in out:
        by_id.setdefault(r.restaurant_id, []).append(r)
    assert len(by_id[1]) == 4
    assert {r.city for r in by_id[1]} == {"X", "NA"}
    assert by_id[2][0].p_country_name == "NA"
    assert sorted(r.p_country_name for r in by_id[3]) == ["Lunaria", "Lunaria Republic"]
    assert by_id[4][0].average_cost_for_two is None
    assert by_id[5][0].cuisines == "" and by_id[5][0].m_cuisines == "World Cuisines"
    assert all(r.create_datetime == dt.datetime(2024, 1, 5, 10, 0) and r.user_id == "tester" for r in out)
    assert all(r.m_rating_colour == "Green" for r in out)


def test_log_retention_window(spark):
    names = [f"logs/n/log_{d:02d}012024_1000.log" for d in (30, 29, 28, 27, 23, 22)] + [
        "logs/n/log_32012024_1000.log", "logs/n/other.log"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = {r.file_name: r.age_days for r in expired_logs(df, "2024-01-30").collect()}
    assert got == {"logs/n/log_28012024_1000.log": 2, "logs/n/log_27012024_1000.log": 3,
                   "logs/n/log_23012024_1000.log": 7}
    unbounded = {r.file_name for r in expired_logs(df, "2024-01-30", max_age=None).collect()}
    assert "logs/n/log_22012024_1000.log" in unbounded


def test_descending_pick_is_skew_safe_and_exact(spark):
    from dinerflow.operators.ordering import first_per_key

    # One hot key with many rows and a few small keys (made up).
    rows = [(1, i % 97, str(i)) for i in range(5000)] + [(2, 5, "b"), (2, 5, "a"), (3, None, "z")]
    df = spark.createDataFrame(rows, "k int, v int, s string").repartition(8)
    got = {r.k: (r.v, r.s) for r in first_per_key(df, ["k"], [(F.col("v"), True, True), ("s", False, True)]).collect()}
    assert got[1] == (96, min(str(i) for i in range(5000) if i % 97 == 96))
    assert got[2] == (5, "a") and got[3] == (None, "z")
