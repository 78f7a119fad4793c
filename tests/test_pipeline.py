"""The daily run over a tiny landing folder built here (all rows are made up for the test)."""

import json
import os

import pytest
from pyspark.sql import functions as F
from dinerflow.plans import tables as TB
from dinerflow.schemas import RAW_NAMES, RAW_SCHEMA
from dinerflow.sources.files import read_extracts, write_csv


def _local(p):
    return p[5:] if p.startswith("file:") else p


def _restaurant(rid, name, cc, cuisines, rating, text, votes="5", city="X", address="1 Main"):
    return {"restaurant": {"R": {"res_id": rid}, "name": name,
                           "location": {"country_id": cc, "city": city, "address": address},
                           "cuisines": cuisines, "average_cost_for_two": 300, "currency": "Rs.",
                           "has_table_booking": 0, "has_online_delivery": 1, "is_delivering_now": 0,
                           "switch_to_order_menu": 0, "price_range": 2,
                           "user_rating": {"aggregate_rating": rating, "rating_text": text, "votes": votes}}}


def _landing(root):
    feed = os.path.join(_local(root), "feed", "src0")
    os.makedirs(feed)
    records = {
        "file1.json": [
            {"record_id": 1, "results_shown": 3, "restaurants": [
                _restaurant(10, 'Café "Q", the 1st', 1, "Goan, Pizza", "4.1", "Very Good",
                            address="line one\nline two \\ end "),
                None,
                _restaurant(11, "", 1, "", "0", "Not rated", city=None)]},
            {"record_id": 2, "results_shown": 0, "restaurants": []},
            {"record_id": 3, "results_shown": 0, "restaurants": None},
        ],
        "file2.json": [
            {"record_id": 4, "results_shown": 1, "restaurants": [_restaurant(10, "A", 2, "Sushi", "2.0", "Poor")]},
        ],
    }
    for name, recs in records.items():
        with open(os.path.join(feed, name), "w", encoding="utf-8") as f:
            for r in recs:
                f.write(json.dumps(r) + "\n")
    countries = os.path.join(_local(root), "countries")
    os.makedirs(countries)
    with open(os.path.join(countries, "country_list.csv"), "w", encoding="utf-8") as f:
        f.write("Country Code,Country\n1,Norland\n 2 , Farvik \nabc,Broken\n\nTotal rows: 4\n")
    return f"{root}/feed", f"{root}/countries"


def test_csv_round_trip_is_exact(spark):
    w = TB.new_work_dir(spark, "test-csv")
    rows = [(1, v, 20190609) for v in ["", None, " padded ", 'q"uote', "a,b", "new\nline", "back\\slash", "Café"]]
    df = spark.createDataFrame(rows, "restaurant_id bigint, restaurant_name string, filedate int")
    full = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(RAW_SCHEMA[c].dataType).alias(c)
                       for c in RAW_NAMES])
    write_csv(full, f"{w}/out")
    back = read_extracts(spark, f"{w}/out")
    assert full.exceptAll(back).count() == 0 and back.exceptAll(full).count() == 0
    with pytest.raises(Exception):
        write_csv(full, f"{w}/out")


@pytest.mark.parametrize("fmt", ["orc", "parquet"])
def test_staged_publish_appends_or_replaces_whole_dates(spark, fmt):
    from dinerflow.operators.summary import summarize

    w = TB.new_work_dir(spark, f"test-publish-{fmt}")
    db = TB.create_database(spark, f"s_{w.rsplit('-', 1)[1]}", f"{w}/db")
    countries = spark.createDataFrame([(1, "Norland"), (2, "Farvik")], "country_code int, country string")

    def raw(rows):
        return spark.createDataFrame(
            [(rid, cc, "Goan", "4.1", "Very Good", fd) for rid, cc, fd in rows],
            "restaurant_id bigint, country_code int, cuisines string, aggregate_rating string, rating_text string, "
            "filedate int").select(*[F.col(c) if c in ("restaurant_id", "country_code", "cuisines", "aggregate_rating",
                                                      "rating_text", "filedate")
                                     else F.lit(None).cast(RAW_SCHEMA[c].dataType).alias(c) for c in RAW_NAMES])

    stage, target = f"{db}.stage", f"{db}.summary"
    TB.ensure_summary_table(spark, target, fmt=fmt)
    first = summarize(raw([(1, 1, 1), (2, 2, 1), (3, 1, 2)]), countries, at="2024-01-01 00:00:00", user="u")
    for _ in range(2):
        TB.write_stage(first, stage, fmt=fmt)
        TB.publish_append(spark, stage, target)
    assert spark.table(target).count() == 6
    # Date 1 is redelivered without its Farvik row: the whole date is replaced, date 2 is kept.
    second = summarize(raw([(1, 1, 1)]), countries, at="2024-01-02 00:00:00", user="u")
    TB.write_stage(second, stage, fmt=fmt)
    TB.publish_replace_dates(spark, stage, target)
    got = sorted((r.restaurant_id, r.p_filedate, r.p_country_name, r.create_datetime.day)
                 for r in spark.table(target).collect())
    assert got == [(1, 1, "Norland", 2), (3, 2, "Norland", 1), (3, 2, "Norland", 1)]
