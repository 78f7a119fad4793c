"""Updates of published tables touch only what changed.  All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from dinerflow.operators.summary import summarize_as_of
from dinerflow.plans import tables as TB
from dinerflow.schemas import RAW_SCHEMA

COLUMNS = [f.name for f in RAW_SCHEMA.fields]


def listings(spark, rows):
    """Raw rows from (restaurant_id, country_code, filedate); other columns are equal or null."""
    small = spark.createDataFrame(rows, "restaurant_id long, country_code int, filedate int")
    given = small.withColumns({"cuisines": F.lit("Goan"), "restaurant_name": F.lit("A 'b', \\c")})
    return given.select(*[F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in RAW_SCHEMA.fields])


def files_of(spark, table):
    """Every data file of a table, with the time it was written."""
    root = TB.table_location(spark, table).removeprefix("file:")
    return {(os.path.relpath(os.path.join(d, f), root), os.stat(os.path.join(d, f)).st_mtime_ns)
            for d, _, names in os.walk(root) for f in names if f.startswith("part-")}


@pytest.fixture()
def database(spark):
    w = TB.new_work_dir(spark, "test-update")
    return TB.create_database(spark, f"u_{w.rsplit('-', 1)[1]}", f"{w}/db")


def test_every_date_keeps_the_names_of_its_own_country_table(spark):
    versions = [(20190601, 1, "First"), (20190601, 2, "Left"), (20190610, 1, "Second"), (20190610, 1, "Twin"), (20190620, 1, None)]
    dates = [20190531, 20190601, 20190609, 20190610, 20190619, 20190620, 20190701]
    raw = listings(spark, [(i, code, d) for i, d in enumerate(dates) for code in (1, 2)])
    got = summarize_as_of(raw, spark.createDataFrame(versions, "valid_from int, country_code int, country string"), user="a")
    names = {}
    for r in got.collect():
        names.setdefault((r.p_filedate, r.country_code), set()).add(r.p_country_name)
    first, second = {"First"}, {"Second", "Twin"}
    assert names == {(20190601, 1): first, (20190609, 1): first, (20190601, 2): {"Left"}, (20190609, 2): {"Left"},
                     (20190610, 1): second, (20190619, 1): second, (20190620, 1): {"NA"}, (20190701, 1): {"NA"}}
