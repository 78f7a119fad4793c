"""Small helpers on rows and files built here (made up for the tests)."""

import os

import pytest
from pyspark.sql import types as T

from dinerflow.operators.transforms import first_rows, normalize_names, pluck, row_counts
from dinerflow.plans.tables import new_work_dir
from dinerflow.sources import files
from dinerflow.sources.files import read_csv, read_delimited, read_text_lines, write_csv


def test_read_delimited_skips_header_and_footer_of_every_file(spark):
    w = new_work_dir(spark, "test-delimited")
    d = w[5:] if w.startswith("file:") else w
    os.makedirs(d)
    with open(os.path.join(d, "a.txt"), "w") as f:
        f.write("code,name\n1,One\n2,Two\nfooter: 2 rows\n")
    with open(os.path.join(d, "b.txt"), "w") as f:
        f.write("code,name\r\nx,Bad\r\n3,Three\r\nend\r\n")
    schema = T.StructType([T.StructField("code", T.IntegerType()), T.StructField("name", T.StringType())])
    got = sorted((r.code or -1, r.name) for r in read_delimited(spark, w, schema).collect())
    assert got == [(-1, "Bad"), (1, "One"), (2, "Two"), (3, "Three")]
    lines = read_text_lines(spark, w).collect()
    assert sorted(r.line_no for r in lines if r.file_name.endswith("b.txt")) == [1, 2, 3, 4]


def test_normalize_names_removes_spaces_and_refuses_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Restaurant ID` int, `Country Code` int")
    assert normalize_names(df).columns == ["RestaurantID", "CountryCode"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, ab int")
    with pytest.raises(ValueError):
        normalize_names(clash)


def test_pluck_first_rows_and_counts(spark):
    df = spark.createDataFrame([([(1,), (2,)], 3), ([], 1), (None, 2)], "arr array<struct<x:int>>, k int")
    assert [r[0] for r in df.select(pluck("arr", "x")).collect()] == [[1, 2], [], None]
    assert [r.k for r in first_rows(df, ["k"], 2).collect()] == [1, 2]
    assert row_counts(df).collect()[0].rows == 3


def test_csv_keeps_text_that_looks_like_null(spark):
    texts = ["\\N", "\\\\N", "\\", "", None, ' "a"\nb\\', "plain"]
    schema = "n int, text string, day int"
    w = new_work_dir(spark, "test-text")
    write_csv(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], schema), w, ("day",))
    got = read_csv(spark, w, T.StructType([T.StructField("n", T.IntegerType()), T.StructField("text", T.StringType())]))
    assert {r.n: r.text for r in got.collect()} == dict(enumerate(texts))


def test_extracts_are_written_without_sorting_them(spark, monkeypatch):
    w = new_work_dir(spark, "unsorted")
    rows = [(i, f"text {i}", i % 7) for i in range(100)]
    df = spark.createDataFrame(rows, "n int, text string, day int").coalesce(1)
    before = spark.conf.get(files.WRITERS)
    monkeypatch.setattr(files, "OPEN_FILES", 3)  # fewer than days: the others are sorted
    write_csv(df, f"{w}/few", ("day",))
    got = spark.read.options(**files.CSV_OPTIONS).schema("n int, text string, day int").csv(f"{w}/few")
    assert sorted(map(tuple, got.collect())) == rows
    with pytest.raises(Exception):
        write_csv(df, f"{w}/few", ("day",))
    assert spark.conf.get(files.WRITERS) == before
    spark.sql(f"CREATE TABLE unsorted (n int, text string, day int) USING csv PARTITIONED BY (day) LOCATION '{w}/table'")
    df.createOrReplaceTempView("unsorted_rows")
    plan = lambda: spark.sql("EXPLAIN INSERT INTO unsorted SELECT * FROM unsorted_rows").first()[0]
    assert "Sort [" in plan()
    with files.unsorted_writes(spark):
        assert "Sort [" not in plan()
    spark.sql("DROP TABLE unsorted")
