"""Appends without duplicates, and merging small files.  All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from dinerflow.operators.summary import conform
from dinerflow.plans import compaction
from dinerflow.plans import tables as TB
from dinerflow.schemas import SUMMARY_SCHEMA
from tests.test_updates import database, files_of


def summary_rows(spark, rows, user="a"):
    """Summary rows from (restaurant_id, restaurant_name, p_filedate, p_country_name)."""
    small = spark.createDataFrame(rows, "restaurant_id long, restaurant_name string, p_filedate int, p_country_name string")
    given = small.withColumns({"user_id": F.lit(user), "create_datetime": F.current_timestamp()})
    missing = {f.name: F.lit(None).cast(f.dataType) for f in SUMMARY_SCHEMA.fields if f.name not in given.columns}
    return conform(given.withColumns(missing), SUMMARY_SCHEMA)


def held(spark, table):
    return sorted((tuple(r) for r in spark.table(table).select(
        "restaurant_id", "restaurant_name", "p_filedate", "p_country_name", "user_id").collect()), key=str)


ROWS = [(1, "A", 1, "X"), (1, None, 1, "X"), (1, "", 1, "X"), (None, "A ", 2, None), (2, "a", 2, "Y=/%")]


def publish_in_parts(spark, table):
    TB.ensure_summary_table(spark, table)
    for i in range(3):
        rows = [(i, "same", 1, "Y=/%"), (i, None, 1, None), (0, "same", 2, "X: 'q'")] + [(7, "once", 3, "X")] * (2 * (i == 0))
        summary_rows(spark, rows).coalesce(1).write.insertInto(table)


def test_small_files_are_merged_once(spark, database):
    table = f"{database}.summary"
    publish_in_parts(spark, table)
    rows, before = held(spark, table), files_of(spark, table)
    report = {tuple(r) for r in compaction.compact_partitions(spark, table).collect()}
    assert report == {(1, "Y=/%", 3, 3, 1), (1, None, 3, 3, 1), (2, "X: 'q'", 3, 3, 1), (3, "X", 2, 1, 1)}
    after = files_of(spark, table)
    assert held(spark, table) == rows and len(after) == 4
    assert {f for f in before if "p_filedate=3" in f[0]} <= after
    assert {r.files_before for r in compaction.compact_partitions(spark, table).collect()} == {1}
    assert files_of(spark, table) == after


def test_merging_shuffles_rows_once(spark, database, monkeypatch):
    table, shuffles, join = f"{database}.summary", [], compaction.with_joined_texts
    publish_in_parts(spark, table)
    rows = held(spark, table)
    monkeypatch.setattr(compaction, "with_joined_texts", lambda *a: shuffles.append(a) or join(*a))
    compaction.compact_partitions(spark, table)
    assert len(shuffles) == 1 and held(spark, table) == rows


@pytest.mark.parametrize("stops_at", [1, 2])
def test_a_stopped_merge_loses_nothing(spark, database, monkeypatch, stops_at):
    table, calls, move = f"{database}.summary", [], TB.move_partitions
    publish_in_parts(spark, table)
    rows = held(spark, table)

    def stop(spark, table, names, root):
        calls.append(root)
        if len(calls) == stops_at:
            move(spark, table, names[:1], root)
            raise RuntimeError("stopped")
        move(spark, table, names, root)

    monkeypatch.setattr(TB, "move_partitions", stop)
    with pytest.raises(RuntimeError):
        compaction.compact_partitions(spark, table)
    assert held(spark, table) == rows
    compaction.compact_partitions(spark, table)
    assert held(spark, table) == rows and len(files_of(spark, table)) == 4
    assert not compaction.partition_files(spark.table(table), ["p_filedate"]).where("moved").count()


def test_large_partitions_keep_files_of_about_the_given_size(spark, database):
    table = f"{database}.summary"
    TB.ensure_summary_table(spark, table)
    many = spark.range(20000).select("id", F.sha2(F.col("id").cast("string"), 256), F.lit(1), F.lit("X"))
    rows = summary_rows(spark, [(0, "", 1, "X")]).drop("restaurant_id", "restaurant_name").crossJoin(
        many.toDF("restaurant_id", "restaurant_name", "d", "n").drop("d", "n"))
    conform(rows, SUMMARY_SCHEMA).repartition(40).write.insertInto(table)
    report = compaction.compact_partitions(spark, table, most=400_000).first()
    size = compaction.partition_files(spark.table(table), ["p_filedate"]).first().bytes
    assert report.rows == 20000 and report.files_before == 40 and 2 <= report.files_after <= 6
    assert 200_000 <= size / report.files_after <= 500_000
