"""Shuffles of wide rows: texts stay exact, repeats go, and whole rows move once."""

from collections import Counter

from pyspark.sql import functions as F

from dinerflow.operators import shuffles as SH
from dinerflow.operators.summary import summarize
from dinerflow.plans.tables import rebalanced
from dinerflow.schemas import RAW_SCHEMA

# Made-up texts with the characters that join them on the way.
TEXTS = [None, "", "a", "\x1f", "\x1b", "\x1bn", "\x1be", "\x1bm\x1f", "\x1f\x1f", "é,日本\n"]


def _rows(spark):
    rows = [(i % 3, a, b, None if i % 4 else 1.5, ["x", None]) for i, a in enumerate(TEXTS) for b in TEXTS]
    return rows, spark.createDataFrame(rows * 2, "k int, a string, b string, c double, d array<string>").repartition(4)


def test_texts_and_repeats(spark):
    rows, df = _rows(spark)
    plain = lambda df: Counter((r.k, r.a, r.b, r.c, tuple(r.d)) for r in df.collect())
    once = Counter((*r[:4], tuple(r[4])) for r in rows)
    assert plain(SH.distinct_rows(df)) == once
    assert plain(SH.distinct_in_partitions(df, ["k", "a"])) == once
    assert plain(rebalanced(df, ["k"])) == once + once
    assert SH.distinct_in_partitions(df.where("k > 9"), ["k"]).count() == 0


def test_a_large_partition_is_split_and_stays_distinct(spark, monkeypatch):
    monkeypatch.setattr(SH, "MOST_ROWS", 100)
    df = spark.range(1000).select((F.col("id") % 500).alias("n"), F.lit(None).cast("string").alias("a"), F.lit("x").alias("b"),
                                  F.when(F.col("id") % 500 > 9, 1).alias("k"))
    got = SH.distinct_in_partitions(df, ["k"])
    assert got.count() == 500
    tasks = got.groupBy(F.spark_partition_id().alias("task"), "k").count().collect()
    assert len([t for t in tasks if t.k == 1]) > 5 and len([t for t in tasks if t.k is None]) == 1


def test_a_summary_is_shuffled_once(spark):
    """Also for its layout, and no task gathers rows before the shuffle."""
    raw = spark.createDataFrame([(1, "Inn", 1, *["x"] * 6, "Goan", 5, "Rs.", 0, 0, 0, 0, 1, "4.1", "Very Good", "3", 1)] * 2, RAW_SCHEMA)
    countries = spark.createDataFrame([(1, "Norland")], "country_code int, country string")
    for keys in ((), ("p_filedate", "p_country_name")):
        rows = summarize(raw, countries, at="2024-01-01 00:00:00", user="u", partition_by=keys)
        assert [(r.m_rating_colour, r.m_cuisines) for r in rows.collect()] == [("Green", "Indian")]
        plan = rows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert "HashAggregate" in plan.split("Exchange", 1)[0] and "HashAggregate" not in plan.split("Exchange", 1)[1]
