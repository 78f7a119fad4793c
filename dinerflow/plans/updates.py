"""Updates that rewrite only the partitions whose rows change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.operators.joins import enrich
from dinerflow.operators.summary import summarize
from dinerflow.plans import tables as TB
from dinerflow.schemas import NA, SUMMARY_PARTITIONS


def changed_codes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(country_code) of the codes whose set of names differs between two country tables, or
    that only one of them has.  NULL names count as the placeholder that the summary gives."""
    def names(countries: DataFrame, column: str) -> DataFrame:
        known = countries.where(F.col("country_code").isNotNull())
        return known.groupBy("country_code").agg(
            F.sort_array(F.collect_set(F.coalesce("country", F.lit(NA)))).alias(column))

    both = names(old, "old").join(names(new, "new"), "country_code", "full_outer")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("country_code")


def _partition_of(rows: DataFrame) -> DataFrame:
    """Distinct partition values as a table holds them: an empty name can't name a folder."""
    date, name = SUMMARY_PARTITIONS
    return rows.select(date, F.nullif(F.col(name), F.lit("")).alias(name)).distinct()


def update_countries(spark: SparkSession, countries: DataFrame, country_table: str, raw_table: str,
                     summary_table: str, at=None, user: str | None = None) -> list[tuple]:
    """Replace the country table by `countries`, and in the published summary only the rows of
    codes whose names changed.  Returns the partitions (date, name) that were rewritten.

    Such rows are built anew from the raw table.  A partition that held or gets one of them is
    rewritten with its other rows as they were, stamps included; all others keep their files.
    The country table comes last: if the job stops before, a rerun finds the same changes and
    completes them.  With unchanged names it rewrites nothing.
    """
    countries = TB.durable(spark, countries)
    codes = TB.durable(spark, changed_codes(spark.table(country_table), countries))
    touched = []
    if codes.limit(1).count():
        date, name = SUMMARY_PARTITIONS
        work = TB.new_work_dir(spark, "country-update")
        affected = enrich(spark.table(raw_table), codes, "country_code", "left_semi")
        summarize(affected, countries, at=at, user=user).write.parquet(f"{work}/new")
        new = spark.read.parquet(f"{work}/new")
        published = spark.table(summary_table)
        outdated = enrich(published, codes, "country_code", "left_semi")
        # One row for each partition, so these lists stay as short as the table's own.
        touched = [tuple(r) for r in _partition_of(outdated).union(_partition_of(new)).distinct().collect()]
        dates, names = ({t[i] for t in touched} for i in (0, 1))
        in_names = F.col(name).isin([n for n in names if n is not None])
        wanted = spark.createDataFrame(touched, f"d {published.schema[date].dataType.simpleString()}, n string")
        near = published.where(F.col(date).isin(list(dates)) & (in_names | F.col(name).isNull()) if None in names
                               else F.col(date).isin(list(dates)) & in_names)
        beside = near.join(F.broadcast(wanted), (F.col(date) == F.col("d")) & F.col(name).eqNullSafe(F.col("n")), "left_semi")
        enrich(beside, codes, "country_code", "left_anti").write.parquet(f"{work}/kept")
        rows = new.unionByName(spark.read.parquet(f"{work}/kept"))
        held = {tuple(map(str, r)) for r in _partition_of(rows).collect()}
        if held:
            TB.overwrite_partitions(rows, summary_table, tuple(SUMMARY_PARTITIONS))
        emptied = {tuple(map(str, t)) for t in touched} - held
        text = lambda v: str(None) if v == "__HIVE_DEFAULT_PARTITION__" else v
        specs = TB.partitions_of(spark, summary_table, date, sorted({d for d, _ in emptied}))
        TB.clear_partitions(spark, summary_table, [s for s in specs if (s[date], text(s[name])) in emptied])
        spark.catalog.refreshTable(summary_table)
    TB.refresh_table(countries, country_table)
    return sorted(touched, key=str)


def fingerprints(rows: DataFrame) -> DataFrame:
    """(filedate, rows, mark): per date the number of rows and two sums of hashes, which are equal
    for the same rows, repeats included, in any order."""
    columns = [c for name in rows.columns for c in (F.col(name), F.col(name).isNull())]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)"))
    return rows.groupBy("filedate").agg(F.count("*").alias("rows"), F.struct(total(1), total(2)).alias("mark"))


def reload_changed_dates(spark: SparkSession, delivered: DataFrame, raw_table: str) -> DataFrame:
    """Load delivered rows into the raw table, but rewrite only the dates whose rows changed.

    Returns (filedate, action, old_rows, new_rows) for each delivered date: 'new', 'changed', or
    'same', whose files stay as they are.
    """
    columns = spark.table(raw_table).columns
    rows = delivered.select(*columns)
    new = TB.durable(spark, fingerprints(rows))
    dates = [r[0] for r in new.select("filedate").collect()]  # one for each day
    old = fingerprints(spark.table(raw_table).where(F.col("filedate").isin(dates))).select(
        "filedate", F.col("rows").alias("old_rows"), F.col("mark").alias("old_mark"))
    equal = (F.col("rows") == F.col("old_rows")) & (F.col("mark") == F.col("old_mark"))
    action = F.when(F.col("old_rows").isNull(), "new").when(equal, "same").otherwise("changed")
    report = TB.durable(spark, new.join(old, "filedate", "left").select(
        "filedate", action.alias("action"), F.coalesce("old_rows", F.lit(0)).alias("old_rows"), F.col("rows").alias("new_rows")))
    changed = [r[0] for r in report.where("action != 'same'").select("filedate").collect()]
    if changed:
        TB.overwrite_partitions(rows.where(F.col("filedate").isin(changed)), raw_table, ("filedate",))
    return report
