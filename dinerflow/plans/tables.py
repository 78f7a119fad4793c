"""Catalog tables of the ETL and the writes that keep them: partition-scoped overwrites of
the raw table, full refresh of the country table, the staged summary and its publishing.

Plain file tables are not transactional: each write assumes one writer, and a failed
write is repaired by rerunning it, which every operation here makes safe.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerflow.operators.shuffles import with_joined_texts
from dinerflow.operators.summary import conform, summarize
from dinerflow.schemas import SUMMARY_PARTITIONS, SUMMARY_SCHEMA

CATALOG_CALLS = 8  # that wait for the catalog at the same time


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data: the session's checkpoint folder.

    On a cluster it must be configured (spark.checkpoint.dir).  Only a local-mode session,
    whose executors all share one machine, gets a scratch folder when none is set.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir (a folder every executor can reach) before running")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dinerflow-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def durable(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The rows of `df` as written to the shared folder: later steps read them there, also
    after the loss of an executor, and the plan that made them is cut off."""
    shared_dir(spark)
    return df.checkpoint()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/dinerflow/{name}-{uuid.uuid4().hex[:12]}"


def create_database(spark: SparkSession, name: str, location: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, fmt: str,
                 partition_by: tuple[str, ...] = (), location: str | None = None,
                 options: dict[str, str] | None = None) -> None:
    """Declare a table if it does not exist; with `location` it is external (its files
    outlive a DROP)."""
    parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    opts = f" OPTIONS ({', '.join(f'{k!r} {v!r}' for k, v in options.items())})" if options else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING {fmt}{opts}{parts}{loc}")


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows laid out for a write by the partition columns: adaptive execution splits a large partition
    across tasks and merges small ones, instead of every task writing a file into every partition."""
    return with_joined_texts(df, lambda rows: rows.hint("rebalance", *partition_by), partition_by)


def overwrite_partitions(df: DataFrame, table: str, partition_by: tuple[str, ...], laid_out: bool = False) -> None:
    """Replace the partitions that `df` carries and keep every other partition.

    The write goes to the table's location with dynamic partition overwrite (a writer
    option, so the session's settings are untouched); then the catalog learns about new
    partitions and drops its cached file listing.  Rerunning with the same rows gives the
    same table.
    """
    spark = df.sparkSession
    location = table_location(spark, table)
    fmt = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Provider").collect()[0][1]
    cols = [f.name for f in spark.table(table).schema.fields]
    rows = df.select(*cols)
    ((rows if laid_out else rebalanced(rows, partition_by)).write.format(fmt).options(**_compression(fmt))
     .option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy(*partition_by).save(location))
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def refresh_table(df: DataFrame, table: str) -> None:
    """Replace the whole content of an unpartitioned table; no old row remains."""
    cols = [f.name for f in df.sparkSession.table(table).schema.fields]
    df.select(*cols).write.insertInto(table, overwrite=True)


# Storage format of the staging and summary tables.  Parquet is Spark's fastest columnar
# path (vectorized reads, pushed filters); "orc" gives the original layout.
SUMMARY_FORMAT = "parquet"


def _compression(fmt: str) -> dict[str, str]:
    """Rows are staged, published and replaced, so smaller files save more than their packing costs."""
    return {"compression": "zstd"} if fmt.lower() in ("parquet", "orc") else {}


def stage_summary(raw: DataFrame, countries: DataFrame, table: str, at=None, user: str | None = None,
                  fmt: str = SUMMARY_FORMAT) -> None:
    """Replace the staging table with the summary of `raw`, which is shuffled once."""
    write_stage(summarize(raw, countries, at=at, user=user, partition_by=tuple(SUMMARY_PARTITIONS)), table, fmt=fmt, laid_out=True)


def write_stage(df: DataFrame, table: str, partition_by: tuple[str, ...] = tuple(SUMMARY_PARTITIONS),
                fmt: str = SUMMARY_FORMAT, laid_out: bool = False) -> None:
    """Replace the staging table with `df`, partitioned by date and country.  Its rows are rebalanced
    on these columns first, unless they are `laid_out` by them already."""
    ((df if laid_out else rebalanced(df, partition_by)).write.format(fmt).options(**_compression(fmt)).mode("overwrite")
     .partitionBy(*partition_by).saveAsTable(table))


def publish_append(spark: SparkSession, stage: str, target: str) -> None:
    """Append the staging rows to the summary table by column name; both partition values
    come from each row.  Reruns duplicate rows, exactly as an append should."""
    rows = conform(spark.table(stage), spark.table(target).schema)
    rows.write.insertInto(target, overwrite=False)


def _unescape_partition_value(v: str) -> str:
    # Partition folder names escape special characters as %XX.
    return re.sub(r"%([0-9A-Fa-f]{2})", lambda m: chr(int(m.group(1), 16)), v)


def _sql_literal(v: str | None) -> str:
    if v is None or v == "__HIVE_DEFAULT_PARTITION__":
        return "NULL"
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def partitions_of(spark: SparkSession, table: str, col: str, values: list) -> list[dict[str, str]]:
    """The full partition specs of `table` whose `col` is one of `values`."""
    specs = []
    for value in values:
        for (name,) in spark.sql(f"SHOW PARTITIONS {table} PARTITION (`{col}` = {_sql_literal(str(value))})").collect():
            parts = (part.split("=", 1) for part in name.split("/"))
            specs.append({k: _unescape_partition_value(v) for k, v in parts})
    return specs


def partition_names(spark: SparkSession, table: str, partitions: list[tuple], columns: list[str]) -> list[str]:
    """The folder names, such as `date=1/country=A%3AB`, of partitions given by their values."""
    wanted = {tuple("__HIVE_DEFAULT_PARTITION__" if v is None else str(v) for v in values) for values in partitions}
    value = lambda part: _unescape_partition_value(part.split("=", 1)[1])
    names = [name for (name,) in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    return [name for name in names if tuple(value(part) for part in name.split("/")) in wanted]


def move_partitions(spark: SparkSession, table: str, names: list[str], root: str) -> None:
    """Let the catalog read partitions from their folders under `root`; no file is moved."""
    def move(name: str) -> None:
        parts = (part.split("=", 1) for part in name.split("/"))
        values = ", ".join(f"`{k}` = {_sql_literal(_unescape_partition_value(v))}" for k, v in parts)
        spark.sql(f"ALTER TABLE {table} PARTITION ({values}) SET LOCATION {_sql_literal(f'{root}/{name}')}")

    with ThreadPool(CATALOG_CALLS) as pool:
        pool.map(move, names)
    spark.catalog.refreshTable(table)


def clear_partitions(spark: SparkSession, table: str, specs: list[dict[str, str]]) -> None:
    """Empty partitions and remove them from the catalog.  Dropping alone would leave an
    external table's files behind."""
    for spec in specs:
        values = ", ".join(f"`{k}` = {_sql_literal(v)}" for k, v in spec.items())
        columns = [f for f in spark.table(table).schema.fields if f.name not in spec]
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in columns)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({values}) SELECT {nothing} WHERE false")
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({values})")


def publish_replace_dates(spark: SparkSession, stage: str, target: str, dates: list | None = None) -> None:
    """Publish the staging rows so that the dates they carry are replaced whole and every
    other date is kept.  `dates` names further dates that were built: one that gave no rows
    ends up empty.

    The new rows are written first, over the partitions that they belong to; only then do
    the partitions go that the dates no longer have.  If the write fails, the old rows of
    all dates stay readable; a rerun completes either step.
    """
    rows = conform(spark.table(stage), spark.table(target).schema)
    date, *others = SUMMARY_PARTITIONS
    carried = {tuple(str(v) for v in r) for r in rows.select(*SUMMARY_PARTITIONS).distinct().collect()}
    built = sorted({r[0] for r in carried} | {str(d) for d in dates or []})
    if carried:
        overwrite_partitions(rows, target, tuple(SUMMARY_PARTITIONS), laid_out=True)  # as the staging table is
    text = lambda v: "None" if v == "__HIVE_DEFAULT_PARTITION__" else v
    clear_partitions(spark, target, [spec for spec in partitions_of(spark, target, date, built)
                                     if tuple(text(spec[c]) for c in (date, *others)) not in carried])
    spark.catalog.refreshTable(target)


def ensure_summary_table(spark: SparkSession, name: str, location: str | None = None,
                         fmt: str = SUMMARY_FORMAT) -> None:
    ensure_table(spark, name, SUMMARY_SCHEMA, fmt, tuple(SUMMARY_PARTITIONS), location, _compression(fmt))
