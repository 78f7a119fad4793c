"""Merges the small files that repeated appends leave in a partitioned table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.operators.shuffles import placed_tasks, with_joined_texts, with_tasks
from dinerflow.plans import tables as TB
from dinerflow.schemas import SUMMARY_PARTITIONS

MOST_BYTES = 128 << 20  # of a file
COPIES = "compacted"


def partition_files(table: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """(partition columns, rows, files, bytes, moved) of a table.  Reads no column of the files.
    `moved` tells that a stopped compaction left the partition's rows in its copy."""
    files = table.groupBy(*partition_by, F.col("_metadata.file_path").alias("path")).agg(
        F.count("*").alias("rows"), F.first("_metadata.file_size").alias("size"))
    return files.groupBy(*partition_by).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("size").alias("bytes"),
        F.bool_or(F.col("path").contains(f"/dinerflow/{COPIES}-")).alias("moved"))


def compact_partitions(spark: SparkSession, table: str, partition_by: Sequence[str] = tuple(SUMMARY_PARTITIONS),
                       most: int = MOST_BYTES) -> DataFrame:
    """Rewrite each partition that has several small files into one, or into files of about `most`
    bytes.  Returns (partition columns, rows, files_before, files_after) for each partition.

    Rows stay readable all the time: they are copied to a work folder, the catalog then reads
    that copy while the partition's own folder is replaced, and at last returns to it.  If the
    job stops, the next run completes such partitions.  Nobody else may write to the table
    meanwhile, and not before that run either.
    """
    keys = list(partition_by)
    rows = spark.table(table)
    before = TB.durable(spark, partition_files(rows, keys))
    small = (F.col("files") > 1) & ((F.col("bytes") <= most) | (F.col("bytes") / F.col("files") < most / 2))
    # One row for each partition, as the catalog itself holds them.
    found = [(tuple(r[k] for k in keys), r.bytes) for r in before.where(small | F.col("moved")).orderBy(*keys).collect()]
    if found:
        placed, n_tasks = placed_tasks(found, most)
        location = TB.table_location(spark, table)
        fmt = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Provider'").first()["data_type"]
        copy = TB.new_work_dir(spark, COPIES)

        first = F.col(keys[0])
        wanted = {values[0] for values, _ in found}
        near = rows.where(first.isin([v for v in wanted if v is not None]) | (first.isNull() if None in wanted else F.lit(False)))
        # The copy needn't have fewer files, so its rows stay in the tasks that read them.
        with_tasks(near, keys, placed).drop("__task").write.format(fmt).partitionBy(*keys).save(copy)
        names = TB.partition_names(spark, table, [values for values, _ in found], keys)
        TB.move_partitions(spark, table, names, copy)
        copied = spark.read.format(fmt).schema(rows.schema).load(copy)
        merged = with_joined_texts(copied, lambda r: with_tasks(r, keys, placed).repartitionById(n_tasks, "__task"), keys)
        (merged.write.format(fmt).option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .partitionBy(*keys).save(location))
        TB.move_partitions(spark, table, names, location)
    after = partition_files(spark.table(table), keys)
    zero = F.lit(0).cast("long")
    both = before.select(*keys, zero.alias("rows"), F.col("files").alias("old"), zero.alias("new")).unionByName(
        after.select(*keys, "rows", zero.alias("old"), F.col("files").alias("new")))
    return both.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.sum("old").alias("files_before"), F.sum("new").alias("files_after"))
