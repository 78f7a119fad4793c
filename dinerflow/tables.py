"""Access to the input tables of a run: one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = [
    "raw_listings",
    "feed_records",
    "country_dim",
    "country_file",
    "status_lines",
    "run_log",
    "landing_files",
    "rated_listings",
]

def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `name` stored as `<folder>/<name>.parquet`.

    Parquet keeps the scan columnar: filters and projections of the callers reach the
    reader as pushed filters and a pruned read schema.
    """
    return spark.read.parquet(table_path(folder, name))
