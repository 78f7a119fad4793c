"""The summary built from a raw table whose column names contain spaces: an external table over
dated CSV folders, as other tools declare it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerflow.operators.summary import summarize
from dinerflow.operators.transforms import normalize_names
from dinerflow.plans import tables as TB
from dinerflow.schemas import LISTING_COLUMNS, LISTING_NAMES, SUMMARY_PARTITIONS
from dinerflow.sources.files import CSV_OPTIONS, unescaped


def _spaced(name: str) -> str:
    return name.replace("_", " ")


SPACED_RAW_SCHEMA = T.StructType([T.StructField(_spaced(n), t) for n, t in LISTING_COLUMNS] + [
    T.StructField("filedate", T.IntegerType())])


def ensure_spaced_table(spark: SparkSession, name: str, location: str) -> None:
    """Declare the external table over the CSV folders `filedate=<yyyyMMdd>` that `write_csv` leaves
    under `location`, if it is absent, and find all its dates.  Dropping it keeps the files."""
    TB.ensure_table(spark, name, SPACED_RAW_SCHEMA, "csv", ("filedate",), location, CSV_OPTIONS | {"multiLine": "true"})
    spark.catalog.recoverPartitions(name)


def stage_spaced_summary(spark: SparkSession, raw_table: str, countries: DataFrame, stage: str, at=None,
                         user: str | None = None) -> None:
    """Replace the staging table with the summary of `raw_table`.  Its listing columns are named as
    in that table, without the spaces."""
    raw = normalize_names(unescaped(spark.table(raw_table)), "_")
    rows = summarize(raw, countries, at=at, user=user, partition_by=tuple(SUMMARY_PARTITIONS))
    named = rows.select(*[F.col(c).alias(_spaced(c) if c in LISTING_NAMES else c) for c in rows.columns])
    TB.write_stage(normalize_names(named), stage, laid_out=True)
