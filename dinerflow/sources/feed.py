"""The nested JSON listing feed: reading, exploding and flattening.

A feed record holds an array of listings.  Flattening gives one row per array element
(a NULL or empty array gives none; a NULL element gives one all-NULL row) with the 20
listing columns, and the snapshot date taken from the file's ordinal name `file<N>.json`.
Exploding is a narrow, per-row generator, so flattening never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerflow.operators.runlog import base_name, ordinal_filedate
from dinerflow.schemas import FEED_FIRST_DATE, FEED_PATHS, FEED_SCHEMA, LISTING_COLUMNS, RAW_NAMES


# Reader options that keep the text of a line that is no whole record.
KEEP_MALFORMED = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "malformed"}


def with_malformed(schema: T.StructType) -> T.StructType:
    """The schema with the column that takes the text of unreadable lines."""
    return T.StructType([*schema.fields, T.StructField("malformed", T.StringType())])


def read_feed(spark: SparkSession, path: str, schema=FEED_SCHEMA, multiline: bool = False) -> DataFrame:
    """Feed records from JSON Lines files under `path` (searched recursively), with a declared
    schema, so no inference pass runs and only the declared fields are parsed.

    Adds `file_path`, the full path of the file each record came from, and `malformed`, the
    text of a line that is no whole record (its other columns are NULL).
    """
    df = (spark.read.schema(with_malformed(schema)).option("multiLine", multiline)
          .option("recursiveFileLookup", "true").options(**KEEP_MALFORMED).json(path))
    return df.withColumn("file_path", F.col("_metadata.file_path"))


def malformed_lines(records: DataFrame) -> DataFrame:
    """(file_path, malformed) of the lines that could not be read."""
    # A scan for the malformed text alone would parse nothing; the array keeps it parsing.
    parsed = F.coalesce(F.size("restaurants"), F.lit(0)) >= -1
    return records.where(F.col("malformed").isNotNull() & parsed).select("file_path", "malformed")


def refuse_malformed(records: DataFrame) -> DataFrame:
    """The records; reading them fails at the first line that is no whole record, and names its file."""
    said = F.concat(F.lit("a feed line can't be read in "), F.col("file_path"))
    return records.where(F.when(F.col("malformed").isNotNull(), F.raise_error(said).cast("boolean")).otherwise(True))


def count_feed_lines(records: DataFrame) -> DataFrame:
    """(file_path, lines, malformed, listings) for every feed file: all its lines, those that could
    not be read, and the listings of the others."""
    listings = F.when(F.col("malformed").isNull() & F.col("restaurants").isNotNull(), F.size("restaurants")).otherwise(0)
    return records.groupBy("file_path").agg(F.count("*").alias("lines"), F.count("malformed").alias("malformed"),
                                            F.sum(listings).alias("listings"))


def explode_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of `restaurants` with its 0-based position `pos` and element `e`."""
    return records.select(*keep, F.posexplode("restaurants").alias("pos", "e"))


def listing_columns(element: str = "e") -> list[Column]:
    """The 20 listing columns of an exploded element, cast to the raw table's types."""
    out = []
    for name, dtype in LISTING_COLUMNS:
        out.append(F.col(f"{element}.restaurant.{FEED_PATHS[name]}").try_cast(dtype).alias(name))
    return out


def flatten_feed(records: DataFrame, first_date: str = FEED_FIRST_DATE, path_col: str = "file_path",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw-table rows (20 listing columns and filedate) from feed records."""
    # The date is found once for each record; after exploding it would be found for each listing.
    dated = records.withColumn("__filedate", ordinal_filedate(base_name(path_col), first_date))
    exploded = explode_records(dated, keep=("__filedate", *keep))
    return exploded.select(*keep, *listing_columns("e"), F.col("__filedate").alias("filedate"))


def flattened_raw(records: DataFrame, first_date: str = FEED_FIRST_DATE) -> DataFrame:
    return flatten_feed(records, first_date).select(*RAW_NAMES)
