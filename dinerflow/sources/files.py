"""Dated CSV extracts: writing them and loading them back.

The dialect keeps text exact through a round trip: fields are quoted with '"' and quotes
doubled, NULL is written as \\N so it stays distinct from '' (written as ""), padding is
kept, and embedded newlines are read with multi-line parsing.  Text that starts with a
backslash is written with a second one before it, so it never looks like NULL.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerflow.operators.runlog import name_filedate
from dinerflow.schemas import LISTING_COLUMNS, RAW_NAMES

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

OPEN_FILES = 400  # of a task that writes extracts: one for each date, about a year of them
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

EXTRACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LISTING_COLUMNS])


def _map_text(df: DataFrame, pattern: str, replacement: str, other: tuple[str, ...] = ()) -> DataFrame:
    """`df` with a replacement in its text columns, except `other` ones."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in other]
    return df.withColumns({c: F.regexp_replace(c, pattern, replacement) for c in text})


def unescaped(df: DataFrame, other: tuple[str, ...] = ()) -> DataFrame:
    """Text as it was before `write_csv`, in all columns except `other`."""
    return _map_text(df, r"^\\\\", r"\\", other)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks keep a file open for each partition that they write.  Else they hold and sort all
    their rows first; now they do so only with rows beyond the first OPEN_FILES partitions."""
    before = spark.conf.get(WRITERS)
    spark.conf.set(WRITERS, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(WRITERS, before)


def write_csv(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("filedate",), mode: str = "error") -> None:
    """Comma CSV with a header, one folder per partition value; by default fails if `path`
    exists, so a rerun never mixes two extracts of the same day.

    A new `path` appears only when all its files are written: a failed write leaves none, and
    can be repeated."""
    spark = df.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path
    fs = folder(path).getFileSystem(spark._jsc.hadoopConfiguration())
    new = mode == "error" and not fs.exists(folder(path))
    parent, slash, name = path.rstrip("/").rpartition("/")
    to = f"{parent}{slash}_{name}-{uuid.uuid4().hex[:12]}" if new else path
    escaped = _map_text(df, r"^\\", r"\\\\", partition_by)
    with unsorted_writes(spark):
        escaped.write.options(**CSV_OPTIONS).partitionBy(*partition_by).mode(mode).csv(to)
    if new and not fs.rename(folder(to), folder(path)):
        raise OSError(f"{to} can't be renamed to {path}")


def read_csv(spark: SparkSession, path: str, schema: T.StructType = EXTRACT_SCHEMA, **options) -> DataFrame:
    """CSV files under `path` read by position into `schema` (the header line is skipped).

    Multi-line parsing makes each file one split, so keep extracts in many part files.
    Adds `file_path` and `file_name` of the file every row came from.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").option(
        "recursiveFileLookup", "true")
    df = reader.options(**options).csv(path).withColumn("file_path", F.col("_metadata.file_path")).withColumn(
        "file_name", F.col("_metadata.file_name"))
    return unescaped(df, ("file_path", "file_name"))


def extract_filedate(file_path: str = "file_path", file_name: str = "file_name"):
    """The snapshot date of an extract file: from a `<name>_<yyyyMMdd>.csv` file name, else
    from a `filedate=<yyyyMMdd>` folder in its path; NULL when neither is a valid date."""
    folder = F.regexp_extract(F.col(file_path), r"/filedate=(\d{8})/", 1)
    from_folder = F.when(folder != "", F.date_format(F.try_to_date(folder, "yyyyMMdd"), "yyyyMMdd").cast("int"))
    return F.coalesce(name_filedate(F.col(file_name)), from_folder)


def read_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Raw-table rows from the dated extracts under `path`; files without a date load nothing."""
    df = read_csv(spark, path)
    return df.withColumn("filedate", extract_filedate()).where(F.col("filedate").isNotNull()).select(*RAW_NAMES)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Numbered lines (file_name, line_no from 1, line) of the text files under `path`.

    Each file is read whole, which suits dimension files only: a file is one task.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value"))
    body = F.regexp_replace("value", r"\r?\n$", "")
    return files.select("file_name", F.posexplode(F.split(body, r"\r?\n")).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", skip_header: int = 1,
                   skip_footer: int = 1) -> DataFrame:
    """Unquoted delimited text with header and footer lines skipped in every file.

    Spark's CSV reader cannot skip footers, so each file is read whole as numbered lines
    (one task per file: meant for dimension files) and each kept line is parsed with the
    schema.  Fields that do not parse become NULL.
    """
    from dinerflow.sources.countryfile import body_lines

    body = body_lines(read_text_lines(spark, path), skip_header, skip_footer)
    parsed = F.from_csv(F.col("line"), schema.simpleString().removeprefix("struct<").removesuffix(">").replace(
        ":", " "), {"sep": sep, "mode": "PERMISSIVE"})
    return body.select(parsed.alias("r")).select("r.*")
