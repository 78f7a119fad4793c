"""Feed files whose producers change the case of field names, quote numbers or leave fields out.

The usual reader finds a field only under its exact name and takes any other spelling for a
missing field.  Here every object is read as a map first, and each field of the
declared schema is looked up in it whatever its case.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerflow.schemas import FEED_SCHEMA


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _field(fields: Column, name: str) -> Column:
    """The text of a field by its name in any case; of several spellings, the first with a value."""
    same = F.filter(F.map_entries(fields), lambda e: (F.lower(e["key"]) == name.lower()) & e["value"].isNotNull())
    return F.get(same, F.lit(0))["value"]


def _read(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StructType):
        return _once(F.from_json(text, "map<string,string>"), lambda fields: F.when(fields.isNotNull(), F.struct(*[
            _read(_field(fields, f.name), f.dataType).alias(f.name) for f in dtype.fields])))
    if isinstance(dtype, T.ArrayType):
        return F.transform(F.from_json(text, "array<string>"), lambda element: _read(element, dtype.elementType))
    if isinstance(dtype, T.StringType):
        return text
    # A value that doesn't fit its type must not turn into NULL unnoticed.
    misfit = F.raise_error(F.concat(F.lit(f"no {dtype.simpleString()} in a feed record: "), text)).cast(dtype)
    return F.coalesce(text.try_cast(dtype), F.when(text.isNotNull(), misfit))


def read_changing_feed(spark: SparkSession, path: str, schema: T.StructType = FEED_SCHEMA) -> DataFrame:
    """Feed records like those of `read_feed`, from JSON Lines files that differ in the case of
    field names, in quoting numbers and in the fields they leave out.

    Texts stay as they are written: '4.0' is not read as a number.  `malformed` holds the text of a
    line that is no whole record.  Each level of nesting is parsed once more than by `read_feed`, so
    use this reader for files that need it.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        "value", F.col("_metadata.file_path").alias("file_path")).where(F.trim("value") != "")
    records = lines.select("file_path", "value", _read(F.col("value"), schema).alias("record"))
    malformed = F.when(F.col("record").isNull(), F.col("value")).alias("malformed")
    return records.select("record.*", malformed, "file_path")
