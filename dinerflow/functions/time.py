"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from dinerflow.functions.text import col_of


def utc_timestamp(text: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse wall-clock text as a UTC instant; NULL when it does not fit the format.

    The text is parsed as a zone-less timestamp and then placed in UTC explicitly, so the
    result is the same whatever the session time zone is.
    """
    ntz = F.try_to_timestamp(col_of(text), F.lit(fmt)).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), ntz).cast("timestamp")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(F.to_utc_timestamp(col_of(ts), F.current_timezone()))


def filedate_int(d: str | Column) -> Column:
    """A date as its yyyyMMdd integer."""
    return F.date_format(col_of(d), "yyyyMMdd").cast("int")


def date_of_filedate(c: str | Column) -> Column:
    """The date of a yyyyMMdd integer; NULL when it is not a valid calendar date."""
    return F.try_to_date(col_of(c).cast("string"), "yyyyMMdd")


def literal_utc(at: str | datetime) -> Column:
    """A timestamp literal from 'yyyy-MM-dd HH:mm:ss' text (UTC) or an aware datetime."""
    if isinstance(at, str):
        at = datetime.fromisoformat(at)
    if at.tzinfo is None:
        at = at.replace(tzinfo=timezone.utc)
    return F.lit(at.replace(microsecond=0)).cast("timestamp")
