"""The listing summary: raw listings enriched with country names, placeholders, cuisine and
rating-colour classes and audit stamps, with exact duplicates removed."""

from __future__ import annotations

import getpass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerflow.functions.classify import cuisine_class, rating_colour
from dinerflow.functions.text import default_nulls
from dinerflow.functions.time import literal_utc
from dinerflow.operators.joins import enrich
from dinerflow.operators.shuffles import distinct_in_partitions, distinct_rows
from dinerflow.schemas import (
    DEFAULTED_TEXT_COLUMNS,
    LISTING_NAMES,
    NA,
    SUMMARY_NAMES,
    SUMMARY_SCHEMA,
)


def require(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose given columns are all non-NULL ('' stays)."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def load_time(at: str | datetime | None = None) -> Column:
    """The load-time stamp: the given instant, or the current time cut to whole seconds."""
    if at is None:
        return F.date_trunc("second", F.current_timestamp())
    return literal_utc(at)


def load_user(user: str | None = None) -> Column:
    """The user stamp: the given name, or the operating-system user running the driver."""
    return F.lit(user if user is not None else getpass.getuser())


def classify(df: DataFrame) -> DataFrame:
    """Add m_cuisines and m_rating_colour.  The placeholder of a missing text gives what NULL gives,
    except for cuisines."""
    return df.withColumn("m_cuisines", cuisine_class("cuisines")).withColumn(
        "m_rating_colour", rating_colour("aggregate_rating", "rating_text")
    )


def summary_rows(raw: DataFrame, countries: DataFrame, also_on: tuple[str, ...] = ()) -> DataFrame:
    """The summary rule up to, but not including, the audit stamps and the dedup.  Countries join
    on their code, and on the columns `also_on` that both sides have.

    Order matters: the cuisines filter runs before defaulting, and defaulting runs before
    the dedup, so rows that differ only by NULL versus 'NA' merge.
    """
    keys = ["country_code", *also_on]
    dim = countries.select(*keys, F.col("country").alias("p_country_name"))
    kept = require(raw.select(*LISTING_NAMES, "filedate", *also_on), ["cuisines"])
    joined = enrich(kept, dim, on=keys, how="inner")
    classified = classify(joined)
    out = classified.select(
        *LISTING_NAMES,
        "m_rating_colour",
        "m_cuisines",
        F.col("filedate").alias("p_filedate"),
        "p_country_name",
    )
    return default_nulls(out, DEFAULTED_TEXT_COLUMNS + ["p_country_name"], NA)


def summarize(raw: DataFrame, countries: DataFrame, at: str | datetime | None = None,
              user: str | None = None, also_on: tuple[str, ...] = (), partition_by: tuple[str, ...] = (),
              repeats: bool = False) -> DataFrame:
    """Summary rows of `raw` joined with `countries`, in the published table's column order.

    The audit stamps are constant within a run, and the classes follow from the other columns, so
    they are added after the dedup: the result is the same and the shuffle carries four columns
    fewer.  With `partition_by`, that shuffle also lays the rows out for a table with these
    partition columns.  With `repeats` they stay, for a job that removes them itself.
    """
    rows = summary_rows(raw, countries, also_on).drop("m_cuisines", "m_rating_colour")
    if not repeats:
        rows = distinct_in_partitions(rows, partition_by) if partition_by else distinct_rows(rows)
    stamped = classify(rows).withColumn("create_datetime", load_time(at)).withColumn("user_id", load_user(user))
    return conform(stamped, SUMMARY_SCHEMA)


def summarize_as_of(raw: DataFrame, versions: DataFrame, at: str | datetime | None = None,
                    user: str | None = None) -> DataFrame:
    """Summary rows with the country names that were valid on each row's date.

    `versions` (valid_from, country_code, country) holds whole country tables, each valid from a
    yyyyMMdd date until the next one.  A code that a version lacks matches nothing on its
    dates, and neither do dates before the first version.
    """
    starts = [r[0] for r in versions.select("valid_from").distinct().collect()]  # one for each delivered table
    begun = F.filter(F.array(*[F.lit(d) for d in starts]).cast("array<int>"), lambda d: d <= F.col("filedate"))
    return summarize(raw.withColumn("valid_from", F.array_max(begun)), versions, at, user, also_on=("valid_from",))


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the target's columns by name, in its order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


__all__ = ["classify", "conform", "load_time", "load_user", "require", "summarize", "summarize_as_of",
           "summary_rows",
           "SUMMARY_NAMES"]
