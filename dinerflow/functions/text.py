"""Text cleaning and lenient number parsing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerflow.schemas import NA


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number_or_null(c: str | Column) -> Column:
    """Text read as a double; NULL when it is not a decimal number ('NEW', '-', '', 'NaN', '3.7d').

    `try_cast` keeps this safe under ANSI mode, where a plain cast of bad text raises.  It
    also reads names and suffixes of numbers, which the pattern keeps out.
    """
    return F.when(~col_of(c).rlike(r"[^0-9eE.+\-\s]"), col_of(c).try_cast("double"))


def nonneg_int_or_null(c: str | Column) -> Column:
    """Text read as a non-negative whole count; NULL otherwise (negative, decimal, text)."""
    v = col_of(c).try_cast("bigint")
    return F.when(v >= 0, v)


def normalize_text(c: str | Column, drop_quotes: bool = False) -> Column:
    """Lower-case (Unicode), optionally drop straight double quotes, collapse white-space runs
    to one space and trim."""
    x = F.lower(col_of(c))
    if drop_quotes:
        x = F.regexp_replace(x, '"', "")
    return F.trim(F.regexp_replace(x, r"(?U)\s+", " "))


def default_nulls(df: DataFrame, columns: Iterable[str], value: str = NA) -> DataFrame:
    """Replace NULL by `value` in the given text columns; '' and other values stay as they are."""
    cols = set(columns)
    return df.select(
        *[F.coalesce(F.col(c), F.lit(value)).alias(c) if c in cols else F.col(c) for c in df.columns]
    )
