"""Small DataFrame transforms used across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_names(df: DataFrame, replacement: str = "") -> DataFrame:
    """Remove the spaces from every column name in one projection; two columns that would
    end up with the same name raise instead of silently shadowing each other."""
    names = [c.replace(" ", replacement) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new.lower() in seen:
            raise ValueError(f"columns {seen[new.lower()]!r} and {old!r} would both be named {new!r}")
        seen[new.lower()] = old
    return df.toDF(*names)


def pluck(array: str | Column, field: str) -> Column:
    """One field of every struct in an array column (an array of that field)."""
    c = F.col(array) if isinstance(array, str) else array
    return c.getField(field)


def first_rows(df: DataFrame, order_by: Sequence[str | Column], n: int = 1) -> DataFrame:
    """The first n rows under an explicit order (a distributed top-n, never a full sort)."""
    return df.orderBy(*order_by).limit(n)


def row_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per group (or in total) to reconcile a load."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))
