"""Skew-safe "one row per key" selection.

Picking a row per key with a window function sends every row of a key to one task; a key
holding a tenth of the table would then be sorted in one task.  Here the choice is an
aggregate instead: `min_by(row, sort_key)` is combined map-side, so each task forwards at
most one candidate per key to the shuffle, whatever the key's size.

A sort key is a struct whose natural ascending order equals the wanted order.  Each part
is (column, descending?, nulls_last?); descending numbers are negated and descending text
is encoded so that its ascending order is the text's descending byte order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _descending_text(c: Column) -> Column:
    # The UTF-8 bytes as hex digits, each digit complemented (0<->F), then a terminator
    # 'G' above every hex digit.  Ascending order of the result is descending byte order
    # of the text: "ab" -> "9E9DG" sorts after "abc" -> "9E9D9CG", and "" -> "G" last.
    hexed = F.hex(F.encode(c, "UTF-8"))
    return F.concat(F.translate(hexed, "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))


def sort_part(c: Column, dtype: T.DataType, descending: bool = False, nulls_last: bool = True) -> list[Column]:
    """The struct fields that make `c` sort as requested under ascending order."""
    if descending:
        if isinstance(dtype, T.StringType):
            v = _descending_text(c)
        elif isinstance(dtype, (T.NumericType,)):
            v = -c
        elif isinstance(dtype, (T.DateType, T.TimestampType)):
            v = -c.cast("long") if isinstance(dtype, T.TimestampType) else -F.unix_date(c)
        else:
            raise TypeError(f"cannot sort {dtype} descending")
    else:
        v = c
    flag = c.isNull() if nulls_last else c.isNotNull()
    return [flag, v]


def sort_key(df: DataFrame, parts: Sequence[tuple[str | Column, bool, bool]]) -> Column:
    """Struct sort key over (column, descending, nulls_last) parts of `df`."""
    fields: list[Column] = []
    for i, (c, desc, nulls_last) in enumerate(parts):
        col = F.col(c) if isinstance(c, str) else c
        dtype = df.select(col).schema.fields[0].dataType
        for j, f in enumerate(sort_part(col, dtype, desc, nulls_last)):
            fields.append(f.alias(f"k{i}_{j}"))
    return F.struct(*fields)


def first_per_key(df: DataFrame, keys: Sequence[str], parts: Sequence[tuple[str | Column, bool, bool]],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """For every key, the row that sorts first under `parts`; returns keys plus `columns`.

    One aggregation, partially combined on the map side, so hot keys cost no more than
    any other key.  Ties under `parts` are broken arbitrarily: add parts until the order
    is total when the choice must be deterministic.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    row = F.struct(*[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.min_by(row, sort_key(df, parts)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in columns])
