"""Running totals over groups of any size, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_before(rows: DataFrame, values: dict[str, Column], keys: Sequence[str], piece: Column,
                 order: Sequence[str | Column], total: Callable = F.sum, join: Callable = add) -> DataFrame:
    """`rows` with, for each of `values`, a column of the same name: the total of the value
    over the earlier rows of its group.

    Rows are ordered by `piece`, then `order`.  A window runs inside each piece of a group
    only; what the pieces before it hold comes from one total for each piece.  `total` and
    `join` may name another combination that has 0 as its neutral value.  Keys and pieces
    must not be null.
    """
    rows = rows.withColumns({"__piece": piece} | {f"__{n}": v for n, v in values.items()})
    group = [*keys, "__piece"]
    zero = lambda c: F.coalesce(c, F.lit(0))
    earlier = Window.partitionBy(*keys).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*group).agg(*[total(f"__{n}").alias(f"__{n}") for n in values]).select(
        *group, *[zero(total(f"__{n}").over(earlier)).alias(f"__before_{n}") for n in values])
    inside = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = rows.withColumns({n: zero(total(f"__{n}").over(inside)) for n in values}).drop(*[f"__{n}" for n in values])
    return own.join(offsets, group).withColumns({n: join(F.col(f"__before_{n}"), F.col(n)) for n in values}).drop(
        "__piece", *[f"__before_{n}" for n in values])
