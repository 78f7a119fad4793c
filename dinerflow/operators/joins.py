"""Joins against dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it has at most this many rows; beyond that the
# planner's shuffle join (with adaptive skew handling) takes over.
BROADCAST_MAX_ROWS = 100_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when `df` has at most `max_rows` rows.  Reads at most max_rows + 1 rows.

    The bound is on rows, so it is meant for narrow sides: dimension tables and key lists.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def enrich(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
           max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Equi-join a fact table with a dimension.

    The dimension is broadcast when its size is checked to be small, so the fact side is
    never shuffled; a dimension that grows beyond the bound is joined with a shuffle join.
    A key repeated in the dimension multiplies the matching fact rows, as in SQL.
    """
    side = F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim
    return fact.join(side, on=on, how=how)
