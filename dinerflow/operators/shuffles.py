"""Shuffles of wide rows with many short texts.

Each text column costs a row 8 bytes and padding beside its text, and compresses badly.  The texts
of a row are therefore joined into one for the way, and parted again behind it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerflow.operators.joins import enrich

MOST_ROWS = 500_000  # of a task that removes repeated rows
MOST_PARTITIONS = 50  # that one task writes
TEXTS = "__texts"
END, MARK = "\x1f", "\x1b"  # the end of a text; the start of what stands for these two, or for NULL


def _joined(names: Sequence[str]) -> Column:
    safe = lambda c: F.replace(F.replace(c, F.lit(MARK), F.lit(f"{MARK}m")), F.lit(END), F.lit(f"{MARK}e"))
    return F.concat_ws(END, *[F.coalesce(safe(F.col(f"`{n}`")), F.lit(f"{MARK}n")) for n in names])


def _parted(text: Column) -> Column:
    plain = F.replace(F.replace(text, F.lit(f"{MARK}e"), F.lit(END)), F.lit(f"{MARK}m"), F.lit(MARK))
    return F.when(text != f"{MARK}n", plain)


def with_joined_texts(rows: DataFrame, move: Callable[[DataFrame], DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """`move(rows)`, for a `move` that shuffles or compares whole rows but names no columns except `keys`."""
    texts = [f.name for f in rows.schema.fields if f.dataType == T.StringType() and f.name not in keys]
    if len(texts) < 2:
        return move(rows).select(*[f"`{c}`" for c in rows.columns])
    others = [f"`{c}`" for c in rows.columns if c not in texts]
    moved = move(rows.select(*others, _joined(texts).alias(TEXTS)))
    parts = moved.select(*others, F.split(TEXTS, END, -1).alias(TEXTS))
    return parts.select(*[_parted(F.col(TEXTS)[texts.index(c)]).alias(c) if c in texts else F.col(f"`{c}`") for c in rows.columns])


def distinct_rows(rows: DataFrame) -> DataFrame:
    """`rows` without repeats.  They are shuffled before they are compared: a task that reads a large
    file needn't hold its rows."""
    return with_joined_texts(rows, lambda r: r.repartition(*[f"`{c}`" for c in r.columns]).dropDuplicates())


def placed_tasks(partitions: list[tuple[tuple, int]], most: int) -> tuple[list[tuple], int]:
    """((*values, first task, number of tasks), ...) and the number of all tasks, for partitions given
    by their values and size.  A large one has tasks of its own, one for each file; small ones share a
    task up to the size `most`."""
    placed, task, held, n = [], 0, 0, 0
    for values, size in partitions:
        files = max(1, -(-size // most))
        if n and (files > 1 or held + size > most or n == MOST_PARTITIONS):
            task, held, n = task + 1, 0, 0
        placed.append((*values, task, files))
        if files > 1:
            task += files
        else:
            held, n = held + size, n + 1
    return placed, task + (n > 0)


def with_tasks(rows: DataFrame, keys: Sequence[str], placed: list[tuple], on: Sequence[str] = ()) -> DataFrame:
    """`rows` of the placed partitions with the number of their task, `__task`.  Rows that are equal, or
    equal in the columns `on`, have the same."""
    plan = rows.sparkSession.createDataFrame(placed, T.StructType([
        *[T.StructField(f"__{k}", rows.schema[k].dataType) for k in keys], T.StructField("__first", T.IntegerType()),
        T.StructField("__files", T.IntegerType())]))
    same = [F.col(f"`{k}`").eqNullSafe(F.col(f"`__{k}`")) for k in keys]
    piece = F.pmod(F.xxhash64(*[f"`{c}`" for c in on or rows.columns if c not in keys]), F.col("__files")).cast("int")
    return enrich(rows, plan, same).select(*[f"`{c}`" for c in rows.columns], (F.col("__first") + piece).alias("__task"))


def distinct_in_partitions(rows: DataFrame, keys: Sequence[str], on: Sequence[str] = ()) -> DataFrame:
    """`rows` without repeats, laid out to be written by the partition columns `keys`: one shuffle does
    both.  Rows are read twice, first only to count those of each partition.  Of rows that agree in
    the columns `on` (no texts), and in `keys`, one stays."""
    # One row for each partition, as the catalog itself will hold them.
    counts = rows.groupBy(*keys).count().orderBy(*keys).collect()
    if not counts:
        return rows
    placed, n = placed_tasks([(tuple(r)[:-1], r["count"]) for r in counts], MOST_ROWS)
    same = ["__task", *keys, *on] if on else None
    move = lambda r: with_tasks(r, keys, placed, on).repartitionById(n, "__task").dropDuplicates(same)
    return with_joined_texts(rows, move, keys)
