"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerflow.operators.running import total_before
from dinerflow.plans.tables import durable


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """(keys, `name`): the median of the numbers in `value` for each group; of an even number of
    them the mean of the middle two.

    Equal values are counted first.  The counts are sorted in ranges over the whole table, so a
    large group spreads over many tasks, and a running total gives each value its ranks: no
    task holds the values of a group.  Keys must not be null; null values are left out.
    """
    spark = rows.sparkSession
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("__value")).agg(F.count("*").alias("__n"))
    ranged = durable(spark, counts.repartitionByRange(*keys, "__value").withColumn("__range", F.spark_partition_id()))
    ranked = total_before(ranged, {"__before": F.col("__n")}, keys, F.col("__range"), ["__value"])
    sizes = ranged.groupBy(*keys, "__range").agg(F.sum("__n").alias("__part"))
    totals = sizes.groupBy(*keys).agg(F.sum("__part").alias("__all"))
    # Sizes reach the values through the ranges, so that no join gathers a group.
    sized = ranked.join(sizes.join(totals, [*keys]).drop("__part"), [*keys, "__range"])
    holds = lambda rank: ((F.col("__before") <= rank) & (rank < F.col("__before") + F.col("__n"))).cast("int")
    middle = holds(F.floor((F.col("__all") - 1) / 2)) + holds(F.floor(F.col("__all") / 2))
    return sized.withColumn("__times", middle).where("__times > 0").groupBy(*keys).agg(
        (F.sum(F.col("__value") * F.col("__times")) / 2).alias(name))
