"""Entity linking: restaurant ids that share a normalized name or address in the same
country belong to one entity, transitively (connected components).

An id hangs on the smallest id of each of its keys, so a name shared by a million ids
costs a million links, never pairs of ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerflow.functions.text import normalize_text
from dinerflow.operators.components import connected_components


def link_edges(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ids, edges): every usable id, and distinct (id, key) edges of the link relation."""
    rows = raw.where(F.col("restaurant_id").isNotNull() & F.col("country_code").isNotNull())
    ids = rows.select(F.col("restaurant_id").alias("id")).distinct()

    def keyed(col: str, kind: str) -> DataFrame:
        norm = normalize_text(col)
        return rows.select(
            F.col("restaurant_id").alias("id"),
            F.concat_ws("\u0001", F.col("country_code").cast("string"), F.lit(kind), norm).alias("key"),
            norm.alias("norm"),
        ).where(F.col("norm").isNotNull() & (F.col("norm") != "") & (F.col("norm") != "na")).drop("norm")

    edges = keyed("restaurant_name", "n").unionByName(keyed("address", "a")).distinct()
    return ids, edges


def linked_entities(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Per id, the smallest id of its component (`component_id`) and the component's size."""
    first = edges.groupBy("key").agg(F.min("id").alias("b"))
    groups = connected_components(edges.join(first, "key").select(F.col("id").alias("a"), "b"))
    labels = ids.join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("restaurant_id"), F.col("label").alias("component_id"), "size")
