"""Near-duplicate embeddings with product quantisation.

Vectors lie in coarse inverted lists; what is left after their centroid is coded by the
nearest codeword in each subspace.  A vector is compared with the codes of the lists that
can hold a partner, through a table of its distances to all codewords.  Two bounds make
this lossless: no partner lies in a list whose boundary is farther away than the largest
allowed distance, and a code is at most its known error away from its vector.  The exact
cosine decides about what remains.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.llm.vectors import (BLOCK, balanced_centers, cosines, kmeans, nearest, sample_vectors, squared_distances,
                                   unit_rows, usable)
from dinerflow.operators.components import connected_components
from dinerflow.plans.tables import durable
from dinerflow.tables import read_table

LIST_SIZE = 2_000  # vectors of a list, about
MOST_LISTS = 1_024
SUBSPACES = 8
CODEWORDS = 64
SLACK = 1e-6  # for rounding in distances


@dataclass(frozen=True)
class Quantiser:
    """Centroids of the lists and, for each subspace, codewords of the residuals."""

    centers: np.ndarray
    codewords: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, list_size: int) -> Quantiser:
        centers = balanced_centers(sample, list_size)
        rest = sample - centers[nearest(sample, centers)]
        return cls(centers, [kmeans(part, CODEWORDS) for part in cls.parts(rest)])

    @staticmethod
    def parts(rows: np.ndarray) -> list[np.ndarray]:
        return np.array_split(rows, min(SUBSPACES, rows.shape[1]), axis=1)

    def encode(self, points: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(codes, distance between each point and what its code stands for)."""
        codes, error = [], 0
        for part, words in zip(self.parts(points - self.centers[own]), self.codewords):
            code = nearest(part, words)
            codes.append(code)
            error = error + ((part - words[code]) ** 2).sum(1)
        return np.column_stack(codes), np.sqrt(error)

    def distances(self, points: np.ndarray, center: int, codes: np.ndarray) -> np.ndarray:
        """Of each point to each coded vector of a list, by looking up the codewords' distances."""
        total = np.zeros((len(points), len(codes)))
        for k, (part, words) in enumerate(zip(self.parts(points - self.centers[center]), self.codewords)):
            total += squared_distances(part, words)[:, codes[:, k]]
        return np.sqrt(total)

    def probes(self, points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """(own list of every point, lists x points that can hold a vector within `radius`).

        A vector of another list lies beyond the plane halfway between the two centroids.
        """
        far = squared_distances(points, self.centers)
        own = far.argmin(1)
        apart = np.sqrt(squared_distances(self.centers, self.centers))[own]
        lowest = far[np.arange(len(points)), own][:, None]
        return own, far - lowest <= 2 * (radius + SLACK) * apart + SLACK


def _lists(quantiser, radius: float):
    """Column function: the list that a vector lies in and those that it has to search."""

    @F.arrow_udf("struct<own:int, probed:array<int>>")
    def lists(vector: pa.Array) -> pa.Array:
        own, probed = [], []
        for at in range(0, len(vector), BLOCK):
            o, p = quantiser.value.probes(unit_rows(np.array(vector[at:at + BLOCK].to_pylist(), np.float64)), radius)
            own += o.tolist()
            probed += [np.flatnonzero(row).tolist() for row in p]
        return pa.StructArray.from_arrays([pa.array(own, pa.int32()), pa.array(probed, pa.list_(pa.int32()))], ["own", "probed"])

    return lists


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) reduced to one link of each id with the smallest id that it reaches."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if (new == label).all():
            return ids[label < np.arange(len(ids))], ids[label[label < np.arange(len(ids))]]
        label = new


def _links_in_block(quantiser, least: float, radius: float):
    """For one block of searching and one of coded vectors: links counted by searching
    vector (b is null), and links (a, b) that join the same vectors as all links do."""

    def search(searching: pa.Table, coded: pa.Table) -> pa.Table:
        a = b = n = pa.array([], pa.int64())
        if searching.num_rows and coded.num_rows:
            q = np.array(searching["vector"].to_pylist(), np.float64)
            v = np.array(coded["vector"].to_pylist(), np.float64)
            center, units = coded["list"][0].as_py(), unit_rows(v)
            codes, error = quantiser.value.encode(units, np.full(len(v), center))
            near = quantiser.value.distances(unit_rows(q), center, codes) - error <= radius + SLACK
            row, column = np.nonzero(near)
            qi, vi = searching["node"].to_numpy()[row], coded["node"].to_numpy()[column]
            good = qi != vi
            good[good] = cosines(q, row[good], v, column[good]) >= least
            row, column, qi, vi = row[good], column[good], qi[good], vi[good]
            counts = np.bincount(row, coded["copies"].to_numpy()[column], len(q)).astype(np.int64)
            linked = counts > 0
            x, y = _stars(qi, vi)
            a = np.concatenate([searching["node"].to_numpy()[linked], x])
            b = pa.concat_arrays([pa.nulls(int(linked.sum()), pa.int64()), pa.array(y, pa.int64())])
            n = np.concatenate([counts[linked], np.zeros(len(x), np.int64)])
        return pa.table({"a": a, "b": b, "n": n})

    return search


def duplicate_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector: str = "embedding",
                      label: str = "label") -> DataFrame:
    """Per row of `vectors`: (id, n_links, component_id).

    Rows with equal labels are linked when the cosine of their vectors is at least `least`
    (above 0).  n_links counts the rows linked directly; component_id is the smallest id that
    links reach, itself included.  Vectors that are null, zero or not finite, and rows with a
    null label or id, are linked with nothing.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    takes_part = usable("vector") & F.col("label").isNotNull() & F.col("id").isNotNull()
    # Equal vectors of a label are one node, named by their smallest id.
    nodes = durable(spark, rows.where(takes_part).groupBy("label", "vector").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")))
    sample = sample_vectors(nodes)
    alone = lambda df: df.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if not len(sample):
        return alone(rows)
    n_lists = min(MOST_LISTS, max(1, nodes.count() // LIST_SIZE))
    quantiser = spark.sparkContext.broadcast(Quantiser.fit(sample, max(1, -(-len(sample) // n_lists))))
    radius = float(np.sqrt(2 - 2 * least))
    placed = durable(spark, nodes.withColumn("lists", _lists(quantiser, radius)("vector")).select(
        "label", "node", "copies", "vector", F.col("lists.own").alias("list"), "lists.probed"))
    searching = placed.select("label", "node", "vector", F.explode("probed").alias("list"))
    # Large lists, and many vectors that search one list, meet block by block.
    cut = lambda df, name: df.groupBy("label", "list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    blocks = durable(spark, cut(placed, "v_blocks").join(cut(searching, "q_blocks"), ["label", "list"]))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    key = ["label", "list", "q", "v"]
    # Both sides come from `placed`; the aliases tell their columns apart.
    left = searching.join(blocks, ["label", "list"]).withColumn("q", own("q_blocks")).withColumn("v", spread("v_blocks"))
    right = placed.join(blocks, ["label", "list"]).withColumn("v", own("v_blocks")).withColumn("q", spread("q_blocks"))
    found = durable(spark, left.select(*key, "node", "vector").groupBy(*key).cogroup(
        right.select(*[F.col(c).alias(c) for c in (*key, "node", "vector", "copies")]).groupBy(*key)).applyInArrow(
        _links_in_block(quantiser, least, radius), "a long, b long, n long"))
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("b is not null")).withColumnRenamed("id", "node")
    known = nodes.join(counts, "node", "left").join(groups, "node", "left").select(
        "label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    linked = rows.where(takes_part).join(known, ["label", "vector"]).select("id", "n_links", "component_id")
    return linked.union(alone(rows.where(~takes_part)))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return duplicate_vectors(read_table(spark, tables_dir, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
