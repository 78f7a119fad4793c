"""Approximate nearest neighbours with balanced posting lists.

Clusters of even size are learned from a sample.  Each vector lies in the list of its
nearest centroid and, near a boundary, in those of the next ones too.  A query finds its
centroids by walking a graph of neighbouring centroids in memory, and reads the lists
whose centroid is not much farther than the nearest.  How much farther is measured: some
queries are answered exactly first, and their neighbours' lists tell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinerflow.llm.vectors import BLOCK, SAMPLE, balanced_centers, cosines, sample_vectors, squared_distances, unit_rows, usable
from dinerflow.plans.tables import durable
from dinerflow.tables import read_table

LIST_SIZE = 1_000  # vectors of a list, about
MOST_LISTS = 4_096
EDGES = 16  # neighbours of a centroid in the graph
COPIES = 2  # lists that a vector near a boundary lies in, at most
BOUNDARY = 1.02  # a list that is at most this many times as far as the nearest gets a copy
QUERIES = 16 * BLOCK  # queries of a list that one task answers at a time, about
LEARNED = 10  # vectors that a list is learned from, at least
TRIALS = 100  # queries that are answered exactly, to measure how far the others must reach
FOUND = 0.97  # of their neighbours, the share that the measured reach finds
CELLS = 1_000_000  # distances between vectors and centroids that are held at a time


class CentroidGraph:
    """Centroids, each linked with its nearest ones."""

    def __init__(self, centers: np.ndarray):
        self.centers = centers
        between = squared_distances(centers, centers)
        order = np.argsort(between, axis=1, kind="stable")[:, :EDGES + 1]
        self.linked = np.zeros((len(centers), len(centers)), bool)
        np.put_along_axis(self.linked, order, True, axis=1)
        self.linked |= self.linked.T
        # Entries spread over the graph; from at least one in each part all can be reached.
        self.entries = np.unique(np.concatenate([np.arange(0, len(centers), EDGES), self._parts()]))

    def _parts(self) -> np.ndarray:
        """One centroid of each connected part of the graph."""
        left, out = np.ones(len(self.centers), bool), []
        while left.any():
            part = np.zeros(len(left), bool)
            part[left.argmax()] = True
            out.append(int(left.argmax()))
            while (grown := part | self.linked[part].any(0)).sum() > part.sum():
                part = grown
            left &= ~part
        return np.array(out)

    def search(self, points: np.ndarray, reach: float) -> np.ndarray:
        """Distances of the centroids found for each point; infinite where not visited.

        The walk starts at the entries and goes on from every centroid that is within
        `reach` times the distance of the nearest one found.
        """
        found = np.full((len(points), len(self.centers)), np.inf)
        found[:, self.entries] = np.sqrt(squared_distances(points, self.centers[self.entries]))
        done = np.zeros(found.shape, bool)
        while True:
            open_ = (found <= reach * found.min(1, keepdims=True)) & ~done
            if not open_.any():
                return found
            done |= open_
            beside = open_.astype(np.float32) @ self.linked.astype(np.float32) > 0
            row, center = np.nonzero(beside & np.isinf(found))
            found[row, center] = np.sqrt(((points[row] - self.centers[center]) ** 2).sum(1))


def _lists(graph, reach: float, most: int | None):
    """Column function: the lists of a vector, nearest first."""

    @F.arrow_udf("array<int>")
    def lists(vector: pa.Array) -> pa.Array:
        out = []
        step = max(1, min(BLOCK, CELLS // len(graph.value.centers)))
        for at in range(0, len(vector), step):
            points = unit_rows(np.array(vector[at:at + step].to_pylist(), np.float64))
            far = graph.value.search(points, reach)
            for row in far:
                near = np.flatnonzero(row <= reach * row.min())
                out.append(near[np.argsort(row[near], kind="stable")][:most].tolist())
        return pa.array(out, pa.list_(pa.int32()))

    return lists


def _nearest_in_block(k: int):
    """For the queries and vectors of one block: the k nearest vectors of each query, with
    every tie for the last place that a smaller id could win."""
    schema = pa.schema([("query", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())])

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        v = np.array(vectors["vector"].to_pylist(), np.float64)
        found = [schema.empty_table()]
        for at in range(0, queries.num_rows if len(v) else 0, BLOCK):
            part = queries.slice(at, BLOCK)
            q = np.array(part["vector"].to_pylist(), np.float64)
            near = unit_rows(q) @ unit_rows(v).T
            last = np.partition(near, -k, axis=1)[:, -k] if len(v) > k else near.min(1)
            row, column = np.nonzero(near >= last[:, None] - 1e-9)
            score = cosines(q, row, v, column)
            ids = vectors["node"].to_numpy()[column]
            order = np.lexsort((ids, -score, row))
            row, column, score = row[order], column[order], score[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            best = rank < k
            found.append(pa.table({"query": part["query"].take(row[best]), "ids": vectors["ids"].take(column[best]),
                                   "score": score[best]}, schema=schema))
        return pa.concat_tables(found)

    return search


def _exact_neighbours(trials: np.ndarray, ids: np.ndarray, k: int):
    """For some queries: the k nearest nodes of each batch, without the queries themselves."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                node = part["node"].to_numpy()
                near = trials @ unit_rows(np.array(part["vector"].to_pylist(), np.float64)).T
                near[ids[:, None] == node] = -2
                best = np.argsort(-near, axis=1, kind="stable")[:, :k]
                yield pa.RecordBatch.from_pydict({
                    "trial": np.repeat(np.arange(len(trials)), best.shape[1]), "node": node[best.ravel()],
                    "score": np.take_along_axis(near, best, 1).ravel()})

    return search


def measured_reach(nodes: DataFrame, posted: DataFrame, queries: DataFrame, graph: CentroidGraph, k: int) -> float:
    """How many times as far as its nearest centroid a query must look, so that the lists within
    hold a share FOUND of the nearest neighbours.

    TRIALS queries, chosen by hash, are compared with all vectors.
    """
    some = queries.orderBy(F.xxhash64("query")).limit(TRIALS).collect()
    if not some:
        return 1.0
    trials = unit_rows(np.array([r["vector"] for r in some], np.float64))
    exact = nodes.select("node", "vector").mapInArrow(
        _exact_neighbours(trials, np.array([r["query"] for r in some]), k), "trial long, node long, score double")
    rank = F.row_number().over(Window.partitionBy("trial").orderBy(F.desc("score"), "node"))
    best = exact.where("score > -2").withColumn("rank", rank).where(F.col("rank") <= k)
    far = np.sqrt(squared_distances(trials, graph.centers))
    far /= np.maximum(far.min(1, keepdims=True), 1e-12)
    needed: dict[tuple[int, int], float] = {}
    for r in best.join(posted.select("node", "list"), "node").select("trial", "node", "list").collect():
        key = r["trial"], r["node"]
        needed[key] = min(needed.get(key, np.inf), far[r["trial"], r["list"]])
    return float(np.quantile(list(needed.values()), FOUND, method="higher")) * (1 + 1e-9) if needed else 1.0


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                    vector: str = "embedding", reach: float | None = None) -> DataFrame:
    """Per row of `queries`, its `k` nearest rows of `vectors` by cosine: (query_id, rank, id, score).

    Both have an id and a vector.  A row is never its own neighbour; ties go to the smaller
    id; with fewer than k others, all that were found are returned.  Vectors that are null,
    zero or not finite take no part, and neither do rows without an id.  Rows that repeat an
    id and its vector count once.  `reach` sets how many times as far as the nearest centroid a
    query looks, instead of measuring it.
    """
    spark = vectors.sparkSession
    clean = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector).alias("vector")).where(
        usable("vector") & F.col("id").isNotNull()).distinct()
    # Of equal vectors, the k + 1 smallest ids are all that any query can need.
    first = Window.partitionBy("vector").orderBy("id")
    nodes = durable(spark, clean(vectors).withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
                    .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"), F.min("id").alias("node")))
    n_lists = min(MOST_LISTS, max(1, nodes.count() // LIST_SIZE))
    sample = sample_vectors(nodes, most=max(SAMPLE, LEARNED * n_lists))
    schema = "query_id long, rank int, id long, score double"
    if not len(sample):
        return spark.createDataFrame([], schema)
    centroids = CentroidGraph(balanced_centers(sample, max(1, -(-len(sample) // n_lists))))
    graph = spark.sparkContext.broadcast(centroids)
    posted = durable(spark, nodes.withColumn("list", F.explode(_lists(graph, BOUNDARY, COPIES)("vector"))))
    asked = clean(queries).withColumnRenamed("id", "query")
    reach = reach or measured_reach(nodes, posted, asked, centroids, k)
    asked = durable(spark, asked.withColumn("lists", _lists(graph, reach, None)("vector")))
    asked = asked.select("query", "vector", F.explode("lists").alias("list"))
    # Large lists, and many queries that read one list, meet block by block.
    cut = lambda df, size, name: df.groupBy("list").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    blocks = durable(spark, cut(posted, BLOCK, "v_blocks").join(cut(asked, QUERIES, "q_blocks"), "list"))
    own = lambda node, n: F.pmod(F.xxhash64(node), F.col(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    posted = posted.join(F.broadcast(blocks), "list").withColumn("v", own("node", "v_blocks")).withColumn("q", spread("q_blocks"))
    asked = asked.join(F.broadcast(blocks), "list").withColumn("q", own("query", "q_blocks")).withColumn("v", spread("v_blocks"))
    key = ["list", "q", "v"]
    found = asked.select(*key, "query", "vector").groupBy(*key).cogroup(
        posted.select(*key, "node", "ids", "vector").groupBy(*key)).applyInArrow(
        _nearest_in_block(k + 1), "query long, ids array<long>, score double")
    single = found.select("query", "score", F.explode("ids").alias("id")).where("id != query").distinct()
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return single.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("query").alias("query_id"), "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).withColumnRenamed("id", "vec_id")
