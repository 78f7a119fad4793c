"""Batches of documents for training, with as little padding as possible.

Documents are padded to the upper boundary of their length bucket.  Dynamic programming
over the histogram of all lengths finds the boundaries with the least padding in total;
inside each bucket, batches take as many sequences as fit a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinerflow.llm.lengths import default_ranks, token_count, token_ids
from dinerflow.plans.tables import durable
from dinerflow.tables import read_table

CONTEXT = 2048  # tokens of a sequence at most; longer documents fill several
BUDGET = 65_536  # tokens of a batch, padding included
BUCKETS = 16
ROWS = 100_000  # sequences that a task numbers at a time, about


def bucket_boundaries(counts: np.ndarray, buckets: int) -> list[int]:
    """Upper boundaries of at most `buckets` length ranges that need the least padding.

    counts[n] is the number of sequences of length n.  The last boundary is the largest
    length that occurs; without sequences there is none.
    """
    used = np.flatnonzero(counts)
    if not len(used):
        return []
    number = np.concatenate([[0], np.cumsum(counts[used], dtype=float)])
    # cost[j]: padded tokens of the shortest j lengths in the buckets so far.
    cost = np.where(np.arange(len(used) + 1) == 0, 0, np.inf)
    chosen = []
    for _ in range(min(buckets, len(used))):
        best, origin = cost.copy(), np.arange(len(used) + 1)
        for j in range(1, len(used) + 1):
            all_costs = cost[:j] + (number[j] - number[:j]) * used[j - 1]
            i = int(all_costs.argmin())
            if all_costs[i] < best[j]:
                best[j], origin[j] = all_costs[i], i
        chosen.append(origin)
        cost = best
    out, j = [], len(used)
    for origin in reversed(chosen):
        if origin[j] != j:
            out.append(int(used[j - 1]))
            j = int(origin[j])
    return out[::-1]


def pack(lengths: DataFrame, id_col: str = "doc_id", length: str = "n_tokens", context: int = CONTEXT,
         budget: int = BUDGET, buckets: int = BUCKETS) -> DataFrame:
    """Per sequence: (id, part, start, n_tokens, padded, batch, place).

    A document of up to `context` tokens is one sequence; a longer one is cut into several,
    which together hold all its tokens from `start` on.  `padded` is the bucket's boundary,
    `batch` the name of the batch and `place` the position in it, from 0.  A batch holds at most
    `budget` tokens with padding (one sequence if the budget is smaller than that).
    Documents without tokens or with a null length have no sequence.
    """
    spark = lengths.sparkSession
    docs = lengths.select(F.col(id_col).alias("id"), F.col(length).cast("long").alias("n")).where("n > 0")
    parts = docs.select("id", "n", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / context))).alias("part"))
    start = F.col("part") * context
    sequences = durable(spark, parts.select("id", "part", start.alias("start"),
                                            F.least(F.col("n") - start, F.lit(context)).cast("int").alias("n_tokens")))
    counts = np.zeros(context + 1)
    for row in sequences.groupBy("n_tokens").count().collect():  # a row for each length up to `context`
        counts[row["n_tokens"]] = row["count"]
    bounds = bucket_boundaries(counts, buckets) or [context]
    padded = F.lit(bounds[-1])
    for bound in reversed(bounds[:-1]):
        padded = F.when(F.col("n_tokens") <= bound, F.lit(bound)).otherwise(padded)
    # Sequences are numbered through each bucket: within groups of bounded size, and from
    # where the groups before end.
    groups = max(1, int(counts.sum() // ROWS))
    group = ["padded", "group"]
    placed = sequences.withColumn("padded", padded).withColumn("group", F.pmod(F.xxhash64("id", "part"), F.lit(groups)))
    before = Window.partitionBy("padded").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*group).count().select(*group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy(*group).orderBy("id", "part", "n_tokens")) - 1
    per_batch = F.greatest(F.floor(F.lit(budget) / F.col("padded")), F.lit(1))
    return (placed.withColumn("number", number).join(offsets, group)
            .withColumn("number", F.col("number") + F.col("offset"))
            .select("id", "part", "start", "n_tokens", "padded",
                    F.concat_ws("-", F.col("padded"), F.floor(F.col("number") / per_batch)).alias("batch"),
                    (F.col("number") % per_batch).cast("int").alias("place")))


def pack_documents(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Pack `docs` (doc_id, text) by their length in tokens."""
    count = token_count(docs.sparkSession, ranks_file or default_ranks(), F.col("text"))
    return pack(docs.select("doc_id", count.alias("n_tokens"))).withColumnRenamed("id", "doc_id")


def pack_tokens(docs: DataFrame, ranks_file: str | None = None, context: int = CONTEXT) -> DataFrame:
    """Pack `docs` (doc_id, text) as `pack_documents` does, with the tokens of each sequence (`ids`)."""
    spark = docs.sparkSession
    ids = token_ids(spark, ranks_file or default_ranks(), F.col("text"))
    # Rows have numbers of their own, which hold because the rows are written down.
    rows = durable(spark, docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", ids.alias("ids")))
    packed = pack(rows.select("row", F.size("ids").alias("n_tokens")), id_col="row", context=context)
    starts = F.sequence(F.lit(0), F.floor((F.size("ids") - 1) / context).cast("int"))
    cut = rows.where(F.size("ids") > 0).select("row", "doc_id", F.posexplode(
        F.transform(starts, lambda k: F.slice("ids", k * context + 1, F.lit(context)))).alias("part", "ids"))
    return packed.withColumnRenamed("id", "row").join(cut.withColumn("part", F.col("part").cast("long")), ["row", "part"]).select(
        "doc_id", "part", "start", "n_tokens", "padded", "batch", "place", "ids")


def document_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training batches of all documents."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
