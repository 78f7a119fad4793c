"""Mixtures of sources with given shares.

Every document has a random key from a hash, so a source in the order of its keys is
shuffled.  A running total of words in this order tells where the source's budget ends: the
documents before that point are taken, and the one across it in part.  A budget above the
source's size repeats the whole source first.  Only column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.operators.running import total_before
from dinerflow.plans.tables import durable
from dinerflow.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST = 3  # times that a document is repeated, at most
PIECE = 50_000  # documents of a source that one task orders at a time, about


def word_count(text: str) -> Column:
    """Words of a text: runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def alternating_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """`sources` with `weight`: the given weights in turn, by the sources' order (null last)."""
    ranged = durable(sources.sparkSession, sources.repartitionByRange("unnamed", "source").withColumn(
        "range", F.spark_partition_id()))
    placed = total_before(ranged, {"place": F.lit(1)}, [], F.col("range"), ["unnamed", "source"]).drop("range")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return placed.withColumn("weight", F.get(cycle, (F.col("place") % len(weights)).cast("int"))).drop("place")


def share_out(sources: DataFrame, most: float = MOST) -> DataFrame:
    """`sources` (source_size, weight) with `target`: their sizes' sum, shared by weight.

    No target exceeds `most` times the source's size; what is cut there is shared by weight
    among the others, until none is above.  One aggregation of the sources is made for each
    such round.
    """
    limit = F.col("source_size") * F.lit(float(most))
    words, weight = sources.agg(F.sum("source_size").cast("double"), F.sum("weight")).first()
    level, full = (words / weight if weight else 0.0), -1
    while weight:
        capped = limit <= F.col("weight") * F.lit(level)
        n, held, left = sources.agg(
            F.count(F.when(capped, 1)), F.coalesce(F.sum(F.when(capped, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~capped, F.col("weight"))), F.lit(0.0))).first()
        if n == full or not left:
            break
        full, level = n, (words - held) / left
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def mix_sources(docs: DataFrame, weigh=alternating_weights, most: float = MOST, id_col: str = "doc_id",
                text: str = "text", source: str = "source", seed: int = 7) -> DataFrame:
    """Per row of `docs`: (id, size, source_size, target, taken), in words.

    `weigh` adds a `weight` to a table of sources (source, unnamed: whether it is null,
    source_size).  `taken` is what the mixture takes of the document, repeats counted: whole
    epochs, and in the last one a part at most.  The taken words of a source add up to its
    target, rounded.  Documents without words give nothing.  Rows that agree in id and text
    are interchangeable; otherwise reruns take the same of each.
    """
    spark = docs.sparkSession
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text))
    sized = durable(spark, docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(source), F.lit("")).alias("source"), F.col(source).isNull().alias("unnamed"),
        word_count(text).alias("size"), key.alias("key")))
    # Pieces are ranges of the random key, so they are even, also in a very large source.
    bits = min(30, max(0, (sized.count() // PIECE).bit_length()))
    pieces = sized.withColumn("piece", F.shiftright("key", 64 - bits) if bits else F.lit(0).cast("long"))
    sums = durable(spark, pieces.groupBy("source", "unnamed", "piece").agg(F.sum("size").alias("words")))
    sources = durable(spark, weigh(sums.groupBy("source", "unnamed").agg(F.sum("words").alias("source_size"))))
    placed = total_before(pieces, {"before": F.col("size")}, ["source", "unnamed"], F.col("piece"), ["key", "id", "size"])
    # Targets travel with the pieces, so no join gathers a source.
    targets = sums.select("source", "unnamed", "piece").join(share_out(sources, most), ["source", "unnamed"])
    budget = F.round("target").cast("long")
    epochs = F.coalesce(F.floor(budget / F.nullif("source_size", F.lit(0))), F.lit(0)).cast("long")
    rest = budget - epochs * F.col("source_size") - F.col("before")
    return placed.join(targets, ["source", "unnamed", "piece"]).select(
        "id", "size", "source_size", "target",
        (epochs * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))).alias("taken"))


def copies(mixed: DataFrame) -> DataFrame:
    """One row for each time that the mixture reads a document: `mixed` with `epoch`, from 0,
    and `words`, how many of its first words are read then."""
    epochs = F.explode(F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size")).cast("int")))
    return mixed.where("taken > 0").withColumn("epoch", epochs).withColumn(
        "words", F.least(F.col("size"), F.col("taken") - F.col("epoch") * F.col("size")))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mixture of all sources takes."""
    return mix_sources(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
