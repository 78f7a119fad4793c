"""Token counts of texts, and the histogram of document lengths that answers totals,
quantiles and truncated totals for every context limit."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinerflow.plans.tables import durable
from dinerflow.tables import read_table

# The published split pattern of byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK = 1024  # lengths whose suffix sums one task makes


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _tokens(spark: SparkSession, ranks_file: str, text: Column, kind: str, result: Callable) -> Column:
    """`result` of the token ids of whole texts, a column of type `kind`."""
    with open(ranks_file, "rb") as f:
        content = spark.sparkContext.broadcast(f.read())
    state: dict[str, tiktoken.Encoding] = {}

    @F.arrow_udf(kind)
    def tokens(text: pa.Array) -> pa.Array:
        if not state:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.value.splitlines())}
            state["encoding"] = tiktoken.Encoding("lengths", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        encode = state["encoding"].encode_ordinary
        return result(encode(t.as_py() or "") for t in text)

    # A deterministic function would be copied into filters on its result and run twice.
    return tokens.asNondeterministic()(text)


def token_count(spark: SparkSession, ranks_file: str, text: Column) -> Column:
    """The number of tokens of whole texts in the vocabulary of a rank file; null counts 0."""
    return _tokens(spark, ranks_file, text, "long", lambda ids: pa.array(map(len, ids), pa.int64()))


def token_ids(spark: SparkSession, ranks_file: str, text: Column) -> Column:
    """The tokens of whole texts in the vocabulary of a rank file; null has none."""
    return _tokens(spark, ranks_file, text, "array<int>", lambda ids: pa.array(
        (np.array(i, np.int32) for i in ids), pa.list_(pa.int32())))


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """Per distinct length, how many documents have it and what a limit of that many tokens
    would mean for all documents.

    (length, n_docs, docs_longer, tokens_kept, tokens_cut, share_whole): documents beyond
    the limit, tokens that truncation at the limit keeps and cuts, and the share of documents
    that stay whole, which gives the quantiles of the length.  Suffix sums run in blocks of lengths, so
    no task sees the whole histogram.  Rows with a null length are not counted.
    """
    spark = lengths.sparkSession
    cells = durable(spark, lengths.where(F.col(length).isNotNull()).groupBy(F.col(length).cast("long").alias("length")).agg(
        F.count("*").alias("n_docs")).withColumn("block", F.floor(F.col("length") / BLOCK)))
    blocks = cells.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("length")).alias("tokens"))
    beyond = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    after = blocks.select("block", F.coalesce(F.sum("docs").over(beyond), F.lit(0)).alias("docs_after"),
                          F.sum("docs").over(total).alias("docs_all"), F.sum("tokens").over(total).alias("tokens_all"),
                          F.coalesce(F.sum("tokens").over(beyond), F.lit(0)).alias("tokens_after"))
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    summed = lambda value, rest: F.coalesce(F.sum(value).over(longer), F.lit(0)) + F.col(rest)
    cut = F.col("tokens_longer") - F.col("docs_longer") * F.col("length")
    return (cells.join(after, "block")
            .withColumn("docs_longer", summed(F.col("n_docs"), "docs_after"))
            .withColumn("tokens_longer", summed(F.col("n_docs") * F.col("length"), "tokens_after"))
            .select("length", "n_docs", "docs_longer", (F.col("tokens_all") - cut).alias("tokens_kept"),
                    cut.alias("tokens_cut"), (1 - F.col("docs_longer") / F.col("docs_all")).alias("share_whole")))


def document_lengths(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """The length histogram of the documents in tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return length_histogram(docs.select(token_count(spark, ranks_file or default_ranks(), F.col("text")).alias("n_tokens")))
