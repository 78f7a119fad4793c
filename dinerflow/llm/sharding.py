"""Shards of bounded size by extendible hashing.

A directory maps prefixes of a key's hash to shards.  It starts with one shard; only a
shard that exceeds the byte limit is split, on the next bit of the hash, until each fits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.operators.joins import fits_broadcast
from dinerflow.plans.tables import durable
from dinerflow.tables import read_table

LIMIT = 8 << 20
STEP = 8  # bits that a round looks at together
KEY_BITS = 64


def _prefix(bits: int):
    """The first `bits` of the 128-bit hash, as text of 0 and 1."""
    return F.substring("code", 1, bits)


def shard_directory(rows: DataFrame, limit: int) -> DataFrame:
    """(prefix, bytes): shards of `rows` (code, n_bytes) that each fit `limit`.

    A round counts bytes by the next bits of the rows in shards that are still too large,
    then keeps the shortest prefixes that fit.  Rows with equal codes can't be parted.
    """
    spark = rows.sparkSession
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    if total <= limit:
        return spark.createDataFrame([("", total)], "prefix string, bytes long")
    found, left, depth = [], rows, 0
    while True:
        last = depth + STEP >= 2 * KEY_BITS
        cells = durable(spark, left.groupBy(_prefix(depth + STEP).alias("cell")).agg(F.sum("n_bytes").alias("bytes")))
        # A row of bytes for each prefix between this round's first and last bit.
        levels = cells.select("bytes", F.explode(F.sequence(F.lit(depth + 1), F.lit(depth + STEP))).alias("bits"), "cell").groupBy(
            F.expr("substring(cell, 1, bits)").alias("prefix"), "bits").agg(F.sum("bytes").alias("bytes"))
        levels = durable(spark, levels)
        above = levels.where(F.col("bytes") > limit).select(F.col("prefix").alias("parent"))
        split = F.expr("substring(prefix, 1, bits - 1)")
        children = levels.withColumn("parent", split)
        open_parent = children.join(above, "parent", "left_semi").unionByName(children.where(F.col("bits") == depth + 1))
        fits = F.col("bytes") <= limit
        found.append(open_parent.where(fits | F.lit(last) & (F.col("bits") == depth + STEP)).select("prefix", "bytes").distinct())
        large = levels.where((F.col("bits") == depth + STEP) & ~fits).select("prefix")
        if last or not large.limit(1).count():
            return durable(spark, reduce(DataFrame.union, found))
        depth += STEP
        left = durable(spark, left.join(large.withColumnRenamed("prefix", "cell"), _prefix(depth) == F.col("cell"), "left_semi"))


def shard_rows(rows: DataFrame, key: str, n_bytes: str, limit: int = LIMIT) -> DataFrame:
    """The rows, whole, with the `shard` that each belongs to, a prefix of its key's hash in
    bits, and that shard's size, `shard_bytes`.

    Rows of one key lie together as long as the key fits a shard; the rows of a larger key
    are parted by a hash of their number.  Only a single row above the limit is a shard that
    exceeds it.  Null keys are a key of their own, null sizes count 0.  Columns of `rows`
    that are named shard or shard_bytes are replaced.
    """
    spark = rows.sparkSession
    bits = lambda h: F.lpad(F.bin(h), KEY_BITS, "0")
    kept = [c for c in rows.columns if c.lower() not in ("shard", "shard_bytes")]
    # The row numbers hold from here on, because the rows are written down.
    own = durable(spark, rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("whole"), F.col(key).alias("key"),
                                     F.coalesce(F.col(n_bytes).cast("long"), F.lit(0)).alias("n_bytes"),
                                     F.monotonically_increasing_id().alias("row")))
    code = F.concat(bits(F.xxhash64("key")), bits(F.xxhash64("row")))
    directory = shard_directory(own.select(code.alias("code"), "n_bytes"), limit)
    depths = [r[0] for r in directory.select(F.length("prefix")).distinct().collect()]  # 128 at most
    # Each code has one prefix in the directory: of the possible ones, the join finds it.  A
    # directory that fits is broadcast, so that whole rows stay where they are.
    tried = lambda coded: coded.withColumn("bits", F.explode(F.array(*[F.lit(d) for d in sorted(depths)]))).withColumn(
        "prefix", F.expr("substring(code, 1, bits)"))
    coded = own.withColumn("code", code)
    if fits_broadcast(directory):
        placed = tried(coded).join(F.broadcast(directory), "prefix")
    else:
        found = tried(coded.select("row", "code")).join(directory, "prefix").select("row", "prefix", "bytes")
        placed = own.join(found, "row")
    return placed.select("whole.*", F.col("prefix").alias("shard"), F.col("bytes").alias("shard_bytes"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, by the bytes of its text."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text").cast("long"), F.lit(0)).alias("n_bytes"))
    return shard_rows(docs, "doc_id", "n_bytes")
