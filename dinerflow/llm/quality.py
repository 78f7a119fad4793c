"""Quality selection by importance resampling.

Two generative models over hashed n-grams (single words and pairs, punctuation apart) are
counted: one of texts known to be good, one of all texts.  The log-ratio of a text's
probabilities is its importance weight; texts are drawn without replacement in proportion
to their weights by keeping the largest sums of weight and Gumbel noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.llm.words import ODD, mix, text_batches, word_hashes
from dinerflow.plans.tables import durable
from dinerflow.tables import read_table

BUCKETS = 10_000  # hashed n-grams
TARGET_SAMPLE = 20_000  # good texts that the target model is counted from, at most (by expectation)
BINS = 4096


def ngram_buckets(texts: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of every word and every pair of adjacent words, index of its text).

    A word and its repetition are the same pair whatever the word, so that texts of
    repeated words stand out.
    """
    words, owner, _ = word_hashes(texts, signs_apart=True)
    together = owner[1:] == owner[:-1]
    pairs = np.where(words[1:] == words[:-1], ODD, mix(words[:-1] * ODD + words[1:]))[together]
    return (np.concatenate([words, pairs]) % np.uint64(buckets)).astype(np.int64), np.concatenate(
        [owner, owner[1:][together]])


def count_ngrams(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each n-gram bucket occurs in the column `text`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_batches(batch["text"].to_pylist()):
                total += np.bincount(ngram_buckets(part, buckets)[0], minlength=buckets)
        yield pa.RecordBatch.from_pydict({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(buckets)
    rows = texts.select("text").where("text is not null").mapInArrow(count, "bucket long, n long")
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def importance_weights(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log-ratio of an n-gram's probability in the target and in the raw model."""
    return np.log((target + 1) / (target + 1).sum()) - np.log((raw + 1) / (raw + 1).sum())


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The exact k-th largest value of a column without nulls or infinities.

    Counts by equal ranges narrow the place of the value until one range holds few enough
    rows to look at, so no sort over all rows is needed.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    inside = rows.select(F.col(column).alias("v"))
    while low < high:
        step = (high - low) / BINS
        place = F.least(F.floor((F.col("v") - F.lit(low)) / F.lit(step)), F.lit(BINS - 1)) if step else F.lit(0)
        ranges = inside.where(F.col("v").between(low, high)).groupBy(place.alias("bin")).agg(
            F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).orderBy(F.desc("bin")).collect()
        for r in ranges:
            if r["n"] >= k:
                break
            k -= r["n"]
        low, high = r["low"], r["high"]
        if r["n"] <= BINS:
            values = inside.where(F.col("v").between(low, high)).collect()
            return sorted((v[0] for v in values), reverse=True)[k - 1]
    return low


def weigh(docs: DataFrame, good: DataFrame, id_col: str = "doc_id", text: str = "text",
          buckets: int = BUCKETS, sample: int = TARGET_SAMPLE) -> DataFrame:
    """Per row of `docs`: (id, log_weight), the importance weight of its whole text.

    `good` (column `text`) shows what good texts are like; about `sample` of them are
    counted.  The raw model counts all of `docs`.  Texts that are null or hold no word have
    a null weight.
    """
    spark = docs.sparkSession
    known = good.select("text").where("text is not null")
    part = min(1.0, sample / max(1, known.count()))
    drawn = known.where(F.xxhash64("text").bitwiseAND(F.lit(2**30 - 1)) < F.lit(int(part * 2**30)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    weights = spark.sparkContext.broadcast(importance_weights(count_ngrams(drawn, buckets), count_ngrams(rows, buckets)))

    @F.arrow_udf("double")
    def log_weight(text: pa.Array) -> pa.Array:
        out = []
        for part in text_batches([t or "" for t in text.to_pylist()]):
            found, owner = ngram_buckets(part, buckets)
            sums = np.bincount(owner, weights.value[found], len(part))
            out.append(pa.array(sums, pa.float64(), mask=np.bincount(owner, minlength=len(part)) == 0))
        return pa.concat_arrays(out)

    return durable(spark, rows.select("id", log_weight("text").alias("log_weight")))


def resample(weighed: DataFrame, k: int) -> DataFrame:
    """`weighed` (id, log_weight) with column `sampled`: a draw of `k` rows without
    replacement, in proportion to their weights.

    The rows with the k largest sums of log-weight and Gumbel noise are drawn.  The noise
    depends on the id alone, so a rerun draws the same rows; rows that repeat an id and its
    weight are drawn together.  Rows without a weight are never drawn.
    """
    uniform = (F.xxhash64("id", F.lit("gumbel")).bitwiseAND(F.lit(2**52 - 1)) + F.lit(0.5)) / F.lit(2.0**52)
    keyed = weighed.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform)))
    usable = keyed.where("key is not null")
    k = min(k, usable.count())
    least = kth_largest(usable, "key", k) if k else float("inf")
    return keyed.withColumn("sampled", F.coalesce(F.col("key") >= F.lit(least), F.lit(False))).drop("key")


def good_count(weighed: DataFrame, labels: DataFrame) -> int:
    """How many rows of `weighed` look good: those above the log-weight that parts the
    labelled good rows (`id`, `quality` 1) from the others (0) with the fewest errors."""
    place = F.round(F.least(F.greatest("log_weight", F.lit(-100)), F.lit(100))).cast("int")
    seen = weighed.where("log_weight is not null").join(labels, "id").groupBy(place.alias("place")).agg(
        F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")).collect()
    good, bad = np.zeros(202), np.zeros(202)
    for row in seen:
        good[row["place"] + 100], bad[row["place"] + 100] = row["good"], row["bad"]
    # Errors of a cut below each place; the middle one of the best.
    errors = np.cumsum(good) - good + bad.sum() - (np.cumsum(bad) - bad)
    best = np.flatnonzero(errors == errors.min())
    cut = best[len(best) // 2] - 100.5 if best[0] > 0 else float("-inf")
    return weighed.where(F.col("log_weight") >= F.lit(float(cut))).count()


def quality_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(id, log_weight, sampled): `docs` resampled towards those labelled as good.

    As many rows are drawn as look good.  Rows without a label or an id teach nothing; if
    an id has several labels, the lowest counts.  Without labels every text is drawn.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.min("quality").alias("quality"))
    good = docs.select(F.col("doc_id").alias("id"), "text").join(known.where("quality = 1"), "id", "left_semi")
    weighed = weigh(docs, good)
    return resample(weighed, good_count(weighed, known))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its importance weight and whether it is in the sample."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return quality_sample(docs, labels).withColumnRenamed("id", "doc_id")
