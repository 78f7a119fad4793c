"""Cleans a document corpus and packs it for training, stage by stage.

Each stage takes the documents that the one before it kept.  Its result is written as
Parquet and read again, so a failed run loses no finished stage and no plan grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.llm.language import fit_languages, identify_language, resembles
from dinerflow.llm.minhash import near_duplicates
from dinerflow.llm.packing import pack_tokens
from dinerflow.llm.quality import quality_sample
from dinerflow.llm.secrets import redact_secrets
from dinerflow.plans.tables import durable, new_work_dir
from dinerflow.tables import read_table


def _keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is among `kept` (id)."""
    return docs.join(kept.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn by importance resampling towards those labelled as good."""
    return _keep(docs, quality_sample(docs, read_table(spark, sf_dir, "labels")).where("sampled"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus names, which becomes their `lang`.  Texts
    without letters go, and those that resemble no language that is named.  If none is, all
    texts with letters stay."""
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = durable(spark, identify_language(docs, model, lang="__lang", score="__score"))
    known = (F.col("__lang") != "und") & resembles(found, "__lang", "__score")
    return found.where(known).withColumn("lang", F.col("__lang")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return _keep(docs, near_duplicates(docs).where("id = component_id")).dropDuplicates(["doc_id"])


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def training_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The batches that the documents are trained in, with the tokens of their masked texts."""
    return pack_tokens(docs)


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("secrets", without_secrets),
    ("packing", training_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
