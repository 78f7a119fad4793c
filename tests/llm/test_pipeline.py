"""The stages of the corpus pipeline, one after the other, on small and odd tables."""

import base64
import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from dinerflow.llm.lengths import default_ranks
from dinerflow.llm.minhash import near_duplicates
from dinerflow.llm.secrets import find_secrets
from dinerflow.plans.tables import durable
from dinerflow.tables import read_table

# Columns that operators use themselves; documents may bring their own.
CLASHING = ["id", "size", "component_id", "sampled", "lang_pred", "lang_score", "secrets", "n_tokens"]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_stages_keep_columns_and_take_effect(spark, request, which):
    folder = request.getfixturevalue(which)
    docs = read_table(spark, folder, "documents").withColumns({c: F.lit("own") for c in CLASHING})
    for name, stage in STAGES[:-1]:
        kept = durable(spark, stage(spark, docs, folder))
        assert [(f.name, f.dataType) for f in kept.schema] == [(f.name, f.dataType) for f in docs.schema], name
        assert 0 < kept.count() <= docs.count(), name
        assert not kept.select("doc_id").exceptAll(docs.select("doc_id")).count(), name
        if name == "near duplicates":
            assert not near_duplicates(kept).where("id != component_id").count()
        docs = kept
    assert not find_secrets(docs).where(F.exists("secrets", lambda s: s["kind"].isin("access", "hex"))).count()
    batches = STAGES[-1][1](spark, docs, folder)
    packed = {r.doc_id for r in batches.select("doc_id").distinct().collect()}
    assert packed == {r.doc_id for r in docs.where("length(text) > 0").select("doc_id").collect()}


def test_batches_hold_the_tokens_of_the_masked_texts(spark, sf0001):
    # The access key is made up for this test.
    texts = ["the key AKIA" + "A1B2C3D4E5F6G7H8 is set", "many words " * 3000, None, ""]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    masked = dict(STAGES)["secrets"](spark, docs, sf0001)
    with open(default_ranks(), "rb") as f:
        words = {int(n): base64.b64decode(token) for token, n in map(bytes.split, f)}
    held = {}
    for r in dict(STAGES)["packing"](spark, masked, sf0001).orderBy("doc_id", "part").collect():
        assert len(r.ids) == r.n_tokens and r.start == sum(map(len, held.get(r.doc_id, [])))
        held.setdefault(r.doc_id, []).append(r.ids)
    got = {i: b"".join(words[n] for ids in parts for n in ids).decode() for i, parts in held.items()}
    assert got == {0: "the key [secret] is set", 1: texts[1]} and len(held[1]) > 1


def test_an_empty_corpus_passes_every_stage(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").limit(0)
    for name, stage in STAGES:
        docs = durable(spark, stage(spark, docs, sf0001))
        assert docs.count() == 0, name


def test_letter_noise_goes_and_clean_texts_stay(spark, sf0001):
    # The noise is random and made up for this test.
    draw = random.Random(3)
    docs = read_table(spark, sf0001, "documents")
    noise = [(10**6 + i, " ".join("".join(draw.choices("qxzjkvwpbf", k=7)) for _ in range(60))) for i in range(20)]
    mixed = docs.unionByName(spark.createDataFrame(noise, "doc_id long, text string"), allowMissingColumns=True)
    kept = {r.doc_id for r in dict(STAGES)["language"](spark, mixed, sf0001).select("doc_id").collect()}
    clean = {r.doc_id for r in docs.where("lang is not null").select("doc_id").collect()}
    assert not kept & {i for i, _ in noise} and len(clean - kept) <= 0.01 * len(clean)
    unlabelled = dict(STAGES)["language"](spark, mixed.withColumn("lang", F.lit(None).cast("string")), sf0001)
    assert unlabelled.count() == mixed.where(F.col("text").rlike("[A-Za-z]")).count()
