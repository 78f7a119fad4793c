"""Source mixtures: shares against a plain calculation, exact budgets, odd rows and reruns."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dinerflow.llm import mixing

DOCS = "doc_id long, text string, source string, size string"


def shares(sizes, most=3):
    """Targets by cutting and sharing again, one round after the other."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, target, open_ = sum(sizes.values()), {}, set(names)
    while open_:
        left = total - sum(target.values())
        level = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not above:
            return target | {s: weight[s] * level for s in open_}
        target |= {s: most * sizes[s] for s in above}
        open_ -= above
    return target


@pytest.mark.parametrize("piece", [50_000, 20])  # with small pieces, a source's order spans many of them
def test_sources_meet_their_targets_exactly(spark, monkeypatch, piece):
    monkeypatch.setattr(mixing, "PIECE", piece)
    rows = [(i, "word " * (i % 40), f"s{i % 3}" if i % 2 else "hot", "own") for i in range(600)]
    rows += [(1000, "a few words", None, None), (1001, None, "é", None), (1002, "", "", None), (1003, "x y\x0bz " * 30_000, "long", None),
             (1004, "same words", "twice", None), (1004, "same words", "twice", None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix_sources(docs).collect()
    source, sizes, taken, target = {r[0]: r[2] for r in rows}, defaultdict(int), defaultdict(int), {}
    for i, text, s, _ in rows:
        sizes[s] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert len(got) == len(rows)
    for r in got:
        s = source[r.id]
        assert r.source_size == sizes[s] and 0 <= r.taken <= 3 * r.size
        taken[s] += r.taken
        target[s] = r.target
    assert target == pytest.approx(shares(sizes))
    assert all(abs(taken[s] - t) <= 0.5 + 1e-6 for s, t in target.items())
    key = lambda rs: sorted((r.id, r.size, r.taken) for r in rs)
    assert key(got) == key(mixing.mix_sources(docs.repartition(7).orderBy(F.desc("doc_id"))).collect())
    copies = mixing.copies(mixing.mix_sources(docs)).groupBy("id").agg(F.sum("words").alias("w")).collect()
    assert sum(r.w for r in copies) == sum(taken.values())


def test_empty_and_wordless_tables(spark):
    assert mixing.mix_sources(spark.createDataFrame([], DOCS)).count() == 0
    silent = mixing.mix_sources(spark.createDataFrame([(1, None, "a", None), (2, " ", None, None)], DOCS)).collect()
    assert [(r.size, r.source_size, r.target, r.taken) for r in silent] == [(0, 0, 0.0, 0)] * 2


def test_only_column_functions_are_used(spark, sf0001):
    plan = mixing.document_mixture(spark, sf0001)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
