"""Spelling variants against all pairs of words.  All words are made up for the tests."""

import random
from collections import Counter

import pytest

from dinerflow.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def all_pairs(words, least_n=2):
    n = {w: c for w, c in Counter(w for w in words if w).items() if c >= least_n}
    near = {a: [b for b in n if one_edit(a, b)] for a in n}
    best = {a: min(bs, key=lambda b: (-n[b], b)) for a, bs in near.items() if bs}
    form = {a: b for a, b in best.items() if n[b] >= 10 * n[a]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("cell", [100_000, 300])  # small cells: words meet across them, and in several blocks
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    draw = random.Random(5)
    words = []
    for _ in range(60):
        word = "".join(draw.choices("abcé", k=draw.randrange(5, 9)))
        for w in (word, word[1:], word[:3] + "d" + word[3:], word[:-1] + "ö", "".join(draw.sample(word, len(word)))):
            words += [w] * draw.choice([1, 2, 3, 30, 400])
    chain = [("aaaaaaaa", 2), ("aaaaaaab", 20), ("aaaaaabb", 200), ("aaaaabbb", 2000)]
    words += [w for w, k in chain for _ in range(k)] + ["x" * 30_000] * 2 + ["x" * 30_001] * 20 + ["日本語", "日本"] * 2 + [None, ""] * 3
    got = spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert {tuple(r) for r in got} == all_pairs(words) and len({r.word for r in got}) == len(got)
    roots = {r.word: r.root for r in got}
    assert roots["aaaaaaaa"] == "aaaaabbb" and roots["x" * 30_000] == "x" * 30_001


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Straße-ÀÉÎabcd TESTINGS x日testings", "own"), (2, None, None), (3, "", None)],
                                 "doc_id long, text string, word string")
    assert sorted(r.word for r in spelling.word_runs(docs).collect()) == ["testings", "testings", "ÀÉÎabcd"]
    assert spelling.text_variants(docs).collect() == [("testings", None, "testings", 2, 0, None)]
    assert spelling.text_variants(docs.limit(0)).count() == 0
