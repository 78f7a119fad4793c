"""Vector operators against brute force."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from dinerflow.llm import nearest
from dinerflow.llm.embedding_dedup import duplicate_vectors
from dinerflow.llm.nearest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Groups of near copies, exact copies, and rows that take no part."""
    draw = np.random.default_rng(5)
    base = draw.normal(size=(400, 16))
    near = base[:100].repeat(3, 0) + draw.normal(scale=0.06, size=(300, 16))
    rows = [(i, v.astype(np.float32).tolist(), i % 3 if i < 400 else (i - 400) // 3 % 3)
            for i, v in enumerate(np.concatenate([base, near]))]
    rows += [(1000 + i, rows[7][1], rows[7][2]) for i in range(20)]
    rows += [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, rows[7][1], None),
             (2004, [None] * 16, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def usable(rows):
    return [r for r in rows if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]


def unit(rows):
    v = np.array([r.embedding for r in rows], np.float64)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def test_links_and_groups_are_those_of_all_pairs(vectors):
    rows = vectors.collect()
    part = [r for r in usable(rows) if r.label is not None]
    linked = unit(part) @ unit(part).T >= 0.98
    linked &= np.equal.outer([r.label for r in part], [r.label for r in part])
    label = np.array([r.vec_id for r in part])
    while (low := np.where(linked, label[None, :], 1 << 40).min(1)).tolist() != label.tolist():
        label = low
    np.fill_diagonal(linked, False)
    expected = {r.vec_id: (0, r.vec_id) for r in rows} | {
        r.vec_id: (int(n), int(c)) for r, n, c in zip(part, linked.sum(1), label)}
    assert {r.id: (r.n_links, r.component_id) for r in duplicate_vectors(vectors).collect()} == expected
    assert max(n for n, _ in expected.values()) >= 20


def test_neighbours_are_found_in_order_with_ties_to_the_smaller_id(vectors):
    rows = usable(vectors.collect())
    ids, v = np.array([r.vec_id for r in rows]), unit(rows)
    got = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 50 = 0 or vec_id = 7")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.id)
    hits = total = 0
    for q in ids[(ids % 50 == 0) | (ids == 7)]:
        score = np.round(v @ v[ids == q][0], 12)
        best = [i for i in ids[np.lexsort((ids, -score))] if i != q][:5]
        hits += len(set(best) & set(got[q]))
        total += 5
    assert got[7] == [1000, 1001, 1002, 1003, 1004]
    assert hits >= 0.9 * total


def test_neighbours_are_found_in_many_lists(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_SIZE", 50)
    draw = np.random.default_rng(6)
    v = draw.normal(size=(4000, 32))
    rows = spark.createDataFrame([(i, x.tolist(), 0) for i, x in enumerate(v)], SCHEMA)
    got = {(r.query_id, r.id) for r in nearest_vectors(rows, rows.where("vec_id % 10 = 0")).collect()}
    units = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = units[::10] @ units.T
    near[np.arange(400), np.arange(0, 4000, 10)] = -2
    best = {(q * 10, int(i)) for q, row in enumerate(np.argsort(-near, axis=1)[:, :5]) for i in row}
    assert len(got) == 2000 and len(got & best) >= 0.9 * len(best)


def test_many_queries_of_a_list_need_little_memory():
    draw = np.random.default_rng(8)
    rows = lambda n: pa.array(draw.normal(size=(n, 4)).tolist(), pa.list_(pa.float32()))
    queries = pa.table({"query": np.arange(30_000), "vector": rows(30_000)})
    vectors = pa.table({"node": np.arange(2000), "ids": [[i] for i in range(2000)], "vector": rows(2000)})
    tracemalloc.start()
    found = nearest._nearest_in_block(3)(queries, vectors)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows == 90_000 and peak < 200 << 20


def test_many_queries_of_a_list_are_answered_in_blocks(spark, vectors, monkeypatch):
    ask = lambda: sorted(map(tuple, nearest_vectors(vectors, vectors).collect()))
    whole = ask()
    monkeypatch.setattr(nearest, "QUERIES", 100)
    assert ask() == whole


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors(none, none).count() == 0 and duplicate_vectors(none).count() == 0
