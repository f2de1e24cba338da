"""Searches over vectors against plain loops, with few numbers per shard so that several shards meet every query."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrank.llm import nearest, shards
from panelrank.llm.hard_negatives import hard_negatives

ODD = [(None, [1.0] * 4, 1), (900, None, 1), (901, [1.0, None, 1.0, 1.0], 1), (902, [float("nan")] * 4, 1), (903, [], 1), (904, [2.0], 1),
       (905, [float("inf")] * 4, 2)]


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(shards, "SHARD_VALUES", 200)


def rows_of(spark, vectors, labels):
    rows = [(i, v, labels[i], "x", 0) for i, v in vectors.items()] + [(*r, "x", 0) for r in ODD]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, shard string, id int")


def test_best_per_row_breaks_ties_by_column():
    scores = np.array([[1.0, 3, 3, 3, -np.inf], [-np.inf] * 5, [2, 1, 0, 2, 2]])
    assert [x.tolist() for x in shards.best_per_row(scores, 2)] == [[0, 0, 2, 2], [1, 2, 0, 3]]
    assert shards.best_per_row(np.zeros((2, 0)), 2)[0].tolist() == []


def test_nearest_vectors_across_shards_with_repeated_rows(spark, small_shards):
    draw = np.random.default_rng(5)
    vectors = {i: [float(x) for x in draw.integers(-3, 4, 4)] for i in range(300)}
    rows = rows_of(spark, vectors, dict.fromkeys(vectors, 0))
    rows = rows.union(rows.where("vec_id < 100"))
    found = {}
    for r in nearest.top_k(rows, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 300, 50):
        every = sorted(((i, float(np.dot(v, vectors[q]))) for i, v in vectors.items() if i != q), key=lambda x: (-x[1], x[0]))
        assert found.pop(q) == every[:5]
    assert not found.pop(900, None) and not found


def test_hard_negatives_equal_a_plain_search_per_window(spark, small_shards):
    draw = np.random.default_rng(6)
    vectors = {i: [float(x) for x in draw.integers(-4, 9, 4)] for i in range(300)}
    vectors |= {i: vectors[1] for i in range(100, 200)}  # a third of all rows are one vector
    labels = {i: int(draw.integers(0, 3)) if i != 20 else 7 for i in vectors}  # row 20 has no positives
    rows = rows_of(spark, vectors, labels).union(spark.createDataFrame([(950, [9.0] * 4, None, "x", 0)], "a long, b array<double>, c int, d string, e int"))
    got = sorted(map(tuple, hard_negatives(rows.union(rows.where("vec_id = 40")), F.col("vec_id") % 20 == 0, positives=3, negatives=4).collect()))
    wanted = []
    for a in range(0, 300, 20):
        score = {i: float(np.dot(v, vectors[a])) for i, v in vectors.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:3]:
            window = [n for n in order if labels[n] != labels[a] and 30 * score[p] <= 100 * score[n] <= 90 * score[p]][:4]
            wanted += [(a, p, k + 1, n, score[p], score[n]) for k, n in enumerate(window)]
    assert got == sorted(wanted) and len(got) > 50
    assert hard_negatives(rows.limit(0), F.lit(True)).count() == 0
