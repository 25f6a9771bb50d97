"""Vector search against comparing all vectors."""

import numpy as np
import pytest

from pyspark.sql import functions as F
from vaglio.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, shard int"


def search(spark, rows, every, nearest=5, shard=400):
    found = spark.createDataFrame([(k, None if v is None else [None if x is None else float(x) for x in v], 0, "own", 1) for k, v in rows], SCHEMA)
    vectors = vector_search.usable(found.repartition(3), F.col("vec_id"), F.col("embedding"))
    index = vector_search.build_index(vectors, nearest, shard)
    out = {}
    for r in vector_search.nearest_vectors(vectors.filter(F.col("vec_id") % every == 0), index, nearest).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def all_cosines(rows):
    own = np.array([v for _, v in rows], dtype=np.float32).astype(float)
    own /= np.linalg.norm(own, axis=1)[:, None]
    return own @ own.T


def test_most_true_neighbours_are_found_with_exact_scores(spark):
    draw = np.random.default_rng(1)
    rows = list(enumerate(draw.normal(size=(3000, 24)) + 2 * draw.normal(size=(6, 24))[draw.integers(6, size=3000)]))
    found, score, hits = search(spark, rows, 10, shard=1000), all_cosines(rows), 0
    assert len(found) == 300 and {len(x) for x in found.values()} == {5}
    for query, near in found.items():
        own = score[query].copy()
        own[query] = -2
        hits += sum(own[k] >= np.sort(own)[-5] - 1e-12 for k, _ in near)
        assert query not in dict(near) and np.allclose([s for _, s in near], [own[k] for k, _ in near], atol=1e-12)
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
    assert hits >= 0.95 * 1500


def test_copies_odd_vectors_and_few_candidates(spark):
    same = [(k, [1, 2, 3]) for k in range(100, 900)]
    odd = [(1, None), (2, []), (3, [0, 0, 0]), (4, [1, None, 2]), (5, [1, float("nan"), 1]), (6, [float("inf"), 1, 1]), (10, [1, 0]), (20, [5, 5])]
    found = search(spark, [*same, *odd, (0, [-1, -2, -3.5]), (7, [2, 4, 6.5])], 10)
    assert set(found) == {0, 10, 20, *range(100, 900, 10)}
    assert [k for k, _ in found[100]] == [101, 102, 103, 104, 105] and [k for k, _ in found[890]] == [100, 101, 102, 103, 104]
    assert [k for k, _ in found[10]] == [20] and found[20][0][1] == pytest.approx(0.5**0.5)


def test_no_vectors_have_no_neighbours(spark):
    assert search(spark, [], 1) == {} and search(spark, [(1, [1.0, 2.0])], 1) == {}
