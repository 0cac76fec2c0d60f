"""Recall and exact scores against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from aewatch.llm import hnsw


def brute_force(ids, vectors, query, nearest):
    score = (vectors.astype(np.float64) * vectors[list(ids).index(query)].astype(np.float64)).sum(axis=1)
    order = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:nearest]
    return [(int(ids[i]), float(score[i])) for i in order]


def test_recall_with_clusters_copies_and_lengths(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16)) * 3
    vectors = (centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 16))).astype(np.float32)
    vectors[500:1500] = vectors[500]
    ids = rng.permutation(3000)
    odd = [(5000, None), (5020, []), (5040, [0.0] * 16), (5060, [1.0] * 15 + [float("nan")]),
           (5080, [1.0] * 15 + [None]), (5100, [1.0] * 3), (None, [1.0] * 16)]
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = hnsw.search_neighbours(table, F.col("id") % 20 == 0, shard_rows=800).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 3000, 20))
    right = 0
    for query, rows in got.items():
        want = brute_force(ids, vectors, query, 20)
        right += len({v for v, _ in rows} & {v for v, _ in want})
        assert len(rows) == 20 and rows == sorted(rows, key=lambda r: (-r[1], r[0]))
    assert right / (20 * len(got)) > 0.95


@pytest.mark.parametrize("longest", [1.0, 1e3, 1e4, 1e8, 1e25])
def test_recall_beside_a_very_long_vector(longest):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4000, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[17] *= longest
    vectors = vectors.astype(np.float32)
    ids, right = np.arange(len(vectors)), 0
    asked = ids[::40]
    query, found, _ = hnsw.Shard(ids, vectors, 20).search(asked, vectors[asked])
    for q in asked:
        right += len(set(found[query == q]) & {v for v, _ in brute_force(ids, vectors, q, 20)})
    assert right / (20 * len(asked)) > 0.95


def test_few_vectors(spark):
    rows = [(n, [float(n), 1.0]) for n in range(0, 60, 20)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = hnsw.search_neighbours(table, F.col("id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found][:2] == [(0, 1, 20, 1.0), (0, 2, 40, 1.0)]
    assert len(found) == 6
    assert hnsw.search_neighbours(table.limit(0), F.col("id") % 20 == 0).count() == 0
    assert hnsw.search_neighbours(table.limit(1), F.col("id") % 20 == 0).count() == 0
