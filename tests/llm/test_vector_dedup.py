"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from aewatch.llm.vector_dedup import _hadamard, near_duplicate_vectors, plan_tables

SCHEMA = "vec_id long, embedding array<float>, label int, node string, n long"


def compared(rows, least=0.93):
    ids = [r[0] for r in rows]
    links = {i: set() for i in ids}
    usable = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    for i, a in enumerate(usable):
        for b in usable[:i]:
            if a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1], np.float32).astype(float), np.array(b[1], np.float32).astype(float)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                    links[a[0]].add(b[0])
                    links[b[0]].add(a[0])
    group = {i: i for i in ids}
    while True:
        new = {i: min([group[i], *(group[j] for j in links[i])]) for i in ids}
        if new == group:
            return {i: (len(links[i]), group[i], group[i] == i) for i in ids}
        group = new


def test_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for label in (0, 1):
        for centre in rng.standard_normal((12, 24)):
            copies = 60 if not rows else int(rng.integers(1, 6))
            rows += [(len(rows) + i, (centre + rng.standard_normal(24) * 0.08).tolist(), label, "x", 1) for i in range(copies)]
    same = rows[5][1]
    odd = [same, same, [2 * x for x in same], None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] * 24,
           [1e30] * 24, [1e-30] * 24, [1.0, 2.0], [2.0, 4.0], [-1.0]]
    rows += [(1000 + i, v, 0, "x", 1) for i, v in enumerate(odd)]
    rows += [(2000, same, None, "x", 1), (2001, same, None, "x", 1), (2002, same, 7, "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for block_rows in (4096, 16):
        got = {r["vec_id"]: tuple(r)[1:] for r in near_duplicate_vectors(table, block_rows=block_rows).collect()}
        assert got == compared(rows)


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_planned_tables_find_pairs_at_the_least_cosine():
    rng = np.random.default_rng(9)
    for rows in (1_000, 10_000_000):
        tables = plan_tables(64, rows)
        a, b = rng.standard_normal((2, 3_000, 64))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(axis=1, keepdims=True) * a
        b = 0.93 * a + np.sqrt(1 - 0.93 ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)
        met = (tables.places(a)[:, :, :, None] == tables.places(b)[:, :, None, :]).any(axis=(1, 2, 3))
        assert met.mean() > 0.98


def test_transform_keeps_lengths():
    x = np.random.default_rng(1).standard_normal((5, 16))
    assert np.allclose(np.linalg.norm(_hadamard(x), axis=1), 4 * np.linalg.norm(x, axis=1))
