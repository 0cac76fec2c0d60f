"""Exactness of the index, and held-out accuracy on texts made up for the test."""

import random

import numpy as np

from aewatch.llm import toxicity


def test_index_finds_the_exact_nearest():
    rng = np.random.default_rng(2)
    weights = toxicity.Weights(1 + rng.random(30))
    draw = lambda: weights.vector({int(t): int(rng.integers(1, 9)) for t in rng.integers(0, 30, rng.integers(0, 6))},
                                  int(rng.integers(0, 500)))
    vectors = [draw() for _ in range(400)]
    vectors += vectors[:50]
    index = toxicity.BlockMaxIndex(vectors, 30, block=8)
    dense = np.zeros((len(vectors), 31))
    for row, (t, w) in zip(dense, vectors):
        row[t] = w
    for _ in range(100):
        terms, w = draw()
        query = np.zeros(31)
        query[terms] = w
        got, cosine = index.nearest(terms, w, 15)
        assert np.allclose(cosine, np.sort(dense @ query)[::-1][:15])
        assert np.allclose(dense[got] @ query, cosine) and len(set(got.tolist())) == 15


def test_curve_rises_and_keeps_the_rates_of_score_bands():
    rng = np.random.default_rng(3)
    votes = np.round(rng.random(6000), 2)
    toxic = lambda v: (rng.random(len(v)) < v ** 3).astype(float)
    at, rates = toxicity.rising_curve(votes, toxic(votes))
    assert np.all(np.diff(at) > 0) and np.all(np.diff(rates) >= 0) and rates[0] >= 0 and rates[-1] <= 1
    fresh = np.round(rng.random(6000), 2)
    score, label = np.interp(fresh, at, rates), toxic(fresh)
    for low in np.arange(0, 1, 0.2):
        band = (score >= low) & (score < low + 0.2)
        assert abs(score[band].mean() - label[band].mean()) < 0.06


def made_up(draw, toxic):
    """Made-up prose; toxic texts hold inflected forms of invented insults."""
    words = ["".join(draw.choices("abcdeimnorst", k=draw.randint(2, 8))) for _ in range(draw.randint(5, 200))]
    if toxic:
        for _ in range(1 + len(words) // 20):
            words[draw.randrange(len(words))] = "grumpf" + "".join(draw.choices("aeiou", k=draw.randint(0, 3)))
    return " ".join(words)


def test_held_out_accuracy(spark):
    draw = random.Random(9)
    rows = [(n, made_up(draw, n % 6 == 0), int(n % 6 == 0)) for n in range(900)]
    docs = spark.createDataFrame([(n, t, 0) for n, t, _ in rows] + [(900, None, 0), (901, "", 0)],
                                 "doc_id long, text string, toxicity int")
    labels = spark.createDataFrame([(n, y) for n, _, y in rows if n < 600] + [(5000, 1), (900, None)],
                                   "doc_id long, toxic int")
    model = toxicity.train_model(docs, labels)
    got = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    right = sum((got[n].score >= 0.5) == bool(y) for n, _, y in rows[600:])
    assert right / 300 > 0.97
    held_out = [got[n].score for n in range(600, 900)]
    assert abs(sum(held_out) / 300 - 1 / 6) < 0.03
    long = spark.createDataFrame([(1, rows[0][1] + " bad" * 200_000), (2, rows[0][1])], "doc_id long, text string")
    a, b = (r.toxicity.score for r in toxicity.score_toxicity(long, model).orderBy("doc_id").collect())
    assert 0 <= a <= b <= 1
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    assert 0 <= got[900].score == got[901].score < 0.5 and len(got[900].evidence) == 3


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.train_model(docs, labels)).first().toxicity.score == 0
