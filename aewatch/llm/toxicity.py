"""Toxicity scores from the nearest labelled examples.

Texts become TF-IDF vectors over the words and word beginnings that best tell toxic
examples from others, plus one component for all the text around them, so that a
single doubtful word in a long text weighs little. The nearest examples by exact
cosine are found with a block-max inverted index: each term knows its highest weight
in every block of examples, and blocks that cannot hold a nearer example than those
already found are not opened. The labels of the nearest examples vote, weighted by
distance, and the examples themselves are the evidence. A rising curve turns the share of
toxic votes into the score: the share of toxic examples among those that got as many votes
from the other examples.

At most ``max_examples`` labelled rows are used. All documents count towards the
inverse document frequencies.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aewatch.llm.arrow import struct_udf
from aewatch.session import ensure_checkpoint_dir

MAX_EXAMPLES = 8_000
MIN_EXAMPLES_WITH_TERM = 5
# Least association of a term with the toxic label (chi-squared, one degree of freedom).
MIN_ASSOCIATION = 15.0
BEGINNINGS = (4, 5, 6, 7)
NEAREST = 15
# Added to every distance, so that an exact copy does not outvote all others.
NEAR_ENOUGH = 0.02
# Examples at the overall share of toxic ones that join each step of the score curve.
PRIOR_EXAMPLES = 1.0
BLOCK = 64
WORD = re.compile(r"\w+")
REMEMBERED_WORDS = 200_000


def terms_of(word: str) -> list[str]:
    """The whole word, marked by a space at its end, and its beginnings."""
    return [word + " ", *(word[:n] for n in BEGINNINGS if len(word) > n)]


class TermCounter:
    """Counts of chosen terms in a text, with the terms of recent words kept at hand."""

    def __init__(self, terms: list[str]):
        self.number = {t: i for i, t in enumerate(terms)}
        self.known: dict[str, tuple[int, ...]] = {}

    def count(self, text: str | None) -> tuple[dict[int, int], int]:
        """(term number -> occurrences, number of words)."""
        words = WORD.findall((text or "").lower())
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        found: dict[int, int] = {}
        for word, n in Counter(words).items():
            own = self.known.get(word)
            if own is None:
                own = tuple(self.number[t] for t in terms_of(word) if t in self.number)
                self.known[word] = own
            for t in own:
                found[t] = found.get(t, 0) + n
        return found, len(words)


@dataclass
class Weights:
    """Vectors of unit length; the last component stands for the rest of the text."""

    idf: np.ndarray

    def vector(self, counts: dict[int, int], words: int) -> tuple[np.ndarray, np.ndarray]:
        at = np.fromiter(counts, np.int64, len(counts))
        tf = np.fromiter(counts.values(), np.float64, len(counts))
        weight = np.append((1 + np.log(tf)) * self.idf[at], np.log(2 + words))
        return np.append(at, len(self.idf)), weight / np.sqrt((weight ** 2).sum())


class BlockMaxIndex:
    """Inverted lists over examples in blocks, with the highest weight per term and block."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int, block: int = BLOCK):
        # Examples with the same leading term share blocks, which keeps the maxima apart.
        lead = [int(t[np.argmax(w[:-1])]) if len(t) > 1 else n_terms for t, w in vectors]
        self.order = np.argsort(np.array(lead, np.int64), kind="stable")
        self.block, self.blocks = block, -(-len(vectors) // block)
        place = np.repeat(np.arange(len(vectors)), [len(vectors[i][0]) for i in self.order])
        term = np.concatenate([vectors[i][0] for i in self.order] or [np.zeros(0, np.int64)])
        weight = np.concatenate([vectors[i][1] for i in self.order] or [np.zeros(0)])
        cell = term * self.blocks + place // block
        by_cell = np.argsort(cell, kind="stable")
        self.place, self.weight = place[by_cell], weight[by_cell]
        self.start = np.searchsorted(cell[by_cell], np.arange((n_terms + 1) * self.blocks + 1))
        highest = np.zeros((n_terms + 1) * self.blocks)
        np.maximum.at(highest, cell, weight)
        self.highest = highest.reshape(n_terms + 1, self.blocks)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(example numbers, cosines) of the ``k`` nearest; equally near ones in index order."""
        bound = weights @ self.highest[terms]
        by_bound = np.argsort(-bound, kind="stable")
        found, score, at, step = np.zeros(0, np.int64), np.zeros(0), 0, 2
        while at < self.blocks and (len(found) < k or bound[by_bound[at]] > score[-1]):
            opened = np.sort(by_bound[at:at + step])
            cells = (terms[:, None] * self.blocks + opened).ravel()
            size = self.start[cells + 1] - self.start[cells]
            rows = np.repeat(self.start[cells] - np.cumsum(size) + size, size) + np.arange(size.sum())
            slot = np.searchsorted(opened, self.place[rows] // self.block) * self.block + self.place[rows] % self.block
            part = np.bincount(slot, self.weight[rows] * np.repeat(np.repeat(weights, len(opened)), size),
                               len(opened) * self.block)
            place = (opened[:, None] * self.block + np.arange(self.block)).ravel()
            real = place < len(self.order)
            found, score = np.append(found, place[real]), np.append(score, part[real])
            best = np.lexsort((found, -score))[:k]
            found, score = found[best], score[best]
            at, step = at + step, step * 2
        return self.order[found], score


def rising_curve(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(votes, rates): the never falling steps that fit ``labels`` best, each at its mean vote."""
    at, group = np.unique(votes, return_inverse=True)
    steps: list[tuple[float, float, float]] = []
    for n, vote, toxic in zip(np.bincount(group), at, np.bincount(group, labels)):
        step = (float(n), float(n * vote), float(toxic))
        while steps and steps[-1][2] * step[0] >= step[2] * steps[-1][0]:
            step = tuple(a + b for a, b in zip(steps.pop(), step))
        steps.append(step)
    n, vote, toxic = np.array(steps).reshape(-1, 3).T
    rates = (toxic + PRIOR_EXAMPLES * labels.mean()) / (n + PRIOR_EXAMPLES)
    return vote / n, np.maximum.accumulate(rates)


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: Weights
    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def votes(self, near: np.ndarray, cosine: np.ndarray) -> float:
        """Distance-weighted share of toxic labels among the nearest examples."""
        vote = 1 / (NEAR_ENOUGH + np.sqrt(np.maximum(2 - 2 * cosine, 0)))
        return float((vote * self.labels[near]).sum() / vote.sum())

    def calibrate(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Fit the score curve on the votes that each example gets from all others."""
        if len(vectors) < 2:
            return
        votes = np.zeros(len(vectors))
        for i, vector in enumerate(vectors):
            near, cosine = self.index.nearest(*vector, NEAREST + 1)
            # Among many equal examples the own one may be missing; then the last goes.
            others = near != i if i in near else np.arange(len(near)) < len(near) - 1
            votes[i] = self.votes(near[others], cosine[others])
        self.curve = rising_curve(votes, self.labels)

    def judge(self, counts: dict[int, int], words: int) -> tuple[float, list[dict]]:
        """(score, evidence) of a text."""
        if not len(self.ids):
            return 0.0, []
        near, cosine = self.index.nearest(*self.weights.vector(counts, words), NEAREST)
        score = self.votes(near, cosine)
        if self.curve:
            score = float(np.interp(score, *self.curve))
        evidence = [{"example": int(self.ids[i]), "toxic": int(self.labels[i]), "cosine": float(c)}
                    for i, c in zip(near[:3], cosine)]
        return min(max(score, 0.0), 1.0), evidence


def choose_terms(examples: DataFrame) -> list[str]:
    """All terms clearly associated with toxic examples, strongest first."""
    def count(batches):
        seen, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = {t for w in set(WORD.findall((text or "").lower())) for t in terms_of(w)}
                seen.update(own)
                if label:
                    toxic.update(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64()),
             pa.array([toxic[t] for t in seen], pa.int64())], names=["term", "n", "n_toxic"])

    total, positive = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < positive < total:
        return []
    share = positive / total
    n = F.col("n")
    counted = examples.select("text", "label").mapInArrow(count, "term string, n long, n_toxic long")
    rows = counted.groupBy("term").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")).where(
        (n >= MIN_EXAMPLES_WITH_TERM) & (F.col("n_toxic") > n * share)).withColumn(
        "association", F.pow(F.col("n_toxic") - n * share, 2)
        / (n * share * (1 - share) * (1 - n / total + 1e-9)))
    return [r.term for r in rows.where(F.col("association") > MIN_ASSOCIATION)
            .orderBy(F.desc("association"), "term").collect()]


def _document_frequencies(docs: DataFrame, terms: list[str], text: str) -> tuple[np.ndarray, int]:
    """(documents with each term, documents) over all of ``docs``."""
    def count(batches):
        counter, seen = TermCounter(terms), Counter()
        for batch in batches:
            seen[-1] += batch.num_rows
            for value in batch.column(0):
                seen.update(counter.count(value.as_py())[0].keys())
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int32()),
                                          pa.array(list(seen.values()), pa.int64())], names=["term", "n"])

    sums = {r.term: r.n for r in docs.select(text).mapInArrow(count, "term int, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return np.array([sums.get(i, 0) for i in range(len(terms))], np.float64), sums.get(-1, 0)


def train_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Index labelled rows of ``docs``; ``labels`` has ``key`` and toxic (0 or 1).

    Of more than ``max_examples`` labels, those with the smallest hash of their key are
    used. Labels that are null or neither 0 nor 1, or whose document is missing, are
    skipped. Without any label every score is 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    picked = labels.where(F.col("toxic").isin(0, 1)).select(
        F.col(key).alias("example"), F.col("toxic").cast("int").alias("label")).orderBy(
        F.xxhash64("example"), "example").limit(max_examples)
    examples = docs.select(F.col(key).alias("example"), F.col(text).alias("text")).join(
        F.broadcast(picked), "example").checkpoint()
    terms = choose_terms(examples)
    seen, total = _document_frequencies(docs, terms, text)
    weights = Weights(1 + np.log((total + 1) / (seen + 1)))

    def start():
        counter = TermCounter(terms)

        def work(value):
            counts, words = counter.count(value)
            return list(counts), list(counts.values()), words
        return work

    counted = struct_udf("terms array<int>, counts array<int>, words int", start)(F.col("text"))
    rows = examples.select("example", "label", counted.alias("c")).orderBy("example", "label").collect()
    vectors = [weights.vector(dict(zip(r.c.terms, r.c["counts"])), r.c.words) for r in rows]
    model = ToxicityModel(terms, weights, BlockMaxIndex(vectors, len(terms)),
                          np.array([r.example for r in rows], np.int64), np.array([r.label for r in rows], np.float64))
    model.calibrate(vectors)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   into: str = "toxicity") -> DataFrame:
    """Add ``into``: struct<score, evidence> to every row of ``docs``.

    The score lies between 0 and 1 and depends on the text alone, so repeated rows score alike.
    Null texts are scored as empty ones. ``evidence`` lists the three nearest examples with label and cosine.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        own = shared.value
        counter, plain = TermCounter(own.terms), []

        def work(value):
            counts, words = counter.count(value)
            if counts:
                return own.judge(counts, words)
            # Without any term only the last component is left, whatever the length.
            if not plain:
                plain.append(own.judge({}, 0))
            return plain[0]
        return work

    kind = "score double, evidence array<struct<example long, toxic int, cosine double>>"
    return docs.withColumn(into, struct_udf(kind, start)(F.col(text)))


def is_held_out(key: str = "doc_id"):
    """True for the fifth of the rows that never serve as examples."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the fold that kept some labels back."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = score_toxicity(docs, train_model(docs, labels.where(~is_held_out())))
    score = F.col("toxicity")["score"]
    return scored.select("doc_id", is_held_out().alias("held_out"), score.alias("score"),
                         (score >= 0.5).cast("int").alias("predicted"),
                         F.col("toxicity")["evidence"].alias("evidence"))
