"""Main text of web pages by a recurrent block labeller.

A page is a sequence of text blocks. A bidirectional LSTM in numpy reads for each block
the hashed names of the elements around it, its hashed words and its share of links,
so that every block is judged in the context of the whole page. The labeller is trained on
layouts made at random with known main text; no page of the table is needed for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aewatch.llm.html_blocks import Block, made_up_page, read_blocks

NAME_BUCKETS, WORD_BUCKETS = 2_048, 512
NAME_SIZE, WORD_SIZE, STATE = 20, 6, 24
TRAINING_PAGES, EPOCHS, PAGES_AT_ONCE = 2_500, 10, 32
WORD_DECAY = 0.01
# Padded blocks that are labelled together; bounds a task's memory.
BLOCKS_AT_ONCE = 20_000
REMEMBERED = 100_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Hasher:
    """Bucket numbers of strings, with recent ones kept at hand."""

    def __init__(self, buckets: int):
        self.buckets, self.known = buckets, {}

    def __call__(self, word: str) -> int:
        at = self.known.get(word)
        if at is None:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            at = self.known[word] = crc32(word.encode()) % self.buckets
        return at


class Batch:
    """Blocks of several pages as arrays; time runs along the first axis."""

    def __init__(self, pages: list[list[Block]], name_of: Hasher, word_of: Hasher):
        sizes = [len(p) for p in pages]
        self.place = np.concatenate([np.arange(n) for n in sizes]), np.repeat(np.arange(len(pages)), sizes)
        self.shape = max(sizes), len(pages)
        blocks = [b for p in pages for b in p]
        self.names, self.name_start = self._flat([[name_of(n) for n in names] or [0] for names, _, _ in blocks])
        words = [[word_of(w) for w in text.split(" ")] for _, text, _ in blocks]
        self.words, self.word_start = self._flat(words)
        self.word_count = np.diff(np.append(self.word_start, len(self.words)))
        self.plain = np.column_stack([np.log1p(self.word_count) / 4, [share for _, _, share in blocks]])
        self.mask = np.zeros((*self.shape, 1))
        self.mask[self.place] = 1

    @staticmethod
    def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(x) for x in lists])
        return np.array([n for x in lists for n in x]), np.cumsum(sizes) - sizes


class Labeller:
    """Bidirectional LSTM with a logistic output for "this block is main text"."""

    def __init__(self, seed: int = 42):
        draw = np.random.default_rng(seed)
        wide = NAME_SIZE + WORD_SIZE + 2
        normal = lambda *shape, scale: draw.normal(size=shape) * scale
        self.p = {"names": normal(NAME_BUCKETS, NAME_SIZE, scale=0.1), "words": normal(WORD_BUCKETS, WORD_SIZE, scale=0.1),
                  "out": normal(2 * STATE, scale=0.1), "bias": np.zeros(1)}
        for way in ("ahead", "back"):
            self.p[way] = normal(wide + STATE + 1, 4 * STATE, scale=(wide + STATE) ** -0.5)

    def _inputs(self, b: Batch) -> np.ndarray:
        x = np.zeros((*b.shape, NAME_SIZE + WORD_SIZE + 2))
        x[b.place] = np.concatenate([
            np.add.reduceat(self.p["names"][b.names], b.name_start),
            np.add.reduceat(self.p["words"][b.words], b.word_start) / b.word_count[:, None], b.plain], axis=1)
        return x

    def _run(self, way: str, x: np.ndarray, mask: np.ndarray, steps: list | None) -> np.ndarray:
        """States after each block; padded places leave the state as it is."""
        h = c = np.zeros((x.shape[1], STATE))
        out, order = np.empty((*x.shape[:2], STATE)), range(len(x))
        one = np.ones((x.shape[1], 1))
        for t in order if way == "ahead" else reversed(order):
            z = np.concatenate([x[t], h, one], axis=1)
            gates = z @ self.p[way]
            i, f, o = (_sigmoid(gates[:, k * STATE:(k + 1) * STATE] + (k == 1)) for k in range(3))
            g = np.tanh(gates[:, 3 * STATE:])
            new = f * c + i * g
            lifted = np.tanh(new)
            if steps is not None:
                steps.append((t, z, i, f, o, g, c, lifted))
            c = np.where(mask[t], new, c)
            h = np.where(mask[t], o * lifted, h)
            out[t] = h
        return out

    def _unroll(self, way: str, steps: list, mask: np.ndarray, d_out: np.ndarray, grad: dict) -> np.ndarray:
        """Gradients with respect to the inputs; the weights' go to ``grad``."""
        dx = np.zeros((*d_out.shape[:2], NAME_SIZE + WORD_SIZE + 2))
        dh = dc = np.zeros(d_out.shape[1:])
        grad[way] = np.zeros_like(self.p[way])
        for t, z, i, f, o, g, c, lifted in reversed(steps):
            dh = dh + d_out[t]
            own, own_c = dh * mask[t], dc * mask[t]
            d_new = own_c + own * o * (1 - lifted ** 2)
            d_gates = np.concatenate([d_new * g * i * (1 - i), d_new * c * f * (1 - f),
                                      own * lifted * o * (1 - o), d_new * i * (1 - g ** 2)], axis=1)
            grad[way] += z.T @ d_gates
            dz = d_gates @ self.p[way].T
            dx[t] = dz[:, :dx.shape[2]]
            dh = dh * (1 - mask[t]) + dz[:, dx.shape[2]:-1]
            dc = dc * (1 - mask[t]) + d_new * f
        return dx

    def probabilities(self, b: Batch) -> np.ndarray:
        """Chance of being main text for all blocks of the batch, page by page."""
        x = self._inputs(b)
        states = np.concatenate([self._run(w, x, b.mask, None)[b.place] for w in ("ahead", "back")], axis=1)
        return _sigmoid(states @ self.p["out"] + self.p["bias"])

    def gradients(self, b: Batch, labels: np.ndarray) -> tuple[float, dict]:
        """Mean log loss over the blocks and its gradients."""
        x, steps = self._inputs(b), {"ahead": [], "back": []}
        states = np.concatenate([self._run(w, x, b.mask, steps[w])[b.place] for w in steps], axis=1)
        p = _sigmoid(states @ self.p["out"] + self.p["bias"])
        loss = -np.mean(np.log(np.where(labels, p, 1 - p) + 1e-12))
        d = (p - labels) / len(labels)
        grad = {"out": states.T @ d, "bias": np.array([d.sum()])}
        dx = 0
        for k, way in enumerate(steps):
            d_out = np.zeros((*b.shape, STATE))
            d_out[b.place] = d[:, None] * self.p["out"][k * STATE:(k + 1) * STATE]
            dx = dx + self._unroll(way, steps[way], b.mask, d_out, grad)
        dx = dx[b.place]
        grad["names"], grad["words"] = np.zeros_like(self.p["names"]), np.zeros_like(self.p["words"])
        sizes = np.diff(np.append(b.name_start, len(b.names)))
        np.add.at(grad["names"], b.names, np.repeat(dx[:, :NAME_SIZE], sizes, axis=0))
        np.add.at(grad["words"], b.words, np.repeat(
            dx[:, NAME_SIZE:NAME_SIZE + WORD_SIZE] / b.word_count[:, None], b.word_count, axis=0))
        return loss, grad


def train_labeller(pages: int = TRAINING_PAGES, epochs: int = EPOCHS, seed: int = 42) -> Labeller:
    """Fit the labeller on ``pages`` made-up layouts with Adam."""
    name_of, word_of, examples = Hasher(NAME_BUCKETS), Hasher(WORD_BUCKETS), []
    for n in range(pages):
        page, kept = made_up_page(seed * 1_000_003 + n)
        blocks = read_blocks(page)
        examples.append((blocks, [text in kept for _, text, _ in blocks]))
    examples.sort(key=lambda e: len(e[0]))
    batches = []
    for at in range(0, pages, PAGES_AT_ONCE):
        part = examples[at:at + PAGES_AT_ONCE]
        batches.append((Batch([b for b, _ in part], name_of, word_of), np.array([y for _, own in part for y in own])))
    model, draw, step = Labeller(seed), np.random.default_rng(seed), 0
    mean = {k: np.zeros_like(v) for k, v in model.p.items()}
    spread = {k: np.zeros_like(v) for k, v in model.p.items()}
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs)
        for n in draw.permutation(len(batches)):
            step += 1
            for k, g in model.gradients(*batches[n])[1].items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g * g
                model.p[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)
            # Words say little on their own; without decay the labeller learns them by heart.
            model.p["words"] *= 1 - WORD_DECAY
    return model


def main_texts(pages: list[list[Block]], model: Labeller, name_of: Hasher, word_of: Hasher) -> list[str]:
    """Main text of each page: its chosen blocks in page order, one per line."""
    texts = [""] * len(pages)
    order = [n for n in sorted(range(len(pages)), key=lambda n: len(pages[n])) if pages[n]]
    while order:
        size = max(1, BLOCKS_AT_ONCE // len(pages[order[-1]]))
        part, order = order[-size:], order[:-size]
        chosen = iter(model.probabilities(Batch([pages[n] for n in part], name_of, word_of)) >= 0.5)
        for n in part:
            texts[n] = "\n".join([text for (_, text, _), keep in zip(pages[n], chosen) if keep])
    return texts


def extract_text(pages: DataFrame, model: Labeller, html: str = "html", into: str = "text") -> DataFrame:
    """Add ``into``: the main text of each page, empty if there is none or the page is null.

    Each row is read on its own, so repeated pages give repeated texts and an empty table an empty one.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(returnType="string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        name_of, word_of = Hasher(NAME_BUCKETS), Hasher(WORD_BUCKETS)
        for values in batches:
            texts = []
            for at in range(0, len(values), 256):
                read = [read_blocks(v) for v in values.slice(at, 256).to_pylist()]
                texts += main_texts(read, shared.value, name_of, word_of)
            yield pa.array(texts, pa.string())

    return pages.withColumn(into, run.asNondeterministic()(F.col(html)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with its length in code points."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages, train_labeller()).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
