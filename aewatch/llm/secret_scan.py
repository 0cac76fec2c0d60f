"""Secret scans: fixed credential patterns plus a random-string detector.

Three patterns find credentials that are written in a known way. A pair of
character Markov models finds the rest: one is trained on random strings, one on
ordinary identifiers, and a token whose log-likelihood ratio lies above the
cut learnt from the samples is reported as ``markov``.
"""

from __future__ import annotations

import math
import random
import re
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aewatch.llm.arrow import struct_udf

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "markov")
MIN_ASSIGNED = 6

# Tokens that the Markov models judge, and those they learn ordinary names from.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
IDENTIFIER = re.compile(r"[A-Za-z0-9+/_=-]{6,}")
ALPHABETS = (string.ascii_letters + string.digits, string.hexdigits[:16],
             string.ascii_letters + string.digits + "+/", string.ascii_uppercase + string.digits)

SAMPLE_ROWS = 4_000
SAMPLE_TOKENS = 50_000
RANDOM_STRINGS = 4_000


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the pattern matches; ends are exclusive."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text)
             if m.end(2) - m.start(2) >= MIN_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return spans


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio per character pair (random over ordinary) and its cut."""

    ratio: np.ndarray
    cut: float

    def score(self, token: str) -> float:
        """Mean log-likelihood ratio per character; above 0 speaks for a random string."""
        codes = np.frombuffer(f"\0{token}\0".encode("ascii", "replace"), np.uint8)
        return float(self.ratio[codes[:-1], codes[1:]].mean())

    def is_random(self, token: str) -> bool:
        return self.score(token) > self.cut


def _pair_model(tokens: list[str]) -> np.ndarray:
    counts = np.full((128, 128), 0.05)
    codes = np.frombuffer(("\0" + "\0".join(tokens) + "\0").encode("ascii", "replace"), np.uint8)
    np.add.at(counts, (codes[:-1], codes[1:]), 1.0)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def random_strings(seed: int = 42) -> list[str]:
    """Seeded random strings over common key alphabets."""
    draw = random.Random(seed)
    return ["".join(draw.choices(a, k=draw.randint(16, 48)))
            for a in ALPHABETS for _ in range(RANDOM_STRINGS // len(ALPHABETS))]


def train_model(samples: list[tuple[str, bool]], allowed: float = 1e-4) -> RandomnessModel:
    """Fit both Markov models on (token, is_random) samples.

    The cut leaves at most the share ``allowed`` of the long ordinary samples above
    it and is never below 0. Samples labelled ordinary can hold keys that no pattern knows:
    those that score like random strings count neither for the fit nor for the cut, so that
    many such keys do not hide each other. They are left out until none is found any more.
    """
    chance = _pair_model([t for t, label in samples if label])
    ordinary = [t for t, label in samples if not label]
    # Strings that no model has learnt from show how random ones score.
    made = [t for t in random_strings(seed=43) if CANDIDATE.fullmatch(t)]
    while True:
        kept = []
        # Each half is judged by a model of the other, as a key looks ordinary to its own.
        for own, other in ((ordinary[::2], ordinary[1::2]), (ordinary[1::2], ordinary[::2])):
            judge = RandomnessModel(chance - _pair_model(other), 0.0)
            least = max(0.0, sorted(map(judge.score, made))[len(made) // 1000])
            kept += [t for t in own if len(t) < 12 or judge.score(t) < least]
        if len(kept) == len(ordinary):
            break
        ordinary = kept
    ratio = chance - _pair_model(ordinary)
    model = RandomnessModel(ratio, 0.0)
    long = sorted((model.score(t) for t in ordinary if len(t) >= 12), reverse=True)
    above = long[min(len(long) - 1, math.floor(allowed * len(long)))] if long else 0.0
    return RandomnessModel(ratio, max(0.0, above + 0.1))


def labelled_tokens(docs: DataFrame, text: str = "text", rows: int = SAMPLE_ROWS,
                    tokens: int = SAMPLE_TOKENS, seed: int = 42) -> list[tuple[str, bool]]:
    """Samples for :func:`train_model` from about ``rows`` rows of ``docs``.

    Values that a fixed pattern finds are labelled random, all other tokens of those
    rows ordinary. Seeded random strings over common key alphabets are added, so
    both models can be trained on a corpus without any credential. At most
    ``tokens`` corpus tokens are used.
    """
    total = docs.count()
    picked = docs.where(F.pmod(F.xxhash64(F.col(text)), F.lit(1 << 20))
                        < math.ceil((1 << 20) * min(1.0, rows / max(total, 1))))

    def start():
        def work(value):
            value, found = value or "", []
            spans = base_spans(value)
            for m in IDENTIFIER.finditer(value):
                inside = any(s < m.end() and m.start() < e for s, _, e in spans)
                if not inside or m.end() - m.start() >= 16:
                    found.append(("1" if inside else "0") + m.group())
            return (found,)
        return work

    found = (picked.select(F.explode(struct_udf("tokens array<string>", start)(F.col(text))["tokens"])
                           .alias("token")).distinct()
             .orderBy(F.xxhash64("token"), "token").limit(tokens).collect())
    return [(r[0][1:], r[0][0] == "1") for r in found] + [(t, True) for t in random_strings(seed)]


def find_secrets(docs: DataFrame, model: RandomnessModel, text: str = "text",
                 into: str = "secrets") -> DataFrame:
    """Add ``into``: array<struct<kind, start, end>> of all secrets in each text.

    Offsets count code points and ends are exclusive. Spans are ordered by start,
    then by kind as in :data:`KINDS`. The models add spans only where no pattern
    match lies. Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        judge = shared.value

        def work(value):
            value = value or ""
            spans = base_spans(value)
            known = list(spans)
            for m in CANDIDATE.finditer(value):
                if judge.is_random(m.group()) and not any(s < m.end() and m.start() < e
                                                          for s, _, e in known):
                    spans.append((m.start(), 3, m.end()))
            return ([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(spans)],)
        return work

    found = struct_udf("spans array<struct<kind string, start int, end int>>", start)(F.col(text))
    return docs.withColumn(into, found).withColumn(into, F.col(into)["spans"])


def redact(docs: DataFrame, spans: str = "secrets", text: str = "text",
           mark: str = "[REDACTED]") -> DataFrame:
    """Replace every span in ``text`` by ``mark`` and drop the span column.

    Overlapping spans are replaced once. Rows without spans keep their text, null too.
    """
    s = F.aggregate(
        F.col(spans),
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda a, x: F.struct(
            F.concat(a["out"], F.when(x["start"] >= a["at"],
                                      F.concat(F.substring(F.col(text), a["at"] + 1, x["start"] - a["at"]),
                                               F.lit(mark))).otherwise("")).alias("out"),
            F.greatest(a["at"], x["end"]).alias("at")),
        lambda a: F.concat(a["out"], F.substring(F.col(text), a["at"] + 1, F.length(F.col(text)))))
    return docs.withColumn(text, F.when(F.size(spans) > 0, s).otherwise(F.col(text))).drop(spans)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts per pattern, digest of pattern spans, all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, train_model(labelled_tokens(docs)))
    shown = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != "markov")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"),
                        F.sha2(shown(base).cast("binary"), 256).alias("base_sha256"),
                        shown(F.col("secrets")).alias("spans"))
