"""Benchmark decontamination: which words of a document repeat benchmark passages.

Every benchmark item is cut into windows of consecutive words. A window occurs in
a document only if all of its shingles do, so the rarest of them is a sufficient
key to look for. Rarity is counted over all documents. Each place where a document
holds such a shingle is filtered by position (the whole window must fit
around it) and length, then verified word by word.

The benchmark is the query set of this join. It is split into blocks of a
bounded number of words, each block is broadcast in turn, and the documents are
read once per block without being moved.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aewatch.llm.arrow import struct_udf
from aewatch.session import ensure_checkpoint_dir

WINDOW = 13
SHINGLE = 3
BLOCK_WORDS = 1_000_000

# Words are runs of ASCII letters and digits and of all non-ASCII characters.
_KEEP = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
_TO_WORDS = bytes(c + 32 if 0x41 <= c <= 0x5A else c if c in _KEEP else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z only) words as UTF-8; none for null."""
    return (text or "").encode().translate(_TO_WORDS).split()


@dataclass
class WindowIndex:
    """Distinct windows of one block of items, keyed by one shingle each.

    ``keys`` maps a shingle length to its distinct codes in ascending order; the
    windows keyed by code number i are ``by_key[length][first[length][i]:first[length][i + 1]]``.
    """

    vocabulary: dict[bytes, int]
    windows: list[np.ndarray]
    items: list[list[str]]
    shingles: dict[int, np.ndarray]
    keys: dict[int, np.ndarray] | None = None
    first: dict[int, np.ndarray] | None = None
    by_key: dict[int, np.ndarray] | None = None
    offset: np.ndarray | None = None

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Vocabulary numbers from 1; 0 for words that no item has."""
        get = self.vocabulary.get
        return np.fromiter((get(w, 0) for w in words), np.int64, len(words))

    def codes(self, numbers: np.ndarray, length: int) -> np.ndarray:
        """One exact code for the shingle at each position; 0 if it has a foreign word."""
        n = len(numbers) - length + 1
        if n <= 0:
            return np.zeros(0, np.int64)
        base, code, known = len(self.vocabulary) + 1, np.zeros(n, np.int64), np.ones(n, bool)
        for i in range(length):
            part = numbers[i:i + n]
            code = code * base + part
            known &= part > 0
        return np.where(known, code, 0)


def build_index(items: list[tuple[str, str]], window: int = WINDOW) -> WindowIndex:
    """Windows of (item_id, text) rows; equal windows are kept once with all their items."""
    vocabulary: dict[bytes, int] = {}
    owners: dict[tuple, set] = {}
    for item, text in items:
        ids = tuple(vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text))
        for at in range(max(1, len(ids) - window + 1) if ids else 0):
            owners.setdefault(ids[at:at + window], set()).add(item)
    index = WindowIndex(vocabulary, [np.array(w, np.int64) for w in owners],
                        [sorted(o) for o in owners.values()], {})
    found: dict[int, list] = {}
    for w in index.windows:
        length = min(SHINGLE, len(w))
        found.setdefault(length, []).append(index.codes(w, length))
    index.shingles = {k: np.unique(np.concatenate(v)) for k, v in found.items()}
    return index


def key_by_rarity(index: WindowIndex, counts: dict[int, np.ndarray]) -> WindowIndex:
    """Key each window by its rarest shingle; ``counts`` follow ``index.shingles``."""
    keys: dict[int, list] = {}
    offset = np.zeros(len(index.windows), np.int64)
    for n, w in enumerate(index.windows):
        length = min(SHINGLE, len(w))
        codes = index.codes(w, length)
        seen = counts[length][np.searchsorted(index.shingles[length], codes)]
        offset[n] = int(np.argmin(seen))
        keys.setdefault(length, []).append((codes[offset[n]], n))
    index.keys, index.first, index.by_key, index.offset = {}, {}, {}, offset
    for length, pairs in keys.items():
        table = np.array(sorted(pairs), np.int64)
        index.keys[length], start = np.unique(table[:, 0], return_index=True)
        index.first[length] = np.append(start, len(table))
        index.by_key[length] = table[:, 1]
    return index


def _positions(codes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``codes`` holds an entry of the sorted ``table``, and which."""
    at = np.flatnonzero(codes)
    slot = np.minimum(np.searchsorted(table, codes[at]), len(table) - 1)
    hit = table[slot] == codes[at]
    return at[hit], slot[hit]


def occurrences(index: WindowIndex, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, window number) of every window that occurs in a document."""
    starts, found = [], []
    for length, table in index.keys.items():
        at, slot = _positions(index.codes(numbers, length), table)
        if not len(at):
            continue
        size = index.first[length][slot + 1] - index.first[length][slot]
        row = np.repeat(np.arange(len(at)), size)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        window = index.by_key[length][index.first[length][slot[row]] + nth]
        start = at[row] - index.offset[window]
        wide = np.array([len(index.windows[w]) for w in window], np.int64)
        fits = (start >= 0) & (start + wide <= len(numbers))
        for s, w in zip(start[fits], window[fits]):
            if np.array_equal(numbers[s:s + len(index.windows[w])], index.windows[w]):
                starts.append(s)
                found.append(w)
    return np.array(starts, np.int64), np.array(found, np.int64)


def _merged(index: WindowIndex, starts: np.ndarray, windows: np.ndarray) -> list[dict]:
    spans: list[dict] = []
    for s, e in sorted((int(s), int(s) + len(index.windows[w])) for s, w in zip(starts, windows)):
        if spans and s <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], e)
        else:
            spans.append({"start": s, "end": e})
    return spans


def _shingle_counts(docs: DataFrame, index: WindowIndex, text: str) -> dict[int, np.ndarray]:
    """How often each shingle of the index occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    counts = {k: np.zeros(len(v), np.int64) for k, v in index.shingles.items()}

    def count(batches):
        import pyarrow as pa
        own, sums = shared.value, {k: np.zeros(len(v), np.int64) for k, v in counts.items()}
        for batch in batches:
            for value in batch.column(0):
                numbers = own.numbers(words_of(value.as_py()))
                for k, table in own.shingles.items():
                    np.add.at(sums[k], _positions(own.codes(numbers, k), table)[1], 1)
        for k, v in sums.items():
            at = np.flatnonzero(v)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), k), pa.int32()), pa.array(at, pa.int32()),
                 pa.array(v[at], pa.int64())], names=["length", "slot", "n"])

    rows = (docs.select(text).mapInArrow(count, "length int, slot int, n long")
            .groupBy("length", "slot").agg(F.sum("n").alias("n")).toPandas())
    for length, part in rows.groupby("length"):
        counts[length][part["slot"].to_numpy()] = part["n"].to_numpy()
    return counts


def _scan_block(docs: DataFrame, index: WindowIndex, text: str, into: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(
        key_by_rarity(index, _shingle_counts(docs, index, text)))

    def start():
        own = shared.value

        def work(value):
            words = words_of(value)
            starts, windows = occurrences(own, own.numbers(words))
            items = sorted({i for w in set(windows.tolist()) for i in own.items[w]})
            return len(words), _merged(own, starts, windows), items
        return work

    kind = "n_words long, spans array<struct<start int, end int>>, items array<string>"
    return docs.withColumn(into, struct_udf(kind, start)(F.col(text)))


def match_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "overlap",
                    window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add ``into``: struct<n_words, n_hit, items> to every row of ``docs``.

    ``benchmark`` has item_id and text. A word is hit if any occurrence of a window
    covers it; ``items`` are the ids, as sorted strings, of items with an occurring
    window. Items with fewer than ``window`` words are one window, those without
    words and those without an id none. Rows that repeat an item count once. Null
    documents have no words.
    """
    items = benchmark.where(F.col("item_id").isNotNull()).select(
        F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] / 4
    blocks = max(1, math.ceil(size / block_words))
    if blocks > 1:
        # The results of the blocks meet again by row, as ids can be missing or repeated.
        ensure_checkpoint_dir(docs.sparkSession)
        numbered = docs.drop(into).select(F.monotonically_increasing_id().alias("row"),
                                          F.struct("*").alias("doc")).checkpoint()
        texts = numbered.select("row", F.col("doc")[text].alias("text"))
    scans = []
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        index = build_index([tuple(r) for r in rows], window)
        scans.append(_scan_block(texts, index, "text", "found").select("row", "found") if blocks > 1
                     else _scan_block(docs, index, text, into))
    out = scans[0]
    if blocks > 1:
        for s in scans[1:]:
            out = out.unionByName(s)
        merged = out.groupBy("row").agg(F.struct(
            F.max("found.n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("found.spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.items")))).alias("items"),
        ).alias("found"))
        out = numbered.join(merged, "row").select("doc.*", F.col("found").alias(into))
    covered = F.aggregate(
        F.col(into)["spans"], F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reach")),
        lambda a, s: F.struct(
            (a["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["reach"], s["start"]))).alias("hit"),
            F.greatest(a["reach"], s["end"]).alias("reach")),
        lambda a: a["hit"])
    return out.withColumn(into, F.struct(F.col(into)["n_words"].alias("n_words"),
                                         covered.cast("long").alias("n_hit"),
                                         F.col(into)["items"].alias("items")))


def is_contaminated(overlap: str = "overlap"):
    """True where at least one word in twenty repeats the benchmark."""
    hit, words = F.col(overlap)["n_hit"], F.col(overlap)["n_words"]
    return (hit > 0) & (20 * hit >= words)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat benchmark windows, with the items concerned."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = match_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    items = F.col("overlap")["items"]
    return found.select(
        "doc_id", F.col("overlap")["n_words"].alias("n_words"), F.col("overlap")["n_hit"].alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))
