"""SimHash near-duplicates by the generalised pigeonhole principle.

Each text gets a 64-bit fingerprint. Texts whose fingerprints differ in at most
``max_bits`` bits are linked, and linked texts form groups. To find the links, the
bits are divided into partitions, with correlated bits kept together, and each
partition gets a threshold of its own. If the thresholds add up to
``max_bits - partitions + 1``, any two linked fingerprints agree up to the
threshold in at least one partition. Dynamic programming picks the division with
the fewest expected probes and comparisons, so few wide partitions are used on
large corpora and more narrow ones on small corpora.

Equal fingerprints are one node from the start. A group of candidates that is too
large for one task is divided again by the bits not yet used, which loses no link.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aewatch.llm.arrow import struct_udf
from aewatch.llm.components import connected_components
from aewatch.session import ensure_checkpoint_dir

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
# Candidates that one task compares with each other; larger groups are divided again.
GROUP_ROWS = 4_096
CHUNK = 1 << 16
# Cost of shuffling one probe, in comparisons.
PROBE_COST = 40.0

_LOWER = bytes(c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned SimHash over word shingles; 0 without words.

    Words are lower-cased (A-Z) and split at ASCII white space. Repeated shingles count
    each time. A bit is set if it is set in over half of the shingle hashes.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    size = min(shingle_words, len(words))
    starts = [0] + [e + 1 for e in ends[:len(words) - size]]
    total, ends = np.zeros(BITS, np.int64), ends[size - 1:]
    for at in range(0, len(starts), CHUNK):
        hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts[at:at + CHUNK], ends[at:at + CHUNK])],
                          "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(starts), bitorder="little").view("<u8")[0])


@dataclass(frozen=True)
class Part:
    """One partition: its bit mask and how many of its bits a probe may flip."""

    mask: int
    threshold: int

    def flips(self) -> list[int]:
        """What to XOR a key with for all probes, the key itself first."""
        bits = [1 << b for b in range(BITS) if self.mask >> b & 1]
        return [sum(c) for k in range(self.threshold + 1) for c in combinations(bits, k)]


def _grouped_bits(together: np.ndarray, parts: int) -> list[list[int]]:
    """Equal-sized partitions; each grows by the bit most correlated with it."""
    left, out = list(range(len(together))), []
    for n in range(parts, 0, -1):
        size = -(-len(left) // n)
        own = [left.pop(0)]
        while len(own) < size:
            own.append(left.pop(int(np.argmax(together[np.ix_(left, own)].sum(axis=1)))))
        out.append(own)
    return out


def _within(chance: list[float], most: int) -> np.ndarray:
    """Chance that at most 0, 1, ... ``most`` of independent events happen."""
    exact = np.zeros(most + 1)
    exact[0] = 1.0
    for p in chance:
        exact[1:] = exact[1:] * (1 - p) + exact[:-1] * p
        exact[0] *= 1 - p
    return np.cumsum(exact)


def plan_parts(n: int, ones: np.ndarray, max_bits: int = MAX_BITS) -> list[Part]:
    """Partitions and thresholds with the least expected work for ``n`` fingerprints.

    ``ones[i, j]`` counts the fingerprints with both bit i and bit j set. Partitions that
    need no probe are left out.
    """
    n = max(n, 1)
    share = np.clip(np.diag(ones) / n, 1e-6, 1 - 1e-6)
    spread = np.sqrt(share * (1 - share))
    together = np.abs(ones / n - np.outer(share, share)) / np.outer(spread, spread)
    best: tuple[float, list[Part]] | None = None
    for m in range(1, max_bits + 2):
        groups = _grouped_bits(together, m)
        # costs[used]: least cost with thresholds (each plus one) adding up to ``used``.
        need = max_bits + 1
        costs: list[tuple[float, list[Part]]] = [(0.0, [])] + [(np.inf, [])] * need
        for bits in groups:
            near = _within([2 * share[b] * (1 - share[b]) for b in bits], max_bits)
            mask, options = sum(1 << b for b in bits), [(0.0, None)]
            for t in range(min(max_bits, len(bits) - 1) + 1):
                part = Part(mask, t)
                probes = len(part.flips())
                options.append((PROBE_COST * n * probes + n * n / 2 * near[t], part))
            costs = [min(((costs[u - k][0] + cost, costs[u - k][1] + [part] * (part is not None))
                          for k, (cost, part) in enumerate(options) if k <= u), key=lambda c: c[0])
                     for u in range(need + 1)]
        if best is None or costs[need][0] < best[0]:
            best = costs[need]
    return best[1]


def _bits_together(nodes: DataFrame) -> np.ndarray:
    """How many fingerprints have each pair of bits set."""
    def count(batches):
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy().astype("<i8")
            for at in range(0, len(values), CHUNK):
                rows = values[at:at + CHUNK].view(np.uint8).reshape(-1, 8)
                bits = np.unpackbits(rows, axis=1, bitorder="little").astype(np.float32)
                total += bits.T @ bits
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS), pa.int32()), pa.array(total.ravel().astype(np.int64))],
            names=["pair", "n"])

    sums = np.zeros(BITS * BITS)
    for pair, n in nodes.select("fp").mapInArrow(count, "pair int, n long").groupBy("pair").agg(
            F.sum("n")).collect():
        sums[pair] = n
    return sums.reshape(BITS, BITS)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _literal(value: int):
    return F.lit(_signed(value)).cast("long")


def _divided(rows: DataFrame, max_bits: int) -> DataFrame:
    """Divide groups again: of ``max_bits + 1`` slices of their unused bits, one agrees."""
    @F.arrow_udf(returnType="array<long>")
    def slices(used: pa.Array) -> pa.Array:
        kinds = {}
        for u in pa.compute.unique(used).to_pylist():
            free = [b for b in range(BITS) if not u >> b & 1]
            kinds[u] = [_signed(sum(1 << b for b in free[i::max_bits + 1])) for i in range(max_bits + 1)]
        return pa.array([kinds[u] for u in used.to_pylist()], pa.list_(pa.int64()))

    return rows.withColumn("slice", F.explode(slices("used"))).select(
        F.xxhash64("place", "key", "slice").alias("place"),
        F.col("fp").bitwiseAND(F.col("slice")).alias("key"),
        F.col("used").bitwiseOR(F.col("slice")).alias("used"), "fp", "node")


def _spanning_links(place: np.ndarray, fp: np.ndarray, node: np.ndarray, max_bits: int) -> np.ndarray:
    """Compare all rows of each group; return (row, root) with one link per joined row.

    Rows of a group are adjacent. ``place`` numbers the groups.
    """
    root, fp = np.arange(len(fp)), fp.view(np.uint64)
    _, first, size = np.unique(place, return_index=True, return_counts=True)
    left = np.repeat(size, size) - (np.arange(len(fp)) - np.repeat(first, size))
    at = np.arange(len(fp))
    for step in range(1, int(size.max(initial=0))):
        at = at[left[at] > step]
        near = at[np.bitwise_count(fp[at] ^ fp[at + step]) <= max_bits]
        a, b = root[near], root[near + step]
        while len(open_ := np.flatnonzero(a != b)):
            a, b = a[open_], b[open_]
            low = np.where(node[a] <= node[b], a, b)
            high = a + b - low
            root[high] = low
            while not np.array_equal(root, up := root[root]):
                root = up
            a, b = root[a], root[b]
    joined = np.flatnonzero(root != np.arange(len(fp)))
    return np.stack([node[joined], node[root[joined]]])


def _links(rows: DataFrame, max_bits: int) -> DataFrame:
    """Verified links (a, b) between nodes of the same group, as spanning stars."""
    def compare(batches):
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            part = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            part = part if rest is None else np.concatenate([rest, part], axis=1)
            change = np.any(part[:2, 1:] != part[:2, :-1], axis=0)
            group = np.concatenate([[0], np.cumsum(change)])
            cut = int(np.searchsorted(group, group[-1]))
            rest = part[:, cut:]
            if cut:
                yield linked(group[:cut], part[:, :cut])
        if rest is not None:
            yield linked(np.zeros(rest.shape[1], np.int64), rest)

    def linked(group, part):
        a, b = _spanning_links(group, part[2], part[3], max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return (rows.select("place", "key", "fp", "node").repartition("place", "key")
            .sortWithinPartitions("place", "key").mapInArrow(compare, "a long, b long"))


def find_links(nodes: DataFrame, max_bits: int = MAX_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links that connect all ``nodes`` (fp long, distinct; node long) within ``max_bits``."""
    ones = _bits_together(nodes)
    parts = plan_parts(nodes.count(), ones, max_bits)
    probes = [F.struct(F.lit(i).cast("long").alias("place"),
                       F.col("fp").bitwiseAND(_literal(p.mask)).bitwiseXOR(_literal(f)).alias("key"),
                       _literal(p.mask).alias("used"))
              for i, p in enumerate(parts) for f in p.flips()]
    rows = nodes.select(F.explode(F.array(*probes)).alias("p"), "fp", "node").select("p.*", "fp", "node")
    found = None
    while True:
        large = rows.groupBy("place", "key").count().where(F.col("count") > group_rows).drop(
            "count").checkpoint()
        done = large.isEmpty()
        links = _links(rows if done else rows.join(large, ["place", "key"], "left_anti"), max_bits)
        found = links if found is None else found.unionByName(links)
        if done:
            return found
        rows = _divided(rows.join(large, ["place", "key"], "left_semi"), max_bits).distinct()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(``key``, fingerprint long, component_id) for every row of ``docs``.

    ``component_id`` is the smallest key reachable over fingerprints that differ in at
    most ``max_bits`` bits, the row's own included. Null and empty texts have
    fingerprint 0 and are linked like any other. ``key`` is an integer without nulls;
    rows that repeat it stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def start():
        return lambda value: (_signed(fingerprint(value, shingle_words)),)

    prints = docs.select(F.col(key).alias("id"), struct_udf("fp long", start)(F.col(text)).alias("s")).select(
        "id", F.col("s")["fp"].alias("fp")).checkpoint()
    nodes = prints.groupBy("fp").agg(F.min("id").cast("long").alias("node")).checkpoint()
    groups = connected_components(find_links(nodes, max_bits))
    labels = nodes.join(groups, "node", "left").select(
        "fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fp").select(F.col("id").alias(key), F.col("fp").alias("fingerprint"),
                                            "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (hex) and near-duplicate group of each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
