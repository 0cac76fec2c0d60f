"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated at random and hashed to the axis it lies nearest to, with its sign. The
rotation is three rounds of random signs and a fast Hadamard transform. A table joins
several such hashes into one place. Besides its own place a vector visits those where one hash
takes the second nearest axis. Vectors that meet in a place are compared exactly.

More rows need more hashes per table, so that places stay small, and more tables, so that links
are still found. Both numbers come from the row count and from a trial with vectors at exactly
the least similarity.

Equal vectors are one node with a count. Links are counted, not listed: a pair that
meets in several places counts in the first of them only. The rows of a crowded place are
dealt to blocks, and each pair of blocks is a task's work of its own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aewatch.llm.components import connected_components
from aewatch.session import ensure_checkpoint_dir

LEAST_COSINE = 0.93
# Share of links at the least similarity that the tables must find.
WANTED_RECALL = 0.995
PLACE_ROWS = 256
BLOCK_ROWS = 4_096
TRIALS = 2_000
CHUNK = 1 << 20
ROUNDS = 3
SEED = 42


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of the rows; their length is a power of two."""
    half, size = 1, x.shape[1]
    while half < size:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), size)
        half *= 2
    return x


@dataclass(frozen=True)
class Tables:
    """Hash tables for vectors of ``size`` components."""

    size: int
    tables: int
    hashes: int

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """(row, table, visit): the places of each vector; the first visit is its own place."""
        width = 1 << max(0, self.size - 1).bit_length()
        signs = np.random.default_rng(SEED).choice([-1.0, 1.0], (self.tables, self.hashes, ROUNDS, width))
        padded = np.zeros((len(vectors), width))
        padded[:, :self.size] = vectors
        out = np.zeros((len(vectors), self.tables, 1 + self.hashes), np.int64)
        rows = np.arange(len(vectors))
        for table in range(self.tables):
            out[:, table] = table
            for h in range(self.hashes):
                turned = padded
                for flips in signs[table, h]:
                    turned = _hadamard(turned * flips)
                length = np.abs(turned)
                nearest = length.argmax(axis=1)
                length[rows, nearest] = -1.0
                second = length.argmax(axis=1)
                axes = np.repeat(nearest[:, None], 1 + self.hashes, axis=1)
                axes[:, 1 + h] = second
                out[:, table] = out[:, table] * (2 * width) + 2 * axes + (turned[rows[:, None], axes] > 0)
        return out


def plan_tables(size: int, rows: int, least: float = LEAST_COSINE) -> Tables:
    """Tables whose places hold about ``PLACE_ROWS`` unrelated rows or fewer and that find the
    wanted share of pairs with cosine ``least``."""
    axes = 2 << max(0, size - 1).bit_length()
    hashes = max(1, math.ceil(math.log(max(1.0, rows / PLACE_ROWS), axes)))
    rng = np.random.default_rng(SEED)
    a, b = rng.standard_normal((2, TRIALS, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    one = Tables(size, 1, hashes)
    met = one.places(a)[:, 0, :, None] == one.places(least * a + math.sqrt(1 - least * least) * b)[:, 0, None, :]
    miss = 1 - np.clip(met.any(axis=(1, 2)).mean(), 0.01, 1 - 1e-6)
    return Tables(size, max(1, math.ceil(math.log(1 - WANTED_RECALL, miss))), hashes)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _met_before(a: np.ndarray, b: np.ndarray, place: int, visits: int) -> np.ndarray:
    """Whether the vectors with places ``a`` and ``b`` (rows side by side) share a smaller place."""
    before = np.zeros(len(a), bool)
    for i in range(a.shape[1]):
        for j in range(i // visits * visits, i // visits * visits + visits):
            before |= (a[:, i] == b[:, j]) & (a[:, i] < place)
    return before


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Point the roots of linked rows ``a`` and ``b`` to the smallest of each group."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, up := root[root]):
            root[:] = up


class Comparer:
    """Links inside one place, between two blocks of its rows or within one."""

    def __init__(self, tables: dict[int, Tables], least: float):
        self.tables, self.least = tables, least

    def links(self, place: int, within: bool, second: np.ndarray, node: np.ndarray, copies: np.ndarray,
              vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(node, linked rows counted here, smallest node it is joined to) of all linked nodes."""
        order = np.argsort(node)
        second, node, copies, unit = second[order], node[order], copies[order], _unit(vectors[order])
        plan = self.tables[unit.shape[1]]
        places = plan.places(unit).reshape(len(unit), -1)
        count, root, linked = np.zeros(len(node), np.int64), np.arange(len(node)), np.zeros(len(node), bool)
        left = np.arange(len(node)) if within else np.flatnonzero(~second)
        right = left if within else np.flatnonzero(second)
        step = max(1, CHUNK // max(1, len(right)))
        for at in range(0, len(left), step):
            part = left[at:at + step]
            i, j = np.nonzero(unit[part] @ unit[right].T >= self.least)
            i, j = part[i], right[j]
            if within:
                i, j = i[i < j], j[i < j]
            linked[i] = linked[j] = True
            _unite(root, i, j)
            new = ~_met_before(places[i], places[j], place, 1 + plan.hashes)
            np.add.at(count, i[new], copies[j[new]])
            np.add.at(count, j[new], copies[i[new]])
        return node[linked], count[linked], node[root[linked]]


def _find_links(nodes: DataFrame, least: float, block_rows: int) -> DataFrame:
    """(node, n, joined) per place and node: newly counted links and a node of the same group."""
    largest = nodes.groupBy("size", "label").count().groupBy("size").agg(F.max("count")).collect()
    tables = {size: plan_tables(size, rows, least) for size, rows in largest}
    comparer = Comparer(tables, least)

    def visit(batches):
        for batch in batches:
            sizes = batch.column(0).to_numpy()
            places = [None] * len(sizes)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                vectors = np.array(batch.column(3).take(pa.array(at)).flatten()).reshape(len(at), size)
                for row, own in zip(at, tables[size].places(_unit(vectors)).reshape(len(at), -1)):
                    places[row] = np.unique(own)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(places, pa.list_(pa.int64()))], [*batch.schema.names, "places"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    visits = nodes.mapInArrow(visit, f"{kinds}, places array<long>").select(
        F.explode("places").alias("place"), *nodes.columns)
    key = ["size", "label", "place"]
    crowded = visits.groupBy(*key).count().where(F.col("count") > block_rows).select(
        *key, F.ceil(F.col("count") / block_rows).alias("blocks")).checkpoint()
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = visits.join(crowded, key, "left").withColumn("own", F.pmod(F.xxhash64("node"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    pairs = dealt.select(*key, F.least("own", "other").alias("first"), F.greatest("own", "other").alias("last"),
                         (F.col("own") > F.col("other")).alias("second"), "node", "copies", "v")
    group = [*key, "first", "last"]

    def compare(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            if not table.num_rows:
                continue
            keys = np.stack([table.column(c).to_numpy() for c in group])
            cuts = np.flatnonzero(np.any(keys[:, 1:] != keys[:, :-1], axis=0)) + 1
            starts = [0, *cuts.tolist()]
            for a, b in zip(starts, starts[1:]):
                yield from answer(table.slice(a, b - a))
            held = table.slice(starts[-1]).combine_chunks()
        if held is not None:
            yield from answer(held)

    def answer(rows):
        if rows.num_rows < 2:
            return
        rows = rows.combine_chunks()
        size, place, first, last = (rows.column(c)[0].as_py() for c in ("size", "place", "first", "last"))
        vectors = rows.column("v").chunk(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        found = comparer.links(place, first == last, *(rows.column(c).to_numpy() for c in ("second", "node", "copies")),
                               vectors)
        if len(found[0]):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["node", "n", "joined"])

    # A block that meets another one is marked by its side; a block on its own has one side only.
    return pairs.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare, "node long, n long, joined long")


def near_duplicate_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                           least: float = LEAST_COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(``key``, n_links, component_id, kept) for every row of ``table``.

    Rows with equal labels are linked if their cosine, in double precision, is ``least`` or
    more. ``n_links`` counts the rows linked directly, ``component_id`` is the smallest key reachable,
    and the row that has it is ``kept``. Rows with a null label, key or vector, with a zero vector or
    with null or non-finite components stay alone; so do vectors of different lengths. ``key`` is a unique
    integer. Other columns are ignored.
    """
    ensure_checkpoint_dir(table.sparkSession)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(label).alias("group"), F.col(vector).alias("v"))
    usable = rows.where(F.col("id").isNotNull() & F.col("group").isNotNull() & F.forall("v", finite)
                        & F.exists("v", lambda x: x != 0)).select(
        "id", F.size("v").alias("size"), F.xxhash64("group").alias("label"), "v")
    same = ["size", "label", "v"]
    nodes = usable.groupBy(*same).agg(F.min("id").alias("node"), F.count("*").alias("copies")).select(
        "size", "label", "node", "v", "copies").checkpoint()
    found = _find_links(nodes, least, block_rows).checkpoint()
    links = found.groupBy("node").agg(F.sum("n").alias("n"))
    groups = connected_components(found.where(F.col("node") != F.col("joined")).select(
        F.col("node").alias("a"), F.col("joined").alias("b"))).withColumnRenamed("component", "component_id")
    linked = nodes.where(F.col("copies") > 1).select("node").union(links.select("node")).distinct()
    # Only rows with a link of their own meet their node again.
    told = linked.join(nodes, "node").join(links, "node", "left").join(groups, "node", "left").select(
        *same, (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"))
    members = usable.join(told, same).select("id", "n_links", "component_id")
    component = F.coalesce("component_id", "id")
    return rows.select("id").join(members, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
