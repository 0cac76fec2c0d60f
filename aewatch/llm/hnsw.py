"""Approximate nearest neighbours by navigable small-world graphs, one per shard.

Vectors are dealt to shards of a bounded size by a hash of their id. Each shard is one
task's work: it builds a hierarchy of proximity graphs, kept as flat arrays of
neighbour numbers, then answers the queries as they stream past. The nearest of
all shards are merged at the end.

Levels are prefixes of one random order, each ``SHRINK`` times smaller than the level
below. Insertion and search run over many vectors at once, so their inner loops are array
operations. Links follow the distance between vectors that one extra component has given
the same length; the search follows inner products.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
DEGREE = 24
BUILD_WIDTH = 64
SEARCH_WIDTH = 160
SHRINK = 16
BATCH = 512
QUERY_DIVISOR = 20
NEAREST = 20


class Graph:
    """Hierarchy over the rows of ``vectors`` (distinct, finite)."""

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE, width: int = BUILD_WIDTH, seed: int = 42):
        norms = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.order = np.random.default_rng(seed).permutation(len(vectors))
        scale = (math.sqrt(np.median(norms)) if len(norms) else 0.0) or 1.0
        # Squares of longer vectors would not fit; at this length only their direction counts.
        scales = np.maximum(scale, np.sqrt(norms) / 1e15)
        norms = norms / scales ** 2
        most = norms.max(initial=0.0)
        # The extra component counts from that of a zero vector, so that it stays exact for
        # ordinary vectors beside a very long one.
        extra = -norms / np.maximum(np.sqrt(np.maximum(most - norms, 0.0)) + math.sqrt(most), 1e-300)
        half, one = -(norms + extra ** 2) / 2, np.ones(len(norms))
        wide = np.column_stack([vectors / scales[:, None], extra, half, one])[self.order]
        self.points = wide.astype(np.float32)
        # The product of a point and a place is minus half their squared distance.
        self.places = self.points[:, [*range(wide.shape[1] - 2), -1, -2]]
        self.degree, self.width = degree, width
        sizes = [len(vectors)]
        while sizes[-1] > 4 * SHRINK:
            sizes.append(sizes[-1] // SHRINK)
        self.levels: list[np.ndarray] = []
        for size in reversed(sizes):
            self._add_level(size)

    def _add_level(self, size: int) -> None:
        links = np.full((size, 2 * self.degree), -1, np.int32)
        self.levels.append(links)
        done = min(size, 4 * SHRINK)
        self._link(links, np.arange(done), np.tile(np.arange(done), (done, 1)))
        while done < size:
            new = np.arange(done, min(size, 2 * done, done + BATCH))
            near = self._descend(self.places[new], self.width, limit=done)
            together = self.places[new] @ self.points[new].T
            np.fill_diagonal(together, -np.inf)
            most = min(self.degree, len(new) - 1)
            own = np.argpartition(-together, most - 1, axis=1)[:, :most] + done if most > 0 else near[:, :0]
            self._link(links, new, np.concatenate([near, own], axis=1))
            done = int(new[-1]) + 1

    def _choose(self, at: np.ndarray, candidates: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` diverse neighbours of each node, nearest first, padded with -1.

        A candidate is kept only if it is nearer to the node than to all kept ones.
        """
        candidates = np.sort(np.where(candidates == at[:, None], -1, candidates), axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
        near = np.einsum("nd,nkd->nk", self.places[at], self.points[candidates])
        near[candidates < 0] = -np.inf
        rank = np.argsort(-near, axis=1, kind="stable")[:, :self.width]
        candidates, near = np.take_along_axis(candidates, rank, 1), np.take_along_axis(near, rank, 1)
        between = self.places[candidates] @ self.points[candidates].transpose(0, 2, 1)
        kept, count = np.zeros(candidates.shape, bool), np.zeros(len(at), int)
        for j in range(candidates.shape[1]):
            clear = ~np.any(kept & (between[:, j] > near[:, j, None]), axis=1)
            kept[:, j] = clear & (candidates[:, j] >= 0) & (count < most)
            count += kept[:, j]
        # Free places go to the nearest of the others.
        rank = np.argsort(np.where(candidates < 0, 2, ~kept), axis=1, kind="stable")[:, :most]
        return np.take_along_axis(candidates, rank, 1)

    def _link(self, links: np.ndarray, new: np.ndarray, candidates: np.ndarray) -> None:
        chosen = self._choose(new, candidates, self.degree)
        links[new, :chosen.shape[1]] = chosen
        source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        # Links back, the nearest first where many new nodes chose the same one.
        near = np.einsum("nd,nd->n", self.places[source], self.points[target])
        order = np.lexsort((-near, target))
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        if not len(nodes):
            return
        place = np.arange(len(target)) - np.repeat(first, counts)
        fits = place < 2 * self.degree
        back = np.full((len(nodes), 2 * self.degree), -1, np.int64)
        back[np.repeat(np.arange(len(nodes)), counts)[fits], place[fits]] = source[fits]
        for at in range(0, len(nodes), BATCH):
            part = nodes[at:at + BATCH]
            both = -np.sort(-np.concatenate([links[part], back[at:at + BATCH]], axis=1), axis=1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
            # Neighbours are chosen anew only where they no longer all fit.
            full = (both >= 0).sum(axis=1) > 2 * self.degree
            links[part] = -np.sort(-both, axis=1)[:, :2 * self.degree]
            if full.any():
                chosen = self._choose(part[full], both[full], 2 * self.degree)
                links[part[full]] = -1
                links[part[full], :chosen.shape[1]] = chosen

    def _descend(self, queries: np.ndarray, width: int, limit: int | None = None) -> np.ndarray:
        """Beam search from the top level down; node numbers, nearest first."""
        top = self.levels[0]
        entry = np.tile(np.arange(min(len(top), 4 * SHRINK, limit or len(top))), (len(queries), 1))
        for links in self.levels[:-1]:
            entry = self._beam(links, queries, entry, min(width, 16))
        return self._beam(self.levels[-1], queries, entry, width)

    def _beam(self, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> np.ndarray:
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), len(links) + 1), bool)
        seen[:, -1] = True
        seen[rows[:, None], entry] = True
        near = np.einsum("nd,nkd->nk", queries, self.points[entry])
        near[entry < 0] = -np.inf
        beam, near, opened = self._best(entry, near, np.zeros(entry.shape, bool), width)
        while True:
            waiting = np.where(opened | (beam < 0), -np.inf, near)
            pick = waiting.argmax(axis=1)
            live = np.flatnonzero(waiting[rows, pick] > -np.inf)
            if not len(live):
                return beam
            opened[live, pick[live]] = True
            found = links[beam[live, pick[live]]].astype(np.int64)
            found[seen[live[:, None], found]] = -1
            seen[live[:, None], found] = True
            score = np.einsum("nd,nkd->nk", queries[live], self.points[found])
            score[found < 0] = -np.inf
            b, n, o = self._best(np.concatenate([beam[live], found], axis=1),
                                 np.concatenate([near[live], score], axis=1),
                                 np.concatenate([opened[live], np.zeros(found.shape, bool)], axis=1), width)
            if b.shape[1] > beam.shape[1]:
                more = ((0, 0), (0, b.shape[1] - beam.shape[1]))
                beam = np.pad(beam, more, constant_values=-1)
                near, opened = np.pad(near, more, constant_values=-np.inf), np.pad(opened, more)
            beam[live], near[live], opened[live] = b, n, o

    @staticmethod
    def _best(nodes: np.ndarray, near: np.ndarray, opened: np.ndarray, width: int):
        rank = np.argsort(-near, axis=1, kind="stable")[:, :width]
        nodes, near, opened = (np.take_along_axis(x, rank, 1) for x in (nodes, near, opened))
        return np.where(near == -np.inf, -1, nodes), near, opened

    def search(self, queries: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
        """Row numbers of the ``width`` nearest vectors found per query, padded with -1."""
        wide = np.column_stack([queries, np.zeros((len(queries), 3))]).astype(np.float32)
        found = [self._descend(wide[at:at + BATCH], width) for at in range(0, len(wide), BATCH)]
        return [np.where(f < 0, -1, self.order[f]) for f in found]


class Shard:
    """A graph over the distinct vectors of one shard, with the ids of their copies."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, nearest: int):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        _, first, copy_of = np.unique(self.vectors, axis=0, return_index=True, return_inverse=True)
        copy_of = copy_of.ravel()
        by_node = np.argsort(copy_of, kind="stable")
        starts = np.searchsorted(copy_of[by_node], np.arange(len(first) + 1))
        # More copies than this of one vector can never all be among the nearest.
        self.copies = [by_node[a:min(b, a + nearest + 1)] for a, b in zip(starts[:-1], starts[1:])]
        self.graph, self.nearest = Graph(self.vectors[first]), nearest

    def search(self, ids: np.ndarray, queries: np.ndarray) -> list[np.ndarray]:
        """Columns query id, vector id and exact inner product of the nearest per query."""
        out = []
        found = (row for part in self.graph.search(queries) for row in part)
        for query, vector, nodes in zip(ids, queries.astype(np.float64), found):
            rows = np.concatenate([self.copies[n] for n in nodes[nodes >= 0]])
            rows = rows[self.ids[rows] != query]
            score = (self.vectors[rows].astype(np.float64) * vector).sum(axis=1)
            best = np.lexsort((self.ids[rows], -score))[:self.nearest]
            out.append((np.full(len(best), query), self.ids[rows[best]], score[best]))
        return [np.concatenate(c) for c in zip(*out)]


def usable_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, v) of rows with an id and a finite vector that is not zero, of the most common length."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = table.select(F.col(key).alias("id"), F.col(vector).alias("v")).where(
        F.col("id").isNotNull() & F.forall("v", finite) & F.exists("v", lambda x: x != 0))
    sizes = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("v") == (sizes["size"] if sizes else 0))


def search_neighbours(table: DataFrame, queries, key: str = "vec_id", vector: str = "embedding",
                      nearest: int = NEAREST, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``nearest`` rows found for each query row.

    ``queries`` is a condition on the column ``id`` that picks the query rows. All rows
    but the query's own are candidates. Nearness is the inner product in double
    precision; ties go to the smaller id. Vectors that are null, zero, of another length
    than most, or that hold null or non-finite components take no part. ``key`` is unique.
    """
    rows = usable_vectors(table, key, vector)
    shards = max(1, math.ceil(rows.count() / shard_rows))
    stored = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.lit(0).alias("asks"), "id", "v")
    asked = rows.where(queries).select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
                                       .alias("shard"), F.lit(1).alias("asks"), "id", "v")

    def answer(batches):
        shard, held, index = None, [], None
        for batch in batches:
            which, asks, ids = (c.to_numpy(zero_copy_only=False) for c in batch.columns[:3])
            if not len(ids):
                continue
            vectors = batch.column(3).flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
            cuts = np.flatnonzero((which[1:] != which[:-1]) | (asks[1:] != asks[:-1])) + 1
            for at in np.split(np.arange(len(ids)), cuts):
                if which[at[0]] != shard:
                    shard, held, index = which[at[0]], [], None
                if not asks[at[0]]:
                    held.append((ids[at], vectors[at]))
                    continue
                if held:
                    index = Shard(*(np.concatenate(c) for c in zip(*held)), nearest)
                    held = []
                if index:
                    columns = index.search(ids[at], vectors[at])
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                                     names=["query_id", "vec_id", "score"])

    # Each shard has a partition of its own.
    found = stored.unionByName(asked).repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "asks").mapInArrow(
        answer, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding."""
    return search_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"),
                             F.col("id") % QUERY_DIVISOR == 0)
