"""Nearest neighbours by cosine, with a hierarchical navigable small-world graph for each shard.

Vectors are dealt to shards of bounded size by their hash. A task builds the graph of one shard:
every vector is on the bottom layer, one in :data:`LINKS` also on the next, and so on. A layer
is one flat array with a row of neighbours for each of its vectors. New vectors are inserted a
block at a time, found by the same search that answers queries, and linked both ways; a full row
keeps neighbours that lie in different directions. Every query visits every shard, and the
shards' results are merged.

Equal vectors take one place in a graph, so that a vector with very many copies can't fill all
rows of neighbours; only the copies with the smallest ids can be among the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaglio.llm.common import saved, table

#: Neighbours of a vector on the upper layers; the bottom layer has twice as many.
LINKS = 16
#: Candidates that a search keeps while it inserts a vector and while it answers a query.
INSERT_WIDTH, QUERY_WIDTH = 48, 128
#: Vectors in a shard, about, queries that one task answers in it, and vectors or queries searched at once.
SHARD, QUERIES, BLOCK = 16_384, 65_536, 256
#: Candidates expanded in one step of a search.
STEP = 6


class Layer:
    """Vectors of one layer as positions in the shard, with one row of neighbours each; -1 fills a row."""

    def __init__(self, vectors: np.ndarray, capacity: int, links: int):
        self.vectors, self.links = vectors, links
        self.neighbours = np.full((capacity, links), -1, dtype=np.int32)

    def search(self, queries: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest vectors found for each query from its entries, nearest first: positions and cosines."""
        count, size = len(queries), len(self.neighbours)
        seen = np.zeros((count, size), dtype=bool)
        rows = np.arange(count)
        found = np.full((count, width), -1, dtype=np.int32)
        score = np.full((count, width), -2.0, dtype=np.float32)
        done = np.ones((count, width), dtype=bool)
        k = min(width, entries.shape[1])
        found[:, :k], done[:, :k] = entries[:, :k], entries[:, :k] < 0
        score[:, :k] = np.where(done[:, :k], -2, np.einsum("qkd,qd->qk", self.vectors[entries[:, :k]], queries))
        seen[rows[:, None], entries] = True
        while True:
            open_score = np.where(done, -3, score)
            step = np.argpartition(-open_score, STEP - 1, axis=1)[:, :STEP]
            usable = np.take_along_axis(open_score, step, 1) > -2
            active = np.flatnonzero(usable.any(axis=1))
            if not len(active):
                order = np.argsort(-score, axis=1, kind="stable")
                return np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
            np.put_along_axis(done, step, True, 1)
            step, usable = step[active], usable[active]
            near = self.neighbours[np.where(usable, found[active[:, None], step], 0)]
            keys = (active[:, None, None].astype(np.int64) * size + near)[(near >= 0) & usable[:, :, None]]
            keys = np.sort(keys[~seen.reshape(-1)[keys]])
            keys = keys[np.diff(keys, prepend=-1) > 0]
            seen.reshape(-1)[keys] = True
            row, new = np.divmod(keys, size)
            value = np.einsum("nd,nd->n", self.vectors[new], queries[row])
            better = value > score.min(axis=1)[row]
            row, new, value = row[better], new[better], value[better]
            if not len(row):
                continue
            place = np.arange(len(row)) - np.searchsorted(row, row)
            wide = int(place.max()) + 1
            more, more_score = np.full((count, wide), -1, dtype=np.int32), np.full((count, wide), -2.0, dtype=np.float32)
            more[row, place], more_score[row, place] = new, value
            touched = np.unique(row)
            joined = np.concatenate([score[touched], more_score[touched]], axis=1)
            best = np.argpartition(-joined, width - 1, axis=1)[:, :width]
            score[touched] = np.take_along_axis(joined, best, 1)
            found[touched] = np.take_along_axis(np.concatenate([found[touched], more[touched]], axis=1), best, 1)
            open_ones = np.concatenate([done[touched], more[touched] < 0], axis=1)
            done[touched] = np.take_along_axis(open_ones, best, 1)

    def diverse(self, own: np.ndarray, near: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Up to ``links`` of the candidates of each vector ``own``, nearest first, that are closer to it than to one taken before.

        Places left over go to the nearest of the others.
        """
        valid = near >= 0
        own_vectors = self.vectors[near]
        towards = own_vectors @ own_vectors.transpose(0, 2, 1)
        taken = np.zeros(near.shape, dtype=bool)
        for k in range(near.shape[1]):
            blocked = (taken & (towards[:, k] > score[:, k, None])).any(axis=1)
            taken[:, k] = valid[:, k] & ~blocked & (taken.sum(axis=1) < self.links)
        order = np.argsort(np.where(taken, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, : self.links]
        out = np.take_along_axis(np.where(valid, near, -1), order, 1)
        return np.pad(out, ((0, 0), (0, self.links - out.shape[1])), constant_values=-1)

    def link(self, new: np.ndarray, near: np.ndarray, score: np.ndarray) -> None:
        """Give each new vector its row, and each of its neighbours the way back."""
        self.neighbours[new] = rows = self.diverse(new, near, score)
        source, target = np.repeat(new, self.links), rows.reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        owners, starts, counts = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(owners), int(counts.max(initial=0))), -1, dtype=np.int32)
        back[np.repeat(np.arange(len(owners)), counts), np.arange(len(target)) - np.repeat(starts, counts)] = source
        free = (self.neighbours[owners] < 0).sum(axis=1)
        wide = np.concatenate([self.neighbours[owners], back], axis=1)
        fits = counts <= free
        order = np.argsort(wide[fits] < 0, axis=1, kind="stable")[:, : self.links]
        self.neighbours[owners[fits]] = np.take_along_axis(wide[fits], order, 1)
        full, wide = owners[~fits], wide[~fits]
        if len(full):
            value = np.where(wide < 0, -2, np.einsum("nkd,nd->nk", self.vectors[wide], self.vectors[full]))
            nearest = np.argpartition(-value, self.links - 1, axis=1)[:, : self.links]
            self.neighbours[full] = np.take_along_axis(wide, nearest, 1)


class Graph:
    """A hierarchical navigable small-world graph over unit vectors, whose order decides their layers."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.layers = vectors, []
        size = len(vectors)
        while size:
            self.layers.append(Layer(vectors, size, LINKS * (1 if self.layers else 2)))
            size //= LINKS
        at = 0
        while at < len(vectors):
            end = min(len(vectors), at + max(1, min(BLOCK, at)))
            self._insert(at, end)
            at = end

    @classmethod
    def stored(cls, vectors: np.ndarray, layers: list[bytes]) -> Graph:
        """The graph over the same vectors from the flat neighbour arrays of its layers."""
        graph = cls(vectors[:0])
        graph.vectors = vectors
        for flat in layers:
            layer = Layer(vectors, 0, LINKS * (1 if graph.layers else 2))
            layer.neighbours = np.frombuffer(flat, dtype=np.int32).reshape(-1, layer.links)
            graph.layers.append(layer)
        return graph

    def _insert(self, first: int, last: int) -> None:
        """Insert the vectors from ``first`` to ``last``; the first ones of a shard are also on the upper layers."""
        new = np.arange(first, last, dtype=np.int32)
        queries = self.vectors[first:last]
        entries = np.zeros((len(new), 1), dtype=np.int32)
        among = queries @ queries.T
        np.fill_diagonal(among, -2)
        for layer in reversed(self.layers):
            if first >= len(layer.neighbours):
                entries = layer.search(queries, entries, STEP)[0]
                continue
            own = new[new < len(layer.neighbours)]
            near, score = layer.search(queries, entries, INSERT_WIDTH) if first else (np.full((len(new), 1), -1, np.int32), np.full((len(new), 1), -2.0, np.float32))
            entries = near[:, :4] if first else entries
            # the vectors of a block don't find each other in the graph yet
            peers = among[: len(own), : len(own)]
            closest = np.argsort(-peers, axis=1)[:, : self.layers[0].links]
            both = np.concatenate([near[: len(own)], np.where(np.take_along_axis(peers, closest, 1) > -2, own[closest], -1)], axis=1)
            value = np.concatenate([score[: len(own)], np.take_along_axis(peers, closest, 1)], axis=1)
            order = np.argsort(-value, axis=1, kind="stable")[:, : INSERT_WIDTH]
            if len(own):
                layer.link(own, np.take_along_axis(both, order, 1).astype(np.int32), np.take_along_axis(value, order, 1))

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Positions of the nearest vectors found for each query, nearest first; -1 where there are fewer."""
        entries = np.zeros((len(queries), 1), dtype=np.int32)
        for layer in self.layers[:0:-1]:
            entries = layer.search(queries, entries, STEP)[0]
        return self.layers[0].search(queries, entries, width)[0]


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """The directions of the vectors in double precision; any finite length but zero will do."""
    _, power = np.frexp(np.abs(vectors).max(axis=1, initial=0))
    vectors = np.ldexp(vectors, -power[:, None])
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each vector in ``a`` with those in the same row of ``b``, in double precision."""
    (a, b) = (np.ldexp(x, -np.frexp(np.abs(x).max(axis=-1, initial=0))[1][..., None]) for x in (a, b))
    lengths = np.sqrt(np.einsum("qd,qd->q", a, a))[:, None] * np.sqrt(np.einsum("qkd,qkd->qk", b, b))
    return np.einsum("qd,qkd->qk", a, b) / lengths


def usable(vectors: DataFrame, vec_id: Column, vector: Column) -> DataFrame:
    """``vec_id, vector`` of every row with an id and a vector that has a direction, in double precision."""
    own = vectors.select(vec_id.cast("long").alias("vec_id"), vector.cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return own.filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, dims)


def build_index(vectors: DataFrame, nearest: int, shard: int = SHARD) -> DataFrame:
    """``dims, shard, ids, vectors, layers``: the graph of each shard, its layers as flat arrays of neighbours.

    ``vectors`` has ``vec_id`` and ``vector``. Of equal vectors, only those with the ``nearest + 1``
    smallest ids can be among the nearest of any, so no others are indexed. Vectors of different
    lengths are apart.
    """
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    first = saved(vectors.withColumn("copy", F.row_number().over(by_id)).filter(F.col("copy") <= nearest + 1).drop("copy"), "indexed_vectors")
    sizes = saved(first.groupBy(F.size("vector").alias("dims")).agg(F.ceil(F.count("*") / shard).cast("int").alias("shards")), "shard_counts")
    dealt = first.withColumn("dims", F.size("vector")).join(sizes, "dims")
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("vector"), "shards").cast("int"))

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        own = _matrix(rows["vector"], key[0].as_py())
        graph = Graph(unit_vectors(own).astype(np.float32))
        layers = [layer.neighbours.tobytes() for layer in graph.layers]
        cells = {"dims": key[0], "shard": key[1], "ids": rows["vec_id"].to_numpy().tobytes(), "vectors": own.tobytes(), "layers": layers}
        return pa.table({name: pa.array([x], x.type if isinstance(x, pa.Scalar) else None) for name, x in cells.items()})

    schema = "dims int, shard int, ids binary, vectors binary, layers array<binary>"
    return saved(dealt.groupBy("dims", "shard").applyInArrow(run, schema), "graphs")


def nearest_vectors(queries: DataFrame, index: DataFrame, nearest: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``nearest`` indexed vectors found for each query, never itself.

    ``queries`` has ``vec_id`` and ``vector``. Blocks of queries go to every shard of their length
    of vector; every task holds one shard and :data:`QUERIES` queries at most, about.
    """
    blocks = max(1, -(-queries.count() // QUERIES))
    packed = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    packed = packed.groupBy(F.size("vector").alias("dims"), "block").agg(F.collect_list("vec_id").alias("ids"), F.flatten(F.collect_list("vector")).alias("vectors"))
    shards = index.select(*(F.col(c).alias(c) for c in ("dims", "shard")))
    sent = packed.join(shards, "dims")
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def run(key: tuple, graphs: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(graphs) and len(asked):
            dims = key[0].as_py()
            ids = np.frombuffer(graphs["ids"][0].as_py(), dtype=np.int64)
            own = np.frombuffer(graphs["vectors"][0].as_py()).reshape(-1, dims)
            graph = Graph.stored(unit_vectors(own).astype(np.float32), graphs["layers"][0].as_py())
            asking, wanted = asked["ids"].combine_chunks().flatten().to_numpy(), _matrix(asked["vectors"], dims)
            for at in range(0, len(asking), BLOCK):
                query, vector = asking[at : at + BLOCK], wanted[at : at + BLOCK]
                near = graph.search(unit_vectors(vector).astype(np.float32), QUERY_WIDTH)
                score = np.where((near < 0) | (ids[near] == query[:, None]), -np.inf, cosines(vector, own[near]))
                order = np.lexsort((ids[near], -score), axis=1)[:, :nearest]
                cells = [np.repeat(query, order.shape[1]), np.take_along_axis(ids[near], order, 1).ravel(), np.take_along_axis(score, order, 1).ravel()]
                found.append([x[cells[2] > -np.inf] for x in cells])
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ["dims", "shard", "block"]
    found = held.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(run, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest embeddings of every one whose id is divisible by 50."""
    vectors = usable(table(spark, source_dir, "embeddings"), F.col("vec_id"), F.col("embedding"))
    return nearest_vectors(vectors.filter("vec_id % 50 = 0"), build_index(vectors, 5), 5)
