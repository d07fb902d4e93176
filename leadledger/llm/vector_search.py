"""Approximate nearest neighbours by largest inner product, over sharded small-world graphs.

Each shard of distinct vectors becomes one hierarchical navigable small-world graph, kept as
flat neighbour arrays in one row. Blocks of queries visit every shard, and the best results of
all shards are merged. Shards have a fixed size, so memory per task does not grow with the table.

Inner products are no distance, so vectors get one more component that gives all of them the
same length; then the nearest by angle is the one with the largest product for a query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadledger.llm.tables import settle

_NONE = -1


@dataclass
class SmallWorldGraph:
    """Vectors in order of falling level, and for each level the neighbours of its first nodes."""

    vectors: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int = 16, reach: int = 48, batch: int = 512,
              seed: int = 11) -> tuple[SmallWorldGraph, np.ndarray]:
        """The graph over ``vectors``, and the row that each of its nodes had in ``vectors``.

        ``degree`` neighbours are kept on upper levels, twice as many on the lowest. They are chosen from the
        ``reach`` nearest nodes of the level, found exactly by products of whole batches, and from the neighbours
        on the level above, which are farther apart and keep distant groups connected.
        """
        count = len(vectors)
        heights = np.random.default_rng(seed).exponential(1 / np.log(degree), count).astype(int)
        order = np.argsort(-heights, kind="stable")
        heights = heights[order]
        plain = vectors[order].astype(np.float32)
        lengths = np.einsum("ij,ij->i", plain, plain)
        even = np.sqrt(np.maximum(lengths.max() - lengths, 0))[:, None]
        graph = cls(np.concatenate([plain, even], axis=1), [
            np.full((int((heights >= level).sum()), degree * (1 + (level == 0))), _NONE, np.int32)
            for level in range(heights[0] + 1)])
        for level in range(len(graph.levels) - 1, -1, -1):
            graph._link_level(level, reach, batch)
        return graph, order

    def _link_level(self, level: int, reach: int, batch: int) -> None:
        """Choose the neighbours of a level's nodes, then offer every node to those that it has chosen."""
        links = self.levels[level]
        rows, above = self.vectors[:len(links)], self.levels[level + 1] if level + 1 < len(self.levels) else links[:0]
        for at in range(0, len(links), batch):
            nodes = np.arange(at, min(at + batch, len(links)))
            near = rows[nodes] @ rows.T
            near[np.arange(len(nodes)), nodes] = -np.inf
            width = min(reach, len(links))
            found = np.argpartition(-near, width - 1, axis=1)[:, :width].astype(np.int32)
            far = np.full((len(nodes), above.shape[1]), _NONE, np.int32)
            known = above[at:at + batch]
            far[:len(known)] = known
            far[(far[:, :, None] == found[:, None, :]).any(axis=2)] = _NONE
            found = np.concatenate([found, far], axis=1)
            near = np.where(found == _NONE, -np.inf, np.take_along_axis(near, np.maximum(found, 0), 1))
            links[nodes] = self._choose(found, near, links.shape[1], found.shape[1])
        takers = links.reshape(-1)
        givers = np.repeat(np.arange(len(links), dtype=np.int32), links.shape[1])[takers != _NONE]
        takers = takers[takers != _NONE]
        # A node takes as many offers as it has places; the nearest ones come first.
        nearness = np.concatenate([np.einsum("ij,ij->i", rows[takers[i:i + 65536]], rows[givers[i:i + 65536]])
                                   for i in range(0, len(takers), 65536)] or [np.zeros(0)])
        order = np.lexsort((-nearness, takers))
        takers, givers = takers[order], givers[order]
        place = np.arange(len(takers)) - np.searchsorted(takers, takers)
        offered = np.full_like(links, _NONE)
        kept = place < links.shape[1]
        offered[takers[kept], place[kept]] = givers[kept]
        for at in range(0, len(links), batch):
            both = np.concatenate([links[at:at + batch], offered[at:at + batch]], axis=1)
            both.sort(axis=1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = _NONE
            near = np.einsum("ijk,ik->ij", self.vectors[both], rows[at:at + batch])
            offered[at:at + batch] = self._choose(both, np.where(both == _NONE, -np.inf, near), links.shape[1], both.shape[1])
        links[:] = offered

    def _choose(self, found: np.ndarray, near: np.ndarray, degree: int, reach: int) -> np.ndarray:
        """Up to ``degree`` of the candidates: first those nearer to the node than to any chosen before."""
        width = min(reach, found.shape[1])
        top = np.argsort(-near, axis=1, kind="stable")[:, :width]
        found, near = np.take_along_axis(found, top, 1), np.take_along_axis(near, top, 1)
        usable = np.isfinite(near)
        rows = self.vectors[found]
        between = rows @ rows.transpose(0, 2, 1)
        chosen = np.zeros_like(usable)
        for c in range(width):
            blocked = (chosen & (between[:, c] > near[:, c:c + 1])).any(axis=1)
            chosen[:, c] = usable[:, c] & ~blocked
        # Places that are left go to the nearest of the others.
        rank = np.argsort(np.where(chosen, 0, np.where(usable, 1, 2)), axis=1, kind="stable")[:, :degree]
        out = np.full((len(found), degree), _NONE, np.int32)
        out[:, :rank.shape[1]] = np.where(np.take_along_axis(usable, rank, 1), np.take_along_axis(found, rank, 1), _NONE)
        return out

    def search_level(self, level: int, queries: np.ndarray, entry: np.ndarray, reach: int,
                     steps: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """Beam search of many queries at once: ids and products of the ``reach`` best, best first.

        Each round opens the ``steps`` best nodes of every beam that has unopened ones.
        """
        links, count = self.levels[level], len(queries)
        every = np.arange(count)
        seen = np.zeros((count, len(links) + 1), bool)  # the last column is for missing neighbours
        seen[:, _NONE] = True
        seen[every, entry] = True
        ids = np.full((count, reach), _NONE, np.int32)
        near = np.full((count, reach), -np.inf, np.float32)
        opened = np.ones((count, reach), bool)
        ids[:, 0], near[:, 0], opened[:, 0] = entry, np.einsum("ij,ij->i", self.vectors[entry], queries), False
        live = every
        while live.size:
            # Beams are sorted, so the first unopened places are the best.
            picks = np.argsort(opened[live], axis=1, kind="stable")[:, :steps]
            fresh = ~np.take_along_axis(opened[live], picks, 1)
            going = fresh.any(axis=1)
            live, picks, fresh = live[going], picks[going], fresh[going]
            if not live.size:
                break
            opened[live[:, None], picks] = True
            heads = np.where(fresh, ids[live[:, None], picks], _NONE)
            around = np.where((heads == _NONE)[:, :, None], _NONE, links[heads]).reshape(len(live), -1)
            around.sort(axis=1)
            around[:, 1:][around[:, 1:] == around[:, :-1]] = _NONE
            around[seen[live[:, None], around]] = _NONE
            seen[live[:, None], around] = True
            products = np.einsum("ijk,ik->ij", self.vectors[around], queries[live])
            products[around == _NONE] = -np.inf
            all_near = np.concatenate([near[live], products], axis=1)
            best = np.argsort(-all_near, axis=1, kind="stable")[:, :reach]
            near[live] = np.take_along_axis(all_near, best, 1)
            ids[live] = np.take_along_axis(np.concatenate([ids[live], around], axis=1), best, 1)
            opened[live] = np.take_along_axis(
                np.concatenate([opened[live], around == _NONE], axis=1), best, 1)
        return ids, near

    def search(self, queries: np.ndarray, reach: int) -> np.ndarray:
        """Nodes with the largest products found for each query, best first; missing ones are -1."""
        flat = np.concatenate([queries, np.zeros((len(queries), 1))], axis=1).astype(np.float32)
        entry = np.zeros(len(queries), np.int32)
        for level in range(len(self.levels) - 1, 0, -1):
            entry = self.search_level(level, flat, entry, 8)[0][:, 0]
        return self.search_level(0, flat, entry, reach)[0]


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``vector`` (doubles) and ``width`` of the vectors that can be searched."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_col).alias("id"), vector.alias("vector"))
            .where(finite & F.exists("vector", lambda x: x != 0))
            .withColumn("width", F.size("vector")))


_INDEX = "width int, shard int, ids binary, owners binary, vectors binary, graph array<binary>, degrees array<int>"


def _index_shard(key: tuple, rows: pa.Table) -> pa.Table:
    width, shard = (k.as_py() for k in key)
    rows = rows.combine_chunks()
    vectors = np.array(rows["vector"].chunk(0).values).reshape(len(rows), width)
    graph, order = SmallWorldGraph.build(vectors)
    lists = rows["ids"].take(pa.array(order)).to_pylist()
    return pa.table({
        "width": pa.array([width], pa.int32()), "shard": pa.array([shard], pa.int32()),
        "ids": [np.array([i for ids in lists for i in ids], np.int64).tobytes()],
        "owners": [np.cumsum([0, *map(len, lists)]).astype(np.int64).tobytes()],
        "vectors": [vectors[order].tobytes()],
        "graph": [[level.tobytes() for level in graph.levels]],
        "degrees": pa.array([[level.shape[1] for level in graph.levels]], pa.list_(pa.int32())),
    })


def build_index(vectors: DataFrame, keep: int, shard_rows: int = 16_384, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """One row per shard: its graph, its vectors, and up to ``keep`` smallest ids of each vector.

    Every usable row is indexed; of equal vectors no search of up to ``keep`` results needs more
    ids. The index is stored in the shared checkpoint folder.
    """
    same = Window.partitionBy("width", "vector").orderBy("id")
    distinct = settle(
        usable_vectors(vectors, id_col, vector_col).withColumn("copy", F.row_number().over(same))
        .where(F.col("copy") <= keep)
        .groupBy("width", "vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    sizes = distinct.groupBy("width").agg(F.ceil(F.count(F.lit(1)) / shard_rows).cast("int").alias("shards"))
    placed = distinct.join(sizes, "width").withColumn(
        "shard", F.pmod(F.xxhash64("vector"), F.col("shards")).cast("int"))
    tasks = max(1, 2 * (sizes.agg(F.sum("shards")).first()[0] or 0))
    return settle(placed.select("width", "shard", "vector", "ids").repartition(tasks, "width", "shard")
                  .groupBy("width", "shard").applyInArrow(_index_shard, _INDEX))


def _search_shard(count: int, reach: int):
    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(index) and len(queries):
            row = index.to_pylist()[0]
            vectors = np.frombuffer(row["vectors"]).reshape(-1, row["width"])
            ids, owners = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["owners"], np.int64)
            levels = [np.frombuffer(level, np.int32).reshape(-1, degree)
                      for level, degree in zip(row["graph"], row["degrees"])]
            graph = SmallWorldGraph(np.concatenate([vectors, np.zeros((len(vectors), 1))], 1).astype(np.float32), levels)
            queries = queries.combine_chunks()
            names = np.array(queries["query_id"])
            rows = np.array(queries["vector"].chunk(0).values).reshape(len(queries), -1)
            for at in range(0, len(rows), 512):
                part = rows[at:at + 512]
                for name, query, nodes in zip(names[at:at + 512], part, graph.search(part, reach)):
                    nodes = nodes[nodes != _NONE]
                    scores = (vectors[nodes] * query).sum(axis=1)
                    copies = owners[nodes + 1] - owners[nodes]
                    starts = np.repeat(owners[nodes] - np.cumsum(copies) + copies, copies)
                    near, scores = ids[starts + np.arange(len(starts))], np.repeat(scores, copies)
                    best = np.lexsort((near, -scores))
                    best = best[near[best] != name][:count]
                    found.append((np.full(len(best), name), near[best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0)] * 3
        return pa.table({"query_id": pa.array(columns[0].astype(np.int64)),
                         "vec_id": pa.array(columns[1].astype(np.int64)), "score": pa.array(columns[2].astype(float))})

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20, reach: int = 128,
                    shard_rows: int = 16_384, query_rows: int = 16_384, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``count`` nearest of ``vectors`` that are found for each of ``queries``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (inner product in double precision),
    nearest first, equal scores by id. A row never finds the id of its own query. Only vectors of
    the query's width are compared. Null, zero and empty vectors and those that hold null or
    non-finite components take no part; an empty table gives an empty result; other columns are
    not read. ``reach`` is the beam width: more finds more and takes longer.
    """
    index = build_index(vectors, count + 1, shard_rows, id_col, vector_col)
    asked = usable_vectors(queries, id_col, vector_col).withColumnRenamed("id", "query_id")
    parts = max(1, -(-asked.count() // query_rows))
    shards = index.groupBy("width").agg(F.collect_set("shard").alias("shards"))
    blocks = asked.join(shards, "width").select(
        "query_id", "vector", "width", F.explode("shards").alias("shard"),
        F.pmod(F.xxhash64("query_id"), F.lit(parts)).alias("part"))
    visited = index.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
    key = ["width", "shard", "part"]
    tasks = 2 * parts * max(1, index.count())
    found = (visited.repartition(tasks, *key).groupBy(*key)
             .cogroup(blocks.repartition(tasks, *key).groupBy(*key))
             .applyInArrow(_search_shard(count, max(reach, count + 1)), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
