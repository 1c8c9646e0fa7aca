"""Approximate nearest neighbours by cosine, from a forest of sorted hash strings.

Each tree holds one long string of random-hyperplane signs per vector, sorted. A query descends every
tree to the strings that share its longest prefix, then all trees ascend together, one sign at a time,
and hand over the vectors that come in reach. The ascent ends when a vector as near as the worst one
kept would by now have met the query in some tree with probability ``RECALL``. Queries amid close
neighbours thus stop after a few candidates, isolated ones look at much of the table.

Vectors are dealt into blocks by a hash of their id, whatever their direction, so copies and clusters
spread evenly; each block has a forest of its own and every query visits every block. Queries are dealt
into chunks in the same way, and a task searches one block for one chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 16
SIGNS = 32
RECALL = 0.98
#: Vectors in a block.
BLOCK = 10_000
#: Queries in a chunk, and those whose prefixes are looked up at once.
CHUNK = 10_000
AT_ONCE = 256


def _planes(size: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((size, TREES * SIGNS))


def _strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """One row per tree, one hash string per vector, its first sign in the highest bit."""
    signs = (vectors @ planes > 0).reshape(len(vectors), TREES, SIGNS)
    return (signs @ (1 << np.arange(SIGNS - 1, -1, -1, dtype=np.int64))).T


class Forest:
    """The sorted strings of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, first = np.unique(ids, return_index=True)
        self.vectors = vectors[first]
        self.norms = np.sqrt((self.vectors ** 2).sum(axis=1))
        self.planes = _planes(vectors.shape[1])
        strings = _strings(self.vectors, self.planes)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def nearest(self, own_ids: np.ndarray, queries: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and cosines of the ``count`` nearest found, not counting its own id."""
        return [found for k in range(0, len(queries), AT_ONCE)
                for found in self._nearest(own_ids[k:k + AT_ONCE], queries[k:k + AT_ONCE], count)]

    def _nearest(self, own_ids: np.ndarray, queries: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        strings = _strings(queries, self.planes)
        shift = np.arange(SIGNS + 1)[:, None, None]  # signs left out of the prefix
        low = strings[None] >> shift << shift
        reach = np.array([[np.searchsorted(line, bound[tree]) for tree, line in enumerate(self.sorted)]
                          for bound in np.concatenate([low, low + (1 << shift)])]).reshape(2, SIGNS + 1, TREES, -1)
        return [self._ascend(own, query, reach[:, :, :, k], count)
                for k, (own, query) in enumerate(zip(own_ids, queries))]

    def _ascend(self, own: int, query: np.ndarray, reach: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        seen = self.ids == own
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        norm = np.sqrt((query ** 2).sum())
        held = (reach[1] - reach[0]).sum(axis=1)
        for left_out in range(SIGNS + 1):
            if left_out < SIGNS and held[left_out] == (held[left_out - 1] if left_out else 0):
                continue
            near = np.zeros(len(self.ids), bool)
            for order, start, stop in zip(self.order, *reach[:, left_out]):
                near[order[start:stop]] = True
            fresh = np.flatnonzero(near & ~seen)
            seen |= near
            # Summed row by row, so that equal vectors get equal scores wherever they stand.
            found = (self.vectors[fresh] * query).sum(axis=1) / (self.norms[fresh] * norm)
            ids, scores = np.concatenate([ids, self.ids[fresh]]), np.concatenate([scores, found])
            best = np.lexsort((ids, -scores))[:count]
            ids, scores = ids[best], scores[best]
            if len(ids) == count:
                alike = 1 - np.arccos(np.clip(scores[-1], -1, 1)) / np.pi
                if 1 - (1 - alike ** (SIGNS - left_out)) ** TREES >= RECALL:
                    break
        return ids, scores


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """The ``count`` rows nearest by cosine to each row of ``vectors`` (vec_id, embedding) where ``is_query`` is true.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double precision of the vectors as
    given; equal scores rank by smaller vec_id. Vectors that are null, empty, zero or hold a null or
    non-finite component take no part, nor do rows without a vec_id; vectors of other lengths are never
    compared. A repeated vec_id counts once.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("is_query"))
              .where(F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0))
              .withColumn("embedding", F.col("embedding").cast("array<double>")).withColumn("size", F.size("embedding")))
    blocks = usable.groupBy("size").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
                                        F.greatest(F.ceil(F.count_if("is_query") / CHUNK), F.lit(1)).cast("int").alias("chunks"))
    usable = usable.join(blocks, "size")
    index = (usable.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
             .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))))
    queries = (usable.where("is_query").dropDuplicates(["vec_id"])
               .withColumn("chunk", F.pmod(F.xxhash64("vec_id"), "chunks").cast("int"))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table["vec_id"].to_numpy()
        return ids, table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)

    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if index.num_rows and queries.num_rows:
            own, wanted = matrix(queries)
            found = Forest(*matrix(index)).nearest(own, wanted, count)
        return pa.table({
            "query_id": np.repeat(queries["vec_id"].to_numpy()[:len(found)], [len(ids) for ids, _ in found]).astype(np.int64),
            "vec_id": np.concatenate([np.zeros(0, np.int64), *(ids for ids, _ in found)]),
            "score": np.concatenate([np.zeros(0), *(scores for _, scores in found)])})

    keys = ["size", "block", "chunk"]
    columns = [*keys, "vec_id", "embedding"]
    found = (index.select(columns).groupBy(*keys).cogroup(queries.select(columns).toDF(*columns).groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
