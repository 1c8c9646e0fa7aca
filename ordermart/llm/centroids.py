"""Clustering around centroids, each vector's nearest one found by walking over neighbour lists of centroids.

Every centroid has a list of all others, nearest first. A vector starts at its last centroid and goes down
the list; when it meets a centroid that is nearer to itself, it goes on with that one's list. Centroids seen
once are marked and not measured again. The walk ends at a list entry strictly more than twice as far from the
list's owner as the vector is: all further ones are farther from the vector too, so the result is exact.

Vectors are whole numbers, so distances and sums are exact and do not depend on how rows are dealt. Only
centroids and, for each partition, one sum per cluster and component leave the scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import written

#: Components at least this large could lead to distances beyond 64 bits.
LIMIT = 1 << 26
#: Marks (a vector times a centroid) that a task holds at once.
MARKS = 1 << 22


class Centroids:
    """Centroids with their neighbour lists. Distances are squared, so twice as far is four times as much."""

    def __init__(self, centres: np.ndarray) -> None:
        self.centres = centres
        apart = np.array([((centres - one) ** 2).sum(axis=1) for one in centres], np.int64).reshape(len(centres), len(centres))
        np.fill_diagonal(apart, -1)  # the owner first, even before copies of itself
        self.near = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.near, axis=1)

    def nearest(self, vectors: np.ndarray, start: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, the smallest among equals, and the squared distance."""
        own = np.zeros(len(vectors), np.int64) if start is None else start.copy()
        away = ((vectors - self.centres[own]) ** 2).sum(axis=1)
        seen = np.zeros((len(vectors), len(self.centres)), bool)
        seen[np.arange(len(vectors)), own] = True
        place, live = np.ones(len(vectors), np.int64), np.arange(len(vectors))
        while True:
            live = live[place[live] < len(self.centres)]
            live = live[self.apart[own[live], place[live]] <= 4 * away[live]]
            if not len(live):
                return own, away
            met = self.near[own[live], place[live]]
            place[live] += 1
            fresh = ~seen[live, met]
            rows, met = live[fresh], met[fresh]
            seen[rows, met] = True
            found = ((vectors[rows] - self.centres[met]) ** 2).sum(axis=1)
            nearer = (found < away[rows]) | ((found == away[rows]) & (met < own[rows]))
            rows = rows[nearer]
            own[rows], away[rows], place[rows] = met[nearer], found[nearer], 1


def _vectors(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, size)


def _parts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _moved(vectors: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Each centroid as the floored mean of the vectors nearest to it; one without vectors stays."""
    shared = vectors.sparkSession.sparkContext.broadcast(Centroids(centres))
    count, size = centres.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, rows = np.zeros((count, size), np.int64), np.zeros(count, np.int64)
        for batch in _parts(batches, max(1, MARKS // count)):
            own = _vectors(batch, size)
            cluster, _ = shared.value.nearest(own)
            np.add.at(sums, cluster, own)
            rows += np.bincount(cluster, minlength=count)
        found = np.flatnonzero(rows)
        yield pa.record_batch({"cluster": np.repeat(found, size), "place": np.tile(np.arange(size), len(found)),
                               "total": sums[found].ravel(), "rows": np.repeat(rows[found], size)})

    totals = (vectors.mapInArrow(summed, "cluster long, place long, total long, rows long")
              .groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("rows").alias("rows")).toArrow())
    moved = centres.copy()
    moved[totals["cluster"].to_numpy(), totals["place"].to_numpy()] = totals["total"].to_numpy() // totals["rows"].to_numpy()
    return moved


def cluster_vectors(vectors: DataFrame, count: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
                    seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Cluster ``vectors`` (vec_id, embedding) around ``count`` centroids that move ``rounds`` times.

    Components become whole numbers, floor(scale * x). The first centroids are the vectors with the smallest
    SHA-256 of ``<seed>:<vec_id>``, in this order. Returns the members (vec_id, cluster from 0, squared distance
    to the last centroids) and the centroids (cluster, centroid). ``count`` and ``size`` bound what the driver holds.

    Vectors that are null, have another number of components or hold a null or non-finite one are left out, as
    are those with a component of 2**26 or more after scaling, whose distances can exceed 64 bits. Repeated rows count
    each; rows without a vec_id are clustered, but are first centroids only where others do not suffice. With
    fewer vectors than ``count`` each is a first centroid; without any the result is empty.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fit = (F.size("embedding") == size) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LIMIT))
    kept = written(vectors.where(F.when(F.col("embedding").isNotNull(), fit)).select(
        F.col("vec_id").cast("long").alias("vec_id"), scaled.cast("array<int>").alias("vector")), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(count).select("vector").toArrow()
    centres = np.array(first["vector"].to_pylist(), np.int64).reshape(-1, size)
    for _ in range(rounds if len(centres) else 0):
        centres = _moved(kept, centres)
    shared = kept.sparkSession.sparkContext.broadcast(Centroids(centres))

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches, max(1, MARKS // count)):
            cluster, distance = shared.value.nearest(_vectors(batch, size))
            yield pa.record_batch({"vec_id": batch["vec_id"], "cluster": cluster.astype(np.int32), "distance": distance})

    centroids = kept.sparkSession.createDataFrame(list(enumerate(centres.tolist())), "cluster int, centroid array<long>")
    return kept.mapInArrow(assigned, "vec_id long, cluster int, distance long"), centroids
