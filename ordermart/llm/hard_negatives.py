"""Hard negatives: vectors of other labels that score well with an anchor, but less than its positives do.

All vectors lie in a packed R-tree: sorted and cut into slabs along their widest coordinate, each slab sorted
along the next one, which Spark does for the whole table, and every run of this order packed into leaves along
further coordinates by the task that reads it. The smallest box around a leaf bounds the inner product of an
anchor with all its vectors: one interval per coordinate, summed. An anchor takes leaves in order of their upper
bounds. It leaves out those whose interval misses every score window it asks for, or lies strictly below the
last score that it would keep, wherever the task found that.

Anchors go to all tasks in blocks of bounded size, and each block takes one scan: vectors are not shuffled
again, and a task returns no more than the best few of each anchor. Copies of one vector are told apart by a
hash of their ids when slabs are cut, so no part outgrows the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.storage import written

#: Vectors that a task packs at once and in one leaf, anchors in a block, and those whose bounds are taken at once.
RUN, LEAF, BLOCK, AT_ONCE = 20_000, 128, 20_000, 500
#: Scores and all sums on the way to them stay within this size, up to which floats hold whole numbers exactly.
LARGEST = 1 << 53
NOTHING = -2 * LARGEST


def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of every query with any vector in every box: two arrays, query by box."""
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def pack(vectors: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Rows of ``vectors`` in leaves: sorted and cut along the widest coordinate, each slab then along the next."""
    widest = np.argsort(-vectors.std(axis=0), kind="stable")[:3]

    def cut(rows: np.ndarray, along: np.ndarray) -> list[np.ndarray]:
        leaves = -(-len(rows) // leaf)
        if leaves == 1:
            return [rows]
        rows = rows[np.argsort(vectors[rows, along[0]], kind="stable")]
        if len(along) == 1:
            return np.array_split(rows, leaves)
        return [part for slab in np.array_split(rows, round(leaves ** (1 / len(along)))) for part in cut(slab, along[1:])]

    return cut(np.arange(len(vectors)), widest)


class Leaves:
    """A run of vectors packed into leaves, with the box around each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        rows = pack(vectors)
        order = np.concatenate(rows)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.ends = np.cumsum([len(x) for x in rows])
        self.starts = self.ends - [len(x) for x in rows]
        self.low = np.minimum.reduceat(self.vectors, self.starts)
        self.high = np.maximum.reduceat(self.vectors, self.starts)


class Search:
    """The best rows so far for a block of anchors, each with some score windows from ``low`` to ``high``."""

    def __init__(self, anchors: pa.Table, same_label: bool, count: int) -> None:
        self.own, self.label = anchors["anchor_id"].to_numpy(), anchors["label"].to_numpy()
        self.vectors = _matrix(anchors["vector"], len(self.own))
        self.low, self.high = (_matrix(anchors[name], len(self.own)) for name in ("low", "high"))
        self.same_label, self.count = same_label, count
        self.ids = np.zeros((*self.low.shape, count), np.int64)
        self.scores = np.full(self.ids.shape, NOTHING)

    def visit(self, leaves: Leaves) -> None:
        vectors, low, high = (x.astype(float) for x in (leaves.vectors, leaves.low, leaves.high))
        for start in range(0, len(self.own), AT_ONCE):
            queries = self.vectors[start:start + AT_ONCE].astype(float)
            for k, (query, least, most) in enumerate(zip(queries, *bounds(queries, low, high)), start):
                self._best_first(k, query, least, most, leaves, vectors)

    def _best_first(self, k: int, query: np.ndarray, least: np.ndarray, most: np.ndarray, leaves: Leaves,
                    vectors: np.ndarray) -> None:
        queue, at_once = np.argsort(-most, kind="stable"), 1
        while len(queue):
            needed = np.maximum(self.low[k], self.scores[k, :, -1])
            queue = queue[((most[queue, None] >= needed) & (least[queue, None] <= self.high[k])).any(axis=1)]
            for leaf in queue[:at_once]:
                part = slice(leaves.starts[leaf], leaves.ends[leaf])
                scores = vectors[part] @ query
                fits = ((leaves.labels[part] == self.label[k]) == self.same_label) & (leaves.ids[part] != self.own[k])
                fits = fits & (scores >= needed[:, None]) & (scores <= self.high[k][:, None])
                for window in np.flatnonzero(fits.any(axis=1)):
                    self._keep(k, window, leaves.ids[part][fits[window]], scores[fits[window]].astype(np.int64))
            queue, at_once = queue[at_once:], at_once * 2

    def _keep(self, k: int, window: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids[k, window], ids]), np.concatenate([self.scores[k, window], scores])
        best = np.lexsort((ids, -scores))[:self.count]
        self.ids[k, window], self.scores[k, window] = ids[best], scores[best]

    def found(self) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(self.scores != NOTHING)
        return pa.record_batch({"anchor_id": self.own[anchor], "window": window.astype(np.int32),
                                "vec_id": self.ids[anchor, window, place], "score": self.scores[anchor, window, place]})


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.int64).reshape(rows, -1)


def _packed(points: DataFrame) -> DataFrame:
    """``points`` in the order of the tree: slabs of equal size along the widest coordinate, sorted along the second."""
    widest = (points.select(F.posexplode("vector").alias("place", "x")).groupBy("place").agg(F.stddev("x").alias("wide"))
              .orderBy(F.desc("wide"), "place").limit(2).toArrow()["place"].to_pylist())
    slabs = int(np.ceil(np.sqrt(points.count() / RUN)))
    # A fraction from the id tells apart vectors that are equal in a coordinate.
    first, second = (F.get("vector", F.lit(k)) + F.pmod(F.xxhash64(F.lit(k), "vec_id"), F.lit(1 << 20)) / (1 << 20)
                     for k in ([*widest, 0, 0])[:2])
    if slabs > 1:
        cuts = points.agg(F.percentile_approx(first, [k / slabs for k in range(1, slabs)], 10_000).alias("cuts")).first().cuts
        slab = F.size(F.filter(F.lit(cuts), lambda cut: cut < first))
        points = points.repartitionByRange("size", slab, second).sortWithinPartitions("size", slab, second)
    return written(points, "tree")


def _search(tree: DataFrame, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
    """The ``count`` best rows of ``tree`` in each window of each anchor: anchor_id, window (from 0), rank, vec_id, score.

    ``anchors`` has the columns anchor_id, label, vector, low and high, the last two with one entry per window.
    """
    spark, found = tree.sparkSession, []
    anchors = written(anchors.withColumn("size", F.size("vector")).withColumn("windows", F.size("low")), "anchors")
    for size, windows, blocks in (anchors.groupBy("size", "windows").agg(F.ceil(F.count("*") / BLOCK)).orderBy("size", "windows")
                                  .collect()):
        alike = anchors.where((F.col("size") == size) & (F.col("windows") == windows))
        for block in range(blocks):
            rows = alike.where(F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)) == block).drop("size", "windows").toArrow()
            shared = spark.sparkContext.broadcast(rows)

            def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
                best, held = Search(shared.value, same_label, count), []
                for batch in batches:
                    held.append(batch)
                    if sum(x.num_rows for x in held) >= RUN:
                        best.visit(_leaves(held))
                        held = []
                if sum(x.num_rows for x in held):
                    best.visit(_leaves(held))
                yield best.found()

            if rows.num_rows:
                found.append(written(tree.where(F.col("size") == size).select("vec_id", "label", "vector").mapInArrow(
                    search, "anchor_id long, window int, vec_id long, score long"), "found"))
    if not found:
        return spark.createDataFrame([], "anchor_id long, window int, rank int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return reduce(DataFrame.union, found).withColumn("rank", rank).where(F.col("rank") <= count)


def _leaves(batches: list[pa.RecordBatch]) -> Leaves:
    rows = pa.Table.from_batches(batches)
    return Leaves(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], rows.num_rows))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50,
                        highest: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score well below the positive.

    ``vectors`` has the columns vec_id, embedding and label; ``is_anchor`` is a condition on them. Components become
    whole numbers, floor(scale * x); a row's score is its inner product with the anchor, higher scores come first
    and equal ones by smaller vec_id. Positives are the ``positives`` first other rows of the anchor's label.
    Negatives are the ``negatives`` first of the rows with other labels whose score is ``lowest`` to ``highest``
    percent of the positive's. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; a positive without negatives has no row.

    Rows with a null vec_id, label or vector, with an empty vector or a null or non-finite component, take no part, nor do vectors
    so large that scores could reach 2**53. Vectors of different lengths are never compared. Of rows that share a
    vec_id the one with the smallest label and vector counts.
    """
    size = F.size("embedding")
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.pow(F.abs(x.cast("double") * scale) + 1, 2) * size < LARGEST))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).cast("array<int>")
    points = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (size > 0)).where(sound)
              .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                      whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
              .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*"))
    tree = _packed(points.withColumn("size", F.size("vector")))
    anchors = tree.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    everything = [F.array(F.lit(x)).alias(name) for x, name in ((-LARGEST, "low"), (LARGEST, "high"))]
    near = written(_search(tree, anchors.select("*", *everything), True, positives).select(
        "anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    def floored(x: Column) -> Column:
        return F.call_function("div", x - F.pmod(x, F.lit(100)), F.lit(100))

    score = F.col("positive_score")
    window = F.struct("place", (-floored(-score * lowest)).alias("low"), floored(score * highest).alias("high"))
    windows = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(window)).alias("windows"))
    asked = anchors.join(windows, "anchor_id").select("anchor_id", "label", "vector", "windows.low", "windows.high")
    far = _search(tree, asked, False, negatives)
    return near.join(far, (near["anchor_id"] == far["anchor_id"]) & (near["place"] == far["window"] + 1)).select(
        near["anchor_id"], "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
