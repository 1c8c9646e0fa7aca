"""Near-duplicate documents: an exact Jaccard self-join of word shingles by adaptive multi-match prefixes.

Every document is the set of its distinct 5-word shingles, held in one global order with rare shingles
first. Two sets that are alike enough must share a shingle in a short prefix of that order, and at least
``m`` shingles in prefixes longer by ``m - 1``. A Spark shuffle of prefixes applies both: sets that share
too few of their prefix with anyone drop out, and the first shingles name the groups in which links can
lie. Within a group each set then picks its own ``m``, at which the estimated cost of reading a longer
prefix and checking what is left is lowest. What is left is checked on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.components import connected_components
from ordermart.llm.groups import hub_members, links_within
from ordermart.llm.keyfilter import key_filter, may_hold
from ordermart.llm.storage import written
from ordermart.llm.texts import distinct, shingles, signed, slices, text_bytes, words

WORDS = 5
PERCENT = 80
#: Counters of the frequency sketch, which sets the global order. Its size never grows with the data.
COUNTERS = 1 << 20
CHUNKS = 64


def _frequencies(texts: DataFrame) -> np.ndarray:
    """How common a shingle is, in eighths of a power of two, by the counter it falls on."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches):
            hashes, _ = shingles(*words(*text_bytes(batch["text"])), WORDS)
            counts += np.bincount((hashes & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        parts = counts.reshape(CHUNKS, -1)
        yield pa.record_batch({"chunk": np.arange(CHUNKS), "counts": [x.tobytes() for x in parts]})

    def total(table: pa.Table) -> pa.Table:
        summed = sum(np.frombuffer(x.as_py(), np.int64) for x in table["counts"])
        return pa.table({"chunk": table["chunk"][:1], "counts": [summed.tobytes()]})

    found = (texts.mapInArrow(count, "chunk long, counts binary").groupBy("chunk")
             .applyInArrow(total, "chunk long, counts binary").toArrow())
    counts = np.ones((CHUNKS, COUNTERS // CHUNKS))
    for chunk, part in zip(found["chunk"].to_pylist(), found["counts"].to_pylist()):
        counts[chunk] += np.frombuffer(part, np.int64)
    return np.minimum(np.log2(counts.ravel()) * 8, 255).astype(np.uint64)


def _sets(column: pa.Array, common: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, ascending: a byte of frequency, then 56 bits of hash."""
    hashes, places = shingles(*words(*text_bytes(column)), WORDS)
    hashes = common[hashes & np.uint64(COUNTERS - 1)] << np.uint64(56) | hashes >> np.uint64(8)
    for start, stop in zip(places, places[1:]):
        yield distinct(hashes[start:stop])


def _signature(shingle_set: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingle_set, digest_size=8).digest(), "little")


def needed(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """The least number of shingles that a set shares with any set it links to."""
    return -(-percent * size // 100)


def matches(size: int) -> int:
    """How many shingles of its prefix a set of this size must share before it is looked at."""
    return max(1, size // 10)


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions start, start + 1, ... of several ranges, end to end."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def link_sets(values: list[bytes], known: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """For each set of a group, the position of the set that stands for its connected class, given those ``known``."""
    sets = [np.frombuffer(x, np.uint64) for x in values]
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    tokens, ids = np.unique(np.concatenate(sets), return_inverse=True)
    here = np.bincount(ids, minlength=len(tokens))
    roots, owner = known.copy(), np.repeat(np.arange(len(sets)), sizes)
    # Reading m more shingles costs their postings; at most postings / m sets can then share m of them.
    matches, prefix = np.ones(len(sets), np.int64), np.zeros(len(sets), np.int64)
    for k, (start, size) in enumerate(zip(starts, sizes)):
        shortest = size - needed(size, percent) + 1
        asked = 1 << np.arange(max(1, int(size - shortest + 1)).bit_length())
        read = np.cumsum(here[ids[start:start + size]] - 1)[np.minimum(shortest + asked - 1, size) - 1]
        asked = asked[(shortest + asked - 1) <= size]
        matches[k] = asked[np.argmin(read[:len(asked)] * (1 + size / asked))]
        prefix[k] = shortest + matches[k] - 1
    entries = _spread(starts, prefix)
    by_token = entries[np.argsort(ids[entries], kind="stable")]
    posted = np.bincount(ids[by_token], minlength=len(tokens))
    first, posting = np.cumsum(posted) - posted, owner[by_token]
    held = np.zeros(len(tokens), bool)
    for k, (start, size) in enumerate(zip(starts, sizes)):
        own = ids[start:start + prefix[k]]
        shared = np.bincount(posting[_spread(first[own], posted[own])], minlength=len(sets))[:k]
        others = np.flatnonzero((shared >= np.minimum(matches[k], matches[:k])) & (roots[:k] != roots[k]))
        others = others[np.minimum(sizes[others], size) * 100 >= percent * np.maximum(sizes[others], size)]
        if len(others):
            held[ids[start:start + size]] = True
            common = np.add.reduceat(held[ids[_spread(starts[others], sizes[others])]].astype(np.int64),
                                     np.cumsum(sizes[others]) - sizes[others])
            held[ids[start:start + size]] = False
            for other in others[100 * common >= percent * (size + sizes[others] - common)]:
                if roots[other] != roots[k]:
                    low, high = sorted((roots[other], roots[k]))
                    roots[roots == high] = low
    return roots


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents whose 5-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Takes columns doc_id and text, others are ignored. Returns one row per input row: doc_id, n_shingles
    (distinct shingles) and component_id, the smallest doc_id reachable by links, itself included.
    A null, empty or blank text has no shingles and no links; a text of fewer than five words is one
    shingle. Repeated rows link to each other. A null doc_id stays null and never names a component.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    spark = texts.sparkSession
    common = spark.sparkContext.broadcast(_frequencies(texts.select("text")))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, signatures, heads = [], [], []
            for found in _sets(batch["text"], common.value):
                sizes.append(len(found))
                signatures.append(_signature(found))
                heads.append(found[:len(found) - needed(len(found), percent) + matches(len(found))])
            places = np.concatenate([[0], np.cumsum([len(x) for x in heads])]).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_shingles": np.array(sizes, np.int64),
                "item": signed(np.array(signatures, np.uint64)),
                "head": pa.ListArray.from_arrays(places, signed(np.concatenate(heads)))})

    id_type = texts.schema["doc_id"].dataType.simpleString()
    rows = written(texts.mapInArrow(
        prefixes, f"doc_id {id_type}, n_shingles long, item long, head array<long>"), "prefixes")
    # A partner may be smaller, and ask for fewer matches, in proportion to the similarity.
    least = F.greatest(F.lit(1), F.expr(f"n_shingles * {percent} div 100 div 10"))
    shortest = F.size("head") - F.greatest(F.lit(1), F.expr("n_shingles div 10"))
    members = hub_members(rows.where("n_shingles > 0").select(
        "item", least.alias("least"), shortest.alias("shortest"), F.posexplode("head").alias("place", "key"))
        .select("key", "item", (F.col("place") <= F.col("shortest")).alias("leading"), "least"))
    wanted = spark.sparkContext.broadcast(key_filter(members, "item"))

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = {}
            for one in _sets(batch["text"], common.value):
                signature = _signature(one)
                if len(one) and may_hold(wanted.value, np.uint64(signature)):
                    found[signature] = one.tobytes()
            yield pa.record_batch({"item": signed(np.array(list(found), np.uint64)),
                                   "value": pa.array(list(found.values()), pa.binary())})

    payload = texts.select("text").mapInArrow(whole_sets, "item long, value binary").dropDuplicates(["item"])
    links = links_within(members, payload, lambda values, known: link_sets(values, known, percent))
    classes = connected_components(links)
    rooted = (rows.drop("head").join(classes, rows["item"] == classes["node"], "left")
              .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "item")).alias("root")))
    least = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return rooted.join(least, "root", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id")).alias("component_id"))
