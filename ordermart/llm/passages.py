"""Passages that stand more than once in a corpus, byte for byte, found by suffix arrays of shared regions.

A suffix array of a whole corpus would be one global sort of very long strings. It is only needed where
text repeats, so each possible start of a repeated string is first tied to an anchor: the smallest hash
among the short grams of the string. Equal strings have equal anchors at equal offsets. Starts are then
dealt by the part that all strings with this anchor and a similar offset share, their core. Only regions
whose core also stands elsewhere are sorted, each distinct region once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.keyfilter import key_filter, may_hold
from ordermart.llm.near_duplicates import _spread
from ordermart.llm.storage import written
from ordermart.llm.suffixes import repeated_starts
from ordermart.llm.texts import BASE, SliceHashes, mix, signed, slices, text_bytes

LENGTH = 400
#: Anchors are grams of this share of the length; offsets from the anchor are taken together by this share.
GRAM_SHARE, BAND_SHARE = 8, 3
#: Regions of a core are sorted together up to this number; the strings of a more common core are dealt one by one.
TOGETHER = 20_000
#: Bytes sorted at once.
SORTED_BYTES = 1 << 20
POSITION_BITS = 27


def regions(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of starts that share a core: text, first start, last start, hash of the core."""
    gram, band = max(1, length // GRAM_SHARE), max(1, length // BAND_SHARE)
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    starts, row = _spread(offsets[:-1], counts), np.repeat(np.arange(len(counts)), counts)
    if not len(starts):
        return row, starts, starts, np.zeros(0, np.uint64)
    hashes = SliceHashes(data)
    grams = mix((hashes.sums[gram:] - hashes.sums[:-gram]) * hashes.inverse[:len(data) - gram + 1])
    low = np.uint64((1 << POSITION_BITS) - 1)
    grams = grams & ~low | np.arange(len(grams), dtype=np.uint64)
    # Smallest gram of each window, leftmost among equals: windows double until two of them cover it.
    width, window = 1, length - gram + 1
    while width * 2 <= window:
        grams = np.minimum(grams[:len(grams) - width], grams[width:])
        width *= 2
    if width < window:
        grams = np.minimum(grams[:len(grams) - (window - width)], grams[window - width:])
    anchors = (grams[starts] & low).astype(np.int64)
    bands = (anchors - starts) // band
    new = np.append(True, (row[1:] != row[:-1]) | (anchors[1:] != anchors[:-1]) | (bands[1:] != bands[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    core = anchors[first] - bands[first] * band
    keys = mix(hashes.of(core, core - band + 1 + length) + bands[first].astype(np.uint64) * np.uint64(BASE))
    return row[first], starts[first], starts[last], keys


def _sorted_together(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated starts of regions that come ordered by core, as ranges packed into longs."""

    def solved(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(content) for _, content in rows])
        places = np.cumsum(sizes) - sizes
        text = np.frombuffer(b"".join(content for _, content in rows), np.uint8)
        counts = sizes - length + 1
        repeated = repeated_starts(text, _spread(places, counts), length)
        ends = np.cumsum(counts)
        ranges = [packed(np.flatnonzero(repeated[end - count:end])) for end, count in zip(ends, counts)]
        return pa.record_batch({"region": np.array([region for region, _ in rows]), "ranges": pa.array(ranges, pa.list_(pa.int64()))})

    rows, size, last = [], 0, None
    for batch in batches:
        for core, region, content in zip(*(batch[c].to_pylist() for c in ("core", "region", "content"))):
            if core != last and size >= SORTED_BYTES:
                yield solved(rows)
                rows, size = [], 0
            last = core
            rows.append((region, content))
            size += len(content)
    if rows:
        yield solved(rows)


def packed(starts: np.ndarray) -> np.ndarray:
    """Ascending numbers as ranges, each a long: first number, then how many."""
    if not len(starts):
        return np.zeros(0, np.int64)
    first = np.flatnonzero(np.append(True, starts[1:] != starts[:-1] + 1))
    return starts[first] << 32 | np.diff(first, append=len(starts))


def without_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts anywhere else in ``docs``.

    Takes doc_id and text; texts are compared as UTF-8 bytes, within and across documents, as given.
    Returns a row for each row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept (binary,
    the remaining bytes joined) and kept_sha256 (lower-case hex). A null text is an empty one. Repeated
    rows are copies of each other and lose everything from ``length`` bytes on.
    """
    texts = docs.select("doc_id", F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8").alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text"))
    spark = docs.sparkSession

    def cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch["text"])
            row, first, _, core = regions(data, offsets, length)
            keys = batch["key"].to_numpy().view(np.uint64)[row]
            place = mix(keys + (first - offsets[row]).astype(np.uint64) * np.uint64(BASE))
            yield pa.record_batch({"core": signed(core), "place": signed(place)})

    shared = (texts.select("text", "key").mapInArrow(cores, "core long, place long").groupBy("core")
              .agg(F.min("place").alias("one"), F.max("place").alias("other")).where("one != other"))
    wanted = spark.sparkContext.broadcast(key_filter(shared, "core"))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch["text"])
            row, first, last, core = regions(data, offsets, length)
            held = np.flatnonzero(may_hold(wanted.value, core))
            row, first, last, core = row[held], first[held], last[held], core[held]
            region = mix(SliceHashes(data).of(first, last + length) ^ core)
            _, once = np.unique(region, return_index=True)
            content = np.full(len(region), None, object)
            content[once] = [data[a:b + length].tobytes() for a, b in zip(first[once], last[once])]
            yield pa.record_batch({
                "core": signed(core), "region": signed(region), "key": batch["key"].to_numpy()[row],
                "start": first - offsets[row], "starts": last - first + 1, "content": pa.array(content, pa.binary())})

    found = written(texts.select("text", "key").mapInArrow(
        contents, "core long, region long, key long, start long, starts long, content binary"), "regions")
    distinct = found.where("content is not null").select("core", "region", "content").dropDuplicates(["region"])
    sizes = distinct.groupBy("core").agg(F.count("*").alias("size")).where("size > 1")
    distinct = written(distinct.join(sizes, "core"), "distinct-regions")
    together = (distinct.where(F.col("size") <= TOGETHER).repartition("core").sortWithinPartitions("core")
                .select("core", "region", "content")
                .mapInArrow(lambda batches: _sorted_together(batches, length), "region long, ranges array<long>"))
    offset = F.explode(F.sequence(F.lit(1), F.length("content") - length + 1))
    alone = (distinct.where(F.col("size") > TOGETHER).select("region", "content", offset.alias("at"))
             .select("region", "at", F.xxhash64(F.substring("content", F.col("at"), F.lit(length))).alias("string")))
    common = alone.groupBy("string").agg(F.min("region").alias("one"), F.max("region").alias("other")).where("one != other")
    one_by_one = (alone.join(common, "string").groupBy("region")
                  .agg(F.collect_set((F.shiftleft(F.col("at").cast("long") - 1, 32) + 1)).alias("ranges")))
    place = F.struct("key", "start")
    copied = (found.groupBy("region").agg(F.min(place).alias("one"), F.max(place).alias("other"), F.first("starts").alias("starts"))
              .where("one != other").select("region", F.array("starts").alias("ranges")))
    repeats = together.union(one_by_one).union(copied).where(F.size("ranges") > 0)
    moved = F.transform("ranges", lambda x: x + F.shiftleft("start", 32))
    by_text = (found.select("region", "key", "start").distinct().join(repeats, "region").select("key", moved.alias("ranges"))
               .groupBy("key").agg(F.flatten(F.collect_list("ranges")).alias("ranges")))
    copies = texts.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1")
    decided = by_text.join(copies, "key", "full")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, ranges, copies in zip(*(batch[c].to_pylist() for c in ("text", "ranges", "copies"))):
                gone = np.zeros(len(text) + 1, np.int32)
                if copies and len(text) >= length:
                    ranges = [len(text) - length + 1]
                for packed_range in ranges or ():
                    start, count = packed_range >> 32, packed_range & 0xFFFFFFFF
                    gone[start] += 1
                    gone[start + count + length - 1] -= 1
                gone = np.cumsum(gone[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                rows.append((len(text), len(text) - len(kept), spans, kept, sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*rows))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(decided, "key", "left").select("doc_id", "text", "ranges", "copies").mapInArrow(
        cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
