"""Repeated lines across a corpus, exact or with a few edits, by a segment-partition edit join.

If two lines differ by at most k edits and one is cut into k + 1 segments, a segment stands unchanged in
the other, shifted by no more than the edits allow. Each line therefore files its own segments by line
length, and looks for the segments of equally long and slightly shorter lines among its substrings. Lines
that meet are compared by a bit-parallel edit distance on the few diagonals that matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.components import connected_components
from ordermart.llm.groups import hub_members, links_within
from ordermart.llm.keyfilter import key_filter, may_hold
from ordermart.llm.storage import written
from ordermart.llm.texts import BASE, IN_WORD, SliceHashes, mix, signed, slices, text_bytes

#: Edits are inserted, deleted or replaced bytes of UTF-8.
EDITS = 2
#: Shorter lines (in bytes) are repeats only if they are equal: with a few edits, they are too often alike by chance.
SHORTEST = 20
NEWLINE = 10


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text and number within its text of every line."""
    breaks = np.flatnonzero(data == NEWLINE)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    row = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, side="right") - 1])
    order = np.lexsort((starts, row))
    starts, row = starts[order], row[order]
    last = np.append(row[1:] != row[:-1], True)
    ends = np.where(last, offsets[1:][row], np.append(starts[1:], 0) - 1)
    return starts, ends, row, np.arange(len(starts)) - np.searchsorted(row, row)


def _segment_keys(hashes: SliceHashes, starts: np.ndarray, sizes: np.ndarray, edits: int) -> np.ndarray:
    """One row per line: hashes of its segments, and of the substrings where those of other lines can stand."""
    keys, parts = [], edits + 1
    for shorter in range(edits + 1):
        length = sizes - shorter
        for k in range(parts):
            first, last = length * k // parts, length * (k + 1) // parts
            mark = (length * 64 + k).astype(np.uint64) * np.uint64(BASE)
            for shift in range(max(-k, shorter - (edits - k)), min(k, shorter + edits - k) + 1):
                at = starts + first + shift
                keys.append(mix(hashes.of(at, at + last - first) ^ mark))
    return np.stack(keys, axis=1)


def within_edits(one: bytes, other: bytes, edits: int) -> bool:
    """Whether ``edits`` edits turn one into the other. Bit k of ``reached[e]`` stands for diagonal k - edits."""
    if abs(len(one) - len(other)) > edits:
        return False
    places: dict[int, int] = {}
    for k, byte in enumerate(other):
        places[byte] = places.get(byte, 0) | 1 << k + edits
    band = (1 << 2 * edits + 1) - 1
    reached = [(1 << edits + e + 1) - (1 << edits) for e in range(edits + 1)]
    for k, byte in enumerate(one):
        same, before = places.get(byte, 0) >> k & band, 0
        now = []
        for e, bits in enumerate(reached):
            found = bits & same
            if e:
                found |= reached[e - 1] | reached[e - 1] >> 1 | before << 1 & band
            now.append(found)
            before = found
        if not now[-1]:
            return False
        reached = now
    return bool(reached[-1] >> edits + len(other) - len(one) & 1)


def link_lines(values: list[bytes], known: np.ndarray, edits: int = EDITS) -> np.ndarray:
    """For each line of a group, the position of the line that stands for its connected class, given those ``known``."""
    roots, sizes = known.copy(), np.array([len(x) for x in values])
    for k, value in enumerate(values):
        for other in np.flatnonzero((np.abs(sizes[:k] - sizes[k]) <= edits) & (roots[:k] != roots[k])):
            if roots[other] != roots[k] and _trimmed_within(value, values[other], edits):
                low, high = sorted((roots[other], roots[k]))
                roots[roots == high] = low
    return roots


def _trimmed_within(one: bytes, other: bytes, edits: int) -> bool:
    """As ``within_edits``, after leaving out what both begin with, found by halving."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        if one[:middle] == other[:middle]:
            low = middle
        else:
            high = middle - 1
    one, other = one[low:], other[low:]
    # Edits that are left leave one of the equal parts of the rest unchanged; most unlike lines end here.
    tail = min(len(one), len(other)) // 2
    if edits == 1 and tail and one[-tail:] != other[-tail:]:
        return False
    return within_edits(one, other, edits)


def without_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """``docs`` without lines that stand, but for ``edits`` edits, in another text or earlier in the same one.

    Of each class of linked lines only the first stays: by smallest doc_id, then by place. A text that holds
    nothing else is left empty. Lines under ``SHORTEST`` bytes go only if they are equal, blank lines never. Adds lines_removed (int), replacing a
    column of this name. A null text stays null, and all other columns and rows stay as they are. Rows with a
    null doc_id come last in the order; of rows with the same doc_id and text, any one may be the first.
    """
    docs = docs.drop("lines_removed")
    texts = docs.where("text is not null").select("doc_id", F.col("text").cast("string").alias("text"),
                                                 F.xxhash64("doc_id", "text").alias("key"))
    spark = docs.sparkSession

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch["text"])
            starts, ends, row, number = _lines(data, offsets)
            filled = np.concatenate([[0], np.cumsum(np.frombuffer(data.tobytes().translate(IN_WORD), bool))])
            held = np.flatnonzero(filled[ends] > filled[starts])
            starts, sizes, row, number = starts[held], (ends - starts)[held], row[held], number[held]
            hashes, long = SliceHashes(data), sizes >= SHORTEST
            keys = _segment_keys(hashes, starts[long], sizes[long], edits)
            places = np.concatenate([[0], np.cumsum(long * keys.shape[1])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), batch["key"].take(pa.array(row)), pa.array(number),
                 pa.array(signed(hashes.of(starts, starts + sizes))),
                 pa.ListArray.from_arrays(places, signed(keys.ravel()))],
                ["doc_id", "key", "number", "item", "keys"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    lines = written(texts.mapInArrow(
        file, f"doc_id {id_type}, key long, number long, item long, keys array<long>"), "lines")
    members = hub_members(lines.select("item", F.explode("keys").alias("key"), F.lit(True).alias("leading"), F.lit(1).alias("least")))
    wanted = spark.sparkContext.broadcast(key_filter(members, "item"))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch["text"])
            starts, ends, _, _ = _lines(data, offsets)
            items = SliceHashes(data).of(starts, ends)
            held = np.flatnonzero((ends - starts >= SHORTEST) & may_hold(wanted.value, items))
            _, first = np.unique(items[held], return_index=True)
            held = held[first]
            yield pa.record_batch({"item": signed(items[held]), "value": pa.array(
                [data[a:b].tobytes() for a, b in zip(starts[held], ends[held])], pa.binary())})

    payload = texts.select("text").mapInArrow(contents, "item long, value binary").dropDuplicates(["item"])
    classes = connected_components(links_within(members, payload, lambda values, known: link_lines(values, known, edits)))
    rooted = lines.drop("keys").join(classes, lines["item"] == classes["node"], "left").withColumn("root", F.coalesce("root", "item"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key", "number")
    firsts = rooted.groupBy("root").agg(F.min(place).alias("first"), F.max(place).alias("other")).where("first != other")
    repeats = (rooted.join(firsts.select("root", "first"), "root")
               .where("key != first.key or number != first.number")
               .groupBy(F.col("key").alias("_text_key"))
               .agg(F.sort_array(F.collect_set(F.col("number").cast("int"))).alias("_repeats")))
    # Rows with the same doc_id and text share a key; from the second on, they hold nothing but repeats.
    copy = F.row_number().over(Window.partitionBy("_text_key").orderBy("_text_key"))
    joined = (docs.withColumn("_text_key", F.xxhash64("doc_id", "text")).withColumn("_again", copy > 1)
              .join(repeats, "_text_key", "left"))
    split = F.split("text", "\n")
    blank = F.filter(split, lambda line: ~line.rlike(r"[^\x20\x09-\x0D]"))
    kept = F.filter(split, lambda line, k: ~F.array_contains("_repeats", k))
    text = (F.when(F.col("_again"), F.array_join(blank, "\n")).when(F.col("_repeats").isNull(), F.col("text"))
            .otherwise(F.array_join(kept, "\n")))
    removed = F.when(F.col("_again"), F.size(split) - F.size(blank)).otherwise(F.size("_repeats"))
    return joined.select(*(text.alias(c) if c == "text" else F.col(c) for c in docs.columns),
                         F.coalesce(removed, F.lit(0)).alias("lines_removed"))
