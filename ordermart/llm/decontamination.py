"""Benchmark items that stand in documents, whole but perhaps slightly edited.

An item may differ from its copy by a number of single-character edits that grows with its length. Cut
into one more piece than that, at least one piece must stand in the copy unchanged. All pieces of all
items are looked for in one pass over a document, and around each hit the whole item is compared by
Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ordermart.llm.texts import slices

#: Edits allowed for a hundred characters.
EDITS_PERCENT = 5
#: Items go to the workers in blocks of about so many characters; a larger benchmark takes several passes.
BLOCK_CHARACTERS = 2_000_000


def normalised(text: str | None) -> str:
    """Lower case, with single blanks for any white space."""
    return " ".join((text or "").lower().split())


def distance_within(item: str, text: str) -> int:
    """The fewest edits that turn ``item`` into some part of ``text``, one bit of a long integer per character."""
    masks: dict[str, int] = {}
    for k, letter in enumerate(item):
        masks[letter] = masks.get(letter, 0) | 1 << k
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance, best = full, 0, len(item), len(item)
    for letter in text:
        same = masks.get(letter, 0)
        across = ((same & up) + up ^ up) | same | down
        plus, minus = down | ~(across | up) & full, up & across
        if plus & top:
            distance += 1
        elif minus & top:
            distance -= 1
            best = min(best, distance)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | ~(across | plus) & full, plus & across
    return best


class Matcher:
    """The pieces of a block of items."""

    def __init__(self, items: list[tuple[object, str]], edits_percent: int) -> None:
        self.items = items
        self.edits = [len(text) * edits_percent // 100 for _, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item, (_, text) in enumerate(items):
            parts = self.edits[item] + 1
            for k in range(parts):
                start, stop = len(text) * k // parts, len(text) * (k + 1) // parts
                pieces.setdefault(text[start:stop], []).append((item, stop - 1))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str | None) -> dict[int, int]:
        """Items that stand in ``text``, with the fewest edits."""
        text = normalised(text)
        found: dict[int, int] = {}
        checked: dict[int, int] = {}
        if not len(self.automaton):
            return found
        for end, places in self.automaton.iter(text):
            for item, offset in places:
                start, size, edits = end - offset, len(self.items[item][1]), self.edits[item]
                if found.get(item) == 0 or start == checked.get(item):  # the pieces of one copy hit one after another
                    continue
                checked[item] = start
                if start >= 0 and text.startswith(self.items[item][1], start):
                    found[item] = 0
                else:
                    window = text[max(0, start - edits):start + size + edits]
                    distance = distance_within(self.items[item][1], window)
                    if distance <= edits:
                        found[item] = min(distance, found.get(item, distance))
        return found


def _blocks(benchmark: DataFrame, edits_percent: int) -> Iterator[tuple[list[tuple[object, str]], int]]:
    """All items with text, in blocks of bounded size."""
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("trim(text) != ''").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = -(-size // BLOCK_CHARACTERS)
    for k in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).collect()
        yield [(row.item_id, text) for row in rows if (text := normalised(row.text))], edits_percent


def find_leaks(docs: DataFrame, benchmark: DataFrame, edits_percent: int = EDITS_PERCENT) -> DataFrame:
    """(doc_id, item_id, edits) for every item of ``benchmark`` (item_id, text) that stands in a text of ``docs``.

    ``edits`` is the least number of single-character edits between the item and the copy, at most
    ``edits_percent`` of its length, with case and the kind of white space ignored. Null and blank texts
    match nothing. A row of ``docs`` has one result per item, so repeated rows have repeated results.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = texts.select("doc_id").join(benchmark.select("item_id")).withColumn("edits", F.lit(0).cast("long")).schema
    arrow = to_arrow_schema(schema)
    result = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark, edits_percent):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(*shared.value)
            for batch in slices(batches):
                rows = [(doc, matcher.items[item][0], edits)
                        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                        for item, edits in matcher.find(text).items()]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), arrow.types)],
                                                     schema=arrow)

        result = result.union(texts.mapInArrow(search, schema))
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame, edits_percent: int = EDITS_PERCENT) -> DataFrame:
    """The rows of ``docs`` in which no item of ``benchmark`` stands, unchanged; see ``find_leaks``."""
    for block in _blocks(benchmark, edits_percent):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(*shared.value)
            for batch in slices(batches):
                yield batch.filter(pa.array([not matcher.find(x) for x in batch["text"].to_pylist()], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
