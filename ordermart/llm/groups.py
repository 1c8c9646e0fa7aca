"""Candidate groups: items that share a key meet under the smallest item of that key, in tasks of bounded size.

Two items that share any key share that key's smallest item, their hub. Grouping by hub therefore
brings every such pair together, while an item is sent to its few hubs instead of to its many keys,
and no pair is ever a row. A hub with very many items is cut into blocks, so that no task holds more than two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.components import connected_components
from ordermart.llm.storage import written

#: Items in a block.
BLOCK = 1000


def hub_members(keys: DataFrame) -> DataFrame:
    """(hub, item), each once, of ``keys`` (longs key and item, boolean leading, long least).

    Only keys that several items share count, and only items with at least ``least`` of them. Hubs come
    from ``leading`` keys alone; the others just lend weight.
    """
    shared = (keys.groupBy("key").agg(F.min("item").alias("hub"), F.max("item").alias("last"))
              .where("hub != last").drop("last"))
    hubs = F.collect_set(F.when(F.col("leading"), F.col("hub")))
    members = (keys.join(shared, "key").groupBy("item")
               .agg(F.count("*").alias("held"), F.max("least").alias("least"), hubs.alias("hubs"))
               .where("held >= least").select(F.explode("hubs").alias("hub"), "item"))
    # The hub itself may have been left out; whoever remains still meets under its number.
    return written(members, "members")


def links_within(members: DataFrame, payload: DataFrame, link: Callable[[list, np.ndarray], np.ndarray]) -> DataFrame:
    """Links (a, b) between the items of each hub: enough to reach every item from all that it is linked to.

    ``payload`` has the columns item (once each) and value (binary). ``link`` takes the values of a group and
    the position of the first one known to be in the same class as each. It returns positions like these, with
    more classes joined where it finds links.

    A hub with more than a block of items is first linked within its blocks, then by one item for each class that
    this leaves, as long as their number falls. Only items of classes that are still apart are compared block by
    block, so a large family of near copies costs about as much as its number of items.
    """
    sizes = members.groupBy("hub").agg(F.count("*").alias("items"))
    links = written(_compared(_blocks(members, sizes), payload, link), "links")
    large = written(members.join(sizes.where(F.col("items") > BLOCK), "hub"), "large")
    before = large.count()
    while before:
        classes = connected_components(links)
        classed = large.join(classes, large["item"] == classes["node"], "left").select(
            "hub", "item", F.coalesce("root", "item").alias("root"))
        several = classed.groupBy("hub").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most")
        classed = written(classed.join(several.select("hub"), "hub"), "classes")
        ones = classed.groupBy("hub", "root").agg(F.min("item").alias("item"))
        now = ones.count()
        if now and 2 * now > before:
            return links.union(_compared(_apart(classed), payload, link))
        ones = written(ones.select("hub", "item"), "ones")
        links = written(links.union(_compared(_blocks(ones, ones.groupBy("hub").agg(F.count("*").alias("items"))), payload, link)), "links")
        before = now
    return links


def _blocks(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each item in one block of its hub, none yet known to be in the class of another."""
    block = F.expr(f"pmod(shiftrightunsigned(item, 7), ceil(items / {BLOCK}))").cast("long")
    return members.join(sizes, "hub").select("hub", block.alias("low"), block.alias("high"), "item", F.col("item").alias("root"))


def _apart(classed: DataFrame) -> DataFrame:
    """Every pair of blocks of a hub that hold different classes. Large classes have blocks of their own."""
    counts = classed.groupBy("hub", "root").agg(F.count("*").alias("own"))
    total = counts.groupBy("hub").agg(F.sum("own").alias("items"))
    single = F.col("own") * 2 > BLOCK
    block = F.when(single, F.xxhash64("root", F.expr(f"pmod(shiftrightunsigned(item, 7), ceil(own / {BLOCK}))"))).otherwise(
        F.expr(f"pmod(shiftrightunsigned(root, 7), ceil(items / {BLOCK}))").cast("long"))
    dealt = (classed.join(counts, ["hub", "root"]).join(total, "hub")
             .select("hub", "item", "root", F.struct(block.alias("block"), F.when(single, F.col("root")).alias("only")).alias("own")))
    blocks = dealt.groupBy("hub").agg(F.collect_set("own").alias("others"))
    return (dealt.join(blocks, "hub").withColumn("other", F.explode("others"))
            .where("own.only is null or other.only is null or own.only != other.only")
            .select("hub", F.least("own.block", "other.block").alias("low"), F.greatest("own.block", "other.block").alias("high"),
                    "item", "root"))


def _compared(dealt: DataFrame, payload: DataFrame, link: Callable[[list, np.ndarray], np.ndarray]) -> DataFrame:
    """Links found among the items that share hub, low and high; ``root`` names the class an item is known to be in."""
    dealt = dealt.join(payload, "item").repartition("hub", "low", "high").sortWithinPartitions("hub", "low", "high")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (items, roots), values in runs(batches, ["hub", "low", "high"], ["item", "root"], "value"):
            if len(items) > 1:
                _, first, known = np.unique(roots, return_index=True, return_inverse=True)
                stands = items[link(values, first[known])]
                tied = stands != items
                if tied.any():
                    yield pa.record_batch({"a": items[tied], "b": stands[tied]})

    return dealt.select("hub", "low", "high", "item", "root", "value").mapInArrow(linked, "a long, b long")


def runs(batches: Iterator[pa.RecordBatch], keys: list[str], items: list[str], value: str
         ) -> Iterator[tuple[np.ndarray, list]]:
    """Columns ``items`` (one row each) and values of each run of rows with equal ``keys``; a run may span batches."""
    last, found, values = None, [], []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[k].to_numpy() for k in keys]
        changed = np.zeros(batch.num_rows, bool)
        for column in columns:
            changed[1:] |= column[1:] != column[:-1]
        starts = [0, *np.flatnonzero(changed), batch.num_rows]
        own, texts = np.array([batch[k].to_numpy() for k in items]), batch[value]
        for start, stop in zip(starts, starts[1:]):
            key = tuple(column[start] for column in columns)
            if key != last and found:
                yield np.concatenate(found, axis=1), values
                found, values = [], []
            last = key
            found.append(own[:, start:stop])
            values.extend(x.as_py() for x in texts.slice(start, stop - start))
    if found:
        yield np.concatenate(found, axis=1), values
