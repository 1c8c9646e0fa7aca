"""Allow and block lists for URLs, asked through cascades of Bloom filters that are never wrong on the corpus.

A first filter holds all listed keys. It also lets a few unlisted keys of the corpus through, so a second
filter holds those, a third one the listed keys that the second lets through, and so on until a filter lets
none through. The level at which a key drops out then tells exactly whether it is listed, for every key that
the corpus has. Pages are judged in one scan with the small filters at hand: they are neither joined nor shuffled.

A key is a host or parent domain followed by the beginning of a path. A URL has one key for each number of
domain labels and each length of path that the list has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.storage import written
from ordermart.llm.texts import BASE, mix

#: Probes of the first filter, which meets all keys of the corpus, and of later ones. One key in 2**probes slips through.
FIRST_PROBES, PROBES = 10, 6
#: Listed keys in one cascade, whose filters then take 25 MB at most; longer lists are dealt over several cascades.
TOGETHER = 1 << 23
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z as a-z; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class Cascade:
    """Filters by level, each an array of 64-bit words; even levels hold listed keys, odd ones unlisted."""

    def __init__(self, levels: tuple[np.ndarray, ...] = ()) -> None:
        self.levels = levels

    @staticmethod
    def places(high: np.ndarray, low: np.ndarray, level: int, words: int) -> np.ndarray:
        """The bits of each key (two unsigned hashes) in a filter of ``words`` words: one row for each probe."""
        numbers = np.arange(1, 1 + (PROBES if level else FIRST_PROBES), dtype=np.uint64) + np.uint64(level * 64)
        return mix(high + low * (numbers * np.uint64(BASE))[:, None]) % np.uint64(words * 64)

    def passes(self, level: int, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        bits = self.places(high, low, level, len(self.levels[level]))
        return ((self.levels[level][bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1)).all(axis=0)

    def dropped_at(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The first level that does not hold each key, or the number of levels."""
        at, live = np.full(len(high), len(self.levels)), np.arange(len(high))
        for level in range(len(self.levels)):
            stays = self.passes(level, high[live], low[live])
            at[live[~stays]] = level
            live = live[stays]
        return at

    def listed(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        return self.dropped_at(high, low) % 2 == 1

    def extended(self, keys: DataFrame, count: int) -> Cascade:
        """One more level, which holds ``keys`` (high, low), about ``count`` of them."""
        level = len(self.levels)
        words = 1 + int(count * (PROBES if level else FIRST_PROBES) * 1.45) // 64

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bits = Cascade.places(*_hashes(batch), level, words).ravel()
                at, where = np.unique(bits >> np.uint64(6), return_inverse=True)
                found = np.zeros(len(at), np.uint64)
                np.bitwise_or.at(found, where, np.uint64(1) << (bits & np.uint64(63)))
                yield pa.record_batch({"word": at.astype(np.int64), "bits": found.view(np.int64)})

        found = keys.mapInArrow(mark, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        filled = np.zeros(words, np.int64)
        filled[found["word"].to_numpy()] = found["bits"].to_numpy()
        return Cascade((*self.levels, filled.view(np.uint64)))


def _hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch["high"].to_numpy().view(np.uint64), batch["low"].to_numpy().view(np.uint64)


def _still_in(keys: DataFrame, cascade: Cascade) -> DataFrame:
    """The rows of ``keys`` (high, low) that no level of ``cascade`` drops."""
    shared = keys.sparkSession.sparkContext.broadcast(cascade)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.dropped_at(*_hashes(batch)) == len(shared.value.levels)))

    return keys.mapInArrow(keep, keys.schema)


def exact_filter(listed: DataFrame, corpus: DataFrame) -> Cascade:
    """A cascade that tells exactly, for all keys of ``corpus``, whether they are ``listed`` (both: longs high, low)."""
    listed = listed.distinct()
    cascade = Cascade().extended(listed, listed.count())
    # Only keys that the first level lets through matter from here on, and they are few.
    known = listed.withColumn("is_listed", F.lit(True))
    passed = written(_still_in(corpus, cascade).distinct().join(known, ["high", "low"], "left"), "url-keys")
    while True:
        wanted = F.col("is_listed").isNull() if len(cascade.levels) % 2 else F.col("is_listed").isNotNull()
        keys = _still_in(passed.where(wanted).select("high", "low"), cascade)
        if not (count := keys.count()):
            return cascade
        cascade = cascade.extended(keys, count)



def _hashed(keys: DataFrame, *others: str) -> DataFrame:
    """Two independent hashes, high and low, of column ``key``."""
    return keys.select(F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"), *others)


def _first_listed(listed: Cascade, blocked: Cascade, part: int, parts: int) -> Callable[..., Column]:
    """A function of two arrays, the hashes of a row's keys: the place of its first key listed in this part, from 1.

    The place is negative if that key is blocked, and 0 if no key is listed.
    """
    shared = SparkSession.active().sparkContext.broadcast((listed, blocked))

    @F.arrow_udf("int")
    def place(high: pa.Array, low: pa.Array) -> pa.Array:
        ends = np.cumsum(pc.list_value_length(high).to_numpy())
        high, low = (x.flatten().to_numpy() for x in (high, low))
        here, (high, low) = high % parts == part, (x.view(np.uint64) for x in (high, low))
        listed, blocked = shared.value
        hits = np.flatnonzero(here & listed.listed(high, low))
        rows, first = np.unique(np.searchsorted(ends, hits, side="right"), return_index=True)
        hits = hits[first]
        places = np.zeros(len(ends), np.int32)
        places[rows] = (hits - np.concatenate([[0], ends])[rows] + 1) * np.where(blocked.listed(high[hits], low[hits]), -1, 1)
        return pa.array(places)

    return place


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict of each URL; columns of these names are replaced.

    ``rules`` has the columns host, path and verdict (``allow`` or ``block``). A rule fits its host and all
    subdomains if the URL's path starts with the rule's path. The longest rule that fits wins, among equals
    the one with the longer host. ``rule`` is its host and path in one, null if none fits; a URL that is on no
    list is allowed. A null URL and one without ``://`` have an empty host and path. Repeated rules count once;
    a key that is both allowed and blocked is blocked. Rules with a null host or verdict are left out, a null
    path is an empty one. Repeated pages are judged each by itself.
    """
    rules = (rules.where("host is not null and verdict in ('allow', 'block')")
             .select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
             .where("path = '' or startswith(path, '/')"))  # no URL has another path, and so keys cannot be mistaken
    shapes = (rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct().collect())
    judged = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    best = "struct<length: int, host: int, key: string, verdict: string>"
    # A host with fewer labels, or a shorter path, counts whole: it is its own parent and beginning.
    keys = F.sort_array(F.array_distinct(F.array(*(
        F.struct((F.length(host) + F.length(path)).alias("length"), F.length(host).alias("host"), F.concat(host, path).alias("key"))
        for host, path in ((F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.length)) for s in shapes)))), asc=False)
    judged = judged.withColumn("rule", F.lit(None).cast(best))
    own = _hashed(rules.select(F.concat("host", "path").alias("key"), "verdict"), "verdict")
    parts = -(-own.count() // TOGETHER)
    for part in range(parts):
        here = F.pmod("high", F.lit(parts)) == part
        met = _hashed(judged.select(F.explode(keys["key"]).alias("key")))
        listed = own.where(here)
        place = _first_listed(exact_filter(listed.drop("verdict"), met.where(here)),
                              exact_filter(listed.where("verdict = 'block'").drop("verdict"), listed.drop("verdict")), part, parts)(
            F.transform(keys["key"], lambda key: F.xxhash64(key)), F.transform(keys["key"], lambda key: F.xxhash64(F.lit(1), key)))
        found = F.get(keys, F.abs(place) - 1)
        found = F.when(place != 0, F.struct(found["length"], found["host"], found["key"], F.when(place > 0, "allow").otherwise("block")))
        judged = judged.withColumn("rule", F.greatest("rule", found.cast(best)))
        if parts > 1:  # so that one task never holds the filters of two parts
            judged = written(judged, "judged-urls")
    return judged.withColumn("verdict", F.coalesce("rule.verdict", F.lit("allow"))).withColumn("rule", F.col("rule.key"))
