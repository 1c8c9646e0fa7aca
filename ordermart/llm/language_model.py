"""A smoothed n-gram language model whose counts live in one log-frequency Bloom filter.

Training counts are rounded on a log scale with four steps for each doubling. A count of level ``k`` is
stored as ``k`` entries (n-gram, 1) ... (n-gram, k) in a Bloom filter, and read back by probing levels until
one is missing. The filter consists of pieces, each as large as its own entries need, so false hits are as
rare in a large corpus as in a small one. Pairs that begin with the same word are dealt over as many pieces
as its count asks for, so no piece grows with a frequent word. While all pieces together are small enough, every worker gets them by broadcast. A
larger filter stays where it is: each slice of text asks the pieces for its distinct n-grams, and the
answers come back to the slice. Scores are the same.

Probabilities are Witten-Bell smoothed: P(w | v) = (c(vw) + t(v) P(w)) / (c(v) + t(v)), where t(v) counts
the distinct tokens seen after v and P(w) is the add-one probability of the token by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import written
from ordermart.llm.texts import BASE, mix, signed, slices, text_bytes, words

#: A filter of more bytes is not broadcast.
MAX_BYTES = 192 << 20
#: An entry sets so many bits in each of two 64-bit words of its piece, which has so many bits for each entry.
PROBES = 3
BITS_PER_ENTRY = 14
#: Each piece of the filter is built by one task from about so many n-grams, at most.
PIECE = 1 << 20
#: No word puts more than one in so many of these into one piece.
SPREAD = 16
#: Bytes of text whose distinct n-grams are asked for together. A slice asks nearly every piece, so small slices
#: would mean many questions of few n-grams.
ASKED_BYTES = 4 << 20
#: Such slices for each piece whose questions one task answers at once.
ASKING = 2
#: Words that each are one in so many of all tokens have exact counts, broadcast as a table of at most this length.
FREQUENT = 1 << 17
END, PAIR, SEEN, AFTER = mix(np.arange(1, 5, dtype=np.uint64))
LOW = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)
#: Counts from STEPS[k] up to the next step have level k, and are read back as the middle of that range on a log scale.
STEPS = np.concatenate([np.arange(4.0), *((4 + np.arange(4)) * 2.0 ** k for k in range(58))])
MIDDLE = np.sqrt(STEPS[:-1] * (STEPS[1:] - 1))


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text followed by one end token, and where each text's begin."""
    hashes, offsets = words(*text_bytes(column))
    return np.insert(hashes, offsets[1:], END), offsets + np.arange(len(offsets))


def _before(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The token in front of each one; a text's first stands behind an end token."""
    before = np.concatenate([[END], tokens[:-1]])
    before[offsets[:-1]] = END
    return before


def _totals(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the sum of their counts."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    order = np.argsort(keys, kind="stable") if counts is not None else None
    keys = keys[order] if counts is not None else np.sort(keys)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sums = np.diff(starts, append=len(keys)) if counts is None else np.add.reduceat(counts[order], starts)
    return keys[starts], sums


def _places(keys: np.ndarray, level: int, size: np.ndarray | int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For an entry of each key: two words among the ``size`` words of a piece, and the bits it sets in each."""
    entry = keys + np.uint64(level * BASE % (1 << 64))
    for _ in range(2):
        entry = mix(entry + np.uint64(BASE))
        mask = np.zeros(len(keys), np.uint64)
        for k in range(PROBES):
            mask |= np.uint64(1) << (entry >> np.uint64(6 * k) & np.uint64(63))
        yield (entry >> HALF) * np.asarray(size, np.uint64) >> HALF, mask


def _filter(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """A piece of the filter that holds ``counts``, all above 0, of distinct ``keys``."""
    levels = np.searchsorted(STEPS, counts, side="right") - 1
    bits = np.zeros(-(-int(levels.sum()) * BITS_PER_ENTRY // 64), np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for place, mask in _places(keys[levels >= level], level, len(bits)):
            np.bitwise_or.at(bits, place, mask)
    return bits.tobytes()


def _levels(bits: np.ndarray, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The highest level found for each key, whose piece has ``sizes`` words of ``bits`` from ``starts`` on."""
    found, live, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 1
    while len(live):
        held, start = np.ones(len(live), bool), starts[live]
        for place, mask in _places(keys[live], level, sizes[live]):
            held &= bits[start + place] & mask == mask
        live = live[held]
        found[live] = level
        level += 1
    return found


@dataclass
class Model:
    """What scoring needs besides the filter, which only a model with ``bits`` holds itself."""

    tokens: int
    distinct: int
    #: Hashes of frequent words, ascending, with exact counts of the word and of distinct tokens after it.
    frequent: np.ndarray
    counts: np.ndarray
    followers: np.ndarray
    #: The filter has pieces for pairs, then pieces for single words.
    pair_pieces: int
    word_pieces: int
    #: N-grams that a piece is meant for.
    piece: int
    #: All pieces end to end, where each begins, and its number of words.
    bits: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    starts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    @property
    def pieces(self) -> int:
        return self.pair_pieces + self.word_pieces

    def pair_piece(self, pairs: np.ndarray) -> np.ndarray:
        """The piece of each pair: one of those that begin at its first word's, as many as that word's count asks for."""
        first = pairs >> HALF
        at = np.minimum(np.searchsorted(self.spread_words, first), len(self.spread_words) - 1)
        width = np.where(self.spread_words[at] == first, self.spread[at], self.width(self.tokens // FREQUENT))
        home = (mix(first) & LOW) * np.uint64(self.pair_pieces) >> HALF
        return ((home + ((mix(pairs) & LOW) * width >> HALF)) % np.uint64(self.pair_pieces)).astype(np.int64)

    def width(self, count: np.ndarray | int) -> np.ndarray:
        """Over how many pieces the pairs that begin with a word of this count are dealt."""
        return np.minimum(1 + np.asarray(count) * SPREAD // self.piece, self.pair_pieces).astype(np.uint64)

    def __post_init__(self) -> None:
        order = np.lexsort((-self.counts, self.frequent & LOW))
        self.spread_words, first = np.unique((self.frequent & LOW)[order], return_index=True)
        self.spread = self.width(self.counts[order][first])

    def word_piece(self, keys: np.ndarray) -> np.ndarray:
        return self.pair_pieces + ((keys & LOW) * np.uint64(self.word_pieces) >> HALF).astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        return at, self.frequent[at] == hashes

    def asked(self, tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
        """The filter entries that scoring needs, the piece of each, and what ``scores`` needs to use the answers."""
        own, position = np.unique(np.concatenate([tokens, [END]]), return_inverse=True)
        at, known = self.find(own)
        rare = np.flatnonzero(~known)
        single = np.concatenate([own[rare] ^ SEEN, (own[rare] & LOW) ^ AFTER])
        pairs = _pair(_before(tokens, offsets), tokens)
        return (np.concatenate([single, pairs]), np.concatenate([self.word_piece(single), self.pair_piece(pairs)]),
                (position, at, rare))

    def scores(self, offsets: np.ndarray, asker: tuple[np.ndarray, ...], levels: np.ndarray) -> np.ndarray:
        """log10 P(token | token before it) for every token, from the levels of the entries asked for."""
        position, at, rare = asker
        count, after = self.counts[at].astype(float), self.followers[at].astype(float)
        count[rare], after[rare], together = np.split(MIDDLE[levels], [len(rare), 2 * len(rare)])
        after[rare] += 1  # the filter holds followers beyond the first
        alone = (count + 1) / (self.tokens + self.distinct + 1)
        here = position[:-1]
        earlier = np.concatenate([position[-1:], here[:-1]])
        earlier[offsets[:-1][offsets[:-1] < len(here)]] = position[-1]
        seen = np.maximum(count[earlier], together)
        follow = np.clip(after[earlier], 1, np.maximum(seen, 1))  # no word has more followers than occurrences
        return np.log10((together + follow * alone[here]) / (seen + follow))


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first & LOW) << HALF | second & LOW


def _word_counts(texts: DataFrame) -> DataFrame:
    """(word, count) over all tokens, end tokens included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=4 << 20):
            found, number = _totals(_tokens(batch["text"])[0])
            yield pa.record_batch({"word": signed(found), "count": number.astype(np.int64)})

    return written(texts.mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")),
                   "words")


def train(texts: DataFrame, counts: DataFrame) -> tuple[Model, DataFrame]:
    """Learn from the column text of ``texts``, whose word counts are ``counts``: a model and its filter (piece, bits)."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    found = counts.where(F.col("count") * FREQUENT >= tokens).toArrow()
    frequent, number = found["word"].to_numpy().view(np.uint64), found["count"].to_numpy()
    if not len(frequent):
        frequent, number = np.array([END]), np.zeros(1, np.int64)
    order = np.argsort(frequent)
    model = Model(tokens, distinct, frequent[order], number[order], np.zeros(len(order), np.int64),
                  max(1, -(-tokens // PIECE)), max(1, -(-2 * distinct // PIECE)), PIECE)
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=4 << 20):
            found, offsets = _tokens(batch["text"])
            pairs, number = _totals(_pair(_before(found, offsets), found))
            pieces = shared.value.pair_piece(pairs)
            order = np.argsort(pieces, kind="stable")
            used, starts = np.unique(pieces[order], return_index=True)
            yield pa.record_batch({"piece": used, "pairs": [x.tobytes() for x in np.split(pairs[order], starts[1:])],
                                   "counts": [x.tobytes() for x in np.split(number[order].astype(np.uint32), starts[1:])]})

    def build_pairs(table: pa.Table) -> pa.Table:
        pairs, number = _totals(*(np.concatenate([np.frombuffer(x.as_py(), kind) for x in table[name]])
                                  for name, kind in (("pairs", np.uint64), ("counts", np.uint32))))
        first, after = _totals(pairs >> HALF)
        return pa.table({"piece": table["piece"][:1], "bits": [_filter(pairs, number)],
                         "first": [first.astype(np.uint32).view(np.int32)], "after": [after.astype(np.int32)]})

    def build_words(table: pa.Table) -> pa.Table:
        keys, number = _totals(table["key"].to_numpy().view(np.uint64), table["count"].to_numpy())
        return pa.table({"piece": table["piece"][:1], "bits": [_filter(keys, number)]})

    pairs = written(texts.mapInArrow(deal, "piece long, pairs binary, counts binary").groupBy("piece")
                    .applyInArrow(build_pairs, "piece long, bits binary, first array<int>, after array<int>"), "pairs")
    # Several pieces may have some of a word's followers.
    followers = written(pairs.select(F.inline(F.arrays_zip("first", "after"))).groupBy("first")
                        .agg(F.sum("after").alias("after")), "followers")
    lows = (model.frequent & LOW).astype(np.uint32).view(np.int32)
    known = followers.join(F.broadcast(texts.sparkSession.createDataFrame(pa.table({"first": np.unique(lows)}))), "first")
    if (known := known.orderBy("first").toArrow()).num_rows:
        model.followers = known["after"].to_numpy()[np.searchsorted(known["first"].to_numpy(), lows)]

    seen, after = (int(x) for x in signed(np.array([SEEN, AFTER])))
    low = F.col("first").cast("long").bitwiseAND(F.lit(int(LOW)))
    singles = (counts.where(F.col("count") * FREQUENT < tokens).select(F.col("word").bitwiseXOR(F.lit(seen)).alias("key"), "count")
               .union(followers.where("after > 1").select(low.bitwiseXOR(F.lit(after)), F.col("after") - 1)))
    piece = F.shiftright(F.col("key").bitwiseAND(F.lit(int(LOW))) * F.lit(model.word_pieces), 32) + model.pair_pieces
    words = written(singles.select(piece.cast("long").alias("piece"), "key", "count").groupBy("piece")
                    .applyInArrow(build_words, "piece long, bits binary"), "words")
    return model, pairs.select("piece", "bits").union(words)


def _gathered(model: Model, built: DataFrame, size: int) -> Model:
    """The model with all ``size`` bytes of its filter, fetched a partition at a time.

    A piece that was never built is one empty word, the first of all.
    """
    sizes, starts = np.ones(model.pieces, np.uint64), np.zeros(model.pieces, np.uint64)
    bits, end = np.zeros(1 + size // 8, np.uint64), 1
    for piece, found in built.toLocalIterator():
        words = np.frombuffer(found, np.uint64)
        sizes[piece], starts[piece] = len(words), end
        bits[end:end + len(words)] = words
        end += len(words)
    return replace(model, bits=bits, starts=starts, sizes=sizes)


def _rated(model: Model, ids: pa.Array, held_out: pa.Array, tokens: np.ndarray, offsets: np.ndarray,
           scores: np.ndarray) -> pa.RecordBatch:
    """One row per text: sums over its tokens, and those of its words whose counts the model does not hold."""
    at, known = model.find(tokens)
    known &= model.counts[at] > 0
    starts = offsets[:-1]
    exact = np.where(known, np.log10(model.counts[at] + 1.0), 0.0)
    rare = np.concatenate([[0], np.cumsum(~known)])[offsets].astype(np.int32)
    return pa.record_batch({
        "doc_id": ids, "held_out": held_out, "n_tokens": np.diff(offsets),
        "known": np.add.reduceat(known.astype(np.int64), starts), "logs": np.add.reduceat(exact, starts),
        "score": np.add.reduceat(scores, starts), "rare": pa.ListArray.from_arrays(rare, signed(tokens[~known]))})


def _rated_by_broadcast(texts: DataFrame, model: Model, schema: str) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches):
            tokens, offsets = _tokens(batch["text"])
            keys, pieces, asker = model.asked(tokens, offsets)
            levels = _levels(model.bits, keys, model.starts[pieces], model.sizes[pieces])
            scores = model.scores(offsets, asker, levels)
            yield _rated(model, batch["doc_id"], batch["held_out"], tokens, offsets, scores)

    return texts.mapInArrow(score, schema)


def _distinct_asked(keys: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each entry once, by piece, with its piece; and where each of ``keys`` stands among them."""
    order = np.lexsort((keys, pieces))
    keys, pieces = keys[order], pieces[order]
    fresh = np.concatenate([[True], (keys[1:] != keys[:-1]) | (pieces[1:] != pieces[:-1])])
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(fresh) - 1
    return keys[fresh], pieces[fresh], place


def _rated_by_questions(texts: DataFrame, model: Model, built: DataFrame, schema: str) -> DataFrame:
    """As by broadcast, for a filter of any size: no task holds more than one piece and a bounded share of questions."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=ASKED_BYTES):
            ends = pa.array([0, batch.num_rows], pa.int32())
            yield pa.record_batch({name: pa.ListArray.from_arrays(ends, batch[name]) for name in ("doc_id", "text", "held_out")})

    parts = written(texts.select("doc_id", "text", "held_out").mapInArrow(
        cut, f"doc_id array<{id_type}>, text array<string>, held_out array<boolean>")
        .withColumn("slice", F.monotonically_increasing_id()), "slices")
    chunks = -(-parts.count() // (ASKING * model.pieces))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, texts in zip(batch["slice"], batch["text"]):
                keys, pieces, _ = shared.value.asked(*_tokens(texts.values))
                keys, pieces, _ = _distinct_asked(keys, pieces)
                used, starts = np.unique(pieces, return_index=True)
                yield pa.record_batch({"slice": pa.array([number.as_py()] * len(used), pa.int64()), "piece": used,
                                       "keys": [x.tobytes() for x in np.split(keys, starts[1:])]})

    def answer(bits: pa.Table, asked: pa.Table) -> pa.Table:
        # A piece without any entry was never built.
        words = np.frombuffer(bits["bits"][0].as_py(), np.uint64) if bits.num_rows else np.zeros(1, np.uint64)
        if not asked.num_rows:
            return pa.table({"slice": asked["slice"], "piece": asked["piece"], "levels": pa.array([], pa.binary())})
        keys = [np.frombuffer(x.as_py(), np.uint64) for x in asked["keys"]]
        # All slices at once, and what several ask for only once.
        own, position = np.unique(np.concatenate(keys), return_inverse=True)
        levels = _levels(words, own, np.zeros(len(own), np.uint64), np.full(len(own), len(words), np.uint64))[position]
        ends = np.cumsum([len(x) for x in keys])
        return pa.table({"slice": asked["slice"], "piece": asked["piece"],
                         "levels": pa.array([x.tobytes() for x in np.split(levels, ends[:-1])], pa.binary())})

    asked = (parts.select("slice", "text").mapInArrow(ask, "slice long, piece long, keys binary")
             .withColumn("chunk", F.pmod(F.xxhash64("slice"), F.lit(max(1, chunks)))))
    copies = built.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, chunks) - 1).cast("long"))))
    answers = (copies.groupBy("piece", "chunk").cogroup(asked.groupBy("piece", "chunk"))
               .applyInArrow(answer, "slice long, piece long, levels binary")
               .groupBy("slice").agg(F.sort_array(F.collect_list(F.struct("piece", "levels")))["levels"].alias("levels")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for ids, texts, held_out, levels in zip(*(batch[name] for name in ("doc_id", "text", "held_out", "levels"))):
                tokens, offsets = _tokens(texts.values)
                keys, pieces, asker = model.asked(tokens, offsets)
                found = np.frombuffer(b"".join(levels.as_py()), np.uint8)[_distinct_asked(keys, pieces)[2]]
                yield _rated(model, ids.values, held_out.values, tokens, offsets, model.scores(offsets, asker, found))

    return parts.join(answers, "slice").select("doc_id", "text", "held_out", "levels").mapInArrow(score, schema)


def score_texts(docs: DataFrame, learn: Column, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Score every text with a model learnt from the rows of ``docs`` (doc_id, text) where ``learn`` is true.

    Words are parted by ASCII white space, with A-Z read as a-z; each text ends in one end token, so a
    null or empty text has one token. Returns a row for each row: doc_id, held_out (not learnt from),
    n_tokens, n_known (seen in training), train_tokens, base_score (log10 probability of the tokens one
    by one, add-one smoothed) and score (log10 probability of the text by the pair model). Where nothing
    can be learnt from, all tokens are unknown. Counts and scores of the base are exact. A filter of more than
    ``max_bytes`` is not broadcast, which changes no score.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"),
                        (~F.coalesce(learn, F.lit(False))).alias("held_out"))
    learnt = texts.where("not held_out").select("text")
    counts = _word_counts(learnt)
    model, built = train(learnt, counts)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    size = built.agg(F.sum(F.octet_length("bits"))).first()[0] or 0
    schema = (f"doc_id {id_type}, held_out boolean, n_tokens long, known long, logs double, score double, "
              "rare array<long>")
    rated = (_rated_by_broadcast(texts, _gathered(model, built, size), schema) if size <= max_bytes
             else _rated_by_questions(texts, model, built, schema))
    rows = written(rated.withColumn("row", F.monotonically_increasing_id()), "scores")
    others = (rows.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row")
              .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("more_logs")))
    shift = math.log10(model.tokens + model.distinct + 1)
    return rows.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * shift).alias("base_score"), "score")
