"""SentencePiece ids for whole corpora, by a Viterbi search that never holds more than a short window.

The search walks over a text once. At each boundary it keeps the best way to end a piece there, found
among the boundaries no further back than the longest piece. As soon as the ways back from all boundaries
that a later piece can start from meet in one boundary, everything before it is settled and its ids are
given out. For a unigram model the best way has the highest sum of scores. For a BPE model a way is open
only if merging would really leave its last two pieces side by side, which leaves the ids of the merges.

No piece has a word mark after another character, so the ways always meet at the start of a word. The
ids of a word are therefore the same everywhere: new words of a batch are searched side by side, one boundary
after another, and a bounded number is remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.texts import BASE, SliceHashes, slices

MARK = "▁"
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Words that a process remembers from one batch to the next, 30 MB or so, and new words searched at once.
REMEMBERED, AT_ONCE = 1 << 17, 1 << 14
#: Bytes of text whose new words are looked for together.
BATCH_BYTES = 1 << 20
#: Ids decoded together.
BATCH_IDS = 1 << 17
#: Two to this power pairs of pieces are remembered, in 9 MB.
SLOTS = 20
NO_PIECE, UNREACHED = -1, -2
#: No piece has these characters: the first keeps words apart, the second stands for any character without a piece.
APART, LONE = "\uffff", "\ufffe"
UNIGRAM, BPE = 1, 2
#: What an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Top-level fields of a protobuf message: numbers, and contents as bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or varint()
            yield tag >> 3, message[at:at + size]
            at += size


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class Encoder:
    """Encodes and decodes with one model, given as the bytes of its file."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        trainer = dict(_fields(dict(_fields(model)).get(2, b"")))
        self.kind = trainer.get(3, UNIGRAM)
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models have pieces to search")
        size = range(self.library.get_piece_size())
        self.names = names = [self.library.id_to_piece(k) for k in size]
        self.bytes = {int(names[k][1:-1], 16): k for k in size if self.library.is_byte(k)}
        plain = [k for k in size if not (self.library.is_byte(k) or self.library.is_control(k)
                                         or self.library.is_unknown(k) or self.library.is_unused(k))]
        self.ids = {names[k]: k for k in plain}
        self.scores = {names[k]: self.library.get_score(k) for k in plain}
        self.score_of = [self.library.get_score(k) for k in size]
        self.longest = max(map(len, self.ids), default=1)
        #: One more piece stands for any character that has none; it never merges.
        self.lone = len(names)
        names.append(LONE)
        self.finder = ahocorasick.Automaton()
        for name, k in self.ids.items():
            self.finder.add_word(name, k << 16 | len(name))
        self.finder.make_automaton()
        self.worst = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.shown = [b"" if self.library.is_control(k) else names[k].replace(MARK, " ").encode() for k in size]
        for byte, k in self.bytes.items():
            self.shown[k] = bytes([byte])
        self.shown[self.library.unk_id()] = " ⁇ ".encode()
        self.shown = pa.array(self.shown, pa.binary())
        self.by_word = not any(re.search(f"[^{MARK}]{MARK}", x) for x in self.ids)
        self.prefixed = self.library.normalize("a") == f"{MARK}a"
        #: Ids of words that follow one mark, by the word without it, and of all others.
        self.remembered: dict[str, dict[str, bytes]] = {MARK: {}, "": {}}
        #: Those of them that came again in a later batch: they outlast the others.
        self.again: dict[str, set[str]] = {MARK: set(), "": set()}
        self.history: dict[str, tuple | None] = {}
        #: Pieces by the hash of their characters, and which beginnings of hashes there are.
        ends = np.cumsum(np.fromiter(map(len, self.ids), np.int64, len(self.ids)))
        hashes = SliceHashes(_characters("".join(self.ids))).of(np.concatenate([[0], ends])[:-1], ends)
        order = np.argsort(hashes)
        self.hashes, self.hashed = hashes[order], np.array(list(self.ids.values()), np.int64)[order]
        self.maybe = np.zeros(1 << SLOTS, bool)
        self.maybe[hashes >> np.uint64(64 - SLOTS)] = True
        self.pairs, self.answers = np.full(1 << SLOTS, -2 * len(names)), np.zeros(1 << SLOTS, bool)

    def merges(self, piece: str) -> tuple[list[float], list[str], list[str]] | None:
        """How ``piece`` is merged from its characters: scores in order, and the outer parts before each merge.

        The best score goes first and the leftmost among equals. None if other merges win on the way.
        """
        if piece not in self.history:
            parts, scores, lefts, rights = list(piece), [], [piece[0]], [piece[-1]]
            while len(parts) > 1:
                score, at = max(((self.scores[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:]))
                                 if a + b in self.scores), default=(0, 1))
                if at > 0:
                    break
                parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
                scores.append(score)
                lefts.append(parts[0])
                rights.append(parts[-1])
            self.history[piece] = (scores + [-np.inf], lefts, rights) if len(parts) == 1 else None
        return self.history[piece]

    def may_follow(self, last: str, piece: str) -> bool:
        """Whether merging ``last + piece`` leaves these two: no merge across them comes before their own."""
        after = self.merges(piece)
        if after is None or not last:
            return after is not None
        scores, _, rights = self.merges(last)
        next_scores, lefts, _ = after
        k = n = 0
        while True:
            across = self.scores.get(rights[k] + lefts[n])
            if across is not None and across > scores[k] and across >= next_scores[n]:
                return False
            if k == len(rights) - 1 and n == len(lefts) - 1:
                return True
            if scores[k] >= next_scores[n] and k < len(rights) - 1:
                k += 1
            else:
                n += 1

    def settled(self, text: str) -> Iterator[tuple[int, int, int]]:
        """The pieces of ``text`` in order, each as soon as nothing that follows can change it: id, start, end.

        A character without a piece has the id ``NO_PIECE``.
        """
        # For each boundary in the window: its last piece, where this starts, and for unigram models the score.
        last, back, total = {0: NO_PIECE}, {0: 0}, {0: 0.0}
        done, check, one_way = 0, 2 * self.longest, self.kind == BPE

        def fill(upto: int) -> None:
            """Give every boundary up to this one a way: where no piece leads, its last character stands alone."""
            at = upto
            while at not in last:
                at -= 1
            for end in range(at + 1, upto + 1):
                last[end], back[end], total[end] = NO_PIECE, end - 1, total.get(end - 1, 0.0) + self.worst

        def settle(live: set[int]) -> Iterator[tuple[int, int, int]]:
            """Pieces up to the boundary in which the ways back from all ``live`` ones meet."""
            nonlocal done
            while len(live) > 1:
                latest = max(live)
                live.remove(latest)
                live.add(back[latest])
            at, found = live.pop(), []
            start, done = done, at
            while at > start:
                found.append((last[at], back[at], at))
                at = back[at]
            return reversed(found)

        for stop, value in self.finder.iter(text):  # by end, longer pieces first
            end, piece, size = stop + 1, value >> 16, value & 0xFFFF
            if end > check:
                fill(stop)
                yield from settle(set(range(end - self.longest, end)))
                for ways in (last, back, total):
                    for at in [x for x in ways if x < done]:
                        del ways[at]
                check = end + self.longest
            start = end - size
            if start < done or one_way and end in last:
                continue
            if start not in last:
                fill(start)
            if one_way:  # at most one way is open
                if self.may_follow(self.names[last[start]] if last[start] >= 0 else "", self.names[piece]):
                    last[end], back[end] = piece, start
            else:
                score = total[start] + self.score_of[piece]
                if end not in total or score > total[end]:
                    last[end], back[end], total[end] = piece, start, score
        if text:
            fill(len(text))
            yield from settle({len(text)})

    def _ids(self, text: str, pieces: Iterable[tuple[int, int, int]] | None = None) -> bytes:
        found: list[int] = []
        for piece, start, end in self.settled(text) if pieces is None else pieces:
            if 0 <= piece < self.lone:
                found.append(piece)
            elif self.bytes:
                found.extend(self.bytes[x] for x in text[start:end].encode())
            elif found[-1:] != [self.library.unk_id()]:
                found.append(self.library.unk_id())
        return array("i", found).tobytes()

    def _open_ways(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """``may_follow`` for many pairs; answers are kept in a table of fixed size, where new ones replace old ones."""
        pairs = before * len(self.names) + pieces
        slots = pairs.view(np.uint64) * np.uint64(BASE) >> np.uint64(64 - SLOTS)
        found = self.answers[slots]
        new = np.flatnonzero(self.pairs[slots] != pairs)
        if len(new):
            fresh, first, where = np.unique(pairs[new], return_index=True, return_inverse=True)
            answers = np.array([self.may_follow(self.names[last] if last >= 0 else "", self.names[piece])
                                for last, piece in zip(before[new[first]].tolist(), pieces[new[first]].tolist())])
            found[new] = answers[where]
            self.pairs[slots[new[first]]], self.answers[slots[new[first]]] = fresh, answers
        return found

    def _together(self, words: list[str]) -> list[bytes]:
        """The ids of each word, all searched side by side: first all their boundaries after one character, and so on.

        The window of ``settled`` holds a usual word whole, so nothing has to be settled on the way. Long words go
        there, as do all words of a unigram model.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        starts, text = ends - sizes, APART.join(words)
        last, back = np.full(len(text) + 1, UNREACHED), np.zeros(len(text) + 1, np.int64)
        last[starts] = NO_PIECE
        if self.kind == BPE:
            stop, piece, size = self._matches(text, np.repeat(ends, sizes + 1)[:len(text)])
            step = (stop - np.repeat(starts, sizes + 1)[stop]) * (self.longest + 1) - size
            if step.max(initial=0) < 1 << 16:
                step = step.astype(np.uint16)  # small numbers sort several times faster
            order = np.argsort(step, kind="stable")  # by boundary, longer pieces first
            ways = np.stack([stop, stop - size, piece])[:, order]
            for at, before, name in np.split(ways, np.flatnonzero(np.diff(step[order])) + 1, axis=1):
                rows = np.flatnonzero((last[at] == UNREACHED) & (last[before] != UNREACHED))
                rows = rows[self._open_ways(last[before[rows]], name[rows])]
                last[at[rows]], back[at[rows]] = name[rows], before[rows]
        done = (last[ends] != UNREACHED) & (sizes <= 4 * self.longest)
        chosen, at = np.zeros(len(text) + 1, bool), ends[done & (sizes > 0)]
        while len(at):
            chosen[at] = True
            at = back[at]
            at = at[last[at] != NO_PIECE]
        pieces, stops, places = last[chosen], np.flatnonzero(chosen), np.concatenate([[0], np.cumsum(chosen)])
        low, high = places[starts], places[ends + 1]
        lone = np.concatenate([[0], np.cumsum(pieces == self.lone)])
        plain = done & (lone[low] == lone[high])
        ids, found = pieces.astype(np.int32), []
        for word, start, k, n, easy, known in zip(words, starts, low.tolist(), high.tolist(), plain.tolist(), done.tolist()):
            if easy:
                found.append(ids[k:n].tobytes())
            elif known:
                found.append(self._ids(word, zip(pieces[k:n].tolist(), (back[stops[k:n]] - start).tolist(), (stops[k:n] - start).tolist())))
            else:
                found.append(self._ids(word))
        return found

    def _matches(self, text: str, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where in ``text`` pieces end, which ones and how long they are; ``ends`` says where the word of each character does."""
        characters = _characters(text)
        hashes, found = SliceHashes(characters), []
        starts = np.flatnonzero(characters != ord(APART))
        for size in range(1, self.longest + 1):
            starts = starts[starts + size <= ends[starts]]  # no piece goes beyond its word
            if not len(starts):
                break
            own = hashes.of(starts, starts + size)
            near = np.flatnonzero(self.maybe[own >> np.uint64(64 - SLOTS)])
            at = np.minimum(np.searchsorted(self.hashes, own[near]), len(self.hashes) - 1)
            hit = self.hashes[at] == own[near]
            found.append((starts[near[hit]] + size, self.hashed[at[hit]], np.full(int(hit.sum()), size)))
            if size == 1:
                alone = np.delete(starts, near[hit])
                found.append((alone + 1, np.full(len(alone), self.lone), np.ones(len(alone), np.int64)))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3

    def encode(self, text: str) -> bytes:
        """Ids as 32-bit integers end to end."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> list[bytes | None]:
        """The ids of each text; words that are new are searched once for all texts."""
        if not self.by_word:
            return [None if text is None else self._ids(self.library.normalize(text)) for text in texts]
        found = [None if text is None else self._words(self.library.normalize(text)) for text in texts]
        for lead, known in self.remembered.items():
            words = set().union(*(words for own, words in filter(None, found) if own == lead))
            new = list(words.difference(known))
            self.again[lead] |= words.difference(new)
            for start in range(0, len(new), AT_ONCE):
                part = new[start:start + AT_ONCE]
                known.update(zip(part, self._together([lead + word for word in part])))
        ids = [None if own is None else b"".join(map(self.remembered[own[0]].__getitem__, own[1])) for own in found]
        if sum(map(len, self.remembered.values())) > REMEMBERED:
            kept = {lead: {word: known[word] for word in self.again[lead]} for lead, known in self.remembered.items()}
            self.forget()
            if sum(map(len, kept.values())) <= REMEMBERED // 2:
                self.remembered = kept
        return ids

    def forget(self) -> None:
        """Let go of all remembered words."""
        for words in chain(self.remembered.values(), self.again.values()):
            words.clear()

    @staticmethod
    def _words(text: str) -> tuple[str, list[str]]:
        """What each word of ``text`` begins with besides itself, and the words."""
        if text[:1] == MARK and MARK + MARK not in text:  # one mark before each word: no pattern is needed
            return MARK, text[1:].split(MARK)
        return "", WORD.findall(text)

    def decode(self, ids: list[int]) -> str:
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0].as_py()

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; null for null."""
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, self.shown.take(ids.flatten()), mask=ids.is_null()), b"")
        try:
            texts = texts.cast(pa.string())
        except pa.ArrowInvalid:  # bytes that are no characters
            texts = pa.array([x if x is None else x.decode(errors="replace") for x in texts.to_pylist()], pa.string())
        return pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts) if self.prefixed else texts


_ENCODERS: dict[bytes, Encoder] = {}


def encoder(model: bytes) -> Encoder:
    """One encoder for a model and process, with what it remembers."""
    key = blake2b(model).digest()
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(model)
    return _ENCODERS[key]


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with a column ``ids`` (array of int): the SentencePiece ids of the whole of column ``text``.

    The model file is read where the job is started and sent along. A null text gives null, an empty one
    an empty array. Other columns stay; a column already named like ``ids`` is replaced.
    """
    return _mapped(docs, model_file, text, ids, "array<int>", _encoded, BATCH_BYTES)


def decode_ids(docs: DataFrame, model_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``docs`` with a column ``text``: the text that the ids in column ``ids`` stand for; null for null."""
    return _mapped(docs, model_file, ids, text, "string", Encoder.decode_all, BATCH_IDS)


def _encoded(model: Encoder, column: pa.Array) -> pa.Array:
    found = model.encode_all(column.to_pylist())
    offsets = np.concatenate([[0], np.cumsum([len(x or b"") // 4 for x in found])]).astype(np.int32)
    values = np.frombuffer(b"".join(x for x in found if x), np.int32)
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array([x is None for x in found], pa.bool_()))


def _mapped(docs: DataFrame, model_file: str, source: str, target: str, kind: str, work, limit: int) -> DataFrame:
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    names = [c for c in docs.columns if c != target] + [target]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model.value)
        for batch in slices(batches, source, limit):
            yield pa.RecordBatch.from_arrays(
                [work(own, batch[source]) if c == target else batch[c] for c in names], names=names)
        own.forget()  # the process goes on to other work

    schema = docs.withColumn(target, F.lit(None).cast(kind)).select(*names).schema
    return docs.mapInArrow(convert, schema)
