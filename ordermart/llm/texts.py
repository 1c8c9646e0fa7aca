"""Whole batches of texts as numpy arrays: word boundaries, word hashes and hashes of any substring.

The texts of an Arrow column are laid end to end as UTF-8 bytes. A running sum of
``code[byte] * base ** position`` (modulo 2**64) then gives the hash of any slice by one subtraction,
so hashing costs a few vector operations per byte whatever the number of words or windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a batch of longer texts is cut between rows.
SLICE_BYTES = 1 << 18
#: Powers for so many bytes stay in memory; longer texts have theirs computed anew.
KEPT_POWERS = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: One random 64-bit value for each byte, the same in every process.
CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = bytes(b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256))
#: Keeps the first k bytes of eight, for k from 0 to 8.
FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
IN_WORD = bytes(b not in (0x20, *range(0x09, 0x0E)) for b in range(256))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
           ) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches of about ``limit`` bytes, or list entries, of ``column`` (one row at least)."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        length = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
        ends = np.cumsum(pc.fill_null(length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # the process goes on to other work


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of ``column`` end to end, and where each begins (one more entry: the end). Null: empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    return of(BASE), of(INVERSE)


_kept_powers = lru_cache(maxsize=2)(_powers)


class SliceHashes:
    """Hashes of any slices of one array of bytes or larger numbers; equal slices have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << max(16, int(len(data)).bit_length())
        self.powers, self.inverse = (_kept_powers if size <= KEPT_POWERS else _powers)(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        coded = np.take(CODES, data, mode="clip") if data.dtype == np.uint8 else mix(data.astype(np.uint64) + np.uint64(1))
        coded *= self.powers[:len(data)]
        np.cumsum(coded, out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each word's hash, folded from eight of its lower-cased bytes at a time."""
    lowered = data.tobytes().translate(LOWER) + bytes(8)
    eights = np.ndarray(len(data) + 1, "<u8", lowered, strides=(1,))
    left = ends - starts
    hashes = left.astype(np.uint64) * np.uint64(BASE)
    live, at, now = slice(None), starts, hashes
    while len(at):
        now = (now ^ (eights[at] & FIRST_BYTES[np.minimum(left, 8)])) * np.uint64(INVERSE)
        now ^= now >> np.uint64(31)
        hashes[live] = now
        more = np.flatnonzero(left > 8)
        live = more if isinstance(live, slice) else live[more]
        at, left, now = at[more] + 8, left[more] - 8, now[more]
    return mix(hashes)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (ASCII white space parts them, A-Z count as a-z), and where each text's begin."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = np.frombuffer(data.tobytes().translate(IN_WORD), bool)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = offsets[offsets < len(data)]
    first[begins] = inside[begins]
    last[begins - 1] = inside[begins - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return _word_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text; a shorter text's words are one run."""
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, counts > 0)
    places = np.concatenate([[0], np.cumsum(runs)])
    row = np.repeat(np.arange(len(counts)), runs)
    start = np.arange(places[-1]) - places[row] + offsets[row]
    total = np.minimum(counts[row], size).astype(np.uint64)
    hashes = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        part = hashes[start + k]
        if k and len(short := np.flatnonzero(counts[row] <= k)):
            part[short] = 0
        total += part * np.uint64(pow(BASE, k + 1, 1 << 64))
    return mix(total), places


def distinct(x: np.ndarray) -> np.ndarray:
    """The values of ``x``, each once, ascending."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's signed longs."""
    return np.ascontiguousarray(x).view(np.int64)
