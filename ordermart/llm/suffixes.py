"""Suffix arrays by two-stage sorting: half of the suffixes are compared, the others follow from them."""

from __future__ import annotations

import numpy as np

from ordermart.llm.texts import SliceHashes


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of the bytes ``text`` in the order of their first ``depth`` bytes.

    Only suffixes smaller than their successor (the suffix one byte shorter) are sorted by comparison.
    A larger one begins with a byte, then its successor: scanning the buckets of first bytes in order
    puts it right behind those that precede it, one vector step for each bucket and run length.
    """
    size = len(text)
    if not size:
        return np.zeros(0, np.int64)
    changes = np.append(np.flatnonzero(text[1:] != text[:-1]), size - 1)
    change = changes[np.searchsorted(changes, np.arange(size))]
    after = np.append(text.astype(np.int16), -1)[change + 1]
    smaller = after > text
    compared = np.flatnonzero(smaller)
    compared = compared[np.argsort(text[compared], kind="stable")]
    bounds = np.searchsorted(text[compared], np.arange(257))
    whole = text.tobytes()
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([size - 1]))
    found = []

    def place(suffixes: np.ndarray, byte: int) -> np.ndarray:
        """Take sorted suffixes of a bucket, file the larger ones before them; return those of this bucket."""
        found.append(suffixes)
        before = suffixes[suffixes > 0] - 1
        before = before[~smaller[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        first, sorted_before = first[order], before[order]
        starts = np.flatnonzero(np.append(True, first[1:] != first[:-1])) if len(first) else []
        here = before[:0]
        for start, stop in zip(starts, [*starts[1:], len(first)]):
            if first[start] == byte:
                here = sorted_before[start:stop]
            else:
                waiting[first[start]].append(sorted_before[start:stop])
        return here

    for byte in range(256):
        wave = np.concatenate(waiting[byte]) if waiting[byte] else compared[:0]
        while len(wave):
            wave = place(wave, byte)
        own = compared[bounds[byte]:bounds[byte + 1]].tolist()
        if own:
            own.sort(key=lambda start: whole[start:start + depth])
            place(np.array(own), byte)
    return np.concatenate(found)


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each of ``starts``, whether its next ``length`` bytes also stand at another of them."""
    wanted = np.full(len(text), -1)
    wanted[starts] = np.arange(len(starts))
    order = wanted[suffix_array(text, length)]
    order = order[order >= 0]
    prefixes = SliceHashes(text).of(starts[order], starts[order] + length)
    same = np.append(False, prefixes[1:] == prefixes[:-1])
    repeated = np.zeros(len(starts), bool)
    repeated[order] = same | np.append(same[1:], False)
    return repeated
