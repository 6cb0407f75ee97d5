"""Hashes of the words and word shingles of many texts at once.

A word is a run of bytes other than ASCII white space, with A-Z in lower case. Texts are read as one
array of UTF-8 bytes, so the work per byte is a few array operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_WORD_BYTE = np.arange(256, dtype=np.uint64) + 1
_WORD_BYTE[65:91] += 32
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = 0


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of splitmix64)."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(max(n - 1, 0), base, np.uint64))])[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of texts and where each text begins and ends among them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]: ends[-1]]
    return data, ends - ends[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, bounds, starts, data): a hash for each word, where each text's words begin and end among
    them, the byte at which each word begins, and the bytes."""
    data, ends = text_bytes(texts)
    values = _WORD_BYTE[data]
    begins = values != 0
    begins = begins & ~np.concatenate([[False], begins[:-1]])[: len(begins)]
    first = ends[:-1][ends[:-1] < ends[1:]]
    begins[first] = values[first] != 0
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64), starts, data
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    values = values[starts[0]:] * powers(0x100000001B3, int(spans.max()))[place]
    return mixed(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, ends), starts, data


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` words in a row, across all texts."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k, factor in enumerate(powers(0x9E3779B97F4A7C15, size)):
        total += words[k: len(words) - size + 1 + k] * factor
    return mixed(total)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text: of ``size`` words in a row, or of all words where
    they are fewer, and none where there is no word."""
    words, bounds, _, _ = word_hashes(texts)
    windows = window_hashes(words, size)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= size:
            found = np.sort(windows[start: end - size + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            sets.append(found[keep])
        elif end > start:
            sets.append(mixed(np.array([np.sum(words[start:end] * powers(0x9E3779B97F4A7C15, end - start)) + np.uint64(end - start)], np.uint64)))
        else:
            sets.append(windows[:0])
    return sets
