"""Sets of hashed word shingles for whole Arrow columns of text, in NumPy.

Words are runs of bytes other than ASCII white space, with A-Z lowered. A text's set
holds one 64-bit hash per distinct run of `SIZE` consecutive words; a text with fewer
words has one hash of its whole word sequence; a text without words, or null, has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SIZE = 5
_PIECE = 4 << 20  # bytes hashed at a time

_random = np.random.default_rng(20_240_611)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_PLACE = _random.integers(1, 1 << 63, SIZE, dtype=np.uint64) | np.uint64(1)
_SHORT = _random.integers(1, 1 << 63, SIZE, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and where each text starts and ends in it."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word, and where each text's words start in that array."""
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True  # a word ends with its text
    hashes, places, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = min(at + _PIECE, len(data))
        while end < len(data) and not (cut[end] or _SPACE[data[end]]):
            ahead = slice(end, end + _PIECE)
            stop = np.flatnonzero(cut[ahead][: len(data[ahead])] | _SPACE[data[ahead]])
            end = end + int(stop[0]) if len(stop) else min(end + _PIECE, len(data))
        part = data[at:end]
        inside = np.flatnonzero(~_SPACE[part])
        if len(inside):
            first = np.flatnonzero(np.r_[True, (np.diff(inside) > 1) | cut[at:end][inside[1:]]])
            length = np.diff(np.r_[first, len(inside)])
            power = np.ones(int(length.max()), np.uint64)
            power[1:] = _BASE
            power = np.multiply.accumulate(power)
            place = np.arange(len(inside)) - np.repeat(first, length)
            hashes.append(mix(np.add.reduceat(_BYTE[part[inside]] * power[place], first)))
            places.append(inside[first] + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), bounds)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For every text, its set as a sorted array of distinct hashes."""
    words, starts = _word_hashes(*_bytes(texts))
    if len(words) >= SIZE:
        runs = sum(words[j : len(words) - SIZE + 1 + j] * _PLACE[j] for j in range(SIZE))
        runs = mix(runs)
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a >= SIZE:
            own = np.sort(runs[a : b - SIZE + 1])
            yield own[np.r_[True, own[1:] != own[:-1]]]
        elif b > a:
            yield mix((words[a:b] * _PLACE[: b - a]).sum(keepdims=True) + _SHORT[b - a])
        else:
            yield words[:0]
