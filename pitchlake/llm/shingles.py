"""Word shingles of a text as 64-bit hashes, computed in numpy."""

from __future__ import annotations

import numpy as np

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
BASE = 0x9E3779B97F4A7C15
POWERS = np.array([pow(BASE, i, 1 << 64) for i in range(256)], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole word (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words: runs of bytes other than space and ``\\t``-``\\r``, with A-Z in lower case."""
    data = LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    inside = np.concatenate([[False], ~SPACES[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    data, ends, starts = data[starts[0] :], ends - starts[0], starts - starts[0]
    lengths = ends - starts
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    letters = (data.astype(np.uint64) + np.uint64(1)) * POWERS[place & 255]
    if lengths.max() > 255:
        letters = mix(letters + (place >> 8).astype(np.uint64))
    letters[SPACES[data]] = 0
    return mix(np.add.reduceat(letters, starts) + lengths.astype(np.uint64))


def shingle_hashes(text: str, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, in order; with fewer words, one for the whole sequence."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(BASE) + words[i : i + n])
    return out
