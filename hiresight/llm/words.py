"""Words of a text as arrays: splitting, hashing and windows without per-word Python objects.

A word is a run of bytes outside the ASCII white space (space and ``\\x09-\\x0D``), so the same text
gives the same words in every language and on every Python version. Hashes are 64-bit polynomial
hashes, mixed; two different words or windows of one corpus collide with a probability of about
``n * n / 2**64``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_WINDOW_BASE = 0xD6E8FEB86659FD93
_CHUNK = 1 << 17  # bytes hashed at once; a longer text is hashed piece by piece


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        steps = np.full(n, base % 2**64, np.uint64)
        steps[:1] = 1
        return np.multiply.accumulate(steps)


class _Powers:
    """Powers of an odd base and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 4096)
            self.up, self.down = _powers(self.base, size), _powers(self.inverse, size)
        return self.up[:n], self.down[:n]


_BYTES, _WORDS = _Powers(_BASE), _Powers(_WINDOW_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _chunks(data: bytes) -> Iterator[bytes]:
    """Pieces of about ``_CHUNK`` bytes that end at white space."""
    at = 0
    while len(data) - at > _CHUNK:
        block = np.frombuffer(data, np.uint8, len(data) - at - _CHUNK, at + _CHUNK)
        end = next((at + _CHUNK + lo + int(hit[0]) for lo in range(0, len(block), _CHUNK)
                    if len(hit := np.flatnonzero(_SPACE[block[lo:lo + _CHUNK]]))), len(data))
        yield data[at:end]
        at = end
    yield data[at:]


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where the words of ``data`` start and end (end exclusive)."""
    space = np.ones(len(data) + 2, np.int8)
    space[1:-1] = _SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(space))
    return edges[::2], edges[1::2]


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word of ``data``, in order."""
    out = []
    for piece in _chunks(data):
        start, end = word_bounds(piece)
        up, down = _BYTES.upto(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((np.frombuffer(piece, np.uint8).astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
        out.append(mix((total[end] - total[start]) * down[start]))
    return np.concatenate(out) if len(out) > 1 else out[0]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` consecutive words; empty if there are fewer."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    up, down = _WORDS.upto(len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=total[1:])
    return mix((total[size:] - total[:-size]) * down[:len(words) - size + 1])


def covered(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window of ``size`` words that starts at one of ``starts``."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return np.cumsum(edges[:-1]) > 0
