"""Words of many texts at once, as NumPy arrays of 64-bit hashes.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return), the same as ``[^\\x20\\x09-\\x0D]+`` on
characters. Texts are handled as UTF-8 bytes, so nothing is ever decoded.

A word's hash is a polynomial of its bytes modulo 2**64, taken from prefix sums,
so hashing costs a few vector operations per byte and no Python call per word.
Long texts are hashed in pieces, which bounds the working memory.
"""

from __future__ import annotations

import numpy as np

_PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MASK = (1 << 64) - 1

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


_POWERS = powers(_BASE, _PIECE + 1)
_INVERSES = powers(_BASE_INVERSE, _PIECE + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ascii_lower(text: bytes) -> bytes:
    return text.translate(_ASCII_LOWER)


def _sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums, with a leading 0, of (byte + 1) * base**position."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _POWERS[:len(values)], out=out[1:])
    return out


def _long_word_hash(values: np.ndarray) -> int:
    total = 0
    for at in range(0, len(values), _PIECE):
        part = int(_sums(values[at:at + _PIECE])[-1])
        total += part * pow(_BASE, at, 1 << 64)
    return total & _MASK


def hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word of ``text``, in order."""
    data = np.frombuffer(text, np.uint8)
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        end = min(at + _PIECE, len(data))
        if end < len(data):
            gaps = np.flatnonzero(IS_SPACE[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:  # one word longer than a piece
                while end < len(data) and not IS_SPACE[data[end]]:
                    gaps = np.flatnonzero(IS_SPACE[data[end:end + _PIECE]])
                    end = end + int(gaps[0]) if len(gaps) else min(end + _PIECE, len(data))
                hashes.append(np.array([_long_word_hash(data[at:end])], np.uint64))
                starts.append(np.array([at]))
                ends.append(np.array([end]))
                at = end
                continue
        piece = data[at:end]
        inside = np.zeros(len(piece) + 2, np.int8)
        inside[1:-1] = ~IS_SPACE[piece]
        edges = np.diff(inside)
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        sums = _sums(piece)
        hashes.append((sums[last] - sums[first]) * _INVERSES[first])
        starts.append(first + at)
        ends.append(last + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return mix(np.concatenate(hashes)), np.concatenate(starts), np.concatenate(ends)


class Texts:
    """The words of several texts: ``hashes`` of all words, and ``bounds`` so that
    text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: list[bytes], lower: bool = False):
        joined = b" ".join(texts)
        self.data = ascii_lower(joined) if lower else joined
        self.hashes, self.starts, self.ends = hash_words(self.data)
        sizes = np.array([len(t) + 1 for t in texts], np.int64)
        self.bounds = np.searchsorted(self.starts, np.concatenate([[0], np.cumsum(sizes)]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words (none if there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    step = 1 << 20
    for at in range(0, n, step):
        part = hashes[at:min(at + step, n) + size - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers(_BASE, len(part)), out=sums[1:])
        count = len(part) - size + 1
        out[at:at + count] = (sums[size:] - sums[:count]) * powers(_BASE_INVERSE, count)
    return mix(out)


def groups_of(sizes, limit: int):
    """Split 0..len(sizes) into runs (start, end) whose sizes add up to ``limit`` at most;
    a larger single item is a run of its own."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)
