"""64-bit hashes of all words in a piece of text, computed with array operations."""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20_240_229)
_VALUES = _RNG.integers(1, 2**64, 256, np.uint64)
_BASE = 0xD1342543DE82EF95
PIECE_BYTES = 1_000_000
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    steps = np.full(n, base % 2**64, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread differences in any bits over all 64 bits."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0x9FB21C651E98DF25)
    return values ^ (values >> np.uint64(28))


def _piece_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    joined = b" ".join([b"", *texts, b""]).lower()
    text = np.frombuffer(joined, np.uint8)
    space = _SPACE[text]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum(_VALUES[text] * powers(_BASE, len(text)))
    # Dividing by the power at its start makes a word's hash independent of its place.
    hashes = (sums[ends - 1] - sums[starts - 1]) * powers(pow(_BASE, -1, 2**64), len(text))[starts]
    bounds = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return mixed(hashes), np.diff(np.searchsorted(starts, bounds))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, A-Z lower-cased, and the number of words in each text.

    About ``PIECE_BYTES`` of text are hashed at a time, as the arrays take some fifty bytes per byte of text.
    """
    pieces = np.cumsum([len(t) for t in texts], dtype=np.int64) // PIECE_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(pieces)) + 1).tolist(), len(texts)]
    parts = [_piece_hashes(texts[a:b]) for a, b in zip(bounds, bounds[1:])]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
