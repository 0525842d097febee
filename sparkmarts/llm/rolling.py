"""Vectorised hashing of words and of runs of consecutive items.

All hashes are polynomials modulo 2**64 taken from running totals, so the hash
of any run costs one subtraction and one multiplication, whatever its length.
They depend on the items alone: equal runs hash alike in every document.
"""

from __future__ import annotations

import numpy as np

_STEP = pow(5, 27, 2**64)
_BACK = pow(_STEP, -1, 2**64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256).astype(np.uint64)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


class _Powers:
    """Powers of the polynomial's base and of its inverse, extended on demand."""

    forward = back = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.forward) < n:
            size = max(n, 1 << 16)
            ups, downs = np.full(size, _STEP, np.uint64), np.full(size, _BACK, np.uint64)
            ups[0] = downs[0] = 1
            cls.forward, cls.back = np.multiply.accumulate(ups), np.multiply.accumulate(downs)
        return cls.forward[:n], cls.back[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for each pair."""
    forward, back = _Powers.upto(len(codes) + 1)
    totals = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * forward[:-1], out=totals[1:])
    return mix((totals[ends] - totals[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n consecutive codes, in order."""
    starts = np.arange(max(0, len(codes) - n + 1))
    return run_hashes(codes, starts, starts + n)


def split_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each maximal run of bytes other than ASCII white space."""
    raw = np.frombuffer(data, np.uint8)
    blank = np.ones(len(raw) + 2, bool)
    blank[1:-1] = _BLANK[raw]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, run_hashes(_BYTE_CODES[raw], starts, ends)


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window of consecutive hashes, the position of its least one.

    Compares the upper 32 bits; the rightmost of equals wins.  Fewer hashes
    than one window hold count as one window.
    """
    if not len(hashes):
        return np.zeros(0, np.int64)
    n, low = len(hashes), np.uint64(2**32 - 1)
    window = min(window, n)
    keys = np.full(-(-n // window) * window, 2**64 - 1, np.uint64)
    keys[:n] = (hashes & ~low) | (low - np.arange(n, dtype=np.uint64))
    blocks = keys.reshape(-1, window)
    left = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    right = np.minimum.accumulate(blocks, axis=1).ravel()
    least = np.minimum(left[: n - window + 1], right[window - 1 : n])
    return (low - (least & low)).astype(np.int64)
