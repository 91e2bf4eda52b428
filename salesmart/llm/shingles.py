"""Sets of word shingles as sorted 64-bit hashes, and their HyperMinHash registers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

SHINGLE_WORDS = 5
REGISTERS = 256
MANTISSA_BITS = 10
_BASE = 0x9E3779B97F4A7C15 | 1
_WRAP = (1 << 64) - 1


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int) -> Callable[[int], np.ndarray]:
    """The first n powers of ``base``, from a table that grows with the longest text so far."""
    table = np.ones(1, "u8")

    def first(n: int) -> np.ndarray:
        nonlocal table
        if n > len(table):
            table = np.full(2 * n, base, "u8")
            table[0] = 1
            table = np.multiply.accumulate(table)
        return table[:n]
    return first


_powers, _inverse_powers = _powers_of(_BASE), _powers_of(pow(_BASE, -1, 1 << 64))


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words of a text, A to Z lower-cased."""
    data = np.frombuffer(b" " + text.encode("utf-8", "replace").lower() + b" ", "u1")
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.diff(blank.astype("i1"))
    starts, ends = np.flatnonzero(edges == -1) + 1, np.flatnonzero(edges == 1) + 1
    if not len(starts):
        return np.zeros(0, "u8")
    # A word's polynomial is a difference of running sums, moved back to power 0.
    sums = np.cumsum((data.astype("u8") + np.uint64(1)) * _powers(len(data)))
    back = _inverse_powers(len(data))
    return _mixed((sums[ends - 1] - sums[starts - 1]) * back[starts] + (ends - starts).astype("u8"))


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes; a shorter text is one shingle, an empty one none."""
    words = word_hashes(text) if text else np.zeros(0, "u8")
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, "u8")
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k:k + len(total)]
    return np.unique(_mixed(total + np.uint64(size)))


def registers(hashes: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa bits of the smallest hash in each bucket; 0 if empty."""
    out = np.zeros(REGISTERS, "u2")
    bits = REGISTERS.bit_length() - 1
    bucket = (hashes >> np.uint64(64 - bits)).astype("i8")
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    rest = ((hashes[first] << np.uint64(bits)) | np.uint64(1 << bits - 1)).astype("f8")
    mantissa, exponent = np.frexp(rest)
    out[bucket[first]] = ((exponent.astype("u2") << MANTISSA_BITS)
                          | ((mantissa - 0.5) * (2 << MANTISSA_BITS)).astype("u2")
                          & ((1 << MANTISSA_BITS) - 1))
    return out


BAND_REGISTERS = 7
BANDS = REGISTERS // BAND_REGISTERS
_DRAWS = np.random.default_rng(0)
_LENDERS = _DRAWS.integers(0, REGISTERS, (512, REGISTERS))
_FACTORS = _DRAWS.integers(0, 1 << 63, (BANDS, BAND_REGISTERS), dtype="u8") * np.uint64(2) + np.uint64(1)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One key for each band of registers.

    An empty register borrows from another one, which a fixed series of draws picks, so
    a short text's bands are as selective as a long one's.
    """
    full = sketch.copy()
    for draws in (slice(0, 8), slice(8, 64), slice(64, None)):  # the first lender that has a value
        empty = np.flatnonzero(full == 0)
        if not len(empty):
            break
        lent = sketch[_LENDERS[draws, empty]]
        full[empty] = lent[(lent > 0).argmax(axis=0), np.arange(len(empty))]
    parts = full[:BANDS * BAND_REGISTERS].reshape(BANDS, BAND_REGISTERS).astype("u8")
    return _mixed((parts * _FACTORS).sum(axis=1) + np.arange(BANDS, dtype="u8")).view("i8")


#: Chance that registers of unrelated minima agree: about a third in the exponent, then the mantissa.
COLLISION = 1 / 3 / (1 << MANTISSA_BITS)


def agreement(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Collision-corrected Jaccard estimates of all rows of ``a`` with all rows of ``b``,
    and how many registers each rests on."""
    same = np.zeros((len(a), len(b)), "u2")
    used = np.zeros_like(same)
    for x, y in zip(a.T, b.T):
        same += (x[:, None] == y) & (x > 0)[:, None]
        used += (x > 0)[:, None] | (y > 0)
    used = np.maximum(used, 1)
    return np.clip((same / used - COLLISION) / (1 - COLLISION), 0, 1), used
