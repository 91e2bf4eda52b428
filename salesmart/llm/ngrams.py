"""An n-gram trie in Elias-Fano form with quantised, smoothed probabilities."""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa

DISCOUNT = 0.75
STEPS = 4096  # quantisation steps for a factor of ten
FIND_ROWS = 1 << 18
LOW32 = np.uint64(0xFFFFFFFF)


def quantised(chance: np.ndarray) -> np.ndarray:
    """16-bit codes of probabilities; 0 stands for none."""
    return np.where(chance > 0, np.clip(1 - np.round(np.log10(np.maximum(chance, 1e-300)) * STEPS),
                                        1, 65535), 0).astype("u2")


def restored(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, 10.0 ** ((1 - codes.astype("f8")) / STEPS), 0.0)


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the place of each key among them, in less memory than np.unique."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    ordered, place = ordered[new], np.empty(len(keys), "i4")
    place[order] = np.cumsum(new, dtype="i4") - np.int32(1)
    return ordered, place


def packed(values: np.ndarray) -> bytes:
    """An array as compressed bytes, after its size; most counts and codes are alike."""
    return values.nbytes.to_bytes(8, "little") + pa.compress(values.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, kind: str) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), kind)


def mapped(values: np.ndarray) -> np.ndarray:
    """The same values in a memory-mapped file without a name, which goes with the array."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r")


class EliasFano:
    """A rising sequence of integers: low bits as they are, high bits in unary."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        top = int(values[-1]) + 1 if n else 1
        self.n, self.bits = n, np.uint64(max(0, (top // max(n, 1)).bit_length() - 1))
        low = values & ((np.uint64(1) << self.bits) - np.uint64(1))
        self.low = mapped(low.astype(np.min_scalar_type((1 << int(self.bits)) - 1)))
        ones = (values >> self.bits).astype("i8") + np.arange(n)
        unary = np.zeros((int(ones[-1]) if n else 0) // 64 * 64 + 128, "u1")
        unary[ones] = 1
        self.high = mapped(np.packbits(unary, bitorder="little").view("<u8"))
        ones = np.bitwise_count(self.high).astype("i8")
        self.ones, self.zeros = (np.concatenate([[0], np.cumsum(c)]) for c in (ones, 64 - ones))

    def place(self, nth: np.ndarray, bit: int) -> np.ndarray:
        """Place of the nth (from 1) one or zero among the high bits."""
        before = self.ones if bit else self.zeros
        word = np.searchsorted(before, nth) - 1
        bits = self.high[word] if bit else ~self.high[word]
        left, inside = nth - before[word], np.zeros(len(nth), "u8")
        for width in (32, 16, 8, 4, 2, 1):  # by halves of the word
            count = np.bitwise_count((bits >> inside) & np.uint64((1 << width) - 1))
            beyond = left > count
            left = left - count * beyond
            inside += beyond * np.uint64(width)
        return word * 64 + inside.astype("i8")

    def bucket_start(self, high: np.ndarray) -> np.ndarray:
        """How many values have smaller high bits: the ones before the zero that ends them."""
        nth = np.clip(high, 1, self.zeros[-1])
        return np.where(high > 0, np.minimum(self.place(nth, 0) + 1 - nth, self.n), 0)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """The values at some indices."""
        high = (self.place(index + 1, 1) - index).astype("u8")
        return (high << self.bits) | self.low[index]

    def successor(self, wanted: np.ndarray, at: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Index of ``wanted`` between ``at`` and ``end``; -1 where it isn't there."""
        high = (wanted >> self.bits).astype("i8")
        at = np.maximum(at, self.bucket_start(high))
        end = np.minimum(end, self.bucket_start(high + 1))
        low = (wanted & ((np.uint64(1) << self.bits) - np.uint64(1))).astype(self.low.dtype)
        top = end.copy()
        while len(going := np.flatnonzero(at < top)):  # a frequent context fills whole buckets
            middle = (at[going] + top[going]) // 2
            less = self.low[middle] < low[going]
            at[going] = np.where(less, middle + 1, at[going])
            top[going] = np.where(less, top[going], middle)
        found = at < end
        found[found] = self.low[at[found]] == low[found]
        return np.where(found, at, -1)


class TrieLevel:
    """Contexts point to ranges of successors; both rise, so both are Elias-Fano.

    ``keys`` are distinct and sorted: number of the context, then 32 bits of the next word.
    The contexts of the next level are numbered by the place of their key in this one.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, contexts: int):
        context = (keys >> np.uint64(32)).astype("i8")
        children = np.bincount(context, minlength=contexts)
        self.total = np.bincount(context, counts, contexts).astype("i8")
        total = np.maximum(self.total, 1)
        self.pointers = EliasFano(np.concatenate([[0], np.cumsum(children)]).astype("u8"))
        self.successors = EliasFano(keys)
        self.chances = mapped(quantised((counts - DISCOUNT) / total[context]))
        self.backoff = mapped(quantised(np.where(children > 0, DISCOUNT * children / total, 1.0)))

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Places of words after their contexts; -1 for unseen ones and after context -1."""
        found = np.full(len(words), -1, "i4")
        for begin in range(0, len(words), FIND_ROWS):  # a search needs many arrays of its length
            known = np.flatnonzero(contexts[begin:begin + FIND_ROWS] >= 0) + begin
            own = contexts[known].astype("i8")
            start, end = (self.pointers[own + k].astype("i8") for k in (0, 1))
            keys = (own.astype("u8") << np.uint64(32)) | words[known]
            found[known] = self.successors.successor(keys, start, end)
        return found


def codes_at(codes: np.ndarray, places: np.ndarray, missing: int) -> np.ndarray:
    """The codes at some places, and ``missing`` for place -1."""
    out = np.full(len(places), missing, "u2")
    out[places >= 0] = codes[places[places >= 0]]
    return out
