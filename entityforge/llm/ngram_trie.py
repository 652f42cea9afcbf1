"""A compact trie of words and of what stands before them, with quantised values.

Each level holds sorted whole numbers in Elias-Fano form: the low bytes stand
as they are, and the high parts are unary gaps in a bit vector. Below the first
level the high part is the parent's place in the level above, so the same bits are the
pointers from a word to its contexts. All arrays are views of one buffer,
which may be a memory-mapped file.
"""

from __future__ import annotations

import numpy as np

VALUE_STEPS = 65535


def pack(arrays: list[np.ndarray]) -> bytes:
    """One buffer of several arrays, each at a multiple of eight bytes."""
    head = np.array([len(arrays), *(x for a in arrays for x in (a.nbytes, ord(a.dtype.char)))], np.int64)
    parts = [head.tobytes(), *(a.tobytes() + bytes(-a.nbytes % 8) for a in arrays)]
    return b"".join(parts)


def unpack(buffer) -> list[np.ndarray]:
    """The arrays of a buffer, without copies."""
    count = int(np.frombuffer(buffer, np.int64, 1)[0])
    head = np.frombuffer(buffer, np.int64, 2 * count, 8).reshape(-1, 2).tolist()
    at, arrays = 8 + 16 * count, []
    for size, kind in head:
        dtype = np.dtype(chr(kind))
        arrays.append(np.frombuffer(buffer, dtype, size // dtype.itemsize, at))
        at += size + -size % 8
    return arrays


class EliasFano:
    """Rising whole numbers of up to 64 bits."""

    def __init__(self, arrays: list[np.ndarray]):
        self.low, self.bits, self.zeros, sizes = arrays
        self.width, self.count, self.top = sizes.tolist()
        self.low = self.low.reshape(self.count, self.width)

    @staticmethod
    def arrays_of(values: np.ndarray) -> list[np.ndarray]:
        count = len(values)
        spread = (int(values[-1]) + 1) / count if count else 1
        width = min(7, max(1, round(np.log2(max(spread, 1)) / 8)))
        high = (values >> np.uint64(8 * width)).astype(np.int64)
        top = int(high[-1]) if count else 0
        marks = np.zeros(-(-(top + count + 2) // 64) * 64, np.uint8)
        marks[high + np.arange(count)] = 1
        bits = np.packbits(marks, bitorder="little").view(np.uint64)
        zeros = np.cumsum(64 - np.bitwise_count(bits).astype(np.int64)) - (64 - np.bitwise_count(bits))
        low = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :width]
        return [np.ascontiguousarray(low), bits, zeros.astype(np.int64), np.array([width, count, top])]

    def _before(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have a smaller high part: what precedes the zero that closes the part before."""
        nth = np.maximum(high - 1, 0)
        block = np.searchsorted(self.zeros, nth, "right") - 1
        left, rest, place = nth - self.zeros[block], ~self.bits[block], block * 64
        for width in (32, 16, 8, 4, 2, 1):
            here = np.bitwise_count(rest & np.uint64((1 << width) - 1)).astype(np.int64)
            beyond = left >= here
            left, place = left - here * beyond, place + width * beyond
            rest = np.where(beyond, rest >> np.uint64(width), rest)
        return np.where(high > 0, place - nth, 0)

    def _low(self, places: np.ndarray) -> np.ndarray:
        full = np.zeros((len(places), 8), np.uint8)
        full[:, : self.width] = self.low[places]
        return full.view(np.uint64).ravel()

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1: the successor within its high part, if equal."""
        if not self.count:
            return np.full(len(values), -1)
        high = (values >> np.uint64(8 * self.width)).astype(np.int64)
        wanted = values & np.uint64((1 << 8 * self.width) - 1)
        inside = high <= self.top
        high = np.minimum(high, self.top)
        first, end = self._before(high), self._before(high + 1)
        last = end.copy()
        while (open_ := first < last).any():
            middle = (first + last) // 2
            less = open_ & (self._low(np.minimum(middle, self.count - 1)) < wanted)
            first, last = np.where(less, middle + 1, first), np.where(open_ & ~less, middle, last)
        found = inside & (first < end) & (self._low(np.minimum(first, self.count - 1)) == wanted)
        return np.where(found, first, -1)


def _coded(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values in equal steps of 16 bits, with the least value and the step."""
    least = values.min(initial=0)
    step = max((values.max(initial=0) - least) / VALUE_STEPS, 1e-12)
    return np.round((values - least) / step).astype(np.uint16), np.array([least, step])


class NgramTrie:
    """Words, the words before them, and the words before those, each level relative to the one above.

    Words have 64 bits and stand with their exact counts. Contexts have 32 bits in the second level and 24
    in the third. Pairs have two quantised values and triples have one. Pairs that were seen once have a
    list of their own, as their values follow from the word's count.
    """

    def __init__(self, buffer):
        arrays = unpack(buffer)
        self.words, self.pairs, self.triples = (EliasFano(arrays[k : k + 4]) for k in (0, 4, 8))
        self.once = EliasFano(arrays[12:16])
        self.counts, *self._coded = arrays[16:]

    @staticmethod
    def build(
        words: np.ndarray,
        counts: np.ndarray,
        pairs: np.ndarray,
        pair_values: list[np.ndarray],
        triples: np.ndarray,
        triple_values: np.ndarray,
        once: np.ndarray,
    ) -> bytes:
        """All keys rise; those of pairs are ``place of the word << 32 | context``, those of triples ``place of the pair << 24 | context``."""
        values = [a for v in (*pair_values, triple_values) for a in _coded(v)]
        levels = [a for keys in (words, pairs, triples, once) for a in EliasFano.arrays_of(keys)]
        return pack([*levels, counts.astype(np.int64), *values])

    def count(self, places: np.ndarray) -> np.ndarray:
        """Counts of the words at these places; 0 for a place of -1."""
        return np.where(places >= 0, self.counts[places], 0) if len(self.counts) else np.zeros(len(places), np.int64)

    def below(self, level: EliasFano, places: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """The place of each context below its parent's place in the level above, or -1."""
        bits = np.uint64(24 if level is self.triples else 32)
        found = level.find((np.maximum(places, 0).astype(np.uint64) << bits) | contexts.astype(np.uint64))
        return np.where(places >= 0, found, -1)

    def value(self, which: int, places: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        """Value 0 or 1 of pairs, or 2, that of triples; ``otherwise`` for a place of -1."""
        codes, (least, step) = self._coded[2 * which : 2 * which + 2]
        out, there = otherwise.astype(np.float64), places >= 0
        out[there] = codes[places[there]] * step + least
        return out
