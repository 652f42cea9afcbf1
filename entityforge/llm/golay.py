"""Keys under which words that differ in at most one bit meet, from the binary Golay code.

The code has 4096 codewords of 23 bits that differ in at least 7 bits, and every word is
within 3 bits of exactly one. A word's keys are the codewords within 4 bits: only the
nearest one if that is within 2 bits, and six otherwise. If two words differ in one bit, the
codeword nearest to one of them is within 4 bits of the other, so they share a key.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

_CHECK_BITS = 11
#: The code's generator polynomial, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
_GENERATOR = 0b101011100011
MOST_KEYS = 6


def _remainders() -> np.ndarray:
    """Remainder of each 23-bit power of x by the generator."""
    out = [1]
    for _ in range(22):
        value = out[-1] << 1
        out.append(value ^ _GENERATOR if value >> _CHECK_BITS else value)
    return np.array(out)


def _corrections() -> tuple[np.ndarray, np.ndarray]:
    """By remainder, the changes of at most 4 bits that lead to a codeword, and their number."""
    remainders = _remainders()
    changes = np.zeros((1 << _CHECK_BITS, MOST_KEYS), np.int64)
    count = np.zeros(1 << _CHECK_BITS, np.int64)
    for size in range(5):
        for bits in combinations(range(23), size):
            at = np.bitwise_xor.reduce(remainders[list(bits)]) if bits else 0
            changes[at, count[at]] = sum(1 << b for b in bits)
            count[at] += 1
    return changes, count


class GolayKeys:
    """Looks up the keys of words of up to 23 bits."""

    def __init__(self) -> None:
        self._changes, self._count = _corrections()
        self._remainders = _remainders()

    def keys(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the word and the number of the codeword (below 4096), for all keys of all words."""
        words = words.astype(np.int64)
        left = np.zeros(len(words), np.int64)
        for bit, remainder in enumerate(self._remainders.tolist()):
            left ^= (words >> bit & 1) * remainder
        owner = np.repeat(np.arange(len(words)), self._count[left])
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(self._count[left]) - self._count[left], self._count[left])
        return owner, (words[owner] ^ self._changes[left[owner], nth]) >> _CHECK_BITS
