"""A transducer that reads the bytes of a piece and emits how many more BPE tokens it has.

The BPE tokens of a text are right exactly if every two neighbours are: merging the bytes of the two gives
back these two. So the last token of a prefix is the one that fits the last token of what stands before it,
and the count is that of what stands before it plus one. A state holds what later bytes can depend on: the end of the
text that may still grow into a longer token, with the last token and the relative count at each place in it.
A transition emits the difference of two counts, which is negative where tokens merge. The transitions are
compiled from the vocabulary's merges when a text first takes them.
"""

from __future__ import annotations

from itertools import pairwise

#: Transitions that are kept, at most; then compiling begins anew.
MOST_TRANSITIONS = 1 << 19

_State = tuple[bytes, tuple[bytes, ...], tuple[int, ...]]


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it is printable, else one from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class PieceTransducer:
    """Counts the tokens of pieces for the merges of a byte-level BPE vocabulary, in order of their rank."""

    def __init__(self, merges: list):
        byte_of = byte_characters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        spelled = [tuple(bytes(byte_of[c] for c in part) for part in pair) for pair in pairs]
        self.ranks = {pair: rank for rank, pair in enumerate(spelled)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in spelled}
        self.beginnings = {t[:k] for t in self.tokens for k in range(len(t))}
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self._restart()

    def _restart(self) -> None:
        start: _State = (b"", (b"",), (0,))
        self.states, self.numbers = [start], {start: 0}
        self.steps: dict[int, tuple[int, int]] = {}
        self.fits.clear()

    def merged(self, text: bytes) -> list[bytes]:
        """The tokens of a short text, by merging its bytes."""
        parts = [text[k : k + 1] for k in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), k) for k, pair in enumerate(pairwise(parts)))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, before: bytes, token: bytes) -> bool:
        """Whether ``token`` can stand after the token ``before``, or first if that is empty."""
        fits = self.fits.get((before, token))
        if fits is None:
            fits = self.fits[before, token] = self.merged(before + token) == ([before, token] if before else [token])
        return fits

    def _compile(self, number: int, byte: int) -> tuple[int, int]:
        """The transition of a state for a byte: the next state and the emitted count."""
        end, last, counts = self.states[number]
        end += bytes([byte])
        at = next(k for k in range(len(end)) if end[k:] in self.tokens and self._follows(last[k], end[k:]))
        emitted = counts[at] + 1
        last, counts = (*last, end[at:]), (*counts, emitted)
        while end not in self.beginnings:
            end = end[1:]
        kept = len(end) + 1
        state = (end, last[-kept:], tuple(c - emitted for c in counts[-kept:]))
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        step = self.steps[number << 8 | byte] = self.numbers[state], emitted
        return step

    def count(self, piece: bytes) -> int:
        """The number of tokens of a piece."""
        if len(self.steps) > MOST_TRANSITIONS:
            self._restart()
        state = total = 0
        for byte in piece:
            state, emitted = self.steps.get(state << 8 | byte) or self._compile(state, byte)
            total += emitted
        return total
