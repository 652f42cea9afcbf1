"""A finite-state machine that cuts texts where a byte-level tokenizer cuts them.

The machine reads character classes and marks where a piece begins, at the
current character or, after a short look ahead, at the one before. It stands
for the usual pattern of such tokenizers: contractions; runs of letters, digits
or other characters, each with a space before them if there is one; and runs of
white space.

A long stream is cut into chunks. Each chunk yields a map from every state
before it to the state after it, and these maps compose through a prefix scan.
So all chunks advance at the same time.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

#: Character classes. Some letters have a class of their own, as contractions are made of them.
SPACE, BLANK, LETTER, DIGIT, OTHER, QUOTE, SINGLE, R, V, L, E, END = range(12)
_LETTERS = (LETTER, SINGLE, R, V, L, E)
#: States: what is open before the next character.
START, WORD, NUMBER, SIGNS, ONE_SPACE, ONE_BLANK, SPACES, BLANKS, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L, DONE = range(13)
STATES = 13
HERE, BEFORE = 1, 2
CHUNK = 64

#: White space by the Unicode property of that name.
_WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@cache
def classes() -> np.ndarray:
    """The class of every character."""
    kinds = {"L": LETTER, "N": DIGIT}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    table[_WHITE] = BLANK
    for char, kind in ((" ", SPACE), ("'", QUOTE), ("r", R), ("v", V), ("l", L), ("e", E), *((c, SINGLE) for c in "stmd")):
        table[ord(char)] = kind
    return table


def _opened(kind: int) -> int:
    """The state after a piece begins with a character of this class."""
    if kind in _LETTERS:
        return WORD
    return {DIGIT: NUMBER, OTHER: SIGNS, QUOTE: QUOTED, SPACE: ONE_SPACE, BLANK: ONE_BLANK, END: START}[kind]


def _step(state: int, kind: int) -> tuple[int, int]:
    """The next state, and the marks that the transition sets."""
    joined = WORD if kind in _LETTERS else NUMBER if kind == DIGIT else SIGNS
    halves = {QUOTED_R: E, QUOTED_V: E, QUOTED_L: L}
    if state in halves:
        if kind == halves[state]:
            return DONE, 0
        return (WORD, BEFORE) if kind in _LETTERS else (_opened(kind), BEFORE | (HERE if kind != END else 0))
    if kind == END:
        return START, 0
    if state in (ONE_SPACE, ONE_BLANK, SPACES, BLANKS):
        if kind in (SPACE, BLANK):
            return (SPACES if kind == SPACE else BLANKS), 0
        if state in (ONE_SPACE, SPACES):
            return joined, (BEFORE if state == SPACES else 0)
        return _opened(kind), HERE | (BEFORE if state == BLANKS else 0)
    if state == QUOTED and kind in (SINGLE, R, V, L):
        return {SINGLE: DONE, R: QUOTED_R, V: QUOTED_V, L: QUOTED_L}[kind], 0
    if (state in (SIGNS, QUOTED) and kind in (OTHER, QUOTE)) or (state in (WORD, NUMBER) and state == joined):
        return joined, 0
    return _opened(kind), HERE


_TABLE = np.zeros((2, 16 * 16), np.uint8)
for _kind in range(12):
    for _state in range(STATES):
        _TABLE[:, _kind * 16 + _state] = _step(_state, _kind)
_NEXT, _MARKS = _TABLE


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each character of a stream of classes; the stream begins like a text."""
    count = -(-len(kinds) // CHUNK)
    padded = np.full(count * CHUNK, END, np.uint8)
    padded[: len(kinds)] = kinds
    steps = np.ascontiguousarray(padded.reshape(count, CHUNK).T) << 4
    maps = np.repeat(np.arange(STATES, dtype=np.uint8)[:, None], count, axis=1)
    for kind in steps:
        maps = _NEXT[maps + kind]
    # Maps compose: after each round a map covers twice as many chunks.
    reach = 1
    while reach < count:
        later = maps.copy()
        later[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach].astype(np.intp), axis=0)
        maps, reach = later, 2 * reach
    state = np.zeros(count, np.uint8)
    state[1:] = maps[START, :-1]
    marks = np.empty((CHUNK, count), np.uint8)
    for place, kind in enumerate(steps):
        at = state + kind
        marks[place], state = _MARKS[at], _NEXT[at]
    marks = marks.T.ravel()[: len(kinds)]
    starts = (marks & HERE) > 0
    starts[:-1] |= marks[1:] >= BEFORE
    return starts
