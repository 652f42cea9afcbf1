"""Find and remove benchmark passages in training texts.

All benchmark items go into one generalised suffix automaton over their
words. Training words stream through it, and its state tells the longest
passage of any item that ends at each word. Words inside a passage of
``window`` words, or inside a whole shorter item, are hits.

Only stretches that can hold a passage enter the automaton: all their words,
and all pairs of neighbouring words, occur in some item.

A task holds one automaton at a time, so its size is bounded: a benchmark of more than
``PART_BYTES`` is divided, the documents are searched for each part in turn, and
the few that have hits are brought together at the end. Most benchmarks are one part.

Null or empty texts have no words and no hits. Items without words are
ignored. Items of the same id count once; the words of an item without an id
are hits like any others, but no id is reported for it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityforge.llm.texts import (
    ALPHANUMERIC,
    Words,
    durable,
    mark_likely,
    ngram_hashes,
    read_corpus,
    split_words,
    text_function,
    with_text,
)

WINDOW = 10
#: Text of benchmark items that one automaton holds; it takes up to a hundred times as much memory.
PART_BYTES = 2 << 20

_FOUND = "struct<n_words:long,ranges:array<struct<start:long,end:long>>,items:array<string>>"


class PassageAutomaton:
    """Suffix automaton of the items' word sequences."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int = WINDOW):
        self.window, self.ids = window, ids
        words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
        items = [x.tolist() for x in np.split(numbers, np.cumsum(words.counts)[:-1])] if ids else []
        pairs = [ngram_hashes(x, 2) for x in np.split(words.hashes, np.cumsum(words.counts)[:-1])] if ids else []
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.uint64)
        self.shortest = min([window, *(len(x) for x in items if x)])
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        for item in items:
            state = 0
            for word in item:
                state = self._extend(state, word)
        self.full: dict[int, set[int]] = defaultdict(set)  # items with the window that ends here
        self.short: dict[int, list[tuple[int, int]]] = defaultdict(list)  # whole items that end here
        for number, item in enumerate(items):
            for state, length in self.walk(item):
                if length >= window:
                    self.full[self._holding(state, window)].add(number)
            if 0 < len(item) < window:
                self.short[self._holding(state, len(item))].append((len(item), number))
        # The next state on the way to the root where a whole item ends.
        self.ending = [0] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            self.ending[state] = state if state in self.short else self.ending[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[state] = known if exact else self._split(last, word, known)
        return state

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.next.append(following)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter strings of ``known`` a state of their own."""
        state = self._state(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = state
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def _holding(self, state: int, length: int) -> int:
        """The state for the last ``length`` words of what ``state`` has matched."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def walk(self, words: list[int]):
        """After each word, the state and the length of the longest passage that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            following = self.next[state].get(word)
            state, length = (0, 0) if following is None else (following, length + 1)
            yield state, length

    def search(self, words: list[int]) -> tuple[list[tuple[int, int]], set[int]]:
        """Ranges of words inside passages, and the items that these come from."""
        found, items = [], set()
        for place, (state, length) in enumerate(self.walk(words), 1):
            if length >= self.window:
                found.append((place - self.window, place))
                items |= self.full[self._holding(state, self.window)]
            state = self.ending[state]
            while state:
                for size, item in self.short[state]:
                    if size <= length:
                        found.append((place - size, place))
                        items.add(item)
                state = self.ending[self.link[state]]
        return found, items


def _in_sorted(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are known, and their places."""
    if not len(known):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    place = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[place] == values, place


def scan_slab(automaton: PassageAutomaton, texts: pa.Array):
    """Word counts, a hit flag for each word, the words, and the item ids found in each text."""
    words = split_words(texts, ALPHANUMERIC)
    hit = np.zeros(len(words.hashes), bool)
    items: list[set[int]] = [set() for _ in words.counts]
    rows = words.rows()
    known, numbers = _in_sorted(words.hashes, automaton.vocabulary)
    # A stretch goes on from a word to the next if both stand side by side in some item.
    goes_on = np.zeros(len(known), bool)
    near = np.flatnonzero(known[:-1] & known[1:] & (rows[:-1] == rows[1:]))
    goes_on[near] = _in_sorted(ngram_hashes_at(words.hashes, near), automaton.pairs)[0]
    came = np.zeros(len(known), bool)
    came[1:] = goes_on[:-1]
    first, last = np.flatnonzero(known & ~came), np.flatnonzero(known & ~goes_on) + 1
    long_enough = last - first >= automaton.shortest
    for a, b in zip(first[long_enough].tolist(), last[long_enough].tolist(), strict=True):
        found, which = automaton.search(numbers[a:b].tolist())
        for x, y in found:
            hit[a + x : a + y] = True
        items[rows[a]] |= which
    return words, hit, [sorted({automaton.ids[i] for i in s} - {None}) for s in items]


def ngram_hashes_at(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Hashes of the pairs of neighbouring words that begin at ``places``."""
    both = np.empty(2 * len(places), np.uint64)
    both[::2], both[1::2] = hashes[places], hashes[places + 1]
    return ngram_hashes(both, 2)[::2]


def _turns(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stretches of set flags begin and end."""
    turns = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)


def _item_parts(benchmark: DataFrame, part_bytes: int) -> Iterator[tuple[list[str | None], list[str | None]]]:
    """Ids and texts of the items, in parts of about ``part_bytes``."""
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        yield [r.id for r in rows], [r.text for r in rows]


def _search(ids: list[str | None], texts: list[str | None], window: int):
    """A function of a text that finds the passages of these items, as ranges of words."""

    def prepare():
        automaton = PassageAutomaton(ids, texts, window)

        def scan(column: pa.Array) -> pa.Array:
            words, hit, items = scan_slab(automaton, column)
            ranges, rows = [[] for _ in words.counts], words.rows()
            first = np.cumsum(words.counts) - words.counts
            for row in np.unique(rows[hit]).tolist():
                start, end = _turns(hit[first[row] : first[row] + words.counts[row]])
                ranges[row] = [{"start": a, "end": b} for a, b in zip(start.tolist(), end.tolist(), strict=True)]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [pa.array(words.counts, pa.int64()), pa.array(ranges, kind), pa.array(items, pa.list_(pa.string()))]
            return pa.StructArray.from_arrays(columns, names=["n_words", "ranges", "items"])

        return scan

    return text_function(_FOUND, prepare)


def _hits_of_parts(docs: DataFrame, parts, window: int) -> DataFrame:
    """``text_hash``, ``ranges`` and ``items`` of all texts with passages of any part."""
    found = None
    for ids, texts in parts:
        rows = docs.select(F.xxhash64("text").alias("text_hash"), _search(ids, texts, window)("text").alias("found"))
        rows = rows.where(F.size("found.ranges") > 0).groupBy("text_hash").agg(F.min("found").alias("found"))
        found = durable(rows) if found is None else found.union(durable(rows))
    joined = found.groupBy("text_hash").agg(
        F.flatten(F.collect_list("found.ranges")).alias("ranges"), F.flatten(F.collect_list("found.items")).alias("items")
    )
    return joined.select(F.col("text_hash").alias("hit_hash"), "ranges", F.array_sort(F.array_distinct("items")).alias("items"))


def find_passages(docs: DataFrame, benchmark: DataFrame, *, window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """For each row of ``docs`` its ``doc_id``, ``n_words``, ``n_hit`` and ``items`` (ids found)."""
    parts = _item_parts(benchmark, part_bytes)
    first, second = next(parts), next(parts, None)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _search(*first, window)("text").alias("found"))
    rows = rows.select("doc_id", "text_hash", "found.*")
    if second:
        others = _hits_of_parts(docs, (part for some in ([first, second], parts) for part in some), window)
        rows = rows.drop("ranges", "items").join(others, F.col("text_hash") == F.col("hit_hash"), "left")
    # Ranges of several parts can overlap.
    covered = """aggregate(array_sort(ranges), struct(0L as at, 0L as hit), (a, r) -> struct(
        greatest(a.at, r.end) as at, a.hit + greatest(0L, r.end - greatest(a.at, r.start)) as hit), a -> a.hit)"""
    return rows.select(
        "doc_id",
        "n_words",
        F.coalesce(F.expr(covered), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def cut_passages(texts: pa.Array, words: Words, hit: np.ndarray, max_coverage: float) -> pa.Array:
    """Texts without their hit stretches, or null where nothing changes; ``left_out`` if hits cover more than ``max_coverage``."""
    out, left_out, ends = [None] * len(texts), np.zeros(len(texts), bool), np.cumsum(words.counts)
    for row in np.unique(words.rows()[hit]).tolist():
        own = slice(ends[row] - words.counts[row], ends[row])
        if hit[own].mean() > max_coverage:
            left_out[row] = True
            continue
        base = words.offsets[row]
        raw = words.data[base : words.offsets[row + 1]].tobytes()
        kept, at = [], 0
        for a, b in zip(*_turns(hit[own]), strict=True):
            kept.append(raw[at : words.start[own][a] - base])
            at = words.end[own][b - 1] - base
        out[row] = b"".join([*kept, raw[at:]]).decode()
    return pa.StructArray.from_arrays([pa.array(left_out), pa.array(out, pa.string())], names=["left_out", "text"])


def remove_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW,
    max_coverage: float = 0.5,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``.

    A document with a larger share of hit words than ``max_coverage`` is left
    out; all others stay, with every column, and ``n_chars`` follows the text
    where it changed.
    """
    parts = _item_parts(benchmark, part_bytes)
    first, second = next(parts), next(parts, None)

    def prepare_search():
        automaton = PassageAutomaton(*first, window)

        def cut(texts: pa.Array) -> pa.Array:
            words, hit, _ = scan_slab(automaton, texts)
            return cut_passages(texts, words, hit, max_coverage)

        return cut

    def prepare_ranges():
        def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
            words = split_words(texts, ALPHANUMERIC)
            hit, first = np.zeros(len(words.hashes), bool), np.cumsum(words.counts) - words.counts
            for row, own in enumerate(ranges.to_pylist()):
                for part in own or ():
                    hit[first[row] + part["start"] : first[row] + part["end"]] = True
            return cut_passages(texts, words, hit, max_coverage)

        return cut

    kind = "struct<left_out:boolean,text:string>"
    if second is None:
        rows = docs.select(F.struct("*").alias("row"), text_function(kind, prepare_search)("text").alias("cut"))
        clean = None
    else:
        hits = _hits_of_parts(docs, (part for some in ([first, second], parts) for part in some), window)
        hits = durable(hits.drop("items"))
        marked = mark_likely(docs, F.xxhash64("text"), hits, "hit_hash")
        rows = marked.where("likely").join(hits, F.xxhash64("row.text") == F.col("hit_hash"), "left")
        rows = rows.select("row", text_function(kind, prepare_ranges)(F.col("row.text"), "ranges").alias("cut"))
        clean = marked.where("not likely").select("row.*")
    made = with_text(rows.where("not cut.left_out").select("row", F.col("cut.text").alias("cut_text")), "cut_text")
    return made if clean is None else clean.union(made)


def contamination_report(spark, folder: str) -> DataFrame:
    """Every document's benchmark hits: counts, a digest of the item ids, and a flag."""
    docs = read_corpus(spark, folder, "documents")
    found = find_passages(docs, read_corpus(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
