"""Find stretches of words that repeat with a period, and collapse them to one period.

A run is a longest stretch of words with a smallest period ``q``, so that words
``q`` apart are equal, and a length of at least ``2 * q`` and ``shortest``. The steps:

1. In a run every word lies in a six-word sequence that occurs twice in it. Only
   stretches of such words go on; most documents have none.
2. Suffix trees of the stretch and of its reversal tell in constant time how far
   two places agree in either direction.
3. A run holds a Lyndon word as its period, the longest one that starts at its
   place, under the order of the words or under the opposite order. These words end at the
   next smaller or the next greater suffix. Each is extended both ways, and
   those that reach twice their length are the runs.

Words are parted by ASCII white space and keep their case. Null and empty texts
have no words and no runs; their collapsed text is empty. Every row is judged on its own, so rows
that repeat an id or a text give equal results, and ties need no rule: all runs are returned,
by start and then period. A task holds a slab of texts and the trees of one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from entityforge.llm.suffix_tree import SuffixTree
from entityforge.llm.texts import map_texts, text_bytes

SHORTEST = 12
_GRAM = 6
_WEIGHTS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(_GRAM)], np.uint64)
_RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def _stretches(values: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Start and end of all stretches that can hold a run.

    Each word of a stretch lies in a short sequence that occurs twice in the stretch.
    Hashes that happen to be equal only make stretches longer.
    """
    count = len(values) - _GRAM + 1
    grams = sum(values[k : count + k].astype(np.uint64) * _WEIGHTS[k] for k in range(_GRAM))
    owner = np.zeros(len(values) + 1, np.int64)
    covered = len(values)
    while True:
        order = np.lexsort((owner[:count], grams))
        same = (grams[order[1:]] == grams[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
        again = np.zeros(count, bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        again &= (owner[:count] >= 0) & (owner[:count] == owner[_GRAM - 1 : -1])
        steps = np.zeros(len(values) + 1, np.int64)
        steps[:count] += again
        steps[_GRAM:] -= again
        inside = np.concatenate([[False], np.cumsum(steps)[:-1] > 0, [False]])
        start, end = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
        long = end - start >= shortest
        start, end = start[long], end[long]
        if (now := int((end - start).sum())) in (0, covered):
            return list(zip(start.tolist(), end.tolist(), strict=True))
        covered = now
        owner[:] = -1
        for k, (a, b) in enumerate(zip(start, end, strict=True)):
            owner[a:b] = k


def _next_beyond(rank: list[int]) -> tuple[list[int], list[int]]:
    """For each suffix, the next one to its right that is smaller, and that is greater (-1: none)."""
    smaller, greater = [-1] * len(rank), [-1] * len(rank)
    falling, rising = [], []
    for place, value in enumerate(rank):
        while rising and rank[rising[-1]] > value:
            smaller[rising.pop()] = place
        rising.append(place)
        while falling and rank[falling[-1]] < value:
            greater[falling.pop()] = place
        falling.append(place)
    return smaller, greater


def runs_of(values: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """``start``, ``length`` and ``period`` of all runs of a sequence of numbers from 1, in order."""
    size = len(values)
    tree = SuffixTree(values)
    ends = np.array(_next_beyond(tree.rank.tolist()))[:, :size]
    start = np.tile(np.arange(size), 2)
    end = ends.ravel()
    start, end = start[end >= 0], end[end >= 0]
    right = tree.common(start, end)
    tree = SuffixTree(values[::-1])
    left = np.zeros(len(start), np.int64)
    inner = np.flatnonzero(start)
    left[inner] = tree.common(size - start[inner], size - end[inner])
    period, length = end - start, end - start + left + right
    found = np.stack([start - left, period, length], axis=1)[length >= np.maximum(2 * period, shortest)]
    return np.unique(found, axis=0)[:, [0, 2, 1]]


def _runs_of_words(words: list[bytes], shortest: int) -> np.ndarray:
    numbers = {word: k for k, word in enumerate(set(words), 1)}
    values = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    found = [np.zeros((0, 3), np.int64)]
    for start, end in _stretches(values, shortest):
        part = np.unique(values[start:end], return_inverse=True)[1] + 1
        found.append(runs_of(part, shortest) + [start, 0, 0])
    return np.concatenate(found)


def _collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run repeats from its first period."""
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return [words[k] for k in np.flatnonzero(np.cumsum(steps)[:-1] == 0).tolist()]


def find_runs(docs: DataFrame, *, text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` in place of the column ``text``.

    ``runs`` lists the ``start`` (number of the first word, from 0), ``length`` and
    ``period`` of each run. ``collapsed`` has the words that are left when each run is
    cut down to its first period, with one space between them. Columns of ``docs`` that have
    one of these names are replaced.
    """
    if shortest < 2 * _GRAM:
        raise ValueError(f"runs of fewer than {2 * _GRAM} words are not supported")

    def compute(texts: pa.Array) -> list:
        data, offsets = text_bytes(texts)
        data = data.tobytes()
        all_runs, kept = [], []
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            words = data[start:end].split()
            runs = np.zeros((0, 3), np.int64)
            if len(words) >= shortest:
                runs = _runs_of_words(words, shortest)
            all_runs.append(runs)
            kept.append(b" ".join(_collapsed(words, runs) if len(runs) else words))
        counts = np.concatenate([[0], np.cumsum([len(r) for r in all_runs])]).astype(np.int32)
        fields = [pa.array(c) for c in np.concatenate([np.zeros((0, 3), np.int64), *all_runs]).T]
        runs = pa.ListArray.from_arrays(counts, pa.StructArray.from_arrays(fields, names=_RUN.names))
        return [runs, pa.array(kept, pa.binary()).cast(pa.string())]

    fields = [StructField("runs", ArrayType(_RUN)), StructField("collapsed", StringType())]
    return map_texts(docs.drop("runs", "collapsed"), text, fields, lambda: compute)


def run_report(docs: DataFrame) -> DataFrame:
    """The runs of every document: their number, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, and of those at one place the one with the smallest period.
    """
    found = find_runs(docs.select("doc_id", "text"))
    first = F.array_sort(F.transform("runs", lambda r: F.struct(-r.length, r.start, r.period)))
    longest = F.get(first, F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), lines.alias("lines"), "collapsed")
    length, period = -F.col("longest.col1"), F.col("longest.period")
    return rows.select(
        "doc_id",
        "n_runs",
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("-longest.col1 * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
