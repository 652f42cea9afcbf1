"""Runs of repeated words against a search by trial of every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from entityforge.llm.periodic_runs import find_runs, run_report, runs_of
from entityforge.llm.suffix_tree import SuffixTree


def plain_runs(words, shortest):
    found = []
    for period in range(1, len(words) // 2 + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            length = place + period - start
            part = words[start : start + length]
            smaller = any(part[k:] == part[:-k] for k in range(1, period))
            if length >= max(shortest, 2 * period) and not smaller:
                found.append((start, length, period))
            place += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(source, letters, size):
    words = [source.choice("abcdefgh"[:letters]) for _ in range(size)]
    if size > 4 and source.random() < 0.6:
        start, period = source.randrange(size), source.randint(1, size // 3 + 1)
        words[start:] = [words[min(start + k % period, size - 1)] for k in range(size - start)]
    return words


def test_suffixes_are_in_order_and_agree_as_far_as_they_should():
    source = random.Random(3)
    for _ in range(200):
        values = [source.randint(1, source.choice([1, 2, 9])) for _ in range(source.randint(1, 30))]
        tree = SuffixTree(np.array(values))
        suffixes = [[*values[k:], 0] for k in range(len(values) + 1)]
        assert sorted(range(len(suffixes)), key=suffixes.__getitem__) == np.argsort(tree.rank).tolist()
        a, b = map(np.array, zip(*[(i, j) for i in range(len(suffixes)) for j in range(i)], strict=True))
        shared = [next(k for k, (x, y) in enumerate(zip(suffixes[i], suffixes[j], strict=False)) if x != y) for i, j in zip(a, b, strict=True)]
        assert tree.common(a, b).tolist() == shared


def test_every_run_of_a_sequence_is_found():
    source = random.Random(5)
    for _ in range(1500):
        words = made_up_words(source, source.choice([1, 2, 3, 8]), source.randint(1, 50))
        got = runs_of(np.array([ord(w) for w in words]), 2)
        assert [tuple(run) for run in got.tolist()] == plain_runs(words, 2)


@pytest.fixture(scope="module")
def texts():
    source = random.Random(7)
    made = [" ".join(made_up_words(source, source.choice([1, 2, 3, 8]), source.randint(0, 80))) for _ in range(400)]
    long = [f"w{k}" for k in range(30_000)]
    return [
        None,
        "",
        " \t\r\n ",
        "x " * 11,
        "x " * 12,
        "X x " * 6,
        "a\x00b c " * 12,
        " ".join(long[20_000:29_000] + long[:20_000] + long[:20_000]),
        *made,
        *made[:20],
    ]


def test_documents_have_their_runs_and_collapsed_texts(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("text", "body")
    frame = frame.selectExpr("*", "1 as runs", "'kept' as text")
    found = {row.doc_id: row for row in find_runs(frame, text="body").collect()}
    assert len(found) == len(texts)
    for number, text in enumerate(texts):
        words = (text or "").split(" ") and [w for w in (text or "").encode().split()]
        runs = [(9000, 40_000, 20_000)] if len(words) > 10_000 else plain_runs(words, 12)
        again = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(run) for run in found[number].runs] == runs
        assert found[number].collapsed.encode() == b" ".join(w for k, w in enumerate(words) if k not in again)
        assert found[number].text == "kept"


def test_report_names_the_longest_run_and_digests_all(spark):
    texts = [(1, "a b " * 7 + "c d e " * 5), (2, "one two"), (3, None), (4, "u " * 12 + "v " * 12)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    rows = {row.doc_id: row for row in run_report(frame).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[1][1:] == (2, 14, 15, 3, 5000, digest("0,14,2\n14,15,3\n"), digest("a b c d e"))
    assert rows[2][1:] == (0, None, None, None, None, digest(""), digest("one two"))
    assert rows[3][1:] == (0, None, None, None, None, digest(""), digest(""))
    assert rows[4][1:6] == (2, 0, 12, 1, 12_000)
    assert run_report(frame.limit(0)).count() == 0
