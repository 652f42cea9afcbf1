"""Benchmark passages found by the automaton equal those of a window-by-window search."""

from __future__ import annotations

import random
import re

from entityforge.llm import decontamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lowered)


def by_windows(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item_id)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


def test_same_hits_as_window_search(spark, documents):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "B", "cé", "d-e", "f1"]) for _ in range(n))
    items = [(i, text(rng.choice([0, 2, 3, 4, 5, 9, 30]))) for i in range(12)] + [(3, text(6)), (None, text(7)), (99, None)]
    long = " ".join(t or "" for _, t in items) + text(3000)
    docs = [(i, text(rng.randint(0, 60))) for i in range(150)] + [(7, None), (8, ""), (9, long), (9, long)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted((doc_id, *by_windows(body, items, 4)) for doc_id, body in docs)
    for part_bytes in (decontamination.PART_BYTES, 60):  # all items at once, and in several parts
        got = decontamination.find_passages(documents(docs), benchmark, window=4, part_bytes=part_bytes).collect()
        assert sorted((row.doc_id, row.n_words, row.n_hit, row["items"]) for row in got) == expected


def test_a_repeated_word_takes_time_in_proportion():
    """A long run of one word, which is also a short item, ends that item at every place."""
    automaton = decontamination.PassageAutomaton(["a", "b"], ["w", " ".join(["w"] * 4000)], 10)
    found, items = automaton.search([0] * 4000)
    assert len(found) == 4000 + 3991 and items == {0, 1}


def test_passages_are_cut_and_covered_documents_dropped(spark, documents):
    passage = "one two three four five six"
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    clean = "Nothing here, at all!\n"
    mixed = f"Before it: {passage.upper()}; after it there are still many other words, é."
    frame = documents([(1, clean), (2, mixed), (3, passage), (4, None)])
    frame = frame.selectExpr("*", "'x' as cut_text", "'y' as row")
    for part_bytes in (decontamination.PART_BYTES, 12):
        made = decontamination.remove_passages(frame, benchmark, window=5, part_bytes=part_bytes)
        got = {r.doc_id: r for r in made.collect()}
        assert set(got) == {1, 2, 4}
        assert (got[1].text, got[4].text) == (clean, None)
        assert got[2].text == "Before it: ; after it there are still many other words, é."
        assert got[2].n_chars == len(got[2].text) and got[2].cut_text == "x"


def test_no_items_and_no_documents(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in decontamination.find_passages(documents([(1, "a b")]), benchmark).collect()] == [0]
    assert decontamination.find_passages(documents([]), benchmark).collect() == []
