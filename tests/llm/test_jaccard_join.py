"""Groups of similar documents equal those found by comparing all pairs."""

from __future__ import annotations

import random

import numpy as np

from entityforge.llm import jaccard_join, texts
from entityforge.llm.components import components
from entityforge.llm.set_trie import SetTrie


def shingles(text, width):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def by_pairs(rows, width=5, percent=75):
    sets = [shingles(t, width) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(i for i, (doc, _) in enumerate(rows) if group[i] == g) for g in group}
    return [(doc, len(s), rows[least[g]][0]) for (doc, _), s, g in zip(rows, sets, group, strict=True)]


def corpus(rng):
    word = lambda: "".join(rng.choice("abcde") for _ in range(3))
    passage = [word() for _ in range(25)]
    rows = [None, "", " \n", "one", "One", "a b c d", "A b  c d", "a b c"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([8, 30, 120]))]
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy + rng.choice([[], [], passage])))
    rows += [" ".join(passage), " ".join(passage), " ".join([word() for _ in range(3000)])]
    rng.shuffle(rows)
    return list(enumerate(rows, 10))


def test_same_groups_as_all_pairs(spark, documents, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUP_BLOCK", 4)  # so that groups fall into several blocks
    for seed in range(2):
        rows = corpus(random.Random(seed))
        frame = documents(rows).repartition(3).selectExpr("*", "1 as key", "'x' as component", "2 as size")
        got = sorted(map(tuple, jaccard_join.similar_groups(frame).collect()))
        assert got == by_pairs(rows)
        kept = {r.doc_id for r in jaccard_join.keep_one_of_each_group(frame).collect()}
        assert kept == {least for _, _, least in got}


def test_repeated_and_missing_ids(spark, documents):
    text = "one two three four five six seven"
    rows = [(1, text), (1, text), (None, text), (2, "other words are in this text here"), (2, text), (None, None)]
    got = sorted(map(str, map(tuple, jaccard_join.similar_groups(documents(rows)).collect())))
    assert got == sorted(map(str, [(1, 3, 1), (1, 3, 1), (None, 3, 1), (2, 3, 2), (2, 3, 1), (None, 0, None)]))
    assert jaccard_join.similar_groups(documents([])).collect() == []


def test_trie_finds_the_similar_sets():
    rng = np.random.default_rng(1)
    bases = [rng.choice(60, 25, replace=False) for _ in range(5)]
    sets = [np.unique(np.append(b[rng.random(25) < 0.9], rng.choice(60, 2))) for b in bases for _ in range(12)]
    trie = SetTrie(sets, 60)
    for probe in [*sets, np.array([99]), np.arange(60)]:
        near = [len(np.intersect1d(probe, s)) * 100 >= 60 * len(np.union1d(probe, s)) for s in sets]
        assert sorted(trie.similar(probe)) == np.flatnonzero(near).tolist()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (7, 7)], "a long, b long")
    got = dict(map(tuple, components(links).collect()))
    assert got == {i: 1 for i in range(2, 41)} | {51: 50}


def test_filter_loses_no_wanted_row(spark, monkeypatch):
    wanted = spark.range(0, 60000, 7).toDF("doc_id")
    rows = spark.range(60000).selectExpr("id as doc_id", "'t' as bits")
    for size in (1 << 26, 1 << 16):
        monkeypatch.setattr(texts, "FILTER_BITS", size)
        kept = texts.likely_in(rows, wanted, "doc_id")
        assert kept.columns == rows.columns
        assert kept.join(wanted, "doc_id").count() == wanted.count() <= kept.count() < 20000
