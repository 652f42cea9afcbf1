"""Language-model scores equal those of plain counting, and the trie returns what was stored."""

from __future__ import annotations

import math
import mmap
import random
from collections import Counter

import numpy as np
import pytest

from entityforge.llm import language_model
from entityforge.llm.ngram_trie import EliasFano, NgramTrie

PRIOR, PAIR = language_model.PRIOR, language_model.PAIR


def tokens(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*lowered.split(), None]


def by_counting(rows):
    learned = [tokens(t) for _, t, known in rows if known]
    words = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in zip(["<", *t], t))
    triples = Counter(p for t in learned for p in zip(["<<", "<", *t], ["<", *t], t))
    triples = Counter({k: n for k, n in triples.items() if n >= 2})
    n, v = words.total(), len(words)
    before = words | Counter({"<": len(learned)})
    contexts = pairs | Counter({("<<", "<"): len(learned)})

    def chance(u, v, w):
        part = triples[u, v, w] + PAIR * pairs[v, w] + PRIOR * max(words[w], 1) / (n + 1)
        return part / (contexts[u, v] + PAIR * before[v] + PRIOR)

    for doc_id, text, known in rows:
        own = tokens(text)
        base = sum(math.log10((words[w] + 1) / (n + v + 1)) for w in own)
        model = sum(math.log10(chance(*p)) for p in zip(["<<", "<", *own], ["<", *own], own))
        yield doc_id, known, len(own), sum(words[w] > 0 for w in own), n, base, model


def test_same_scores_as_plain_counting(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(language_model, "SAMPLED", 2)
    monkeypatch.setattr(language_model, "FREQUENT", 0.02)  # so that some words and pairs are frequent here
    rng = random.Random(3)
    vocabulary = ["The", "the", "of", "é", "x."] * 20 + [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60))), rng.random() < 0.8) for i in range(120)]
    rows += [(5, "the of the of", True), (5, "the of the of", True), (None, None, False), (200, "", True)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, learned boolean").selectExpr("*", "'a' as slice")
    key = lambda r: tuple((x is None, x or 0) for x in r)
    got = sorted(map(tuple, language_model.score(frame.repartition(3), str(tmp_path)).collect()), key=key)
    plain = sorted(by_counting(rows), key=key)
    # The stored model alone scores the same texts alike, in whatever order, and new ones too.
    again = language_model.score_with(frame.repartition(2), str(tmp_path)).collect()
    for ours, own, stored in zip(got, plain, sorted(map(tuple, again), key=key), strict=True):
        assert ours[:5] == own[:5] and stored[:4] == (own[0], *own[2:5])
        assert ours[5] == pytest.approx(own[5], abs=1e-6) and stored[4] == pytest.approx(own[5], abs=1e-6)
        assert ours[6] == pytest.approx(own[6], abs=0.01) and stored[5] == pytest.approx(own[6], abs=0.01)
    new = language_model.score_with(frame.selectExpr("1L as doc_id", "'never seen before' as text").limit(1), str(tmp_path)).first()
    assert (new.n_tokens, new.n_known) == (4, 1) and new.score < -5


@pytest.mark.parametrize("frequent", [0.004, 0.3])
def test_a_passage_that_most_texts_share(spark, monkeypatch, frequent):
    """Words, pairs and triples take different ways by how frequent they are; the scores stay the same."""
    monkeypatch.setattr(language_model, "SAMPLED", 1)
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    rng = random.Random(4)
    passage = "to be or not to be that is the question"
    rows = [(i, " ".join([*rng.choices("abcdefgh", k=rng.randint(0, 9)), passage]), i % 7 != 2) for i in range(90)]
    got = language_model.score(spark.createDataFrame(rows, "doc_id long, text string, learned boolean")).sort("doc_id").collect()
    for ours, own in zip(got, by_counting(rows), strict=True):
        assert ours.score == pytest.approx(own[6], abs=0.01)


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "a b", False)], "doc_id long, text string, learned boolean")
    row = language_model.score(frame).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0)
    assert language_model.score(frame.where("false")).collect() == []


def test_numbers_are_found_again():
    rng = np.random.default_rng(0)
    for top in (50, 1 << 20, 1 << 40, (1 << 64) - 1):
        values = np.unique(rng.integers(0, top, 3000, np.uint64, endpoint=True))
        asked = np.concatenate([values, rng.integers(0, top, 500, np.uint64, endpoint=True)])
        place = np.searchsorted(values, asked)
        there = np.isin(asked, values)
        assert (EliasFano(EliasFano.arrays_of(values)).find(asked) == np.where(there, place, -1)).all()


def test_trie_in_a_mapped_file(tmp_path):
    words, high = np.array([3, 70, 1 << 60], np.uint64), lambda places, bits: np.array(places, np.uint64) << np.uint64(bits)
    pairs = high([0, 0, 2], 32) | np.array([5, 9, 5], np.uint64)
    triples = high([1, 1, 2], 24) | np.array([4, 8, 4], np.uint64)
    values = [np.array(v) for v in ([-1.0, -2.0, -7.5], [1.0, 2.0, 3.0], [-0.5, -0.25, -3.0])]
    (tmp_path / "levels").write_bytes(NgramTrie.build(words, np.array([7, 8, 9]), pairs, values[:2], triples, values[2], high([1], 32) + np.uint64(6)))
    with (tmp_path / "levels").open("rb") as file:
        trie = NgramTrie(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        word = trie.words.find(np.array([3, 3, 70, 1 << 60, 4], np.uint64))
        pair = trie.below(trie.pairs, word, np.array([9, 6, 5, 5, 5]))
        triple = trie.below(trie.triples, pair, np.array([8, 4, 4, 5, 4]))
        assert trie.count(word).tolist() == [7, 7, 8, 9, 0] and pair.tolist() == [1, -1, -1, 2, -1]
        assert trie.below(trie.once, word, np.full(5, 6)).tolist() == [-1, -1, 0, -1, -1]
        assert np.allclose(trie.value(0, pair, np.full(5, 9.0)), [-2, 9, 9, -7.5, 9], atol=1e-3)
        assert np.allclose(trie.value(2, triple, np.full(5, 9.0)), [-0.25, 9, 9, 9, 9], atol=1e-3)
