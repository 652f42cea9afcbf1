"""Fingerprint groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from entityforge.llm import fingerprints
from entityforge.llm.fingerprints import fingerprint, fingerprint_report, similar_fingerprints
from entityforge.llm.golay import GolayKeys


def plain_fingerprint(spark, text):
    """Hashes by the engine's own function, one vote per bit."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    grams = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [row[0] % 2**64 for row in spark.createDataFrame([(g,) for g in grams], "g string").select(F.xxhash64("g")).collect()]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints):
    """By trial of all pairs: the smallest id that links lead to."""
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def near(source, value, most):
    for bit in source.sample(range(64), source.randint(0, most)):
        value ^= 1 << bit
    return value


def test_words_that_differ_in_one_bit_share_a_key():
    source = np.random.default_rng(1)
    words = np.concatenate([source.integers(0, 1 << 23, 3000), source.integers(0, 1 << 16, 3000), [0, (1 << 23) - 1]])
    golay = GolayKeys()
    keys = lambda these: [set(part.tolist()) for part in np.split(*(lambda o, k: (k, np.flatnonzero(np.diff(o)) + 1))(*golay.keys(these)))]
    own = keys(words)
    assert {len(k) for k in own} == {1, 6}
    for bit in range(23):
        assert all(a & b for a, b in zip(own, keys(words ^ (1 << bit)), strict=True))


def test_every_link_is_found_within_small_and_large_keys(monkeypatch):
    source = random.Random(2)
    centres = [source.getrandbits(64) for _ in range(12)]
    prints = sorted({0, 2**64 - 1, *(near(source, c, 4) for c in centres for _ in range(60))})
    for few, many in ((32, 4096), (2, 4096), (2, 3)):
        monkeypatch.setattr(fingerprints, "FEW", few)
        monkeypatch.setattr(fingerprints, "MANY", many)
        batch = pa.record_batch({"fingerprint": np.array(prints, np.uint64).view(np.int64)})
        keyed = pa.Table.from_batches(fingerprints._with_keys([batch])).sort_by("key")
        links = pa.Table.from_batches(fingerprints._links(iter(keyed.to_batches(max_chunksize=50)))).to_pydict()
        place = {p: k for k, p in enumerate(prints)}
        group = list(range(len(prints)))
        for a, b in zip(links["a"], links["b"], strict=True):
            assert ((a ^ b) % 2**64).bit_count() <= 3
            low, high = sorted((group[place[a % 2**64]], group[place[b % 2**64]]))
            group = [low if g == high else g for g in group]
        assert group == smallest_reachable(prints)


def test_fingerprint_is_the_majority_of_the_hashes(spark):
    texts = ["Alpha", "Alpha beta", "a b c", "The caf\u00e9\u00a0is OPEN\tagain and again", "x " * 50, "\u00c0B  c\x0bd e\x1cf \x00 g"]
    for text in texts:
        assert fingerprint(text.encode()) == plain_fingerprint(spark, text)
    assert fingerprint(b"") == fingerprint(b" \n") == 0


def test_documents_are_grouped_by_links(spark, documents, tmp_path):
    source = random.Random(4)
    words = [f"word{k}" for k in range(400)]
    texts = []
    for _ in range(12):
        base = [source.choice(words) for _ in range(1500)]
        for _ in range(6):
            changed = list(base)
            for _ in range(source.randint(0, 4)):
                changed[source.randrange(len(base))] = "other"
            texts.append(" ".join(changed))
    texts += ["", None, " ", "one", "ONE", "one two", *texts[:9]]
    rows = list(enumerate(texts))
    source.shuffle(rows)
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {row.doc_id: row for row in fingerprint_report(spark, str(tmp_path)).collect()}
    prints = [fingerprint((text or "").encode()) for text in texts]
    expected = smallest_reachable(prints)
    assert len(set(expected)) < len(set(prints))  # some groups hold different texts
    assert [got[k].fingerprint for k in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[k].component_id for k in range(len(texts))] == expected


def test_rows_without_ids_and_repeated_rows(spark):
    frame = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b"), (None, "c d"), (3, None)], "doc_id long, text string")
    rows = sorted(((r.doc_id, r.component_id) for r in similar_fingerprints(frame).collect()), key=str)
    assert rows == [(3, 3), (7, 7), (7, 7), (None, 7), (None, None)]
    assert similar_fingerprints(frame.limit(0)).count() == 0
