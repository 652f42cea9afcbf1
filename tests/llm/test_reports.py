"""The reports over whole tables agree with plain versions, odd rows included. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from entityforge.llm import toxicity
from entityforge.llm.decontamination import contamination_report
from entityforge.llm.jaccard_join import similarity_report
from entityforge.llm.language_model import likelihood_report
from entityforge.llm.quality import quality_report
from entityforge.llm.token_counts import length_report

TOKENIZERS = Path(os.environ.get("TOKENIZER_DIR", "missing"))


def remainder(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def unspaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


@pytest.fixture(scope="module")
def corpus(spark, documents, tmp_path_factory):
    """A folder with the tables, its texts by id, and the benchmark's items."""
    source = random.Random(21)
    prose = lambda size: " ".join(f"w{source.randrange(400)}" for _ in range(size))
    passage, short = prose(15), "Two Words"
    items = [("b", passage), ("a", passage.upper() + " more"), ("10", short), ("9", None), ("8", "..."), ("7", prose(12))]
    texts = [prose(source.randint(1, 60)) for _ in range(150)]
    copied = prose(40)
    texts += [copied, copied.upper(), f"{copied} end", f"{prose(9)} {passage}, {prose(3)}", f"x two-words two words {passage}"]
    texts += [None, "", " \n", "é", "Ünï ÇØDE", prose(1200), "same " * 3000, "a b", "A  b", f"{passage} {passage}"]
    texts = [f"{t} vileword" if k < 150 and k % 4 == 0 else t for k, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents(list(enumerate(texts))).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k % 4 == 0), int(k % 4 != 0)) for k in range(150)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, items


def by_id(frame, texts):
    rows = {row.doc_id: row for row in frame.collect()}
    assert sorted(rows) == list(range(len(texts)))
    return [rows[k] for k in range(len(texts))]


@pytest.mark.skipif(not TOKENIZERS.is_dir(), reason="TOKENIZER_DIR names no folder")
def test_lengths(spark, corpus):
    folder, texts, _ = corpus
    library = Tokenizer.from_file(str(TOKENIZERS / "byte_bpe_50k.json"))
    rows = by_id(length_report(spark, folder), texts)
    plain = [len(library.encode(text or "", add_special_tokens=False).ids) for text in texts]
    assert [(r.n_tokens, r.over_limit) for r in rows] == [(n, n > 1024) for n in plain]
    assert {r.over_limit for r in rows} == {True, False}


def test_contamination(spark, corpus):
    folder, texts, items = corpus
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    windows = {}
    for item, text in items:
        own = words(text)
        for at in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[at : at + 10]), set()).add(item)
    for text, row in zip(texts, by_id(contamination_report(spark, folder), texts), strict=True):
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if of := windows.get(tuple(own[at : at + size])):
                    found |= of
                    hit |= set(range(at, at + size))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(row)[1:] == (len(own), len(hit), len(found), digest, bool(hit)), text


def test_similar_groups(spark, corpus):
    folder, texts, _ = corpus
    sets = []
    for text in texts:
        own = unspaced(text)
        sets.append({tuple(own[at : at + 5]) for at in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and sets[b] and 100 * len(one & sets[b]) >= 75 * len(one | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = by_id(similarity_report(spark, folder), texts)
    assert [(r.n_shingles, r.component_id) for r in rows] == [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_likelihoods(spark, corpus):
    folder, texts, _ = corpus
    tokens = [[*unspaced(text), None] for text in texts]
    held_out = [remainder(k, 7) == 2 for k in range(len(texts))]
    counts = Counter(t for own, out in zip(tokens, held_out, strict=True) if not out for t in own)
    total = counts.total()
    rows = by_id(likelihood_report(spark, folder), texts)
    for own, out, row in zip(tokens, held_out, rows, strict=True):
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        known = sum(counts[t] > 0 for t in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (out, len(own), known, total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and -math.inf < row.score <= 0


@pytest.mark.parametrize(("report", "threshold"), [(toxicity.toxicity_report, 0.5), (quality_report, 0.3)])
def test_predictions_follow_the_scores(spark, corpus, report, threshold):
    folder, texts, _ = corpus
    for k, row in enumerate(by_id(report(spark, folder), texts)):
        assert row.held_out == (remainder(k, 5) == 0)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= threshold)


def test_toxicity_adds_the_weights_of_a_text(spark, corpus):
    folder, texts, _ = corpus
    places, values = toxicity.learn(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")))
    weights = dict(zip(places.tolist(), values.tolist(), strict=True))
    assert len(weights) > 1
    for text, row in zip(texts, by_id(toxicity.toxicity_report(spark, folder), texts), strict=True):
        present = set(toxicity.features(pa.array([text], pa.string()))[0].tolist())
        logit = sum(weights.get(bucket, 0) for bucket in present) + values[-1]
        assert math.isclose(row.score, 1 / (1 + np.exp(-logit)), abs_tol=1e-5)
