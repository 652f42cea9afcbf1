"""Toxicity and quality models tell held-out documents apart; nulls and missing labels have set results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from entityforge.llm import quality, toxicity
from entityforge.llm.labelled import held_out


@pytest.fixture(scope="module")
def corpus(spark, documents):
    """Made-up texts: toxic ones hold one of two invented insults, and poor ones shout or repeat."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 6)))
    rows, labels = [(9001, None), (9002, ""), (None, "abc def")], [(9001, None, None), (None, 1, 1)]
    for i in range(700):
        words = [word() for _ in range(rng.randint(5, 80))]
        good = i % 3 != 0
        toxic = good and i % 5 == 1
        if toxic:
            words[2] = rng.choice(["zorkface", "vlumhead"])
        text = " ".join(words).capitalize() + "."
        rows.append((i, text if good else rng.choice([text.upper() + "!!", f"{words[0]} " * 30])))
        labels.append((i, int(good), int(toxic)))
    return documents(rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(
    ("score", "learn", "label", "column"),
    [(toxicity.score, toxicity.learn, "toxic", "toxicity"), (quality.score, quality.learn, "quality", "quality")],
)
def test_held_out_documents(corpus, score, learn, label, column):
    docs, labels = corpus
    scored = score(docs.select("doc_id", "text", "lang"), "text", learn(docs, labels))
    assert scored.count() == docs.count() and scored.where(f"{column} between 0 and 1").count() == docs.count()
    truth = labels.select("doc_id", F.col(label).alias("truth")).where("truth is not null")
    test = scored.join(truth, "doc_id").where(held_out())
    right = test.where((F.col(column) >= 0.5).cast("int") == F.col("truth")).count()
    assert right >= 0.95 * test.count() > 100


def test_no_labels(spark, corpus):
    docs, labels = corpus
    scored = toxicity.score(docs.select("doc_id", "text"), "text", toxicity.learn(docs, labels.where("false")))
    assert {r.toxicity for r in scored.collect()} == {0.5}
    scored = quality.score(docs.select("doc_id", "text"), "text", quality.learn(docs, labels.where("false")))
    assert {r.quality for r in scored.collect()} == {0.5}


def test_toxic_documents_go(corpus):
    docs, labels = corpus
    kept = toxicity.drop_toxic(docs.withColumn("toxicity", F.lit("x")), labels)
    assert kept.columns == [*docs.columns, "toxicity"]
    assert kept.where("lower(text) like '%zorkface%'").count() < 5
    assert kept.count() > 0.7 * docs.count()
