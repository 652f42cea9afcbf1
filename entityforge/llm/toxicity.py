"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The weights are learned online with FTRL-proximal: every coordinate has a
learning rate of its own, and L1 regularisation leaves most weights at exactly
zero. The others are few enough to send to every task.

A document's features are its distinct words, pairs of neighbours, and pairs
with one word between them, lower-cased, and its words cut to their first few
bytes, so that what is learned of a word also holds for its other endings. A text without words, or a null, gets
the score of the intercept alone. Without any training rows all scores are
0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from entityforge.llm.labelled import held_out, sigmoid, train
from entityforge.llm.texts import (
    ALPHANUMERIC,
    map_texts,
    mixed,
    ngram_hashes,
    read_corpus,
    slabs,
    split_words,
    stem_hashes,
    text_function,
)

BUCKET_BITS = 20
#: Lengths of the stems, in bytes.
STEMS = (4, 5, 6)
ALPHA, BETA, L1, L2 = 0.1, 1.0, 15.0, 1.0
#: Weight of a toxic example; these are rare.
TOXIC_WEIGHT = 3
EPOCHS = 3
THRESHOLD = 0.5


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Bucket and text of every n-gram, repeats included, and the number of texts."""
    words = split_words(texts, ALPHANUMERIC)
    rows, hashes = words.rows(), words.hashes
    apart = mixed(hashes[:-2] * np.uint64(3) + hashes[2:]) if len(hashes) > 2 else hashes[:0]
    grams = [(hashes, 0), (ngram_hashes(hashes, 2), 1), (apart, 2)]
    grams += [(mixed(stem_hashes(words, ALPHANUMERIC, n) + np.uint64(n)), 0) for n in STEMS]
    inside = [rows[: len(g)] == rows[reach : reach + len(g)] for g, reach in grams]
    buckets = np.concatenate([g[same] for (g, _), same in zip(grams, inside, strict=True)])
    owners = np.concatenate([rows[: len(g)][same] for (g, _), same in zip(grams, inside, strict=True)])
    return (buckets >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), owners, len(words.counts)


def fit(texts: pa.Array, labels: np.ndarray) -> list[np.ndarray]:
    """The buckets with a weight, their weights, and the intercept as the last one."""
    bias = 1 << BUCKET_BITS
    examples = []
    for part in slabs(pa.record_batch({"text": texts}), "text"):
        buckets, owners, count = features(part.column("text"))
        both = np.unique((owners << BUCKET_BITS) | buckets)
        cuts = np.searchsorted(both, np.arange(1, count) << BUCKET_BITS)
        examples += [np.append(x & (bias - 1), bias).astype(np.int32) for x in np.split(both, cuts)]
    z, n = np.zeros((2, bias + 1))

    def weights(at):
        w = -(z[at] - np.sign(z[at]) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
        return np.where(np.abs(z[at]) > L1, w, 0)

    for _ in range(EPOCHS):
        for at, label in zip(examples, labels.tolist(), strict=True):
            w = weights(at)
            gradient = (sigmoid(w.sum()) - label) * (TOXIC_WEIGHT if label else 1)
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - rate * w
            n[at] += gradient**2
    final = weights(np.arange(bias + 1))
    kept = np.append(np.flatnonzero(final[:-1]), bias)
    return [kept, final[kept]]


def learn(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The buckets with a weight and their weights, from the labels outside the held-out fold."""
    places, values = train(docs, labels, "toxic", fit)
    return np.frombuffer(places, np.int64), np.frombuffer(values, np.float64)


def _scorer(model: tuple[np.ndarray, np.ndarray]):
    """The function that prepares a task to score texts."""

    def prepare():
        weights = np.zeros((1 << BUCKET_BITS) + 1, np.float32)
        weights[model[0]] = model[1]

        def scores(texts: pa.Array) -> np.ndarray:
            buckets, owners, count = features(texts)
            weighty = weights[buckets] != 0
            both = np.unique((owners[weighty] << BUCKET_BITS) | buckets[weighty])
            known = weights[both & ((1 << BUCKET_BITS) - 1)]
            return sigmoid(np.bincount(both >> BUCKET_BITS, known, count) + weights[-1])

        return scores

    return prepare


def score(rows: DataFrame, text: str, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``rows`` with ``toxicity``, from 0 to 1, in place of the column ``text``."""

    def prepare():
        scores = _scorer(model)()
        return lambda texts: [scores(texts)]

    return map_texts(rows, text, [StructField("toxicity", DoubleType())], prepare)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score ``THRESHOLD`` or more."""
    model = learn(docs, labels)

    def prepare():
        scores = _scorer(model)()
        return lambda texts: pa.array(scores(texts) < THRESHOLD)

    return docs.where(text_function("boolean", prepare)("text"))


def toxicity_report(spark, folder: str) -> DataFrame:
    """The toxicity score of every document, and whether it was kept out of the training."""
    docs = read_corpus(spark, folder, "documents")
    model = learn(docs, read_corpus(spark, folder, "labels"))
    return score(docs.select("doc_id", held_out().alias("held_out"), "text"), "text", model).select(
        "doc_id",
        "held_out",
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
