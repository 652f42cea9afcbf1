"""Quality scores by supervised embeddings of words and character n-grams.

Every word, character trigram and pair of neighbouring words has a learned
vector in a hashed table. A document is the average of its vectors, and a
softmax layer turns this into the probabilities of low and high quality.
Vectors and layer are learned together by stochastic gradient descent.

Trigrams run over the text's bytes as they stand, so case, punctuation and
spacing count. A word followed by itself has the same pair vector whatever the
word is, so that repetition can be learned.

For scoring, each vector's share in the final decision is one number, so the
table that the tasks get holds a float per bucket. A text without bytes, or a
null, gets the score of the layer's intercept alone. Without any training rows
all scores are 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from entityforge.llm.labelled import held_out, sigmoid, train
from entityforge.llm.texts import map_texts, ngram_hashes, read_corpus, slabs, split_words

BUCKET_BITS = 18
DIMENSIONS = 10
EPOCHS = 5
RATE = 0.5
THRESHOLD = 0.3

#: Bytes of words, each standing for itself: case counts.
_EXACT = np.arange(256, dtype=np.uint8)
_EXACT[[32, *range(9, 14)]] = 0


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features, in three runs (trigrams, words, pairs) per text; the end of each run; their text."""
    words = split_words(texts, _EXACT)
    data, cuts = words.data.astype(np.uint32), words.offsets
    code = (data[:-2] * np.uint32(0x9E3779B1)) ^ (data[1:-1] * np.uint32(0x85EBCA77)) ^ (data[2:] * np.uint32(0xC2B2AE3D))
    trigrams = (code * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKET_BITS)
    shift = np.uint64(64 - BUCKET_BITS)
    pairs = ngram_hashes(words.hashes, 2)
    pairs[words.hashes[1:] == words.hashes[:-1]] = 0
    word_cuts = np.concatenate([[0], np.cumsum(words.counts)])
    parts, owners = [], []
    for values, places, reach in ((trigrams, cuts, 2), (words.hashes >> shift, word_cuts, 0), (pairs >> shift, word_cuts, 1)):
        sizes = np.maximum(np.diff(places) - reach, 0)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        within = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        parts.append(values[places[rows] + within].astype(np.int32))
        owners.append(rows)
    return np.concatenate(parts), np.concatenate(owners), words.counts


def fit(texts: pa.Array, labels: np.ndarray) -> list[np.ndarray]:
    """Each bucket's share in the logit of high quality, and the intercept as the last value."""
    examples = []
    for part in slabs(pa.record_batch({"text": texts}), "text"):
        buckets, owners, counts = features(part.column("text"))
        both, seen = np.unique((owners.astype(np.int64) << BUCKET_BITS) | buckets, return_counts=True)
        cuts = np.searchsorted(both, np.arange(1, len(counts)) << BUCKET_BITS)
        for at, n in zip(np.split(both & ((1 << BUCKET_BITS) - 1), cuts), np.split(seen, cuts), strict=True):
            examples.append((at.astype(np.int32), (n / max(1, n.sum())).astype(np.float32)))
    rng = np.random.default_rng(1)
    vectors = rng.uniform(-0.1, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer, intercept = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps = EPOCHS * len(examples)
    for step in range(steps):
        at, share = examples[step % len(examples)]
        rate = RATE * (1 - step / steps)
        own = vectors[at]
        mean = share @ own
        logits = mean @ layer + intercept
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[step % len(examples)]] -= 1
        back = layer @ error
        layer -= rate * np.outer(mean, error)
        intercept -= rate * 0.1 * error
        # The step of a vector follows its share, measured by the most frequent one.
        vectors[at] = own - rate * np.outer(share / max(share.max(initial=0), 1e-9), back)
    return [np.append(vectors @ (layer[:, 1] - layer[:, 0]), intercept[1] - intercept[0]).astype(np.float32)]


def learn(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """The shares of all buckets and the intercept, from the labels outside the held-out fold."""
    return np.frombuffer(train(docs, labels, "quality", fit)[0], np.float32)


def score(rows: DataFrame, text: str, shares: np.ndarray) -> DataFrame:
    """``rows`` with ``quality``, from 0 to 1, in place of the column ``text``."""

    def scores(texts):
        buckets, owners, counts = features(texts)
        sums = np.bincount(owners, shares[buckets], len(counts))
        return [sigmoid(sums / np.maximum(np.bincount(owners, minlength=len(counts)), 1) + shares[-1])]

    return map_texts(rows, text, [StructField("quality", DoubleType())], lambda: scores)


def quality_report(spark, folder: str) -> DataFrame:
    """The quality score of every document, and whether it was kept out of the training."""
    docs = read_corpus(spark, folder, "documents")
    shares = learn(docs, read_corpus(spark, folder, "labels"))
    return score(docs.select("doc_id", held_out().alias("held_out"), "text"), "text", shares).select(
        "doc_id",
        "held_out",
        F.col("quality").alias("score"),
        (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"),
    )
