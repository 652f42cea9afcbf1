"""Group documents whose SimHash fingerprints differ in few bits, with no link lost.

A fingerprint has 64 bits; each is the majority among the hashes of the text's word
n-grams, repeats included. Two fingerprints link at ``DISTANCE`` or fewer differing bits. The steps:

1. Equal fingerprints become one, so copies cost nothing further.
2. A fingerprint is cut into four blocks of 16 bits. If two differ in at most three
   bits, then some block is equal while the block after it differs in at most one bit:
   up to three blocks hold errors, only one of them can hold two or more, and it
   follows only one block. So the keys are an equal block with the Golay codewords near the next one
   (see :mod:`entityforge.llm.golay`).
3. Fingerprints are sorted by key, and those of one key are compared. Of a key with
   many fingerprints only links that join them are kept, not all similar pairs.

Texts are lower-cased from A to Z and split at ASCII white space. A text of fewer words
than an n-gram has its whole sequence as its only one. Null and empty texts have the fingerprint zero, which
links like any other. Rows that repeat a ``doc_id`` each get their own result row. Rows
without an id take part in links, and a group of such rows alone has no id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from entityforge.llm.components import components
from entityforge.llm.golay import GolayKeys
from entityforge.llm.texts import durable, map_texts, read_corpus, text_bytes

WIDTH = 3
DISTANCE = 3
SEED = 42
_BLOCKS = 4
_BLOCK_BITS = 16
#: Fingerprints of one key that are compared with all others of that key in one pass.
FEW = 32
#: Fingerprints of one key from which they are first divided by their equal bits.
MANY = 4096


def fingerprint(text: bytes, width: int = WIDTH) -> int:
    """The majority of each bit over the hashes of all n-grams of a text; ties give 0."""
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False)) if len(words) > width else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(gram, SEED) for gram in grams], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0])


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint once for each of its keys."""
    golay = GolayKeys()
    mask = np.uint64((1 << _BLOCK_BITS) - 1)
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy().view(np.uint64)
        blocks = [(prints >> np.uint64(_BLOCK_BITS * k) & mask).astype(np.int64) for k in range(_BLOCKS)]
        for k in range(_BLOCKS):
            owner, codeword = golay.keys(blocks[(k + 1) % _BLOCKS])
            keys = (blocks[k][owner] << 12 | codeword) * _BLOCKS + k
            yield pa.record_batch({"key": keys, "fingerprint": prints[owner].view(np.int64)})


def _joining(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links enough to join all similar fingerprints of a list."""
    root, found = np.arange(len(prints)), []
    for step in range(1, len(prints)):
        near = np.bitwise_count(prints[step:] ^ prints[:-step]) <= DISTANCE
        for a in np.flatnonzero(near & (root[step:] != root[:-step])).tolist():
            if root[a] != root[a + step]:
                root[root == root[a + step]] = root[a]
                found.append((int(prints[a]), int(prints[a + step])))
    return found


def _divided(prints: np.ndarray) -> list[tuple[int, int]]:
    """The same for a long list: similar fingerprints agree in one of four blocks, wherever the others differ."""
    found = []
    # Blocks that begin in the middle of those that the key is made of.
    turned = prints << np.uint64(8) | prints >> np.uint64(56)
    for k in range(_BLOCKS):
        block = turned >> np.uint64(_BLOCK_BITS * k) & np.uint64((1 << _BLOCK_BITS) - 1)
        order = np.argsort(block, kind="stable")
        for part in np.split(prints[order], np.flatnonzero(np.diff(block[order])) + 1):
            found += _joining(part)
    return found


def _links_by_key(keys: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Links between the fingerprints of each key; ``keys`` are sorted."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    found = []
    for start, size in zip(starts[sizes > FEW].tolist(), sizes[sizes > FEW].tolist(), strict=True):
        found += (_divided if size > MANY else _joining)(prints[start : start + size])
    pairs = [np.array(found, np.uint64).reshape(-1, 2)]
    few = np.repeat(sizes <= FEW, sizes)
    keys, prints = keys[few], prints[few]
    for step in range(1, FEW):
        a = np.flatnonzero(keys[step:] == keys[:-step])
        if not len(a):
            break
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= DISTANCE]
        pairs.append(np.stack([prints[a], prints[a + step]], axis=1))
    return np.concatenate(pairs)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints that share a key; rows come sorted by key, and a key may span batches."""

    def linked(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = _links_by_key(keys, prints).view(np.int64).T
        return pa.record_batch({"a": pa.array(a), "b": pa.array(b)})

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        keys, prints = batch.column("key").to_numpy(), batch.column("fingerprint").to_numpy().view(np.uint64)
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if held and len(keys) and held[-1][0][-1] != keys[-1]:
            held.append((keys[:last], prints[:last]))
            yield linked(*map(np.concatenate, zip(*held, strict=True)))
            held = []
        elif last:
            yield linked(keys[:last], prints[:last])
        if len(keys):
            held.append((keys[last:], prints[last:]))
    if held:
        yield linked(*map(np.concatenate, zip(*held, strict=True)))


def similar_fingerprints(docs: DataFrame, *, width: int = WIDTH) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that links lead to, of every document."""

    def measure(texts: pa.Array) -> list:
        data, offsets = text_bytes(texts)
        data, cuts = data.tobytes(), offsets.tolist()
        return [np.array([fingerprint(data[a:b], width) for a, b in zip(cuts, cuts[1:], strict=False)], np.uint64).view(np.int64)]

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    printed = durable(map_texts(docs, "text", [StructField("fingerprint", LongType())], lambda: measure))
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    keyed = distinct.select("fingerprint").mapInArrow(_with_keys, "key long, fingerprint long")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_links, "a long, b long")
    linked = components(links)

    grouped = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left")
    grouped = grouped.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    grouped = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return printed.join(grouped, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_report(spark, folder: str) -> DataFrame:
    """The group of every document by fingerprint, which is given as 16 hexadecimal digits."""
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return similar_fingerprints(read_corpus(spark, folder, "documents")).withColumn("fingerprint", digits)
