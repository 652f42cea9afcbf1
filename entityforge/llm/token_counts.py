"""Count the tokens of whole texts for a byte-level BPE tokenizer, without encoding them.

The tokenizer is compiled into two transducers. The first one cuts the texts into
pieces (see ``splitter``), where the maps of chunks compose through a prefix scan. The second reads the bytes of a
piece, and its transitions emit token counts (see ``piece_transducer``). What a piece emits in all
is kept under the piece's hash in a table of fixed size, so frequent pieces are read once.

A special token's text within a document counts as that one token, and cuts the
document in two. Null and empty texts have no tokens. Rows that repeat an id are counted each on their own.
"""

from __future__ import annotations

import json
import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from entityforge.llm.piece_transducer import PieceTransducer
from entityforge.llm.splitter import END, classes, piece_starts
from entityforge.llm.texts import map_texts, mixed, range_hashes, read_corpus

TABLE_BITS = 22
CONTEXT = 1024


class TokenCounter:
    """Token counts of texts; keeps the counts of pieces it has met."""

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        self.transducer = PieceTransducer(tokenizer["model"]["merges"])
        self.specials = [t["content"] for t in tokenizer["added_tokens"]]
        self.pieces = np.zeros(1 << TABLE_BITS, np.uint64)
        self.emitted = np.zeros(1 << TABLE_BITS, np.int32)

    def _emitted(self, text: str, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The number of tokens of each piece."""
        slots = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        counts = self.emitted[slots]
        missing = np.flatnonzero(self.pieces[slots] != hashes)
        if len(missing):
            _, first, place = np.unique(hashes[missing], return_index=True, return_inverse=True)
            new = missing[first]
            pieces = [text[a:b] for a, b in zip(start[new].tolist(), end[new].tolist(), strict=True)]
            made = np.array([self.transducer.count(piece.encode()) for piece in pieces], np.int32)
            self.pieces[slots[new]], self.emitted[slots[new]] = hashes[new], made
            counts[missing] = made[place]
        return counts

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        texts = pc.fill_null(texts, "")
        text = "\0".join([*texts.to_pylist(), ""])  # one character after each text
        ends = np.cumsum(np.asarray(pc.utf8_length(texts), np.int64) + 1)
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kinds = classes()[chars]
        kinds[ends - 1] = END
        totals = np.zeros(len(texts), np.int64)
        for special in self.specials:
            at = text.find(special)
            while at >= 0:
                kinds[at : at + len(special)] = END
                totals[np.searchsorted(ends, at, "right")] += 1
                at = text.find(special, at + len(special))
        cuts = np.flatnonzero(piece_starts(kinds) | (kinds == END))
        start, end = cuts[:-1], cuts[1:]
        pieces = kinds[start] != END
        start, end = start[pieces], end[pieces]
        if len(start):
            hashes = range_hashes(mixed(chars.astype(np.uint64) + np.uint64(1)), start, end)
            emitted = self._emitted(text, start, end, hashes)
            totals += np.bincount(np.searchsorted(ends, start, "right"), emitted, len(totals)).astype(np.int64)
        return totals


@cache
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer: str | Path) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every document; ``tokenizer`` is the path of its JSON file."""
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def count(texts):
        return [pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), _counter(definition).count(texts)]

    fields = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType())]
    return map_texts(docs.select("doc_id", "text"), "text", fields, lambda: count)


def length_report(spark, folder: str, tokenizer: str | Path | None = None) -> DataFrame:
    """The token count of every document, and whether it exceeds a context of 1024 tokens."""
    tokenizer = tokenizer or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_corpus(spark, folder, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT)
