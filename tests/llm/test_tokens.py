"""Token counts and packed pieces agree with the tokenizer library, text by text."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from entityforge.llm import packing, token_counts

FOLDER = Path(os.environ.get("TOKENIZER_DIR", "missing"))
pytestmark = pytest.mark.skipif(not FOLDER.is_dir(), reason="TOKENIZER_DIR names no folder")


def odd_texts():
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\t", " ", "　", "'", "'s", "'re", "'ve", "'ll", "'r", "'l", "'S", "é", "é"]
    parts += ["ab", "R", "v", "l", "12", "½", "!", "—", "😀", "漢字", "<|endoftext|>", "<|EndOfText|>", "<|STARTOFTEXT|>", "\0", "\x1c", "ß", "Σ", "…", "İx", "ab.c,"]
    made = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)]
    return [None, "", " ", *parts, *made, " ".join(made), "x" * 9000, "word " * 9000]


def test_same_counts_as_the_library(spark, documents):
    texts = odd_texts()
    path = FOLDER / "byte_bpe_50k.json"
    library = Tokenizer.from_file(str(path))
    rows = token_counts.count_tokens(documents(list(enumerate(texts))), path).collect()
    for row, text in zip(rows, texts, strict=True):
        plain = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes) == (plain, len((text or "").encode())), repr(text)[:200]


def test_pieces_are_gapless_and_hold_the_library_ids(spark, documents):
    texts = odd_texts()
    path = FOLDER / "word_bpe_49k.json"
    library = Tokenizer.from_file(str(path))
    rows = packing.pack(documents(list(enumerate(texts))).repartition(2), path, capacity=512).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        pieces[r.doc_id][r.piece] = r
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = [pieces[doc_id][k] for k in range(len(pieces[doc_id]))]
        assert [p.start for p in own] == list(range(0, len(ids), 512)), repr(text)[:200]
        for p in own:
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + 512].tobytes())
            assert p.length == min(512, len(ids) - p.start)
    for placed in sequences.values():
        ends = np.cumsum([length for _, length in sorted(placed)])
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 512 + 2


def test_the_fullest_sequence_closes_first():
    sequences = packing.OpenSequences(10, limit=2)
    assert [sequences.place(n) for n in (6, 7, 8, 4, 2)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 8)]


def test_no_documents(spark, documents):
    assert packing.pack(documents([]), FOLDER / "word_bpe_49k.json").collect() == []
    assert token_counts.count_tokens(documents([]), FOLDER / "byte_bpe_50k.json").collect() == []
