"""Pack tokenised documents into sequences of fixed length, with as little room left as possible.

Each task keeps a bounded number of open sequences, found by the room they have
left: a bitset has one bit for each amount of room that occurs. A piece goes
where it leaves the least room. If it fits nowhere, a new sequence is opened,
and the fullest one is closed if too many are open. The pieces of an Arrow
batch are placed longest first.

Only documents longer than a sequence are cut. Null and empty texts consist of
the end token alone.
"""

from __future__ import annotations

import os
import zlib
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from entityforge.llm.texts import folded_bytes, read_corpus, release_memory, slabs, split_words, task_row_base, text_bytes

CAPACITY = 4096
OPEN_SEQUENCES = 1024
END_TOKEN = 1
#: Slots for words whose ids a task remembers, and room for these ids.
TABLE_BITS = 21
POOL_IDS = 1 << 24


class OpenSequences:
    """Sequences with room left."""

    def __init__(self, capacity: int = CAPACITY, limit: int = OPEN_SEQUENCES, first: int = 0):
        self.capacity, self.limit, self.following = capacity, limit, first
        self.rooms = 0  # bit n: a sequence has room for n more tokens
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = 0

    def _take(self, room: int) -> int:
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece, and the piece's place there."""
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.capacity, self.following
            self.following += 1
        left = room - length
        if left:
            if self.open == self.limit:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            self.by_room[left].append(sequence)
            self.rooms |= 1 << left
            self.open += 1
        return sequence, self.capacity - room


#: Bytes of words, with A-Z lower-cased; words end at spaces and line breaks.
_WORDS = folded_bytes([b for b in range(256) if b not in (10, 32)])
#: Stands for a zero byte, which belongs to words too; no UTF-8 text has it.
_ZERO = 255
_WORDS[0] = _ZERO


class WordIds:
    """The token ids of texts, for a tokenizer that lower-cases and treats words between spaces apart.

    The ids of words that were met stay in a pool of bounded size. A table finds
    them by the word's 64-bit hash; of words that share a slot, the last one stays.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        tokens = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closing = np.zeros(max(tokens.values()) + 1, bool)
        self.closing[[i for token, i in tokens.items() if token.endswith("</w>")]] = True
        specials = self.tokenizer.get_added_tokens_decoder().values()
        self.specials = [token.content.lower().encode() for token in specials]
        self._forget()

    def _forget(self) -> None:
        self.words, self.start = np.zeros((2, 1 << TABLE_BITS), np.uint64)
        self.length = np.zeros(1 << TABLE_BITS, np.int32)
        self.pool, self.used = np.zeros(POOL_IDS, np.uint32), 0

    def _of_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of words of letters alone, read as one text: each ends with the token that closes it.

        Nothing is returned if a word falls into several parts, as a few letters
        do when they are lower-cased.
        """
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.closing[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else None

    def _of_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of any words, one after the other, and how many each has."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(x) for x in found], np.int64)

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Add the ids of new words to the pool; returns where each begins and how many it has."""
        start, length = np.zeros((2, len(words)), np.int64)
        letters = np.array([word.isalpha() for word in words], bool)
        for group, encode in ((np.flatnonzero(letters), self._of_letters), (np.flatnonzero(~letters), self._of_words)):
            if len(group):
                chosen = [words[i] for i in group.tolist()]
                ids, counts = encode(chosen) or self._of_words(chosen)
                if self.used + len(ids) > len(self.pool):
                    self.pool = np.concatenate([self.pool[: self.used], np.zeros(len(ids), np.uint32)])
                self.pool[self.used : self.used + len(ids)] = ids
                start[group], length[group] = self.used + np.cumsum(counts) - counts, counts
                self.used += len(ids)
        return start, length

    def _with_specials(self, texts: pa.Array) -> list[int]:
        """The texts that hold a special string in any letter case; only its exact case is special."""
        data, offsets = text_bytes(texts)
        data, found = data.tobytes().lower(), set()
        for special in self.specials:
            at = data.find(special)
            while at >= 0:
                row = int(np.searchsorted(offsets, at, side="right")) - 1
                found.add(row)
                at = data.find(special, int(offsets[row + 1]))
        return sorted(found)

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        apart = self._with_specials(texts)
        if not apart:
            return self._of_plain_texts(texts)
        rows = texts.to_pylist()
        whole = [np.array(self.tokenizer.encode(rows[row] or "", add_special_tokens=False).ids, np.uint32) for row in apart]
        for row in apart:
            rows[row] = ""
        ids, counts = self._of_plain_texts(pa.array(rows, texts.type))
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for row, own in zip(apart, whole, strict=True):
            parts[row], counts[row] = own, len(own)
        return np.concatenate(parts), counts

    def _of_plain_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts without special strings, word by word."""
        if self.used > POOL_IDS // 2:
            self._forget()
        # A letter and the stop after it never share a token. Apart, there are fewer different words.
        words = split_words(texts, _WORDS, apart=b".,")
        slots = (words.hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        start, length = self.start[slots].astype(np.int64), self.length[slots].astype(np.int64)
        missing = np.flatnonzero(self.words[slots] != words.hashes)
        if len(missing):
            _, first, place = np.unique(words.hashes[missing], return_index=True, return_inverse=True)
            new = missing[first]
            data = _WORDS[words.data].tobytes().replace(bytes([_ZERO]), b"\0")
            ranges = zip(words.start[new].tolist(), words.end[new].tolist(), strict=True)
            made = self._learn([data[a:b].decode() for a, b in ranges])
            self.words[slots[new]], self.start[slots[new]], self.length[slots[new]] = words.hashes[new], *made
            start[missing], length[missing] = made[0][place], made[1][place]
        ends = np.cumsum(length)
        ids = self.pool[np.repeat(start - ends + length, length) + np.arange(length.sum())]
        return ids, np.diff(np.append(0, ends)[np.append(0, np.cumsum(words.counts))])


def _pack_batch(batch: pa.RecordBatch, ids: WordIds, sequences: OpenSequences) -> pa.RecordBatch:
    owner, piece, length, crc = [], [], [], []
    row = 0
    for part in slabs(batch, "text"):
        found, counts = ids.of_texts(part.column("text"))
        ends = np.cumsum(counts)
        tokens = memoryview(np.insert(found, ends, END_TOKEN).astype("<u4")).cast("B")
        at = 0
        for end in (ends + np.arange(1, len(ends) + 1)).tolist():
            for number, first in enumerate(range(at, end, sequences.capacity)):
                last = min(end, first + sequences.capacity)
                owner.append(row)
                piece.append(number)
                length.append(last - first)
                crc.append(zlib.crc32(tokens[4 * first : 4 * last]))
            row, at = row + 1, end
    sequence, offset = np.zeros((2, len(owner)), np.int64)
    for at in np.argsort(-np.array(length), kind="stable").tolist():
        sequence[at], offset[at] = sequences.place(length[at])
    start = np.array(piece, np.int64) * sequences.capacity
    columns = [batch.column("doc_id").take(pa.array(owner)), pa.array(piece, pa.int32()), start]
    columns += [pa.array(length, pa.int64()), pa.array(crc, pa.int64()), sequence, offset]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)


def pack(docs: DataFrame, tokenizer: str | Path, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document.

    ``start`` is its first token's place in the document, ``ids_crc32`` the
    checksum of its ids as little-endian 32-bit numbers, and ``offset`` its
    place in the sequence ``sequence_id``. ``tokenizer`` is the path of the
    tokenizer's JSON file; the tokenizer has to ignore spaces between words.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def run(batches):
        sequences, ids = OpenSequences(capacity, first=task_row_base()), None
        for batch in batches:
            if batch.num_rows:
                ids = ids or WordIds(definition)
                yield _pack_batch(batch, ids, sequences)
        del ids
        release_memory()

    schema = "piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {schema}")


def packing_plan(spark, folder: str, tokenizer: str | Path | None = None) -> DataFrame:
    """Where each piece of every document goes in sequences of 4096 tokens."""
    return pack(read_corpus(spark, folder, "documents"), tokenizer or word_tokenizer())


def word_tokenizer() -> Path:
    """The tokenizer that training sequences are made with, in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
