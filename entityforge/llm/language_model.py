"""Score texts with a model of three-word sequences that is learned from the corpus itself.

The probability of a word ``w`` after ``u v`` is ``(c(uvw) + PAIR * c(vw) + PRIOR * p(w)) /
(c(uv) + PAIR * c(v) + PRIOR)``, where ``p(w)`` is its share of all training tokens and all unknown
words share one more token. So a sequence that was not seen backs off to the pair, and then to the word.
Triples that occur once count as not seen, so the model keeps the small part of them that recurs.

The logarithm of each part needs the counts of one word and what stands before it. So every occurrence
goes once to the block of its word. There the learned ones become a trie with the smoothed values, which is
stored in the shared folder. All occurrences are then looked up in the stored trie, mapped into memory, and
the sums go back to their documents. :func:`score_with` scores further texts by the stored tries alone.

Words, pairs and triples that make up a large share of a small sample are
counted over the whole corpus beforehand. The occurrences of such a word are dealt
over many blocks by the word before it, those of such a pair by the two before, and such a triple is scored where it
stands. The sample decides only where the work is done, not the result.

Tokens are runs of anything but ASCII white space, with A-Z lower-cased, and an
end token for each text. Null and empty texts have the end token alone. Rows
that repeat an id are scored each on their own.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityforge.llm.ngram_trie import NgramTrie, pack, unpack
from entityforge.llm.stores import file_store
from entityforge.llm.texts import durable, mixed, read_corpus, release_memory, slabs, split_words, task_row_base
from entityforge.sources.tables import new_run_folder

PRIOR, PAIR = 100.0, 0.1
#: Occurrences of a triple from which on it is in the model.
LEAST_SEEN = 2
FOLDS, HELD_OUT_FOLD = 7, 2
#: Text whose occurrences a block holds on average.
BLOCK_TEXT_BYTES = 10 << 20
#: A word, pair or triple with this share of the sample is frequent; so there are at most ``1 / FREQUENT`` of each.
FREQUENT = 1 / 2000
SAMPLED = 64
SLICE_ROWS = 1 << 15
SLICE_TEXT_BYTES = 10 << 20

_NONE, _END, _START = np.uint64(0), np.uint64(1), np.uint64(2)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _joined(keys: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """One key of a key and what stands before it."""
    return mixed(keys * _ODD + contexts.astype(np.uint64))


class Tokens(NamedTuple):
    """Tokens of some texts, the end tokens among them; what stands before each, as hashes of 32 and 24 bits."""

    words: np.ndarray
    before: np.ndarray
    further: np.ndarray
    counts: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of the words, pairs and triples."""
        pairs = _joined(self.words, self.before)
        return self.words, pairs, _joined(pairs, self.further)


def tokens_of(batch: pa.RecordBatch) -> Tokens:
    words, counts = [], []
    for part in slabs(batch, "text"):
        found = split_words(part.column("text"))
        words.append(np.insert(found.hashes, np.cumsum(found.counts), _END))
        counts.append(found.counts + 1)
    words, counts = np.concatenate(words), np.concatenate(counts)
    first = np.cumsum(counts) - counts
    before, further = np.empty((2, len(words)), np.uint64)
    before[1:] = words[:-1]
    before[first] = _START << np.uint64(32)
    further[1:] = before[:-1]
    further[first] = _NONE
    return Tokens(words, (before >> np.uint64(32)).astype(np.uint32), (further >> np.uint64(40)).astype(np.uint32), counts)


class Frequent(NamedTuple):
    """Keys of frequent words, pairs and triples, sorted, with their counts; and the numbers of training tokens and texts."""

    words: np.ndarray
    word_counts: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray
    triples: np.ndarray
    triple_counts: np.ndarray
    tokens: int
    texts: int

    def base(self, counts: np.ndarray) -> np.ndarray:
        """What words add to the numerator by their counts alone."""
        return PRIOR * np.maximum(counts, 1) / (self.tokens + 1)


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each key that is there, else -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], -1)


def _count(docs: DataFrame, candidates: list[np.ndarray] | None) -> list[np.ndarray]:
    """Keys with their counts: those of a task that are frequent there, or the candidates; then the tokens and the texts."""

    def run(batches):
        for batch in (part for whole in batches for part in _slices(whole)):
            tokens = tokens_of(batch)
            out = [(3, 0, len(tokens.words)), (4, 0, batch.num_rows)]
            for kind, all_ in enumerate(tokens.keys()):
                if candidates is None:
                    found, seen = np.unique(all_, return_counts=True)
                    kept = seen >= FREQUENT * len(all_)
                    found, seen = found[kept], seen[kept]
                else:
                    own = candidates[kind]
                    place = _lookup(own, np.arange(len(own)), all_)
                    found, seen = own, np.bincount(place[place >= 0], minlength=len(own))
                out += [(kind, int(h), int(n)) for h, n in zip(found.view(np.int64), seen, strict=True)]
            kinds, hashes, counts = zip(*out, strict=True)
            arrays = [pa.array(kinds, pa.int32()), pa.array(hashes, pa.int64()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=["kind", "hash", "seen"])

    found = docs.select("text").mapInArrow(run, "kind int, hash long, seen long")
    sums = found.groupBy("kind", "hash").agg(F.sum("seen").alias("seen"))
    if candidates is None:
        sums = sums.orderBy(F.desc("seen"), "kind", "hash").limit(int(3 / FREQUENT) + 2)
    rows = [(r.kind, r.hash, r.seen) for r in sums.collect()]
    out = []
    for kind in range(5):
        keys = sorted((h % (1 << 64), n) for k, h, n in rows if k == kind)
        out += [np.array([p[0] for p in keys], np.uint64), np.array([p[1] for p in keys], np.int64)]
    return out


def _frequent(docs: DataFrame) -> Frequent:
    sample = _count(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0), None)
    keys = [np.unique(np.append(sample[0], _END)), sample[2], sample[4]]
    exact = _count(docs.where("learned"), keys)
    counts = [np.maximum(_lookup(*exact[2 * k : 2 * k + 2], own), 0) for k, own in enumerate(keys)]
    counts[2] = np.where(counts[2] >= LEAST_SEEN, counts[2], 0)
    counted = [x for both in zip(keys, counts, strict=True) for x in both]
    return Frequent(*counted, int(exact[7].sum()), int(exact[9].sum()))


def _occurrences(batch: pa.RecordBatch, base: int, frequent: Frequent, blocks: int):
    """The batch's occurrences by block, and a row with what is known of its documents already."""
    tokens = tokens_of(batch)
    rows, count = tokens.rows(), batch.num_rows
    keys = tokens.keys()
    seen = _lookup(frequent.words, frequent.word_counts, keys[0])
    often = seen >= 0
    known = np.bincount(rows[seen > 0], minlength=count)
    plain = np.bincount(rows[often], np.log10(seen[often] + 1), count)
    pair = np.where(often, _lookup(frequent.pairs, frequent.pair_counts, keys[1]), -1)
    triple = np.where(pair >= 0, _lookup(frequent.triples, frequent.triple_counts, keys[2]), -1)
    here = triple >= 0
    part = triple[here] + PAIR * pair[here] + frequent.base(seen[here])
    after = np.where(tokens.words[here] == _END, 1, pair[here] + PAIR * seen[here] + PRIOR)
    model = np.bincount(rows[here], np.log10(part) - np.log10(after), count)
    own = [known, plain, model - np.log10((1 + PAIR) * frequent.texts + PRIOR), tokens.counts]

    # Frequent words are dealt by what stands before them.
    dealt = tokens.before + np.where(pair >= 0, tokens.further, 0)
    place = tokens.words + np.where(often, dealt.astype(np.uint64) % np.uint64(min(blocks, 256)) << np.uint64(56), np.uint64(0))
    learned = np.asarray(batch.column("learned")).astype(np.uint16)
    marks = rows.astype(np.uint16) | (learned << 15)[rows]
    order = np.flatnonzero(~here)
    order = order[np.argsort(place[order], kind="stable")]
    place, words, marks = place[order], tokens.words[order], marks[order]
    before, further = tokens.before[order], tokens.further[order]
    low, high = further.astype(np.uint16), (further >> 16).astype(np.uint8)
    block = ((place >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
    yield base % blocks, base, None, pack(own), batch.column("doc_id"), learned
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if a < b:
            starts = np.flatnonzero(np.append(True, words[a + 1 : b] != words[a : b - 1]))
            sizes = np.diff(np.append(starts, b - a)).astype(np.int32)
            sent = [words[a:b][starts], sizes, before[a:b], low[a:b], high[a:b], marks[a:b]]
            yield int(block[a]), base, pack(sent), None, None, None


def _slices(batch: pa.RecordBatch):
    """Runs of rows that are few enough, and short enough, to count at a time."""
    for first in range(0, batch.num_rows, SLICE_ROWS):
        yield from slabs(batch.slice(first, SLICE_ROWS), "text", SLICE_TEXT_BYTES)


class _Models:
    """The tries of all blocks, as files of a folder that all machines share."""

    def __init__(self, folder: str):
        self.store, self.root = file_store(folder)
        if isinstance(self.store, fs.LocalFileSystem):
            self.store = fs.LocalFileSystem(use_mmap=True)

    def save(self, name: str, content: bytes) -> None:
        """A task that runs again writes the same content once more; readers never see half of it."""
        self.store.create_dir(self.root)
        new = f"{self.root}/{name}-{uuid.uuid4().hex}"
        with self.store.open_output_stream(new) as out:
            out.write(content)
        self.store.move(new, f"{self.root}/{name}")

    def read(self, name: str) -> pa.Buffer | None:
        path = f"{self.root}/{name}"
        if self.store.get_file_info(path).type == fs.FileType.NotFound:
            return None
        with self.store.open_input_file(path) as source:
            return source.read_buffer()


class _Grams(NamedTuple):
    """The distinct words, pairs and triples of a block; a pair names its word and a triple its pair."""

    words: np.ndarray
    pairs: np.ndarray
    triples: np.ndarray

    def of_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        return (self.pairs >> np.uint64(32)).astype(np.int64), self.pairs & np.uint64(0xFFFFFFFF)

    def of_triples(self) -> tuple[np.ndarray, np.ndarray]:
        return (self.triples >> np.uint64(24)).astype(np.int64), self.triples & np.uint64(0xFFFFFF)


def _trie(grams: _Grams, counts: list[np.ndarray], frequent: Frequent) -> bytes:
    """The trie of a block, from how often each of its words, pairs and triples was learned there."""
    one, two, three = counts
    word, before = grams.of_pairs()
    pair, further = grams.of_triples()
    known = _lookup(frequent.words, frequent.word_counts, grams.words)
    one = np.where(known >= 0, known, one)
    everywhere = _lookup(frequent.pairs, frequent.pair_counts, _joined(grams.words[word], before))
    two = np.where((everywhere >= 0) & (known >= 0)[word], everywhere, two)
    lower = PAIR * two + frequent.base(one)[word]
    words, pairs, triples, once = one > 0, two > 1, three >= LEAST_SEEN, two == 1
    word_place, pair_place = np.cumsum(words) - 1, np.cumsum(pairs) - 1
    return NgramTrie.build(
        grams.words[words],
        one[words],
        (word_place[word[pairs]].astype(np.uint64) << np.uint64(32)) | before[pairs],
        [np.log10(lower[pairs]), np.log10(two + PAIR * one[word] + PRIOR)[pairs]],
        (pair_place[pair[triples]].astype(np.uint64) << np.uint64(24)) | further[triples],
        np.log10(three + lower[pair])[triples],
        (word_place[word[once]].astype(np.uint64) << np.uint64(32)) | before[once],
    )


def _look_up(grams: _Grams, trie: NgramTrie | None, frequent: Frequent) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of the words, and by pair and by triple what an occurrence adds to a text's logarithm."""
    word, before = grams.of_pairs()
    pair, further = grams.of_triples()
    one = _lookup(frequent.words, frequent.word_counts, grams.words)
    often = one >= 0
    in_words = trie.words.find(grams.words) if trie else np.full(len(one), -1)
    in_pairs = trie.below(trie.pairs, in_words[word], before) if trie else np.full(len(word), -1)
    in_triples = trie.below(trie.triples, in_pairs[pair], further) if trie else np.full(len(pair), -1)
    if trie:
        one = np.where(often, one, trie.count(in_words))
    one = np.maximum(one, 0)
    # A frequent pair is dealt over blocks, of which some have not learned it.
    two = np.where(often[word], _lookup(frequent.pairs, frequent.pair_counts, _joined(grams.words[word], before)), -1)
    once = trie.below(trie.once, in_words[word], before) >= 0 if trie else False
    two = np.where(two >= 0, two, once)
    lower = np.log10(PAIR * two + frequent.base(one)[word])
    after = np.log10(two + PAIR * one[word] + PRIOR)
    if trie:
        lower, after = trie.value(0, in_pairs, lower), trie.value(1, in_pairs, after)
    after[grams.words[word] == _END] = 0
    value = trie.value(2, in_triples, lower[pair]) if trie else lower[pair]
    return one, after, value


def _answer(table: pa.Table, frequent: Frequent, folder: str, learn: bool) -> pa.Table:
    """Sums over the occurrences of a block, by slice of documents, and the number of words it has learned."""
    own = table.filter(table.column("own").is_valid()).select(["slice", "own", "ids", "learned"])
    own = own.append_column("vocabulary", pa.nulls(len(own), pa.int64()))
    rest = table.filter(table.column("occurrences").is_valid())
    if not len(rest):
        return own
    name, slices = str(table.column("block")[0].as_py()), rest.column("slice").to_pylist()
    parts = [unpack(x) for x in rest.column("occurrences").to_pylist()]
    words, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    word = np.repeat(place, np.concatenate([p[1] for p in parts]))
    before, low, high, marks = (np.concatenate([p[k] for p in parts]) for k in (2, 3, 4, 5))
    row = (marks & (SLICE_ROWS - 1)) + np.repeat(np.arange(len(parts)) * SLICE_ROWS, [len(p[2]) for p in parts])
    count = len(parts)
    del parts, rest, table
    pairs, pair = np.unique((word.astype(np.uint64) << np.uint64(32)) | before, return_inverse=True)
    further = low | (high.astype(np.uint64) << np.uint64(16))
    triples, triple = np.unique((pair.astype(np.uint64) << np.uint64(24)) | further, return_inverse=True)
    del before, low, high, further
    grams, models = _Grams(words, pairs, triples), _Models(folder)
    if learn:
        learned = marks >> 15
        counts = [np.bincount(at, learned, len(x)).astype(np.int64) for at, x in zip((word, pair, triple), grams, strict=True)]
        models.save(name, _trie(grams, counts, frequent))
    stored = models.read(name)
    seen, after, value = _look_up(grams, NgramTrie(stored) if stored else None, frequent)

    values = value[triple] - after[pair]
    rare = _lookup(frequent.words, frequent.word_counts, words) < 0
    docs, at = np.unique(row, return_inverse=True)
    known = np.bincount(at, (rare & (seen > 0))[word], len(docs)).astype(np.int32)
    plain = np.bincount(at, np.where(rare, np.log10(seen + 1), 0)[word], len(docs))
    model = np.bincount(at, values, len(docs)).astype(np.float32)
    out = []
    cuts = np.searchsorted(docs, np.arange(count + 1) * SLICE_ROWS)
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        out.append(pack([(docs[a:b] % SLICE_ROWS).astype(np.uint16), known[a:b], plain[a:b], model[a:b]]))
    nulls = [pa.nulls(count, own.schema.field(c).type) for c in ("ids", "learned")]
    new = [int((rare & (seen > 0)).sum()), *[None] * (count - 1)]
    sums = pa.table([pa.array(slices), pa.array(out, pa.binary()), *nulls, pa.array(new, pa.int64())], own.column_names)
    release_memory()
    return pa.concat_tables([own.cast(sums.schema), sums])


def _add_up(table: pa.Table) -> pa.Table:
    """One row for each document of a slice, and in the first one the words that its blocks have learned."""
    main = table.filter(table.column("ids").is_valid())
    ids = main.column("ids").combine_chunks().flatten()
    learned = np.frombuffer(main.column("learned")[0].as_py(), np.uint16)
    known, plain, model, count = (x.copy() for x in unpack(main.column("own")[0].as_py()))
    for part in table.filter(table.column("ids").is_null()).column("own").to_pylist():
        at, *sums = unpack(part)
        for total, more in zip((known, plain, model), sums, strict=True):
            total[at] += more
    words = np.zeros(len(ids), np.int64)
    words[0] = pc.sum(table.column("vocabulary")).as_py() or 0
    columns = {"doc_id": ids, "learned": learned > 0, "n_tokens": count, "n_known": known, "plain": plain, "model": model}
    return pa.table(columns | {"vocabulary": words})


def _answers(docs: DataFrame, frequent: Frequent, blocks: int, folder: str, learn: bool) -> DataFrame:
    """Send the occurrences of all texts to the tries, and store each document's sum of what comes back."""

    def ask(batches):
        base = task_row_base()
        for batch in batches:
            for part in _slices(batch):
                for block, at, occurrences, own, ids, learned in _occurrences(part, base, frequent, blocks):
                    own_ids = None if ids is None else ids.to_pylist()
                    flags = None if learned is None else learned.tobytes()
                    columns = [[block], [at], [occurrences], [own], [own_ids], [flags]]
                    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                        names=["block", "slice", "occurrences", "own", "ids", "learned"],
                    )
                base += 1

    asked = docs.mapInArrow(
        ask, "block int, slice long, occurrences binary, own binary, ids array<long>, learned binary"
    )
    answers = asked.groupBy("block").applyInArrow(
        lambda table: _answer(table, frequent, folder, learn),
        "slice long, own binary, ids array<long>, learned binary, vocabulary long",
    )
    sums = "doc_id long, learned boolean, n_tokens long, n_known long, plain double, model double, vocabulary long"
    return durable(answers.groupBy("slice").applyInArrow(_add_up, sums))


def _scores(sums: DataFrame, tokens: int, vocabulary: int) -> DataFrame:
    return sums.select(
        "doc_id",
        "learned",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("plain") - F.col("n_tokens") * float(np.log10(tokens + vocabulary + 1))).alias("base_score"),
        F.col("model").alias("score"),
    )


def score(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Scores of ``doc_id`` and ``text``, from a model of those rows whose ``learned`` is true.

    Returns ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens that the
    model has seen), ``train_tokens``, ``base_score`` (log10 probability by
    word counts alone, each plus one) and ``score`` (by the model). The model stays in ``folder``, by default
    one of the run's own.
    """
    folder = folder or new_run_folder(docs.sparkSession, "language-model")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "learned")
    frequent = _frequent(docs)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(64, size // BLOCK_TEXT_BYTES)
    answers = _answers(docs, frequent, blocks, folder, learn=True)
    words = (answers.agg(F.sum("vocabulary")).first()[0] or 0) + int((frequent.word_counts > 0).sum())
    _Models(folder).save("frequent", pack([*frequent[:6], np.array([*frequent[6:], words, blocks])]))
    return _scores(answers, frequent.tokens, words)


def score_with(docs: DataFrame, folder: str) -> DataFrame:
    """Scores of ``doc_id`` and ``text`` by the model that :func:`score` has left in ``folder``; nothing is counted again."""
    *keys, totals = unpack(_Models(folder).read("frequent"))
    tokens, texts, words, blocks = totals.tolist()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.lit(False).alias("learned"))
    answers = _answers(docs, Frequent(*keys, tokens, texts), blocks, folder, learn=False)
    return _scores(answers, tokens, words).drop("learned")


def likelihood_report(spark, folder: str) -> DataFrame:
    """Log probabilities of every document, by a model of six sevenths of them."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    docs = read_corpus(spark, folder, "documents")
    scored = score(docs.withColumn("learned", F.coalesce(fold != HELD_OUT_FOLD, F.lit(True))))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), *scored.columns[2:])
