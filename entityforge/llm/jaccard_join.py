"""Group documents whose sets of word n-grams overlap, with no link lost.

Two documents link when their n-gram sets have a Jaccard similarity of at
least ``percent`` hundredths. The steps:

1. Count in how many documents each n-gram occurs, one or more. A document
   can only link if at least ``percent`` hundredths of its n-grams occur
   elsewhere, which few documents reach. The n-grams go to the tasks in packed
   blocks; one that repeats within a batch goes there once for the batch.
2. Order the n-grams of the remaining documents by frequency. Similar sets
   share one of their rarest ``n - ceil(percent * n / 100) + 1`` n-grams,
   so documents that share none of these never meet.
3. Store the sets of documents that may meet in a prefix tree and search it
   for each set. A large group is split into blocks, and every pair of blocks
   is a task of its own. A task returns links that join its documents, not
   all similar pairs.
4. Before that, the documents of a large group are compared with a few of them, the
   pivots. Those that these links join need no comparison with each other, so only
   the rest of the group meets everyone. A large group of near copies has hardly any rest.

Equal sets count as one document throughout. N-grams are compared by 64-bit
hashes. A document of fewer words than an n-gram has its whole sequence as
its only n-gram. Null texts and texts without words have no n-grams and link
with nothing. Rows that repeat a ``doc_id`` each get their own result row.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from entityforge.llm.components import components
from entityforge.llm.set_trie import SetTrie
from entityforge.llm.texts import durable, likely_in, map_texts, mixed, ngram_hashes, read_corpus, release_memory, slabs, split_words

WIDTH = 5
PERCENT = 75
#: Text that a block of n-gram counts covers on average.
BLOCK_TEXT_BYTES = 32 << 20
#: Text whose n-grams a task holds at a time.
BATCH_TEXT_BYTES = 6 << 20
#: Documents in a block of a large group, and their n-grams.
GROUP_BLOCK = 500
GROUP_BLOCK_GRAMS = 200_000
#: Documents of a large group that all others are compared with first, about.
PIVOTS = 8
#: Tasks that share the documents of one group when these are joined by group.
GROUP_PARTS = 16

_REQUESTS = "block int, keys binary, sizes binary, marks binary, own binary"
_REPLIES = "key binary, doc_id long, n_shingles long, n_shared long"


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of every text, in order of text and value, and their number by text."""
    words = split_words(texts)
    grams = ngram_hashes(words.hashes, width)
    ends = np.cumsum(words.counts)
    rows = words.rows()
    whole = np.arange(len(grams)) + width <= ends[rows[: len(grams)]] if len(grams) else np.zeros(0, bool)
    few = np.flatnonzero((words.counts > 0) & (words.counts < width))
    short = np.array(
        [ngram_hashes(words.hashes[ends[r] - words.counts[r] : ends[r]], words.counts[r])[0] for r in few], np.uint64
    )
    values = np.concatenate([grams[whole], mixed(short + words.counts[few].astype(np.uint64))])
    owner = np.concatenate([rows[: len(grams)][whole], few])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.bincount(owner[new], minlength=len(words.counts))


def _key(values: np.ndarray) -> bytes:
    """16 bytes that stand for an n-gram set; the last is never 0, which numpy would strip."""
    return hashlib.blake2b(values.tobytes(), digest_size=15).digest() + b"\1"


def _requests(batch: pa.RecordBatch, width: int, blocks: int) -> pa.RecordBatch:
    """The batch's n-grams by block; the first row also holds its documents with what is known of them here."""
    parts = [shingle_sets(part.column("text"), width) for part in slabs(batch, "text")]
    values, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    rows = np.repeat(np.arange(len(counts)), counts)
    keys = np.array([_key(v) for v in np.split(values, np.cumsum(counts)[:-1])], "S16")
    order = np.argsort(values, kind="stable")
    values, rows = values[order], rows[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    alone = new & np.append(new[1:], True)
    shared = np.bincount(rows[~alone], minlength=len(counts))
    # An n-gram of several documents here needs no answer; it is sent once, for row -1.
    rows[~alone] = -1
    values, rows = values[new], rows[new]
    block = ((values >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)
    order = np.lexsort((rows, block))
    values, rows, block = values[order].astype(np.uint32), rows[order], block[order]
    ids = batch.column("doc_id")
    own = pa.table({"key": pa.array(keys.tolist(), pa.binary()), "doc_id": ids, "n": counts, "shared": shared})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, own.schema) as writer:
        writer.write_table(own)
    home = int.from_bytes(_key(np.asarray(counts)), "little") % blocks
    made = [(home, b"", b"", b"", sink.getvalue().to_pybytes())]
    cuts = np.flatnonzero(np.diff(block)) + 1
    for r, v, b in zip(np.split(rows, cuts), np.split(values, cuts), np.split(block, cuts), strict=True):
        if len(r):
            who, sizes = np.unique(r, return_counts=True)
            names = np.where(who < 0, b"", keys[who])
            made.append((int(b[0]), names.astype("S16").tobytes(), sizes.astype(np.int32).tobytes(), v.tobytes(), None))
    kinds = [pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(zip(*made, strict=True), kinds, strict=True)],
        names=["block", "keys", "sizes", "marks", "own"],
    )


def _replies(table: pa.Table) -> pa.Table:
    """How many n-grams of each set in this block occur in more than one document."""
    out = []
    for own in table.column("own").drop_null().to_pylist():
        read = pa.ipc.open_stream(own).read_all()
        out.append(read.rename_columns(["key", "doc_id", "n_shingles", "n_shared"]))
    join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    keys, marks = join("keys", "S16"), join("marks", np.uint32)
    owner = np.repeat(np.arange(len(keys)), join("sizes", np.int32))
    if len(marks):
        keys, place = np.unique(keys, return_inverse=True)
        owner = place[owner]
        _, which, seen = np.unique(marks, return_inverse=True, return_counts=True)
        several = keys[owner] == b""  # sent once for several documents of a batch
        elsewhere = seen > 1
        elsewhere[which[several]] = True
        counts = np.bincount(owner[elsewhere[which] & ~several], minlength=len(keys))
        some = np.flatnonzero(counts)
        out.append(
            pa.table(
                {
                    "key": pa.array(keys[some].tolist(), pa.binary()),
                    "doc_id": pa.nulls(len(some), pa.int64()),
                    "n_shingles": pa.nulls(len(some), pa.int64()),
                    "n_shared": counts[some],
                }
            )
        )
        del keys, marks, owner, place, which, seen, several, elsewhere
    release_memory()
    return pa.concat_tables(out)


def _occurring_elsewhere(docs: DataFrame, width: int) -> DataFrame:
    """Rows that add up, by set, to its size and the n-grams it shares; those with a size are the documents."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(64, size // BLOCK_TEXT_BYTES)

    def ask(batches):
        for batch in batches:
            for part in slabs(batch, "text", BATCH_TEXT_BYTES):
                yield _requests(part, width, blocks)
        release_memory()

    return docs.mapInArrow(ask, _REQUESTS).groupBy("block").applyInArrow(_replies, _REPLIES)


def _may_meet(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of the documents that share one of their rarest n-grams with another."""
    grams = sets.select("rep", "size", F.explode("grams").alias("gram"))
    seen = grams.groupBy("gram").agg(F.count("*").alias("seen")).where("seen > 1")
    common = grams.join(seen, "gram")
    own = Window.partitionBy("rep")
    first = F.expr(f"size - cast(ceil(size * {percent} / 100) as int) + 1")
    place = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("seen", "gram"))
    rare = durable(common.withColumn("place", place).where(F.col("place") <= first).select("gram", "rep"))
    smallest = rare.groupBy("gram").agg(F.min("rep").alias("smallest"))
    return components(rare.join(smallest, "gram").select("rep", "smallest"))


def _spanning_links(percent: int):
    """A function that finds links enough to join all similar documents of a task."""

    def link(table: pa.Table) -> pa.Table:
        reps, sides = table.column("rep").to_numpy(), table.column("side").to_numpy()
        grams = table.column("grams").combine_chunks()
        sets = np.split(grams.flatten().to_numpy(), np.asarray(grams.offsets)[1:-1] - grams.offsets[0].as_py())
        stored = np.flatnonzero(sides == sides.min())
        probes = np.flatnonzero(sides == sides.max())
        one, two = table.column("first")[0].as_py(), table.column("second")[0].as_py()
        found: list[tuple[int, int]] = []
        if one == two or len(stored) < len(sides):
            trie, root = SetTrie([sets[i] for i in stored], percent), np.arange(len(reps))
            for probe in probes.tolist():
                for other in stored[trie.similar(sets[probe])].tolist():
                    if root[other] != root[probe]:
                        found.append((reps[probe], reps[other]))
                        root[root == root[other]] = root[probe]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return link


def _blocks(documents: str, grams: str) -> Column:
    """Into how many blocks so many documents with so many n-grams are divided; none for none."""
    blocks = F.ceil(F.greatest((F.expr(documents) + 1) / GROUP_BLOCK, F.expr(grams) / GROUP_BLOCK_GRAMS))
    return F.when(F.expr(documents) > 0, blocks).otherwise(0).cast("int")


def _with_group(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Each document with what ``groups`` holds of its group; the documents of a large group go to several tasks."""
    copies = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(GROUP_PARTS - 1))))
    parted = documents.withColumn("part", F.pmod(F.xxhash64("rep", F.lit(2)), F.lit(GROUP_PARTS)).cast("int"))
    return parted.join(copies, ["component", "part"]).drop("part")


def _pivot_links(sets: DataFrame, large: DataFrame, percent: int) -> DataFrame:
    """Links between the documents of large groups and the pivots of their group.

    The pivots are copied to every block, so a group of any size is spread over many tasks.
    """
    members = large.withColumn("side", F.expr("cast(pmod(xxhash64(rep), blocks) as int)")).join(sets, "rep")
    is_pivot = F.expr(f"pmod(xxhash64(rep, 1), greatest(1, members div {PIVOTS})) = 0")
    pivots = large.where(is_pivot).join(sets, "rep").select(
        "component",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("side"),
        F.col("rep").alias("pivot"),
        F.col("size").alias("pivot_size"),
        F.col("grams").alias("pivot_grams"),
    )
    # Sets whose sizes differ too much are never similar, so most pairs need no look at the n-grams.
    near = f"100 * least(size, pivot_size) >= {percent} * greatest(size, pivot_size)"
    shared = "size(array_intersect(grams, pivot_grams))"
    similar = f"if(rep != pivot and {near}, (100 + {percent}) * {shared} >= {percent} * (size + pivot_size), false)"
    return members.join(pivots, ["component", "side"]).where(similar).select(F.col("rep").alias("a"), F.col("pivot").alias("b"))


def _sides(placed: DataFrame, joined: DataFrame) -> DataFrame:
    """The block (``side``) of every document, and with how many blocks, from 0 on, it is compared.

    In each group the largest class of documents that are ``joined`` already comes last; its
    blocks are compared with those of the others only.
    """
    classes = placed.join(joined.toDF("rep", "class"), "rep", "left").withColumn("class", F.coalesce("class", "rep"))
    counts = classes.groupBy("component", "class").agg(F.count("*").alias("count"), F.sum("size").alias("size"))
    groups = counts.groupBy("component").agg(
        F.max(F.expr("if(count > 1, struct(count, class, size), struct(0L as count, null as class, 0L as size))")).alias("settled"),
        F.sum("count").alias("count"),
        F.sum("size").alias("size"),
    )
    groups = groups.select(
        "component",
        "settled.class",
        _blocks("count - settled.count", "size - settled.size").alias("open"),
        _blocks("settled.count", "settled.size").alias("closed"),
    ).withColumnRenamed("class", "settled")
    return _with_group(classes, groups).select(
        "component",
        "rep",
        F.expr("cast(if(class <=> settled, open + pmod(xxhash64(rep), closed), pmod(xxhash64(rep), open)) as int)").alias("side"),
        F.expr("if(class <=> settled, open, open + closed)").alias("partners"),
    )


def similar_groups(docs: DataFrame, *, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, of every document."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    facts = durable(_occurring_elsewhere(docs, width))
    sums = facts.groupBy("key").agg(
        F.min("doc_id").alias("rep"), F.sum("n_shingles").alias("n"), F.sum("n_shared").alias("shared")
    )
    likely = durable(sums.where(f"n > 0 and rep is not null and 100 * shared >= {percent} * n").select("key", "rep"))

    def measure(texts):
        values, counts = shingle_sets(texts, width)
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        keys = [_key(v) for v in np.split(values, offsets[1:-1])]
        return [keys, pa.ListArray.from_arrays(offsets, values.view(np.int64))]

    fields = [StructField("own_key", BinaryType()), StructField("grams", ArrayType(LongType()))]
    wanted = likely.withColumnRenamed("rep", "doc_id")
    full = likely_in(docs, wanted, "doc_id").join(wanted, "doc_id")
    sets = map_texts(full, "text", fields, lambda: measure).where("key = own_key")
    sets = durable(sets.select(F.col("doc_id").alias("rep"), F.size("grams").alias("size"), "grams"))

    groups = _may_meet(sets, percent)
    placed = sets.join(groups, sets.rep == groups.node, "left").select("rep", "size", F.coalesce("component", "rep").alias("component"))
    sizes = placed.groupBy("component").agg(F.count("*").alias("members"), F.sum("size").alias("grams")).where("members > 1")
    sizes = sizes.select("component", "members", _blocks("members", "grams").alias("blocks"))
    placed = durable(_with_group(placed, sizes))
    to_pivots = durable(_pivot_links(sets, placed.where("blocks > 1").drop("size"), percent))
    sides = _sides(placed.select("rep", "size", "component"), components(to_pivots))
    other = F.explode(F.expr("if(partners > 0, sequence(0, partners - 1), null)"))
    tasks = sides.withColumn("other", other).join(sets.drop("size"), "rep").select(
        "component",
        F.least("side", "other").alias("first"),
        F.greatest("side", "other").alias("second"),
        "side",
        "rep",
        "grams",
    )
    links = tasks.groupBy("component", "first", "second").applyInArrow(_spanning_links(percent), "a long, b long")
    links = links.union(to_pivots)
    linked = components(links)
    labels = likely.join(linked, likely.rep == linked.node, "left")
    labels = labels.select("key", F.coalesce("component", "rep").alias("component"))
    return (
        facts.where("n_shingles is not null")
        .join(labels, "key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that link to one of a smaller id; rows without an id stay.

    Rows that repeat a kept id all stay.
    """
    groups = similar_groups(docs)
    dropped = groups.where("component_id < doc_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, F.col("doc_id") == F.col("dropped_id"), "left_anti")


def similarity_report(spark, folder: str) -> DataFrame:
    """The group of every document by shared five-word sequences."""
    return similar_groups(read_corpus(spark, folder, "documents"))
