"""Work over whole texts in Arrow batches: row-wise mapping, words and n-gram hashes.

Texts are handled as UTF-8 bytes. A batch is cut into slabs of about one
megabyte, so memory follows the slab size, or the longest single text where
that is longer. Hashes are 64 bits wide and equal in every process.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from entityforge.sources.tables import output_root

SLAB_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0x5851F42D4C957F2D


def folded_bytes(word_bytes: list[int]) -> np.ndarray:
    """Byte table: 0 for bytes outside words, else the byte with A-Z lower-cased."""
    table = np.zeros(256, np.uint8)
    table[word_bytes] = word_bytes
    table[65:91] = np.where(table[65:91] > 0, np.arange(97, 123), 0)
    return table


#: Words are runs of anything but ASCII white space.
UNSPACED = folded_bytes([b for b in range(256) if b != 32 and not 9 <= b <= 13])
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = folded_bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])


class Words(NamedTuple):
    """The words of a slab of texts, in order."""

    hashes: np.ndarray  #: uint64 per word, of its lower-cased bytes
    counts: np.ndarray  #: words of each text
    start: np.ndarray  #: first byte of each word in ``data``
    end: np.ndarray  #: byte after each word
    data: np.ndarray  #: all texts, one after the other
    offsets: np.ndarray  #: where each text begins in ``data``, and the end

    def rows(self) -> np.ndarray:
        """The text's index of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the offsets between them; a null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole width."""
    values = values ^ (values >> np.uint64(32))
    values *= _ODD
    values ^= values >> np.uint64(29)
    return values


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    have = _powers.get(0)
    if have is None or len(have[0]) < size:
        ramp = np.full(max(size, SLAB_BYTES), _STEP, np.uint64)
        back = np.full(len(ramp), pow(_STEP, -1, 1 << 64), np.uint64)
        ramp[0] = back[0] = 1
        have = np.cumprod(ramp), np.cumprod(back)
        if size <= 2 * SLAB_BYTES:
            _powers[0] = have
    return have


def range_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each non-empty range of ``codes``, whatever its place."""
    up, down = _power_tables(len(codes))
    terms = codes * up[: len(codes)]
    sums = np.cumsum(terms)
    return mixed((sums[end - 1] - sums[start] + terms[start]) * down[start])


def split_words(texts: pa.Array, folded: np.ndarray = UNSPACED, apart: bytes = b"") -> Words:
    """The words of every text; a byte of ``apart`` after a letter from a to z begins a new word."""
    data, offsets = text_bytes(texts)
    inside = folded[data] > 0
    cuts = offsets[offsets < len(data)]
    before, after = np.zeros((2, len(data)), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    if apart:
        low = folded[data]
        parts = np.flatnonzero(np.isin(low[1:], np.frombuffer(apart, np.uint8)) & (low[:-1] >= 97) & (low[:-1] <= 122))
        before[parts + 1] = after[parts] = False
    before[cuts] = False
    after[cuts[cuts > 0] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    hashes = range_hashes(_BYTE_CODES[folded[data]], start, end) if len(start) else np.zeros(0, np.uint64)
    return Words(hashes, np.diff(np.searchsorted(start, offsets)), start, end, data, offsets)


def stem_hashes(words: Words, folded: np.ndarray, size: int) -> np.ndarray:
    """Hash of each word's first ``size`` bytes, or of all where it has fewer."""
    if not len(words.start):
        return words.hashes
    return range_hashes(_BYTE_CODES[folded[words.data]], words.start, np.minimum(words.end, words.start + size))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring values."""
    count = max(0, len(hashes) - size + 1)
    out = hashes[:count].copy()
    for k in range(1, size):
        out *= _ODD
        out += hashes[k : count + k]
    return mixed(out)


def slabs(batch: pa.RecordBatch, text: str, limit: int = SLAB_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text, one row at least."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), np.int64)
    place = np.cumsum(sizes) - sizes
    first = 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(place, place[first] + limit)))
        yield batch.slice(first, last - first)
        first = last


def release_memory() -> None:
    """Give back memory that a finished task has freed; its Python process stays and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def map_texts(
    frame: DataFrame,
    text: str,
    fields: list[StructField],
    prepare: Callable[[], Callable[[pa.Array], list]],
) -> DataFrame:
    """Add ``fields`` computed from the column ``text``, which is dropped.

    ``prepare`` runs once per task and returns the function that turns a slab
    of texts into one array per field.
    """
    kept = [f for f in frame.schema.fields if f.name != text]
    schema = StructType(kept + fields)

    def run(batches):
        compute = prepare()
        for batch in batches:
            for part in slabs(batch, text):
                made = [a if isinstance(a, pa.Array) else pa.array(a) for a in compute(part.column(text))]
                old = [part.column(f.name) for f in kept]
                yield pa.RecordBatch.from_arrays(old + made, names=[f.name for f in schema.fields])
        del compute
        release_memory()

    return frame.mapInArrow(run, schema)


def text_function(kind: str, prepare: Callable[[], Callable[..., pa.Array]]) -> Callable[..., Column]:
    """A function of a column of texts, and of further columns if it takes them; only its result comes back.

    ``prepare`` runs once per task and returns the function for a slab of texts.
    """

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        compute = prepare()
        for columns in batches:
            columns = list(columns) if isinstance(columns, tuple) else [columns]
            batch = pa.RecordBatch.from_arrays(columns, names=[str(k) for k in range(len(columns))])
            yield pa.concat_arrays([compute(*part.columns) for part in slabs(batch, "0")] or [compute(*columns)])
        del compute
        release_memory()

    return F.arrow_udf(run, kind)


def with_text(rows: DataFrame, text: str) -> DataFrame:
    """Unpack the documents in ``row``, with ``text`` in place of a text that changed."""
    changed = F.col(text) != F.col("row.text")
    own = rows.schema["row"].dataType
    new = {"text": F.when(changed, F.col(text)).otherwise(F.col("row.text"))}
    if "n_chars" in own.names:
        kind = own["n_chars"].dataType
        new["n_chars"] = F.when(changed, F.length(text).cast(kind)).otherwise(F.col("row.n_chars"))
    return rows.select(*(new.get(f, F.col("row").getField(f)).alias(f) for f in own.names))


def task_row_base() -> int:
    """A number that no other task of the stage shares in its upper bits."""
    return TaskContext.get().partitionId() << 33


def durable(frame: DataFrame) -> DataFrame:
    """Store a table in the shared checkpoint folder, which cuts its lineage."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        root = output_root(frame.sparkSession)
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
    return frame.checkpoint()


#: Bits of the filter below; 8 MB when all its parts are there.
FILTER_BITS = 1 << 26


def mark_likely(frame: DataFrame, value: Column, wanted: DataFrame, key: str) -> DataFrame:
    """Each row of ``frame`` as ``row``, with ``likely``: whether ``value`` may be one of the keys in ``wanted``.

    The keys' hashes are bits of a bitmap of bounded size, which is broadcast, so ``frame`` isn't
    shuffled. The more keys there are, the more other rows are marked; none that is wanted is missed.
    """
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    split = lambda column: (F.bitmap_bucket_number(column).alias("part"), F.bitmap_bit_position(column).alias("bit"))
    marks = wanted.select(*split(place(F.col(key)))).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.expr("cast(conv(hex(substring(bits, cast(bit div 8 as int) + 1, 1)), 16, 10) as int)")
    held = F.coalesce(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1, F.lit(False))
    rows = frame.select(F.struct("*").alias("row"), *split(place(value)))
    return rows.join(F.broadcast(marks), "part", "left").select("row", held.alias("likely"))


def likely_in(frame: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Rows of ``frame`` whose ``key`` is in ``wanted``, and a few others, found without a shuffle of ``frame``."""
    return mark_likely(frame, F.col(key), wanted, key).where("likely").select("row.*")


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
