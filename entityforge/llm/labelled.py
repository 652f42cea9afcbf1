"""Labelled documents for training, and models trained from them in one task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityforge.llm.texts import release_memory

#: Labelled rows that a classifier learns from at most, taken in the order of a hash of their ids.
MAX_TRAINING_ROWS = 8192
FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for tests: one id in five, by checksum; a missing id isn't."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    fit: Callable[[pa.Array, np.ndarray], list[np.ndarray]],
    max_rows: int = MAX_TRAINING_ROWS,
) -> list[np.ndarray]:
    """The arrays that ``fit`` returns for texts and 0/1 labels outside the held-out fold.

    Rows without an id or a label of 0 or 1 are ignored; the larger of several
    labels of a document counts. The sample is bounded by ``max_rows``, so its
    ids can be broadcast and its texts fit into one task.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.max(label).alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label")

    def run(batches):
        batches = list(batches)
        table = pa.Table.from_batches(batches) if batches else pa.table({"doc_id": [], "text": [], "label": []})
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        order = np.random.default_rng(0).permutation(table.num_rows)
        table = table.take(order)
        texts = table.column("text").cast(pa.string()).combine_chunks()
        model = fit(texts, table.column("label").to_numpy().astype(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(model)), pa.int32()), pa.array([m.tobytes() for m in model], pa.binary())],
            names=["place", "content"],
        )
        del batches, table, texts, order
        release_memory()

    made = rows.repartition(1).mapInArrow(run, "place int, content binary").collect()
    if not made:  # Spark leaves out a step that has no rows
        return [m.tobytes() for m in fit(pa.array([], pa.string()), np.zeros(0, np.int64))]
    return [row.content for row in sorted(made)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
