"""Nearest neighbours of many queries by graph search in every shard of a vector table.

Vectors are dealt to shards of bounded size by a hash of their ids, so copies of
one vector spread over all shards. Within a shard, equal vectors are one node of
the graph and share their ids. Each block of queries searches every shard, and the
best of all shards are merged. Distances of the results are exact.

Vectors that are null, all zero, or hold null or non-finite components take no
part, nor do rows without an id. Vectors are only compared with those of the
same length. Of rows that repeat an id, the one with the smallest vector counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entityforge.llm.ngram_trie import pack, unpack
from entityforge.llm.texts import durable, read_corpus
from entityforge.llm.vector_graph import VectorGraph

SHARD_ROWS = 8192
#: Queries that read a shard's graph together, and those of them that search it at a time.
QUERY_BLOCK_ROWS = 16384
SEARCH_ROWS = 1024
NEIGHBOURS = 10
BEAM = 128


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _index(table: pa.Table) -> pa.Table:
    """A shard's graph over its distinct vectors, with the ids of each."""
    order = np.argsort(table.column("vec_id").to_numpy(), kind="stable")
    ids, vectors = table.column("vec_id").to_numpy()[order], _matrix(table.column("embedding"))[order]
    distinct, place = np.unique(vectors, axis=0, return_inverse=True)
    by_vector = np.argsort(place, kind="stable")
    ends = np.cumsum(np.bincount(place))
    graph = VectorGraph(distinct)
    content = pack([ids[by_vector], ends, distinct.ravel(), graph.links.astype(np.int32).ravel()])
    return table.slice(0, 1).select(["size", "shard"]).append_column("graph", pa.array([content], pa.binary()))


def _search(count: int, beam: int):
    def search(key, index: pa.Table, queries: pa.Table) -> pa.Table:
        asked, points = queries.column("query_id").to_numpy(), _matrix(queries.column("point")) if len(queries) else None
        found_ids, found_queries, found_scores = [], [], []
        if len(queries) and len(index):
            ids, ends, vectors, links = unpack(index.column("graph")[0].as_py())
            vectors = vectors.reshape(len(ends), -1)
            graph = VectorGraph(vectors, links.reshape(len(ends), -1))
            near = np.vstack([graph.search(points[at : at + SEARCH_ROWS], beam)[0] for at in range(0, len(points), SEARCH_ROWS)])
            for query, point, places in zip(asked, points.astype(np.float64), near, strict=True):
                places = places[places >= 0]
                scores = np.sqrt(((vectors[places].astype(np.float64) - point) ** 2).sum(axis=1))
                # One more than asked for, as the query itself may be among them.
                own = [ids[ends[p - 1] if p else 0 : ends[p]][: count + 1] for p in places]
                scores = np.repeat(scores, [len(x) for x in own])
                own = np.concatenate(own)
                scores, own = scores[own != query], own[own != query]
                best = np.lexsort((own, scores))[:count]
                found_ids.append(own[best])
                found_scores.append(scores[best])
                found_queries.append(np.full(len(best), query))
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
        return pa.table(
            {
                "query_id": join(found_queries, np.int64),
                "vec_id": join(found_ids, np.int64),
                "score": join(found_scores, np.float64),
            }
        )

    return search


def nearest(vectors: DataFrame, is_query: Column, *, count: int = NEIGHBOURS, beam: int = BEAM) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (Euclidean distance) of each query's nearest vectors.

    ``vectors`` has ``vec_id`` and ``embedding``. Queries are those of its rows
    for which ``is_query`` holds, and no query finds itself.
    """
    usable = F.expr("forall(embedding, x -> x is not null and abs(x) < double('inf')) and exists(embedding, x -> x != 0)")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>"), is_query.alias("asked"))
    rows = rows.where(usable & F.col("vec_id").isNotNull()).groupBy("vec_id", "asked").agg(F.min("embedding").alias("embedding"))
    rows = durable(rows.withColumn("size", F.size("embedding")))
    total, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    shards, blocks = -(-total // SHARD_ROWS) or 1, -(-asked // QUERY_BLOCK_ROWS) or 1

    placed = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    index = durable(placed.drop("asked").groupBy("size", "shard").applyInArrow(_index, "size int, shard int, graph binary"))
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = rows.where("asked").select(
        "size",
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
        F.col("vec_id").alias("query_id"),
        F.col("embedding").alias("point"),
    )
    by = ["size", "shard", "block"]
    found = index.groupBy(by).cogroup(queries.groupBy(by)).applyInArrow(
        _search(count, beam), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest(read_corpus(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
