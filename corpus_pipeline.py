"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes the Spark session, the documents that the stage before it left, and
the folder of the tables that go with them (``labels`` and ``benchmark``). All but
the last return documents with the columns they had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entityforge.llm import decontamination, jaccard_join, packing, secret_scan, toxicity
from entityforge.llm.texts import read_corpus
from entityforge.sources.tables import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, read_corpus(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.keep_one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return decontamination.remove_passages(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials that look live."""
    return secret_scan.redact_live(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the tokenised documents to sequences of fixed length."""
    return packing.pack(docs, packing.word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", remove_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored before the next reads it."""
    folder = new_run_folder(spark, "corpus-pipeline")
    docs = read_corpus(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
