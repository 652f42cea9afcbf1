"""The corpus pipeline over a small made-up corpus whose outcome is known, stage by stage."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif(not Path(os.environ.get("TOKENIZER_DIR", "missing")).is_dir(), reason="TOKENIZER_DIR names no folder")

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, row string"
SECRET = "password = hunter2hunter2"  # made up for this test


def write_tables(spark, folder, docs, labels, items):
    rows = [(k, text, "en", f"s{(k or 0) % 3}", len(text or ""), "extra") for k, text in docs]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    source = random.Random(8)
    prose = lambda size: [f"word{source.randrange(3000)}" for _ in range(size)]
    toxic = {k: " ".join([*prose(30), *["vileword", "nastyword"] * 4]) for k in range(1000, 1200)}
    clean = {k: " ".join(prose(60)) for k in range(2000, 2200)}
    passage = " ".join(prose(14))
    base = prose(100)
    near = [" ".join(base), " ".join([*base[:-1], "changed"]), " ".join(base)]
    special = {3: near[0], 4: near[1], 5: near[2], 6: f"{' '.join(prose(40))} {passage} end", 7: f"{' '.join(prose(40))} {SECRET}", 8: None, 9: ""}
    docs = {**toxic, **clean, **special}
    write_tables(spark, tmp_path, [*docs.items(), (None, "no id here")], [(k, int(k in toxic), 1) for k in [*toxic, *clean]], [("q1", passage)])

    frame, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    columns = frame.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, frame, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        frame = spark.read.parquet(f"{tmp_path}/{number}")
        assert frame.columns == columns
        left.append({row.doc_id: row.text for row in frame.collect()})
    assert not set(left[0]) & set(toxic) and set(left[0]) == {*clean, *special, None}
    assert set(left[0]) - set(left[1]) == {4, 5}
    assert set(left[2]) == set(left[1]) and left[2][6] == special[6].replace(passage, "")
    assert left[3][7] == special[7].replace(SECRET, "[secret]")
    unchanged = set(left[3]) - {6, 7, None}
    assert all(left[3][k] == docs[k] for k in unchanged)

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == set(left[3])


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
