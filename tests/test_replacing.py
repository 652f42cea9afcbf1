"""Entities that replace those of an earlier run, whatever stops a run. All rows are made up."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from entityforge.errors import DefinitionError
from entityforge.functions.registry import default_registry
from entityforge.jobs import elections, records
from entityforge.plans.build import EntityBuilder
from entityforge.plans.definition import Attribute, EntityDef, Source
from entityforge.plans.publish import Publication, _FileSystem, restore

A, B = (EntityDef(name, (Attribute("id", "identity", (Source("t", ("id",)),)),), unique_output="id") for name in "ab")


def build(spark, folder, ids, entities=(A, B)):
    return EntityBuilder(spark, {"t": spark.createDataFrame([(i,) for i in ids], "id long")}).write(entities, str(folder))


def published(spark, folder):
    names = sorted(p.name for p in Path(folder).iterdir() if not p.name.startswith("_"))
    return {n: sorted(r.id for r in spark.read.format("org.apache.spark.sql.avro.AvroFileFormat").load(f"{folder}/{n}").collect()) for n in names}


def test_a_rerun_replaces_the_folders_whole(spark, tmp_path):
    build(spark, tmp_path, [1, 2, 3])
    build(spark, tmp_path, [4])
    assert published(spark, tmp_path) == {"a_results": [4], "b_results": [4]}
    build(spark, tmp_path, [5], [B])
    assert published(spark, tmp_path) == {"a_results": [4], "b_results": [5]}


@pytest.mark.parametrize("stopped_at", range(1, 7))
def test_the_next_run_finishes_a_publication_that_stopped(spark, tmp_path, monkeypatch, stopped_at):
    build(spark, tmp_path, [1])
    moves, move = [], _FileSystem.move

    def failing(self, source, target):
        moves.append(target)
        if len(moves) == stopped_at:
            raise KeyboardInterrupt
        move(self, source, target)

    monkeypatch.setattr(_FileSystem, "move", failing)
    if stopped_at < 6:  # one move decides, and two for each folder publish it
        with pytest.raises(KeyboardInterrupt):
            build(spark, tmp_path, [2])
    else:
        build(spark, tmp_path, [2])
    monkeypatch.setattr(_FileSystem, "move", move)
    with Publication(spark, str(tmp_path)):
        pass
    now = [1] if stopped_at == 1 else [2]
    assert published(spark, tmp_path) == {"a_results": now, "b_results": now}
    build(spark, tmp_path, [3])
    assert published(spark, tmp_path) == {"a_results": [3], "b_results": [3]}


def test_the_last_replacement_can_be_taken_back(spark, tmp_path):
    build(spark, tmp_path, [1])
    with pytest.raises(DefinitionError, match="has been replaced"):
        restore(spark, str(tmp_path))
    build(spark, tmp_path, [2])
    build(spark, tmp_path, [3])
    assert restore(spark, str(tmp_path)) == ["a_results", "b_results"]
    assert published(spark, tmp_path) == {"a_results": [2], "b_results": [2]}
    restore(spark, str(tmp_path))
    assert published(spark, tmp_path) == {"a_results": [3], "b_results": [3]}
    build(spark, tmp_path, [4], [B])
    assert restore(spark, str(tmp_path)) == ["b_results"]
    assert published(spark, tmp_path) == {"a_results": [3], "b_results": [3]}


@pytest.mark.parametrize("stopped_at", range(1, 6))
def test_the_next_run_finishes_a_restoration_that_stopped(spark, tmp_path, monkeypatch, stopped_at):
    build(spark, tmp_path, [1])
    build(spark, tmp_path, [2])
    moves, move = [], _FileSystem.move

    def failing(self, source, target):
        moves.append(target)
        if len(moves) == stopped_at:
            raise KeyboardInterrupt
        move(self, source, target)

    monkeypatch.setattr(_FileSystem, "move", failing)
    with pytest.raises(KeyboardInterrupt):
        restore(spark, str(tmp_path))
    monkeypatch.setattr(_FileSystem, "move", move)
    with Publication(spark, str(tmp_path)):
        pass
    now = [2] if stopped_at == 1 else [1]
    assert published(spark, tmp_path) == {"a_results": now, "b_results": now}


def test_a_failed_run_changes_nothing(spark, tmp_path):
    build(spark, tmp_path, [1])
    for ids in ([2, 2], [None]):
        with pytest.raises(PySparkException):
            build(spark, tmp_path, ids)
    assert published(spark, tmp_path) == {"a_results": [1], "b_results": [1]}
    assert not any((tmp_path / "_staging").iterdir())


def test_types_of_all_entities_are_checked_before_the_first_write(spark, tmp_path):
    registry = default_registry()
    registry.register("days", lambda value: value["days"])
    tables = {"t": spark.createDataFrame([(1,)], "id long")}
    faulty = EntityDef("late", (Attribute("x", "days", (Source("a", ("id",)),)),))
    with pytest.raises(DefinitionError, match="entity late"):
        EntityBuilder(spark, tables, registry).write([A, faulty], str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_weak_surrogates_fail_and_only_ids_are_shuffled_for_the_check(spark, tmp_path, data_dir, monkeypatch):
    registry = default_registry()
    registry.register("hash", lambda *values: values[0] * 0)
    weak = EntityDef("weak", (Attribute("id", "hash", (Source("t", ("id",), ("UNIQUE",)),)),), unique_output="id")
    builder = EntityBuilder(spark, {"t": spark.createDataFrame([(1,), (2,)], "id long")}, registry)
    with pytest.raises(PySparkException, match="table weak holds a key more than once: id=0"):
        builder.write([weak], str(tmp_path))
    plans = []
    write = EntityBuilder._write
    monkeypatch.setattr(EntityBuilder, "_write", lambda self, frame, *to: plans.append(frame) or write(self, frame, *to))
    elections.build_candidate_dimension(spark, str(data_dir / "sf0.001"))
    plan = plans[0]._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and plan.count("hashpartitioning(") == 1


def test_jobs_publish_in_one_place(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    for _ in range(2):
        rows = records.build_example_entity(spark, folder).count()
    out = Path(spark.conf.get("entityforge.output.dir")) / "build_example_entity"
    assert [p.name for p in out.iterdir() if not p.name.startswith("_")] == ["example_results"] and rows > 0
