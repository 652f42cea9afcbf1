"""The shape of the plans the builder produces, and checks that survive it.

A strict build must scan only the columns its attributes read, aggregate
keys with a hash aggregation (no map-side sort of the payload), shuffle
each payload once, and keep its null-key check ahead of any filter the
optimizer would push into the Parquet reader.
"""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from entityforge.jobs import records
from entityforge.operators.keyed import strict_join_tables
from entityforge.plans import Attribute, EntityDef, Source
from entityforge.plans.build import EntityBuilder


def _plan(frame, capsys) -> str:
    frame.explain("formatted")
    return capsys.readouterr().out


def test_strict_build_plan_shape(spark, data_dir, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = records.record_tables(spark, str(data_dir / "sf0.001"), "first_records", "second_records")
        frame = EntityBuilder(spark, tables).build([records.example_entity()])["example"]
        plan = _plan(frame, capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortAggregate" not in plan
    assert "PushedFilters: [IsNotNull" not in plan
    # second_records is read for its value only; its created_at is pruned.
    assert "ReadSchema: struct<id:bigint,value:string>" in plan
    # One key-only exchange plus one payload exchange per source.
    assert plan.count("hashpartitioning(") == 3


def test_a_chain_reads_written_entities_without_a_shuffle(spark, data_dir, monkeypatch):
    plans, files = {}, {}
    write = EntityBuilder._write

    def noting(self, frame, e, path, *layout):
        rows = write(self, frame, e, path, *layout)
        plans[e.name] = frame._jdf.queryExecution().executedPlan().toString()
        files[e.name] = [p.name.split("_")[-1] for p in Path(path).glob("part-*")]
        return rows

    monkeypatch.setattr(EntityBuilder, "_write", noting)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert records.entity_chain_three_levels(spark, str(data_dir / "sf0.001")).count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The later levels shuffle the keys and the rows of their stored table only.
    assert {name: plan.count("hashpartitioning(") for name, plan in plans.items()} == {"example": 3, "other": 2, "summary": 2}
    assert "Bucketed: true" in plans["other"] and "Bucketed: true" in plans["summary"]
    # Every bucket is one file, so the join had left the rows divided as they were written.
    assert len(files["example"]) == len(set(files["example"])) == 8
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("entityforge_")]


def test_null_keys_in_a_skippable_block_still_fail(spark, tmp_path):
    # Made-up rows: a file whose only block holds null keys, which Parquet
    # statistics would let a pushed "not null" filter skip.
    nulls = tmp_path / "nulls.parquet"
    spark.createDataFrame([(None, "x"), (None, "y")], "id bigint, value string").coalesce(1).write.parquet(
        str(nulls)
    )
    good = spark.createDataFrame([(1, "a")], "id bigint, value string")
    joined = strict_join_tables({"nulls": spark.read.parquet(str(nulls)), "good": good})
    with pytest.raises(PySparkException, match="null key"):
        joined.collect()


def test_hot_repeated_key_fails_without_multiplying(spark):
    # Made-up rows: one key repeated many times in both sources.
    hot = spark.range(200_000).selectExpr("1L AS id", "CAST(id AS STRING) AS value")
    joined = strict_join_tables({"left": hot, "right": hot})
    with pytest.raises(PySparkException, match="holds a key more than once"):
        joined.collect()


def test_single_stored_source_is_checked_without_shuffling_rows(spark, data_dir, capsys):
    frame = records.mode_all(spark, str(data_dir / "sf0.001"))
    plan = _plan(frame, capsys)
    top = plan.split("\n\n")[0]
    # The payload scan feeds the semi join directly; only the key count shuffles.
    lines = top.splitlines()
    join = next(i for i, line in enumerate(lines) if "LeftSemi" in line)
    build = next(i for i, line in enumerate(lines) if "BroadcastExchange" in line)
    assert join < build
    assert not any("Exchange" in line for line in lines[join + 1 : build])
    assert "hashpartitioning(_k0" in plan


def test_single_stored_source_with_repeated_key_fails(spark):
    # Made-up rows: key 7 appears twice.
    frame = spark.createDataFrame([(7, "a"), (7, "b"), (8, "c")], "id bigint, value string")
    entity = EntityDef("copy", (Attribute("id", "identity", (Source("t", ("id",)),)),))
    built = EntityBuilder(spark, {"t": frame}).build([entity])["copy"]
    with pytest.raises(PySparkException, match="table t holds a key more than once: id=7"):
        built.collect()


def test_dimension_surrogate_is_computed_per_group(spark, data_dir, capsys):
    from entityforge.jobs import elections

    builder = EntityBuilder(spark, {elections.RESULTS: elections.read_results(spark, str(data_dir / "sf0.001"))})
    frame = builder.build([elections.CANDIDATE_DIMENSION])["candidate_dimension"]
    plan = _plan(frame, capsys)
    scan_filters = [block for block in plan.split("\n\n") if block.startswith("(2) Filter")]
    # The id check follows the grouping, so no MD5 runs on raw fact rows.
    assert not any("md5" in block for block in scan_filters)
    # The fact aggregation runs once, not again for the id check.
    assert plan.count("partial_try_sum(") == 1


def test_stored_source_with_grouped_source(spark, data_dir, capsys):
    import duckdb

    folder = data_dir / "sf0.001"
    tables = records.record_tables(spark, str(folder), "first_records", "second_records")
    entity = EntityDef(
        "mixed",
        (
            Attribute("id", "identity", (Source("first_records", ("id",)),)),
            Attribute("t", "sum", (Source("second_records", ("created_at",), ("SUM",)),)),
        ),
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        frame = EntityBuilder(spark, tables).build([entity])["mixed"]
        plan = _plan(frame, capsys)
        got = sorted(tuple(r) for r in frame.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Key count, stored payload and the grouped source: one exchange each.
    assert plan.count("hashpartitioning(") == 3
    want = duckdb.sql(
        f"""SELECT f.id, CAST(s.t AS BIGINT) FROM read_parquet('{folder}/first_records.parquet') f
            JOIN (SELECT id, SUM(created_at) AS t FROM read_parquet('{folder}/second_records.parquet') GROUP BY id) s
            USING (id)"""
    ).fetchall()
    assert got == sorted(want)


def _example_plan(spark, folder):
    tables = records.record_tables(spark, folder, "first_records", "second_records")
    return EntityBuilder(spark, tables).build([records.example_entity()])["example"]


@pytest.mark.parametrize("job", [_example_plan, records.fn_string_to_int, records.project_attributes])
def test_built_in_functions_stay_in_the_jvm(spark, data_dir, capsys, job):
    plan = _plan(job(spark, str(data_dir / "sf0.001")), capsys)
    assert "EvalPython" not in plan


def test_hot_repeated_key_in_one_source_fails(spark):
    # Made-up rows: a third of the rows share one key.
    rows = spark.range(300_000).selectExpr("IF(id % 3 = 0, -1L, id) AS id", "CAST(id AS STRING) AS value")
    with pytest.raises(PySparkException, match="holds a key more than once: id=-1"):
        strict_join_tables({"hot": rows}).collect()


def test_outputs_go_to_the_configured_then_the_checkpoint_folder(spark):
    from entityforge.sources.tables import OUTPUT_DIR_CONF, new_run_folder, output_root

    configured = spark.conf.get(OUTPUT_DIR_CONF)
    assert output_root(spark) == configured
    assert new_run_folder(spark, "job") != new_run_folder(spark, "job")
    spark.conf.unset(OUTPUT_DIR_CONF)
    try:
        assert output_root(spark) == spark.sparkContext.getCheckpointDir()
    finally:
        spark.conf.set(OUTPUT_DIR_CONF, configured)
