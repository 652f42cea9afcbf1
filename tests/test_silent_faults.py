"""Faults that must fail a job, or be reported, rather than change its rows silently. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from entityforge.__main__ import run
from entityforge.functions.registry import default_registry
from entityforge.jobs import declared, elections, records
from entityforge.operators.conform import conform
from entityforge.operators.reduce import _total
from entityforge.plans import Field
from entityforge.sources import avro

RECORD = "id bigint, created_at int, value string"


def store(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, RECORD).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize(
    ("first", "second", "message"),
    [
        ([(1, 5, "a"), (2, 5, "b")], [], "second_records lacks a key"),
        ([(1, 5, "a"), (1, 5, "b")], [], "first_records"),
        ([], [(1, 5, "7")], "first_records lacks a key"),
    ],
)
@pytest.mark.parametrize("job", [records.join_one_to_one, records.build_example_entity])
def test_an_empty_source_fails_the_strict_join(spark, tmp_path, job, first, second, message):
    folder = store(spark, tmp_path, first_records=first, second_records=second)
    with pytest.raises(PySparkException, match=message):
        job(spark, folder).collect()


def test_a_fault_of_the_entity_that_is_read_fails_its_reader(spark, tmp_path):
    folder = store(spark, tmp_path, first_records=[(1, None, "a")], second_records=[(1, 5, "7")])
    with pytest.raises(PySparkException):
        records.entity_as_source(spark, folder).collect()


def test_a_fraction_does_not_become_a_whole_number(spark):
    field = [Field("x", "int", False)]
    assert conform(spark.createDataFrame([(2.0,), (None,)], "x double"), field, "e").collect() == [(2,), (None,)]
    with pytest.raises(PySparkException, match="does not fit"):
        conform(spark.createDataFrame([(1.9,)], "x double"), field, "e").collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_a_sum_does_not_wrap(spark, ansi):
    rows = spark.createDataFrame([(1, 1 << 62), (1, 1 << 62), (2, 3), (3, None)], "k int, n long")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        sums = lambda frame: sorted(map(tuple, frame.groupBy("k").agg(_total("t", "n")).collect()))
        assert sums(rows.where("k > 1")) == [(2, 3), (3, None)]
        with pytest.raises(PySparkException, match="does not fit"):
            sums(rows)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


SHOUTED = """name = "shouted"
unique_output = "id"
[attributes.id]
fn = "identity"
sources = [{ table = "first_records", columns = ["id"] }]
[attributes.loud]
fn = "shout"
sources = [{ table = "first_records", columns = ["value"] }]
"""


def test_declared_builds_take_user_functions(spark, tmp_path):
    folder = store(spark, tmp_path, first_records=[(1, 5, "a")])
    (tmp_path / "shout.toml").write_text(SHOUTED)
    registry = default_registry()
    registry.register("shout", lambda value: F.upper(value))
    built = declared.write_declared(spark, folder, tmp_path, str(tmp_path / "out"), "parquet", registry)
    assert spark.read.parquet(built[0].folder).collect() == [(1, "A")]


def test_command_line_takes_functions_of_a_module_and_avro_tables(spark, tmp_path, monkeypatch):
    (tmp_path / "shout.toml").write_text(SHOUTED)
    (tmp_path / "shouting.py").write_text(
        "from pyspark.sql import functions as F\n\ndef register(registry):\n    registry.register('shout', F.upper)\n"
    )
    monkeypatch.syspath_prepend(str(tmp_path))
    # The schema widens id and fills value in where the files lack it.
    fields = [("id", "bigint", True, None), ("value", "string", True, "none")]
    (tmp_path / "first_records.avsc").write_text(avro.record_schema("first", fields))
    stored = tmp_path / "first_records.avro"
    avro.write_avro(spark.createDataFrame([(1, "a")], "id int, value string").coalesce(1), str(stored), avro.record_schema(
        "first", [("id", "int", True, None), ("value", "string", True, None)]))
    avro.write_avro(spark.createDataFrame([(2,)], "id int").coalesce(1), str(stored / "more"), avro.record_schema(
        "first", [("id", "int", True, None)]))
    for file in (stored / "more").glob("part-*"):
        (stored / file.name).write_bytes(file.read_bytes())
    args = ["--tables", tmp_path, "--definitions", tmp_path, "--out", tmp_path / "out", "--format", "parquet"]
    ((_, folder, rows),) = run(spark, [*map(str, args), "--functions", "shouting"])
    assert rows == 2 and sorted(map(tuple, spark.read.parquet(folder).collect())) == [(1, "A"), (2, "NONE")]


def test_repeated_rows_are_those_with_every_value_equal(spark, data_dir):
    rows = elections.read_results(spark, str(data_dir / "odd"))
    full = rows.groupBy(*rows.columns).count().where("count > 1").select("result_id", "count")
    assert sorted(map(str, full.collect())) == sorted(
        str(r) for r in elections.repeated_result_rows(spark, str(data_dir / "odd")).toDF("result_id", "count").collect()
    )
