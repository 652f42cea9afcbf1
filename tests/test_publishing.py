"""Repaired feeds, stored exports, typed JSON lines and nested records, checked against plain Python.

All rows that the tests write themselves are made up.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from entityforge.errors import DefinitionError
from entityforge.jobs import joined, results, upkeep
from entityforge.plans.build import EntityBuilder
from entityforge.plans.definition import Attribute, EntityDef, Field, Source
from entityforge.sources import avro
from entityforge.sources.typed_lines import typed_records
from test_brute_force import python_int

RECORD = "id bigint, created_at int, value string"


def store(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, RECORD).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_repaired_entity_matches_python(spark, data_dir):
    folder = data_dir / "sf0.001"
    table = lambda name: duckdb.sql(f"SELECT id, created_at, value FROM read_parquet('{folder}/{name}.parquet')").fetchall()
    times = {i: t for i, t, _ in table("first_records")}
    best = {}
    for i, t, v in table("third_records"):
        if i in times and python_int(v) is not None:
            best[i] = max(best.get(i, (t, python_int(v))), (t, python_int(v)))
    got = upkeep.build_third_entity_repaired(spark, str(folder))
    assert sorted(map(tuple, got.collect())) == sorted((i, times[i], n) for i, (_, n) in best.items())


def test_every_unused_row_is_set_aside_with_its_reason(spark, tmp_path):
    third = [(1, 5, "7"), (1, 5, "7"), (1, 9, "x"), (1, 4, "8"), (None, 1, "1"), (3, 1, "1"), (2, 1, None)]
    folder = store(spark, tmp_path, first_records=[(1, 50, "a"), (2, 60, "b")], third_records=third)
    before = set(out.iterdir()) if (out := _jobs_folder(spark, "build_third_entity_repaired")).exists() else set()
    assert upkeep.build_third_entity_repaired(spark, folder).collect() == [(1, 50, 7)]
    (run,) = set(out.iterdir()) - before
    aside = {(r.id, r.value): (r.reason, r["rows"]) for r in spark.read.parquet(str(run / "quarantine")).collect()}
    assert aside == {
        (1, "7"): ("copy of the row that counts", 1),
        (1, "x"): ("value is not a 32-bit integer", 1),
        (1, "8"): ("another row of the id counts", 1),
        (None, "1"): ("no id", 1),
        (3, "1"): ("id not in first_records", 1),
        (2, None): ("value is not a 32-bit integer", 1),
    }
    assert spark.read.parquet(str(run / "left_out")).collect() == [(2,)]


def _jobs_folder(spark, job):
    return Path(spark.conf.get("entityforge.output.dir")) / job


def test_a_rebuild_without_changes_has_no_rows_and_faults_fail(spark, tmp_path):
    rows = [(1, 5, "7"), (2, 5, "8")]
    same = store(spark, tmp_path / "a", second_records=rows, second_records_later=[(2, 5, "8"), (1, 5, "+07")])
    assert upkeep.entity_rebuild_diff(spark, same).collect() == []
    twice = store(spark, tmp_path / "b", second_records=rows, second_records_later=[(1, 5, "7"), (1, 5, "7")])
    with pytest.raises(PySparkException, match="second_records_later"):
        upkeep.entity_rebuild_diff(spark, twice).collect()


def test_exports_of_unlike_schemas_build_one_entity(spark, tmp_path):
    wide = "value string, revision int, id bigint, created_at int"
    spark.createDataFrame([("a", 1, 1, 5)], wide).write.format(avro.AVRO_FORMAT).save(str(tmp_path / "first"))
    spark.createDataFrame([(2, 6, "b")], RECORD).write.format(avro.AVRO_FORMAT).mode("append").save(str(tmp_path / "first"))
    second = spark.createDataFrame([(1, 5, "7"), (2, 5, "-8")], RECORD)
    second.write.format(avro.AVRO_FORMAT).save(str(tmp_path / "second"))
    got = joined.build_example_from_avro(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [(1, 5, "a", 7, "1-a", "a-7"), (2, 6, "b", -8, "2-b", "b--8")]
    spark.createDataFrame([(3, 6, None)], RECORD).write.format(avro.AVRO_FORMAT).mode("append").save(str(tmp_path / "first"))
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        joined.build_example_from_avro(spark, str(tmp_path)).collect()


def test_a_customer_of_an_unknown_nation_fails_the_dimension(spark, tmp_path):
    spark.createDataFrame([(1, "A")], "n_nationkey int, n_name string").write.parquet(str(tmp_path / "nation.parquet"))
    for keys, message in (([1, 2], "nation.parquet lacks"), ([1, None], "customer has a row with a null key")):
        folder = tmp_path / str(keys[1])
        spark.read.parquet(str(tmp_path / "nation.parquet")).write.parquet(str(folder / "nation.parquet"))
        rows = spark.createDataFrame([(k, 1.5) for k in keys], "c_nationkey int, c_acctbal double")
        rows.write.parquet(str(folder / "customer.parquet"))
        with pytest.raises(PySparkException, match=message):
            joined.build_nation_dimension(spark, str(folder)).collect()


def test_district_sheets_hold_every_row(spark, data_dir):
    folder = data_dir / "sf0.001"
    query = """SELECT election, electoral_district_number, result_id, candidate, votes_obtained,
                      percentage_of_votes_obtained, reported_at FROM read_parquet('{}/district_results.parquet')"""
    want = defaultdict(list)
    last = {}
    for e, d, i, c, v, p, at in duckdb.sql(query.format(folder)).fetchall():
        share = None if p is None else Decimal(str(p)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        want[e, d].append((i, c, v, share))
        last[e, d] = max(last.get((e, d), at), at)
    first = lambda row: [(x is not None, x if x is not None else 0) for x in row]
    sheets = results.build_district_sheets(spark, str(folder)).collect()
    assert {(s[0], s[1]): [tuple(r) for r in s.results] for s in sheets} == {k: sorted(v, key=first) for k, v in want.items()}
    assert {(s[0], s[1]): s.last_reported for s in sheets} == last and len(sheets) == len(want)


SCHEMA = {"fields": [{"name": "n", "type": "int"}, {"name": "x", "type": "double"}, {"name": "s", "type": "string"}]}
GOOD = [
    ('{"n": 1, "x": 2, "s": "a"}', (1, 2.0, "a")),
    (' {"s": " \\u00e9\\ud83d\\ude00", "x": -1.5e3, "n": -7, "more": [1]} ', (-7, -1500.0, " é😀")),
    ('{"n": 1, "x": 0.1, "s": "\\\\ud800"}', (1, 0.1, "\\ud800")),
]
BAD = [
    '{"n": 1, "x": 2}', '{"n": 1, "x": 2, "s": null}', '{"n": "1", "x": 2, "s": "a"}', '{"n": 1.5, "x": 2, "s": "a"}',
    '{"n": 2147483648, "x": 2, "s": "a"}', '{"n": 1, "x": NaN, "s": "a"}', '{"n": 1, "x": "NaN", "s": "a"}',
    '{"n": 1, "x": 1e999, "s": "a"}', '{"n": 1, "x": 2, "s": 5}', '{"n": true, "x": 2, "s": "a"}', '[1]', "", None,
    '{"n": 1, "x": 2, "s": "a"', '{"n": 1, "x": 2, "s": "a"} x', '{"n": 1, "x": 2, "s": "a"} {}',
    '{"n": 1, "x": 2, "s": "a"}] x', '{"n": 1, "x": 2, "s": "a"}} x', '{"n": 1, "x": 2, "s": "a"}, {}',
    '{"n": 1, "x": 2, "s": "\\ud800"}', '{"n": 1, "x": 2, "s": "\\udc00"}',
]


def test_typed_lines(spark):
    frame = spark.createDataFrame([(i, line) for i, line in enumerate([g for g, _ in GOOD] + BAD)], "line_number int, line string")
    got = dict(typed_records(frame.selectExpr("'f' as file", "*"), SCHEMA).drop("file").collect())
    assert [tuple(got[i]) for i in range(len(GOOD))] == [want for _, want in GOOD]
    assert [BAD[i - len(GOOD)] for i in got if i >= len(GOOD) and got[i] is not None] == []


def test_files_with_a_bad_line_are_not_converted(spark, tmp_path):
    schema = {"type": "record", "name": "r", **SCHEMA}
    (tmp_path / "s.avsc").write_text(json.dumps(schema))
    rows = [("a", 1, GOOD[0][0]), ("a", 2, GOOD[0][0]), ("b", 1, GOOD[0][0]), ("b", 2, BAD[0])]
    lines = spark.createDataFrame(rows, "file string, line_number bigint, line string")
    got = results.convert_results_json(spark, lines, tmp_path / "s.avsc").collect()
    assert Counter(map(tuple, got)) == {GOOD[0][1]: 2}


def test_types_are_checked_before_anything_is_written(spark, tmp_path):
    source = spark.createDataFrame([(1, "2.505")], "id bigint, v string")
    entity = lambda kind: EntityDef(
        "e",
        (Attribute("id", "identity", (Source("t", ("id",)),)), Attribute("v", "identity", (Source("t", ("v",)),))),
        schema=(Field("id", "bigint"), Field("v", kind), Field("day", "date", True, "2024-01-01")),
    )
    builder = EntityBuilder(spark, {"t": source})
    (built,) = builder.write([entity("decimal(10,2)")], str(tmp_path / "out"))
    (row,) = builder.read_output(entity("decimal(10,2)"), built.folder).collect()
    assert row.v == Decimal("2.51") and str(row.day) == "2024-01-01"
    with pytest.raises(DefinitionError, match="no Avro type"):
        builder.write([entity("interval day")], str(tmp_path / "other"))
    assert not (tmp_path / "other").exists()
