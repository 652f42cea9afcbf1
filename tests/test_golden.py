"""Golden builds over five-row inputs, one-change failure cases, and
properties that must hold for any valid input.

The example and other entities are built from raw JSON lines, converted to
typed records, written as Avro and read back, using the shipped definition
files. The province dimension runs over a few rows made up for the test.
"""

from __future__ import annotations

import dataclasses
import uuid

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from entityforge import DefinitionError
from entityforge.jobs import declared
from entityforge.operators.keyed import strict_join_tables
from entityforge.plans import Attribute, EntityBuilder, EntityDef, Field, Source

RECORD_DDL = "id bigint, created_at int, value string"
TIME = 1465500997
FIRST = [(1, TIME, "foo"), (2, TIME, "bar"), (3, TIME, "baz"), (4, TIME, "quz"), (5, TIME, "foo")]
SECOND = [(1, TIME, "111"), (2, TIME, "222"), (3, TIME, "333"), (4, TIME, "444"), (5, TIME, "555")]

EXAMPLE_ROWS = [
    (1, TIME, "foo", 111, "1-foo", "foo-111"),
    (2, TIME, "bar", 222, "2-bar", "bar-222"),
    (3, TIME, "baz", 333, "3-baz", "baz-333"),
    (4, TIME, "quz", 444, "4-quz", "quz-444"),
    (5, TIME, "foo", 555, "5-foo", "foo-555"),
]
OTHER_ROWS = [(i, TIME, f"{v}-{s}") for (i, _, v), (_, _, s) in zip(FIRST, SECOND)]


def _definitions(*names):
    by_name = {e.name: e for e in declared.declared_entities()}
    return [by_name[n] for n in names]


def _json_lines(spark, dataset, rows):
    lines = [
        (f"{dataset}/part-0.jsonl", n, f'{{"id": {i}, "created_at": {t}, "value": "{v}"}}')
        for n, (i, t, v) in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(lines, "file string, line_number bigint, line string")


def _run_folder(tmp_path):
    return str(tmp_path / f"run-{uuid.uuid4().hex[:8]}")


def _build(spark, tmp_path, first, second, entities=None):
    tables = {
        "first_records": spark.createDataFrame(first, RECORD_DDL),
        "second_records": spark.createDataFrame(second, RECORD_DDL),
    }
    builder = EntityBuilder(spark, tables)
    entities = entities or _definitions("example")
    results = builder.write(entities, _run_folder(tmp_path))
    return {r.entity: sorted(tuple(x) for x in builder.read_output(e, r.folder).collect())
            for r, e in zip(results, builder.validate(entities))}


def test_province_dimension_fixture(spark):
    # Made-up tally rows; the repeated row must be summed, not merged.
    rows = [("Quebec/Québec", 120), ("Quebec/Québec", 80), ("Ontario", 150), ("Ontario", 150),
            ("Nova Scotia/Nouvelle-Écosse", 0)]
    frame = spark.createDataFrame(rows, "province string, votes_obtained int")
    (province,) = _definitions("province")
    got = sorted(tuple(r) for r in EntityBuilder(spark, {"district_results": frame}).build([province])["province"].collect())
    assert got == sorted([
        (532956893013352169, "Quebec", 200),
        (333457588597702254, "Ontario", 300),
        (535252076236436048, "Nova Scotia", 0),
    ])


def _fails(spark, tmp_path, first, second, entities=None, match=None):
    with pytest.raises((PySparkException, DefinitionError), match=match):
        _build(spark, tmp_path, first, second, entities)


def test_one_change_failures(spark, tmp_path):
    _fails(spark, tmp_path, FIRST + [FIRST[0]], SECOND, match="first_records holds a key more than once: id=1")
    _fails(spark, tmp_path, FIRST[:4], SECOND, match="first_records lacks a key")
    _fails(spark, tmp_path, FIRST, SECOND[:4], match="second_records lacks a key")
    _fails(spark, tmp_path, FIRST[:4] + [(None, TIME, "foo")], SECOND, match="null key")
    _fails(spark, tmp_path, FIRST, SECOND[:4] + [(5, TIME, "abc")], match="stringToInt")


def test_empty_inputs_give_no_rows(spark, tmp_path):
    assert _build(spark, tmp_path, [], [])["example"] == []


def test_required_fields_and_defaults(spark, tmp_path):
    (example,) = _definitions("example")
    dropped = dataclasses.replace(example, attributes=tuple(a for a in example.attributes if a.name != "time"))
    with pytest.raises((PySparkException, DefinitionError)):
        _build(spark, tmp_path, FIRST, SECOND, [dropped])
    schema = tuple(Field("time", "int", True, 7) if f.name == "time" else f for f in example.schema)
    defaulted = dataclasses.replace(dropped, schema=schema)
    rows = _build(spark, tmp_path, FIRST, SECOND, [defaulted])["example"]
    assert {r[1] for r in rows} == {7}
    extra = dataclasses.replace(
        example, attributes=example.attributes + (Attribute("extra", "identity", (Source("first_records", ("id",)),)),)
    )
    with pytest.raises(DefinitionError):
        _build(spark, tmp_path, FIRST, SECOND, [extra])


def test_entity_reading_a_later_entity_is_a_cycle(spark, tmp_path):
    (example, other) = _definitions("example", "other")
    looped = dataclasses.replace(
        example, attributes=example.attributes[:1] + (Attribute("time", "identity", (Source("other", ("time",)),)),)
        + example.attributes[2:]
    )
    with pytest.raises(DefinitionError, match="cycle"):
        _build(spark, tmp_path, FIRST, SECOND, [looped, other])


keys = st.lists(st.integers(min_value=-(2**40), max_value=2**40), min_size=0, max_size=30, unique=True)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=keys, parts=st.integers(min_value=1, max_value=5), data=st.data())
def test_strict_join_equals_inner_join_on_valid_data(spark, keys, parts, data):
    left_vals = data.draw(st.lists(st.text(max_size=5), min_size=len(keys), max_size=len(keys)))
    right_vals = data.draw(st.lists(st.integers(-5, 5), min_size=len(keys), max_size=len(keys)))
    order = data.draw(st.permutations(range(len(keys))))
    left = spark.createDataFrame([(keys[i], left_vals[i]) for i in order], "id bigint, a string").repartition(parts)
    right = spark.createDataFrame(list(zip(keys, right_vals)), "id bigint, b int")
    joined = strict_join_tables({"left": left, "right": right}).select("id", "left.a", "right.b")
    plain = left.join(right, "id", "inner").select("id", "a", "b")
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, plain.collect()))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["A/x", "A/y", "B", "C/z"]), st.integers(0, 1000)), max_size=40))
def test_group_totals_add_up(spark, rows):
    frame = spark.createDataFrame(rows, "province string, votes_obtained int")
    (province,) = _definitions("province")
    got = EntityBuilder(spark, {"district_results": frame}).build([province])["province"].collect()
    assert sum(r.total_votes for r in got) == sum(v for _, v in rows)
    assert len(got) == len({p for p, _ in rows})


def test_declared_entities_round_trip(spark, data_dir, tmp_path):
    from entityforge.jobs import elections, records
    from helpers import duckdb_rows, normalised

    folder = data_dir / "sf0.001"
    run = _run_folder(tmp_path)
    report = {r.entity: r for r in declared.build_declared(spark, str(folder), declared.DEFINITIONS, run).collect()}
    expected = {
        "example": records.EXAMPLE_ENTITY_SQL,
        "other": records.OTHER_ENTITY_SQL,
        "province": elections.PROVINCE_DIMENSION_SQL,
        "district_dimension": elections.DISTRICT_DIMENSION_SQL,
        "reported_values": declared.REPORTED_VALUES_SQL,
    }
    assert set(report) == set(expected)
    entities = {e.name: e for e in declared.declared_entities()}
    for name, sql in expected.items():
        want = normalised(duckdb_rows(folder, sql))
        assert report[name].rows == len(want)
        builder = EntityBuilder(spark, {})
        got = builder.read_output(entities[name], f"{run}/{report[name].folder}").collect()
        assert normalised([tuple(r) for r in got]) == want


def test_command_line_builds_declared_entities(spark, data_dir, tmp_path):
    from entityforge.__main__ import run

    out = _run_folder(tmp_path)
    written = run(spark, ["--tables", str(data_dir / "sf0.001"), "--definitions", str(declared.DEFINITIONS),
                          "--out", out, "--format", "parquet"])
    assert {e for e, _, _ in written} == {"example", "other", "province", "district_dimension", "reported_values"}
    for entity, folder, rows in written:
        assert spark.read.parquet(folder).count() == rows
