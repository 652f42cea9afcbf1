"""Avro schema files as the schema of JSON lines and of entities, and totals that don't depend on the order of rows."""

from __future__ import annotations

import json
import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from entityforge.errors import DefinitionError
from entityforge.functions.exact_sum import exact_sum
from entityforge.plans.build import EntityBuilder
from entityforge.plans.definition import load_definition
from entityforge.sources.avro_schema import json_reader, resolve, spark_type
from entityforge.sources.typed_lines import typed_records

NODE = {
    "type": "record",
    "name": "node",
    "namespace": "made.up",
    "fields": [
        {"name": "kind", "type": {"type": "enum", "name": "kind", "symbols": ["a", "b"]}},
        {"name": "other", "type": ["null", "kind"], "default": None},
        {"name": "size", "type": "double", "default": 1},
        {"name": "code", "type": {"type": "fixed", "name": "code", "size": 2}},
        {"name": "days", "type": {"type": "array", "items": {"type": "int", "logicalType": "date"}}},
        {"name": "names", "type": {"type": "map", "values": ["null", "string"]}},
    ],
}
GOOD = {"kind": "a", "other": {"made.up.kind": "b"}, "size": 2.5, "code": "é!", "days": [1], "names": {"x": {"string": "y"}}}


def test_nested_lines(spark):
    lines = [GOOD, {k: v for k, v in GOOD.items() if k not in ("other", "size")}, {**GOOD, "more": 1}]
    faults = {"kind": "A", "other": "b", "size": "1", "code": "abc", "days": [1.0], "names": {"x": "y"}}
    lines += [{**GOOD, name: value} for name, value in faults.items()] + [{**GOOD, "size": True}, [GOOD], None]
    texts = [json.dumps(line) for line in lines] + ["", None, json.dumps(GOOD) + "1", '{"kind":"a",' + json.dumps(GOOD)[1:]]
    texts += [json.dumps(GOOD).replace("2.5", "NaN"), json.dumps(GOOD).replace('"y"', r'"\ud800"')]
    frame = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file string, line_number long, line string")
    rows = [r.record for r in typed_records(frame, NODE).sort("line_number").collect()]
    assert [r is not None for r in rows] == [True] * 3 + [False] * (len(texts) - 3)
    assert (rows[0].other, rows[0].size, bytes(rows[0].code), rows[0].days[0].isoformat(), rows[0].names) == (
        "b", 2.5, b"\xe9!", "1970-01-02", {"x": "y"})
    assert (rows[1].other, rows[1].size) == (None, 1)
    exact = typed_records(frame.where("line_number < 3"), NODE, exact=True).sort("line_number").collect()
    assert [r.record is not None for r in exact] == [True, True, False]


def test_schemas_that_no_column_can_take():
    with pytest.raises(DefinitionError, match="one type besides null"):
        spark_type(resolve(["int", "string"]))
    with pytest.raises(DefinitionError, match="holds itself"):
        resolve({"type": "record", "name": "n", "fields": [{"name": "next", "type": ["null", "n"]}]})
    assert json_reader(resolve("long"))(5) == 5


def test_an_entity_under_a_schema_file(spark, tmp_path):
    fields = [{"name": "id", "type": "long"}, {"name": "kind", "type": {"type": "enum", "name": "kind", "symbols": ["a", "b"]}}]
    (tmp_path / "thing.avsc").write_text(json.dumps({"type": "record", "name": "thing", "fields": fields}))
    attributes = "\n".join(
        f'[attributes.{c}]\nfn = "identity"\nsources = [{{ table = "t", columns = ["{c}"] }}]' for c in ("kind", "id")
    )
    (tmp_path / "thing.toml").write_text(f'name = "thing"\nschema_file = "thing.avsc"\n{attributes}')
    thing = load_definition(tmp_path / "thing.toml")
    build = lambda kind: EntityBuilder(spark, {"t": spark.createDataFrame([(1, kind)], "id int, kind string")}).write([thing], str(tmp_path / "out"))
    (built,) = build("b")
    stored = spark.read.format("org.apache.spark.sql.avro.AvroFileFormat").load(built.folder)
    assert stored.dtypes == [("id", "bigint"), ("kind", "string")] and tuple(stored.first()) == (1, "b")
    with pytest.raises(PySparkException, match="does not allow this value of kind: c"):
        build("c")


def test_totals_have_the_same_bits_in_any_order(spark):
    rng = random.Random(5)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-9, 15) for _ in range(4000)] + [0.1, -0.1, None, 1e-7]
    rows = [(k % 3, v) for k, v in enumerate(values)] + [(3, None), (4, 1e300), (4, 1.0), (5, math.inf), (6, -1e-6), (6, 2**60.0), (6, -(2**60.0))]
    totals = set()
    for parts in (1, 3, 7):
        rng.shuffle(rows)
        frame = spark.createDataFrame(rows, "k int, v double").repartition(parts)
        totals.add(tuple(r[1] for r in frame.groupBy("k").agg(exact_sum(F.col("v"))).sort("k").collect()))
    (found,) = totals
    plain = [math.fsum(v for k, v in rows if k == g and v is not None) for g in range(7)]
    assert found[3] is None and found[5] == math.inf
    for g in (0, 1, 2, 4, 6):
        assert found[g] == pytest.approx(plain[g], rel=5e-16)
