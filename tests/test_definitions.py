"""Definition rules: build order, cycles, modes, functions and TOML files.

Every rule here is checked before any data is read, so a bad definition
fails fast and a multi-entity build never writes half its outputs.
"""

from __future__ import annotations

import pandas as pd
import pytest

from entityforge import DefinitionError
from entityforge.functions import default_registry
from entityforge.jobs import declared, records
from entityforge.plans import Attribute, EntityBuilder, EntityDef, Source, build_order, parse_definition
from entityforge.plans.build import project_rows


def _entity(name, *tables, fn="identity", agg=None):
    return EntityDef(name, (Attribute("id", fn, tuple(Source(t, ("id",), agg) for t in tables)),))


def test_build_order_ignores_given_order():
    a, b, c = _entity("a", "raw"), _entity("b", "a"), _entity("c", "b", "a")
    for given in ([a, b, c], [c, b, a], [b, c, a]):
        assert [e.name for e in build_order(given)] == ["a", "b", "c"]


@pytest.mark.parametrize(
    "entities",
    [
        [_entity("a", "b"), _entity("b", "a")],
        [_entity("a", "a")],
        [_entity("a", "raw"), _entity("a", "raw")],
    ],
    ids=["cycle", "self", "duplicate"],
)
def test_bad_sets_are_rejected(entities):
    with pytest.raises(DefinitionError):
        build_order(entities)


def test_other_entity_builds_in_either_order(spark, data_dir):
    tables = records.record_tables(spark, str(data_dir / "sf0.001"), "first_records", "second_records")
    forward = EntityBuilder(spark, tables).build([records.example_entity(), records.OTHER])["other"]
    backward = EntityBuilder(spark, tables).build([records.OTHER, records.example_entity()])["other"]
    assert sorted(forward.collect()) == sorted(backward.collect())


def test_definition_errors_come_before_data(spark):
    # A table whose every read would fail: the checks must not touch it.
    frame = spark.createDataFrame([(1, "a")], "id bigint, value string")
    builder = EntityBuilder(spark, {"t": frame})
    cases = [
        _entity("e", "t", fn="noSuchFunction"),
        EntityDef("e", (Attribute("x", "identity", (Source("t", ("missing",)),)),)),
        EntityDef("e", (Attribute("x", "identity", (Source("t", ("value",), ("ALL", "SUM")),)),)),
        EntityDef("e", (Attribute("x", "identity", (Source("t", ("value",), ("MEDIAN",)),)),)),
        EntityDef(
            "e",
            (
                Attribute("x", "identity", (Source("t", ("value",)),)),
                Attribute("y", "sum", (Source("t", ("id",), ("SUM",)),)),
            ),
        ),
        EntityDef("e", (Attribute("x", "identity", ()),)),
        EntityDef("e", (Attribute("x", "identity", (Source("t", ("id",)),)), Attribute("X", "identity", (Source("t", ("id",)),)))),
    ]
    for entity in cases:
        with pytest.raises(DefinitionError):
            builder.build([entity])


def test_toml_spellings_of_modes():
    doc = {
        "name": "p",
        "attributes": {
            "n": {"fn": "keepEnglishName", "sources": [{"table": "t", "columns": ["province"], "agg": ["unique"]}]},
            "v": {"fn": "sum", "sources": [{"table": "t", "columns": ["votes"], "aggregates": ["Sum"]}]},
        },
    }
    entity = parse_definition(doc)
    assert entity.table_modes() == {"t": {"province": "UNIQUE", "votes": "SUM"}}
    both = {"name": "p", "attributes": {"n": {"fn": "identity", "sources": [
        {"table": "t", "columns": ["a"], "agg": ["all"], "aggregates": ["all"]}]}}}
    with pytest.raises(DefinitionError):
        parse_definition(both)


def test_shipped_definitions_load():
    names = {e.name for e in declared.declared_entities()}
    assert {"example", "other", "province", "district_dimension"} <= names
    build_order(declared.declared_entities())


def test_function_lookup_by_qualified_name():
    registry = default_registry()
    assert registry.lookup("some.pkg.Base/identity").name == "identity"
    with pytest.raises(DefinitionError):
        registry.lookup("some.pkg.Base/nothing")


def test_pandas_function_matches_column_function(spark):
    # Made-up names for the test.
    frame = spark.createDataFrame(
        [(1, "Ana Bel-Cor"), (2, "  x--y "), (3, "élan vital")], "id bigint, name string"
    )

    def initials(names: pd.Series) -> pd.Series:
        return names.map(lambda s: "".join(p[0].upper() for p in s.replace("-", " ").split(" ") if p))

    registry = default_registry()
    registry.register_pandas("pyInitials", initials, "string", max_args=1)
    from entityforge.jobs.elections import initials as column_initials

    registry.register("colInitials", column_initials, max_args=1)
    got = project_rows(
        frame, [("id", "identity", ["id"]), ("a", "pyInitials", ["name"]), ("b", "colInitials", ["name"])], registry
    ).collect()
    assert [r.a for r in sorted(got)] == [r.b for r in sorted(got)] == ["ABC", "XY", "ÉV"]
