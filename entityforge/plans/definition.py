"""Declarative entity definitions.

An entity has a name, an ordered list of attributes and optionally an output
schema. Each attribute names a function and lists its sources: a table (a
stored table or another entity) with the columns passed to the function, in
order, and optionally one aggregation mode per column:

* ``ALL`` (the default): the column is used as it is, at the table's grain,
  so the table's key must be unique;
* ``UNIQUE``: the table is reduced to one row per distinct tuple of its
  UNIQUE columns;
* ``SUM``: the column is totalled within each group of the table.

Definitions can be written in Python or read from TOML files of this shape::

    name = "example"
    [attributes.first]
    fn = "identity"
    sources = [{ table = "first_records", columns = ["value"] }]

Modes may be spelled ``aggregates`` or ``agg``, in either letter case.
An optional ``[[schema]]`` array declares output fields with ``name``,
``type``, ``required`` (default true) and ``default``. Instead, ``schema_file`` may
name an Avro schema file beside the definition, with enums, fixed sizes and
nested types. An optional ``[keys]`` table names the key column of a source table when it is not ``id``.
"""

from __future__ import annotations

import json
import tomllib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from entityforge.errors import DefinitionError
from entityforge.sources.avro_schema import resolve, spark_type, takes_null, value_type

MODES = ("ALL", "UNIQUE", "SUM")


@dataclass(frozen=True)
class Source:
    """Columns of one table, in argument order, with optional modes."""

    table: str
    columns: tuple[str, ...]
    aggregates: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "columns", tuple(self.columns))
        if self.aggregates is not None:
            modes = tuple(str(m).upper() for m in self.aggregates)
            object.__setattr__(self, "aggregates", modes)

    def modes(self) -> tuple[str, ...]:
        if self.aggregates is None:
            return ("ALL",) * len(self.columns)
        return self.aggregates


@dataclass(frozen=True)
class Attribute:
    """One output column: ``fn`` applied to the sources' columns, flattened
    in source order and then column order."""

    name: str
    fn: str
    sources: tuple[Source, ...]

    def __post_init__(self) -> None:
        object.__setattr__(self, "sources", tuple(self.sources))


@dataclass(frozen=True)
class Field:
    """A field of an output schema. ``default`` of ``None`` means none.

    With ``symbols``, only these values are allowed; with ``size``, only values of so many bytes.
    """

    name: str
    type: str
    required: bool = True
    default: Any = None
    symbols: tuple[str, ...] = ()
    size: int | None = None


def fields_of(schema: str) -> tuple[Field, ...]:
    """The output fields that the text of an Avro record schema declares."""
    record = resolve(json.loads(schema))
    if not isinstance(record, dict) or record["type"] != "record":
        raise DefinitionError("the schema of an entity has to be a record")
    fields = []
    for f in record["fields"]:
        kind = value_type(f["type"])
        symbols, size = tuple(kind.get("symbols", ())), kind.get("size")
        fields.append(Field(f["name"], spark_type(kind), not takes_null(f["type"]), f.get("default"), symbols, size))
    return tuple(fields)


@dataclass(frozen=True)
class EntityDef:
    """A declarative entity.

    ``schema`` fixes the output's field order and types; without it the
    attributes are output in definition order. ``keys`` maps a source
    table to its key column (default ``id``). ``unique_output`` names an
    output column that must hold each value once, for instance a surrogate
    id that must not collide. ``avro_schema`` is the text of the schema file that ``schema`` comes
    from; the entity's files are written under it.
    """

    name: str
    attributes: tuple[Attribute, ...]
    schema: tuple[Field, ...] | None = None
    keys: Mapping[str, str] = field(default_factory=dict)
    unique_output: str | None = None
    avro_schema: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "attributes", tuple(self.attributes))
        if self.avro_schema is not None:
            object.__setattr__(self, "schema", fields_of(self.avro_schema))
        if self.schema is not None:
            object.__setattr__(self, "schema", tuple(self.schema))
        object.__setattr__(self, "keys", dict(self.keys))

    def key_of(self, table: str) -> str:
        return self.keys.get(table, "id")

    def tables(self) -> list[str]:
        """The tables the entity reads, in order of first mention."""
        seen: list[str] = []
        for attr in self.attributes:
            for src in attr.sources:
                if src.table not in seen:
                    seen.append(src.table)
        return seen

    def table_modes(self) -> dict[str, dict[str, str]]:
        """For each table, each used column's mode, in order of first
        mention. Raises on a mode list of the wrong length, an unknown mode,
        or a column given two modes."""
        result: dict[str, dict[str, str]] = {}
        for attr in self.attributes:
            for src in attr.sources:
                if src.aggregates is not None and len(src.aggregates) != len(src.columns):
                    raise DefinitionError(
                        f"entity {self.name}, attribute {attr.name}: {len(src.columns)} columns of "
                        f"{src.table} but {len(src.aggregates)} modes"
                    )
                per_table = result.setdefault(src.table, {})
                local: dict[str, str] = {}
                for col, mode in zip(src.columns, src.modes()):
                    if mode not in MODES:
                        raise DefinitionError(f"entity {self.name}, attribute {attr.name}: unknown mode {mode!r}")
                    if col in local and local[col] != mode:
                        raise DefinitionError(
                            f"entity {self.name}: column {src.table}.{col} is given modes {local[col]} and {mode}"
                        )
                    local[col] = mode
                    if col in per_table and per_table[col] != mode:
                        raise DefinitionError(
                            f"entity {self.name}: column {src.table}.{col} is given modes {per_table[col]} and {mode}"
                        )
                    per_table[col] = mode
        return result


def _as_source(raw: Mapping[str, Any], where: str) -> Source:
    if "table" not in raw or "columns" not in raw:
        raise DefinitionError(f"{where}: a source needs 'table' and 'columns'")
    modes = raw.get("aggregates", raw.get("agg"))
    if "aggregates" in raw and "agg" in raw:
        raise DefinitionError(f"{where}: give either 'aggregates' or 'agg', not both")
    columns = raw["columns"]
    if isinstance(columns, str) or not isinstance(columns, Sequence):
        raise DefinitionError(f"{where}: 'columns' must be a list")
    return Source(str(raw["table"]), tuple(str(c) for c in columns), None if modes is None else tuple(modes))


def parse_definition(doc: Mapping[str, Any], folder: str | Path = ".") -> EntityDef:
    """Build an :class:`EntityDef` from a parsed TOML document; ``folder`` holds the schema file that it may name."""
    name = doc.get("name")
    if not isinstance(name, str) or not name:
        raise DefinitionError("an entity definition needs a non-empty 'name'")
    raw_attrs = doc.get("attributes")
    if not isinstance(raw_attrs, Mapping) or not raw_attrs:
        raise DefinitionError(f"entity {name}: no attributes")
    attrs = []
    for attr_name, body in raw_attrs.items():
        where = f"entity {name}, attribute {attr_name}"
        if not isinstance(body, Mapping) or "fn" not in body:
            raise DefinitionError(f"{where}: needs 'fn'")
        sources = tuple(_as_source(s, where) for s in body.get("sources", []))
        attrs.append(Attribute(attr_name, str(body["fn"]), sources))
    schema = avro_schema = None
    if "schema" in doc and "schema_file" in doc:
        raise DefinitionError(f"entity {name}: give either 'schema' or 'schema_file', not both")
    if "schema_file" in doc:
        avro_schema = Path(folder, doc["schema_file"]).read_text(encoding="utf-8")
    if "schema" in doc:
        schema = tuple(
            Field(str(f["name"]), str(f["type"]), bool(f.get("required", True)), f.get("default"))
            for f in doc["schema"]
        )
    return EntityDef(
        name,
        tuple(attrs),
        schema,
        dict(doc.get("keys", {})),
        doc.get("unique_output"),
        avro_schema,
    )


def load_definition(path: str | Path) -> EntityDef:
    """Read one entity definition from a TOML file."""
    with open(path, "rb") as fh:
        return parse_definition(tomllib.load(fh), Path(path).parent)


def load_definitions(paths: Iterable[str | Path]) -> list[EntityDef]:
    """Read entity definitions from TOML files, in the order given."""
    return [load_definition(p) for p in paths]
