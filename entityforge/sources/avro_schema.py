"""What an Avro schema file declares: the Spark type of each field, and how its values look in JSON.

A schema is first resolved, so that every type is an object or, for a union, a list.
Unions hold one type besides null, as no column can take more.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Any

from entityforge.errors import DefinitionError

SPARK_TYPES = {
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "bytes": "binary",
    "string": "string",
    "enum": "string",
    "fixed": "binary",
}
#: Logical types, with the number of their units in one of Spark's.
LOGICAL_TYPES = {
    "date": ("date", 1),
    "timestamp-millis": ("timestamp", 1000),
    "timestamp-micros": ("timestamp", 1),
    "local-timestamp-millis": ("timestamp_ntz", 1000),
    "local-timestamp-micros": ("timestamp_ntz", 1),
}


def resolve(schema: Any, named: dict[str, Any] | None = None, space: str = "") -> Any:
    """The schema with each name replaced by the type that it names."""
    named = {} if named is None else named
    if isinstance(schema, list):
        return [resolve(branch, named, space) for branch in schema]
    if isinstance(schema, str):
        if schema == "null" or schema in SPARK_TYPES and schema not in ("enum", "fixed"):
            return {"type": schema}
        full = schema if "." in schema or not space else f"{space}.{schema}"
        if named.get(full) is None:
            raise DefinitionError(f"type {schema} is not defined before its use, or holds itself")
        return named[full]
    kind = schema["type"]
    if isinstance(kind, (dict, list)):
        return resolve(kind, named, space)
    out = dict(schema)
    if kind in ("record", "enum", "fixed"):
        space = schema.get("namespace", space)
        full = schema["name"] if "." in schema["name"] or not space else f"{space}.{schema['name']}"
        space = full.rpartition(".")[0]
        named[full], out["name"] = None, full
        if kind == "record":
            out["fields"] = [{**f, "type": resolve(f["type"], named, space)} for f in schema["fields"]]
        named[full] = out
    elif kind == "array":
        out["items"] = resolve(schema["items"], named, space)
    elif kind == "map":
        out["values"] = resolve(schema["values"], named, space)
    elif kind not in SPARK_TYPES and kind != "null":
        return resolve(kind, named, space)
    return out


def value_type(resolved: Any) -> dict:
    """The type itself, or that of a union which is not null."""
    if not isinstance(resolved, list):
        return resolved
    branches = [b for b in resolved if b["type"] != "null"]
    if len(branches) != 1:
        raise DefinitionError("a union has to hold one type besides null")
    return branches[0]


def takes_null(resolved: Any) -> bool:
    return isinstance(resolved, list) and any(b["type"] == "null" for b in resolved)


def spark_type(resolved: Any) -> str:
    """The Spark type, as text, of a resolved schema."""
    node = value_type(resolved)
    kind, logical = node["type"], node.get("logicalType")
    if kind == "record":
        return "struct<" + ",".join(f"`{f['name']}`:{spark_type(f['type'])}" for f in node["fields"]) + ">"
    if kind == "array":
        return f"array<{spark_type(node['items'])}>"
    if kind == "map":
        return f"map<string,{spark_type(node['values'])}>"
    if logical == "decimal":
        return f"decimal({node['precision']},{node.get('scale', 0)})"
    if logical in LOGICAL_TYPES:
        return LOGICAL_TYPES[logical][0]
    if kind not in SPARK_TYPES:
        raise DefinitionError(f"no column can have the type {kind}")
    return SPARK_TYPES[kind]


def _whole(bits: int, units: int) -> Callable[[Any], int]:
    limit = 1 << (bits - 1)

    def read(value: Any) -> int:
        if type(value) is not int or not -limit <= value < limit:
            raise ValueError(f"no integer of {bits} bits")
        return value * units

    return read


def _fraction(value: Any) -> float:
    if type(value) not in (int, float) or not math.isfinite(value := float(value)):
        raise ValueError("no finite number")
    return value


def _text(value: Any) -> str:
    if type(value) is not str:
        raise ValueError("no string")
    if not value.isascii():
        value.encode()  # fails on half a surrogate pair, which no text can hold
    return value


def _boolean(value: Any) -> bool:
    if type(value) is not bool:
        raise ValueError("no boolean")
    return value


def json_reader(resolved: Any, exact: bool = False) -> Callable[[Any], Any]:
    """A function from a parsed JSON value to the value of this type; it raises ValueError on any other value.

    Values have Avro's JSON encoding: one of a union is null or an object that names the branch, such
    as ``{"string": "x"}``, and bytes are text of the characters up to U+00FF. A field that is
    missing takes its default. With ``exact``, no record may have fields that the schema lacks.
    """
    if isinstance(resolved, list):
        inner, null = value_type(resolved), takes_null(resolved)
        branch, read = inner.get("name", inner["type"]), json_reader(inner, exact)

        def union(value: Any) -> Any:
            if value is None and null:
                return None
            if type(value) is not dict or list(value) != [branch]:
                raise ValueError("no branch of the union")
            return read(value[branch])

        return union
    kind = resolved["type"]
    if resolved.get("logicalType") == "decimal":
        raise DefinitionError("no JSON conversion to decimals")
    if kind in ("int", "long"):
        return _whole(32 if kind == "int" else 64, LOGICAL_TYPES.get(resolved.get("logicalType"), ("", 1))[1])
    if kind == "record":
        return _record(resolved, exact)
    if kind == "array":
        item = json_reader(resolved["items"], exact)

        def array(value: Any) -> list:
            if type(value) is not list:
                raise ValueError("no list")
            return [item(v) for v in value]

        return array
    if kind == "map":
        entry = json_reader(resolved["values"], exact)

        def mapping(value: Any) -> list:
            if type(value) is not dict:
                raise ValueError("no map")
            return [(_text(k), entry(v)) for k, v in value.items()]

        return mapping
    if kind == "enum":
        symbols = frozenset(resolved["symbols"])

        def symbol(value: Any) -> str:
            if type(value) is not str or value not in symbols:
                raise ValueError("no symbol of the enum")
            return value

        return symbol
    if kind in ("bytes", "fixed"):

        def data(value: Any) -> bytes:
            value = _text(value).encode("latin-1")
            if len(value) != resolved.get("size", len(value)):
                raise ValueError("another size")
            return value

        return data
    return {"boolean": _boolean, "string": _text, "float": _fraction, "double": _fraction}[kind]


def _record(resolved: dict, exact: bool) -> Callable[[Any], dict]:
    readers = {f["name"]: json_reader(f["type"], exact) for f in resolved["fields"]}
    defaults = {}
    for field in resolved["fields"]:
        if "default" in field:
            # The default of a union belongs to its first type and doesn't name it.
            first = field["type"][0] if isinstance(field["type"], list) else field["type"]
            value = field["default"]
            defaults[field["name"]] = None if first["type"] == "null" else json_reader(first, exact)(value)

    def record(value: Any) -> dict:
        if type(value) is not dict or exact and not value.keys() <= readers.keys():
            raise ValueError("no record of the schema")
        out = {}
        for name, read in readers.items():
            if name in value:
                out[name] = read(value[name])
            elif name in defaults:
                out[name] = defaults[name]
            else:
                raise ValueError(f"{name} is missing")
        return out

    return record
