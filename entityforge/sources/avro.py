"""Avro tables: reading under a declared reader schema and writing under a
declared writer schema.

Spark's Avro file format ships inside ``spark-sql``; it is addressed by its
class name so that no separate connector package is needed. A reader schema
reorders, drops, widens (``int`` to ``long``) and defaults fields by name,
with Avro's own resolution rules, while the scan still prunes columns and
pushes filters.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
    _parse_datatype_string,
)

from entityforge.errors import DefinitionError

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Spark SQL type names and the Avro types they are stored as.
AVRO_TYPES: dict[str, Any] = {
    "boolean": "boolean",
    "int": "int",
    "integer": "int",
    "bigint": "long",
    "long": "long",
    "float": "float",
    "double": "double",
    "string": "string",
    "binary": "bytes",
    "date": {"type": "int", "logicalType": "date"},
    "timestamp": {"type": "long", "logicalType": "timestamp-micros"},
    "timestamp_ntz": {"type": "long", "logicalType": "local-timestamp-micros"},
}


def avro_field_type(spark_type: str, name: str = "value") -> Any:
    """The Avro type of a Spark type's text; nested records are named after ``name``."""
    key = spark_type.strip().lower()
    return AVRO_TYPES[key] if key in AVRO_TYPES else _nested_type(_parse_datatype_string(spark_type), name)


def _nested_type(kind: DataType, name: str) -> Any:
    if isinstance(kind, DecimalType):
        return {"type": "bytes", "logicalType": "decimal", "precision": kind.precision, "scale": kind.scale}
    if isinstance(kind, ArrayType):
        return {"type": "array", "items": ["null", _nested_type(kind.elementType, name)]}
    if isinstance(kind, MapType) and isinstance(kind.keyType, StringType):
        return {"type": "map", "values": ["null", _nested_type(kind.valueType, name)]}
    if isinstance(kind, StructType):
        fields = [{"name": f.name, "type": ["null", _nested_type(f.dataType, f"{name}_{f.name}")]} for f in kind]
        return {"type": "record", "name": name, "fields": fields}
    if kind.simpleString() not in AVRO_TYPES:
        raise DefinitionError(f"no Avro type for Spark type {kind.simpleString()!r}")
    return AVRO_TYPES[kind.simpleString()]


def record_schema(name: str, fields: Sequence[tuple[str, str, bool, Any]]) -> str:
    """Avro record schema text for ``(name, spark_type, required, default)``
    fields. A field that is not required is a union with null; ``default``
    of ``None`` means no default. Only plain types carry their default in the
    schema; written rows hold it anyway."""
    out = []
    for fname, ftype, required, default in fields:
        avro_type = avro_field_type(ftype, fname)
        entry: dict[str, Any] = {"name": fname, "type": avro_type if required else ["null", avro_type]}
        if default is not None and isinstance(avro_type, str):
            entry["default"] = default
            if not required:
                entry["type"] = [avro_type, "null"]  # a default belongs to the first type
        out.append(entry)
    safe = "".join(ch if ch.isalnum() or ch == "_" else "_" for ch in name) or "record"
    if safe[0].isdigit():
        safe = "_" + safe
    return json.dumps({"type": "record", "name": safe, "fields": out})


def avro_writer(frame: DataFrame, schema: str | None = None) -> DataFrameWriter:
    """A writer of ``frame`` to Avro part files, optionally under the writer
    schema ``schema``. Its target must not exist yet."""
    writer = frame.write.format(AVRO_FORMAT).mode("errorifexists")
    return writer if schema is None else writer.option("avroSchema", schema)


def write_avro(frame: DataFrame, path: str, schema: str | None = None) -> None:
    """Write ``frame`` as a folder of Avro part files; see :func:`avro_writer`."""
    avro_writer(frame, schema).save(path)


def read_avro(spark: SparkSession, path: str, reader_schema: str | None = None) -> DataFrame:
    """Read a folder of Avro files, resolving each file's writer schema
    against ``reader_schema`` when one is given."""
    reader = spark.read.format(AVRO_FORMAT)
    if reader_schema is not None:
        reader = reader.option("avroSchema", reader_schema)
    return reader.load(path)
