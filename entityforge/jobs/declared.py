"""Building every entity declared in a folder of TOML definition files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from entityforge.functions.registry import FunctionRegistry
from entityforge.plans.build import BuildResult, EntityBuilder
from entityforge.plans.definition import EntityDef, load_definitions
from entityforge.sources.avro import read_avro
from entityforge.sources.tables import entity_folder

DEFINITIONS = Path(__file__).resolve().parent.parent / "definitions"

REPORTED_VALUES_SQL = "SELECT DISTINCT id, value FROM third_records"


def declared_entities(definitions: str | Path = DEFINITIONS) -> list[EntityDef]:
    """The entities declared by the ``*.toml`` files of a folder."""
    return load_definitions(sorted(Path(definitions).glob("*.toml")))


def source_table(spark: SparkSession, tables_folder: str, definitions: str | Path, name: str) -> DataFrame:
    """The stored table ``name``.

    A schema file ``<name>.avsc`` beside the definitions declares that the
    table is stored as Avro, in ``<tables_folder>/<name>.avro``, and is read
    under that schema. Other tables are Parquet.
    """
    schema = Path(definitions, f"{name}.avsc")
    if schema.exists():
        return read_avro(spark, os.path.join(tables_folder, f"{name}.avro"), schema.read_text(encoding="utf-8"))
    return spark.read.parquet(os.path.join(tables_folder, f"{name}.parquet"))


def write_declared(
    spark: SparkSession,
    tables_folder: str,
    definitions: str | Path,
    out_folder: str,
    sink_format: str = "avro",
    registry: FunctionRegistry | None = None,
) -> list[BuildResult]:
    """Build and write all entities declared in ``definitions`` over the
    tables of ``tables_folder``, into ``out_folder``, where they replace those of an earlier run. Tables that no entity
    defines are read by :func:`source_table`.
    ``registry`` holds the functions that definitions may name; without it
    these are the built-in ones."""
    entities = declared_entities(definitions)
    names = {e.name for e in entities}
    stored = sorted({t for e in entities for t in e.tables() if t not in names})
    tables = {t: source_table(spark, tables_folder, definitions, t) for t in stored}
    return EntityBuilder(spark, tables, registry, sink_format).write(entities, out_folder)


def build_declared(
    spark: SparkSession, tables_folder: str, definitions: str | Path, out_folder: str
) -> DataFrame:
    """:func:`write_declared`, reported as one row per written entity:
    ``entity``, ``folder`` (its folder name) and ``rows``."""
    results = write_declared(spark, tables_folder, definitions, out_folder)
    return spark.createDataFrame(
        [(r.entity, os.path.basename(r.folder), r.rows) for r in results],
        "entity string, folder string, rows bigint",
    )


def build_declared_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Build the entities declared in the package's definition folder."""
    return build_declared(spark, folder, DEFINITIONS, entity_folder(spark, "build_declared_entities"))
