"""Jobs over the keyed record exports ``first_records``, ``second_records``
and the unconstrained feed ``third_records``.

The ``example`` entity copies, parses and combines columns of the two
exports joined strictly on ``id``; ``other`` reads ``example`` and
``second_records``; ``summary`` reads ``other`` and ``first_records``. The
key reports (null, repeated and missing keys) say why a strict build over a
feed fails, so that the feed can be repaired.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityforge.functions import is_plain_integer
from entityforge.operators import keyed
from entityforge.plans.build import EntityBuilder
from entityforge.plans.definition import Attribute, EntityDef, Field, Source
from entityforge.sources import avro
from entityforge.sources.tables import entity_folder, new_run_folder

FIRST, SECOND, THIRD = "first_records", "second_records", "third_records"

# Declared schema of every keyed record table; all fields required.
RECORD_FIELDS = (Field("id", "bigint"), Field("created_at", "int"), Field("value", "string"))
RECORD_DDL = "id BIGINT, created_at INT, value STRING"


def read_records(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a keyed record table under its declared schema."""
    return spark.read.schema(RECORD_DDL).parquet(os.path.join(folder, f"{name}.parquet"))


def record_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_records(spark, folder, n) for n in names}


def _attr(name: str, fn: str, *sources: tuple) -> Attribute:
    return Attribute(name, fn, tuple(Source(t, tuple(cols)) for t, cols in sources))


def example_entity(first: str = FIRST, second: str = SECOND) -> EntityDef:
    """The example entity over two keyed exports joined on ``id``."""
    return EntityDef(
        "example",
        (
            _attr("id", "identity", (first, ["id"])),
            _attr("time", "identity", (first, ["created_at"])),
            _attr("first", "identity", (first, ["value"])),
            _attr("second", "stringToInt", (second, ["value"])),
            _attr("combine_columns", "combineStrings", (first, ["id", "value"])),
            _attr("combine_tables", "combineStrings", (first, ["value"]), (second, ["value"])),
        ),
        schema=(
            Field("id", "bigint"),
            Field("time", "int"),
            Field("first", "string"),
            Field("second", "int"),
            Field("combine_columns", "string"),
            Field("combine_tables", "string"),
        ),
    )


OTHER = EntityDef(
    "other",
    (
        _attr("id", "identity", ("example", ["id"])),
        _attr("time", "identity", ("example", ["time"])),
        _attr("value", "combineStrings", ("example", ["first"]), (SECOND, ["value"])),
    ),
    schema=(Field("id", "bigint"), Field("time", "int"), Field("value", "string")),
)

SUMMARY = EntityDef(
    "summary",
    (
        _attr("id", "identity", ("other", ["id"])),
        _attr("value", "combineStrings", ("other", ["value"]), (FIRST, ["created_at"])),
    ),
    schema=(Field("id", "bigint"), Field("value", "string")),
)

EXAMPLE_DIGEST = EntityDef(
    "example_digest",
    (
        _attr("id", "identity", ("example", ["id"])),
        _attr("label", "combineStrings", ("example", ["first", "second"])),
    ),
    schema=(Field("id", "bigint"), Field("label", "string")),
)

THIRD_ENTITY = EntityDef(
    "third",
    (
        _attr("id", "identity", (FIRST, ["id"])),
        _attr("time", "identity", (FIRST, ["created_at"])),
        _attr("third", "stringToInt", (THIRD, ["value"])),
    ),
    schema=(Field("id", "bigint"), Field("time", "int"), Field("third", "int")),
)


def typed_entity(name: str, table: str) -> EntityDef:
    """A keyed export with its value as a number."""
    return EntityDef(
        name,
        (
            _attr("id", "identity", (table, ["id"])),
            _attr("number", "stringToInt", (table, ["value"])),
            _attr("created", "identity", (table, ["created_at"])),
        ),
        schema=(Field("id", "bigint"), Field("number", "int"), Field("created", "int")),
    )


TYPED_SECOND = typed_entity("typed_second", SECOND)


def _write_and_read(
    spark: SparkSession, job: str, tables: dict[str, DataFrame], entities: list[EntityDef], result: str
) -> DataFrame:
    builder = EntityBuilder(spark, tables)
    written = {r.entity: r for r in builder.write(entities, entity_folder(spark, job))}
    target = next(e for e in entities if e.name == result)
    return builder.read_output(target, written[result].folder)


def build_example_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write ``example``; return the rows written."""
    tables = record_tables(spark, folder, FIRST, SECOND)
    return _write_and_read(spark, "build_example_entity", tables, [example_entity()], "example")


def build_other_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Build ``example``, then ``other`` from it; write both, return ``other``."""
    tables = record_tables(spark, folder, FIRST, SECOND)
    return _write_and_read(spark, "build_other_entity", tables, [example_entity(), OTHER], "other")


def build_entity_set(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write ``other`` and ``example`` together; the definitions
    are given downstream first, and the builder orders them. Returns one row
    per written entity: ``entity``, ``folder`` (its folder name) and ``rows``."""
    tables = record_tables(spark, folder, FIRST, SECOND)
    builder = EntityBuilder(spark, tables)
    results = builder.write([OTHER, example_entity()], entity_folder(spark, "build_entity_set"))
    return spark.createDataFrame(
        [(r.entity, os.path.basename(r.folder), r.rows) for r in results],
        "entity string, folder string, rows bigint",
    )


def entity_chain_three_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Build ``example``, ``other`` and ``summary`` in one run (given in
    reverse order) and return ``summary``."""
    tables = record_tables(spark, folder, FIRST, SECOND)
    return _write_and_read(
        spark, "entity_chain_three_levels", tables, [SUMMARY, OTHER, example_entity()], "summary"
    )


def entity_as_source(spark: SparkSession, folder: str) -> DataFrame:
    """An entity, ``example_digest``, whose only source is ``example``
    built in the same run; a stored table named ``example`` is ignored."""
    tables = record_tables(spark, folder, FIRST, SECOND)
    return _write_and_read(spark, "entity_as_source", tables, [EXAMPLE_DIGEST, example_entity()], "example_digest")


def build_third_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Build an entity from ``first_records`` and the unconstrained third
    feed. The strict build fails on the feed's key and value faults."""
    tables = record_tables(spark, folder, FIRST, THIRD)
    return _write_and_read(spark, "build_third_entity", tables, [THIRD_ENTITY], "third")


def project_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Several attributes over ``first_records`` alone, one row per id."""
    entity = EntityDef(
        "projected",
        (
            _attr("id", "identity", (FIRST, ["id"])),
            _attr("time", "identity", (FIRST, ["created_at"])),
            _attr("text", "identity", (FIRST, ["value"])),
            _attr("id_time", "combineStrings", (FIRST, ["id", "created_at"])),
            _attr("all_columns", "combineStrings", (FIRST, ["id", "created_at", "value"])),
        ),
    )
    return EntityBuilder(spark, record_tables(spark, folder, FIRST)).build([entity])["projected"]


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Attributes defined in one order, output in the schema's order, with
    a defaulted field and a widened one."""
    entity = EntityDef(
        "conformed",
        (
            _attr("number", "stringToInt", (SECOND, ["value"])),
            _attr("id", "identity", (SECOND, ["id"])),
            _attr("created_at", "identity", (SECOND, ["created_at"])),
        ),
        schema=(
            Field("id", "bigint"),
            Field("status", "string", True, "new"),
            Field("number", "bigint"),
            Field("created_at", "int"),
        ),
    )
    return EntityBuilder(spark, record_tables(spark, folder, SECOND)).build([entity])["conformed"]


def fn_string_to_int(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every ``second_records`` value as a 32-bit integer."""
    entity = EntityDef(
        "parsed",
        (_attr("id", "identity", (SECOND, ["id"])), _attr("number", "stringToInt", (SECOND, ["value"]))),
        schema=(Field("id", "bigint"), Field("number", "int")),
    )
    return EntityBuilder(spark, record_tables(spark, folder, SECOND)).build([entity])["parsed"]


def string_to_int_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of ``third_records`` whose value the integer parser rejects."""
    third = read_records(spark, folder, THIRD)
    return third.where(~is_plain_integer(F.col("value"))).select("id", "value")


def mode_all(spark: SparkSession, folder: str) -> DataFrame:
    """``second_records`` with every column in explicit ALL mode."""
    entity = EntityDef(
        "all_modes",
        tuple(
            Attribute(c, "identity", (Source(SECOND, (c,), ("ALL",)),)) for c in ("id", "created_at", "value")
        ),
    )
    return EntityBuilder(spark, record_tables(spark, folder, SECOND)).build([entity])["all_modes"]


def join_one_to_one(spark: SparkSession, folder: str) -> DataFrame:
    """Strict one-to-one join of the two exports."""
    return _strict_pair(spark, folder, SECOND, "second")


def join_one_to_one_faulty(spark: SparkSession, folder: str) -> DataFrame:
    """Strict one-to-one join of ``first_records`` with the third feed,
    which fails on the feed's key faults."""
    return _strict_pair(spark, folder, THIRD, "third")


def _strict_pair(spark: SparkSession, folder: str, other: str, prefix: str) -> DataFrame:
    tables = record_tables(spark, folder, FIRST, other)
    joined = keyed.strict_join_tables(tables, "id")
    return joined.select(
        "id",
        F.col(f"{FIRST}.created_at").alias("first_created"),
        F.col(f"{FIRST}.value").alias("first_value"),
        F.col(f"{other}.created_at").alias(f"{prefix}_created"),
        F.col(f"{other}.value").alias(f"{prefix}_value"),
    )


def combine_across_sources_order(spark: SparkSession, folder: str) -> DataFrame:
    """One function over columns of two sources: arguments follow source
    order, then column order within each source."""
    entity = EntityDef(
        "mixed",
        (
            _attr("id", "identity", (FIRST, ["id"])),
            _attr("mixed", "combineStrings", (FIRST, ["value", "id"]), (SECOND, ["value", "created_at"])),
        ),
    )
    return EntityBuilder(spark, record_tables(spark, folder, FIRST, SECOND)).build([entity])["mixed"]


def key_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each ``third_records`` row paired with its key."""
    return keyed.key_by(read_records(spark, folder, THIRD), "id", THIRD)


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of ``first_records`` and ``third_records`` with their origin."""
    return keyed.union_sources(record_tables(spark, folder, FIRST, THIRD))


def cogroup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per id from ``first_records`` and ``third_records``."""
    return keyed.per_key_counts(record_tables(spark, folder, FIRST, THIRD), "id", ["first_rows", "third_rows"])


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated non-null ids of each record table."""
    return keyed.duplicate_keys(record_tables(spark, folder, FIRST, SECOND, THIRD))


def missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ids held by exactly one of ``first_records`` and ``third_records``."""
    return keyed.missing_keys(FIRST, read_records(spark, folder, FIRST), THIRD, read_records(spark, folder, THIRD))


def null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a null id in each record table."""
    return keyed.null_key_counts(record_tables(spark, folder, FIRST, SECOND, THIRD))


def key_fault_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Key faults of the three record tables taken as one strict join."""
    return keyed.key_fault_summary(record_tables(spark, folder, FIRST, SECOND, THIRD))


# Writer and reader schemas of the reader-schema round trip.
FIRST_WRITER_SCHEMA = avro.record_schema(FIRST, [("id", "bigint", True, None), ("created_at", "int", True, None),
                                                 ("value", "string", True, None)])
FIRST_READER_SCHEMA = avro.record_schema(FIRST, [("id", "bigint", True, None), ("origin", "string", True, "first"),
                                                 ("created_at", "bigint", True, None)])


def read_with_reader_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Store ``first_records`` as Avro under its own schema, then read it
    through a reader schema that reorders, drops, widens and defaults."""
    path = os.path.join(new_run_folder(spark, "read_with_reader_schema"), FIRST)
    avro.write_avro(read_records(spark, folder, FIRST), path, FIRST_WRITER_SCHEMA)
    return avro.read_avro(spark, path, FIRST_READER_SCHEMA)


def entity_sink_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``typed_second`` under its output schema and read it back."""
    tables = record_tables(spark, folder, SECOND)
    return _write_and_read(spark, "entity_sink_roundtrip", tables, [TYPED_SECOND], "typed_second")


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their own names; each states what the job of the same stem returns.

EXAMPLE_ENTITY_SQL = """
SELECT f.id, f.created_at AS time, f.value AS first, CAST(s.value AS INTEGER) AS second,
       CAST(f.id AS VARCHAR) || '-' || f.value AS combine_columns,
       f.value || '-' || s.value AS combine_tables
FROM first_records f JOIN second_records s ON f.id = s.id
"""

OTHER_ENTITY_SQL = """
SELECT f.id, f.created_at AS time, f.value || '-' || s.value AS value
FROM first_records f JOIN second_records s ON f.id = s.id
"""

ENTITY_SET_SQL = """
SELECT 'example' AS entity, 'example_results' AS folder, COUNT(*) AS rows FROM first_records
UNION ALL
SELECT 'other', 'other_results', COUNT(*) FROM first_records
"""

SUMMARY_ENTITY_SQL = """
SELECT f.id, f.value || '-' || s.value || '-' || CAST(f.created_at AS VARCHAR) AS value
FROM first_records f JOIN second_records s ON f.id = s.id
"""

EXAMPLE_DIGEST_SQL = """
SELECT f.id, f.value || '-' || CAST(CAST(s.value AS INTEGER) AS VARCHAR) AS label
FROM first_records f JOIN second_records s ON f.id = s.id
"""

PROJECTED_ATTRIBUTES_SQL = """
SELECT id, created_at AS time, value AS text,
       CAST(id AS VARCHAR) || '-' || CAST(created_at AS VARCHAR) AS id_time,
       CAST(id AS VARCHAR) || '-' || CAST(created_at AS VARCHAR) || '-' || value AS all_columns
FROM first_records
"""

CONFORMED_SECOND_SQL = """
SELECT id, 'new' AS status, CAST(CAST(value AS INTEGER) AS BIGINT) AS number, created_at
FROM second_records
"""

PARSED_SECOND_SQL = "SELECT id, CAST(value AS INTEGER) AS number FROM second_records"

SECOND_ALL_MODES_SQL = "SELECT id, created_at, value FROM second_records"

FIRST_SECOND_JOIN_SQL = """
SELECT f.id, f.created_at AS first_created, f.value AS first_value,
       s.created_at AS second_created, s.value AS second_value
FROM first_records f JOIN second_records s ON f.id = s.id
"""

MIXED_ARGUMENTS_SQL = """
SELECT f.id, f.value || '-' || CAST(f.id AS VARCHAR) || '-' || s.value || '-' || CAST(s.created_at AS VARCHAR) AS mixed
FROM first_records f JOIN second_records s ON f.id = s.id
"""

KEYED_THIRD_SQL = """
SELECT id, {'created_at': created_at, 'value': value} AS third_records FROM third_records
"""

UNION_WITH_ORIGIN_SQL = """
SELECT 'first_records' AS origin, id, created_at, value FROM first_records
UNION ALL
SELECT 'third_records', id, created_at, value FROM third_records
"""

ROWS_PER_KEY_SQL = """
SELECT id, COUNT(*) FILTER (WHERE t = 1) AS first_rows, COUNT(*) FILTER (WHERE t = 3) AS third_rows
FROM (SELECT id, 1 AS t FROM first_records UNION ALL SELECT id, 3 FROM third_records)
GROUP BY id
"""

REPEATED_KEYS_SQL = """
SELECT source, id, COUNT(*) AS rows FROM (
  SELECT 'first_records' AS source, id FROM first_records
  UNION ALL SELECT 'second_records', id FROM second_records
  UNION ALL SELECT 'third_records', id FROM third_records)
WHERE id IS NOT NULL GROUP BY source, id HAVING COUNT(*) >= 2
"""

ONE_SIDED_KEYS_SQL = """
SELECT COALESCE(f.id, t.id) AS id,
       CASE WHEN f.id IS NULL THEN 'first_records' ELSE 'third_records' END AS missing_from
FROM (SELECT DISTINCT id FROM first_records WHERE id IS NOT NULL) f
FULL OUTER JOIN (SELECT DISTINCT id FROM third_records WHERE id IS NOT NULL) t ON f.id = t.id
WHERE f.id IS NULL OR t.id IS NULL
"""

NULL_KEY_COUNTS_SQL = """
SELECT 'first_records' AS source, COUNT(*) FILTER (WHERE id IS NULL) AS rows FROM first_records
UNION ALL SELECT 'second_records', COUNT(*) FILTER (WHERE id IS NULL) FROM second_records
UNION ALL SELECT 'third_records', COUNT(*) FILTER (WHERE id IS NULL) FROM third_records
"""

KEY_FAULTS_SQL = """
WITH tagged AS (
  SELECT 'first_records' AS source, id FROM first_records
  UNION ALL SELECT 'second_records', id FROM second_records
  UNION ALL SELECT 'third_records', id FROM third_records),
per_key AS (SELECT source, id, COUNT(*) AS n FROM tagged WHERE id IS NOT NULL GROUP BY source, id),
all_keys AS (SELECT DISTINCT id FROM per_key),
sources AS (SELECT * FROM (VALUES ('first_records'), ('second_records'), ('third_records')) v(source)),
missing AS (
  SELECT s.source, COUNT(*) AS missing_ids FROM sources s CROSS JOIN all_keys k
  LEFT JOIN per_key p ON p.source = s.source AND p.id = k.id
  WHERE p.id IS NULL GROUP BY s.source),
stats AS (
  SELECT s.source,
         (SELECT COUNT(*) FROM tagged t WHERE t.source = s.source) AS rows,
         (SELECT COUNT(*) FROM per_key p WHERE p.source = s.source) AS distinct_ids,
         (SELECT COUNT(*) FROM per_key p WHERE p.source = s.source AND p.n >= 2) AS repeated_ids,
         (SELECT COUNT(*) FROM tagged t WHERE t.source = s.source AND t.id IS NULL) AS null_ids,
         COALESCE(m.missing_ids, 0) AS missing_ids
  FROM sources s LEFT JOIN missing m ON m.source = s.source)
SELECT *, (repeated_ids = 0 AND null_ids = 0 AND missing_ids = 0) AS strict_ok FROM stats
"""

READER_SCHEMA_SQL = "SELECT id, 'first' AS origin, CAST(created_at AS BIGINT) AS created_at FROM first_records"

TYPED_SECOND_SQL = "SELECT id, CAST(value AS INTEGER) AS number, created_at AS created FROM second_records"
