"""Converting JSON lines to typed records under any Avro schema.

Lines arrive as rows ``(file, line_number, line)``. A line is good when its whole text is one
JSON object that the schema takes (see :func:`entityforge.sources.avro_schema.json_reader`).
A file converts only when all of its lines are good. Every line is parsed once; what
it holds, or that it is bad, is stored, and all that follows reads that.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from entityforge.errors import DefinitionError
from entityforge.sources import avro
from entityforge.sources.avro_schema import json_reader, resolve, spark_type


def _object(members: list[tuple[str, Any]]) -> dict[str, Any]:
    found = dict(members)
    if len(found) != len(members):
        raise ValueError("a name occurs twice")
    return found


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def typed_records(lines: DataFrame, schema: dict, exact: bool = False) -> DataFrame:
    """``file``, ``line_number`` and ``record``: a struct with the schema's fields, null when the line is bad.

    Fields that the schema lacks are ignored, or make a line bad with ``exact``.
    """
    resolved = resolve({"type": "record", "name": "line", **schema})  # the fields alone will do
    if resolved["type"] != "record":
        raise DefinitionError("lines hold records, so the schema has to be one")
    read, kind = json_reader(resolved, exact), _parse_datatype_string(spark_type(resolved))
    stored = to_arrow_type(kind)

    def record(decoder: json.JSONDecoder, line: str | None) -> dict | None:
        try:
            return read(decoder.decode((line or "").strip(" \t\r\n")))
        except (ValueError, OverflowError, RecursionError):
            return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = json.JSONDecoder(object_pairs_hook=_object, parse_constant=_refuse)
        for batch in batches:
            records = pa.array([record(decoder, line) for line in batch.column("line").to_pylist()], stored)
            columns = [batch.column("file"), batch.column("line_number"), records]
            yield pa.RecordBatch.from_arrays(columns, names=["file", "line_number", "record"])

    rows = lines.select("file", "line_number", "line")
    return rows.mapInArrow(run, StructType([*rows.schema.fields[:2], StructField("record", kind)]))


def convert_files(
    spark: SparkSession, lines: DataFrame, schema_file: str | Path, folder: str, exact: bool = False
) -> DataFrame:
    """Convert every file whose lines are all good.

    Writes the records as ``<folder>/records`` (Avro, under the schema) and one
    row per other file as ``<folder>/failed_files``: ``file``, ``lines``,
    ``bad_lines`` and ``first_bad_line``. Returns ``file``, ``line_number`` and ``record`` of the
    converted files.
    """
    text = Path(schema_file).read_text(encoding="utf-8")
    typed_records(lines, json.loads(text), exact).write.parquet(f"{folder}/checked_lines")
    checked = spark.read.parquet(f"{folder}/checked_lines")
    bad = F.col("record").isNull()
    status = checked.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(bad).alias("bad_lines"),
        F.min(F.when(bad, F.col("line_number"))).alias("first_bad_line"),
    )
    status.where("bad_lines > 0").write.parquet(f"{folder}/failed_files")
    failed = spark.read.parquet(f"{folder}/failed_files").select("file")
    converted = checked.join(failed, "file", "left_anti")
    avro.write_avro(converted.select("record.*"), f"{folder}/records", text)
    return converted
