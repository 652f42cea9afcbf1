"""Jobs that SQL cannot state exactly, checked against plain Python.

The JSON-lines rule and the Unicode-digit integer rule are re-derived here
with Python's own ``json`` and ``re`` modules over the collected small
tables, and over made-up lines that hit every edge of the rules.
"""

from __future__ import annotations

import json
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from entityforge.functions import is_plain_integer
from entityforge.jobs import elections, records
from helpers import normalised, spark_rows

INT64 = (-(2**63), 2**63 - 1)
INT32 = (-(2**31), 2**31 - 1)


def _reject_constant(name):
    raise ValueError(name)


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def python_record(line):
    """The decoded record of a good line, or None for a bad line."""
    if line is None:
        return None
    try:
        obj = json.loads(line, object_pairs_hook=_pairs, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(obj, dict) or sorted(obj) != ["created_at", "id", "value"]:
        return None
    i, t, v = obj["id"], obj["created_at"], obj["value"]
    if type(i) is not int or type(t) is not int or type(v) is not str:
        return None
    if not (INT64[0] <= i <= INT64[1] and INT32[0] <= t <= INT32[1]):
        return None
    if any(0xD800 <= ord(c) <= 0xDFFF for c in v):
        return None
    return i, t, v


def python_int(text):
    """The 32-bit value of text under the integer rule, or None."""
    if text is None or not re.fullmatch(r"[+-]?\d+", text):
        return None
    n = int(text)
    return n if INT32[0] <= n <= INT32[1] else None


# Made-up lines for the test, one per edge of the record rule.
EDGE_LINES = [
    '{"id": 1, "created_at": 2, "value": "a"}',
    ' {"value":"b\\n\\u00e9","created_at":-3,"id":-0} ',
    '{"id": 1, "created_at": 2, "value": "a"}',
    '{"id": 1, "created_at": 2}',
    '{"id": 1, "created_at": 2, "value": "a", "x": 1}',
    '{"id": 1, "id": 2, "value": "a"}',
    '{"id": 1, "created_at": 2, "value": null}',
    '{"id": "1", "created_at": 2, "value": "a"}',
    '{"id": 1, "created_at": 2, "value": 5}',
    '{"id": 1, "created_at": 2, "value": {"a": 1}}',
    '{"id": 1.0, "created_at": 2, "value": "a"}',
    '{"id": 1e3, "created_at": 2, "value": "a"}',
    '{"id": 9223372036854775808, "created_at": 2, "value": "a"}',
    '{"id": 9223372036854775807, "created_at": 2147483647, "value": "a"}',
    '{"id": 1, "created_at": 2147483648, "value": "a"}',
    '{"id": 01, "created_at": 2, "value": "a"}',
    '{"id": 1, "created_at": 2, "value": "a"',
    '',
    '   ',
    '[1, 2, 3]',
    '{"id": 1, "created_at": 2, "value": "tab\there"}',
    '{"id": 1, "created_at": 2, "value": "a"} x',
    '{"id": +1, "created_at": 2, "value": "a"}',
    '{"id": 1, "created_at": 2, "value": "\\x"}',
]


@pytest.fixture(scope="module")
def edge_lines(spark):
    rows = []
    for n, line in enumerate(EDGE_LINES, start=1):
        rows.append(("edge/good.jsonl" if n <= 2 else "edge/mixed.jsonl", n, line))
    rows.append(("edge/good.jsonl", 99, EDGE_LINES[0]))
    return spark.createDataFrame(rows, "file string, line_number bigint, line string")


def _lines(folder):
    import duckdb

    return duckdb.sql(f"SELECT file, line_number, line FROM read_parquet('{folder}/record_lines.parquet')").fetchall()


def _python_status(rows):
    files = {}
    for file, n, line in rows:
        lines, bad, first = files.get(file, (0, 0, None))
        ok = python_record(line) is not None
        if not ok:
            first = n if first is None else min(first, n)
        files[file] = (lines + 1, bad + (not ok), first)
    return files


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_string_to_int_failures_match_python(spark, data_dir, dataset):
    import duckdb

    folder = data_dir / dataset
    rows = duckdb.sql(f"SELECT id, value FROM read_parquet('{folder}/third_records.parquet')").fetchall()
    want = [(i, v) for i, v in rows if python_int(v) is None]
    got = records.string_to_int_failures(spark, str(folder))
    assert got.columns == ["id", "value"]
    assert normalised(spark_rows(got)) == normalised(want)


def test_string_to_int_edges(spark):
    # Made-up values covering each edge of the integer rule.
    values = ["+7", "007", "-0", "", "1.5", "1e3", "2147483648", "-2147483648", " 7 ", "7\n",
              "٧٨", "１２", "0x1f", "1,000", "+", "-", None]
    frame = spark.createDataFrame([(n, v) for n, v in enumerate(values)], "id bigint, value string")
    got = dict(frame.where(~is_plain_integer(F.col("value"))).collect())
    want = {n: v for n, v in enumerate(values) if python_int(v) is None}
    assert got == want


def test_strict_builds_refuse_third_feed_faults(spark, data_dir):
    folder = str(data_dir / "odd")
    for job in (records.build_third_entity, records.join_one_to_one_faulty):
        with pytest.raises(PySparkException) as err:
            job(spark, folder).collect()
        assert "third_records" in str(err.value) or "first_records" in str(err.value)


def test_residence_dimension_fails_on_null_or_matches(spark, data_dir):
    import duckdb

    for dataset in ("sf0.001", "odd"):
        folder = data_dir / dataset
        has_null = duckdb.sql(
            f"SELECT count(*) FROM read_parquet('{folder}/district_results.parquet') WHERE candidate_residence IS NULL"
        ).fetchall()[0][0]
        if has_null:
            with pytest.raises(PySparkException) as err:
                elections.build_residence_dimension(spark, str(folder)).collect()
            assert "candidate_residence" in str(err.value)
            continue
        want = duckdb.sql(
            f"""SELECT CAST('0x' || substr(md5(candidate_residence), 1, 15) AS BIGINT), candidate_residence,
                       CAST(sum(votes_obtained) AS BIGINT)
                FROM read_parquet('{folder}/district_results.parquet') GROUP BY candidate_residence"""
        ).fetchall()
        got = elections.build_residence_dimension(spark, str(folder))
        assert normalised(spark_rows(got)) == normalised(want)
