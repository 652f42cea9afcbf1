"""One case per edge of the built-in attribute functions.

Values are made up for the test. Functions that must reject a value fail
the job with a raised error; the others return exactly the values listed.
"""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from entityforge import DefinitionError
from entityforge.functions import builtin


def _one(spark, expr, ddl="a string, b string", row=("x", "y")):
    frame = spark.createDataFrame([row], ddl)
    return frame.select(expr.alias("r")).collect()[0].r


def test_identity_ignores_extra_arguments(spark):
    assert _one(spark, builtin.identity(F.col("a"), F.col("b"))) == "x"


def test_functions_without_arguments_are_definition_errors():
    for fn in (builtin.identity, builtin.string_to_int, builtin.keep_english_name, builtin.surrogate_key, builtin.sum_of):
        with pytest.raises(DefinitionError):
            fn()


@pytest.mark.parametrize("text,value", [("+7", 7), ("007", 7), ("-0", 0), ("٤٢", 42), ("-2147483648", -(2**31))])
def test_string_to_int_accepts(spark, text, value):
    assert _one(spark, builtin.string_to_int(F.col("a")), row=(text, None)) == value


@pytest.mark.parametrize("text", ["", "1.5", "1e3", "2147483648", " 7 ", "7\n", "abc", None])
def test_string_to_int_rejects(spark, text):
    with pytest.raises(PySparkException, match="stringToInt"):
        _one(spark, builtin.string_to_int(F.col("a")), row=(text, None))


def test_combine_strings(spark):
    assert _one(spark, builtin.combine_strings(F.col("a"), F.col("b"))) == "x-y"
    assert _one(spark, builtin.combine_strings()) == ""
    assert _one(spark, builtin.combine_strings(F.col("a"), F.col("b")), "a double, b int", (1e7, 3)) == "1.0E7-3"
    with pytest.raises(PySparkException, match="combineStrings: null"):
        _one(spark, builtin.combine_strings(F.col("a"), F.col("b")), row=("x", None))


@pytest.mark.parametrize(
    "label,name", [("Quebec/Québec", "Quebec"), ("", ""), ("/x", ""), ("a /b/c", "a "), ("Ontario", "Ontario"),
                   ("Côte—Nord/x", "Côte—Nord")]
)
def test_keep_english_name(spark, label, name):
    assert _one(spark, builtin.keep_english_name(F.col("a")), row=(label, None)) == name


@pytest.mark.parametrize("label", ["/", "///", None])
def test_keep_english_name_rejects(spark, label):
    with pytest.raises(PySparkException, match="keepEnglishName"):
        _one(spark, builtin.keep_english_name(F.col("a")), row=(label, None))


def test_surrogate_key(spark):
    one = _one(spark, builtin.surrogate_key(F.col("a")), row=("Ontario", None))
    assert one == 333457588597702254
    split_1 = _one(spark, builtin.surrogate_key(F.col("a"), F.col("b")), row=("ab", "c"))
    split_2 = _one(spark, builtin.surrogate_key(F.col("a"), F.col("b")), row=("a", "bc"))
    assert split_1 != split_2
    assert 0 <= split_1 < 2**60 and 0 <= split_2 < 2**60
    with pytest.raises(PySparkException):
        _one(spark, builtin.surrogate_key(F.col("a"), F.col("b")), row=("a", None))


def test_sum_of(spark):
    ddl = "a bigint, b bigint"
    assert _one(spark, builtin.sum_of(F.col("a")), ddl, (None, 1)) is None
    assert _one(spark, builtin.sum_of(F.col("a"), F.col("b")), ddl, (2, 3)) == 5
    with pytest.raises(PySparkException, match="sum: null"):
        _one(spark, builtin.sum_of(F.col("a"), F.col("b")), ddl, (2, None))
    with pytest.raises(PySparkException, match="sum: overflow"):
        _one(spark, builtin.sum_of(F.col("a"), F.col("b")), ddl, (2**63 - 1, 1))


def test_surrogate_collisions_found_with_a_weak_key(spark):
    from entityforge.operators.surrogates import surrogate_collisions

    # Made-up labels; the key is the label's length, so equal lengths collide.
    labels = ["ab", "cd", "ab", "xyz", "q", None, "ef"]
    frame = spark.createDataFrame([(v,) for v in labels], "province string")
    got = sorted(tuple(r) for r in surrogate_collisions(frame, ["province"], F.length, "t").collect())
    assert got == [("t", 2, 3, '{"province":"ab"}', '{"province":"ef"}')]
