"""The built-in attribute functions, as Spark ``Column`` expressions.

Each function takes the attribute's arguments as Columns, in source order and
then column order, and returns one Column. Everything stays inside Catalyst,
so the functions fold into whole-stage code generation and need no Python
worker. Where a function must reject its input (text that is not an integer,
a null argument) it raises with ``raise_error`` from inside the expression,
which fails the Spark job with a message that names the offending value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from entityforge.errors import DefinitionError
from entityforge.functions.digits import decimal_digit_translation

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# An optional sign, then one or more ASCII digits, and nothing else. ``\z``
# rather than ``$``, because ``$`` also matches before a final line break.
_PLAIN_INTEGER = r"\A[+-]?[0-9]+\z"


def _text(col: Column) -> Column:
    return col.cast("string")


def _quoted(text: Column) -> Column:
    return F.coalesce(F.concat(F.lit("'"), text, F.lit("'")), F.lit("null"))


def _require_args(name: str, cols: tuple[Column, ...], at_least: int) -> None:
    if len(cols) < at_least:
        raise DefinitionError(f"function {name} needs at least {at_least} argument(s), got {len(cols)}")


def identity(*cols: Column) -> Column:
    """Copy the first argument unchanged; further arguments are ignored."""
    _require_args("identity", cols, 1)
    return cols[0]


def parse_int_or_null(value: Column) -> Column:
    """The 32-bit integer that ``value`` spells, or null when it spells none.

    The accepted form is an optional ``+`` or ``-`` followed by one or more
    decimal digits: any Unicode decimal digit counts, read by its value, and
    leading zeros are allowed. Blanks, line breaks, decimal points, exponents,
    grouping marks, base prefixes and values outside the 32-bit range do not
    parse. A null input gives null.
    """
    source, target = decimal_digit_translation()
    ascii_text = F.translate(_text(value), source, target)
    return F.when(ascii_text.rlike(_PLAIN_INTEGER), ascii_text.try_cast("int"))


def is_plain_integer(value: Column) -> Column:
    """True when ``string_to_int`` accepts ``value``; false for null."""
    return parse_int_or_null(value).isNotNull()


def string_to_int(*cols: Column) -> Column:
    """Parse the first argument's text as a signed base-10 32-bit integer.

    Fails the job, naming the value, on text outside the accepted form (see
    :func:`parse_int_or_null`) or on null.
    """
    _require_args("stringToInt", cols, 1)
    value = cols[0]
    return F.coalesce(
        parse_int_or_null(value),
        F.raise_error(F.concat(F.lit("stringToInt: not a 32-bit integer: "), _quoted(_text(value)))),
    )


def combine_strings(*cols: Column) -> Column:
    """Join the text of all arguments with ``-``; a null argument fails the job.

    Numbers render as decimal text, so ``(7, 'x')`` gives ``'7-x'``. With no
    arguments the result is the empty string.
    """
    if not cols:
        return F.lit("")
    texts = [_text(c) for c in cols]
    joined = F.concat_ws("-", *texts)
    any_null = F.lit(False)
    for t in texts:
        any_null = any_null | t.isNull()
    return F.when(any_null, F.raise_error(F.lit("combineStrings: null argument"))).otherwise(joined)


def keep_english_name(*cols: Column) -> Column:
    """The text before the first ``/`` of a bilingual label, or the whole text.

    ``'a /b'`` gives ``'a '`` and ``'/x'`` gives ``''``. A label made only of
    slashes has no part to keep and fails the job, as does null.
    """
    _require_args("keepEnglishName", cols, 1)
    text = _text(cols[0])
    return (
        F.when(text.isNull(), F.raise_error(F.lit("keepEnglishName: null argument")))
        .when(
            text.rlike(r"\A/+\z"),
            F.raise_error(F.concat(F.lit("keepEnglishName: label has only slashes: "), _quoted(text))),
        )
        .otherwise(F.substring_index(text, "/", 1))
    )


def surrogate_key(*cols: Column) -> Column:
    """A stable 64-bit surrogate id for the tuple of argument values.

    The id is the first 60 bits of the MD5 digest of the arguments' text, so
    it depends only on the values, never on the run, partitioning or row
    order, and two distinct tuples collide with odds near 1 in 2**60 per
    pair. With one argument the digest is taken of its text; with several,
    each text is prefixed by its length in bytes and a colon, so that
    ``('ab', 'c')`` and ``('a', 'bc')`` differ. A null argument fails the job.
    """
    _require_args("hash", cols, 1)
    texts = [_text(c) for c in cols]
    if len(texts) == 1:
        payload = texts[0]
    else:
        parts: list[Column] = []
        for t in texts:
            parts += [F.octet_length(t).cast("string"), F.lit(":"), t]
        payload = F.concat(*parts)
    digest = F.conv(F.substring(F.md5(payload), 1, 15), 16, 10).cast("bigint")
    return F.coalesce(digest, F.raise_error(F.lit("hash: null argument")))


def sum_of(*cols: Column) -> Column:
    """Add the arguments as numbers.

    A single argument is returned as it is, so the total of a group whose
    values are all null stays null. With several arguments a null argument
    fails the job, and so does an overflow: the addition never wraps,
    whatever the session's ANSI setting.
    """
    _require_args("sum", cols, 1)
    if len(cols) == 1:
        return cols[0]
    total = cols[0]
    for c in cols[1:]:
        total = F.try_add(total, c)
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
    return (
        F.when(any_null, F.raise_error(F.lit("sum: null argument")))
        .when(total.isNull(), F.raise_error(F.lit("sum: overflow")))
        .otherwise(total)
    )
