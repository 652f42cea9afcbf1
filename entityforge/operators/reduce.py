"""Reducing a source table to the grain an entity reads it at.

Each table an entity reads is reduced on its own before the tables are
joined, according to the modes of the columns the entity uses:

================================  ==========================================
Modes on the table                Grain after reduction
================================  ==========================================
only ``ALL``                      the table's key (which must then be unique)
``UNIQUE``, with or without SUM   the tuple of UNIQUE columns, in first-mention order
only ``SUM``                      the table's key
``ALL`` mixed with another mode   a definition error, like an ungrouped column in SQL
================================  ==========================================

Grouping is a plain ``groupBy(...).agg(F.sum(...))``: Spark combines rows
map-side before the exchange, so a group that holds a third of all rows is
reduced to one partial row per task before anything is shuffled. Totals of
doubles have the same bits whatever the order of the rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from entityforge.errors import DefinitionError
from entityforge.functions.exact_sum import exact_sum
from entityforge.operators.keyed import reject_null_keys


@dataclass(frozen=True)
class Reduced:
    """A source table at its entity grain.

    ``grain`` are the grain columns (they also stay available as payload);
    ``aggregated`` tells whether rows were grouped, in which case the grain
    is unique by construction and nulls in it are groups of their own.
    """

    table: str
    frame: DataFrame
    grain: tuple[str, ...]
    payload: tuple[str, ...]
    aggregated: bool


def grain_kinds(modes: Mapping[str, str], key: str) -> set[str]:
    """The modes that decide a table's grain.

    The key column read as it is (``ALL``) next to ``SUM`` columns does not
    count: a table summed at its key grain still exposes its key.
    """
    kinds = set(modes.values())
    if kinds - {"ALL"} == {"SUM"} and all(m != "ALL" or c == key for c, m in modes.items()):
        return {"SUM"}
    return kinds


def _total(table: str, column: str) -> Column:
    """The sum of a column; one that does not fit fails the job in every session mode."""
    total = F.try_sum(column)
    message = F.raise_error(F.lit(f"table {table}: the sum of {column} does not fit its type"))
    return F.when(total.isNull() & (F.count(column) > 0), message).otherwise(total)


def reduce_table(table: str, frame: DataFrame, modes: Mapping[str, str], key: str) -> Reduced:
    """Reduce ``frame`` for the used columns ``modes`` (column to mode)."""
    missing = [c for c in modes if c not in frame.columns]
    if missing:
        raise DefinitionError(f"table {table} has no column(s) {', '.join(missing)}")
    kinds = grain_kinds(modes, key)
    if "ALL" in kinds and len(kinds) > 1:
        raise DefinitionError(
            f"table {table} mixes ALL columns with {', '.join(sorted(kinds - {'ALL'}))} columns; "
            "an ungrouped column cannot be read at an aggregated grain"
        )
    used = list(modes)
    if kinds <= {"ALL"}:
        if key not in frame.columns:
            raise DefinitionError(f"table {table} has no key column {key}")
        cols = [key] + [c for c in used if c != key]
        return Reduced(table, frame.select(*cols), (key,), tuple(used), False)
    sums = [c for c in used if modes[c] == "SUM"]
    uniques = [c for c in used if modes[c] == "UNIQUE"]
    if uniques:
        grain = uniques
        source = frame
    else:
        if key not in frame.columns:
            raise DefinitionError(f"table {table} has no key column {key}")
        grain = [key]
        source = reject_null_keys(frame, [key], table)
    doubles = {f.name for f in frame.schema if isinstance(f.dataType, DoubleType)}
    totals = [(exact_sum(F.col(c)) if c in doubles else _total(table, c)).alias(c) for c in sums if c not in grain]
    grouped = source.groupBy(*grain).agg(*totals) if totals else source.select(*grain).distinct()
    return Reduced(table, grouped, tuple(grain), tuple(used), True)
