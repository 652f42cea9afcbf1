"""Operators over keyed tables: keying, union, co-grouping and the strict join.

Every operator here is a plain DataFrame plan. The strict one-to-one join is
the core of an entity build: it aligns the rows of several sources on their
key and fails, naming the table and key, when a key is null, repeated within
a source or missing from one source. A plain Spark join would instead drop
or multiply such rows without a word.

The strict join never lets a faulty key multiply rows, and never reads or
aggregates a source twice where that would be costly:

- several raw sources: the keys alone are counted first (a hash
  aggregation that shuffles only keys and collapses a hot key map-side),
  then the payloads are joined one to one to the keys that passed;
- sources that are unique by construction (grouped on the key) are added
  with a full outer join, one to one, with presence flags naming the side
  that lacks a key;
- a single stored source is checked by counting its keys alone, and its
  rows pass through untouched once the count is clean; a single computed
  source is checked in one grouping pass, so it is computed once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityforge.errors import DefinitionError


@dataclass(frozen=True)
class KeyedSource:
    """One input of a strict join.

    ``name`` identifies the source in error messages. ``key`` lists the
    grain columns; all sources of one join need the same number of them,
    with compatible types, and they are matched by position. ``columns``
    lists the payload columns to carry (default: every non-key column).
    ``unique`` declares that the frame holds each key at most once by
    construction (for instance because it was grouped on the key), so only
    null and missing keys need checking. ``derived`` declares that the
    frame is computed (aggregated or joined) rather than read, so reading
    it twice would repeat that work.
    """

    name: str
    frame: DataFrame
    key: tuple[str, ...]
    columns: tuple[str, ...] | None = None
    unique: bool = False
    derived: bool = False

    def payload(self) -> tuple[str, ...]:
        if self.columns is not None:
            return self.columns
        return tuple(c for c in self.frame.columns if c not in self.key)


def _key_text(cols: Sequence[Column], names: Sequence[str]) -> Column:
    parts = [F.concat(F.lit(f"{n}="), F.coalesce(c.cast("string"), F.lit("null"))) for c, n in zip(cols, names)]
    return F.concat_ws(", ", *parts)


_ZERO_OF = {
    "date": "1970-01-01",
    "timestamp": "1970-01-01 00:00:00",
    "timestamp_ntz": "1970-01-01 00:00:00",
    "string": "",
    "boolean": "false",
}


def _non_null(col: Column, dtype: str) -> Column:
    """``col`` marked as never null, for a key that has passed the null check.

    The fallback value is never used, since a null key has already failed
    the job. Declaring the key non-nullable keeps the optimizer from adding
    "key is not null" filters for the joins and pushing them into the scans,
    where Parquet could skip a block of null keys before the check sees it.
    """
    if dtype in _ZERO_OF:
        return F.coalesce(col, F.lit(_ZERO_OF[dtype]).cast(dtype))
    if dtype in ("tinyint", "smallint", "int", "bigint", "float", "double") or dtype.startswith("decimal"):
        return F.coalesce(col, F.lit(0).cast(dtype))
    return col


def reject_null_keys(frame: DataFrame, key: Sequence[str], table: str) -> DataFrame:
    """Pass ``frame`` through, failing the job if any key column is null.

    The check is a filter, so column pruning cannot remove it.
    """
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    message = F.lit(f"table {table} has a row with a null key ({', '.join(key)})")
    return frame.where(F.when(any_null, F.raise_error(message)).otherwise(F.lit(True)))


def require_unique(stored: DataFrame, column: str, table: str) -> None:
    """Fail if a value of ``column`` is null or occurs twice. Only this column is read and
    shuffled, so check stored rows rather than a plan that would be computed again."""
    value = F.col(column)
    text = F.concat(F.lit(f"{column}="), F.coalesce(value.cast("string"), F.lit("null")))
    null_key = F.raise_error(F.concat(F.lit(f"table {table} has a row with a null key: "), text))
    repeated = F.raise_error(F.concat(F.lit(f"table {table} holds a key more than once: "), text))
    counts = stored.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    counts.where(F.when(value.isNull(), null_key).when(F.col("_n") > 1, repeated).otherwise(F.lit(False))).count()


def strict_join(sources: Sequence[KeyedSource], key_names: Sequence[str] | None = None) -> DataFrame:
    """Join ``sources`` one to one on their keys, failing on any key fault.

    Returns one row per key, with the key columns (named ``key_names``,
    default the first source's key names) followed by one struct column per
    source, named ``_src0``, ``_src1`` ... in source order, holding that
    source's payload columns. The job fails when a key is null, when a
    source holds a key twice (even as an exact copy) or when a key is absent
    from any source; a repeated key is reported before a missing one.
    """
    if not sources:
        raise DefinitionError("a strict join needs at least one source")
    width = len(sources[0].key)
    if width == 0 or any(len(s.key) != width for s in sources):
        raise DefinitionError(
            "all sources of a strict join need the same, non-zero number of key columns: "
            + ", ".join(f"{s.name}{list(s.key)}" for s in sources)
        )
    out_keys = list(key_names) if key_names is not None else list(sources[0].key)
    grain = [f"_k{i}" for i in range(width)]

    # ``keyed`` carries the null-key check; ``rows`` is the same projection
    # without it. Sources whose keys are counted in a separate branch check
    # nulls there only, so a null key fails one stage, not two at once; the
    # count must finish before any joined row exists, so no null escapes.
    keyed: list[DataFrame] = []
    rows: list[DataFrame] = []
    for i, src in enumerate(sources):
        payload = src.payload() or src.key
        types = dict(src.frame.dtypes)
        # A source grouped on its key joins only by full outer join, which
        # adds no not-null filter; a plain alias keeps the partitioning its
        # grouping produced, so it is not shuffled again.
        mark = (lambda c, t: c) if src.unique else _non_null
        cols = [
            *[mark(F.col(k), types[k]).alias(g) for k, g in zip(src.key, grain)],
            F.struct(*[F.col(c) for c in payload]).alias(f"_src{i}"),
        ]
        keyed.append(reject_null_keys(src.frame, src.key, src.name).select(*cols))
        rows.append(src.frame.select(*cols))

    def key_text(i: int) -> Column:
        return _key_text([F.col(g) for g in grain], sources[i].key)

    def repeated(i: int) -> Column:
        return F.concat(F.lit(f"table {sources[i].name} holds a key more than once: "), key_text(i))

    def lacking(i: int) -> Column:
        return F.concat(F.lit(f"table {sources[i].name} lacks a key that another source holds: "), key_text(i))

    raw = [i for i, src in enumerate(sources) if not src.unique]
    unique = [i for i, src in enumerate(sources) if src.unique]
    if len(sources) == 1 and not unique and sources[0].derived:
        row = _single_source(sources[0], grain, key_text(0), repeated(0))
    elif len(sources) == 1 and not unique:
        row = _gated_source(keyed[0], rows[0], grain, repeated(0))
    elif len(sources) == 1:
        row = keyed[0]
    else:
        row = _raw_sources(keyed, rows, raw, grain, repeated, lacking) if raw else None
        row = _add_unique_sources(row, keyed, raw, unique, grain, lacking)
    return row.select(
        *[F.col(g).alias(k) for g, k in zip(grain, out_keys)],
        *[F.col(f"_src{i}") for i in range(len(sources))],
    )


def _single_source(src: KeyedSource, grain: list[str], key_text: Column, repeated: Column) -> DataFrame:
    """One source whose keys must be unique: one grouping pass that keeps
    the first row and the row count of each key. Partial aggregation
    collapses a hot key map-side; the source is read and shuffled once.

    The null check sits in the same filter as the count check, after the
    grouping: a filter on the key alone would be pushed below any
    aggregation that produced the source, and a key computed from grouped
    columns (a surrogate id, say) would then be computed for every input
    row instead of once per group.
    """
    payload = src.payload() or src.key
    frame = src.frame.select(
        *[F.col(k).alias(g) for k, g in zip(src.key, grain)],
        F.struct(*[F.col(c) for c in payload]).alias("_src0"),
    )
    grouped = frame.groupBy(*grain).agg(F.first("_src0").alias("_src0"), F.count(F.lit(1)).alias("_n0"))
    any_null = F.lit(False)
    for g in grain:
        any_null = any_null | F.col(g).isNull()
    null_key = F.concat(F.lit(f"table {src.name} has a row with a null key: "), key_text)
    guard = F.when(any_null, F.raise_error(null_key)).when(F.col("_n0") > 1, F.raise_error(repeated))
    return grouped.where(guard.otherwise(F.lit(True)))


def _gated_source(checked: DataFrame, frame: DataFrame, grain: list[str], repeated: Column) -> DataFrame:
    """One stored source whose keys must be unique, checked without moving
    its payload.

    The keys alone are counted (a hash aggregation that shuffles only keys
    and collapses a hot key map-side) into a one-row key check that fails the
    job on a repeated key. The payload rows are then passed through a
    semi join with that single row, broadcast: its size is one row by
    construction, and the broadcast is built before any payload row is
    read, so the rows stay where the scan put them, unsorted and
    unshuffled.
    """
    counts = checked.select(*grain).groupBy(*grain).agg(F.count(F.lit(1)).alias("_n"))
    key_check = counts.agg(
        F.coalesce(F.max(F.when(F.col("_n") > 1, F.raise_error(repeated)).otherwise(F.lit(0))), F.lit(0)).alias(
            "_ok"
        )
    )
    gated = frame.withColumn("_ok", F.lit(0)).join(F.broadcast(key_check), "_ok", "left_semi")
    return gated.drop("_ok")


def _raw_sources(keyed, rows, raw, grain, repeated, lacking) -> DataFrame:
    """Several sources with no uniqueness guarantee.

    First the rows per key and source are counted over the key columns
    alone: only keys (plus a small tag) shuffle, and the hash aggregation
    combines map-side, so a hot key leaves one partial row per task. Keys
    that occur once in every source survive the check, and the payloads
    are then joined to them one to one; the key table is already partitioned
    on the key and each payload shuffles once.

    The joins are left joins, though every key has a match: an inner join with
    an empty source would be planned as an empty result, without the check. A
    caller's own filter on a column of such a source can still have that
    effect, so results are written before they are filtered.
    """
    tagged = [keyed[i].select(*grain, F.lit(n).alias("_t")) for n, i in enumerate(raw)]
    union = tagged[0]
    for part in tagged[1:]:
        union = union.unionByName(part)
    counts = union.groupBy(*grain).agg(*[F.count_if(F.col("_t") == n).alias(f"_n{n}") for n in range(len(raw))])
    guard = None
    for n, i in enumerate(raw):
        cond = F.col(f"_n{n}") > 1
        guard = F.when(cond, F.raise_error(repeated(i))) if guard is None else guard.when(cond, F.raise_error(repeated(i)))
    for n, i in enumerate(raw):
        guard = guard.when(F.col(f"_n{n}") == 0, F.raise_error(lacking(i)))
    row = counts.where(guard.otherwise(F.lit(True))).select(*grain)
    for i in raw:
        row = row.join(rows[i], grain, "left")
    return row


def _add_unique_sources(row, keyed, raw, unique, grain, lacking) -> DataFrame:
    """Join sources that hold each key at most once by construction.

    A full outer join of sides that are unique on the key is one to one, so
    it cannot multiply rows; a presence flag per side then names the side
    that lacks a key. Nothing is counted or read twice, so an aggregated
    source is computed once.
    """
    flags: list[tuple[str, int]] = []
    if row is not None:
        row = row.withColumn("_p_raw", F.lit(True))
        flags.append(("_p_raw", raw[0]))
    for i in unique:
        side = keyed[i].withColumn(f"_p{i}", F.lit(True))
        row = side if row is None else row.join(side, grain, "full_outer")
        flags.append((f"_p{i}", i))
    guard = None
    for flag, i in flags:
        cond = F.col(flag).isNull()
        guard = F.when(cond, F.raise_error(lacking(i))) if guard is None else guard.when(cond, F.raise_error(lacking(i)))
    return row.where(guard.otherwise(F.lit(True)))


def strict_join_tables(tables: Mapping[str, DataFrame], key: str = "id") -> DataFrame:
    """Strictly join named tables on one key column.

    Returns the key and one struct column per table, named after it, with
    the table's other columns. See :func:`strict_join` for the checks.
    """
    names = list(tables)
    joined = strict_join([KeyedSource(n, tables[n], (key,)) for n in names], [key])
    return joined.select(key, *[F.col(f"_src{i}").alias(n) for i, n in enumerate(names)])


def key_by(frame: DataFrame, key: str, name: str) -> DataFrame:
    """Pair each row with its key: the key, then the other columns packed
    into one struct named ``name``. No row is removed, merged or checked."""
    others = [c for c in frame.columns if c != key]
    return frame.select(F.col(key).alias("id"), F.struct(*others).alias(name))


def union_sources(tables: Mapping[str, DataFrame], origin: str = "origin") -> DataFrame:
    """Concatenate tables, keeping every row and recording its table's name.

    Columns are matched by name; a column missing from a table is null in
    its rows. Nothing is merged or de-duplicated and nothing shuffles.
    """
    result: DataFrame | None = None
    for name, frame in tables.items():
        tagged = frame.select(F.lit(name).alias(origin), *frame.columns)
        result = tagged if result is None else result.unionByName(tagged, allowMissingColumns=True)
    if result is None:
        raise DefinitionError("union_sources needs at least one table")
    return result


def _tagged_keys(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    parts = [frame.select(F.col(key).alias("id"), F.lit(i).alias("_t")) for i, frame in enumerate(tables.values())]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union


def per_key_counts(tables: Mapping[str, DataFrame], key: str = "id", count_names: Sequence[str] | None = None) -> DataFrame:
    """Co-group tables by key and count each table's rows per key.

    One row per distinct key of any table (rows with a null key form one
    group with a null key): the key as ``id`` and one count column per
    table (default ``<table>_rows``). Only the key column is shuffled, and
    partial aggregation combines rows map-side, so hot keys stay cheap.
    """
    names = list(count_names) if count_names is not None else [f"{n}_rows" for n in tables]
    if len(names) != len(tables):
        raise DefinitionError("one count column name is needed per table")
    tagged = _tagged_keys(tables, key)
    return tagged.groupBy("id").agg(*[F.count_if(F.col("_t") == i).alias(n) for i, n in enumerate(names)])


def null_key_counts(tables: Mapping[str, DataFrame], key: str = "id") -> DataFrame:
    """One row per table: ``source`` and ``rows``, its rows with a null key."""
    parts = [
        frame.agg(F.count_if(F.col(key).isNull()).alias("rows")).select(F.lit(name).alias("source"), "rows")
        for name, frame in tables.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def duplicate_keys(tables: Mapping[str, DataFrame], key: str = "id") -> DataFrame:
    """Every non-null key that a table holds in two or more rows.

    Columns ``source``, ``id`` and ``rows`` (at least 2). Exact copies count.
    """
    parts = [
        frame.where(F.col(key).isNotNull()).select(F.lit(name).alias("source"), F.col(key).alias("id"))
        for name, frame in tables.items()
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("source", "id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)


def missing_keys(left_name: str, left: DataFrame, right_name: str, right: DataFrame, key: str = "id") -> DataFrame:
    """Every non-null key held by exactly one of two tables.

    Columns ``id`` and ``missing_from``, the name of the table that lacks
    it. How often a key repeats does not matter.
    """
    counts = per_key_counts({left_name: left, right_name: right}, key, ["_l", "_r"]).where(F.col("id").isNotNull())
    return counts.where((F.col("_l") == 0) | (F.col("_r") == 0)).select(
        "id", F.when(F.col("_l") == 0, F.lit(left_name)).otherwise(F.lit(right_name)).alias("missing_from")
    )


def key_fault_summary(tables: Mapping[str, DataFrame], key: str = "id") -> DataFrame:
    """Summarise the key faults of the sources of one strict join.

    One row per table: ``source``, ``rows``, ``distinct_ids`` (non-null),
    ``repeated_ids`` (held by two or more rows), ``null_ids`` (rows with a
    null key), ``missing_ids`` (non-null keys some other table holds and this
    one lacks) and ``strict_ok`` (no repeated, null or missing key).
    Two aggregations: per key (shuffling only the key), then one global one.
    """
    names = list(tables)
    counts = per_key_counts(tables, key, [f"_n{i}" for i in range(len(names))])
    known = F.col("id").isNotNull()
    stats: list[Column] = []
    for i in range(len(names)):
        n = F.col(f"_n{i}")
        stats += [
            F.coalesce(F.sum(n), F.lit(0)).alias(f"rows{i}"),
            F.count_if(known & (n > 0)).alias(f"distinct{i}"),
            F.count_if(known & (n >= 2)).alias(f"repeated{i}"),
            F.coalesce(F.sum(F.when(~known, n)), F.lit(0)).alias(f"null{i}"),
            F.count_if(known & (n == 0)).alias(f"missing{i}"),
        ]
    totals = counts.agg(*stats)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("source"),
                F.col(f"rows{i}").cast("bigint").alias("rows"),
                F.col(f"distinct{i}").alias("distinct_ids"),
                F.col(f"repeated{i}").alias("repeated_ids"),
                F.col(f"null{i}").cast("bigint").alias("null_ids"),
                F.col(f"missing{i}").alias("missing_ids"),
            )
            for i, name in enumerate(names)
        ]
    )
    summary = totals.select(F.inline(rows))
    return summary.withColumn(
        "strict_ok", (F.col("repeated_ids") == 0) & (F.col("null_ids") == 0) & (F.col("missing_ids") == 0)
    )
