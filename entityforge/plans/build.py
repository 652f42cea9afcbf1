"""Turning entity definitions into DataFrame plans, and writing them.

Building one entity:

1. each source table is reduced to the entity's grain (see
   :mod:`entityforge.operators.reduce`);
2. the reduced tables are joined strictly one to one on the grain (see
   :func:`entityforge.operators.keyed.strict_join`); a single table that
   was not aggregated still gets the key check;
3. every attribute becomes one Column expression over the joined row;
4. the row is conformed to the output schema, when one is declared.

All of it is one lazy plan, so Catalyst prunes each scan to the columns the
attributes use and pushes filters down.

Building a set of entities checks every definition first (names, cycles,
functions, columns, modes, schemas), before any data is read. All entities are
also planned once without running anything, which finds functions that do not
take the columns' types. Entities are
then written in dependency order into a staging folder of the run; an
entity that reads another reads the staged files of this run, which cuts the
lineage (a lost executor recomputes from those files, not from the raw
sources) and computes every entity once. If such an entity's rows were joined on a key
that it copies, its files are divided by that key, as the join left them. The next join
on the key then reads them without a shuffle, and need not count their keys. An output column that must be unique is
checked there too, so only its values are shuffled. Only when every entity has been
written are the folders published under their final names (see
:mod:`entityforge.plans.publish`), so a fault at any level changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from entityforge.errors import DefinitionError
from entityforge.functions import builtin
from entityforge.functions.registry import FunctionRegistry, default_registry
from entityforge.operators.conform import check_schema, conform
from entityforge.operators.keyed import KeyedSource, require_unique, strict_join
from entityforge.operators.reduce import Reduced, grain_kinds, reduce_table
from entityforge.plans.definition import EntityDef
from entityforge.plans.publish import Publication
from entityforge.sources import avro

TableLookup = Mapping[str, DataFrame]


@dataclass(frozen=True)
class BuildResult:
    """One written entity: its name, folder and number of rows."""

    entity: str
    folder: str
    rows: int

def output_columns(entity: EntityDef) -> list[str]:
    if entity.schema is not None:
        return [f.name for f in entity.schema]
    return [a.name for a in entity.attributes]

def build_order(entities: Sequence[EntityDef]) -> list[EntityDef]:
    """Order entities so that each comes after every entity it reads.

    The order depends only on the set of definitions, not on the order they
    are given in. Duplicate names and cycles (an entity reading itself
    included) are definition errors.
    """
    by_name: dict[str, EntityDef] = {}
    for e in entities:
        if e.name in by_name:
            raise DefinitionError(f"two entities are named {e.name}")
        by_name[e.name] = e
    deps = {n: {t for t in e.tables() if t in by_name} for n, e in by_name.items()}
    ordered: list[EntityDef] = []
    done: set[str] = set()
    while len(done) < len(by_name):
        ready = sorted(n for n in by_name if n not in done and deps[n] <= done)
        if not ready:
            stuck = sorted(n for n in by_name if n not in done)
            raise DefinitionError(f"entities read each other in a cycle: {', '.join(stuck)}")
        for n in ready:
            ordered.append(by_name[n])
            done.add(n)
    return ordered

class EntityBuilder:
    """Builds entities over a set of named source tables.

    ``tables`` maps table names to DataFrames (stored tables); entities
    built by this builder are added under their own names and shadow a
    stored table of the same name. ``registry`` resolves function names.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: TableLookup,
        registry: FunctionRegistry | None = None,
        sink_format: str = "avro",
    ) -> None:
        if sink_format not in ("avro", "parquet"):
            raise DefinitionError(f"unknown sink format {sink_format!r}")
        self.spark = spark
        self.tables = dict(tables)
        self.registry = registry if registry is not None else default_registry()
        self.sink_format = sink_format

    # ------------------------------------------------------------------ checks

    def _columns_of(self, table: str, known: Mapping[str, EntityDef]) -> list[str]:
        if table in known:
            return output_columns(known[table])
        if table in self.tables:
            return list(self.tables[table].columns)
        raise DefinitionError(f"unknown table {table}")

    def validate(self, entities: Sequence[EntityDef]) -> list[EntityDef]:
        """Check every definition and return them in build order.

        Reads only table schemas, never data.
        """
        ordered = build_order(entities)
        known = {e.name: e for e in entities}
        for e in ordered:
            self._validate_one(e, known)
        return ordered

    def _validate_one(self, e: EntityDef, known: Mapping[str, EntityDef]) -> None:
        if not e.attributes:
            raise DefinitionError(f"entity {e.name}: no attributes")
        names = [a.name for a in e.attributes]
        lowered = [n.lower() for n in names]
        if len(set(lowered)) != len(lowered):
            raise DefinitionError(f"entity {e.name}: attribute names repeat or differ only in case: {names}")
        modes = e.table_modes()
        for table, used in modes.items():
            cols = self._columns_of(table, known)
            missing = [c for c in used if c not in cols]
            if missing:
                raise DefinitionError(f"entity {e.name}: table {table} has no column(s) {', '.join(missing)}")
            kinds = grain_kinds(used, e.key_of(table))
            if "ALL" in kinds and len(kinds) > 1:
                raise DefinitionError(f"entity {e.name}: table {table} mixes ALL with aggregated columns")
            if kinds <= {"ALL"} or kinds == {"SUM"}:
                key = e.key_of(table)
                if key not in cols:
                    raise DefinitionError(f"entity {e.name}: table {table} has no key column {key}")
        for attr in e.attributes:
            spec = self.registry.lookup(attr.fn)
            spec.check_arity(sum(len(s.columns) for s in attr.sources))
        if e.schema is not None:
            check_schema(e.name, names, e.schema)
            self._writer_schema(e)
        if e.unique_output is not None and e.unique_output not in output_columns(e):
            raise DefinitionError(f"entity {e.name}: unique_output {e.unique_output} is not an output column")

    # ------------------------------------------------------------------ plans

    def _table(self, name: str, built: Mapping[str, DataFrame]) -> DataFrame:
        if name in built:
            return built[name]
        return self.tables[name]

    def plan(
        self,
        e: EntityDef,
        built: Mapping[str, DataFrame] | None = None,
        check_unique: bool = True,
        unique: Mapping[str, Collection[str]] | None = None,
    ) -> DataFrame:
        """The lazy plan of one entity. ``built`` maps names of entities of
        the same run to their DataFrames; they shadow stored tables. Without
        ``check_unique``, the caller checks ``unique_output`` on the rows once they are stored.
        ``unique`` names columns of tables that are known to hold each value once."""
        built, unique = built or {}, unique or {}
        modes = e.table_modes()
        reduced: list[Reduced] = [
            reduce_table(t, self._table(t, built), modes[t], e.key_of(t)) for t in e.tables()
        ]
        if len(reduced) == 1 and reduced[0].aggregated:
            r = reduced[0]
            row = r.frame
            refs: dict[tuple[str, str], Column] = {(r.table, c): F.col(c) for c in r.payload}
        else:
            sources = [
                KeyedSource(
                    r.table, r.frame, r.grain, r.payload, unique=r.aggregated or not {*r.grain}.isdisjoint(unique.get(r.table, ()))
                )
                for r in reduced
            ]
            row = strict_join(sources, [f"_g{i}" for i in range(len(reduced[0].grain))])
            refs = {}
            for i, r in enumerate(reduced):
                for c in r.payload:
                    refs[(r.table, c)] = F.col(f"_src{i}").getField(c)
        cols = []
        for attr in e.attributes:
            spec = self.registry.lookup(attr.fn)
            args: list[Column] = []
            for src in attr.sources:
                for c in src.columns:
                    arg = refs[(src.table, c)]
                    if spec.rejects_null:
                        message = F.lit(
                            f"entity {e.name}, attribute {attr.name}: function {attr.fn} got a null "
                            f"from table {src.table}, column {c}"
                        )
                        arg = F.when(arg.isNull(), F.raise_error(message)).otherwise(arg)
                    args.append(arg)
            spec.check_arity(len(args))
            cols.append(spec.impl(*args).alias(attr.name))
        projected = row.select(*cols)
        if e.schema is not None:
            projected = conform(projected, e.schema, e.name)
        if e.unique_output is not None and check_unique:
            projected = self._unique(projected, e.unique_output, e.name)
        return projected

    @staticmethod
    def _unique(frame: DataFrame, column: str, entity: str) -> DataFrame:
        others = [c for c in frame.columns if c != column]
        checked = strict_join(
            [KeyedSource(entity, frame, (column,), tuple(others) or (column,), derived=True)], [column]
        )
        return checked.select(column, *[F.col("_src0").getField(c).alias(c) for c in others]).select(
            *frame.columns
        )

    def build(self, entities: Sequence[EntityDef]) -> dict[str, DataFrame]:
        """Lazy plans of a set of entities, in build order, without writing.

        An entity read by others appears in their plans as a sub-plan; use
        :meth:`write` to compute each entity once.
        """
        built: dict[str, DataFrame] = {}
        for e in self.validate(entities):
            built[e.name] = self.plan(e, built)
        return built

    # ------------------------------------------------------------------ sinks

    def _writer(self, frame: DataFrame, e: EntityDef) -> DataFrameWriter:
        if self.sink_format == "parquet":
            return frame.write.format("parquet").mode("errorifexists")
        return avro.avro_writer(frame, self._writer_schema(e))

    def _write(self, frame: DataFrame, e: EntityDef, path: str, key: str | None = None, table: str | None = None) -> int:
        """Write one entity and return its row count, observed while the
        rows are written rather than by reading the output again.

        With a ``key``, files are divided by it into as many buckets as a shuffle has partitions, and
        the catalog's ``table`` tells later reads so.
        """
        rows = Observation(f"rows_{e.name}")
        writer = self._writer(frame.observe(rows, F.count(F.lit(1)).alias("rows")), e)
        if key is None:
            writer.save(path)
        else:
            buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            writer.bucketBy(buckets, key).option("path", path).saveAsTable(table)
        return int(rows.get["rows"])

    def _writer_schema(self, e: EntityDef) -> str | None:
        """The Avro schema of the entity's files; a type that Avro lacks is a definition error."""
        if e.schema is None or self.sink_format != "avro":
            return None
        if e.avro_schema is not None:
            return e.avro_schema
        return avro.record_schema(e.name, [(f.name, f.type, f.required, f.default) for f in e.schema])

    def read_output(self, e: EntityDef, path: str) -> DataFrame:
        """Read a written entity back, with its declared column types."""
        if self.sink_format == "parquet":
            frame = self.spark.read.parquet(path)
        else:
            frame = avro.read_avro(self.spark, path)
        return self._declared(frame, e)

    @staticmethod
    def _declared(frame: DataFrame, e: EntityDef) -> DataFrame:
        if e.schema is not None:
            return frame.select(*[F.col(f.name).cast(f.type).alias(f.name) for f in e.schema])
        return frame.select(*output_columns(e))

    def _check_types(self, ordered: Sequence[EntityDef]) -> None:
        """Plan every entity, without running anything, to find functions that do not take their columns' types."""
        planned: dict[str, DataFrame] = {}
        for e in ordered:
            try:
                planned[e.name] = self.plan(e, planned)
            except AnalysisException as error:
                raise DefinitionError(f"entity {e.name}: {error}") from error

    def _copied_key(self, e: EntityDef, frame: DataFrame, built: Mapping[str, DataFrame]) -> str | None:
        """The column of the planned entity that copies the key its sources are joined on, so it holds each value once."""
        modes, types = e.table_modes(), dict(frame.dtypes)
        for attr in e.attributes:
            table, column = next(((s.table, c) for s in attr.sources for c in s.columns), (None, None))
            if table is None or self.registry.lookup(attr.fn).impl is not builtin.identity:
                continue
            same_type = types.get(attr.name) == dict(self._table(table, built).dtypes)[column]
            if same_type and column == e.key_of(table) and "UNIQUE" not in modes[table].values():
                return attr.name
        return None

    def stage(self, entities: Sequence[EntityDef], publication: Publication) -> list[BuildResult]:
        """Build every entity as ``<name>_results`` of a publication, in dependency order.

        All definitions and types are checked before anything is written. Entities that read
        others read their staged files. The session's catalog lists those divided by key until all are built.
        """
        ordered = self.validate(entities)
        self._check_types(ordered)
        joins = {(t, e.key_of(t)) for e in ordered if len(e.tables()) > 1 for t in e.tables()}
        staged: dict[str, DataFrame] = {}
        unique: dict[str, set[str]] = {}
        listed: list[str] = []
        results = []
        try:
            for e in ordered:
                name = f"{e.name}_results"
                path = publication.path(name)
                frame = self.plan(e, staged, check_unique=False, unique=unique)
                key = self._copied_key(e, frame, staged)
                # Only a join leaves rows divided by key; elsewhere every task would write a file for every bucket.
                if len(e.tables()) > 1 and (e.name, key) in joins:
                    listed.append(f"entityforge_{uuid.uuid4().hex}")
                    rows = self._write(frame, e, path, key, listed[-1])
                    staged[e.name] = self._declared(self.spark.table(listed[-1]), e)
                else:
                    rows = self._write(frame, e, path)
                    staged[e.name] = self.read_output(e, path)
                if e.unique_output not in (None, key):
                    require_unique(staged[e.name], e.unique_output, e.name)
                unique[e.name] = {key, e.unique_output} - {None}
                results.append(BuildResult(e.name, publication.final(name), rows))
        finally:
            for table in listed:
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")  # the files stay, as the table only refers to them
        return results

    def write_rows(self, rows: DataFrame, e: EntityDef, publication: Publication) -> BuildResult:
        """Publish rows that were made otherwise as the entity ``e``, under its schema."""
        name = f"{e.name}_results"
        if e.schema is not None:
            rows = conform(rows, e.schema, e.name)
        count = self._write(rows, e, publication.path(name))
        return BuildResult(e.name, publication.final(name), count)

    def write(self, entities: Sequence[EntityDef], folder: str) -> list[BuildResult]:
        """Build every entity and publish it as ``<folder>/<name>_results``.

        Folders of these names from an earlier run are replaced whole, all at the end; if anything
        fails, they stay as they were.
        """
        with Publication(self.spark, folder) as publication:
            return self.stage(entities, publication)


def project_rows(
    frame: DataFrame,
    attributes: Sequence[tuple[str, str, Sequence[str]]],
    registry: FunctionRegistry | None = None,
    table: str = "table",
) -> DataFrame:
    """Apply attributes to each row of one table, keeping its row grain.

    ``attributes`` are ``(output name, function name, argument columns)``.
    Unlike an entity, no key is checked and no row is merged: one output row
    per input row, repeats included. Function names are resolved, and
    columns checked, before the plan is returned.
    """
    registry = registry if registry is not None else default_registry()
    cols = []
    for name, fn, args in attributes:
        spec = registry.lookup(fn)
        spec.check_arity(len(args))
        missing = [c for c in args if c not in frame.columns]
        if missing:
            raise DefinitionError(f"table {table} has no column(s) {', '.join(missing)}")
        values = []
        for c in args:
            value = F.col(c)
            if spec.rejects_null:
                message = F.lit(f"attribute {name}: function {fn} got a null from table {table}, column {c}")
                value = F.when(value.isNull(), F.raise_error(message)).otherwise(value)
            values.append(value)
        cols.append(spec.impl(*values).alias(name))
    return frame.select(*cols)
