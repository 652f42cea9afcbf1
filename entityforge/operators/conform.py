"""Conforming an entity's rows to its declared output schema.

Fields come out in the schema's order, whatever order the attributes were
defined in. Each value is converted to the field's declared type, and a
value that does not fit (a total beyond the 32-bit range for an ``int``
field, say) fails the job instead of wrapping or turning null, whatever the
session's ANSI setting. A field without an attribute takes its default; a
required field without either is a definition error, and a null arriving in
a required field fails the job, as does a value outside an enum or of another size than a fixed one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, _parse_datatype_string

from entityforge.errors import DefinitionError


def _same_type(frame: DataFrame, name: str, spark_type: str) -> bool:
    return frame.schema[name].dataType == _parse_datatype_string(spark_type)


def check_schema(entity: str, attributes: Sequence[str], fields: Sequence) -> None:
    """Definition-time checks of attributes against output fields."""
    names = [f.name for f in fields]
    lowered = [n.lower() for n in names]
    if len(set(lowered)) != len(lowered):
        raise DefinitionError(f"entity {entity}: output fields differ only in case: {names}")
    extra = [a for a in attributes if a not in names]
    if extra:
        raise DefinitionError(f"entity {entity}: attribute(s) {', '.join(extra)} not in the output schema")
    for f in fields:
        if f.name not in attributes and f.default is None and f.required:
            raise DefinitionError(f"entity {entity}: required field {f.name} has no attribute and no default")
        try:
            _parse_datatype_string(f.type)
        except Exception as exc:
            raise DefinitionError(f"entity {entity}: field {f.name} has unknown type {f.type!r}") from exc


def _whole_from_fraction(frame: DataFrame, name: str, target: str) -> bool:
    """Whether a column that may hold fractions goes into a whole-number field."""
    fractional = isinstance(frame.schema[name].dataType, FractionalType)
    return fractional and isinstance(_parse_datatype_string(target), IntegralType)


def _allowed(value: Column, field, entity: str) -> Column:
    """The value, if the field's enum or fixed size allows it."""
    if not field.symbols and field.size is None:
        return value
    other = ~value.isin(*field.symbols) if field.symbols else F.octet_length(value) != field.size
    shown = value if field.symbols else F.hex(value)
    message = F.concat(F.lit(f"entity {entity}: the schema does not allow this value of {field.name}: "), shown)
    return F.when(other, F.raise_error(message)).otherwise(value)


def conform(frame: DataFrame, fields: Sequence, entity: str) -> DataFrame:
    """Select ``frame``'s columns in schema order, typed, defaulted and
    checked for required values."""
    check_schema(entity, frame.columns, fields)
    cols: list[Column] = []
    for f in fields:
        if f.name in frame.columns:
            raw = F.col(f.name)
            if _same_type(frame, f.name, f.type):
                value = raw
            else:
                converted = raw.try_cast(f.type)
                message = F.concat(
                    F.lit(f"entity {entity}: value of {f.name} does not fit type {f.type}: "),
                    raw.cast("string"),
                )
                lost = converted.isNull()
                if _whole_from_fraction(frame, f.name, f.type):
                    lost = lost | (converted.cast("double") != raw.cast("double"))
                value = F.when(raw.isNotNull() & lost, F.raise_error(message)).otherwise(converted)
        elif f.default is not None:
            value = F.lit(f.default).cast(f.type)
        else:
            value = F.lit(None).cast(f.type)
        value = _allowed(value, f, entity)
        if f.required:
            value = F.when(
                value.isNull(), F.raise_error(F.lit(f"entity {entity}: null in required field {f.name}"))
            ).otherwise(value)
        cols.append(value.cast(f.type).alias(f.name))
    return frame.select(*cols)
