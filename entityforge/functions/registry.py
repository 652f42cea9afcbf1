"""Named attribute functions: the built-ins and the ones users register.

An attribute names its function by a string. Definitions written for the
original class-qualified form (``some.package.Base/identity``) still load: a
name is looked up whole first, then by the part after the last ``/``. Lookup
happens when a definition is checked, so an unknown name is a definition
error raised before any data is read, never a failure on the first row.

A function is any callable from Columns to a Column. It can be a composition
of ``pyspark.sql.functions`` (the fast path, evaluated on the JVM) or wrap a
``pandas_udf`` for logic that built-ins cannot express.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from entityforge.errors import DefinitionError
from entityforge.functions import builtin

ColumnFunction = Callable[..., Column]


@dataclass(frozen=True)
class FunctionSpec:
    """A registered function and how the entity builder must call it.

    ``min_args``/``max_args`` bound the argument count (``max_args=None``
    means any number). ``rejects_null`` marks functions that fail on a null
    argument; the builder then checks each argument first, so the error
    names the source table and column that held the null.
    """

    name: str
    impl: ColumnFunction
    min_args: int = 1
    max_args: int | None = None
    rejects_null: bool = False

    def check_arity(self, n: int) -> None:
        if n < self.min_args or (self.max_args is not None and n > self.max_args):
            upper = "any number of" if self.max_args is None else f"at most {self.max_args}"
            raise DefinitionError(
                f"function {self.name} takes at least {self.min_args} and {upper} arguments, got {n}"
            )


class FunctionRegistry:
    """Maps function names to :class:`FunctionSpec`."""

    def __init__(self, specs: Iterable[FunctionSpec] = ()) -> None:
        self._specs: dict[str, FunctionSpec] = {}
        for spec in specs:
            self.add(spec)

    def add(self, spec: FunctionSpec) -> None:
        self._specs[spec.name] = spec

    def register(
        self,
        name: str,
        impl: ColumnFunction,
        *,
        min_args: int = 1,
        max_args: int | None = None,
        rejects_null: bool = False,
    ) -> FunctionSpec:
        """Register ``impl`` under ``name``; a later registration replaces it."""
        if not name or "/" in name:
            raise DefinitionError(f"invalid function name {name!r}")
        spec = FunctionSpec(name, impl, min_args, max_args, rejects_null)
        self.add(spec)
        return spec

    def register_pandas(
        self,
        name: str,
        func: Callable,
        return_type: DataType | str,
        *,
        min_args: int = 1,
        max_args: int | None = None,
        rejects_null: bool = False,
    ) -> FunctionSpec:
        """Register a vectorised Python function of pandas Series.

        ``func`` receives one ``pandas.Series`` per argument and returns a
        Series; Spark ships Arrow batches to it. Use this only for logic that
        ``pyspark.sql.functions`` cannot express.
        """
        udf = F.pandas_udf(func, return_type)
        return self.register(name, lambda *cols: udf(*cols), min_args=min_args, max_args=max_args,
                             rejects_null=rejects_null)

    def lookup(self, name: str) -> FunctionSpec:
        spec = self._specs.get(name)
        if spec is None and "/" in name:
            spec = self._specs.get(name.rsplit("/", 1)[1])
        if spec is None:
            raise DefinitionError(f"unknown function {name!r}")
        return spec

    def __contains__(self, name: str) -> bool:
        try:
            self.lookup(name)
        except DefinitionError:
            return False
        return True

    def copy(self) -> FunctionRegistry:
        return FunctionRegistry(self._specs.values())


def default_registry() -> FunctionRegistry:
    """A fresh registry holding the built-in functions, under their names."""
    return FunctionRegistry(
        [
            FunctionSpec("identity", builtin.identity),
            FunctionSpec("stringToInt", builtin.string_to_int, rejects_null=True),
            FunctionSpec("combineStrings", builtin.combine_strings, min_args=0, rejects_null=True),
            FunctionSpec("keepEnglishName", builtin.keep_english_name, rejects_null=True),
            FunctionSpec("hash", builtin.surrogate_key, rejects_null=True),
            FunctionSpec("sum", builtin.sum_of),
        ]
    )
