"""Errors raised while checking definitions, before any data is read."""

from __future__ import annotations


class DefinitionError(ValueError):
    """An entity definition, function call or output schema is invalid.

    Raised on the driver while a plan is being declared, so a bad
    definition never starts a Spark job. Faults in the data itself (a
    repeated key, text that does not parse) surface as Spark errors when the
    plan runs, because they can only be seen row by row on the executors.
    """
