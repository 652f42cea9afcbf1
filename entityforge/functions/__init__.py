"""Attribute functions: built-ins and the registry of named functions."""

from entityforge.functions.builtin import (
    combine_strings,
    identity,
    is_plain_integer,
    keep_english_name,
    parse_int_or_null,
    string_to_int,
    sum_of,
    surrogate_key,
)
from entityforge.functions.registry import FunctionRegistry, FunctionSpec, default_registry

__all__ = [
    "FunctionRegistry",
    "FunctionSpec",
    "combine_strings",
    "default_registry",
    "identity",
    "is_plain_integer",
    "keep_english_name",
    "parse_int_or_null",
    "string_to_int",
    "sum_of",
    "surrogate_key",
]
