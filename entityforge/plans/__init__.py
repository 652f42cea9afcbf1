"""Entity definitions and their translation into DataFrame plans."""

from entityforge.plans.build import BuildResult, EntityBuilder, build_order
from entityforge.plans.definition import (
    Attribute,
    EntityDef,
    Field,
    Source,
    load_definition,
    load_definitions,
    parse_definition,
)

__all__ = [
    "Attribute",
    "BuildResult",
    "EntityBuilder",
    "EntityDef",
    "Field",
    "Source",
    "build_order",
    "load_definition",
    "load_definitions",
    "parse_definition",
]
