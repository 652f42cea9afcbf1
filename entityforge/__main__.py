"""Command line: build every entity declared in a folder of definitions.

    python -m entityforge --tables DIR --definitions DIR --out DIR [--format avro|parquet]
                          [--functions MODULE]

Tables are read as ``<tables>/<name>.parquet``, or as ``<tables>/<name>.avro``
where the definitions folder has a schema file ``<name>.avsc``. ``--functions``
names an importable module whose function ``register(registry)`` adds the
functions that definitions may use beside the built-in ones. Each entity is written as
``<out>/<name>_results``; a rerun replaces these folders whole, once all are complete. The session comes from the
environment (for instance ``spark-submit`` settings), so the same command
runs locally and on a cluster.
"""

from __future__ import annotations

import argparse
import importlib
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from entityforge.functions.registry import default_registry
from entityforge.jobs.declared import write_declared


def run(spark: SparkSession, argv: Sequence[str]) -> list[tuple[str, str, int]]:
    """Parse ``argv``, build and write the declared entities, and return
    ``(entity, folder, rows)`` for each one written."""
    parser = argparse.ArgumentParser(prog="entityforge", description=__doc__.split("\n\n")[0])
    parser.add_argument("--tables", required=True, help="folder of the source tables")
    parser.add_argument("--definitions", required=True, help="folder of *.toml entity definitions")
    parser.add_argument("--out", required=True, help="folder that the entities are published in")
    parser.add_argument("--format", default="avro", choices=["avro", "parquet"], help="output file format")
    parser.add_argument("--functions", help="module whose register(registry) adds functions")
    args = parser.parse_args(argv)
    registry = default_registry()
    if args.functions:
        importlib.import_module(args.functions).register(registry)
    results = write_declared(spark, args.tables, Path(args.definitions), args.out, args.format, registry)
    return [(r.entity, r.folder, r.rows) for r in results]


def main() -> None:
    spark = SparkSession.builder.appName("entityforge").getOrCreate()
    for entity, folder, rows in run(spark, sys.argv[1:]):
        print(f"{entity}\t{rows}\t{folder}")


if __name__ == "__main__":
    main()
