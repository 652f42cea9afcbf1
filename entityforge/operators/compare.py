"""Comparing two runs of one entity, and merging changes into one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(published: DataFrame, rebuilt: DataFrame, key: str) -> DataFrame:
    """One row per key that only one run holds, or whose values differ.

    Both runs have the same columns and hold every key once. ``change`` is
    ``added``, ``removed`` or ``changed``; ``old_<column>`` and
    ``new_<column>`` give the values of the published and the rebuilt run, null
    where that run lacks the key. Two nulls count as equal.
    """
    values = [c for c in published.columns if c != key]
    old = published.select(key, F.struct(*values).alias("_old"))
    new = rebuilt.select(key, F.struct(*values).alias("_new"))
    change = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "removed")
        .when(~F.col("_old").eqNullSafe(F.col("_new")), "changed")
    )
    both = old.join(new, key, "full_outer").withColumn("change", change).where(F.col("change").isNotNull())
    sides = [F.col(f"_{side}.{c}").alias(f"{side}_{c}") for c in values for side in ("old", "new")]
    return both.select(key, "change", *sides)


def merged_rows(published: DataFrame, changes: DataFrame, key: str, order: list[str]) -> DataFrame:
    """For each key the row that is last by the columns of ``order``, of the published one and its changes.

    ``order`` names all columns but the key, so equal rows are one and the result depends on neither the order of the
    changes nor on merging some of them before. A key that changes a million times is reduced where its rows lie.
    """
    rows = published.unionByName(changes).groupBy(key).agg(F.max(F.struct(*order)).alias("last"))
    return rows.select(key, "last.*").select(*published.columns)
