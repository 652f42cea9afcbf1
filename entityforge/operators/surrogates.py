"""Checking that surrogate ids identify their members.

A dimension's surrogate id is a hash of its natural key, so two distinct
members could in principle share one. Listing such ids before a dimension is
published proves, at the data's real size, that the ids can serve as a key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def surrogate_collisions(
    members: DataFrame, columns: Sequence[str], key: Callable[..., Column], dimension: str
) -> DataFrame:
    """Surrogate ids that two or more distinct members share.

    ``members`` holds the natural-key ``columns`` of a dimension's members,
    in any multiplicity; ``key`` computes the surrogate id from them. Rows
    with a null key column have no id and are left out. Returns one row per
    shared id: ``dimension``, ``id``, ``members`` (how many distinct members
    share it) and the smallest and largest of them as JSON text.

    Distinct members are found by a hash aggregation that combines map-side,
    so ids are computed once per member rather than per input row; the
    grouping by id then sees dimension-sized data, and each shared id keeps
    a count and two members, never a list.
    """
    cols = [F.col(c) for c in columns]
    known = F.lit(True)
    for c in cols:
        known = known & c.isNotNull()
    distinct = members.where(known).select(*cols).distinct()
    ided = distinct.select(key(*cols).alias("id"), F.to_json(F.struct(*cols)).alias("member"))
    shared = ided.groupBy("id").agg(
        F.count(F.lit(1)).alias("members"),
        F.min("member").alias("first_member"),
        F.max("member").alias("last_member"),
    )
    return shared.where(F.col("members") > 1).select(
        F.lit(dimension).alias("dimension"), "id", "members", "first_member", "last_member"
    )
