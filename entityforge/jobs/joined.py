"""Entities joined from sources of other kinds: unlike grains, stored Avro exports, user functions."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entityforge.functions import FunctionRegistry, default_registry
from entityforge.functions.exact_sum import exact_sum
from entityforge.jobs.declared import DEFINITIONS, write_declared
from entityforge.jobs.records import RECORD_FIELDS, example_entity
from entityforge.operators.conform import conform
from entityforge.plans.build import EntityBuilder
from entityforge.plans.definition import Attribute, EntityDef, Field, Source
from entityforge.plans.publish import Publication
from entityforge.sources import avro
from entityforge.sources.tables import entity_folder

# The entity is itself called nation, so its source goes by the name of its file.
NATIONS, CUSTOMERS = "nation.parquet", "customer"

NATION_DIMENSION = EntityDef(
    "nation",
    (
        Attribute("id", "identity", (Source(NATIONS, ("n_nationkey",)),)),
        Attribute("name", "identity", (Source(NATIONS, ("n_name",)),)),
        Attribute("total_balance", "sum", (Source(CUSTOMERS, ("c_acctbal",), ("SUM",)),)),
    ),
    schema=(Field("id", "int"), Field("name", "string", False), Field("total_balance", "double", False)),
    keys={NATIONS: "n_nationkey", CUSTOMERS: "c_nationkey"},
)


CUSTOMER_FIELDS = (
    Field("id", "bigint"),
    Field("name", "string", False),
    Field("nation", "string", False),
    Field("orders", "bigint"),
    Field("total_spent", "double", False),
    Field("last_order", "timestamp_ntz", False),
)


def build_customer_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with their nation's name and totals over their orders, written as ``customer_results``.

    Unlike the strict join, this keeps customers without orders or nation. Orders of nobody, or of a
    customer that the table lacks, are written as ``orders_set_aside``. Of a nation that the table holds
    twice, the first name by code points counts.
    """
    customers, nations, orders = (
        spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in (CUSTOMERS, "nation", "orders")
    )
    totals = orders.groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum(F.col("o_totalprice")).alias("total_spent"),
        F.max("o_orderdate").alias("last_order"),
    )
    named = nations.groupBy(F.col("n_nationkey").alias("c_nationkey")).agg(F.min("n_name").alias("nation"))
    rows = customers.join(totals, "c_custkey", "left").join(named, "c_nationkey", "left").select(
        F.col("c_custkey").alias("id"),
        F.col("c_name").alias("name"),
        "nation",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        "total_spent",
        "last_order",
    )
    aside = orders.join(customers, F.col("o_custkey") == F.col("c_custkey"), "left_anti")
    schema = avro.record_schema("customer", [(f.name, f.type, f.required, f.default) for f in CUSTOMER_FIELDS])
    with Publication(spark, entity_folder(spark, "build_customer_entity")) as published:
        avro.write_avro(conform(rows, CUSTOMER_FIELDS, "customer"), published.path("customer_results"), schema)
        avro.write_avro(aside, published.path("orders_set_aside"))
    return avro.read_avro(spark, published.final("customer_results"))


def build_nation_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Nations with the summed balance of their customers, written as
    ``nation_results``. Customers are totalled per nation before the strict
    join, which fails on a nation that either table lacks."""
    tables = {
        NATIONS: spark.read.parquet(os.path.join(folder, NATIONS)),
        CUSTOMERS: spark.read.parquet(os.path.join(folder, f"{CUSTOMERS}.parquet")),
    }
    builder = EntityBuilder(spark, tables)
    (built,) = builder.write([NATION_DIMENSION], entity_folder(spark, "build_nation_dimension"))
    return builder.read_output(NATION_DIMENSION, built.folder)


def build_example_from_avro(spark: SparkSession, exports: str) -> DataFrame:
    """Build the example entity from the Avro files of ``<exports>/first`` and ``<exports>/second``.

    Every file is read through one reader schema, whatever schema wrote it:
    fields match by name, further ones are dropped, and a file that lacks a
    field or holds a null fails the job.
    """
    schema = avro.record_schema("record", [(f.name, f.type, f.required, f.default) for f in RECORD_FIELDS])
    tables = {name: avro.read_avro(spark, os.path.join(exports, name), schema) for name in ("first", "second")}
    builder, entity = EntityBuilder(spark, tables), example_entity("first", "second")
    (built,) = builder.write([entity], entity_folder(spark, "build_example_from_avro"))
    return builder.read_output(entity, built.folder)


def iso_day(seconds: Column) -> Column:
    """The UTC date of epoch seconds as ``YYYY-MM-DD``, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int")).cast("string")


def latest(*moments: Column) -> Column:
    """The greatest of any number of integers."""
    return F.greatest(*moments) if len(moments) > 1 else moments[0]


def activity_functions() -> FunctionRegistry:
    registry = default_registry()
    registry.register("isoDay", iso_day, max_args=1, rejects_null=True)
    registry.register("latest", latest, rejects_null=True)
    return registry


def build_with_user_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Build ``activity``, whose definition file names two functions of the
    user's own, and write it as ``activity_results``."""
    run = entity_folder(spark, "build_with_user_functions")
    (built,) = write_declared(spark, folder, DEFINITIONS / "with_functions", run, registry=activity_functions())
    return avro.read_avro(spark, built.folder)


NATION_TOTALS_SQL = """
SELECT n_nationkey AS id, n_name AS name, SUM(c_acctbal) AS total_balance
FROM nation JOIN customer ON n_nationkey = c_nationkey GROUP BY n_nationkey, n_name
"""

CUSTOMER_SQL = """
WITH named AS (SELECT n_nationkey, min(n_name) AS nation FROM nation GROUP BY n_nationkey),
     totals AS (SELECT o_custkey, count(*) AS orders, sum(o_totalprice) AS total_spent, max(o_orderdate) AS last_order
                FROM orders GROUP BY o_custkey)
SELECT c_custkey AS id, c_name AS name, nation, COALESCE(orders, 0) AS orders, total_spent, last_order
FROM customer LEFT JOIN named ON n_nationkey = c_nationkey LEFT JOIN totals ON o_custkey = c_custkey
"""

ACTIVITY_SQL = """
SELECT f.id, strftime(make_timestamp(CAST(f.created_at AS BIGINT) * 1000000), '%Y-%m-%d') AS first_day,
       strftime(make_timestamp(CAST(s.created_at AS BIGINT) * 1000000), '%Y-%m-%d') AS second_day,
       greatest(f.created_at, s.created_at) AS last_change
FROM first_records f JOIN second_records s ON f.id = s.id
"""
