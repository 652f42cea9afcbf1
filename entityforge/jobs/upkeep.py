"""Jobs that keep entities fit to publish: compare rebuilds and repair feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityforge.functions.builtin import parse_int_or_null
from entityforge.jobs.records import FIRST, SECOND, THIRD, THIRD_ENTITY, read_records, typed_entity
from entityforge.operators.compare import changed_rows, merged_rows
from entityforge.plans.build import EntityBuilder
from entityforge.plans.publish import Publication, restore
from entityforge.sources import avro
from entityforge.sources.tables import entity_folder, new_run_folder

SECOND_LATER = "second_records_later"


def entity_rebuild_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Added, removed and changed rows between two runs of the typed entity:
    the published one over ``second_records``, the rebuilt one over
    ``second_records_later``. A null or repeated id in either fails the job."""
    runs = []
    for table in (SECOND, SECOND_LATER):
        builder = EntityBuilder(spark, {table: read_records(spark, folder, table)})
        runs.append(builder.build([typed_entity("typed", table)])["typed"])
    return changed_rows(*runs, "id")


def build_third_entity_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ``third`` entity from the rows of the third feed that can be used.

    A row is usable when ``first_records`` holds its id and its value is an
    integer. Of an id's usable rows the latest counts, and at a tie the greatest
    number. Beside the entity, the run's folder holds

    - ``repaired``: the rows that count;
    - ``quarantine``: all others with their ``reason``, equal rows as one row
      with their number in ``rows``;
    - ``left_out``: the ids of ``first_records`` without a usable row.
    """
    run = new_run_folder(spark, "build_third_entity_repaired")
    first, third = read_records(spark, folder, FIRST), read_records(spark, folder, THIRD)
    # Equal rows are counted first, so an id that the feed repeats endlessly stays small.
    distinct = third.groupBy(*third.columns).agg(F.count(F.lit(1)).alias("rows"))
    known = first.select("id").distinct().withColumn("known", F.lit(True))
    judged = distinct.withColumn("number", parse_int_or_null(F.col("value"))).join(known, "id", "left")

    usable = judged.where(F.col("known") & F.col("number").isNotNull())
    latest = usable.groupBy("id").agg(F.max(F.struct("created_at", "number", "value")).alias("best"))
    latest.select("id", "best.created_at", "best.value").write.parquet(f"{run}/repaired")
    repaired = spark.read.parquet(f"{run}/repaired")

    counts = F.struct("created_at", "value").eqNullSafe(F.col("best"))
    reason = (
        F.when(F.col("id").isNull(), "no id")
        .when(F.col("known").isNull(), f"id not in {FIRST}")
        .when(F.col("number").isNull(), "value is not a 32-bit integer")
        .when(counts, "copy of the row that counts")
        .otherwise("another row of the id counts")
    )
    best = repaired.select("id", F.struct("created_at", "value").alias("best"))
    others = judged.join(best, "id", "left").select(
        "id", "created_at", "value", reason.alias("reason"), (F.col("rows") - counts.cast("int")).alias("rows")
    )
    others.where("rows > 0").write.parquet(f"{run}/quarantine")
    first.join(repaired, "id", "left_anti").select("id").write.parquet(f"{run}/left_out")

    builder = EntityBuilder(spark, {FIRST: first.join(repaired, "id", "left_semi"), THIRD: repaired})
    (built,) = builder.write([THIRD_ENTITY], f"{run}/entities")
    return builder.read_output(THIRD_ENTITY, built.folder)


def republish_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Publish ``latest_second`` from one export, then replace it with the rebuild from a later one.

    Returns the published rows. A rebuild that fails leaves those of the first run.
    """
    target = entity_folder(spark, "republish_entity")
    for table in (SECOND, SECOND_LATER):
        builder, entity = EntityBuilder(spark, {table: read_records(spark, folder, table)}), typed_entity("latest_second", table)
        (built,) = builder.write([entity], target)
    return builder.read_output(entity, built.folder)


def restore_published_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Publish ``restored_second`` from one export, replace it with a later one, then take the replacement back.

    Returns the published rows, which are those of the first export again.
    """
    target = entity_folder(spark, "restore_published_entity")
    for table in (SECOND, SECOND_LATER):
        builder, entity = EntityBuilder(spark, {table: read_records(spark, folder, table)}), typed_entity("restored_second", table)
        (built,) = builder.write([entity], target)
    restore(spark, target)
    return builder.read_output(entity, built.folder)


def merge_record_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Publish ``merged_second`` from the second export, then merge the third feed into it as changes.

    For each id the latest of the published row and its changes counts, and at a tie the greatest
    number. So merging changes again, or in another order, changes nothing. Changes without
    an id or a number go to ``merged_second_quarantine`` with the reason. Returns the published rows.
    """
    target = entity_folder(spark, "merge_record_changes")
    entity = typed_entity("merged_second", SECOND)
    builder = EntityBuilder(spark, {SECOND: read_records(spark, folder, SECOND)})
    (built,) = builder.write([entity], target)

    changes = read_records(spark, folder, THIRD).withColumn("number", parse_int_or_null(F.col("value")))
    reason = F.when(F.col("id").isNull(), "no id").when(F.col("number").isNull(), "value is not a 32-bit integer")
    changes = changes.withColumn("reason", reason)
    with Publication(spark, target) as published:
        quarantine = changes.where("reason IS NOT NULL").select("id", "created_at", "value", "reason")
        avro.write_avro(quarantine, published.path("merged_second_quarantine"))
        usable = changes.where("reason IS NULL").select("id", "number", F.col("created_at").alias("created"))
        merged = merged_rows(builder.read_output(entity, built.folder), usable, "id", ["created", "number"])
        builder.write_rows(merged, entity, published)
    return builder.read_output(entity, built.folder)


LATEST_SECOND_SQL = """
SELECT id, CAST(value AS INTEGER) AS number, created_at AS created FROM second_records_later
"""

RESTORED_SECOND_SQL = """
SELECT id, CAST(value AS INTEGER) AS number, created_at AS created FROM second_records
"""

REBUILD_CHANGES_SQL = """
WITH old AS (SELECT id, CAST(value AS INTEGER) AS number, created_at AS created FROM second_records),
     new AS (SELECT id, CAST(value AS INTEGER) AS number, created_at AS created FROM second_records_later)
SELECT COALESCE(old.id, new.id) AS id,
       CASE WHEN old.id IS NULL THEN 'added' WHEN new.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old.number AS old_number, new.number AS new_number, old.created AS old_created, new.created AS new_created
FROM old FULL OUTER JOIN new ON old.id = new.id
WHERE old.id IS NULL OR new.id IS NULL OR old.number <> new.number OR old.created <> new.created
"""
