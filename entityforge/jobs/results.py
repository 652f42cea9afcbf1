"""Jobs that publish the election tally feed: as a star, as final results, and as one sheet per district."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entityforge.jobs.declared import DEFINITIONS
from entityforge.jobs.elections import (
    CANDIDATE_DIMENSION,
    CANDIDATE_DIMENSION_SQL,
    DISTRICT_DIMENSION,
    DISTRICT_DIMENSION_SQL,
    PROVINCE_KEY_SQL,
    RESULTS,
    province_entity,
    read_results,
)
from entityforge.operators.conform import conform
from entityforge.plans.build import EntityBuilder, project_rows
from entityforge.plans.definition import Field
from entityforge.plans.publish import Publication
from entityforge.sources import avro
from entityforge.sources.tables import entity_folder, new_run_folder
from entityforge.sources.typed_lines import convert_files

RESULTS_SCHEMA = DEFINITIONS / "results.avsc"
DISTRICT = ["election", "electoral_district_number"]

DISTRICT_SHEET = (
    Field("election", "string"),
    Field("electoral_district_number", "int"),
    Field("last_reported", "timestamp_ntz"),
    Field("results", "array<struct<result_id:bigint,candidate:string,votes:int,share:decimal(5,2)>>"),
)


def build_results_star(spark: SparkSession, folder: str) -> DataFrame:
    """Write the province, district and candidate dimensions, and a fact table
    (``result_facts``) that refers to them; return the facts, one per feed row.

    Surrogate ids depend on the values alone, so facts get theirs without a join.
    The dimensions come first, as they fail when two members share an id; all four tables are
    published together.
    """
    results = read_results(spark, folder)
    dimensions = [province_entity(), DISTRICT_DIMENSION, CANDIDATE_DIMENSION]
    facts = project_rows(
        results,
        [
            ("result_id", "identity", ["result_id"]),
            ("province_id", "hash", ["province"]),
            ("district_id", "hash", ["province", "electoral_district_number"]),
            ("candidate_id", "hash", ["election", "electoral_district_number", "candidate"]),
            ("votes", "identity", ["votes_obtained"]),
        ],
        table=RESULTS,
    )
    with Publication(spark, entity_folder(spark, "build_results_star")) as star:
        EntityBuilder(spark, {RESULTS: results}).stage(dimensions, star)
        avro.write_avro(facts, star.path("result_facts"))
    return avro.read_avro(spark, star.final("result_facts"))


def final_district_results(spark: SparkSession, folder: str) -> DataFrame:
    """Each candidate's latest count, with shares and the winner's majority.

    Corrections replace what they correct, and repeats change nothing. The feed is
    reduced to one row per candidate before districts are looked at as a whole.
    """
    counted = read_results(spark, folder).where(F.col("votes_obtained").isNotNull())
    last = F.max(F.struct("reported_at", "votes_obtained")).getField("votes_obtained")
    final = counted.groupBy(*DISTRICT, "candidate").agg(last.alias("votes_obtained"))

    votes = F.col("votes_obtained")
    district = Window.partitionBy(*DISTRICT)
    ranked = district.orderBy(votes.desc(), "candidate")
    final = final.withColumns(
        {
            "total": F.sum(votes).over(district),
            "place": F.row_number().over(ranked),
            "next": F.lead(votes, 1, 0).over(ranked),
        }
    ).withColumn("majority", F.when(F.col("place") == 1, votes - F.col("next")).otherwise(0))
    percentage = lambda part: F.when(F.col("total") == 0, 0.0).otherwise(part * F.lit(100.0) / F.col("total"))
    return final.select(
        *DISTRICT,
        "candidate",
        "votes_obtained",
        percentage(votes).alias("percentage_of_votes_obtained"),
        "majority",
        percentage(F.col("majority")).alias("majority_percentage"),
    )


def build_district_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """One nested record per district with all its feed rows as a sorted list,
    written as Avro (``district_sheet_results``) and read back."""
    schema = avro.record_schema("district_sheet", [(f.name, f.type, f.required, f.default) for f in DISTRICT_SHEET])
    percentage = F.col("percentage_of_votes_obtained")
    share = percentage.try_cast("decimal(5,2)")
    message = F.concat(F.lit("share does not fit decimal(5,2): "), percentage.cast("string"))
    share = F.when(percentage.isNotNull() & share.isNull(), F.raise_error(message)).otherwise(share)
    row = F.struct("result_id", "candidate", F.col("votes_obtained").alias("votes"), share.alias("share"))
    sheets = read_results(spark, folder).groupBy(*DISTRICT).agg(
        F.max("reported_at").alias("last_reported"), F.sort_array(F.collect_list(row)).alias("results")
    )
    path = f"{new_run_folder(spark, 'build_district_sheets')}/district_sheet_results"
    avro.write_avro(conform(sheets, DISTRICT_SHEET, "district_sheet"), path, schema)
    return avro.read_avro(spark, path)


def convert_results_json(spark: SparkSession, lines: DataFrame, schema_file: str | Path = RESULTS_SCHEMA) -> DataFrame:
    """Convert tally files of JSON lines (``file``, ``line_number``, ``line``) to
    records of the results schema; files with a bad line are set aside."""
    folder = new_run_folder(spark, "convert_results_json")
    convert_files(spark, lines, schema_file, folder)
    return avro.read_avro(spark, f"{folder}/records")


RESULT_FACTS_SQL = f"""
SELECT r.result_id, p.id AS province_id, d.id AS district_id, c.id AS candidate_id, r.votes_obtained AS votes
FROM district_results r
JOIN ({PROVINCE_KEY_SQL}) p ON p.province = r.province
JOIN ({DISTRICT_DIMENSION_SQL}) d
  ON d.province = r.province AND d.district_number = r.electoral_district_number
JOIN ({CANDIDATE_DIMENSION_SQL}) c
  ON c.election = r.election AND c.district_number = r.electoral_district_number AND c.candidate = r.candidate
"""

FINAL_RESULTS_SQL = """
WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY election, electoral_district_number, candidate
                               ORDER BY reported_at DESC, votes_obtained DESC) AS age
  FROM district_results WHERE votes_obtained IS NOT NULL
), final AS (SELECT * FROM ordered WHERE age = 1
), districts AS (
  SELECT election, electoral_district_number, SUM(votes_obtained) AS total,
         list_reverse_sort(list(votes_obtained)) AS places
  FROM final GROUP BY election, electoral_district_number
), led AS (
  SELECT f.election, f.electoral_district_number, f.candidate, f.votes_obtained, d.total,
         CASE WHEN f.votes_obtained = places[1] THEN f.votes_obtained - COALESCE(places[2], 0) ELSE 0 END AS majority
  FROM final f JOIN districts d USING (election, electoral_district_number)
)
SELECT election, electoral_district_number, candidate, votes_obtained,
       CASE WHEN total = 0 THEN 0 ELSE 100.0 * votes_obtained / total END AS percentage_of_votes_obtained,
       majority, CASE WHEN total = 0 THEN 0 ELSE 100.0 * majority / total END AS majority_percentage
FROM led
"""
