"""Jobs that follow the tally feed's corrections: a clean province dimension and every count's history."""

from __future__ import annotations

import re
import unicodedata
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entityforge.functions.builtin import surrogate_key
from entityforge.jobs.declared import DEFINITIONS
from entityforge.jobs.elections import read_results
from entityforge.operators.conform import conform
from entityforge.operators.keyed import require_unique
from entityforge.plans.definition import Field, fields_of
from entityforge.plans.publish import Publication
from entityforge.sources import avro
from entityforge.sources.tables import entity_folder

CANDIDATE = ["election", "electoral_district_number", "candidate"]
HISTORY_SCHEMA = DEFINITIONS / "tally_history.avsc"

CLEAN_PROVINCE = (
    Field("id", "bigint"),
    Field("label", "string"),
    Field("name", "string"),
    Field("spellings", "bigint"),
    Field("total_votes", "bigint", required=False),
)


def plain_spelling(label: str | None) -> str | None:
    """What all spellings of a label have in common: composed, lower case, no spaces at its ends and around slashes."""
    if label is None:
        return None
    return re.sub(" */ *", "/", unicodedata.normalize("NFC", label).lower().strip(" "))


def build_clean_province_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The province dimension with the spellings of one province merged, and votes from each candidate's latest count.

    Written as ``clean_province_results``, with ``province_spellings``, the id of each raw
    label, beside it. A null label fails the build, as do two provinces that share an id.
    """

    @F.pandas_udf("string")
    def plain(labels: pd.Series) -> pd.Series:
        return labels.map(plain_spelling)

    results = read_results(spark, folder)
    with Publication(spark, entity_folder(spark, "build_clean_province_dimension")) as published:
        # The UDF sees each distinct label once.
        labels = results.groupBy("province").agg(F.count(F.lit(1)).alias("rows")).withColumn("plain", plain("province"))
        path = published.path("province_spellings")
        avro.write_avro(labels.withColumn("id", surrogate_key(F.col("plain"))), path)
        spellings = avro.read_avro(spark, path)

        usual = F.min_by("province", F.struct(-F.col("rows"), F.col("province")))
        provinces = spellings.groupBy("plain", "id").agg(usual.alias("label"), F.count(F.lit(1)).alias("spellings"))
        last = F.max(F.struct("reported_at", "votes_obtained")).getField("votes_obtained")
        counted = results.where(F.col("votes_obtained").isNotNull()).join(spellings.select("province", "plain"), "province")
        votes = counted.groupBy("plain", *CANDIDATE).agg(last.alias("votes")).groupBy("plain").agg(F.sum("votes").alias("total_votes"))
        dimension = provinces.join(votes, "plain", "left").select(
            "id", "label", F.substring_index("label", "/", 1).alias("name"), "spellings", "total_votes"
        )
        path = published.path("clean_province_results")
        avro.write_avro(conform(dimension, CLEAN_PROVINCE, "clean_province"), path)
        require_unique(avro.read_avro(spark, path), "id", "clean_province")
    return avro.read_avro(spark, published.final("clean_province_results"))


def build_tally_history(spark: SparkSession, folder: str, schema_file: str | Path = HISTORY_SCHEMA) -> DataFrame:
    """Every candidate's counts with the periods in which they held, written as ``tally_history_results`` under a schema file.

    Repeated rows and reports that confirm a count begin no period. Of several counts reported at
    one time, the greatest holds; rows without votes say nothing.
    """
    counted = read_results(spark, folder).where(F.col("votes_obtained").isNotNull())
    reports = counted.groupBy(*CANDIDATE, "reported_at").agg(F.max("votes_obtained").alias("votes_obtained"))
    in_time = Window.partitionBy(*CANDIDATE).orderBy("reported_at")
    before = F.col("before")
    periods = reports.withColumn("before", F.lag("votes_obtained").over(in_time)).where(
        before.isNull() | (before != F.col("votes_obtained"))
    )
    history = periods.select(
        *CANDIDATE,
        F.col("reported_at").alias("valid_from"),
        F.lead("reported_at").over(in_time).alias("valid_to"),
        "votes_obtained",
        F.when(before.isNull(), "first").otherwise("corrected").alias("status"),
    )
    schema = Path(schema_file).read_text(encoding="utf-8")
    with Publication(spark, entity_folder(spark, "build_tally_history")) as published:
        rows = conform(history, fields_of(schema), "tally_history")
        avro.write_avro(rows, published.path("tally_history_results"), schema)
    return avro.read_avro(spark, published.final("tally_history_results"))


CLEAN_PROVINCE_SQL = """
WITH plain AS (
  SELECT *, regexp_replace(trim(lower(nfc_normalize(province)), ' '), ' */ *', '/', 'g') AS plain FROM district_results
), spelled AS (
  SELECT plain, province, count(*) AS n FROM plain GROUP BY ALL
), labels AS (
  SELECT plain, first(province ORDER BY n DESC, province) AS label, count(*) AS spellings FROM spelled GROUP BY plain
), final AS (
  SELECT plain, arg_max(votes_obtained, (reported_at, votes_obtained)) AS votes FROM plain
  WHERE votes_obtained IS NOT NULL GROUP BY plain, election, electoral_district_number, candidate
), totals AS (
  SELECT plain, CAST(sum(votes) AS BIGINT) AS total_votes FROM final GROUP BY plain
)
SELECT CAST('0x' || substr(md5(plain), 1, 15) AS BIGINT) AS id, label, split_part(label, '/', 1) AS name,
       spellings, total_votes
FROM labels LEFT JOIN totals USING (plain)
"""

TALLY_HISTORY_SQL = """
WITH reports AS (
  SELECT election, electoral_district_number, candidate, reported_at, max(votes_obtained) AS votes
  FROM district_results WHERE votes_obtained IS NOT NULL GROUP BY ALL
), compared AS (
  SELECT *, lag(votes) OVER (PARTITION BY election, electoral_district_number, candidate ORDER BY reported_at) AS before
  FROM reports
)
SELECT election, electoral_district_number, candidate, reported_at AS valid_from,
       lead(reported_at) OVER (PARTITION BY election, electoral_district_number, candidate ORDER BY reported_at) AS valid_to,
       votes AS votes_obtained, CASE WHEN before IS NULL THEN 'first' ELSE 'corrected' END AS status
FROM compared WHERE before IS DISTINCT FROM votes
"""
