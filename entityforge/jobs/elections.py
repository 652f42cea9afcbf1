"""Jobs over the election tally feed ``district_results``.

The feed has one row per candidate per district and no key of its own, so
its entities are dimensions: the table is reduced with UNIQUE and SUM modes
to one row per member (a province label, a district, a candidate), given a
stable 64-bit surrogate id, a cleaned name and a vote total. Labels are
grouped exactly as they arrive; a label spelled two ways makes two members,
and :func:`province_label_variants` finds such spellings.

One province label holds about a tenth of the feed. Every aggregation here
combines map-side before its exchange, so that label is reduced to one
partial row per task rather than gathered into one task.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entityforge.functions import FunctionRegistry, default_registry, surrogate_key
from entityforge.operators.surrogates import surrogate_collisions
from entityforge.plans.build import EntityBuilder, project_rows
from entityforge.plans.definition import Attribute, EntityDef, Field, Source
from entityforge.sources.tables import entity_folder

RESULTS = "district_results"


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{RESULTS}.parquet"))


def _unique(*cols: str) -> Source:
    return Source(RESULTS, cols, ("UNIQUE",) * len(cols))


def _sum(*cols: str) -> Source:
    return Source(RESULTS, cols, ("SUM",) * len(cols))


def province_entity(name: str = "province", table: str = RESULTS, measure: str = "votes_obtained") -> EntityDef:
    """One row per raw province label: surrogate id, English name, total."""
    unique = Source(table, ("province",), ("UNIQUE",))
    return EntityDef(
        name,
        (
            Attribute("id", "hash", (unique,)),
            Attribute("name", "keepEnglishName", (unique,)),
            Attribute("total_votes", "sum", (Source(table, (measure,), ("SUM",)),)),
        ),
        schema=(Field("id", "bigint"), Field("name", "string"), Field("total_votes", "bigint", False)),
        unique_output="id",
    )


DISTRICT_DIMENSION = EntityDef(
    "district_dimension",
    (
        Attribute("id", "hash", (_unique("province", "electoral_district_number"),)),
        Attribute("province", "identity", (_unique("province"),)),
        Attribute("district_number", "identity", (_unique("electoral_district_number"),)),
        Attribute("total_votes", "sum", (_sum("votes_obtained"),)),
    ),
    schema=(
        Field("id", "bigint"),
        Field("province", "string"),
        Field("district_number", "int"),
        Field("total_votes", "bigint", False),
    ),
    unique_output="id",
)

CANDIDATE_DIMENSION = EntityDef(
    "candidate_dimension",
    (
        Attribute("id", "hash", (_unique("election", "electoral_district_number", "candidate"),)),
        Attribute("election", "identity", (_unique("election"),)),
        Attribute("district_number", "identity", (_unique("electoral_district_number"),)),
        Attribute("candidate", "identity", (_unique("candidate"),)),
        Attribute("total_votes", "sum", (_sum("votes_obtained"),)),
    ),
    schema=(
        Field("id", "bigint"),
        Field("election", "string"),
        Field("district_number", "int"),
        Field("candidate", "string"),
        Field("total_votes", "bigint", False),
    ),
    unique_output="id",
)

RESIDENCE_DIMENSION = EntityDef(
    "residence",
    (
        Attribute("id", "hash", (_unique("candidate_residence"),)),
        Attribute("name", "identity", (_unique("candidate_residence"),)),
        Attribute("total_votes", "sum", (_sum("votes_obtained"),)),
    ),
    schema=(Field("id", "bigint"), Field("name", "string"), Field("total_votes", "bigint", False)),
    unique_output="id",
)


def _build(spark: SparkSession, folder: str, entity: EntityDef) -> DataFrame:
    return EntityBuilder(spark, {RESULTS: read_results(spark, folder)}).build([entity])[entity.name]


def _write(spark: SparkSession, folder: str, job: str, entities: list[EntityDef], result: str) -> DataFrame:
    builder = EntityBuilder(spark, {RESULTS: read_results(spark, folder)})
    written = {r.entity: r for r in builder.write(entities, entity_folder(spark, job))}
    return builder.read_output(next(e for e in entities if e.name == result), written[result].folder)


def build_province_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Province dimension, written as ``province_results``."""
    return _write(spark, folder, "build_province_dimension", [province_entity()], "province")


def build_district_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """District dimension, written as ``district_dimension_results``."""
    return _write(spark, folder, "build_district_dimension", [DISTRICT_DIMENSION], "district_dimension")


def build_candidate_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate dimension, one row per election, district and candidate, written as ``candidate_dimension_results``."""
    return _write(spark, folder, "build_candidate_dimension", [CANDIDATE_DIMENSION], "candidate_dimension")


def build_residence_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Residence dimension, written as ``residence_results``; a null
    residence fails the build, since its surrogate is undefined."""
    return _write(spark, folder, "build_residence_dimension", [RESIDENCE_DIMENSION], "residence")


def province_rollup_from_districts(spark: SparkSession, folder: str) -> DataFrame:
    """The province dimension built from the district dimension entity."""
    rollup = province_entity("province_rollup", "district_dimension", "total_votes")
    return EntityBuilder(spark, {RESULTS: read_results(spark, folder)}).build([rollup, DISTRICT_DIMENSION])[
        "province_rollup"
    ]


def fn_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Feed columns copied under new names, one row per feed row."""
    return project_rows(
        read_results(spark, folder),
        [
            ("district_number", "identity", ["electoral_district_number"]),
            ("district_name", "identity", ["electoral_district_name"]),
            ("reported", "identity", ["reported_at"]),
        ],
        table=RESULTS,
    )


def fn_combine_strings(spark: SparkSession, folder: str) -> DataFrame:
    """``election-province-district number`` labels, one per feed row."""
    return project_rows(
        read_results(spark, folder),
        [
            ("result_id", "identity", ["result_id"]),
            ("label", "combineStrings", ["election", "province", "electoral_district_number"]),
        ],
        table=RESULTS,
    )


def fn_keep_english_name(spark: SparkSession, folder: str) -> DataFrame:
    """English part of each distinct district name."""
    entity = EntityDef(
        "district_names",
        (
            Attribute("district_name", "identity", (_unique("electoral_district_name"),)),
            Attribute("english_name", "keepEnglishName", (_unique("electoral_district_name"),)),
        ),
    )
    return _build(spark, folder, entity)


def fn_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate id of each distinct raw province label."""
    entity = EntityDef(
        "province_keys",
        (Attribute("province", "identity", (_unique("province"),)), Attribute("id", "hash", (_unique("province"),))),
    )
    return _build(spark, folder, entity)


def fn_surrogate_key_multi(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate id of each distinct (election, province, district number)."""
    triple = _unique("election", "province", "electoral_district_number")
    entity = EntityDef(
        "district_keys",
        (
            Attribute("election", "identity", (_unique("election"),)),
            Attribute("province", "identity", (_unique("province"),)),
            Attribute("district_number", "identity", (_unique("electoral_district_number"),)),
            Attribute("id", "hash", (triple,)),
        ),
    )
    return _build(spark, folder, entity)


def fn_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Votes plus majorities per raw province label, after SUM."""
    entity = EntityDef(
        "province_sums",
        (
            Attribute("province", "identity", (_unique("province"),)),
            Attribute("total", "sum", (_sum("votes_obtained", "majority"),)),
        ),
        schema=(Field("province", "string"), Field("total", "bigint")),
    )
    return _build(spark, folder, entity)


def initials(name: Column) -> Column:
    """First character of each part of a name split at spaces and '-',
    upper-cased and joined: 'Ana Bel-Cor' gives 'ABC'."""
    parts = F.filter(F.split(name, r"[ \-]"), lambda p: p != F.lit(""))
    return F.array_join(F.transform(parts, lambda p: F.upper(F.substring(p, 1, 1))), "")


def registry_with_initials() -> FunctionRegistry:
    registry = default_registry()
    registry.register("initials", initials, max_args=1)
    return registry


def user_function(spark: SparkSession, folder: str) -> DataFrame:
    """A user-registered function, ``initials``, applied to each feed row."""
    return project_rows(
        read_results(spark, folder),
        [
            ("result_id", "identity", ["result_id"]),
            ("candidate", "identity", ["candidate"]),
            ("initials", "initials", ["candidate"]),
        ],
        registry_with_initials(),
        table=RESULTS,
    )


def mode_unique(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct raw province label."""
    entity = EntityDef("provinces", (Attribute("province", "identity", (_unique("province"),)),))
    return _build(spark, folder, entity)


def mode_unique_pair(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct raw (election, province)."""
    entity = EntityDef(
        "election_provinces",
        (
            Attribute("election", "identity", (_unique("election"),)),
            Attribute("province", "identity", (_unique("province"),)),
        ),
    )
    return _build(spark, folder, entity)


def mode_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Votes summed at the feed's ``result_id`` grain."""
    entity = EntityDef(
        "result_votes",
        (
            Attribute("result_id", "identity", (Source(RESULTS, ("result_id",)),)),
            Attribute("votes", "sum", (_sum("votes_obtained"),)),
        ),
        schema=(Field("result_id", "bigint"), Field("votes", "bigint", False)),
        keys={RESULTS: "result_id"},
    )
    return _build(spark, folder, entity)


def occupation_vote_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total votes per declared occupation; null forms its own group."""
    entity = EntityDef(
        "occupations",
        (
            Attribute("occupation", "identity", (_unique("candidate_occupation"),)),
            Attribute("total_votes", "sum", (_sum("votes_obtained"),)),
        ),
        schema=(Field("occupation", "string", False), Field("total_votes", "bigint", False)),
    )
    return _build(spark, folder, entity)


def election_province_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total votes per raw (election, province)."""
    entity = EntityDef(
        "election_province",
        (
            Attribute("election", "identity", (_unique("election"),)),
            Attribute("province", "identity", (_unique("province"),)),
            Attribute("total_votes", "sum", (_sum("votes_obtained"),)),
        ),
        schema=(Field("election", "string"), Field("province", "string"), Field("total_votes", "bigint", False)),
    )
    return _build(spark, folder, entity)


def province_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Per English name: how many raw labels carry it, and their rows."""
    per_label = read_results(spark, folder).groupBy("province").agg(F.count(F.lit(1)).alias("rows"))
    # The report names every label, so a label of slashes alone names ''
    # here rather than failing as it would in the dimension build.
    named = per_label.select(F.substring_index(F.col("province"), "/", 1).alias("name"), "rows")
    return named.groupBy("name").agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("rows"))


def repeated_result_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows sent two or more times with every value equal."""
    results = read_results(spark, folder)
    # Whole rows only move where their digest occurs again.
    digest = F.xxhash64(*results.columns)
    again = results.groupBy(digest.alias("digest")).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    likely = results.join(again, digest == again.digest, "left_semi")
    copies = likely.groupBy(*results.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") >= 2).select("result_id", "copies")


def surrogate_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate ids shared by distinct members of the province dimension
    (raw province label) or the district dimension (label and district
    number); empty when the ids of both can serve as keys."""
    results = read_results(spark, folder)
    provinces = surrogate_collisions(results, ["province"], surrogate_key, "province")
    districts = surrogate_collisions(
        results, ["province", "electoral_district_number"], surrogate_key, "district_dimension"
    )
    return provinces.unionByName(districts)


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their own names. The surrogate key is the first 15 hex digits of the MD5
# of the text; a tuple's text is each value preceded by its byte length and
# a colon.

PROVINCE_DIMENSION_SQL = """
SELECT CAST('0x' || substr(md5(province), 1, 15) AS BIGINT) AS id,
       split_part(province, '/', 1) AS name,
       CAST(SUM(votes_obtained) AS BIGINT) AS total_votes
FROM district_results GROUP BY province
"""

DISTRICT_DIMENSION_SQL = """
SELECT CAST('0x' || substr(md5(
         CAST(strlen(province) AS VARCHAR) || ':' || province ||
         CAST(strlen(CAST(electoral_district_number AS VARCHAR)) AS VARCHAR) || ':' ||
         CAST(electoral_district_number AS VARCHAR)), 1, 15) AS BIGINT) AS id,
       province, electoral_district_number AS district_number,
       CAST(SUM(votes_obtained) AS BIGINT) AS total_votes
FROM district_results GROUP BY province, electoral_district_number
"""

CANDIDATE_DIMENSION_SQL = """
SELECT CAST('0x' || substr(md5(
         CAST(strlen(election) AS VARCHAR) || ':' || election ||
         CAST(strlen(CAST(electoral_district_number AS VARCHAR)) AS VARCHAR) || ':' ||
         CAST(electoral_district_number AS VARCHAR) ||
         CAST(strlen(candidate) AS VARCHAR) || ':' || candidate), 1, 15) AS BIGINT) AS id,
       election, electoral_district_number AS district_number, candidate,
       CAST(SUM(votes_obtained) AS BIGINT) AS total_votes
FROM district_results GROUP BY election, electoral_district_number, candidate
"""

RENAMED_COLUMNS_SQL = """
SELECT electoral_district_number AS district_number, electoral_district_name AS district_name,
       reported_at AS reported
FROM district_results
"""

COMBINED_LABEL_SQL = """
SELECT result_id, election || '-' || province || '-' || CAST(electoral_district_number AS VARCHAR) AS label
FROM district_results
"""

ENGLISH_DISTRICT_NAME_SQL = """
SELECT DISTINCT electoral_district_name AS district_name,
       split_part(electoral_district_name, '/', 1) AS english_name
FROM district_results
"""

PROVINCE_KEY_SQL = """
SELECT DISTINCT province, CAST('0x' || substr(md5(province), 1, 15) AS BIGINT) AS id FROM district_results
"""

DISTRICT_KEY_SQL = """
SELECT election, province, electoral_district_number AS district_number,
       CAST('0x' || substr(md5(
         CAST(strlen(election) AS VARCHAR) || ':' || election ||
         CAST(strlen(province) AS VARCHAR) || ':' || province ||
         CAST(strlen(CAST(electoral_district_number AS VARCHAR)) AS VARCHAR) || ':' ||
         CAST(electoral_district_number AS VARCHAR)), 1, 15) AS BIGINT) AS id
FROM (SELECT DISTINCT election, province, electoral_district_number FROM district_results)
"""

VOTES_PLUS_MARGINS_SQL = """
SELECT province, CAST(SUM(votes_obtained) + SUM(majority) AS BIGINT) AS total
FROM district_results GROUP BY province
"""

CANDIDATE_INITIALS_SQL = """
SELECT result_id, candidate,
       array_to_string(list_transform(list_filter(regexp_split_to_array(candidate, '[ \\-]'),
                                                  lambda p: p <> ''), lambda p: upper(p[1])), '') AS initials
FROM district_results
"""

DISTINCT_PROVINCES_SQL = "SELECT DISTINCT province FROM district_results"

DISTINCT_ELECTION_PROVINCES_SQL = "SELECT DISTINCT election, province FROM district_results"

VOTES_PER_RESULT_SQL = """
SELECT result_id, CAST(SUM(votes_obtained) AS BIGINT) AS votes FROM district_results GROUP BY result_id
"""

OCCUPATION_TOTALS_SQL = """
SELECT candidate_occupation AS occupation, CAST(SUM(votes_obtained) AS BIGINT) AS total_votes
FROM district_results GROUP BY candidate_occupation
"""

ELECTION_PROVINCE_TOTALS_SQL = """
SELECT election, province, CAST(SUM(votes_obtained) AS BIGINT) AS total_votes
FROM district_results GROUP BY election, province
"""

LABEL_VARIANTS_SQL = """
SELECT split_part(province, '/', 1) AS name, COUNT(*) AS variants, CAST(SUM(n) AS BIGINT) AS rows
FROM (SELECT province, COUNT(*) AS n FROM district_results GROUP BY province)
GROUP BY split_part(province, '/', 1)
"""

REPEATED_ROWS_SQL = """
SELECT result_id, COUNT(*) AS copies FROM district_results
GROUP BY result_id, election, province, electoral_district_name, electoral_district_number, candidate,
         candidate_residence, candidate_occupation, votes_obtained, percentage_of_votes_obtained,
         majority, majority_percentage, reported_at
HAVING COUNT(*) >= 2
"""

SURROGATE_COLLISIONS_SQL = """
WITH provinces AS (
  SELECT DISTINCT province FROM district_results WHERE province IS NOT NULL
), districts AS (
  SELECT DISTINCT province, electoral_district_number FROM district_results
  WHERE province IS NOT NULL AND electoral_district_number IS NOT NULL
), ided AS (
  SELECT 'province' AS dimension, CAST('0x' || substr(md5(province), 1, 15) AS BIGINT) AS id,
         to_json(struct_pack(province := province)) AS member
  FROM provinces
  UNION ALL
  SELECT 'district_dimension', CAST('0x' || substr(md5(
           CAST(strlen(province) AS VARCHAR) || ':' || province ||
           CAST(strlen(CAST(electoral_district_number AS VARCHAR)) AS VARCHAR) || ':' ||
           CAST(electoral_district_number AS VARCHAR)), 1, 15) AS BIGINT),
         to_json(struct_pack(province := province, electoral_district_number := electoral_district_number))
  FROM districts
)
SELECT dimension, id, COUNT(*) AS members, MIN(member) AS first_member, MAX(member) AS last_member
FROM ided GROUP BY dimension, id HAVING COUNT(*) > 1
"""
