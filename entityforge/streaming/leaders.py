"""Following the tally feed as a stream: each district's leader and lead, as reports arrive.

The stream keeps, for every district, the latest count of each of its candidates. Districts are dealt
by hash into a fixed number of parts, and what is known of a part is kept together: to call Python and store
a state for every single district would take far longer than its few rows. A batch
changes only the districts that it has rows of, and their new leaders are written as one folder per batch.
Writing a batch again after a stop replaces its folder, so no row is lost or counted twice.
No report is too late: counts compare by the time at which they were reported.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from entityforge.jobs.elections import RESULTS
from entityforge.sources.tables import new_run_folder

DISTRICT = ["election", "electoral_district_number"]
DISTRICT_TYPE = "election string, electoral_district_number int"
LEADER = "leader string, votes int, lead int, candidates bigint, last_reported string"
# A stream that has begun cannot change this number.
PARTS = 4096


def _latest_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per candidate of those that a task holds together, so that fewer are shuffled."""
    for frame in frames:
        yield frame.sort_values(["reported", "votes"]).drop_duplicates(["district", "candidate"], keep="last")


def _leader(counts: dict[str, tuple[str, int]]) -> tuple:
    """Who leads a district, from the time and votes of each candidate's latest count."""
    ranked = sorted((-votes, name or "", name) for name, (_, votes) in counts.items())
    votes, second = -ranked[0][0], -ranked[1][0] if len(ranked) > 1 else 0
    return ranked[0][2], votes, votes - second, len(counts), max(reported for reported, _ in counts.values())


def _lead(_: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a batch's reports to what is known of a part, and return who now leads the districts reported on."""
    known = json.loads(zlib.decompress(state.get[0])) if state.exists else {}
    changed: dict[str, dict[str, tuple[str, int]]] = {}
    for frame in frames:
        columns = (frame[c].tolist() for c in ("district", "candidate", "reported", "votes"))
        for district, name, *count in zip(*columns, strict=True):
            if district not in changed:
                changed[district] = {n: tuple(c) for n, *c in known.get(district, ())}
            counts = changed[district]
            counts[name] = max(counts.get(name, tuple(count)), tuple(count))
    known |= {district: [(name, *count) for name, count in counts.items()] for district, counts in changed.items()}
    state.update((zlib.compress(json.dumps(known).encode(), level=1),))
    rows = [(district, *_leader(counts)) for district, counts in changed.items()]
    yield pd.DataFrame(rows, columns=["district", *(c.split()[0] for c in LEADER.split(", "))])


def follow_leaders(spark: SparkSession, reports: DataFrame, folder: str) -> None:
    """Take in all reports that have arrived since the last call with this folder, and update the leaders.

    ``reports`` is a streaming DataFrame of the tally feed.
    """
    counts = reports.where(F.col("votes_obtained").isNotNull()).select(
        F.to_json(F.struct(*DISTRICT)).alias("district"),
        "candidate",
        # As text, times keep their order and need no time zone.
        F.col("reported_at").cast("timestamp_ntz").cast("string").alias("reported"),
        F.col("votes_obtained").alias("votes"),
    )
    leaders = (
        counts.mapInPandas(_latest_counts, counts.schema)
        .withColumn("part", F.pmod(F.xxhash64("district"), F.lit(PARTS)))
        .groupBy("part")
        .applyInPandasWithState(_lead, f"district string, {LEADER}", "counts binary", "update", GroupStateTimeout.NoTimeout)
        .withColumn("district", F.from_json("district", DISTRICT_TYPE))
        .select("district.*", *(c.split()[0] for c in LEADER.split(", ")))
    )

    def store(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(folder, "leaders", f"batch={number}"))

    query = (
        leaders.writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", os.path.join(folder, "progress"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """The leader of every district after all batches so far."""
    rows = spark.read.schema(f"{DISTRICT_TYPE}, {LEADER}, batch bigint").parquet(os.path.join(folder, "leaders"))
    values = [c for c in rows.columns if c not in (*DISTRICT, "batch")]
    latest = rows.groupBy(*DISTRICT).agg(F.max_by(F.struct(*values), "batch").alias("now")).select(*DISTRICT, "now.*")
    return latest.withColumn("last_reported", F.col("last_reported").cast("timestamp_ntz"))


def stream_district_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored tally feed as a stream and return every district's leader after its last row."""
    schema = spark.read.parquet(os.path.join(folder, f"{RESULTS}.parquet")).schema
    run = new_run_folder(spark, "stream_district_leaders")
    # A stream takes a folder or a pattern, but no single file by its name.
    reports = spark.readStream.schema(schema).parquet(os.path.join(folder, f"{{{RESULTS}}}.parquet"))
    follow_leaders(spark, reports, run)
    return current_leaders(spark, run)


DISTRICT_LEADERS_SQL = """
WITH final AS (
  SELECT election, electoral_district_number, candidate, max(reported_at) AS reported,
         arg_max(votes_obtained, (reported_at, votes_obtained)) AS votes
  FROM district_results WHERE votes_obtained IS NOT NULL GROUP BY ALL
)
SELECT election, electoral_district_number, first(candidate ORDER BY votes DESC, candidate) AS leader,
       max(votes) AS votes, max(votes) - COALESCE(list_reverse_sort(list(votes))[2], 0) AS lead,
       count(*) AS candidates, max(reported) AS last_reported
FROM final GROUP BY election, electoral_district_number
"""
