"""Jobs over unclean feeds, against plain Python. All rows built here are made up for the tests."""

from __future__ import annotations

import json
import re
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from entityforge.jobs import upkeep
from entityforge.operators.compare import merged_rows
from entityforge.streaming import leaders
from entityforge.streaming.leaders import current_leaders, follow_leaders


def table(folder, name):
    return duckdb.sql(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')").fetchall()


def number(text):
    return int(text) if re.fullmatch(r"[+-]?\d+", text or "") and -(1 << 31) <= int(text) < 1 << 31 else None


def test_the_latest_usable_change_counts(spark, data_dir):
    folder = data_dir / "sf0.001"
    want = {i: (created, int(value)) for i, created, value in table(folder, "second_records")}
    for i, created, value in table(folder, "third_records"):
        if i is not None and number(value) is not None:
            want[i] = max(want.get(i, (-1, 0)), (created, number(value)))
    got = upkeep.merge_record_changes(spark, str(folder)).collect()
    assert len(got) == len(want) and {r.id: (r.created, r.number) for r in got} == want


def test_merging_in_batches_or_again_gives_the_same_rows(spark):
    frame = lambda rows: spark.createDataFrame(rows, "id long, number int, created int")
    changes = [(1, 5, 9), (1, 7, 9), (2, 1, 3), (2, 8, 2), (3, 1, None), (4, -1, 4), (4, -1, 4)]
    old = frame([(1, 0, 8), (2, 4, 4), (5, 5, 5)])
    merge = lambda rows, more: merged_rows(rows, frame(more), "id", ["created", "number"])
    whole = sorted(merge(old, changes).collect())
    assert whole == sorted(merge(merge(merge(old, changes[3:]), changes[:3]), changes).collect())
    assert [tuple(r) for r in whole] == [(1, 7, 9), (2, 4, 4), (3, 1, None), (4, -1, 4), (5, 5, 5)]


def plain_kinds(value, path=""):
    if isinstance(value, dict):
        inner = [(f"{path}.{k}" if path else k, v) for k, v in value.items()]
    else:
        inner = [(f"{path}[]", v) for v in value] if isinstance(value, list) else []
    for place, v in inner:
        kind = {str: "string", float: "double", bool: "boolean", type(None): "null", list: "array", dict: "object"}
        yield place, kind.get(type(v)) or ("int" if abs(v) < 1 << 31 else "long" if abs(v) < 1 << 63 else "double")
        yield from plain_kinds(v, place)


def station(line):
    """The record of a good line, by the rules of the schema written out."""
    whole = lambda v, bits: type(v) is int and abs(v) < 1 << bits
    union = lambda v: v is None or isinstance(v, dict) and list(v) == ["string"] and isinstance(v["string"], str)
    try:
        r = json.loads(line or "")
        counts = r["counts"]
        good = set(r) == {"station", "status", "note", "counts", "rejected"} and whole(r["station"], 63) and union(r["note"])
        good &= r["status"] in ("counted", "estimated", "recounted") and isinstance(counts, list)
        good &= isinstance(r["rejected"], dict) and all(whole(v, 31) for v in r["rejected"].values())
        good &= all(set(c) == {"candidate", "party", "votes"} and union(c["party"]) and whole(c["votes"], 31) for c in counts)
        good &= all(isinstance(c["candidate"], str) for c in counts)
    except (ValueError, TypeError, KeyError):
        return None
    bare = lambda v: v and v["string"]
    rows = [(c["candidate"], bare(c["party"]), c["votes"]) for c in counts] if good else []
    return (r["station"], r["status"], bare(r["note"]), rows, sorted(r["rejected"].items())) if good else None


def test_leaders_follow_each_batch(spark, tmp_path):
    schema = "election string, electoral_district_number int, candidate string, votes_obtained int, reported_at timestamp_ntz"
    batches = [
        [("e", 1, "Bo", 5, "2025-01-02 10:00:00"), ("e", 1, "Al", 5, "2025-01-02 10:00:00"), ("e", 2, "Cy", 0, "2025-01-02 10:00:00")],
        [("e", 1, "Bo", 9, "2025-01-02 10:00:00.5"), ("e", 1, "Al", None, "2025-01-09 10:00:00")],
        [("e", 1, "Bo", 99, "2025-01-01 10:00:00"), ("e", 1, "Di", 8, "2025-01-03 10:00:00")],  # the first is late
    ]
    leads = []
    for rows in batches:
        frame = spark.createDataFrame([(*r[:4], None) for r in rows], schema)
        times = spark.createDataFrame([(r[0], r[1], r[2], r[4]) for r in rows], "election string, electoral_district_number int, candidate string, t string")
        frame = frame.drop("reported_at").join(times, ["election", "electoral_district_number", "candidate"])
        frame.withColumn("reported_at", F.col("t").cast("timestamp_ntz")).drop("t").write.mode("append").parquet(str(tmp_path / "feed"))
        for _ in range(2):  # the second call finds nothing new
            follow_leaders(spark, spark.readStream.schema(spark.read.parquet(str(tmp_path / "feed")).schema).parquet(str(tmp_path / "feed")), str(tmp_path / "out"))
        leads.append(sorted(tuple(r)[1:6] for r in current_leaders(spark, str(tmp_path / "out")).collect()))
    second = (2, "Cy", 0, 0, 1)
    assert leads == [[(1, "Al", 5, 0, 2), second], [(1, "Bo", 9, 4, 2), second], [(1, "Bo", 9, 1, 3), second]]


def test_leaders_of_many_districts_share_their_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(leaders, "PARTS", 8, raising=False)
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    columns = "election string, electoral_district_number int, candidate string, votes_obtained int, reported_at timestamp_ntz"
    counts = {}
    for day, numbers in ((1, [None, *range(299)]), (2, range(0, 299, 7))):
        at = datetime(2025, 1, day)
        rows = [("e", n, name, (n or 0) * k * day % 101, at) for n in numbers for k, name in ((3, "Al"), (5, "Bo"))]
        spark.createDataFrame(rows, columns).write.mode("append").parquet(feed)
        follow_leaders(spark, spark.readStream.schema(columns).parquet(feed), out)
        for _, n, name, votes, at in rows:
            counts.setdefault(n, {})[name] = (votes, at)
        written = spark.read.parquet(f"{out}/leaders/batch={day - 1}")
        assert written.count() == written.distinct().count() == len(numbers)
    want = set()
    for n, latest in counts.items():
        (votes, name), (second, _) = sorted(((v, k) for k, (v, _) in latest.items()), key=lambda x: (-x[0], x[1]))
        want.add(("e", n, name, votes, votes - second, 2, max(at for _, at in latest.values())))
    assert {tuple(r) for r in current_leaders(spark, out).collect()} == want
    assert spark.read.format("statestore").load(f"{out}/progress").count() <= 8
