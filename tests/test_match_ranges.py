"""The match table laid out by ranges of ids, and ingests that read only the ranges they touch."""

import datetime as dt
import json
import re

from pickwise.operators import store, versions
from pickwise.plans import jobs
from pickwise.sources.tables import MATCH_HEROES, MATCH_PAYLOADS

STEP = 1 << store.ID_RANGE_BITS


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_touched_ranges_are_read(spark, tmp_path, monkeypatch):
    rows = [(i * STEP + j, True, h, True) for i in (0, 1, 2, 7, 9) for j in (0, STEP - 1) for h in "ab"]
    path = f"{tmp_path}/rows"
    store.append_match_rows(spark.createDataFrame(rows, MATCH_HEROES), path)
    table = store.read_match_rows(spark, path)

    def near(ids, of=table):
        batch = spark.createDataFrame([(i,) for i in ids], "match_id long")
        found = store.near_ids_of(of, batch)
        return found, {r.match_id // STEP for r in found.collect()}

    found, ranges = near([STEP + 5, 2 * STEP, 7 * STEP + 9, None])
    assert ranges == {1, 2, 7}
    assert "id_range" in re.search(r"PartitionFilters: \[(.*?)\]", plan(found))[1]
    assert near([])[1] == set()
    plain = spark.createDataFrame(rows, MATCH_HEROES)
    assert near([STEP, 9 * STEP + 1], plain)[1] == {1, 9}
    monkeypatch.setattr(store, "MAX_STRETCHES", 2)  # the gap from 0 to 2 is closed, that to 9 isn't
    assert near([0, 2 * STEP, 9 * STEP])[1] == {0, 1, 2, 9}


def test_quarantine_shows_the_latest_status(spark, tmp_path):
    body = json.dumps({"start_time": 900_000, "radiant_win": True, "players": [{"hero_name": h} for h in "abcdefghij"]})
    landed = [(1, 5, dt.datetime(2026, 1, 1), body, None), (2, 6, dt.datetime(2026, 1, 1), "{", None)]
    spark.createDataFrame(landed, MATCH_PAYLOADS).write.parquet(f"{tmp_path}/t/match_payloads.parquet")
    spark.createDataFrame([(5, True, "a", True)], MATCH_HEROES).write.parquet(f"{tmp_path}/t/match_heroes.parquet")
    seen = []
    for as_of in (900_001, 2_000_000):
        jobs.ingest_matches(spark, f"{tmp_path}/t", as_of, f"{tmp_path}/w")
        last = versions.versions(spark, f"{tmp_path}/w/pickwise/ingest_matches/quarantine")[-1]
        seen.append({r.seq: r.status for r in spark.read.parquet(last.path).collect()})
    assert seen == [{1: "too_recent", 2: "malformed"}, {2: "malformed"}]
    runs = jobs.retry_pending_matches(spark, f"{tmp_path}/t", [900_001, 2_000_000], f"{tmp_path}/w").collect()
    assert sorted((r.run, r.match_id, r.hero) for r in runs) == [(2, 5, h) for h in "bcdefghij"]
