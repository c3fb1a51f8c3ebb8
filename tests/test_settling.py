"""Match responses that are too recent when they land, and enter when only the clock moves."""

import datetime as dt
import json

import pytest

from pickwise.sources.tables import MATCH_HEROES, MATCH_PAYLOADS
from pickwise.streaming import settling as S

LANDED = dt.datetime(2026, 1, 1)
T0 = 1_767_225_600  # the same moment in epoch seconds


def delivery(seq, match, start, heroes="abcdefghij", error=None, minutes=0):
    body = json.dumps({"start_time": start, "radiant_win": True, "players": [{"hero_name": h} for h in heroes]})
    return (seq, match, LANDED + dt.timedelta(minutes=minutes), None if error else body, error)


@pytest.fixture()
def landing(spark, tmp_path):
    def land(*rows):
        spark.createDataFrame(rows, MATCH_PAYLOADS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        return f"{tmp_path}/landing"

    return land


def run(spark, source, state, start, end, seconds=2):
    clock = S.Clock(start, (end - start) / seconds, end)
    S.run_to_the_end(S.settling_stream(spark, source, state, clock, max_files=1), clock)
    stored = spark.createDataFrame([(3, True, "a", True)], MATCH_HEROES)
    rows = S.entered_rows(spark, stored, state).collect()
    entered = {(r.match_id, r.hero): int(r.stored_at.replace(tzinfo=dt.timezone.utc).timestamp()) - T0 for r in rows}
    return entered, {r.seq: r.status for r in S.latest_statuses(spark, state).collect()}


def test_matches_enter_when_they_settle(spark, landing, tmp_path, monkeypatch):
    monkeypatch.setenv("TZ", "UTC")
    source = landing(delivery(1, 1, T0 - 90_000), delivery(2, 2, T0 - 50_000), delivery(3, 3, T0 - 50_000, "Abcdefghij"),
                     delivery(4, 4, T0 + 10_000), delivery(5, 5, T0, error="timeout"), delivery(6, 6, T0 - 90_000, "abc"),
                     delivery(7, 7, 1 << 62))
    state = f"{tmp_path}/state"
    entered, status = run(spark, source, state, T0, T0 + 20_000)
    want = {(1, h): 0 for h in "abcdefghij"} | {(2, h): 10_000 for h in "abcdefghij"} | {(3, h): 10_000 for h in "bcdefghij"}
    assert entered == want
    assert status == {1: "ok", 2: "ok", 3: "ok", 4: "too_recent", 5: "fetch_error", 6: "incomplete_roster", 7: "too_recent"}
    # Started again: a replay, a late delivery that was due earlier, one with another hero, and no news of match 4.
    landing(delivery(2, 2, T0 - 50_000), delivery(9, 2, T0 - 55_000, minutes=1), delivery(8, 1, T0 - 90_000, "abcdefghik", minutes=2))
    entered, status = run(spark, source, state, T0 + 20_000, T0 + 80_000)
    want |= {(2, h): 5_000 for h in "abcdefghij"} | {(1, "k"): 120} | {(4, h): 70_000 for h in "abcdefghij"}
    assert entered == want
    assert status[4] == "ok" and status[7] == "too_recent"
