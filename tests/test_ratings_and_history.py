"""Fitted ratings and the jobs built on them, score histories and repeated ingests, on small invented rows."""

import datetime as dt
import math

import pytest

from pickwise.operators import matchups, trends
from pickwise.plans import jobs
from pickwise.sources.tables import MATCH_HEROES, MATCHUP_SCORES
from tests.test_page_and_payload_edges import NOW, body, tables


def chance(lead):
    return 1 / (1 + math.exp(-lead))


@pytest.fixture(scope="module")
def games(spark):
    """Matches with an empty side, a match whose rows disagree and a hero seen only there."""
    sides = [(1, True, "abc", "def"), (2, False, "abd", "cef"), (3, True, "ac", "bd"), (4, True, "a", ""), (5, False, "ef", "ab"),
             (10, True, "ab", "ce"), (20, False, "x", "a")]
    rows = [(m, won, h, first) for m, won, r, d in sides for first, heroes in ((True, r), (False, d)) for h in heroes]
    return spark.createDataFrame([*rows, (6, True, "z", True), (6, False, "a", False)], MATCH_HEROES)


def test_win_rate_by_edge_splits_ties_by_match(spark):
    edges = spark.createDataFrame([(i, i % 2 == 0, 0.0) for i in range(23)], "match_id long, radiant_win boolean, edge double")
    got = {r.decile: (r.matches, r.first_side_wins) for r in trends.win_rate_by_edge(edges).collect()}
    want = {}
    for i in range(23):
        n, won = want.get(10 * i // 23 + 1, (0, 0))
        want[10 * i // 23 + 1] = (n + 1, won + (i % 2 == 0))
    assert got == want


def test_score_history(spark):
    day = [dt.datetime(2025, 1, d) for d in range(1, 6)]
    before = spark.createDataFrame([("a", 1.0, "b"), ("a", 2.0, "c")], MATCHUP_SCORES)
    updates = spark.createDataFrame(
        [("a", 1.0, "b", day[0], 1, 1), ("a", 5.0, "b", day[1], 2, 1), ("a", 6.0, "b", day[1], 2, 2), ("a", 6.0, "b", day[2], 3, 1),
         ("a", 1.0, "b", day[3], 4, 1), ("d", 7.0, "b", day[4], 5, 1)],
        "name string, adv double, other string, fetched_at timestamp, page_id long, pos int")
    got = {tuple(r) for r in matchups.matchup_score_history(before, updates).collect()}
    assert got == {("a", "b", 1.0, None, day[1]), ("a", "b", 6.0, day[1], day[3]), ("a", "b", 1.0, day[3], None),
                   ("a", "c", 2.0, None, None), ("d", "b", 7.0, day[4], None)}


def test_pending_matches_enter_once_they_settle(spark, tmp_path):
    data = tables(spark, str(tmp_path / "t"), [(1, 7, NOW, body(1000), None), (2, 8, NOW, body(900_000), None),
                                               (3, 8, NOW, body(900_000, "klmnopqrst"), None), (4, 9, NOW, "{", None)])
    for _ in range(2):
        runs = jobs.retry_pending_matches(spark, data, [100_000, 200_000, 1_000_000], str(tmp_path / "w"))
        assert {(r.run, r.match_id): r["count"] for r in runs.groupBy("run", "match_id").count().collect()} == {(1, 7): 10, (3, 8): 20}
