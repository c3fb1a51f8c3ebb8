"""Hand-worked cases for the operators, with small invented rows including odd ones."""

import json

from pyspark.sql import functions as F

from pickwise.operators import  ingest, matches, picks, store
from pickwise.sources import pages as P
from pickwise.sources import payloads as J
from pickwise.sources.tables import MATCH_HEROES, MATCH_PAYLOADS, MATCHUP_SCORES, PICK_LOG, SITE_PAGES

MATCHUPS = [("axe", 2.5, "lina"), ("axe", -1.0, "puck"), ("bane", 0.5, "lina"), ("bane", 1.0, "puck"),
            ("lina", 4.0, "puck"), ("puck", -4.0, "lina"), ("zeus", -0.25, "lina"), ("tiny", 9.0, "axe")]


def _matches(spark):
    games = [(1, True, "abcde", "fghij"), (2, True, "fbckl", "aghij"),
             (3, False, "abcde", "fghkl"), (4, False, "ghijk", "abcdl")]
    rows = [(m, w, h, True) for m, w, r, _ in games for h in r] + \
           [(m, w, h, False) for m, w, _, d in games for h in d]
    return spark.createDataFrame(rows, MATCH_HEROES)


def _pairs(df, a, b):
    return [(r[a], r[b]) for r in df.orderBy("rank").collect()]


def test_winning_pick_counts(spark):
    rows = _matches(spark)
    res = lambda c, k: [(r["hero"], r["wins"]) for r in picks.winning_pick_counts(rows, c, k).orderBy("rank").collect()]
    assert res(["f"], []) == [("a", 1), ("d", 1), ("e", 1), ("k", 1), ("l", 1), ("b", 2), ("c", 2)]
    assert res([], ["a"]) == [("b", 1), ("c", 1), ("d", 1), ("f", 1), ("g", 1), ("h", 1), ("k", 1), ("l", 2)]
    assert res(["f"], ["a"]) == [("e", 1), ("g", 1), ("h", 1), ("d", 2), ("k", 2), ("b", 3), ("c", 3), ("l", 3)]
    assert res([], []) == []


def test_bounds_heroes_next_ids(spark):
    rows = _matches(spark)
    b = matches.id_bounds(rows).first()
    assert (b["min_id"], b["max_id"]) == (1, 4)
    empty = spark.createDataFrame([], MATCH_HEROES)
    assert tuple(matches.id_bounds(empty).first()) == (None, None)
    assert sorted(r[0] for r in matches.distinct_heroes(rows).collect()) == list("abcdefghijkl")
    fwd = matches.next_match_ids(spark, rows, "forward", 2).orderBy("step").collect()
    assert [r["match_id"] for r in fwd] == [5, 6]
    assert matches.next_match_ids(spark, empty, "forward", 2).count() == 0
    assert [r["match_id"] for r in matches.next_match_ids(spark, empty, "forward", 2, seed=100)
            .orderBy("step").collect()] == [101, 102]


def test_match_id_gaps_across_ranges(spark):
    ids = [1, 2, 5, 9, 10, 40, 41, 100]
    rows = spark.createDataFrame([(i, True, "a", True) for i in ids], MATCH_HEROES)
    got = sorted(tuple(r) for r in matches.match_id_gaps(rows, bucket_bits=3).collect())
    assert got == [(3, 4, 2), (6, 8, 3), (11, 39, 29), (42, 99, 58)]


def test_hero_pair_stats_brute_force(spark):
    rows = _matches(spark)
    got = {(r["hero"], r["other"], r["together"]): (r["games"], r["wins"])
           for r in matches.hero_pair_stats(rows).collect()}
    data = rows.collect()
    want = {}
    for x in data:
        for y in data:
            if x["match_id"] == y["match_id"] and x["hero"] != y["hero"]:
                k = (x["hero"], y["hero"], x["radiant_team"] == y["radiant_team"])
                g, w = want.get(k, (0, 0))
                want[k] = (g + 1, w + int(x["radiant_win"] == x["radiant_team"]))
    assert got == want


def _payload(players=10, **over):
    body = {"start_time": 900_000, "radiant_win": True,
            "players": [{"hero_name": chr(ord("A") + i)} for i in range(players)]}
    body.update(over)
    return json.dumps(body)


def test_payload_statuses_and_rosters(spark):
    nine = json.loads(_payload(9))
    no_name = json.loads(_payload())
    del no_name["players"][3]["hero_name"]
    no_result = json.loads(_payload())
    del no_result["radiant_win"]
    twice = json.loads(_payload())
    twice["players"][5]["hero_name"] = "A"
    rows = [(1, 101, None, _payload(), None), (2, 102, None, json.dumps(nine), None),
            (3, 103, None, json.dumps(no_name), None), (4, 104, None, json.dumps(no_result), None),
            (5, 105, None, None, "match not found"), (6, 106, None, "{oops", None),
            (7, 107, None, json.dumps(twice), None), (8, 108, None, _payload(start_time=940_000), None),
            (9, 109, None, json.dumps(dict(nine, start_time=940_001)), None), (10, 110, None, _payload(), None),
            (10, 110, None, _payload(), None), (11, 111, None, _payload(radiant_win=1), None),
            (12, 112, None, _payload(start_time="900000"), None), (13, 113, None, "[1, 2]", None)]
    df = spark.createDataFrame(rows, MATCH_PAYLOADS)
    c = J.classify_payloads(df, as_of=1_000_000)
    status = {r["match_id"]: r["status"] for r in c.collect()}
    assert status == {101: "ok", 102: "incomplete_roster", 103: "missing_hero_name", 104: "missing_result",
                      105: "fetch_error", 106: "malformed", 107: "ok", 108: "ok", 109: "too_recent", 110: "ok",
                      111: "missing_result", 112: "malformed", 113: "malformed"}
    ex = J.explode_rosters(c)
    per = {r["match_id"]: r["n"] for r in ex.groupBy("match_id").agg(F.count("*").alias("n")).collect()}
    assert per == {101: 10, 107: 9, 108: 10, 110: 10}
    a107 = ex.where("match_id = 107 and hero = 'a'").first()
    assert a107["radiant_team"] is True
    radiant = sorted(r["hero"] for r in ex.where("match_id = 101 and radiant_team").collect())
    assert radiant == list("abcde")


def test_walk_stops_at_first_recent(spark):
    stored = spark.createDataFrame([(10, True, "a", True), (20, True, "a", True)], MATCH_HEROES)
    rows = [(1, 21, None, _payload(), None), (2, 22, None, _payload(start_time=999_999), None),
            (3, 23, None, _payload(), None), (4, 9, None, _payload(), None),
            (5, 8, None, _payload(start_time=999_999), None), (6, 7, None, _payload(), None)]
    c = J.classify_payloads(spark.createDataFrame(rows, MATCH_PAYLOADS), as_of=1_000_000)
    kept = sorted((r["match_id"], r["direction"]) for r in ingest.walk_until_recent(c, stored).collect())
    assert kept == [(9, "backward"), (21, "forward")]


INDEX = ('<a href="/about">x</a><a>no href</a>' + "".join(f'<a href="/heroes/nav-{i}">n</a>' for i in range(10))
         + '<a href="/heroes/axe">A</a><a class="h" href=\'/heroes/lina\'>L</a><a href="/heroes/axe">A</a>'
         + '<script>var s = \'<a href="/heroes/fake">\';</script><!-- <a href="/heroes/ghost"> -->')

MATCHUP_PAGE = '''<table>
<tr><th></th><th>Hero</th><th>Score</th></tr>
<tr data-link-to="/heroes/lina"><td></td><td>Lina</td><td>2.50%<div></div></td></tr>
<tr data-link-to="/heroes/puck"><td></td><td>Puck</td><td><b>-1.00</b>%</td></tr>
<tr data-link-to="/heroes/tiny"><td></td><td>Tiny</td><td>25</td></tr>
<tr data-link-to="/heroes/zeus"><td></td><td>Zeus</td><td>n/a</td></tr>
<tr data-link-to="/heroes/bane"><td></td></tr>
<tr data-link-to="/heroes/ent"><td></td><td>E</td><td>&#45;3&#x2e;5&amp;</td></tr>
</table><tr data-link-to="/heroes/cut"><td></td><td>C</td><td>1.5%</td>'''


def test_html_links_and_rows(spark):
    pages = spark.createDataFrame([
        (1, 1, "https://example.com/heroes", None, 200, INDEX),
        (2, 1, "https://example.com/heroes/axe/matchups", None, 200, MATCHUP_PAGE),
        (3, 1, "https://example.com/heroes/bane/matchups", None, 503, None)], SITE_PAGES)
    links = [(r["pos"], r["hero"]) for r in P.hero_links(pages).orderBy("pos").collect()]
    assert links == [(10, "axe"), (11, "lina"), (12, "axe")]
    assert sorted(r[0] for r in P.index_catalog(pages).collect()) == ["axe", "lina"]
    rows = [(r["pos"], r["other"], r["adv"], r["error"]) for r in P.page_matchup_rows(pages).orderBy("pos").collect()]
    assert rows == [(0, "lina", 2.5, None), (1, "puck", -1.0, None), (2, "tiny", 2.0, None),
                    (3, "zeus", None, "bad_number"), (4, "bane", None, "short_row"), (5, "ent", -3.5, None),
                    (6, "cut", None, "truncated")]


def test_upsert_last_write_wins_and_idempotent(spark):
    cur = spark.createDataFrame(MATCHUPS, MATCHUP_SCORES)
    upd = spark.createDataFrame([("axe", 3.0, "lina", 1), ("axe", 1.0, "lina", 2), ("zeus", 2.0, "puck", 3)],
                                "name string, adv double, other string, seq long")
    once = store.upsert_matchups(cur, upd, ["seq"])
    got = {(r["name"], r["other"]): r["adv"] for r in once.collect()}
    assert len(got) == 9 and got[("axe", "lina")] == 1.0 and got[("zeus", "puck")] == 2.0
    twice = store.upsert_matchups(once, upd, ["seq"])
    assert {(r["name"], r["other"]): r["adv"] for r in twice.collect()} == got


def test_new_match_rows_insert_or_ignore(spark):
    cur = _matches(spark).where("match_id = 1")
    inc = spark.createDataFrame([(1, False, "a", False, 5), (1, True, "z", True, 7), (1, False, "z", False, 6)],
                                "match_id long, radiant_win boolean, hero string, radiant_team boolean, seq long")
    new = [tuple(r) for r in store.new_match_rows(cur, inc).collect()]
    assert new == [(1, False, "z", False, 6)]


def _log(spark, rows, tool):
    return spark.createDataFrame([(7, s, tool, t, None) for s, t in rows], PICK_LOG)


def test_ingest_rerun_appends_nothing(spark, tmp_path):
    from pickwise.operators.versions import versions
    from pickwise.plans.jobs import ingest_payloads
    stored = spark.createDataFrame([(101, True, "a", True)], MATCH_HEROES)
    rows = [(1, 101, None, _payload(), None), (2, 102, None, _payload(), None), (3, 103, None, "{oops", None),
            (4, 102, None, _payload(radiant_win=False), None)]
    df = spark.createDataFrame(rows, MATCH_PAYLOADS)
    app, quar = str(tmp_path / "appended"), str(tmp_path / "quarantine")
    first = ingest_payloads(spark, df, stored, app, quar, as_of=1_000_000)
    assert first.count() == 1 + 9 + 10
    assert first.where("match_id = 102").select("radiant_win").distinct().first()[0] is True
    second = ingest_payloads(spark, df, stored, app, quar, as_of=1_000_000)
    assert second.count() == first.count()
    assert spark.read.parquet(versions(spark, quar)[-1].path).count() == 1


def test_crawl_summary_quarantine_and_changes(spark):
    import datetime as dt
    from pickwise.operators import matchups as MU
    t0 = dt.datetime(2025, 6, 1)
    nav = "".join(f'<a href="/heroes/nav-{i}">n</a>' for i in range(10))
    index = nav + '<a href="/heroes/axe">A</a><a href="/heroes/lina">L</a><a href="/heroes/bane">B</a>'
    axe = ('<table><tr data-link-to="/heroes/lina"><td></td><td>L</td><td>3.00%</td></tr>'
           '<tr data-link-to="/heroes/puck"><td></td><td>P</td><td>n/a</td></tr>'
           '<tr data-link-to="/heroes/zeus"><td></td><td>Z</td><td>-1.5%</td></tr></table>')
    pages = spark.createDataFrame([
        (1, 1, "https://s.example/heroes", t0, 200, index),
        (2, 1, "https://s.example/heroes/axe/matchups", t0, 200, axe),
        (3, 1, "https://s.example/heroes/lina/matchups", t0, 503, None),
        (4, 2, "https://s.example/heroes", t0, 503, None),
        (5, 2, "https://s.example/heroes/axe/matchups", t0, 200, axe)], SITE_PAGES)
    summary = {r["crawl_id"]: tuple(r)[1:] for r in MU.crawl_summary(pages).collect()}
    assert summary == {1: (3, 1, 1, 1, 2, 1, 3, 2), 2: (2, 1, 1, 1, 2, 1, 0, 0)}
    quarantine = sorted((r["page_id"], r["pos"], r["reason"])
                        for r in MU.matchup_quarantine(pages, P.page_matchup_rows(pages)).collect())
    assert quarantine == [(2, 1, "bad_number"), (3, None, "fetch_failed"), (4, None, "fetch_failed"),
                          (5, 1, "bad_number")]
    before = spark.createDataFrame([("axe", 3.0, "lina"), ("bane", 1.0, "axe")], MATCHUP_SCORES)
    rows = P.page_matchup_rows(pages).where("error is null").select("name", "adv", "other", "fetched_at",
                                                                     "page_id", "pos")
    after = store.upsert_matchups(before, rows, ["fetched_at", "page_id", "pos"])
    changes = sorted(tuple(r) for r in MU.matchup_score_changes(before, after).collect())
    assert changes == [("axe", "zeus", None, -1.5, "added")]


def test_status_days_are_utc_whatever_the_session_zone(spark):
    import datetime as dt
    rows = [(1, 101, dt.datetime(2025, 12, 1, 23, 30, tzinfo=dt.timezone.utc), None, "match not found"),
            (2, 102, dt.datetime(2025, 12, 2, 0, 30, tzinfo=dt.timezone.utc), None, "match not found")]
    df = spark.createDataFrame(rows, MATCH_PAYLOADS)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = sorted((str(r["day"]), r["payloads"]) for r in
                     ingest.payload_status_daily(J.classify_payloads(df, as_of=1_000_000)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [("2025-12-01", 1), ("2025-12-02", 1)]
