"""Pages and payloads that are cut, loosely written or carry more than they should; jobs that resume."""

import datetime as dt
import json

from pickwise.plans import jobs, streams
from pickwise.sources import pages as P
from pickwise.sources import payloads as J
from pickwise.sources.tables import MATCH_HEROES, MATCH_PAYLOADS, SITE_PAGES

NOW = dt.datetime(2026, 1, 1)


def page(spark, html, url="https://x.example/heroes/axe/matchups"):
    return spark.createDataFrame([(1, 1, url, NOW, 200, html)], SITE_PAGES)


def row(link, adv, end="</tr>"):
    return f"<tr {link}><td></td><td>n</td><td>{adv}</td>{end}"


def test_rows_without_an_end_are_flagged(spark):
    html = "<table>" + row("data-link-to='/heroes/a'", "1.5%", "") + row('data-link-to="/heroes/b"', "2.5%") + row(
        "data-link-to=/heroes/c", "3.5%") + row("data-link-to=/heroes/d", "4.5%", "\n")
    got = {r.other: (r.adv, r.error) for r in P.page_matchup_rows(page(spark, html)).collect()}
    assert got == {"a": (None, "truncated"), "b": (2.5, None), "c": (3.5, None), "d": (None, "truncated")}


def test_named_entities_and_bare_links(spark):
    html = '<a href="/heroes/r&aacute;k&nosuch;">x</a><a class=y href=/heroes/axe>y</a><a href=\'/heroes/b&#x41;\'>z</a>'
    links = P.hero_links(page(spark, html, "https://x.example/heroes"), skip=0).orderBy("pos").collect()
    assert [r.hero for r in links] == ["rák&nosuch;", "axe", "bA"]


def body(start, heroes="abcdefghij"):
    return json.dumps({"start_time": start, "radiant_win": True, "players": [{"hero_name": h} for h in heroes]})


def test_only_a_lone_object_is_a_payload(spark):
    good = body(1_700_000_000)
    bodies = [good, good + " trailing", good + good, good + "," + good, '{"start_time": 1, ' + good[1:], " " + good + "\n", "[]", ""]
    rows = [(i, i, NOW, b, None) for i, b in enumerate(bodies)]
    got = {r.seq: r.status for r in J.classify_payloads(spark.createDataFrame(rows, MATCH_PAYLOADS), 1_767_225_600).collect()}
    assert [got[i] for i in range(8)] == ["ok"] + ["malformed"] * 3 + ["ok", "ok"] + ["malformed"] * 2


def tables(spark, folder, payloads):
    spark.createDataFrame(payloads, MATCH_PAYLOADS).coalesce(1).write.parquet(f"{folder}/match_payloads.parquet")
    spark.createDataFrame([(1, True, "a", True)], MATCH_HEROES).write.parquet(f"{folder}/match_heroes.parquet")
    return folder


def test_batch_ingest_continues_where_it_stopped(spark, tmp_path):
    data = tables(spark, str(tmp_path / "t"), [(1, 7, NOW, body(1000), None), (2, 8, NOW, body(900_000), None)])
    work = str(tmp_path / "w")
    assert [jobs.ingest_matches(spark, data, as_of, work).count() for as_of in (100_000, 100_000, 1_000_000)] == [11, 11, 21]


def test_stream_ingests_parked_matches_once_they_settle(spark, tmp_path):
    data = tables(spark, str(tmp_path / "t"), [(1, 7, NOW, body(1000), None), (2, 8, NOW, body(900_000), None)])
    work = str(tmp_path / "w")
    runs = [streams.ingest_matches_stream(spark, data, as_of, work).count() for as_of in (100_000, 100_000, 1_000_000, 1_000_000)]
    assert runs == [11, 11, 21, 21]
