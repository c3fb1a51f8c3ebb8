"""The matchup table kept between refreshes."""

import datetime as dt

import pytest

from pickwise.operators import versions
from pickwise.plans import jobs
from pickwise.sources.tables import MATCHUP_SCORES, SITE_PAGES

SITE = "https://x.example/heroes"


def crawl(number, day, scores, heroes=("axe", "bane")):
    """Pages of one made-up crawl: an index page, and a matchup page for each name of ``scores``."""
    at = dt.datetime(2026, 1, day)
    links = "".join(f"<a href=/heroes/nav{i}>" for i in range(10)) + "".join(f"<a href=/heroes/{h}>" for h in heroes)
    pages = [(100 * number, number, SITE, at, 200 if heroes else 503, links)]
    for i, (name, rows) in enumerate(scores.items(), 1):
        table = "".join(f"<tr data-link-to=/heroes/{o}><td></td><td></td><td>{adv}%</td></tr>" for o, adv in rows.items())
        pages.append((100 * number + i, number, f"{SITE}/{name}/matchups", at, 200, table))
    return pages


@pytest.fixture()
def tables(spark, tmp_path):
    spark.createDataFrame([("axe", 1.0, "lina"), ("bane", 2.0, "lina"), ("puck", 0.5, "lina")], MATCHUP_SCORES) \
        .write.parquet(f"{tmp_path}/t/matchup_scores.parquet")

    def with_pages(*crawls):
        folder = f"{tmp_path}/t/site_pages.parquet"
        spark.createDataFrame([p for c in crawls for p in c], SITE_PAGES).write.mode("overwrite").parquet(folder)
        return f"{tmp_path}/t"

    return with_pages


def scores(df):
    return {(r.name, r.other): r.adv for r in df.collect()}


def test_refreshes_build_on_each_other(spark, tables, work_dir):
    first = jobs.refresh_matchups(spark, tables(crawl(1, 1, {"axe": {"lina": 5, "zeus": 1}})), work_dir)
    assert scores(first) == {("axe", "lina"): 5, ("axe", "zeus"): 1, ("bane", "lina"): 2, ("puck", "lina"): 0.5}
    second = tables(crawl(2, 2, {"bane": {"lina": 7}, "puck": {"lina": 9}}))  # puck isn't listed
    changes = jobs.matchup_score_changes(spark, second, work_dir)
    assert [tuple(r) for r in changes.collect()] == [("bane", "lina", 2, 7, "changed")]
    assert scores(jobs.refresh_matchups(spark, second, work_dir)) == scores(first) | {("bane", "lina"): 7}


def test_half_a_version_is_never_read(spark, tmp_path):
    root = f"{tmp_path}/v"
    df = spark.createDataFrame([("a", 1.0, "b")], MATCHUP_SCORES)
    assert versions.latest(spark, root, df).collect() == df.collect()
    versions.write_version(df.limit(0), root, 8)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/version=2/label=9/attempt=cut")
    assert versions.latest(spark, root, df).count() == 0
    versions.write_version(df, root, 9)
    assert [(v.number, v.label) for v in versions.versions(spark, root)] == [(1, 8), (2, 9)]
    assert [tuple(r) for r in versions.all_versions(spark, root, "name string, adv double, other string").collect()] == [("a", 1, "b", 2, 9)]


def test_counter_picks_follow_the_crawls(spark, tables, work_dir):
    # Crawl 3 ends before crawl 2; the last one has no index page.
    crawls = [crawl(3, 1, {"puck": {"lina": 8}, "axe": {"lina": 0.25}}, ("axe", "puck")), crawl(2, 2, {"zeus": {"lina": 1}}, ("zeus",)),
              crawl(4, 3, {"axe": {"lina": 99}}, ())]
    want = {(3, "puck"): (8, 1, 2), (3, "bane"): (2, 2, -1), (3, "axe"): (0.25, 3, -1),
            (2, "puck"): (8, 1, 0), (2, "bane"): (2, 2, 0), (2, "zeus"): (1, 3, None), (2, "axe"): (0.25, 4, -1)}
    last = {(4, n): (s, r, 0) for (c, n), (s, r, _) in want.items() if c == 2}

    def ranks(folder):
        rows = jobs.counter_picks_by_refresh(spark, folder, ["lina", None, "lina"], work_dir).collect()
        return {(r.crawl_id, r.name): (r.s_adv, r["rank"], r.rank_change) for r in rows}

    assert ranks(tables(*crawls[:2])) == want
    for _ in range(2):  # goes on after the last refresh, and then has nothing left to do
        assert ranks(tables(*crawls)) == want | last
