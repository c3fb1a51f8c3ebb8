"""Batch jobs over one folder of stored tables (``<tables_dir>/<name>.parquet``).

Each job returns a DataFrame.  Jobs that write (refreshes, ingests, quarantines) put
their output under a fresh folder below ``work_dir``, or below the session's
``spark.checkpoint.dir`` when none is given, and never write over their inputs.
Jobs with an ``as_of`` (epoch seconds) judge the age of matches by it, or by the current time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.operators import chains, counters, drafts, ingest, matches, matchups, picks, store, trends, versions
from pickwise.plans.params import smallest_values
from pickwise.session import job_dir, state_dir
from pickwise.sources import pages as P
from pickwise.sources import payloads as J
from pickwise.sources.tables import read_named


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_named(spark, tables_dir, name)


# ---------------------------------------------------------------- matchups and counters

def counter_picks(spark: SparkSession, tables_dir: str, enemies: list[str] | None = None) -> DataFrame:
    """Counter picks against ``enemies`` (default: the five smallest opponents) from the stored matchups."""
    m = _t(spark, tables_dir, "matchup_scores")
    if enemies is None:
        enemies = smallest_values(m, "other", 5)
    return counters.counter_scores(m, enemies)


def matchup_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matchups.matchup_coverage(_t(spark, tables_dir, "matchup_scores"))


def matchup_pair_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matchups.matchup_pair_consistency(_t(spark, tables_dir, "matchup_scores"))


def hero_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.hero_links(_t(spark, tables_dir, "site_pages"))


def index_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.index_catalog(_t(spark, tables_dir, "site_pages"))


def page_matchup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.page_matchup_rows(_t(spark, tables_dir, "site_pages")).select(
        "page_id", "pos", "name", "other", "adv", "error")


def matchup_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = _t(spark, tables_dir, "site_pages")
    return matchups.matchup_quarantine(pages, P.page_matchup_rows(pages))


def crawl_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matchups.crawl_summary(_t(spark, tables_dir, "site_pages"))


def _updates(rows: DataFrame, *more: str) -> DataFrame:
    return rows.where(F.col("error").isNull()).select("name", "adv", "other", "fetched_at", "page_id", "pos", *more)


def _written(df: DataFrame, path: str, *by: str) -> DataFrame:
    """``df``, written to a new folder (with one below it for each value of ``by``) and read back."""
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


UPDATE_ORDER = ["fetched_at", "page_id", "pos"]


def upsert_matchup_scores(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply every readable row of every matchup page to the stored table; new snapshot, read back."""
    pages = _t(spark, tables_dir, "site_pages")
    merged = store.upsert_matchups(_t(spark, tables_dir, "matchup_scores"),
                                   _updates(P.page_matchup_rows(pages)), UPDATE_ORDER)
    out = job_dir(spark, "upsert_matchup_scores", work_dir) + "/matchups"
    store.write_snapshot(merged, out)
    return store.read_matchups(spark, out)


def _refreshed(spark: SparkSession, tables_dir: str, work_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """The matchup table before and after one refresh from all crawled pages."""
    base = state_dir(spark, "refresh_matchups", work_dir)
    before = versions.latest(spark, base + "/matchups", _t(spark, tables_dir, "matchup_scores"))
    pages = _t(spark, tables_dir, "site_pages")
    catalog = P.index_catalog(pages)
    # Extract once: the rows feed both the quarantine and the upsert.
    extracted = _written(P.page_matchup_rows(pages), job_dir(spark, "page_rows", work_dir))
    matchups.matchup_quarantine(pages, extracted).write.parquet(job_dir(spark, "page_quarantine", work_dir))
    rows = extracted.join(catalog.withColumnRenamed("hero", "name"), "name", "left_semi")
    versions.write_version(store.upsert_matchups(before, _updates(rows), UPDATE_ORDER), base + "/matchups")
    return before, versions.latest(spark, base + "/matchups", before)


def refresh_matchups(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Refresh the matchup table from the crawl: catalog from the newest index page,
    rows of catalogued heroes' pages upserted last write wins, flagged rows and failed
    fetches quarantined.  Commits a new version and returns it.  A later run with the same ``work_dir``
    starts from there instead of the stored table."""
    return _refreshed(spark, tables_dir, work_dir)[1]


def counter_picks_by_refresh(spark: SparkSession, tables_dir: str, enemies: list[str] | None = None,
                             work_dir: str | None = None) -> DataFrame:
    """Refresh the matchup table after every crawl, and follow the counter picks against ``enemies``.

    Crawls are applied in the order in which they ended, each to the version that the last one left; a crawl without
    a readable index page changes nothing.  A later run with the same ``work_dir`` goes on after the last committed
    refresh.  ``rank_change`` is the number of places that a hero rose, null if it had none before.
    """
    stored, pages = _t(spark, tables_dir, "matchup_scores"), _t(spark, tables_dir, "site_pages")
    root = state_dir(spark, "counter_picks_by_refresh", work_dir) + "/matchups"
    applied = {v.label for v in versions.versions(spark, root)}
    crawls = pages.groupBy("crawl_id").agg(F.max("fetched_at").alias("ended")).orderBy("ended", "crawl_id").collect()
    waiting = [c.crawl_id for c in crawls if c.crawl_id not in applied]
    if waiting:
        fresh = pages.where(F.col("crawl_id").isin(waiting))
        rows = _written(P.page_matchup_rows(fresh), job_dir(spark, "page_rows", work_dir))
        matchups.matchup_quarantine(fresh, rows).write.parquet(job_dir(spark, "page_quarantine", work_dir))
        listed = P.crawl_catalogs(fresh).withColumnRenamed("hero", "name")
        # A folder for each crawl, so that a refresh reads only its own rows.
        updates = _written(_updates(rows, "crawl_id").join(listed, ["crawl_id", "name"], "left_semi"),
                           job_dir(spark, "crawl_updates", work_dir), "crawl_id")
        for crawl in waiting:
            before = versions.latest(spark, root, stored)
            after = store.upsert_matchups(before, updates.where(F.col("crawl_id") == crawl), UPDATE_ORDER)
            versions.write_version(after, root, crawl)
    tables = versions.all_versions(spark, root, "name string, adv double, other string").unionByName(
        stored.withColumns({"version": F.lit(0), "label": F.lit(None).cast("long")}))
    if enemies is None:
        enemies = smallest_values(stored, "other", 5)
    return counters.counter_picks_by_version(tables, enemies).withColumnRenamed("label", "crawl_id")


def refreshed_counter_picks(spark: SparkSession, tables_dir: str, enemies: list[str] | None = None,
                            work_dir: str | None = None) -> DataFrame:
    """Refresh the matchup table, then rank counter picks on the new snapshot."""
    m = refresh_matchups(spark, tables_dir, work_dir)
    if enemies is None:
        enemies = smallest_values(m, "other", 5)
    return counters.counter_scores(m, enemies)


def matchup_score_changes(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Pairs that a refresh adds to the matchup table, and those whose advantage it changes."""
    return matchups.matchup_score_changes(*_refreshed(spark, tables_dir, work_dir))


def matchup_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value of every stored advantage over all crawls, to read the table as of any date."""
    updates = _updates(P.page_matchup_rows(_t(spark, tables_dir, "site_pages")))
    return matchups.matchup_score_history(_t(spark, tables_dir, "matchup_scores"), updates)


# ---------------------------------------------------------------- stored matches

def winning_picks(spark: SparkSession, tables_dir: str, to_counter: list[str] | None = None,
                  to_combo: list[str] | None = None) -> DataFrame:
    """Winning-pick counts (default lists: the two smallest heroes to counter, the third to combo)."""
    rows = _t(spark, tables_dir, "match_heroes")
    if to_counter is None or to_combo is None:
        first = smallest_values(rows, "hero", 3)
        to_counter = first[:2] if to_counter is None else to_counter
        to_combo = first[2:3] if to_combo is None else to_combo
    return picks.winning_pick_counts(rows, to_counter, to_combo)


def side_aware_picks(spark: SparkSession, tables_dir: str, allies: list[str] | None = None,
                     enemies: list[str] | None = None) -> DataFrame:
    rows = _t(spark, tables_dir, "match_heroes")
    if allies is None or enemies is None:
        first = smallest_values(rows, "hero", 4)
        allies = first[:2] if allies is None else allies
        enemies = first[2:4] if enemies is None else enemies
    return picks.side_aware_picks(rows, allies, enemies)


def match_id_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matches.id_bounds(_t(spark, tables_dir, "match_heroes"))


def distinct_heroes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matches.distinct_heroes(_t(spark, tables_dir, "match_heroes"))


def match_id_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matches.match_id_gaps(_t(spark, tables_dir, "match_heroes"))


def stored_match_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matches.stored_match_anomalies(_t(spark, tables_dir, "match_heroes"))


def hero_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matches.hero_win_rates(_t(spark, tables_dir, "match_heroes"))


def hero_side_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matches.hero_side_stats(_t(spark, tables_dir, "match_heroes"))


def hero_pair_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matches.hero_pair_stats(_t(spark, tables_dir, "match_heroes"))


def next_match_ids(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int | None = None) -> DataFrame:
    return matches.next_match_ids(spark, _t(spark, tables_dir, "match_heroes"), "both", n, seed)


# ---------------------------------------------------------------- landed payloads

def _classified(spark: SparkSession, tables_dir: str, as_of: int | None) -> DataFrame:
    return J.classify_payloads(_t(spark, tables_dir, "match_payloads"), as_of)


def parse_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = J.parse_payloads(J.distinct_deliveries(_t(spark, tables_dir, "match_payloads")))
    return parsed.select("seq", "match_id", "start_time", "radiant_win", "n_players", "hero_names")


def classify_payloads(spark: SparkSession, tables_dir: str, as_of: int | None = None) -> DataFrame:
    return _classified(spark, tables_dir, as_of).select("seq", "match_id", "status")


def settled_matches(spark: SparkSession, tables_dir: str, as_of: int | None = None) -> DataFrame:
    parsed = J.parse_payloads(J.distinct_deliveries(_t(spark, tables_dir, "match_payloads")))
    return J.settled_matches(parsed, as_of)


def explode_rosters(spark: SparkSession, tables_dir: str, as_of: int | None = None) -> DataFrame:
    return J.explode_rosters(_classified(spark, tables_dir, as_of))


def walk_until_recent(spark: SparkSession, tables_dir: str, as_of: int | None = None) -> DataFrame:
    return ingest.walk_until_recent(_classified(spark, tables_dir, as_of), _t(spark, tables_dir, "match_heroes"))


def payload_quarantine(spark: SparkSession, tables_dir: str, as_of: int | None = None) -> DataFrame:
    return ingest.payload_quarantine(_classified(spark, tables_dir, as_of))


def payload_status_daily(spark: SparkSession, tables_dir: str, as_of: int | None = None) -> DataFrame:
    return ingest.payload_status_daily(_classified(spark, tables_dir, as_of))


def payload_redeliveries(spark: SparkSession, tables_dir: str, as_of: int | None = None) -> DataFrame:
    return ingest.payload_redeliveries(_classified(spark, tables_dir, as_of))


def ingest_payloads(spark: SparkSession, payloads: DataFrame, stored: DataFrame, append_path: str,
                    quarantine_path: str, as_of: int | None = None) -> DataFrame:
    """Validate ``payloads``, quarantine rejects, append only new keys at ``append_path``.

    The quarantine is a new version each time, so it shows the status that a delivery has by now.  Of the match table
    only the ranges of ids that ``payloads`` touch are read.

    ``stored`` is the match table as it stands; rows appended earlier at
    ``append_path`` count as stored, so rerunning on the same input appends nothing.
    Returns the whole table: stored plus appended rows.
    """
    # Parsed once; the narrow rows feed the quarantine and the append.
    classified = _written(J.classify_payloads(payloads, as_of), job_dir(spark, "classified_payloads"))
    versions.write_version(ingest.payload_quarantine(classified), quarantine_path)
    offered = J.explode_rosters(classified)
    appended = store.read_match_rows(spark, append_path)
    near = [store.near_ids_of(rows, classified.where("status = 'ok'")).select(*store.MATCH_KEY) for rows in (stored, appended)]
    store.append_match_rows(store.new_match_rows(near[0].union(near[1]), offered), append_path)
    return stored.unionByName(store.read_match_rows(spark, append_path).drop("id_range"))


def ingest_matches(spark: SparkSession, tables_dir: str, as_of: int | None = None,
                   work_dir: str | None = None) -> DataFrame:
    """Validate landed responses, quarantine rejects, append only new keys; return the whole table.

    The stored table is read, never rewritten: new rows go to an appended part of
    the table under ``work_dir``, and the returned table is stored plus appended.  A later run with
    the same ``work_dir`` continues there and appends only what is new by then.
    """
    base = state_dir(spark, "ingest_matches", work_dir)
    return ingest_payloads(spark, _t(spark, tables_dir, "match_payloads"), _t(spark, tables_dir, "match_heroes"),
                           base + "/appended", base + "/quarantine", as_of)


def retry_pending_matches(spark: SparkSession, tables_dir: str, clocks: list[int],
                          work_dir: str | None = None) -> DataFrame:
    """Ingest the landed responses at each of the ``clocks``, and list the rows that each run adds to the table.

    Responses that are too recent for one run stay pending, and only those are judged again by the next.  Each
    run appends to its own folder.  The last run is made twice, to be sure that a repeated one adds nothing.
    """
    base = state_dir(spark, "retry_pending_matches", work_dir)
    table, landed = (_t(spark, tables_dir, name) for name in ("match_heroes", "match_payloads"))
    added = []
    for run, as_of in enumerate(clocks, 1):
        path, quarantine = f"{base}/appended/{run}", f"{base}/quarantine/{run}"
        before, table = table, ingest_payloads(spark, landed, table, path, quarantine, as_of)
        added.append(store.read_match_rows(spark, path).select(F.lit(run).alias("run"), *table.columns))
        if run == len(clocks):
            n = added[-1].count()
            ingest_payloads(spark, landed, before, path, quarantine, as_of)
            if store.read_match_rows(spark, path).count() != n:
                raise RuntimeError("a repeated ingest has added rows")
        pending = spark.read.parquet(versions.versions(spark, quarantine)[-1].path).where("status = 'too_recent'")
        landed = landed.join(pending.select("seq"), "seq", "left_semi")
    return reduce(DataFrame.unionByName, added).select("run", "match_id", "radiant_win", "hero", "radiant_team")


def ingested_winning_picks(spark: SparkSession, tables_dir: str, to_counter: list[str] | None = None,
                           to_combo: list[str] | None = None, as_of: int | None = None,
                           work_dir: str | None = None) -> DataFrame:
    rows = ingest_matches(spark, tables_dir, as_of, work_dir)
    if to_counter is None or to_combo is None:
        first = smallest_values(rows, "hero", 3)
        to_counter = first[:2] if to_counter is None else to_counter
        to_combo = first[2:3] if to_combo is None else to_combo
    return picks.winning_pick_counts(rows, to_counter, to_combo)


# ---------------------------------------------------------------- draft tools

def _site_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.index_catalog(_t(spark, tables_dir, "site_pages"))


def _match_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matches.distinct_heroes(_t(spark, tables_dir, "match_heroes"))


def classify_picks_signed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drafts.classify_picks(_t(spark, tables_dir, "pick_log"), _match_catalog(spark, tables_dir), "signed")


def classify_picks_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drafts.classify_picks(_t(spark, tables_dir, "pick_log"), _match_catalog(spark, tables_dir), "literal")


def draft_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drafts.draft_lists(classify_picks_signed(spark, tables_dir))


def draft_lists_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drafts.draft_lists(classify_picks_literal(spark, tables_dir))


def known_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drafts.known_picks(_t(spark, tables_dir, "pick_log"), _site_catalog(spark, tables_dir))


def prefix_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    prefixes = (drafts.tool_events(_t(spark, tables_dir, "pick_log"), "counter")
                .where(F.col("token").isNotNull()).select(F.col("token").alias("prefix")).distinct())
    return drafts.prefix_matches(prefixes, _site_catalog(spark, tables_dir))


def draft_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drafts.draft_rounds(_t(spark, tables_dir, "pick_log"), _site_catalog(spark, tables_dir))


def top_counters_by_event(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """After each counter-tool line with a non-empty enemy list, the ``k`` best counters.

    Scores are computed once per distinct enemy set and joined back to the events.
    """
    rounds = draft_rounds(spark, tables_dir).where(F.size("enemies") > 0) \
        .withColumn("eset", F.array_sort(F.array_distinct("enemies")))
    m = _t(spark, tables_dir, "matchup_scores")
    top = counters.counter_scores_by_draft(m, rounds.select("eset"), key="eset", top=k)
    return rounds.select("session_id", "seq", "eset").join(top, "eset").select(
        "session_id", "seq", "rank", "name", "s_adv")


def counter_session_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full counter ranking for every distinct enemy set reached in counter-tool sessions."""
    sets = draft_rounds(spark, tables_dir).where(F.size("enemies") > 0) \
        .select(F.array_sort(F.array_distinct("enemies")).alias("enemies")).distinct()
    return counters.counter_scores_by_draft(_t(spark, tables_dir, "matchup_scores"), sets)


def _combo_rankings(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    classified = drafts.classify_picks(_t(spark, tables_dir, "pick_log"), _match_catalog(spark, tables_dir), mode)
    return chains.chain_pick_counts(_t(spark, tables_dir, "match_heroes"), classified)


def combo_session_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _combo_rankings(spark, tables_dir, "signed")


def combo_session_rankings_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _combo_rankings(spark, tables_dir, "literal")


def approx_pick_counts_by_draft(spark: SparkSession, tables_dir: str, percent: int = 70) -> DataFrame:
    """Estimated winning appearances per hero for every picks-tool set pair reached.

    Counts a fixed ``percent`` of the matches, chosen by a hash of their ids, and scales the counts up.
    At 70 an estimate of w wins has a standard error of 0.65 * sqrt(w), so that at least 95 of 100 lie
    within 5 % of w plus 10: the margin is narrowest at w = 200, with 2.2 standard errors.
    """
    rows = _t(spark, tables_dir, "match_heroes").where(F.pmod(F.xxhash64("match_id"), F.lit(100)) < percent)
    classified = classify_picks_signed(spark, tables_dir)
    return chains.chain_pick_counts(rows, classified).select(
        "allies", "enemies", "hero", (F.col("wins") * 100 / percent).alias("wins_est"))


# ---------------------------------------------------------------- trends

def hero_advantage_vs_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored site advantages next to the same pairs' results, to flag stale or wrong scores."""
    return trends.advantage_vs_results(*(_t(spark, tables_dir, t) for t in ("matchup_scores", "hero_name_map", "match_heroes")))


def weekly_meta_shift(spark: SparkSession, tables_dir: str, as_of: int | None = None) -> DataFrame:
    """How often heroes are picked and win in landed matches, by week, to follow the current meta."""
    return trends.weekly_meta_shift(_classified(spark, tables_dir, as_of))


def site_advantage_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the side with the greater summed site advantage wins more stored matches."""
    edges = trends.match_edges(*(_t(spark, tables_dir, t) for t in ("matchup_scores", "hero_name_map", "match_heroes")))
    return trends.win_rate_by_edge(edges)
