"""DuckDB statements of what the jobs return, over views named after the stored tables.

They restate each job's result the plain way (self-joins, correlated subqueries,
DuckDB's own JSON typing) so tests can compare the Spark plans with an independent
engine.  Jobs whose input is HTML, or whose result is a fitted model, have none.
"""

from __future__ import annotations

# One row per delivery with the parsed fields and the validation status (clock 2026-01-01Z).
_CLASSIFIED = """
d AS (SELECT DISTINCT ON (seq) * FROM match_payloads ORDER BY seq),
p AS (
  SELECT seq, match_id, landed_at, error, payload,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN payload::JSON END AS j
  FROM d),
f AS (
  SELECT seq, match_id, landed_at, error, payload, j,
         CASE WHEN json_type(j, '$.start_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.start_time') AS BIGINT) END AS start_time,
         CASE WHEN json_type(j, '$.radiant_win') = 'BOOLEAN' THEN CAST(json_extract(j, '$.radiant_win') AS BOOLEAN) END AS radiant_win,
         CASE WHEN json_type(j, '$.players') = 'ARRAY' THEN CAST(json_array_length(j, '$.players') AS INTEGER) END AS n_players,
         CASE WHEN json_type(j, '$.players') = 'ARRAY'
              THEN list_transform(CAST(json_extract(j, '$.players[*]') AS JSON[]),
                                  lambda x: CASE WHEN json_type(x, '$.hero_name') = 'VARCHAR'
                                            THEN json_extract_string(x, '$.hero_name') END) END AS hero_names
  FROM p),
c AS (
  SELECT *,
         CASE WHEN error IS NOT NULL OR payload IS NULL THEN 'fetch_error'
              WHEN j IS NULL OR start_time IS NULL THEN 'malformed'
              WHEN start_time > 1767225600 - 60000 THEN 'too_recent'
              WHEN hero_names IS NULL OR len(list_filter(hero_names, lambda x: x IS NULL)) > 0 THEN 'missing_hero_name'
              WHEN n_players <> 10 THEN 'incomplete_roster'
              WHEN radiant_win IS NULL THEN 'missing_result'
              ELSE 'ok' END AS status
  FROM f),
ok AS (SELECT seq, match_id, radiant_win, list_transform(hero_names, lambda x: lower(x)) AS hs FROM c WHERE status = 'ok'),
ex AS (SELECT DISTINCT seq, match_id, radiant_win, hero, list_contains(hs[1:5], hero) AS radiant_team
       FROM (SELECT seq, match_id, radiant_win, hs, unnest(hs) AS hero FROM ok))
"""

COUNTER_PICKS_SQL = """
WITH e AS (SELECT DISTINCT other AS h FROM matchup_scores WHERE other IS NOT NULL ORDER BY h LIMIT 5),
s AS (SELECT name, sum(adv) AS s_adv FROM matchup_scores
      WHERE other IN (SELECT h FROM e) AND name NOT IN (SELECT h FROM e) GROUP BY name)
SELECT name, s_adv, CAST(row_number() OVER (ORDER BY round(s_adv, 6) DESC, name) AS INTEGER) AS rank FROM s
"""

_WINNING = """
l AS (SELECT hero, row_number() OVER (ORDER BY hero) AS i
      FROM (SELECT DISTINCT hero FROM {rows} WHERE hero IS NOT NULL ORDER BY hero LIMIT 3)),
q AS (SELECT DISTINCT match_id FROM {rows}
      WHERE (radiant_win AND hero IN (SELECT hero FROM l WHERE i <= 2))
         OR (NOT radiant_win AND hero IN (SELECT hero FROM l WHERE i = 3))),
w AS (SELECT hero, count(*) AS wins FROM {rows}
      WHERE match_id IN (SELECT match_id FROM q) AND radiant_win = radiant_team
        AND hero NOT IN (SELECT hero FROM l) GROUP BY hero)
SELECT hero, wins, CAST(row_number() OVER (ORDER BY wins, hero) AS INTEGER) AS rank FROM w
"""

WINNING_PICKS_SQL = "WITH " + _WINNING.format(rows="match_heroes")

MATCHUP_COVERAGE_SQL = """
WITH n AS (SELECT count(*) AS n FROM (SELECT name AS h FROM matchup_scores UNION SELECT other FROM matchup_scores)),
p AS (SELECT name, count(DISTINCT CASE WHEN other <> name THEN other END) AS opponents, avg(adv) AS mean_adv
      FROM matchup_scores GROUP BY name)
SELECT name, opponents, (SELECT n FROM n) - 1 - opponents AS missing, mean_adv FROM p
"""

MATCHUP_PAIR_CONSISTENCY_SQL = """
SELECT x.name AS a, x.other AS b, x.adv AS adv_ab, y.adv AS adv_ba, x.adv + y.adv AS total
FROM matchup_scores x JOIN matchup_scores y ON x.name = y.other AND x.other = y.name
WHERE x.name < x.other
"""

MATCH_ID_BOUNDS_SQL = "SELECT min(match_id) AS min_id, max(match_id) AS max_id FROM match_heroes"

DISTINCT_HEROES_SQL = "SELECT DISTINCT lower(hero) AS hero FROM match_heroes"

MATCH_ID_GAPS_SQL = """
WITH n AS (SELECT match_id AS a, lead(match_id) OVER (ORDER BY match_id) AS b
           FROM (SELECT DISTINCT match_id FROM match_heroes))
SELECT a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS size FROM n WHERE b - a > 1
"""

STORED_MATCH_ANOMALIES_SQL = """
SELECT match_id, count(*) AS n_rows, count(*) FILTER (WHERE radiant_team) AS n_radiant,
       count(DISTINCT radiant_win) AS n_results
FROM match_heroes GROUP BY match_id
HAVING NOT (count(*) = 10 AND count(*) FILTER (WHERE radiant_team) = 5 AND count(DISTINCT radiant_win) = 1)
"""

HERO_WIN_RATES_SQL = """
SELECT hero, count(*) AS games, count(*) FILTER (WHERE radiant_win = radiant_team) AS wins,
       CAST(count(*) FILTER (WHERE radiant_win = radiant_team) AS DOUBLE) / count(*) AS win_rate
FROM match_heroes GROUP BY hero
"""

HERO_SIDE_STATS_SQL = """
SELECT hero, radiant_team, count(*) AS games, count(*) FILTER (WHERE radiant_win = radiant_team) AS wins
FROM match_heroes GROUP BY hero, radiant_team
"""

HERO_PAIR_STATS_SQL = """
SELECT x.hero, y.hero AS other, x.radiant_team = y.radiant_team AS together, count(*) AS games,
       count(*) FILTER (WHERE x.radiant_win = x.radiant_team) AS wins
FROM match_heroes x JOIN match_heroes y ON x.match_id = y.match_id AND x.hero <> y.hero
GROUP BY 1, 2, 3
"""

SIDE_AWARE_PICKS_SQL = """
WITH l AS (SELECT hero, row_number() OVER (ORDER BY hero) AS i
           FROM (SELECT DISTINCT hero FROM match_heroes ORDER BY hero LIMIT 4)),
c AS (SELECT r.hero, r.radiant_win = r.radiant_team AS won FROM match_heroes r
      WHERE r.hero NOT IN (SELECT hero FROM l)
        AND (EXISTS (SELECT 1 FROM match_heroes x WHERE x.match_id = r.match_id
                       AND x.hero IN (SELECT hero FROM l WHERE i <= 2) AND x.radiant_team = r.radiant_team)
          OR EXISTS (SELECT 1 FROM match_heroes x WHERE x.match_id = r.match_id
                       AND x.hero IN (SELECT hero FROM l WHERE i > 2) AND x.radiant_team <> r.radiant_team))),
s AS (SELECT hero, count(*) AS games, count(*) FILTER (WHERE won) AS wins FROM c GROUP BY hero)
SELECT hero, games, wins, CAST(wins AS DOUBLE) / games AS win_rate,
       CAST(row_number() OVER (ORDER BY CAST(wins AS DOUBLE) / games DESC, games DESC, hero) AS INTEGER) AS rank
FROM s
"""

NEXT_MATCH_IDS_SQL = """
WITH b AS (SELECT min(match_id) AS lo, max(match_id) AS hi FROM match_heroes),
s AS (SELECT CAST(range AS INTEGER) AS step FROM range(1, 1001))
SELECT 'forward' AS direction, step, hi + step AS match_id FROM b, s WHERE hi IS NOT NULL
UNION ALL
SELECT 'backward' AS direction, step, lo - step AS match_id FROM b, s WHERE lo IS NOT NULL
"""

PARSE_PAYLOADS_SQL = "WITH " + _CLASSIFIED + """
SELECT seq, match_id, start_time, radiant_win, n_players, hero_names FROM c
"""

CLASSIFY_PAYLOADS_SQL = "WITH " + _CLASSIFIED + "SELECT seq, match_id, status FROM c"

SETTLED_MATCHES_SQL = "WITH " + _CLASSIFIED + """
SELECT seq, match_id, start_time, 1767225600 - start_time AS age_s FROM c
WHERE j IS NOT NULL AND start_time IS NOT NULL AND start_time <= 1767225600 - 60000
"""

EXPLODE_ROSTERS_SQL = "WITH " + _CLASSIFIED + "SELECT seq, match_id, radiant_win, hero, radiant_team FROM ex"

PAYLOAD_QUARANTINE_SQL = "WITH " + _CLASSIFIED + """
SELECT seq, match_id, landed_at, status, error FROM c WHERE status <> 'ok'
"""

PAYLOAD_STATUS_DAILY_SQL = "WITH " + _CLASSIFIED + """
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, status, count(DISTINCT seq) AS payloads FROM c GROUP BY 1, 2
"""

PAYLOAD_STATUS_COUNTS_SQL = "WITH " + _CLASSIFIED + """
SELECT status, count(DISTINCT seq) AS payloads FROM c GROUP BY status
"""

PAYLOAD_REDELIVERIES_SQL = "WITH " + _CLASSIFIED + """
SELECT match_id, count(DISTINCT seq) AS deliveries, count(DISTINCT CASE WHEN status = 'ok' THEN seq END) AS ok_deliveries,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM c GROUP BY match_id HAVING count(DISTINCT seq) > 1
"""

WALK_UNTIL_RECENT_SQL = "WITH " + _CLASSIFIED + """,
b AS (SELECT min(match_id) AS lo, max(match_id) AS hi FROM match_heroes),
fs AS (SELECT min(match_id) AS s FROM c, b WHERE status = 'too_recent' AND match_id > hi),
bs AS (SELECT max(match_id) AS s FROM c, b WHERE status = 'too_recent' AND match_id < lo)
SELECT seq, match_id, 'forward' AS direction, status FROM c, b, fs
WHERE match_id > hi AND (fs.s IS NULL OR match_id < fs.s)
UNION ALL
SELECT seq, match_id, 'backward' AS direction, status FROM c, b, bs
WHERE match_id < lo AND (bs.s IS NULL OR match_id > bs.s)
"""

_INGESTED = _CLASSIFIED + """,
n AS (SELECT match_id, hero, arg_min(radiant_win, seq) AS rw, arg_min(radiant_team, seq) AS rt
      FROM ex GROUP BY match_id, hero),
ingested AS (
  SELECT match_id, radiant_win, hero, radiant_team FROM match_heroes
  UNION ALL
  SELECT match_id, rw, hero, rt FROM n
  WHERE NOT EXISTS (SELECT 1 FROM match_heroes m WHERE m.match_id = n.match_id AND m.hero = n.hero))
"""

INGEST_MATCHES_SQL = "WITH " + _INGESTED + "SELECT * FROM ingested"

INGESTED_WINNING_PICKS_SQL = "WITH " + _INGESTED + "," + _WINNING.format(rows="ingested")

_PICKS = """
cat AS (SELECT DISTINCT lower(hero) AS h FROM match_heroes),
ev AS (SELECT DISTINCT ON (session_id, seq) session_id, seq, lower(token) AS t
       FROM pick_log WHERE tool = 'picks' ORDER BY session_id, seq),
x AS (SELECT session_id, seq, t, substr(t, 2) AS rest,
             coalesce(t IN (SELECT h FROM cat), false) AS tk,
             coalesce(substr(t, 2) IN (SELECT h FROM cat), false) AS rk FROM ev),
signed AS (
  SELECT session_id, seq,
         CASE WHEN t IS NULL OR t = '' THEN 'ignored'
              WHEN starts_with(t, '+') AND rk THEN 'ally'
              WHEN starts_with(t, '-') AND rk THEN 'enemy'
              WHEN tk THEN 'ally' ELSE 'ignored' END AS role,
         CASE WHEN t IS NULL OR t = '' THEN NULL
              WHEN (starts_with(t, '+') OR starts_with(t, '-')) AND rk THEN rest
              WHEN tk THEN t END AS hero
  FROM x),
literal AS (
  SELECT session_id, seq,
         CASE WHEN t IS NULL OR t = '' THEN 'ignored'
              WHEN starts_with(t, '+') THEN CASE WHEN rk THEN 'ally' ELSE 'ignored' END
              WHEN starts_with(t, '-') THEN 'ignored'
              WHEN tk THEN 'ally' ELSE 'enemy' END AS role,
         CASE WHEN t IS NULL OR t = '' THEN NULL
              WHEN starts_with(t, '+') THEN CASE WHEN rk THEN rest END
              WHEN starts_with(t, '-') THEN NULL
              WHEN tk THEN t ELSE rest END AS hero
  FROM x)
"""

CLASSIFY_PICKS_SIGNED_SQL = "WITH " + _PICKS + "SELECT * FROM signed"
CLASSIFY_PICKS_LITERAL_SQL = "WITH " + _PICKS + "SELECT * FROM literal"

_LISTS = """
SELECT e.session_id, e.seq,
       coalesce((SELECT list_sort(list(DISTINCT y.hero)) FROM {src} y
                 WHERE y.session_id = e.session_id AND y.seq <= e.seq AND y.role = 'ally'), []::VARCHAR[]) AS allies,
       coalesce((SELECT list_sort(list(DISTINCT y.hero)) FROM {src} y
                 WHERE y.session_id = e.session_id AND y.seq <= e.seq AND y.role = 'enemy'), []::VARCHAR[]) AS enemies
FROM {src} e
"""

DRAFT_LISTS_SQL = "WITH " + _PICKS + _LISTS.format(src="signed")
DRAFT_LISTS_LITERAL_SQL = "WITH " + _PICKS + _LISTS.format(src="literal")

_COMBO = """,
lists AS ({lists}),
sets AS (SELECT DISTINCT allies, enemies FROM lists WHERE len(allies) + len(enemies) > 0),
members AS (SELECT allies, enemies, unnest(enemies) AS hero, true AS rw FROM sets
            UNION ALL SELECT allies, enemies, unnest(allies) AS hero, false AS rw FROM sets),
q AS (SELECT DISTINCT m.allies, m.enemies, r.match_id FROM members m
      JOIN match_heroes r ON r.hero = m.hero AND r.radiant_win = m.rw),
w AS (SELECT q.allies, q.enemies, r.hero, count(*) AS wins FROM q
      JOIN match_heroes r ON r.match_id = q.match_id AND r.radiant_win = r.radiant_team
      WHERE NOT list_contains(q.allies, r.hero) AND NOT list_contains(q.enemies, r.hero)
      GROUP BY 1, 2, 3)
SELECT allies, enemies, hero, wins,
       CAST(row_number() OVER (PARTITION BY allies, enemies ORDER BY wins, hero) AS INTEGER) AS rank FROM w
"""

COMBO_SESSION_RANKINGS_SQL = "WITH " + _PICKS + _COMBO.format(lists=_LISTS.format(src="signed"))
COMBO_SESSION_RANKINGS_LITERAL_SQL = "WITH " + _PICKS + _COMBO.format(lists=_LISTS.format(src="literal"))

HERO_ADVANTAGE_VS_RESULTS_SQL = """
WITH g AS (
  SELECT a.hero AS ha, b.hero AS hb, count(*) AS games, count(*) FILTER (a.radiant_win = a.radiant_team) AS wins
  FROM match_heroes a JOIN match_heroes b ON a.match_id = b.match_id AND a.radiant_team <> b.radiant_team AND a.hero <> b.hero
  GROUP BY ALL),
j AS (
  SELECT m.name, m.other, m.adv, x.hero AS ha, y.hero AS hb, coalesce(g.games, 0) AS games, coalesce(g.wins, 0) AS wins
  FROM matchup_scores m LEFT JOIN hero_name_map x ON x.slug = m.name LEFT JOIN hero_name_map y ON y.slug = m.other
  LEFT JOIN g ON g.ha = x.hero AND g.hb = y.hero)
SELECT name, other, adv, games, wins, CASE WHEN games > 0 THEN wins / games END AS win_rate,
       CASE WHEN ha IS NULL OR hb IS NULL THEN 'unmapped' WHEN games = 0 THEN 'unplayed'
            WHEN ((adv > 0 AND 2 * wins < games) OR (adv < 0 AND 2 * wins > games))
                 AND (2 * wins - games) * (2 * wins - games) > 4 * games THEN 'contradicted'
            ELSE 'consistent' END AS verdict
FROM j
"""

WEEKLY_META_SHIFT_SQL = f"""
WITH {_CLASSIFIED},
m AS (SELECT DISTINCT ON (match_id) * FROM c WHERE status = 'ok' ORDER BY match_id, seq),
k AS (SELECT *, CAST(date_trunc('week', make_timestamp(start_time * 1000000)) AS DATE) AS week,
             list_transform(hero_names, lambda h: lower(h)) AS heroes FROM m),
e AS (SELECT week, heroes, radiant_win, unnest(list_distinct(heroes)) AS hero FROM k),
r AS (SELECT week, hero, count(*) AS games,
             count(*) FILTER (radiant_win = list_contains(heroes[1:5], hero)) AS wins FROM e GROUP BY ALL),
t AS (SELECT r.*, games / (SELECT count(*) FROM k WHERE k.week = r.week) AS pick_rate, wins / games AS win_rate FROM r)
SELECT t.*, t.pick_rate - b.pick_rate AS pick_rate_change, t.win_rate - b.win_rate AS win_rate_change
FROM t LEFT JOIN t b ON b.hero = t.hero AND b.week = t.week - 7
"""


# Edges are rounded in the order only, as sums of doubles differ in their last digits.
SITE_ADVANTAGE_BACKTEST_SQL = """
WITH m AS (SELECT match_id, min(radiant_win) AS won FROM match_heroes GROUP BY 1 HAVING min(radiant_win) = max(radiant_win)),
s AS (SELECT a.hero AS a, b.hero AS b, adv
      FROM matchup_scores x JOIN hero_name_map a ON a.slug = x.name JOIN hero_name_map b ON b.slug = x.other),
p AS (SELECT h.match_id, CASE WHEN h.radiant_team THEN adv ELSE -adv END AS adv
      FROM match_heroes h JOIN match_heroes o ON o.match_id = h.match_id AND o.radiant_team <> h.radiant_team
      JOIN s ON s.a = h.hero AND s.b = o.hero),
e AS (SELECT m.match_id, any_value(won) AS won, coalesce(sum(adv), 0) AS edge FROM m LEFT JOIN p USING (match_id) GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY round(edge, 6), match_id) - 1 AS place, count(*) OVER () AS n FROM e)
SELECT CAST(10 * place // n + 1 AS INTEGER) AS decile, count(*) AS matches, count(*) FILTER (won) AS first_side_wins,
       avg(CAST(won AS INTEGER)) AS win_rate, min(edge) AS min_edge, max(edge) AS max_edge
FROM r GROUP BY 1
"""


def statements() -> dict[str, str]:
    """Job name to DuckDB statement."""
    return {
        "counter_picks": COUNTER_PICKS_SQL,
        "winning_picks": WINNING_PICKS_SQL,
        "matchup_coverage": MATCHUP_COVERAGE_SQL,
        "matchup_pair_consistency": MATCHUP_PAIR_CONSISTENCY_SQL,
        "match_id_bounds": MATCH_ID_BOUNDS_SQL,
        "distinct_heroes": DISTINCT_HEROES_SQL,
        "match_id_gaps": MATCH_ID_GAPS_SQL,
        "stored_match_anomalies": STORED_MATCH_ANOMALIES_SQL,
        "hero_win_rates": HERO_WIN_RATES_SQL,
        "hero_side_stats": HERO_SIDE_STATS_SQL,
        "hero_pair_stats": HERO_PAIR_STATS_SQL,
        "side_aware_picks": SIDE_AWARE_PICKS_SQL,
        "next_match_ids": NEXT_MATCH_IDS_SQL,
        "parse_payloads": PARSE_PAYLOADS_SQL,
        "classify_payloads": CLASSIFY_PAYLOADS_SQL,
        "settled_matches": SETTLED_MATCHES_SQL,
        "explode_rosters": EXPLODE_ROSTERS_SQL,
        "payload_quarantine": PAYLOAD_QUARANTINE_SQL,
        "payload_status_daily": PAYLOAD_STATUS_DAILY_SQL,
        "payload_status_stream": PAYLOAD_STATUS_COUNTS_SQL,
        "payload_redeliveries": PAYLOAD_REDELIVERIES_SQL,
        "walk_until_recent": WALK_UNTIL_RECENT_SQL,
        "hero_advantage_vs_results": HERO_ADVANTAGE_VS_RESULTS_SQL,
        "site_advantage_backtest": SITE_ADVANTAGE_BACKTEST_SQL,
        "weekly_meta_shift": WEEKLY_META_SHIFT_SQL,
        "ingest_matches": INGEST_MATCHES_SQL,
        "ingest_matches_stream": INGEST_MATCHES_SQL,
        "ingested_winning_picks": INGESTED_WINNING_PICKS_SQL,
        "classify_picks_signed": CLASSIFY_PICKS_SIGNED_SQL,
        "classify_picks_literal": CLASSIFY_PICKS_LITERAL_SQL,
        "draft_lists": DRAFT_LISTS_SQL,
        "draft_lists_literal": DRAFT_LISTS_LITERAL_SQL,
        "pick_drafts_stream": DRAFT_LISTS_SQL,
        "combo_session_rankings": COMBO_SESSION_RANKINGS_SQL,
        "combo_session_rankings_literal": COMBO_SESSION_RANKINGS_LITERAL_SQL,
    }
