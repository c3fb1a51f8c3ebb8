"""Winning picks: heroes counted by wins in the matches a counter and a combo list select.

A match qualifies when the first side won and it holds a hero to counter, or the first
side lost and it holds a hero to combo with.  Side does not matter and one such hero
suffices, so the labels "good against" and "good with" are loose: a hero to counter
qualifies a match even when it was on the winning side.  Over qualifying matches the
count is a hero's winning rows (its side won), for heroes in neither list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.functions.lists import clean_list
from pickwise.functions.ranking import rank_rows

#: Match rows that one task joins or sorts, about.
ROWS_A_TASK = 2_000_000


def won():
    """The row's side won."""
    return F.col("radiant_win") == F.col("radiant_team")


def qualifying_matches(rows: DataFrame, to_counter: Iterable[str | None],
                       to_combo: Iterable[str | None]) -> DataFrame:
    """Distinct ids of the matches the two lists select."""
    c, k = clean_list(to_counter), clean_list(to_combo)
    return (rows.where((F.col("radiant_win") & F.col("hero").isin(c))
                       | (~F.col("radiant_win") & F.col("hero").isin(k)))
            .select("match_id").distinct())


def winning_rows(rows: DataFrame, exclude: Iterable[str | None]) -> DataFrame:
    """Rows on the winning side whose hero is not excluded."""
    return rows.where(won() & ~F.col("hero").isin(clean_list(exclude)))


def winning_pick_counts(rows: DataFrame, to_counter: Iterable[str | None],
                        to_combo: Iterable[str | None]) -> DataFrame:
    """``(hero, wins, rank)``; rank by wins ascending, then hero.  Two empty lists give no rows.

    Plan: the filtered id scan is deduplicated and semi-joined to the winning rows on
    ``match_id`` (no skew: a match holds at most one row per hero), then a two-phase
    count per hero whose partial aggregate absorbs the hot heroes map-side.
    """
    c, k = clean_list(to_counter), clean_list(to_combo)
    ids = qualifying_matches(rows, c, k)
    wins = (winning_rows(rows, c + k).join(ids, "match_id", "left_semi")
            .groupBy("hero").agg(F.count(F.lit(1)).alias("wins")))
    return rank_rows(wins, [F.col("wins"), F.col("hero")]).select("hero", "wins", "rank")


def side_aware_picks(rows: DataFrame, allies: Iterable[str | None],
                     enemies: Iterable[str | None]) -> DataFrame:
    """Win rate of each other hero in matches where an ally shared its side or an enemy opposed it.

    Per match, four flags (an ally on either side, an enemy on either side) come from
    the few rows naming a listed hero; they are joined back to the match's rows on
    ``match_id``.  Gives ``(hero, games, wins, win_rate, rank)``, ranked by win rate,
    then games descending, then hero.

    Rows are dealt by match to as many tasks as their number asks for, so a task's memory doesn't grow with the table.
    """
    a, e = clean_list(allies), clean_list(enemies)
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_A_TASK + 1)
    rows = rows.select("match_id", "hero", "radiant_team", "radiant_win").repartition(tasks, "match_id")
    flags = (rows.where(F.col("hero").isin(a + e))
             .groupBy("match_id").agg(
                 F.max(F.col("hero").isin(a) & F.col("radiant_team")).alias("ally_r"),
                 F.max(F.col("hero").isin(a) & ~F.col("radiant_team")).alias("ally_d"),
                 F.max(F.col("hero").isin(e) & F.col("radiant_team")).alias("enemy_r"),
                 F.max(F.col("hero").isin(e) & ~F.col("radiant_team")).alias("enemy_d")))
    cand = rows.where(~F.col("hero").isin(a + e)).join(flags, "match_id")
    counted = cand.where(F.when(F.col("radiant_team"), F.col("ally_r") | F.col("enemy_d"))
                         .otherwise(F.col("ally_d") | F.col("enemy_r")))
    stats = counted.groupBy("hero").agg(F.count(F.lit(1)).alias("games"),
                                        F.count(F.when(won(), 1)).alias("wins"))
    stats = stats.withColumn("win_rate", F.col("wins") / F.col("games"))
    return rank_rows(stats, [F.col("win_rate").desc(), F.col("games").desc(), F.col("hero")]) \
        .select("hero", "games", "wins", "win_rate", "rank")


def draft_ids(drafts: DataFrame) -> DataFrame:
    """Distinct non-empty ``(allies, enemies)`` sets with a deterministic two-hash id.

    The id is recomputed identically after a lost task (unlike generated row ids),
    and the pair of independent hashes makes a collision practically impossible.
    """
    sets = drafts.select(F.array_sort(F.array_distinct(F.filter("allies", lambda x: x.isNotNull()))).alias("allies"),
                         F.array_sort(F.array_distinct(F.filter("enemies", lambda x: x.isNotNull()))).alias("enemies"))
    sets = sets.where((F.size("allies") + F.size("enemies")) > 0).distinct()
    return sets.withColumn("d1", draft_hash(F.xxhash64)).withColumn("d2", draft_hash(F.hash))


def draft_hash(fn) -> Column:
    """Hash of a set pair that cannot confuse the two lists.

    Spark's array hashes skip empty arrays, so the sizes go in first to keep
    ``([], [x])`` and ``([x], [])`` apart.
    """
    return fn(F.size("allies"), F.col("allies"), F.size("enemies"), F.col("enemies"))


def pick_counts_by_draft(rows: DataFrame, drafts: DataFrame) -> DataFrame:
    """Winning-pick counts for every ``(allies, enemies)`` set of a table of drafts.

    Equal to :func:`winning_pick_counts` with ``to_counter=enemies`` and
    ``to_combo=allies`` per set.  Each set is exploded to its members with the result
    they require (enemies select matches the first side won, allies matches it lost)
    and equi-joined with the match rows on ``(hero, radiant_win)``; the distinct
    ``(set, match)`` pairs are joined to the matches' winning rows and counted.  The
    hot-hero join partition is split by AQE's skew handling.  Gives ``(allies,
    enemies, hero, wins, rank)``.
    """
    sets = draft_ids(drafts)
    members = sets.select("d1", "d2", F.explode(F.concat(
        F.transform("enemies", lambda e: F.struct(e.alias("hero"), F.lit(True).alias("rw"))),
        F.transform("allies", lambda a: F.struct(a.alias("hero"), F.lit(False).alias("rw"))))).alias("m")) \
        .select("d1", "d2", F.col("m.hero").alias("hero"), F.col("m.rw").alias("radiant_win"))
    qual = (members.join(rows.select("match_id", "hero", "radiant_win"), ["hero", "radiant_win"])
            .select("d1", "d2", "match_id").distinct())
    winners = rows.where(won()).select("match_id", "hero")
    counted = (qual.join(winners, "match_id").groupBy("d1", "d2", "hero")
               .agg(F.count(F.lit(1)).alias("wins")))
    named = counted.join(sets, ["d1", "d2"]).where(
        ~F.array_contains("allies", F.col("hero")) & ~F.array_contains("enemies", F.col("hero")))
    return rank_rows(named, [F.col("wins"), F.col("hero")], partition=["d1", "d2"]) \
        .select("allies", "enemies", "hero", "wins", "rank")
