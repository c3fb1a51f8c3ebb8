"""Reports over the stored matchup table and over what a refresh changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.sources import pages as P


def matchup_coverage(matchups: DataFrame) -> DataFrame:
    """``(name, opponents, missing, mean_adv)`` per hero of the table.

    ``missing`` counts heroes seen anywhere in the table (as name or other) that this
    hero has no score against; the size of that set is a one-row aggregate.
    """
    heroes = matchups.select(F.col("name").alias("h")).union(matchups.select(F.col("other").alias("h")))
    n_heroes = heroes.agg(F.count_distinct("h").alias("n")).first()["n"]
    per = matchups.groupBy("name").agg(
        F.count_distinct(F.when(F.col("other") != F.col("name"), F.col("other"))).alias("opponents"),
        F.avg("adv").alias("mean_adv"))
    return per.select("name", "opponents",
                      (F.lit(n_heroes) - 1 - F.col("opponents")).cast("long").alias("missing"), "mean_adv")


def matchup_pair_consistency(matchups: DataFrame) -> DataFrame:
    """Pairs ``a < b`` scored in both directions, with both advantages and their sum."""
    ab = matchups.where(F.col("name") < F.col("other")).select(
        F.col("name").alias("a"), F.col("other").alias("b"), F.col("adv").alias("adv_ab"))
    ba = matchups.where(F.col("name") > F.col("other")).select(
        F.col("other").alias("a"), F.col("name").alias("b"), F.col("adv").alias("adv_ba"))
    return ab.join(ba, ["a", "b"]).withColumn("total", F.col("adv_ab") + F.col("adv_ba"))


def matchup_score_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Pairs a refresh adds, and pairs whose advantage it changes (exact comparison)."""
    j = after.alias("n").join(before.alias("o"), ["name", "other"], "left")
    out = j.select("name", "other", F.col("o.adv").alias("old_adv"), F.col("n.adv").alias("new_adv"))
    out = out.withColumn("change", F.when(F.col("old_adv").isNull(), "added")
                         .when(F.col("old_adv") != F.col("new_adv"), "changed"))
    return out.where(F.col("change").isNotNull())


def matchup_quarantine(pages: DataFrame, rows: DataFrame) -> DataFrame:
    """Failed fetches (``fetch_failed``, pos null) and flagged matchup rows, with the page url."""
    failed = pages.where(P.fetch_failed()).select(
        "page_id", F.lit(None).cast("int").alias("pos"), "url", F.lit("fetch_failed").alias("reason"))
    flagged = rows.where(F.col("error").isNotNull()).select("page_id", "pos", "url", F.col("error").alias("reason"))
    return failed.unionByName(flagged)


def crawl_summary(pages: DataFrame) -> DataFrame:
    """Per crawl: pages fetched and failed, rows read and flagged, listed heroes without a page."""
    failed = P.fetch_failed()
    name = P.matchup_page_name()
    page_stats = pages.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(failed, 1)).alias("failed"),
        F.count(F.when(P.is_index_page(), 1)).alias("index_pages"),
        F.count(F.when(~failed & (name != ""), 1)).alias("matchup_pages"))
    rows = P.page_matchup_rows(pages)
    row_stats = rows.groupBy("crawl_id").agg(
        F.count(F.when(F.col("error").isNull(), 1)).alias("rows_ok"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("rows_flagged"))
    listed = (P.hero_links(pages).join(pages.select("page_id", "crawl_id"), "page_id")
              .select("crawl_id", "hero").distinct())
    named = (P.fetched_ok(pages).select("crawl_id", name.alias("hero")).where(F.col("hero") != "").distinct())
    missing = listed.join(named, ["crawl_id", "hero"], "left_anti").groupBy("crawl_id") \
        .agg(F.count(F.lit(1)).alias("heroes_missing"))
    n_listed = listed.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("heroes_listed"))
    out = (page_stats.join(row_stats, "crawl_id", "left").join(n_listed, "crawl_id", "left")
           .join(missing, "crawl_id", "left"))
    cols = ["pages", "failed", "index_pages", "matchup_pages", "rows_ok", "rows_flagged",
            "heroes_listed", "heroes_missing"]
    return out.select("crawl_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def matchup_score_history(before: DataFrame, updates: DataFrame) -> DataFrame:
    """``(name, other, adv, valid_from, valid_to)``: every value that each pair's advantage has had.

    A stored value has no ``valid_from``, a current one no ``valid_to``.  Of updates fetched at one time the last
    counts; an update that repeats the value so far changes nothing.
    """
    pair = ["name", "other"]
    last = (updates.groupBy(*pair, "fetched_at").agg(F.max_by("adv", F.struct("page_id", "pos")).alias("adv"))
            .select(*pair, "adv", F.col("fetched_at").alias("valid_from")))
    values = before.select(*pair, "adv", F.lit(None).cast("timestamp").alias("valid_from")).unionByName(last)
    in_time = Window.partitionBy(*pair).orderBy(F.col("valid_from").asc_nulls_first())
    return (values.withColumn("held", F.lag("adv").over(in_time))
            .where(~F.col("adv").eqNullSafe(F.col("held")))
            .select(*pair, "adv", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to")))
