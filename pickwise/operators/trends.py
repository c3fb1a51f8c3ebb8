"""Stored advantages against real results, and how picks and wins of heroes change by week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise.operators.matches import hero_pair_stats
from pickwise.session import job_dir
from pickwise.sources.payloads import explode_rosters


def advantage_vs_results(matchups: DataFrame, names: DataFrame, rows: DataFrame) -> DataFrame:
    """Each stored advantage with the record of the same two heroes on opposite sides.

    ``verdict`` is ``unmapped`` (a slug has no match name), ``unplayed``, ``contradicted`` (results
    point the other way by more than two standard deviations) or ``consistent``.
    """
    record = hero_pair_stats(rows).where(~F.col("together")).select(
        F.col("hero").alias("hero_a"), F.col("other").alias("hero_b"), "games", "wins")
    mapped = (matchups.join(names.select(F.col("slug").alias("name"), F.col("hero").alias("hero_a")), "name", "left")
              .join(names.select(F.col("slug").alias("other"), F.col("hero").alias("hero_b")), "other", "left")
              .join(record, ["hero_a", "hero_b"], "left")
              .withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("games", "wins")}))
    lead = 2 * F.col("wins") - F.col("games")
    verdict = (F.when(F.col("hero_a").isNull() | F.col("hero_b").isNull(), "unmapped")
               .when(F.col("games") == 0, "unplayed")
               .when((F.signum("adv") * F.signum(lead) < 0) & (lead * lead > 4 * F.col("games")), "contradicted")
               .otherwise("consistent"))
    return mapped.select("name", "other", "adv", "games", "wins",
                         F.when(F.col("games") > 0, F.col("wins") / F.col("games")).alias("win_rate"),
                         verdict.alias("verdict"))


def match_edges(matchups: DataFrame, names: DataFrame, rows: DataFrame) -> DataFrame:
    """``(match_id, radiant_win, edge)`` of every match whose rows agree on the result.

    ``edge`` is the first side's summed site advantage less the second side's.  Missing scores add nothing.
    """
    hero = {side: names.select(F.col("slug").alias(slug), F.col("hero").alias(side))
            for side, slug in (("a", "name"), ("b", "other"))}
    scores = matchups.join(hero["a"], "name").join(hero["b"], "other")
    # For either hero on the first side; one row per pair of heroes, whatever the number of matches.
    leads = (scores.select("a", "b", "adv").union(scores.select("b", "a", -F.col("adv")))
             .groupBy("a", "b").agg(F.sum("adv").alias("lead")))
    sides = rows.groupBy("match_id").agg(
        F.min("radiant_win").alias("radiant_win"), F.max("radiant_win").alias("other_result"),
        F.collect_list(F.when(F.col("radiant_team"), F.col("hero"))).alias("first"),
        F.collect_list(F.when(~F.col("radiant_team"), F.col("hero"))).alias("second"))
    return (sides.where("radiant_win = other_result")
            .select("match_id", "radiant_win", "second", F.explode_outer("first").alias("a"))
            .select("match_id", "radiant_win", "a", F.explode_outer("second").alias("b"))
            .join(leads, ["a", "b"], "left").groupBy("match_id", "radiant_win")
            .agg(F.coalesce(F.sum("lead"), F.lit(0.0)).alias("edge")))


def win_rate_by_edge(edges: DataFrame, parts: int = 10) -> DataFrame:
    """Share of first-side wins in equal parts of the matches, from the smallest edge to the greatest.

    Places are counted within ranges of the order and then moved by the sizes of the ranges before.
    """
    spark = edges.sparkSession
    path = job_dir(spark, "match_edges")
    order = [F.round("edge", 6), F.col("match_id")]
    edges.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).write.parquet(path)
    edges = spark.read.parquet(path)
    sizes = edges.groupBy("range").agg(F.count("*").alias("size"))
    starts = sizes.select("range", (F.sum("size").over(Window.orderBy("range")) - F.col("size")).alias("start"),
                          F.sum("size").over(Window.partitionBy()).alias("total"))
    place = F.col("start") + F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1
    won = F.count_if("radiant_win")
    return (edges.join(starts, "range").withColumn("decile", (F.floor(place * parts / F.col("total")) + 1).cast("int"))
            .groupBy("decile").agg(F.count("*").alias("matches"), won.alias("first_side_wins"),
                                   (won / F.count("*")).alias("win_rate"),
                                   F.min("edge").alias("min_edge"), F.max("edge").alias("max_edge")))


def _monday(epoch_s: Column) -> Column:
    """Monday of the UTC week, whatever the session's time zone."""
    day = F.floor(epoch_s / 86_400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), day - F.pmod(day + 3, F.lit(7)))


def weekly_meta_shift(classified: DataFrame) -> DataFrame:
    """Pick rate and win rate per week and hero, and their change from the calendar week before.

    ``classified`` are validated deliveries; each match counts once, by its first valid delivery.
    """
    fields = ["seq", "start_time", "radiant_win", "hero_names", "status"]
    first = (classified.where("status = 'ok'").groupBy("match_id").agg(F.min(F.struct(*fields)).alias("m"))
             .select("match_id", "m.*"))
    weeks = first.select("seq", _monday(F.col("start_time")).alias("week"))
    played = weeks.groupBy("week").agg(F.count("*").alias("matches"))
    rates = (explode_rosters(first).join(weeks, "seq").groupBy("week", "hero")
             .agg(F.count("*").alias("games"), F.count_if(F.col("radiant_win") == F.col("radiant_team")).alias("wins"))
             .join(played, "week")
             .select("week", "hero", "games", "wins", (F.col("games") / F.col("matches")).alias("pick_rate"),
                     (F.col("wins") / F.col("games")).alias("win_rate")))
    before = rates.select(F.date_add("week", 7).alias("week"), "hero", F.col("pick_rate").alias("p"), F.col("win_rate").alias("w"))
    return rates.join(before, ["week", "hero"], "left").select(
        "week", "hero", "games", "wins", "pick_rate", "win_rate",
        (F.col("pick_rate") - F.col("p")).alias("pick_rate_change"), (F.col("win_rate") - F.col("w")).alias("win_rate_change"))
