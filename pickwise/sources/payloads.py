"""Landed match-detail responses: parsing and the collector's validation checks.

Bodies are parsed once into Spark's VARIANT type, which keeps each JSON value's own
type, so "an integer start time" or "a JSON boolean result" is a type test rather
than a lenient cast.  Malformed bodies parse to null and never stop a job.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Seconds a match must have been started for before it is final (16 h 40 min).
MIN_AGE_S = 60_000

# Validation statuses in the order the collector checks them.
STATUSES = ["fetch_error", "malformed", "too_recent", "missing_hero_name",
            "incomplete_roster", "missing_result", "ok"]

ROSTER_SIZE = 10


def clock(as_of: int | None) -> int:
    """``as_of`` in epoch seconds, or the current time."""
    return int(time.time()) if as_of is None else as_of


def _vtype(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def distinct_deliveries(payloads: DataFrame) -> DataFrame:
    """One row per ``seq``; rows sharing a seq are copies of one delivery."""
    return payloads.dropDuplicates(["seq"])


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Start time, result and hero names of each delivery; null where the body lacks them.

    Gives ``(seq, match_id, landed_at, error, payload, has_payload, is_object,
    start_time, radiant_win, n_players, hero_names)``.  ``hero_names`` keeps the names exactly as sent, with
    null for an entry without a string ``hero_name``; it is null when ``players`` is
    not a list.  ``match_id`` is the requested id, never the body's.
    """
    # The last of repeated keys counts, as in most JSON readers.
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # As the only element of a list, a body followed by anything else doesn't parse.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit("]")))
    alone = F.variant_get(listed, "$[1]", "variant").isNull()
    v = F.when(alone, F.variant_get(listed, "$[0]", "variant"))
    parsed = payloads.select("seq", "match_id", "landed_at", "error", "payload", v.alias("v"))
    players = F.try_variant_get(F.col("v"), "$.players", "array<variant>")
    return parsed.select(
        "seq", "match_id", "landed_at", "error", "payload",
        F.col("payload").isNotNull().alias("has_payload"),
        F.coalesce(F.schema_of_variant(F.col("v")).startswith("OBJECT"), F.lit(False)).alias("is_object"),
        F.when(_vtype(F.col("v"), "$.start_time") == "BIGINT",
               F.variant_get(F.col("v"), "$.start_time", "bigint")).alias("start_time"),
        F.when(_vtype(F.col("v"), "$.radiant_win") == "BOOLEAN",
               F.variant_get(F.col("v"), "$.radiant_win", "boolean")).alias("radiant_win"),
        F.size(players).alias("n_players"),
        F.transform(players, lambda p: F.when(_vtype(p, "$.hero_name") == "STRING",
                                              F.variant_get(p, "$.hero_name", "string"))).alias("hero_names"),
    ).withColumn("n_players", F.when(F.col("hero_names").isNotNull(), F.col("n_players")).cast("int"))


def status_of(as_of: int | None, min_age_s: int = MIN_AGE_S) -> Column:
    """The first failing check of a parsed delivery, or ``ok``."""
    as_of = clock(as_of)
    no_payload = F.col("error").isNotNull() | ~F.col("has_payload")
    return (F.when(no_payload, F.lit("fetch_error"))
            .when(~F.col("is_object") | F.col("start_time").isNull(), F.lit("malformed"))
            .when(F.col("start_time") > F.lit(as_of - min_age_s), F.lit("too_recent"))
            .when(F.col("hero_names").isNull() | F.exists("hero_names", lambda h: h.isNull()),
                  F.lit("missing_hero_name"))
            .when(F.col("n_players") != ROSTER_SIZE, F.lit("incomplete_roster"))
            .when(F.col("radiant_win").isNull(), F.lit("missing_result"))
            .otherwise(F.lit("ok")))


def classify_payloads(payloads: DataFrame, as_of: int | None, min_age_s: int = MIN_AGE_S,
                      dedupe: bool = True) -> DataFrame:
    """Every delivery with its validation ``status`` and the parsed fields."""
    parsed = parse_payloads(payloads).withColumn("status", status_of(as_of, min_age_s))
    # Bodies are parsed where they are read; only the narrow fields are shuffled.
    return distinct_deliveries(parsed.drop("payload")) if dedupe else parsed


def settled_matches(parsed: DataFrame, as_of: int | None, min_age_s: int = MIN_AGE_S) -> DataFrame:
    """Deliveries whose integer ``start_time`` is at least ``min_age_s`` before ``as_of``."""
    as_of = clock(as_of)
    age = F.try_subtract(F.lit(as_of), F.col("start_time"))
    return (parsed.where(F.col("is_object") & (F.col("start_time") <= F.lit(as_of - min_age_s)))
            .select("seq", "match_id", "start_time", age.cast("long").alias("age_s")))


def explode_rosters(classified: DataFrame) -> DataFrame:
    """One row per hero of every ``ok`` delivery: ``(seq, match_id, radiant_win, hero, radiant_team)``.

    The hero name is lower-cased only.  The side is decided by name: a hero counts as
    first side when its name is among the first five players' names, so a hero listed
    on both sides leaves one first-side row and the delivery nine rows.
    """
    ok = classified.where(F.col("status") == "ok").select(
        "seq", "match_id", "radiant_win",
        F.transform("hero_names", F.lower).alias("heroes"))
    rows = ok.select("seq", "match_id", "radiant_win",
                     F.slice("heroes", 1, 5).alias("first"),
                     F.explode(F.array_distinct("heroes")).alias("hero"))
    return rows.select("seq", "match_id", "radiant_win", "hero",
                       F.array_contains("first", F.col("hero")).alias("radiant_team"))
