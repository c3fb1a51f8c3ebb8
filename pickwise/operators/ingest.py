"""Health and control views of the match ingest: quarantine, daily statuses, re-fetches, walk stops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.operators.matches import id_bounds


def payload_quarantine(classified: DataFrame) -> DataFrame:
    """Every rejected delivery with its status and fetch error, too-recent ones included."""
    return classified.where(F.col("status") != "ok").select("seq", "match_id", "landed_at", "status", "error")


def payload_status_daily(classified: DataFrame) -> DataFrame:
    """``(day, status, payloads)``: deliveries per UTC landing day and status.

    ``to_date`` reads a timestamp in the session time zone, so the instant is first
    shifted to show its UTC wall-clock time in that zone.
    """
    tz = classified.sparkSession.conf.get("spark.sql.session.timeZone")
    day = F.to_date(F.to_utc_timestamp("landed_at", tz))
    return (classified.groupBy(day.alias("day"), "status")
            .agg(F.count_distinct("seq").alias("payloads")))


def payload_redeliveries(classified: DataFrame) -> DataFrame:
    """Match ids delivered more than once, with delivery counts and valid deliveries."""
    g = classified.groupBy("match_id").agg(
        F.count_distinct("seq").alias("deliveries"),
        F.count_distinct(F.when(F.col("status") == "ok", F.col("seq"))).alias("ok_deliveries"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    return g.where(F.col("deliveries") > 1)


def walk_until_recent(classified: DataFrame, rows: DataFrame) -> DataFrame:
    """Deliveries each id walk keeps before its first too-recent match.

    The forward walk is ids above the newest stored id and stops at its smallest
    too-recent id; the backward walk is ids below the oldest and stops at its largest.
    Only one-row aggregates (the bounds and the two stop ids) reach the driver.
    """
    b = id_bounds(rows).first()
    lo, hi = b["min_id"], b["max_id"]
    schema = "seq long, match_id long, direction string, status string"
    if lo is None:
        return classified.sparkSession.createDataFrame([], schema)
    recent = F.col("status") == "too_recent"
    stops = classified.agg(
        F.min(F.when(recent & (F.col("match_id") > hi), F.col("match_id"))).alias("fwd"),
        F.max(F.when(recent & (F.col("match_id") < lo), F.col("match_id"))).alias("bwd")).first()
    fwd = F.col("match_id") > hi
    if stops["fwd"] is not None:
        fwd = fwd & (F.col("match_id") < stops["fwd"])
    bwd = F.col("match_id") < lo
    if stops["bwd"] is not None:
        bwd = bwd & (F.col("match_id") > stops["bwd"])
    return classified.where(fwd | bwd).select(
        "seq", "match_id", F.when(fwd, "forward").otherwise("backward").alias("direction"), "status")
