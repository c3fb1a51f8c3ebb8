"""Continuous match ingest and running validation counts over landed responses."""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise.operators import store
from pickwise.sources import payloads as J
from pickwise.sources.tables import MATCH_PAYLOADS, _exists, read_table
from pickwise.streaming.common import append_new, read_log, read_stream, run_until_caught_up

SEEN_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("status", T.StringType())])
APPENDED_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()), T.StructField("radiant_win", T.BooleanType()),
    T.StructField("hero", T.StringType()), T.StructField("radiant_team", T.BooleanType()),
    T.StructField("seq", T.LongType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("match_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()), T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])


def status_counts_stream(spark: SparkSession, source: str, state_dir: str, as_of: int | None,
                         max_files: int | None = None, available_now: bool = True,
                  checkpoint: str | None = None):
    """Keep a log of each delivery's status, each ``seq`` once; see :func:`status_counts`."""
    seen = state_dir + "/seen"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        classified = J.classify_payloads(batch, as_of).select("seq", "status")
        append_new(classified, seen, ["seq"], SEEN_SCHEMA)

    return run_until_caught_up(read_stream(spark, source, MATCH_PAYLOADS, max_files), on_batch,
                               checkpoint or state_dir + "/checkpoint", available_now)


def status_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(status, payloads)``: distinct deliveries per status seen so far."""
    return (read_log(spark, state_dir + "/seen", SEEN_SCHEMA)
            .groupBy("status").agg(F.count(F.lit(1)).alias("payloads")))


def _handle(spark: SparkSession, deliveries: DataFrame, stored: DataFrame, state_dir: str, as_of: int | None,
            pending_name: str) -> None:
    """Append the new rows of ``deliveries``, park too-recent ones and log the rest."""
    appended = state_dir + "/appended"
    classified = J.classify_payloads(deliveries, as_of, dedupe=False).persist()
    try:
        rows = J.explode_rosters(classified)
        cand = store.new_match_rows(store.near_ids_of(stored, rows), rows)
        if _exists(spark, appended):
            have = read_table(spark, appended, APPENDED_SCHEMA).select(
                "match_id", "hero", F.col("seq").alias("have_seq"))
            cand = cand.join(have, ["match_id", "hero"], "left").where(
                F.col("have_seq").isNull() | (F.col("seq") < F.col("have_seq"))).drop("have_seq")
            cand = cand.dropDuplicates(["match_id", "hero", "seq"])
        cand.select(*APPENDED_SCHEMA.fieldNames()).write.mode("append").parquet(appended)
        (classified.where(F.col("status") == "too_recent")
         .select(*MATCH_PAYLOADS.fieldNames())
         .write.mode("overwrite").parquet(f"{state_dir}/pending/batch={pending_name}"))
        rejected = classified.where(~F.col("status").isin("ok", "too_recent")) \
            .select("seq", "match_id", "landed_at", "status", "error")
        append_new(rejected, state_dir + "/quarantine", ["seq"], QUARANTINE_SCHEMA)
        append_new(classified.where(F.col("status") != "too_recent").select("seq", "status"),
                   state_dir + "/handled", ["seq"], SEEN_SCHEMA)
    finally:
        classified.unpersist()


def retry_pending(spark: SparkSession, stored: DataFrame, state_dir: str, as_of: int | None) -> None:
    """Ingest parked deliveries that have settled by ``as_of``, without waiting for new ones."""
    pending = latest_pending(spark, state_dir + "/pending")
    if pending is None:
        return
    # Sorts behind the snapshot that it replaces and before the next batch's.
    batch = max(re.findall(r"batch=(\d+)", " ".join(pending.inputFiles())), default=None)
    if batch is not None:
        _handle(spark, pending, stored, state_dir, as_of, f"{batch}.{time.time_ns()}")


def ingest_stream(spark: SparkSession, source: str, stored: DataFrame, state_dir: str, as_of: int | None,
                  max_files: int | None = None, available_now: bool = True,
                  checkpoint: str | None = None):
    """Ingest landed responses continuously into an append-only log of new match rows.

    Per micro-batch: deliveries already handled are skipped; parked too-recent ones
    are retried with the batch; ok deliveries give rows whose key is not stored and
    not already appended with a lower seq; too-recent ones are parked in the pending
    table (one snapshot per batch id, rewritten when the batch replays); other
    rejects go to the quarantine log.  A bad payload is just a status.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        inp = batch.dropDuplicates(["seq"])
        if _exists(spark, state_dir + "/handled"):
            inp = inp.join(read_table(spark, state_dir + "/handled", SEEN_SCHEMA).select("seq"), "seq", "left_anti")
        prev = latest_pending(spark, state_dir + "/pending", before=batch_id)
        if prev is not None:
            inp = inp.unionByName(prev).dropDuplicates(["seq"])
        _handle(spark, inp, stored, state_dir, as_of, f"{batch_id:012d}")

    return run_until_caught_up(read_stream(spark, source, MATCH_PAYLOADS, max_files), on_batch,
                               checkpoint or state_dir + "/checkpoint", available_now)


def latest_pending(spark: SparkSession, pending_root: str, before: int | None = None) -> DataFrame | None:
    """The newest committed pending snapshot (optionally from a batch before ``before``)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(pending_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory())
    names = [n for n in names if n.startswith("batch=")
             and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{pending_root}/{n}/_SUCCESS"))]
    if before is not None:
        names = [n for n in names if int(n.split("=")[1].split(".")[0]) < before]
    if not names:
        return None
    return spark.read.schema(MATCH_PAYLOADS).parquet(f"{pending_root}/{names[-1]}")


def ingested_table(spark: SparkSession, stored: DataFrame, state_dir: str) -> DataFrame:
    """Stored rows plus appended new rows, the lowest seq winning per key."""
    log = read_table(spark, state_dir + "/appended", APPENDED_SCHEMA)
    new = store.latest_by(log, ["match_id", "hero"], F.col("seq"), ["radiant_win", "radiant_team"])
    return stored.unionByName(new.select("match_id", "radiant_win", "hero", "radiant_team"))
