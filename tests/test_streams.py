"""Streams equal their batch jobs after a stop and restart, after out-of-order arrival, and after a replay."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from pickwise.operators import matches
from pickwise.plans import jobs
from pickwise.sources.tables import read_named
from pickwise.streaming import drafts as SD
from pickwise.streaming import ingest as SI
from pickwise.streaming import pages as SP
from tests.compare import AS_OF, assert_same, spark_rows


def _land(df, landing, key, parts, reverse=True):
    """Write ``df`` as ``parts`` files by ranges of ``key``; later ranges get earlier names."""
    ranked = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(key)))
    paths = []
    for b in range(1, parts + 1):
        name = f"part-{(parts - b) if reverse else b:03d}"
        p = os.path.join(landing, name)
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _feed(landing, staged, upto):
    for p in staged[:upto]:
        dst = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(dst + ".parquet"):
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    os.makedirs(landing, exist_ok=True)
                    os.link(os.path.join(p, f), dst + ".parquet")


def test_ingest_stream_restart_and_replay(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    stored = read_named(spark, tables, "match_heroes")
    staged = _land(read_named(spark, tables, "match_payloads"), str(tmp_path / "staged"), "seq", 4)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _feed(landing, staged, 2)
    SI.ingest_stream(spark, landing, stored, state, AS_OF, max_files=1)
    _feed(landing, staged, 4)
    SI.ingest_stream(spark, landing, stored, state, AS_OF, max_files=1)
    want = spark_rows(jobs.ingest_matches(spark, tables, AS_OF, work_dir=str(tmp_path / "batch")))
    assert_same(SI.ingested_table(spark, stored, state), want)
    # A replay of every file under a new checkpoint adds nothing.
    SI.ingest_stream(spark, landing, stored, state, AS_OF, max_files=2, checkpoint=str(tmp_path / "ck2"))
    assert_same(SI.ingested_table(spark, stored, state), want)
    pending = SI.latest_pending(spark, state + "/pending")
    n_recent = jobs.classify_payloads(spark, tables, AS_OF).where("status = 'too_recent'").count()
    assert pending is not None and pending.count() == n_recent


def test_status_stream_counts_each_seq_once(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    staged = _land(read_named(spark, tables, "match_payloads"), str(tmp_path / "staged"), "seq", 3)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _feed(landing, staged, 3)
    SI.status_counts_stream(spark, landing, state, AS_OF, max_files=1)
    SI.status_counts_stream(spark, landing, state, AS_OF, checkpoint=str(tmp_path / "ck2"))
    want = jobs.classify_payloads(spark, tables, AS_OF).groupBy("status").agg(F.count(F.lit(1)).alias("payloads"))
    assert_same(SI.status_counts(spark, state), spark_rows(want))


def test_pick_stream_late_lines_take_their_place(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    catalog = matches.distinct_heroes(read_named(spark, tables, "match_heroes"))
    staged = _land(read_named(spark, tables, "pick_log"), str(tmp_path / "staged"), "seq", 3)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _feed(landing, staged, 1)
    SD.pick_lines_stream(spark, landing, catalog, state)
    _feed(landing, staged, 3)
    SD.pick_lines_stream(spark, landing, catalog, state, max_files=1)
    assert_same(SD.current_draft_lists(spark, state), spark_rows(jobs.draft_lists(spark, tables)))


def test_matchup_stream_late_page_never_overwrites(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    stored = read_named(spark, tables, "matchup_scores")
    staged = _land(read_named(spark, tables, "site_pages"), str(tmp_path / "staged"), "fetched_at", 3)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _feed(landing, staged, 3)
    SP.matchup_updates_stream(spark, landing, state, max_files=1)
    SP.matchup_updates_stream(spark, landing, state, checkpoint=str(tmp_path / "ck2"))
    want = jobs.upsert_matchup_scores(spark, tables, work_dir=str(tmp_path / "batch"))
    assert_same(SP.current_matchups(spark, stored, state), spark_rows(want))
