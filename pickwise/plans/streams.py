"""Streaming jobs over one folder of stored tables, each run until caught up.

The stored table file is read as a file stream (a landing folder works the same way);
state, logs and checkpoints stay under ``work_dir``, where the next run resumes; without one, a
run starts anew in a fresh folder of the shared work folder.  Each
job returns the current result computed from its logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.operators import counters
from pickwise.plans.jobs import _match_catalog, _site_catalog, _t
from pickwise.session import state_dir, table_path
from pickwise.streaming import drafts as SD
from pickwise.streaming import ingest as SI
from pickwise.streaming import pages as SP
from pickwise.streaming import settling as ST


def payload_status_stream(spark: SparkSession, tables_dir: str, as_of: int | None = None,
                          work_dir: str | None = None) -> DataFrame:
    state = state_dir(spark, "payload_status_stream", work_dir)
    SI.status_counts_stream(spark, table_path(tables_dir, "match_payloads"), state, as_of)
    return SI.status_counts(spark, state)


def ingest_matches_stream(spark: SparkSession, tables_dir: str, as_of: int | None = None,
                          work_dir: str | None = None) -> DataFrame:
    state = state_dir(spark, "ingest_matches_stream", work_dir)
    stored = _t(spark, tables_dir, "match_heroes")
    SI.retry_pending(spark, stored, state, as_of)
    SI.ingest_stream(spark, table_path(tables_dir, "match_payloads"), stored, state, as_of)
    return SI.ingested_table(spark, stored, state)


def ingest_when_settled_stream(spark: SparkSession, tables_dir: str, start: float, end: float, seconds: float = 10,
                               work_dir: str | None = None) -> DataFrame:
    """Rows that enter the match table while a clock runs from ``start`` to ``end`` (epoch seconds).

    The clock takes ``seconds`` for it.  Matches too recent when they land enter when they settle, with no new input.
    """
    state = state_dir(spark, "ingest_when_settled_stream", work_dir)
    clock = ST.Clock(start, (end - start) / seconds, end)
    ST.run_to_the_end(ST.settling_stream(spark, table_path(tables_dir, "match_payloads"), state, clock), clock)
    return ST.entered_rows(spark, _t(spark, tables_dir, "match_heroes"), state)


def matchup_updates_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    state = state_dir(spark, "matchup_updates_stream", work_dir)
    SP.matchup_updates_stream(spark, table_path(tables_dir, "site_pages"), state)
    return SP.current_matchups(spark, _t(spark, tables_dir, "matchup_scores"), state)


def pick_drafts_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    state = state_dir(spark, "pick_drafts_stream", work_dir)
    SD.pick_lines_stream(spark, table_path(tables_dir, "pick_log"), _match_catalog(spark, tables_dir), state)
    return SD.current_draft_lists(spark, state)


def top_counters_stream(spark: SparkSession, tables_dir: str, k: int = 3, work_dir: str | None = None) -> DataFrame:
    state = state_dir(spark, "top_counters_stream", work_dir)
    SD.enemy_lists_stream(spark, table_path(tables_dir, "pick_log"), _site_catalog(spark, tables_dir), state)
    rounds = SD.current_enemy_lists(spark, state) \
        .where(F.size("enemies") > 0).withColumn("eset", F.array_sort(F.array_distinct("enemies")))
    top = counters.counter_scores_by_draft(_t(spark, tables_dir, "matchup_scores"), rounds.select("eset"),
                                           key="eset", top=k)
    return rounds.select("session_id", "seq", "eset").join(top, "eset").select(
        "session_id", "seq", "rank", "name", "s_adv")
