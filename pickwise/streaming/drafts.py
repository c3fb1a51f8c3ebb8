"""Draft-tool lines arriving as a stream: running ally/enemy sets and top counters per line."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pickwise.operators import drafts
from pickwise.session import ship_package
from pickwise.sources.tables import PICK_LOG, read_table
from pickwise.streaming.common import append_new, read_stream, run_until_caught_up

CLASSIFIED_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("role", T.StringType()), T.StructField("hero", T.StringType()),
])


#: A line's enemy list, and how many lines of its session were known by then.
LISTS = "session_id long, seq long, enemies array<string>, known long"


def pick_lines_stream(spark: SparkSession, source: str, catalog: DataFrame, state_dir: str,
                      mode: str = "signed", max_files: int | None = None, available_now: bool = True,
                  checkpoint: str | None = None):
    """Classify arriving picks-tool lines and log each ``(session_id, seq)`` once.

    The per-session state is the log itself: each session's sets at a line follow
    from its logged lines at or before it (:func:`current_draft_lists`), so a line
    arriving late still takes its place by seq.
    """
    log = state_dir + "/lines"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        append_new(drafts.classify_picks(batch, catalog, mode), log, ["session_id", "seq"], CLASSIFIED_SCHEMA)

    return run_until_caught_up(read_stream(spark, source, PICK_LOG, max_files), on_batch,
                               checkpoint or state_dir + "/checkpoint", available_now)


def current_draft_lists(spark: SparkSession, state_dir: str) -> DataFrame:
    return drafts.draft_lists(read_table(spark, state_dir + "/lines", CLASSIFIED_SCHEMA))


def place_lines(held: dict[int, str | None], new: dict[int, str | None], size: int = drafts.ROUND_SIZE) -> dict[int, list[str]]:
    """The enemy lists that ``new`` lines bring or change, by seq, and the session's lines in ``held`` brought up to date.

    Both map a line's seq to the hero that it picks, or None.  A late line moves all later picks on by one place.
    """
    def lists() -> dict[int, list[str]]:
        out, enemies = {}, []
        for seq in sorted(held):
            if len(enemies) == size:
                enemies = []
            if held[seq] is not None:
                enemies = [*enemies, held[seq]]
            out[seq] = enemies
        return out

    before = lists()
    for seq, hero in new.items():
        held.setdefault(seq, hero)
    return {seq: enemies for seq, enemies in lists().items() if before.get(seq) != enemies}


def _on_session(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    held = dict(json.loads(state.get[0])) if state.exists else {}
    new = {seq: token if is_pick else None for frame in frames
           for seq, token, is_pick in zip(frame["seq"].tolist(), frame["token"], frame["is_pick"])}
    changed = place_lines(held, new)
    state.update((json.dumps(list(held.items())),))
    if changed:
        yield pd.DataFrame({"session_id": key[0], "seq": list(changed), "enemies": list(changed.values()), "known": len(held)})


def enemy_lists_stream(spark: SparkSession, source: str, catalog: DataFrame, state_dir: str, max_files: int | None = None,
                       available_now: bool = True, checkpoint: str | None = None):
    """Keep each counter-tool session's rounds as streaming state, and log every enemy list that arriving lines change."""
    ship_package(spark)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(state_dir + "/lists")

    lines = read_stream(spark, source, PICK_LOG, max_files).where("tool = 'counter'").select("session_id", "seq", "token")
    placed = (lines.join(catalog.select(F.col("hero").alias("token"), F.lit(True).alias("listed")).distinct(), "token", "left")
              .select("session_id", "seq", "token", F.coalesce("listed", F.lit(False)).alias("is_pick"))
              .groupBy("session_id").applyInPandasWithState(_on_session, LISTS, "held string", "append", GroupStateTimeout.NoTimeout))
    return run_until_caught_up(placed, on_batch, checkpoint or state_dir + "/checkpoint", available_now)


def current_enemy_lists(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(session_id, seq, enemies)``: each line's list from when most lines of its session were known."""
    log = read_table(spark, state_dir + "/lists", LISTS)
    return log.groupBy("session_id", "seq").agg(F.max_by("enemies", "known").alias("enemies"))
