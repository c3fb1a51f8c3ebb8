"""Match ingest under a running clock: matches that are too recent wait in the stream's state until they settle.

Matches with neighbouring ids keep their unsettled deliveries as one state, with a timer for the first of them that falls
due.  The timer fires although nothing new lands.  What the stream gives out goes to a log, and the log's order doesn't matter: of all
offers for one row the earliest due counts, and of all statuses of one delivery the latest.  Replayed and late files,
stops and batch sizes therefore leave the result as it is.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pickwise.operators import store
from pickwise.session import ship_package
from pickwise.sources import payloads as J
from pickwise.sources.tables import MATCH_PAYLOADS, read_table
from pickwise.streaming.common import read_stream

#: A delivery as it leaves the state: ``due`` in microseconds, when it settled or (if too recent) will settle.
LOG = "seq long, match_id long, landed_at timestamp, status string, error string, due long, radiant_win boolean, hero_names array<string>"
_FIELDS = ["seq", "match_id", "landed_at", "status", "error", "due", "radiant_win", "hero_names"]
_NEVER = 1 << 62
#: Matches of 2^10 neighbouring ids share a state, since a call for every match would cost more than its work.
STATE_BITS = 10


@dataclass(frozen=True)
class Clock:
    """The time by which matches are judged: the real time, or one that runs ``speed`` times as fast up to ``end``."""

    start: float = field(default_factory=time.time)
    speed: float = 1.0
    end: float = float("inf")
    since: float = field(default_factory=time.time)

    def now(self) -> float:
        return min(self.end, self.start + self.speed * (time.time() - self.since))

    @property
    def longest_wait(self) -> float:
        """Real seconds after which a timer looks at the clock again, since a stream may go on under another one."""
        return 3600 if self.end == float("inf") else 0.5

    def wait_ms(self, moment: float) -> int:
        """Real milliseconds until the clock shows ``moment``, from 1 to the longest wait."""
        return max(1, int(1000 * min(self.longest_wait, (moment - self.now()) / self.speed)) + 1)


def deliveries_with_due(payloads: DataFrame) -> DataFrame:
    """Each delivery with the status that it has once settled, and when that is.

    A match settles at its landing or 60,000 seconds after its start, whichever is later; a rejected delivery at once.
    """
    parsed = J.parse_payloads(payloads).withColumn("status", J.status_of(_NEVER))
    settled = F.try_multiply(F.try_add("start_time", F.lit(J.MIN_AGE_S)), F.lit(1_000_000))
    landed = F.unix_micros("landed_at")
    due = F.when(F.col("status") != "ok", landed).otherwise(F.greatest(landed, F.coalesce(settled, F.lit(_NEVER))))
    return parsed.withColumn("due", due).select(*_FIELDS)


def hold_until_due(clock: Clock):
    """The state function: gives out deliveries that are due, and keeps the others with a timer."""

    def on_matches(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = json.loads(state.get[0]) if state.exists else []
        if state.hasTimedOut:
            waiting = held
        else:
            new = [row for frame in frames for row in json.loads(frame[_FIELDS].to_json(orient="records", date_unit="us"))]
            known = {row["seq"] for row in held}
            new = list({row["seq"]: row for row in new if row["seq"] not in known}.values())
            waiting = held + new
        now = 1e6 * clock.now()
        out = [row for row in waiting if row["due"] <= now]
        later = [row for row in waiting if row["due"] > now]
        if not state.hasTimedOut:
            out += [row | {"status": "too_recent"} for row in new if row["due"] > now]
        if later:
            state.update((json.dumps(later),))
            state.setTimeoutDuration(clock.wait_ms(min(row["due"] for row in later) / 1e6))
        elif state.exists:
            state.remove()
        if out:
            frame = pd.DataFrame(out, columns=_FIELDS)
            frame["landed_at"] = pd.to_datetime(frame["landed_at"], unit="us")
            yield frame

    return on_matches


def settling_stream(spark: SparkSession, source: str, state_dir: str, clock: Clock, max_files: int | None = None) -> StreamingQuery:
    """Start the ingest; it runs until it is stopped, and goes on from ``state_dir`` when started again."""
    ship_package(spark)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(state_dir + "/log")

    held = (deliveries_with_due(read_stream(spark, source, MATCH_PAYLOADS, max_files))
            .withColumn("near", F.shiftright("match_id", STATE_BITS)).groupBy("near")
            .applyInPandasWithState(hold_until_due(clock), LOG, "held string", "append", GroupStateTimeout.ProcessingTimeTimeout))
    return held.writeStream.foreachBatch(on_batch).option("checkpointLocation", state_dir + "/checkpoint").start()


def run_to_the_end(query: StreamingQuery, clock: Clock) -> None:
    """Wait until a batch that began when all timers had seen the clock's end has found nothing new; stop the stream."""
    last = clock.since + (clock.end - clock.start) / clock.speed + 2 * clock.longest_wait
    while query.isActive:
        progress = query.lastProgress
        if progress and not progress["numInputRows"] and pd.Timestamp(progress["timestamp"]).timestamp() > last:
            query.stop()
            return
        time.sleep(0.2)
    if query.exception():
        raise query.exception()


def entered_rows(spark: SparkSession, stored: DataFrame, state_dir: str) -> DataFrame:
    """``(match_id, radiant_win, hero, radiant_team, stored_at)``: the rows that the stream has added to ``stored``."""
    log = read_table(spark, state_dir + "/log", LOG)
    offers = J.explode_rosters(log).join(log.where("status = 'ok'").groupBy("seq").agg(F.min("due").alias("due")), "seq")
    first = store.latest_by(offers, store.MATCH_KEY, F.struct("due", "seq"), ["radiant_win", "radiant_team", "due"])
    return (first.join(stored.select(*store.MATCH_KEY), store.MATCH_KEY, "left_anti")
            .select("match_id", "radiant_win", "hero", "radiant_team", F.timestamp_micros("due").alias("stored_at")))


def latest_statuses(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(seq, match_id, landed_at, status, error)``: every delivery with the last status it has had."""
    log = read_table(spark, state_dir + "/log", LOG)
    final = F.struct(F.col("status") != "too_recent", "due")
    last = log.groupBy("seq").agg(F.max_by(F.struct("match_id", "landed_at", "status", "error"), final).alias("last"))
    return last.select("seq", "last.*")
