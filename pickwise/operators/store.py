"""Keyed writes to the stored Parquet tables.

Parquet has no MERGE, so the matchup upsert writes a new snapshot (never over its
input) and the match table only ever receives appended files of new keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise.sources.tables import MATCH_HEROES, MATCHUP_SCORES, read_table

MATCHUP_KEY = ["name", "other"]
MATCH_KEY = ["match_id", "hero"]

#: Appended match rows lie in one folder for every 2^20 ids.
ID_RANGE_BITS = 20
#: Stretches of ids that a filter lists at most; the narrowest gaps between them are closed.
MAX_STRETCHES = 100


def upsert_matchups(current: DataFrame, updates: DataFrame, order: list[str]) -> DataFrame:
    """Insert or replace on ``(name, other)``: the last update in ``order`` wins, other pairs stay.

    Stored rows sort before every update.  ``max_by`` over a struct of the order
    columns is a partial aggregate, so a pair updated by many crawls is reduced in
    each task before the shuffle on the key.
    """
    cur = current.select(*MATCHUP_KEY, "adv",
                         F.struct(F.lit(0).alias("src"), *[F.lit(None).cast(updates.schema[c].dataType).alias(c)
                                                            for c in order]).alias("o"))
    upd = updates.where(F.col("name").isNotNull() & F.col("other").isNotNull() & F.col("adv").isNotNull()) \
        .select(*MATCHUP_KEY, "adv", F.struct(F.lit(1).alias("src"), *[F.col(c) for c in order]).alias("o"))
    return (cur.unionByName(upd).groupBy(*MATCHUP_KEY)
            .agg(F.max_by("adv", "o").alias("adv"))
            .select("name", "adv", "other"))


def new_match_rows(current: DataFrame, incoming: DataFrame, order: str = "seq") -> DataFrame:
    """Incoming rows whose ``(match_id, hero)`` is not stored; the lowest ``order`` wins per key.

    Rows with a null are dropped (the table's columns are NOT NULL).  The result is
    what an insert-or-ignore appends; stored rows are never changed.
    """
    clean = incoming.dropna(subset=["match_id", "radiant_win", "hero", "radiant_team"])
    first = (clean.groupBy(*MATCH_KEY)
             .agg(F.min_by(F.struct("radiant_win", "radiant_team", F.col(order).alias("ord")),
                           F.col(order)).alias("r"))
             .select("match_id", F.col("r.radiant_win").alias("radiant_win"), "hero",
                     F.col("r.radiant_team").alias("radiant_team"), F.col("r.ord").alias(order)))
    return first.join(current.select(*MATCH_KEY), MATCH_KEY, "left_anti") \
        .select("match_id", "radiant_win", "hero", "radiant_team", order)


def _id_range() -> Column:
    return F.shiftright("match_id", ID_RANGE_BITS)


def near_ids_of(rows: DataFrame, batch: DataFrame) -> DataFrame:
    """``rows`` with ids in the same ranges as those of ``batch``, so that a scan skips all others.

    Only the numbers of the batch's ranges reach the driver.  Where ``rows`` has the column ``id_range``, whole folders
    are skipped, elsewhere the parts of files whose smallest and largest ids lie outside.
    """
    ranges = sorted(r[0] for r in batch.select(_id_range()).distinct().dropna().collect())
    gaps = sorted(range(1, len(ranges)), key=lambda i: ranges[i - 1] - ranges[i])[:MAX_STRETCHES - 1]
    starts = [0, *sorted(i for i in gaps if ranges[i] > ranges[i - 1] + 1), len(ranges)]
    stretches = [(ranges[a], ranges[b - 1]) for a, b in zip(starts, starts[1:]) if b > a]
    column, scale = ("id_range", 1) if "id_range" in rows.columns else ("match_id", 1 << ID_RANGE_BITS)
    inside = (F.col(column).between(low * scale, (high + 1) * scale - 1) for low, high in stretches)
    return rows.where(reduce(Column.__or__, inside, F.lit(False)))


def append_match_rows(new: DataFrame, path: str) -> None:
    """Append rows to the part of the match table at ``path``, in a folder for each range of ids."""
    rows = new.select(*MATCH_HEROES.fieldNames(), _id_range().alias("id_range"))
    rows.hint("rebalance", "id_range").write.partitionBy("id_range").mode("append").parquet(path)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new Parquet table at ``path`` (which must not exist)."""
    df.write.mode("errorifexists").parquet(path)


def read_matchups(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, MATCHUP_SCORES)


def read_match_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows appended at ``path``, with their ``id_range``; none where nothing was appended yet."""
    return read_table(spark, path, T.StructType([*MATCH_HEROES, T.StructField("id_range", T.LongType())]))


def latest_by(df: DataFrame, key: list[str], order: Column, value_cols: list[str]) -> DataFrame:
    """One row per ``key``: the value columns of the row with the smallest ``order``."""
    agg = df.groupBy(*key).agg(F.min_by(F.struct(*value_cols), order).alias("v"))
    return agg.select(*key, *[F.col("v." + c).alias(c) for c in value_cols])
