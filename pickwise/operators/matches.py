"""Statistics over the stored match table (one row per hero per match)."""

from __future__ import annotations

import pandas as pd
import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise.session import ship_package

def won():
    """The row's side won."""
    return F.col("radiant_win") == F.col("radiant_team")


def id_bounds(rows: DataFrame) -> DataFrame:
    """Exactly one row ``(min_id, max_id)``; both null on an empty table."""
    return rows.agg(F.min("match_id").alias("min_id"), F.max("match_id").alias("max_id"))


def distinct_heroes(rows: DataFrame) -> DataFrame:
    """Hero names seen in stored matches, lower-cased (no trimming, no normalisation)."""
    return rows.select("hero").distinct().select(F.lower("hero").alias("hero")).distinct()  # few names to lower-case


def match_id_gaps(rows: DataFrame, bucket_bits: int = 20) -> DataFrame:
    """Runs of ids missing between consecutive stored ids: ``(gap_start, gap_end, size)``.

    The successor of each id is found inside fixed id ranges of ``2**bucket_bits`` ids
    (a window per range, so no task holds more than one range), and for the last id
    of a range from the smallest id of the next non-empty range, which a window over
    the small per-range summary gives.
    """
    ids = rows.select("match_id").distinct().withColumn("b", F.shiftright("match_id", bucket_bits))
    within = ids.withColumn("nxt", F.lead("match_id").over(Window.partitionBy("b").orderBy("match_id")))
    summary = ids.groupBy("b").agg(F.min("match_id").alias("lo"))
    summary = summary.withColumn("next_lo", F.lead("lo").over(Window.orderBy("b"))).select("b", "next_lo")
    tails = within.where(F.col("nxt").isNull()).join(summary, "b").select(
        "match_id", F.col("next_lo").alias("nxt"))
    succ = within.where(F.col("nxt").isNotNull()).select("match_id", "nxt").unionByName(tails)
    return (succ.where(F.col("nxt") - F.col("match_id") > 1)
            .select((F.col("match_id") + 1).alias("gap_start"), (F.col("nxt") - 1).alias("gap_end"),
                    (F.col("nxt") - F.col("match_id") - 1).alias("size")))


def stored_match_anomalies(rows: DataFrame) -> DataFrame:
    """Matches that are not one clean five-versus-five game with one result."""
    per = rows.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("radiant_team"), 1)).alias("n_radiant"),
        F.count_distinct("radiant_win").alias("n_results"))
    return per.where(~((F.col("n_rows") == 10) & (F.col("n_radiant") == 5) & (F.col("n_results") == 1)))


def hero_win_rates(rows: DataFrame) -> DataFrame:
    """``(hero, games, wins, win_rate)`` over all stored rows, heroes as exact strings."""
    g = rows.groupBy("hero").agg(F.count(F.lit(1)).alias("games"), F.count(F.when(won(), 1)).alias("wins"))
    return g.withColumn("win_rate", F.col("wins") / F.col("games"))


def hero_side_stats(rows: DataFrame) -> DataFrame:
    """``(hero, radiant_team, games, wins)`` per hero and side."""
    return rows.groupBy("hero", "radiant_team").agg(
        F.count(F.lit(1)).alias("games"), F.count(F.when(won(), 1)).alias("wins"))


PAIR_SCHEMA = T.StructType([
    T.StructField("hero", T.StringType()), T.StructField("other", T.StringType()),
    T.StructField("together", T.BooleanType()),
    T.StructField("games", T.LongType()), T.StructField("wins", T.LongType()),
])


CHUNK_ROWS = 100_000


def _pair_partials(batches):
    """Co-occurrence counts of one task's matches, as Gram matrices of side indicators.

    For matches x heroes indicator matrices R (first side) and D (second side), and
    the same masked by the row having won (WR, WD): together games = R'R + D'D,
    apart games = R'D + D'R, together wins = WR'R + WD'D, apart wins = WR'D + WD'R.
    Pairs are never listed; each task emits at most 2 * heroes**2 partial rows.
    """
    acc: dict[str, np.ndarray] = {}
    names: list[str] = []
    index: dict[str, int] = {}
    parts = []
    for pdf in batches:
        if pdf.empty:
            continue
        for h in pd.unique(pdf["hero"]):
            if h not in index:
                index[h] = len(names)
                names.append(h)
        parts.append(pdf)
        if sum(len(p) for p in parts) >= CHUNK_ROWS:
            chunk = pd.concat(parts, ignore_index=True)
            # Rows arrive sorted by match: hold back the last match, which may continue.
            last = chunk["match_id"].iloc[-1]
            tail = chunk["match_id"] == last
            _accumulate(acc, chunk[~tail], index, len(names))
            parts = [chunk[tail]]
    if parts:
        _accumulate(acc, pd.concat(parts, ignore_index=True), index, len(names))
    if not acc:
        return
    n = len(names)
    out = []
    hero_arr = np.array(names, dtype=object)
    for together, g_key, w_key in ((True, "tg", "tw"), (False, "ag", "aw")):
        g = _pad(acc[g_key], n)
        w = _pad(acc[w_key], n)
        hi, oi = np.nonzero(g)
        keep = hi != oi
        hi, oi = hi[keep], oi[keep]
        out.append(pd.DataFrame({"hero": hero_arr[hi], "other": hero_arr[oi], "together": together,
                                 "games": g[hi, oi].astype("int64"), "wins": w[hi, oi].astype("int64")}))
    yield pd.concat(out, ignore_index=True)


def _pad(m: np.ndarray, n: int) -> np.ndarray:
    if m.shape[0] == n:
        return m
    out = np.zeros((n, n), dtype=m.dtype)
    out[: m.shape[0], : m.shape[1]] = m
    return out


def _accumulate(acc: dict, pdf: pd.DataFrame, index: dict, n: int) -> None:
    if pdf.empty:
        return
    m_codes, _ = pd.factorize(pdf["match_id"])
    h_codes = pdf["hero"].map(index).to_numpy()
    n_m = int(m_codes.max()) + 1
    radiant = pdf["radiant_team"].to_numpy(dtype=bool)
    won = (pdf["radiant_win"].to_numpy(dtype=bool) == radiant)
    R = np.zeros((n_m, n), dtype=np.float32)
    D = np.zeros((n_m, n), dtype=np.float32)
    R[m_codes[radiant], h_codes[radiant]] = 1.0
    D[m_codes[~radiant], h_codes[~radiant]] = 1.0
    WR = np.zeros_like(R)
    WD = np.zeros_like(D)
    sel = radiant & won
    WR[m_codes[sel], h_codes[sel]] = 1.0
    sel = ~radiant & won
    WD[m_codes[sel], h_codes[sel]] = 1.0
    parts = {"tg": R.T @ R + D.T @ D, "ag": R.T @ D + D.T @ R,
             "tw": WR.T @ R + WD.T @ D, "aw": WR.T @ D + WD.T @ R}
    parts = {k: v.astype(np.float64) for k, v in parts.items()}
    for k, v in parts.items():
        acc[k] = _pad(acc[k], n) + v if k in acc else v


def hero_pair_stats(rows: DataFrame) -> DataFrame:
    """``(hero, other, together, games, wins)`` for ordered pairs of heroes sharing a match.

    Rows are clustered by match (one shuffle on ``match_id``); each task sums the side
    indicator Gram matrices of its matches and emits partial counts per pair, which a
    final aggregation adds up.  Work per match is a matrix product, and the shuffled
    volume is bounded by tasks x heroes**2 rather than by the number of pairs.
    """
    ship_package(rows.sparkSession)
    clustered = rows.select("match_id", "hero", "radiant_team", "radiant_win").repartition(2 * rows.sparkSession.sparkContext.defaultParallelism, "match_id") \
        .sortWithinPartitions("match_id")
    partial = clustered.mapInPandas(_pair_partials, PAIR_SCHEMA)
    return partial.groupBy("hero", "other", "together").agg(
        F.sum("games").alias("games"), F.sum("wins").alias("wins"))


def next_match_ids(spark: SparkSession, rows: DataFrame, direction: str = "both", n: int = 1000,
                   seed: int | None = None) -> DataFrame:
    """The next ``n`` ids to fetch above the newest (forward) and below the oldest (backward).

    Interior gaps are never listed.  On an empty table both bounds are ``seed``; with
    no seed there are no rows.  Only the one-row id bounds reach the driver.
    """
    b = id_bounds(rows).first()
    lo, hi = (b["min_id"], b["max_id"]) if b["min_id"] is not None else (seed, seed)
    schema = "direction string, step int, match_id long"
    if lo is None:
        return spark.createDataFrame([], schema)
    steps = spark.range(1, n + 1).select(F.col("id").cast("int").alias("step"))
    parts = []
    if direction in ("forward", "both"):
        parts.append(steps.select(F.lit("forward").alias("direction"), "step",
                                  (F.lit(hi) + F.col("step")).cast("long").alias("match_id")))
    if direction in ("backward", "both"):
        parts.append(steps.select(F.lit("backward").alias("direction"), "step",
                                  (F.lit(lo) - F.col("step")).cast("long").alias("match_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
