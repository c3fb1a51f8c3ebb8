"""The matchup table kept current from crawled pages arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise.operators import store
from pickwise.sources import pages as P
from pickwise.sources.tables import SITE_PAGES, read_table
from pickwise.streaming.common import append_new, read_stream, run_until_caught_up

UPDATES_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("adv", T.DoubleType()),
    T.StructField("other", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_id", T.LongType()), T.StructField("pos", T.IntegerType()),
])
ORDER = ["fetched_at", "page_id", "pos"]


def matchup_updates_stream(spark: SparkSession, source: str, state_dir: str,
                           max_files: int | None = None, available_now: bool = True,
                  checkpoint: str | None = None):
    """Log every readable matchup row of arriving pages once, keyed by ``(page_id, pos)``.

    The current table is the stored one with the logged rows applied in fetch order
    (:func:`current_matchups`), so a page arriving late never overwrites a newer
    value and a replayed page changes nothing.
    """
    log = state_dir + "/updates"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = P.page_matchup_rows(batch).where(F.col("error").isNull())
        append_new(rows.select(*UPDATES_SCHEMA.fieldNames()), log, ["page_id", "pos"], UPDATES_SCHEMA)

    return run_until_caught_up(read_stream(spark, source, SITE_PAGES, max_files), on_batch,
                               checkpoint or state_dir + "/checkpoint", available_now)


def current_matchups(spark: SparkSession, stored: DataFrame, state_dir: str) -> DataFrame:
    return store.upsert_matchups(stored, read_table(spark, state_dir + "/updates", UPDATES_SCHEMA), ORDER)
