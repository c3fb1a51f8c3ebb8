"""Fixed schemas of every table and a scan that treats a missing table as empty.

Reading with an explicit schema avoids inference scans over large folders and keeps a
table's type stable when a writer adds columns.  Parquet enforces neither keys nor
NOT NULL, so the write operators in :mod:`pickwise.operators.store` do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Stored matchup table: advantage of `name` against `other`, in percent points.
MATCHUP_SCORES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("adv", T.DoubleType()),
    T.StructField("other", T.StringType()),
])

# Stored match table: one row per hero per match.
MATCH_HEROES = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("radiant_win", T.BooleanType()),
    T.StructField("hero", T.StringType()),
    T.StructField("radiant_team", T.BooleanType()),
])

# Landed match-detail responses, one row per fetch.
MATCH_PAYLOADS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("error", T.StringType()),
])

# Crawled statistics-site pages.
SITE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

# Lines typed into the two draft tools.
PICK_LOG = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("tool", T.StringType()),
    T.StructField("token", T.StringType()),
    T.StructField("typed_at", T.TimestampType()),
])

# Site slugs and the match API's names of the same heroes.
HERO_NAME_MAP = T.StructType([
    T.StructField("slug", T.StringType()),
    T.StructField("hero", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "matchup_scores": MATCHUP_SCORES,
    "match_heroes": MATCH_HEROES,
    "match_payloads": MATCH_PAYLOADS,
    "site_pages": SITE_PAGES,
    "pick_log": PICK_LOG,
    "hero_name_map": HERO_NAME_MAP,
}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Scan a Parquet table with its fixed schema; a table not written yet is empty."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` (one of :data:`SCHEMAS`) stored as ``<tables_dir>/<name>.parquet``."""
    return read_table(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", SCHEMAS[name])
