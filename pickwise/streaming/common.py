"""Stream sources, idempotent log appends and a run-until-caught-up loop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pickwise.sources.tables import _exists, read_table


def _glob_one(path: str) -> str:
    # A file stream source watches a folder or a glob; a glob matching exactly one
    # stored file lets a single-file table be read as a stream.
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A file stream over a landing folder of Parquet files (or one stored file)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    src = path
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        src = _glob_one(path)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(src)


def append_new(batch: DataFrame, log_path: str, key: list[str], schema: T.StructType) -> None:
    """Append the batch rows whose ``key`` the log does not hold (first arrival wins)."""
    spark = batch.sparkSession
    rows = batch.dropDuplicates(key)
    if _exists(spark, log_path):
        rows = rows.join(read_table(spark, log_path, schema).select(*key), key, "left_anti")
    rows.select(*[f.name for f in schema.fields]).write.mode("append").parquet(log_path)


def run_until_caught_up(stream: DataFrame, on_batch: Callable[[DataFrame, int], None],
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start ``on_batch`` over ``stream`` with a checkpoint; with ``available_now`` wait until done."""
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_table(spark, path, schema)
