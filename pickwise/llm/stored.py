"""Intermediate tables in the session's shared folder.

A written table cuts the lineage: when an executor is lost, later steps read the table again instead
of repeating everything before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pickwise.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder for tables called ``name``, and read it back."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_stored(table: DataFrame) -> None:
    """Delete the files behind a table that :func:`stored` returned in this run."""
    spark: SparkSession = table.sparkSession
    for file in table.inputFiles():
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(file)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, False)
