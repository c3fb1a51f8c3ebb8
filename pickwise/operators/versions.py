"""Tables that are replaced as a whole, kept as numbered versions.

Spark marks a written folder as whole by its last file, ``_SUCCESS``.  Only such folders count here, so a reader never
sees half a version, and a write that was cut off is as if it had never begun.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, order=True)
class Version:
    """One committed version; ``label`` says what it was made from."""

    number: int
    path: str
    label: int


def versions(spark: SparkSession, root: str) -> list[Version]:
    """The committed versions below ``root``, oldest first; none where nothing was written yet."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/version=*/label=*/attempt=*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    found = {}
    for path in sorted(str(f.getPath().getParent()) for f in files):
        number, label = (int(n) for n in re.search(r"/version=(\d+)/label=(-?\d+)/", path).groups())
        found.setdefault(number, Version(number, path, label))
    return sorted(found.values())


def write_version(df: DataFrame, root: str, label: int = 0) -> Version:
    """Write ``df`` as the version after the last committed one."""
    number = max((v.number for v in versions(df.sparkSession, root)), default=0) + 1
    path = f"{root}/version={number}/label={label}/attempt={uuid.uuid4().hex}"
    df.write.parquet(path)
    return Version(number, path, label)


def latest(spark: SparkSession, root: str, first: DataFrame) -> DataFrame:
    """The last committed version, or ``first`` where there is none."""
    kept = versions(spark, root)
    return spark.read.schema(first.schema).parquet(kept[-1].path) if kept else first


def all_versions(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of every committed version with its ``version`` and ``label``."""
    columns = f"{schema}, version int, label long, attempt string"
    paths = [v.path for v in versions(spark, root)]
    if not paths:
        return spark.createDataFrame([], columns).drop("attempt")
    return spark.read.schema(columns).option("basePath", root).parquet(*paths).drop("attempt")
