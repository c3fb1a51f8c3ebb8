"""Spark session settings and the shared work folder.

Jobs that write snapshots, pending tables or streaming checkpoints put them under
one shared folder.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
the jobs read it from the session and never invent a machine-local one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for timestamp-to-date, AQE for runtime re-planning
# (partition coalescing and skew-join splitting of hot hero keys).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "pickwise",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``checkpoint_dir`` is set only when given; on a cluster leave it to the
    cluster's ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    Uses ``spark.checkpoint.dir`` or a folder set with ``setCheckpointDir``.  Raises
    when a cluster session names none: a job must not fall back to a local temporary
    folder, which other executors could not read.  A local-mode session without one
    gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path and sc.master.startswith("local"):
        # A single-machine session: its own disk is the shared disk.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pickwise-"))
        path = sc.getCheckpointDir()
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set; pass work_dir explicitly or configure "
            "the session with a shared checkpoint folder")
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str, work_dir: str | None = None) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    base = (work_dir or shared_dir(spark)).rstrip("/")
    return f"{base}/pickwise/{name}/{uuid.uuid4().hex}"


def state_dir(spark: SparkSession, name: str, work_dir: str | None = None) -> str:
    """The folder that job ``name`` keeps between runs: the same one for the same ``work_dir``.

    Without ``work_dir`` it is a fresh folder, so the job starts anew.
    """
    return f"{work_dir.rstrip('/')}/pickwise/{name}" if work_dir else job_dir(spark, name)


def table_path(tables_dir: str, name: str) -> str:
    """Path of stored table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Per-partition Python stages refer to functions of this package; when it is not
    installed where the workers run, they could not unpickle them.  The package is
    zipped on the driver and handed to ``addPyFile``, which Spark itself copies to
    every executor (the zip is code, not data, so a driver-local folder is right).
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import zipfile
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="pickwise-code-"), "pickwise.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(out)
    _SHIPPED.add(sc.applicationId)
