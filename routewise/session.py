"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "routewise") -> SparkSession:
    """Return a session tuned for the archive jobs.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time; the session time zone is UTC because every timestamp in the
    archive is a UTC wall-clock value stored without a zone; checkpoint files
    that no longer back any DataFrame are removed by Spark's cleaner.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder that jobs write their tables and stream state to.

    It is the cluster's ``spark.checkpoint.dir``.  Only when that setting is
    missing and the session runs in local mode does this create a private
    temporary folder (and make it the context's checkpoint folder); on a
    cluster a missing setting is an error, since a machine-local folder would
    not be shared.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {WORK_DIR_CONF} to a folder shared by the whole cluster"
            )
        # The setting is fixed once the context starts, so a local session
        # without it gets a private folder as the context's checkpoint folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="routewise-"))
        configured = spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's output under the work folder."""
    return "/".join([work_dir(spark), "routewise", *parts])


def data_path(data_dir: str, table: str) -> str:
    """Path of one archive table inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{table}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Write a result used by several branches of one plan to the shared work folder.

    A reliable checkpoint: the rows are computed once, stored under
    ``spark.checkpoint.dir`` and read back with a fresh lineage, so later
    branches neither repeat the scan nor depend on executors that may be lost.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
