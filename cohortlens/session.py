"""Spark session helpers and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every session of the library relies on: adaptive execution so that
# joins against small derived tables become broadcasts at run time (with the
# measured size as the check) and skewed partitions get split, UTC timestamps,
# and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cohortlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master.startswith("local"):
        # In local mode the driver JVM is the whole cluster.
        builder = builder.config("spark.driver.memory", "8g")
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session (as in
    tests) may leave it unset; then a fresh folder is made and used as the
    checkpoint folder of this session. On a cluster an unset folder is an
    error, since a machine-local folder is not visible to other executors.
    """
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    if not path:
        app_id = spark.sparkContext.applicationId
        path = _LOCAL_FALLBACK.get(app_id)
        if path is None:
            path = tempfile.mkdtemp(prefix="cohortlens-")
            _LOCAL_FALLBACK[app_id] = path
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return os.path.join(shared_dir(spark), *parts)


def materialize(df):
    """Compute ``df`` once, store its rows in the shared folder and go on from there.

    Used at stage boundaries of long plans: later stages start from the
    stored rows (which survive the loss of an executor) and their plans stay
    small. Spark deletes the stored rows once nothing refers to them any more,
    where ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on, as in
    sessions built here.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
