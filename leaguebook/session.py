"""Session settings and the shared working folder.

Jobs that must write (snapshots, quarantines, ledgers, stream checkpoints)
write below the folder the cluster names in ``spark.checkpoint.dir``; that
folder is shared by all executors, so a lost executor never loses a written
table. Each run takes a fresh sub-folder, so no run removes another's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written against: ANSI arithmetic, UTC wall clock,
# adaptive execution with skew splitting and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Checkpoints a job writes are removed once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "leaguebook") -> SparkSession:
    """A session with the recommended settings, for scripts and tests.

    On a cluster the session comes from the launcher; ``checkpoint_dir`` is
    only applied when the launcher left ``spark.checkpoint.dir`` unset.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    if checkpoint_dir and not _configured_dir(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    A local-mode session without one gets a fresh folder of its own (every
    task runs on this machine there); on a cluster the setting is required.
    """
    value = _configured_dir(spark)
    if not value and spark.sparkContext.master.startswith("local"):
        value = tempfile.mkdtemp(prefix="leaguebook-")
        spark.conf.set("spark.checkpoint.dir", value)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run of one job, below the shared folder."""
    return f"{shared_dir(spark)}/leaguebook/{purpose}/{uuid.uuid4().hex}"
