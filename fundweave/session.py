"""Session settings and the shared work folder.

Jobs that cut lineage, keep streaming progress or store intermediate tables need a folder
that every executor and the driver can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; this module reads it from the session and only falls back to a
fresh local folder when the session runs in local mode and names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "fundweave", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and stored tables.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on the context).
    A local-mode session without one gets a fresh temporary folder as its checkpoint
    folder; a cluster session without one is an error, because a machine-local folder is
    invisible to executors.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not configured:
        if not (context.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="fundweave-"))
        configured = context.getCheckpointDir()
    elif not context.getCheckpointDir():
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``; nothing is reused."""
    return f"{shared_dir(spark)}/fundweave/{job}/{uuid.uuid4().hex}"


def store_step(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back: later steps start from the
    stored rows, and a lost executor costs no more than its own unfinished tasks."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
