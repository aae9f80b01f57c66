"""Session construction and where jobs keep their state and output."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC session clock, adaptive execution with
# skew-join splitting, and Arrow for the few pandas hand-offs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shopstream", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs keep streaming checkpoints, keyed stores and lineage-cutting
    checkpoints below it, so it must be on storage every executor sees.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.getCheckpointDir():
        # Spark adds a folder of its own per session; jobs must find theirs again
        root = spark.sparkContext.getCheckpointDir().rpartition("/")[0]
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder) before running jobs "
                "that keep state")
        # a single-machine session: its own disk is the shared storage
        import tempfile
        root = tempfile.mkdtemp(prefix="shopstream-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


# Changes whenever stored tables change their layout, so that jobs start new ones.
LAYOUT = "2"


def job_root(spark: SparkSession, job: str, *sources: str, **parameters: object) -> str:
    """Stable folder for one job over one set of inputs and parameters.

    The same job over the same inputs resumes from the same checkpoint, so
    a rerun or restart adds nothing; other inputs or parameters get their own
    folder.
    """
    settings = [LAYOUT, *(f"{k}={v}" for k, v in sorted(parameters.items()))]
    digest = hashlib.sha1("|".join(os.path.abspath(s) if "://" not in s else s
                                   for s in sources).encode()
                          + "|".join(["", *settings]).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/shopstream/{job}/{digest}"


def fresh_dir(parent: str) -> str:
    """A new, never used folder name below ``parent`` for write-once output."""
    return f"{parent}/run-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back.

    Cuts lineage like a reliable checkpoint, but computes the rows once and
    keeps them as Parquet, so later reads prune columns and a lost executor
    rereads files instead of recomputing.  The folder stays: the returned
    DataFrame reads it whenever it is used.
    """
    spark = df.sparkSession
    path = fresh_dir(f"{checkpoint_root(spark)}/shopstream/{label}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


ROWS_PER_TASK = 500_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks to deal ``rows`` to, so that sorting or grouping a task's share fits in little memory.

    Adaptive execution merges partitions by their compressed size, so the rows of a
    task would otherwise grow with the input.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
