"""Session settings and the shared work folder.

The library never creates a session inside an operator: callers own it. :func:`build_session` is what the
command line, tests and timing scripts use. :func:`work_dir` finds the shared folder named by
``spark.checkpoint.dir``; on a cluster that setting must point at storage every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: UTC wall clock, AQE with skew-join splitting and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.ui.enabled": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app_name: str = "ordermill", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. When it is unset and the session runs in local mode, a fresh folder is
    made and registered as the checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder is not visible to executors.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    d = tempfile.mkdtemp(prefix="ordermill-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under :func:`work_dir` for one job run. Spark's writers create the folder."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df, label: str):
    """``df`` written once as Parquet under :func:`work_dir` and read back.

    Later steps then reread plain files instead of recomputing the plan, lost executors cost nothing, row ids made
    before the write stay fixed, and Spark knows the table's true size when it chooses joins. The shuffle files of
    the write are removed at once, so a job of many steps needs disk for its largest step only.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def respread(df):
    """Deal the rows of ``df`` out evenly.

    Adaptive execution splits a hot join key only if both sides are shuffled for the join itself. A side that is
    already partitioned by the key (by an aggregate, say) prevents that; dealing it out first restores the split.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def checkpoint(df):
    """Cut lineage with a reliable checkpoint in the shared work folder."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
