"""Spark session helpers: building a session, the shared work folder, materializing."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

#: Bytes of file content that one task holds at most on average.
TASK_BYTES = 64 << 20

#: Settings the audit jobs are tuned for; a cluster deployment overrides sizes.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "jobscope", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the audit's defaults; ``master`` and ``conf`` override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh local
    folder is set; on a cluster the setting is required, because executors
    cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="jobscope-checkpoint-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run's written tables, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/jobscope/{purpose}-{uuid.uuid4().hex}"


def content_tasks(spark: SparkSession, size: int) -> int:
    """How many tasks to deal files of ``size`` bytes in all to."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / TASK_BYTES))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The checkpoint lives in the shared checkpoint folder, so losing an
    executor never forces a re-parse; the output partitioning is kept.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cache(df: DataFrame) -> DataFrame:
    """Keep a small, reused result in memory and on disk (recomputed from lineage if lost)."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
