"""Keep current which jobs are failing while scheduler executions arrive as a stream.

What counts for a job is its latest success and the failures after it.  Each
micro-batch is reduced to such rows of its own and appended to a log; reading
the log reduces all batches together in the same way.  Repeated, replayed and
late rows therefore change nothing that they should not, in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.streaming.captures import FILE, FOLDER, PathLog

JOB = ["project", "job"]


def _order() -> Column:
    """Executions are ordered by start, then by id, never by arrival."""
    return F.struct("started_ts", "execution_id")


def open_streaks(executions: DataFrame) -> DataFrame:
    """Each job's latest success and all failures after it, once per execution_id; runs without exit code are ignored."""
    rows = executions.filter(F.col("exit_code").isNotNull()).dropDuplicates(["execution_id"])
    last = rows.filter("exit_code = 0").groupBy(*JOB).agg(F.max(_order()).alias("success"))
    return rows.join(last, JOB, "left").filter(F.col("success").isNull() | (_order() >= F.col("success"))).drop("success")


def failing_jobs(streaks: DataFrame) -> DataFrame:
    """(project, job, failures, failing_since, last_exit_code) from the rows that ``open_streaks`` keeps."""
    failed = F.col("exit_code") != 0
    return streaks.groupBy(*JOB).agg(
        F.count_if(failed).alias("failures"), F.min(F.when(failed, F.col("started_ts"))).alias("failing_since"), F.max_by("exit_code", _order()).alias("last_exit_code")
    )


class StreakLog(PathLog):
    """Append-only log of the rows that count, batch by batch."""

    SCHEMA = "execution_id long, project string, job string, started_ts timestamp_ntz, exit_code int"
    merge = staticmethod(open_streaks)


def track_failures(spark: SparkSession, data_dir: str, root: str, files_per_batch: int = 1, layout: str = FILE) -> DataFrame:
    """Read the stream of ``task_executions`` to its present end and return the state of every job.

    The log and the stream's checkpoint live under ``root``; calling again with the
    same ``root`` goes on from there.  For ``layout`` see ``captures.landing_stream``.
    """
    log = StreakLog(spark, root)
    reader = spark.readStream.schema(StreakLog.SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    source = reader.parquet(f"{data_dir.rstrip('/')}/task_executions") if layout == FOLDER else reader.option("pathGlobFilter", "task_executions.parquet").parquet(data_dir)

    def append(batch: DataFrame, batch_id: int) -> None:
        log.append(open_streaks(batch), batch_id)

    query = source.writeStream.foreachBatch(append).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return failing_jobs(log.state())
