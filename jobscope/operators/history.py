"""What changed between versions of a job, and how jobs ran before and after their changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.versions import version_key

JOB = ["project", "job"]


def neighbouring_versions(files: DataFrame) -> DataFrame:
    """(project, job, old_path, new_path, from_version, to_version): every version beside the next lower one.

    ``files`` has project, job, version and path.  Of paths whose versions compare
    equal, only the smallest counts.  The rows are narrow: one per file.
    """
    ranked = files.withColumn("_key", version_key(F.col("version")))
    ranked = ranked.groupBy(*JOB, "_key").agg(F.min(F.struct("path", "version")).alias("at"))
    below = F.lag("at").over(Window.partitionBy(*JOB).orderBy("_key"))
    return ranked.withColumn("below", below).filter(F.col("below").isNotNull()).select(
        *JOB, F.col("below.path").alias("old_path"), F.col("at.path").alias("new_path"),
        F.col("below.version").alias("from_version"), F.col("at.version").alias("to_version"),
    )


def version_changes(pairs: DataFrame, parameters: DataFrame) -> DataFrame:
    """Component parameters that differ between neighbouring versions: one row per pair, component and name.

    ``parameters`` (path, component, name, value) holds each file's parameters
    once.  Both sides meet in one aggregation, so null and '' stay apart.
    """
    sides = pairs.select(F.explode(F.array(
        F.struct(F.col("new_path").alias("path"), F.lit(True).alias("newer"), F.col("new_path").alias("pair")),
        F.struct(F.col("old_path").alias("path"), F.lit(False).alias("newer"), F.col("new_path").alias("pair")),
    )).alias("s")).select("s.*")
    value = F.struct("value")  # there even if the value is null
    both = parameters.join(sides, "path").groupBy("pair", "component", "name").agg(
        F.max(F.when(~F.col("newer"), value)).alias("old"), F.max(F.when(F.col("newer"), value)).alias("new")
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~F.col("old.value").eqNullSafe(F.col("new.value")), "changed")
    differ = both.withColumn("change", change).filter(F.col("change").isNotNull())
    return differ.join(pairs, F.col("pair") == F.col("new_path")).select(
        *JOB, "from_version", "to_version", "component", "name", "change", F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value")
    )


def run_outcomes(executions: DataFrame, changes: DataFrame, splits: int = 32) -> DataFrame:
    """Runs, failures and mean duration of each job in the periods that its changes bound.

    Returns (project, job, changed_ts, runs, failed, avg_seconds) with one row per
    period, also when nothing ran in it; ``changed_ts`` is the change that opens
    the period, null before the first.  A run counts once per execution_id, in the
    period that holds its start.  Each job's runs are dealt into ``splits`` parts
    to find their periods, so that one busy job never fills a task.
    """
    bounds = changes.select(*JOB, "changed_ts").distinct()
    per_job = bounds.groupBy(*JOB).agg(F.collect_list("changed_ts").alias("changes"))
    per_job = per_job.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(splits - 1))))
    runs = executions.dropDuplicates(["execution_id"]).withColumn("part", F.pmod(F.xxhash64("execution_id"), F.lit(splits)).cast("int"))
    runs = runs.join(per_job, [*JOB, "part"], "left")
    period = F.array_max(F.filter("changes", lambda c: c <= F.col("started_ts")))
    seconds = F.expr("CAST(CAST(ended_ts - started_ts AS INTERVAL SECOND) AS DECIMAL(18, 6))")
    counted = runs.select(
        *JOB, period.alias("changed_ts"), F.lit(1).alias("run"), F.coalesce((F.col("exit_code") != 0).cast("int"), F.lit(0)).alias("fail"), seconds.alias("seconds")
    )
    jobs = executions.select(*JOB).union(changes.select(*JOB)).distinct()
    periods = bounds.unionByName(jobs.withColumn("changed_ts", F.lit(None).cast("timestamp_ntz")))
    empty = periods.select(*JOB, "changed_ts", F.lit(0).alias("run"), F.lit(0).alias("fail"), F.lit(None).cast("decimal(18,6)").alias("seconds"))
    return counted.union(empty).groupBy(*JOB, "changed_ts").agg(
        F.sum("run").alias("runs"), F.sum("fail").alias("failed"), F.try_divide(F.sum("seconds").cast("double"), F.count("seconds")).alias("avg_seconds")
    )
