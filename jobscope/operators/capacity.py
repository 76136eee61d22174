"""How busy job servers are: simultaneous executions against configured limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = ["server", "day"]
HOUR = [*DAY, "hour"]


def server_limits(cells: DataFrame, name: str = "max.concurrent.jobs") -> DataFrame:
    """(server, max_jobs) from the cells of server-property exports; the smallest of several whole numbers."""
    field = lambda column: F.max(F.when(F.col("column_name") == column, F.col("value")))
    records = cells.groupBy("path", "record_no").agg(field("server_name").alias("server"), field("property").alias("property"), field("value").alias("value"))
    limits = records.filter((F.col("property") == name) & F.col("server").isNotNull() & F.col("value").rlike(r"\A[0-9]+\z"))
    return limits.groupBy("server").agg(F.min(F.expr("try_cast(value AS bigint)")).alias("max_jobs"))


def _seconds(start: Column | str, end: Column | str) -> Column:
    return (F.col(end) - F.col(start)).cast("interval second").cast("decimal(18,6)")


def server_load(executions: DataFrame, limits: DataFrame) -> DataFrame:
    """(server, day, runs, peak, busy_seconds, max_jobs, over_seconds) for each day on which a server ran a job.

    An execution runs from its start up to, not including, its end, counts once per
    execution_id, and on every day it touches.  Those without a later end are left
    out.  Starts and ends at one moment are netted first.  The number running at
    the start of each hour comes from the net changes of the hours before, so a
    busy server's day is swept hour by hour in different tasks.
    """
    runs = executions.filter("ended_ts > started_ts").dropDuplicates(["execution_id"])
    days = runs.select("server", "started_ts", "ended_ts", F.expr("explode(sequence(date(started_ts), date(ended_ts - INTERVAL '0.000001' SECOND)))").alias("day"))
    midnight, next_midnight = F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz")
    start = F.struct(F.greatest("started_ts", midnight).alias("at"), F.lit(1).alias("change"), F.lit(1).alias("runs"))
    end = F.struct(F.col("ended_ts").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("runs"))
    events = days.select(*DAY, F.explode(F.when(F.col("ended_ts") < next_midnight, F.array(start, end)).otherwise(F.array(start))).alias("e"))
    moments = events.groupBy(*DAY, F.col("e.at").alias("at")).agg(F.sum("e.change").alias("change"), F.sum("e.runs").alias("runs"))
    moments = moments.withColumn("hour", F.hour("at"))

    hours = moments.groupBy(*HOUR).agg(F.sum("change").alias("net"), F.min("at").alias("first"))
    by_hour = Window.partitionBy(*DAY).orderBy("hour")
    hours = hours.select(
        *HOUR, F.coalesce(F.sum("net").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.coalesce(F.lead("first").over(by_hour), next_midnight).alias("next"),
    )
    by_moment = Window.partitionBy(*HOUR).orderBy("at")
    spans = moments.join(hours, HOUR).select(
        *DAY, "runs", "at", (F.col("before") + F.sum("change").over(by_moment)).alias("running"), F.coalesce(F.lead("at").over(by_moment), "next").alias("until")
    )
    levels = spans.groupBy(*DAY, "running").agg(F.sum("runs").alias("runs"), F.sum(_seconds("at", "until")).alias("seconds"))
    total = lambda kept: F.coalesce(F.sum(F.when(kept, F.col("seconds"))), F.lit(0)).cast("double")
    return levels.join(limits, "server", "left").groupBy(*DAY, "max_jobs").agg(
        F.sum("runs").alias("runs"), F.max("running").alias("peak"), total(F.col("running") > 0).alias("busy_seconds"),
        total(F.col("running") > F.col("max_jobs")).alias("over"),
    ).select(*DAY, "runs", "peak", "busy_seconds", "max_jobs", F.when(F.col("max_jobs").isNotNull(), F.col("over")).alias("over_seconds"))
