"""File landings: one row per capture of one artifact file.

A landing table has ``path, modified_ts, captured_ts, length, content``.
Rows equal in ``(captured_ts, path)`` are copies of one capture.  The
content of a path is that of its latest capture.  Files are classified by
kind, named from their path, and checked for well-formed XML from the first
character to the last, so bad files are listed with a reason while the rest load.
"""

from __future__ import annotations

from xml.parsers import expat

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.functions.text import has_text
from jobscope.functions.versions import context_identity, job_identity, path_segment

JOB = "job"
CONTEXT = "context"
SCREENSHOT = "screenshot"
CONTEXT_PROPERTIES = "context_properties"
JOB_PROPERTIES = "job_properties"

#: Landing table of each artifact kind; property files split into two kinds.
LANDING_TABLES = {
    "job_items": JOB,
    "context_items": CONTEXT,
    "property_files": None,
    "screenshot_files": SCREENSHOT,
}

#: File-name suffix stripped from job-style names, per kind.
JOB_STYLE_SUFFIX = {JOB: ".item", JOB_PROPERTIES: ".properties", SCREENSHOT: ".screenshot"}

EMPTY = "empty"
MALFORMED = "malformed"
NO_JOB_NAME = "no_job_name"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def file_content() -> Column:
    """The content of a capture.  A byte order mark at the start of a file is not part of it."""
    return F.when(F.startswith("content", F.lit("\ufeff")), F.substr("content", F.lit(2))).otherwise(F.col("content"))


def latest_captures(landing: DataFrame) -> DataFrame:
    """One row per path with the content, length and modification time of its latest capture.

    ``captures`` counts capture rows (copies included) and ``last_captured_ts``
    is the latest capture time.  The aggregation sorts whole contents, so it suits
    few files; ``latest_status`` and ``with_content`` do the same for many.
    """
    return landing.groupBy("path").agg(
        F.count(F.lit(1)).alias("captures"),
        F.max("captured_ts").alias("last_captured_ts"),
        F.max_by(F.struct(file_content().alias("content"), "length", "modified_ts"), "captured_ts").alias("_latest"),
    ).select("path", "captures", "last_captured_ts", "_latest.content", "_latest.length", "_latest.modified_ts")


def latest_status(landing: DataFrame, kind: str | Column) -> DataFrame:
    """One row per path: kind, identity, reject reason, length and content digest of its latest capture.

    ``captures`` and ``last_captured_ts`` are those of ``latest_captures``;
    ``copies`` counts the rows of the latest capture.  Every capture is judged
    where it is read and only these short rows are grouped, so contents are
    neither sorted nor moved, however large the files of one task are.
    """
    rows = landing.withColumn("content", file_content())
    facts = F.struct(
        F.when(F.col("content").isNotNull(), F.col("length")).alias("length"),
        "modified_ts",
        F.md5("content").alias("content_md5"),
        content_fault(F.col("content")).alias("fault"),
    )
    each = rows.select("path", "captured_ts", facts.alias("_facts"))
    each = each.groupBy("path", "captured_ts").agg(F.count(F.lit(1)).alias("_n"), F.max("_facts").alias("_facts"))
    latest = each.groupBy("path").agg(
        F.sum("_n").alias("captures"),
        F.max("captured_ts").alias("last_captured_ts"),
        F.max_by(F.struct(F.col("_n").alias("copies"), "_facts"), "captured_ts").alias("_latest"),
    )
    files = latest.select("path", "captures", "last_captured_ts", "_latest.copies", "_latest._facts.*")
    files = with_identity(files.withColumn("kind", F.lit(kind) if isinstance(kind, str) else kind))
    fault = F.when(F.col("copies").isNull(), F.lit(EMPTY)).otherwise(F.col("fault"))
    return files.withColumn("reason", F.coalesce(fault, name_fault(F.col("kind"), F.col("name")))).drop("fault")


def with_content(files: DataFrame, landing: DataFrame, tasks: int | None = None) -> DataFrame:
    """``files`` (rows of ``latest_status``, any columns beside its path, capture time and copies) with their ``content``.

    Contents are dealt once to ``tasks`` tasks (by default as many as Spark sees fit) and stay there.  Each task looks its
    captures up in the short rows of ``files``, so contents are never sorted; only
    those of captures landed more than once are reduced to one.
    """
    key = ["path", "last_captured_ts"]
    captures = landing.select("path", F.col("captured_ts").alias("last_captured_ts"), file_content().alias("content"))
    captures = captures.repartition(*([tasks] if tasks else []), *key)
    once = files.filter("copies = 1").hint("shuffle_hash").join(captures, key)
    again = files.filter("copies > 1").hint("shuffle_hash").join(captures, key)
    again = again.groupBy(*files.columns).agg(F.max("content").alias("content"))
    return once.select(*files.columns, "content").unionByName(again).drop("last_captured_ts", "copies")


def property_kind(path: Column) -> Column:
    """'context_properties' when the third path segment is 'context', else 'job_properties'."""
    return F.when(F.coalesce(path_segment(path, 3) == "context", F.lit(False)), F.lit(CONTEXT_PROPERTIES)).otherwise(
        F.lit(JOB_PROPERTIES)
    )


def with_identity(files: DataFrame) -> DataFrame:
    """Add ``project, name, version`` from the file name, by kind.

    Job-style kinds (job, job_properties, screenshot) split
    ``<project>.<job>_<version><suffix>``; context-style kinds split
    ``<group>_<version>.<ext>`` and take the project from the path.
    """
    kind = F.col("kind")
    path = F.col("path")
    job_ids = {k: job_identity(path, s) for k, s in JOB_STYLE_SUFFIX.items()}
    ctx = context_identity(path)

    def pick(field: str, ctx_field: str) -> Column:
        expr = F.when(kind == JOB, job_ids[JOB][field])
        expr = expr.when(kind == JOB_PROPERTIES, job_ids[JOB_PROPERTIES][field])
        expr = expr.when(kind == SCREENSHOT, job_ids[SCREENSHOT][field])
        return expr.otherwise(ctx[ctx_field])

    return files.withColumns(
        {
            "project": pick("project", "project"),
            "name": pick("job", "name"),
            "version": pick("version", "version"),
        }
    )


def is_well_formed(content: str | bytes | None) -> bool:
    """True for one whole XML document: a single root, and only comments, instructions and white space around it.

    Every prefix but ``xml`` must be declared where it is used.
    """
    parser = expat.ParserCreate("utf-8", "")
    try:
        parser.Parse(content or b"", True)
    except expat.ExpatError:
        return False
    return True


@F.pandas_udf(T.BooleanType())
def well_formed(content: pd.Series) -> pd.Series:
    """``is_well_formed`` for a column of UTF-8 bytes.  Spark's own XML reader stops at the end of the first root element."""
    return content.map(is_well_formed)


def content_fault(content: Column) -> Column:
    """'empty' or 'malformed' for a content that cannot be loaded, else null."""
    return F.when(~has_text(content), F.lit(EMPTY)).when(~well_formed(content.cast("binary")), F.lit(MALFORMED))


def name_fault(kind: Column, name: Column) -> Column:
    """'no_job_name' for a job-style file without a name, else null."""
    return F.when(kind.isin(*JOB_STYLE_SUFFIX) & (name.isNull() | (name == "")), F.lit(NO_JOB_NAME))


def reject_reason(kind: Column, content: Column, name: Column) -> Column:
    """First reason that applies: 'empty', 'malformed', 'no_job_name'; null for loadable files."""
    return F.coalesce(content_fault(content), name_fault(kind, name))


def classify(latest: DataFrame, kind: str | Column) -> DataFrame:
    """Kind, identity and reject reason for the latest captures of one landing."""
    files = latest.withColumn("kind", F.lit(kind) if isinstance(kind, str) else kind)
    files = with_identity(files)
    return files.withColumn("reason", reject_reason(F.col("kind"), F.col("content"), F.col("name")))


def artifact_inventory(files: DataFrame) -> DataFrame:
    """One row per landed path: kind, identity, capture count, last capture time and its length."""
    return files.select(
        "path",
        "kind",
        "project",
        "name",
        "version",
        F.col("captures").cast("bigint").alias("captures"),
        "last_captured_ts",
        (F.when(F.col("content").isNotNull(), F.col("length")) if "content" in files.columns else F.col("length"))
        .cast("bigint")
        .alias("length"),
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """Paths that cannot be loaded, with the first reason that applies."""
    return files.filter(F.col("reason").isNotNull()).select("path", "kind", "reason")
