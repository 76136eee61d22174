"""Replace context variables in component parameters by their values in each environment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.text import WORD_CLASS

#: A whole reference to a context variable; its group is the variable's name.
REFERENCE = rf"(?<![{WORD_CLASS}.])context\.([{WORD_CLASS}]+)"


def resolve_parameters(params: DataFrame, contexts: DataFrame) -> DataFrame:
    """``params`` once per environment of their job, with context variables replaced.

    ``contexts`` has one row per (project, job, environment, name) with its value.
    Each value is cut at its references once and put together again, so inserted
    text is neither searched nor read as a pattern.  References to variables that
    the environment lacks, or whose value is null, stay as written and are counted
    in ``unresolved``.  A job without environments gives a null environment.
    """
    entries = F.collect_list(F.when(F.col("name").isNotNull() & F.col("value").isNotNull(), F.struct("name", "value")))
    known = contexts.groupBy("project", "job", "environment").agg(F.map_from_entries(entries).alias("values"))
    rows = params.select("project", "job", "component", "component_type", "name", "value").join(known, ["project", "job"], "left")
    names = F.regexp_extract_all("value", F.lit(REFERENCE), F.lit(1))
    rows = rows.withColumn("names", names).withColumn("pieces", F.split("value", REFERENCE, -1))
    found = F.transform("names", lambda n: F.struct(n.alias("name"), F.try_element_at("values", n).alias("value")))
    rows = rows.withColumn("found", found)
    texts = F.zip_with("found", F.slice("pieces", F.lit(2), F.size("found")), lambda f, piece: F.concat(F.coalesce(f["value"], F.concat(F.lit("context."), f["name"])), piece))
    left = F.size(F.filter("found", lambda f: f["value"].isNull()))
    return rows.select(
        "project", "job", "component", "component_type", "name", "environment",
        F.concat(F.get("pieces", F.lit(0)), F.array_join(texts, "")).alias("resolved"),
        F.when(F.col("value").isNull(), 0).otherwise(left).alias("unresolved"),
    )
