"""Sort keys for artifact versions and file-name identity expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC = "numeric"
LEXICAL = "lexical"


def version_key(version: Column, order: str = NUMERIC) -> Column:
    """An orderable key: the greatest key is the highest version.

    ``numeric``: '.'-separated parts compare as integers, part by part, and a
    longer sequence wins a tie of its prefix (0.10 > 0.9, 1.0 > 1); a version
    with any non-numeric part sorts below every numeric one, and such versions
    compare as text.  Equal numeric values (0.10 and 0.010) tie.
    ``lexical``: plain text order by Unicode code points.
    """
    if order == LEXICAL:
        return F.struct(version.alias("text"))
    if order != NUMERIC:
        raise ValueError(f"unknown version order: {order!r}")
    parts = F.split(version, r"\.", -1)
    numeric = F.coalesce(F.forall(parts, lambda p: p.rlike(r"^[0-9]+$")), F.lit(False))
    nums = F.transform(parts, lambda p: p.try_cast("decimal(38,0)"))
    return F.struct(
        numeric.alias("numeric"),
        F.when(numeric, nums).alias("parts"),
        F.when(~numeric, version).alias("text"),
    )


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def path_segment(path: Column, n: int) -> Column:
    """The n-th (1-based) '/'-separated segment of a path, null if absent."""
    return F.try_element_at(F.split(path, "/", -1), F.lit(n))


def job_identity(path: Column, suffix: str = ".item") -> dict[str, Column]:
    """project, job and version of a job-style file name ``<project>.<job>_<version><suffix>``.

    project is the text before the first '.', rest the text after it with
    every ``suffix`` removed; version follows the last '_' of rest (all of it
    without '_') and job precedes it ('' without '_').  Without any '.', rest,
    job and version are null.
    """
    name = file_name(path)
    has_dot = F.instr(name, ".") > 0
    project = F.substring_index(name, ".", 1)
    rest = F.when(has_dot, F.replace(F.substring(name, F.length(project) + 2, F.lit(1 << 30)), F.lit(suffix), F.lit("")))
    version = F.substring_index(rest, "_", -1)
    job = F.when(rest.isNull(), F.lit(None).cast("string")).when(
        F.instr(rest, "_") > 0, F.substring(rest, F.lit(1), F.length(rest) - F.length(version) - F.lit(1))
    ).otherwise(F.lit(""))
    return {"file_name": name, "project": project, "job": job, "version": version}


def context_identity(path: Column) -> dict[str, Column]:
    """project, name and version of a context-style file ``<group>_<version>.<ext>``.

    stem drops the last '.' and what follows; name precedes the last '_' of
    stem and version follows it, or name is stem and version is 'unknown'.
    project is the second segment of the path.
    """
    name = file_name(path)
    stem = F.when(F.instr(name, ".") > 0, F.regexp_extract(name, r"(?s)^(.*)\.[^.]*$", 1)).otherwise(name)
    has_us = F.instr(stem, "_") > 0
    version = F.when(has_us, F.substring_index(stem, "_", -1)).otherwise(F.lit("unknown"))
    group = F.when(has_us, F.substring(stem, F.lit(1), F.length(stem) - F.length(version) - 1)).otherwise(stem)
    return {"file_name": name, "project": path_segment(path, 2), "name": group, "version": version}
