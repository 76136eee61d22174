"""Cells of CSV exports held as text: server properties and scheduler triggers.

Each file's first record names the columns; the separator is ';' when the
header line holds one, else ','.  Quoted fields may hold separators,
newlines and doubled quotes.  Records and fields are matched from left to
right with possessive expressions, which never turn back, so time is linear in
the file and the whole parse stays in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One record: quoted parts, which run to the end of the text if never closed, and anything but line ends.
_RECORD = r'(?:[^"\r\n]++|"[^"]*+(?:"|\z)|\r(?!\n))++'


def _fields(record: Column, sep: Column) -> Column:
    """The fields of a record as written; each is matched up to the separator behind it."""
    pattern = F.concat(F.lit('((?:[^"'), sep, F.lit(']++|"[^"]*+(?:"|\\z))*+)'), sep)
    return F.regexp_extract_all(F.concat(record, sep), pattern, F.lit(1))


def _unquote(field: Column) -> Column:
    """Field text without enclosing quotes ("" inside is one quote); an empty unquoted field is null."""
    quoted = field.rlike(r'(?s)^".*"$') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).when(field == "", F.lit(None).cast("string")).otherwise(field)


def csv_cells(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """One row per data record and header column: path, record_no, column_name, value (all text)."""
    records = F.regexp_extract_all(F.col(content), F.lit(_RECORD), F.lit(0))
    f = files.select(F.col(path).alias("path"), records.alias("_records")).filter(F.size("_records") > 1)
    header = F.get(F.col("_records"), 0)
    sep = F.when(header.contains(";"), F.lit(";")).otherwise(F.lit(","))
    f = f.withColumn("_sep", sep)
    f = f.withColumn("_header", _fields(header, F.col("_sep")))
    r = f.select("path", "_sep", "_header", F.posexplode(F.slice("_records", 2, F.size("_records") - 1)).alias("_pr", "_rec"))
    r = r.withColumn("_fields", _fields(F.col("_rec"), F.col("_sep")))
    c = r.select("path", "_pr", "_fields", F.posexplode("_header").alias("_pc", "_h"))
    return c.select(
        "path",
        (F.col("_pr") + 1).cast("int").alias("record_no"),
        _unquote(F.col("_h")).alias("column_name"),
        _unquote(F.get(F.col("_fields"), F.col("_pc"))).alias("value"),
    )
