"""CSV exports of raw tables for analysts, and the CSV reader for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Writer options: UTF-8 with a header, fields quoted when they hold separators,
#: quotes or newlines, doubled quotes inside, no trimming; empty strings unquoted.
CSV_WRITE = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
}
CSV_READ = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV part files under ``path`` (a new folder)."""
    df.write.mode("errorifexists").options(**CSV_WRITE).csv(path)
    return path


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with a declared schema; an empty field reads back as null."""
    return spark.read.options(**CSV_READ).schema(schema).csv(path)
