"""Keyed table maintenance as pure DataFrame functions.

Parquet tables cannot be updated in place, so each operation returns the next
state of a table; ``TableStore`` publishes a state as a new snapshot folder
and never overwrites a path that is being read.  Keys compare null-safely
where a key may hold a nullable value (grouping is null-safe by nature).
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER = "_order"


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def keep_last(rows: DataFrame, keys: Sequence[str], order: str = ORDER) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (later in document order wins).

    An aggregation with map-side combining; ``order`` is dropped.
    """
    keys = list(keys)
    others = [c for c in rows.columns if c not in keys and c != order]
    if not others:
        return rows.select(*keys).distinct()
    agg = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(
        *[c for c in rows.columns if c != order]
    )


def keep_first(rows: DataFrame, keys: Sequence[str], order: str = ORDER) -> DataFrame:
    """One row per key: the row with the smallest ``order``."""
    keys = list(keys)
    others = [c for c in rows.columns if c not in keys and c != order]
    if not others:
        return rows.select(*keys).distinct()
    agg = rows.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order)).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(
        *[c for c in rows.columns if c != order]
    )


def delete_by_keys(target: DataFrame, keys: DataFrame, cols: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Rows of ``target`` whose ``cols`` equal no row of ``keys`` (SQL ``DELETE ... WHERE (cols) IN keys``)."""
    k = keys.select(*cols).distinct()
    if null_safe:
        return target.join(k, _null_safe_on(target, k, cols), "left_anti")
    return target.join(k, list(cols), "left_anti").select(*target.columns)


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    order: str = ORDER,
    update_cols: Sequence[str] | None = None,
    dedupe_source: bool = True,
) -> DataFrame:
    """``INSERT ... ON DUPLICATE KEY UPDATE``: the next state of ``target``.

    New keys are inserted; for a key already present, ``update_cols`` (all
    non-key columns by default) take the value of the last source row, NULL
    included, and the other columns keep their first value.  ``source`` must
    carry ``order``; rows later in that order win.  With
    ``dedupe_source=False`` every distinct source row is kept and only stored
    rows with a source key are replaced.
    """
    keys = list(keys)
    cols = [c for c in source.columns if c != order]
    if not dedupe_source:
        fresh = source.select(*cols).distinct()
        if target is None:
            return fresh
        kept = target.join(fresh.select(*keys).distinct(), _null_safe_on(target, fresh.select(*keys).distinct(), keys), "left_anti")
        return kept.select(*cols).unionByName(fresh)
    if target is None:
        return keep_last(source, keys, order)
    update = [c for c in (update_cols if update_cols is not None else cols) if c not in keys]
    kept_cols = [c for c in cols if c not in keys and c not in update]
    seq = F.struct(F.col("_src"), F.col(order))
    stored = target.select(*cols).withColumn("_src", F.lit(0)).withColumn(order, F.lit(None).cast(source.schema[order].dataType))
    both = stored.unionByName(source.select(*cols, order).withColumn("_src", F.lit(1)))
    aggs = [F.max_by(F.struct(*update), seq).alias("_u")] if update else []
    if kept_cols:
        aggs.append(F.min_by(F.struct(*kept_cols), seq).alias("_k"))
    if not aggs:
        return both.select(*keys).distinct()
    merged = both.groupBy(*keys).agg(*aggs)
    out = [F.col(c) for c in keys] + [F.col(f"_u.{c}").alias(c) for c in update] + [F.col(f"_k.{c}").alias(c) for c in kept_cols]
    return merged.select(*out).select(*cols)


def insert_ignore(target: DataFrame | None, source: DataFrame, keys: Sequence[str], order: str = ORDER) -> DataFrame:
    """``INSERT IGNORE``: a stored row, or else the first source row, wins for each key."""
    keys = list(keys)
    first = keep_first(source, keys, order)
    if target is None:
        return first
    fresh = first.join(target.select(*keys).distinct(), _null_safe_on(first, target.select(*keys).distinct(), keys), "left_anti")
    return target.select(*first.columns).unionByName(fresh)


def purge_orphans(
    table: DataFrame,
    catalog: DataFrame,
    cols: Sequence[str] = ("project", "job"),
    catalog_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the rows of ``table`` whose ``cols`` equal those of some catalog row.

    Catalog rows with a null key match nothing and never empty the result.
    """
    cols = list(cols)
    catalog_cols = list(catalog_cols or cols)
    listed = catalog.select(*[F.col(c).alias(t) for c, t in zip(catalog_cols, cols)]).dropna().distinct()
    return table.join(listed, cols, "left_semi")


def split_invalid_rows(rows: DataFrame, required: Sequence[str], reason: str = "missing_key") -> tuple[DataFrame, DataFrame]:
    """(good, bad): rows with a null in a ``required`` column go to ``bad`` with a ``reason``."""
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    good = rows.filter(~missing)
    bad = rows.filter(missing).withColumn("reason", F.lit(reason))
    return good, bad


class TableStore:
    """Parquet tables under one root folder; each write publishes a new snapshot folder.

    ``read(name)`` returns the latest published snapshot.  A write first
    completes a new snapshot folder, then adds a new pointer naming it; nothing
    is overwritten or deleted, so a stop mid-write leaves the previous
    snapshot current and a rerun converges to the same table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._current: dict[str, str] = {}

    def path(self, name: str) -> str | None:
        if name in self._current:
            return self._current[name]
        try:
            latest = self.spark.read.text(f"{self.root}/{name}/pointer-*").agg(F.max("value")).first()[0]
        except AnalysisException:
            return None
        if latest is None:
            return None
        self._current[name] = latest.split("\t", 1)[1]
        return self._current[name]

    def read(self, name: str) -> DataFrame | None:
        p = self.path(name)
        return None if p is None else self.spark.read.parquet(p)

    def together(self) -> TableGroup:
        """A store whose writes all become current at once, when it is committed."""
        return TableGroup(self.spark, self.root)

    def write(self, name: str, df: DataFrame, mode: str = "replace") -> DataFrame:
        """Publish ``df`` as the new state of ``name`` ('replace') or add it to the current state ('append')."""
        stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        snap = f"{self.root}/{name}/snapshot-{stamp}"
        if mode == "append" and self.path(name) is not None:
            prev = self.read(name)
            df = prev.unionByName(df.select(*prev.columns))
        df.write.mode("errorifexists").parquet(snap)
        pointer = self.spark.createDataFrame([(f"{stamp}\t{snap}",)], "p string").coalesce(1)
        pointer.write.mode("errorifexists").text(f"{self.root}/{name}/pointer-{stamp}")
        self._current[name] = snap
        return self.spark.read.parquet(snap)


class TableGroup(TableStore):
    """Tables that are published together: readers see all tables of one commit, or all of the one before.

    ``write`` completes a table's files without making them current.  ``commit``
    then adds one record that names the files of every table, those that this run
    did not write included.  A run stopped before its commit changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._current = self._committed()
        self._written: dict[str, str] = {}

    def _committed(self) -> dict[str, str]:
        """The table files that the last commit names."""
        try:
            records = self.spark.read.text(f"{self.root}/commit-*").select(F.from_json("value", "stamp string, tables map<string,string>").alias("r"))
            last = records.agg(F.max_by("r.tables", "r.stamp")).first()[0]
        except AnalysisException:
            return {}
        return last or {}

    def path(self, name: str) -> str | None:
        return self._current.get(name)

    def write(self, name: str, df: DataFrame, mode: str = "replace") -> DataFrame:
        """Complete the files of ``name``; its former state stays current until ``commit``."""
        if mode != "replace":
            raise ValueError("tables of a group are written whole")
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def written(self, name: str) -> DataFrame:
        """A table of this run that is not committed yet."""
        return self.spark.read.parquet(self._written[name])

    def commit(self) -> None:
        """Make everything written so far current, in one record."""
        stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        tables = {**self._current, **self._written}
        record = json.dumps({"stamp": stamp, "tables": tables})
        self.spark.createDataFrame([(record,)], "value string").coalesce(1).write.mode("errorifexists").text(f"{self.root}/commit-{stamp}")
        self._current, self._written = tables, {}
