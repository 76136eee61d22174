"""The current snapshot of the audited corpus: latest artifact versions, parsed once.

A snapshot reads the landing tables of one folder, keeps the latest capture
of each file, rejects files that cannot be loaded, keeps the highest version
of each job (context group, documentation, screenshot set) and parses the
kept job files once.  Parsed documents are spread over the cluster by path
and checkpointed, so every raw-table loader reads them without re-parsing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions.versions import NUMERIC
from jobscope.operators.raw_tables import mapper_documents
from jobscope.operators.versions import latest_version
from jobscope.schemas import DEFAULT_TREE_DEPTH
from jobscope.session import cache, content_tasks, materialize
from jobscope.sources import landings
from jobscope.sources.xml_documents import (
    parse_context_documents,
    parse_job_documents,
    parse_property_documents,
    parse_screenshot_documents,
)

#: Up to so many files are picked from a landing before its contents are dealt out.  For more, Spark would sort the contents.
FEW_FILES = 10_000


def last_load_date(load_dates: DataFrame) -> DataFrame:
    """One row: ``run_ts``, the latest non-null execution date, whatever the status."""
    return load_dates.agg(F.max("lastexecutiondate").cast("timestamp_ntz").alias("run_ts"))


def timestamp_literal(value: dt.datetime | None) -> Column:
    """A zone-less timestamp literal (null for None)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


class Snapshot:
    """Latest artifacts of one landing folder, parsed once per Spark application."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        run_ts: dt.datetime | None = None,
        version_order: str = NUMERIC,
        tree_depth: int = DEFAULT_TREE_DEPTH,
        partitions: int | None = None,
        tables: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._run_ts = run_ts
        self.version_order = version_order
        self.tree_depth = tree_depth
        self.partitions = partitions
        self.overrides = dict(tables or {})
        self._shared: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return landings.read_table(self.spark, self.data_dir, name)

    def shared(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A derived table that several analyses read: built once, kept in memory and on disk."""
        if name not in self._shared:
            self._shared[name] = cache(build())
        return self._shared[name]

    @cached_property
    def run_ts_value(self) -> dt.datetime | None:
        """The run stamp: the given one, else the latest recorded execution date."""
        if self._run_ts is not None:
            return self._run_ts
        return last_load_date(self.table("load_dates")).first()["run_ts"]

    @property
    def run_ts(self) -> Column:
        return timestamp_literal(self.run_ts_value)

    # -- files -------------------------------------------------------------

    def file_status(self, table: str) -> DataFrame:
        """Classified latest captures of one landing table, without content; computed once."""
        kind = landings.LANDING_TABLES[table]
        kind_col = landings.property_kind(F.col("path")) if kind is None else kind
        return self.shared(f"files:{table}", lambda: landings.latest_status(self.table(table), kind_col))

    def _with_content(self, files: DataFrame, table: str) -> DataFrame:
        """``files`` (with their path) and the content of each, spread evenly over tasks of limited size."""
        status = self.file_status(table)
        tasks = self.partitions
        if tasks is None:
            size = status.filter(F.col("reason").isNull()).agg(F.sum("length")).first()[0] or 0
            tasks = content_tasks(self.spark, size)
        captures = files.join(status.select("path", "last_captured_ts", "copies"), "path")
        return landings.with_content(captures, self.table(table), tasks).select(*files.columns, "content")

    def selection(self, paths: DataFrame, tables: Iterable[str]) -> Snapshot:
        """The snapshot of those files of ``tables`` whose ``path`` is in ``paths``.  They are not checked again."""
        paths = paths.select("path")
        landed = {}
        if paths.count() <= FEW_FILES:
            landed = {t: self.table(t).join(paths, "path", "left_semi") for t in tables}
        part = Snapshot(self.spark, self.data_dir, run_ts=self.run_ts_value, version_order=self.version_order, tables={**self.overrides, **landed})
        for t in tables:
            part._shared[f"files:{t}"] = cache(self.file_status(t).join(paths, "path", "left_semi"))
        return part

    @cached_property
    def files(self) -> DataFrame:
        """Every landed artifact file once (all four landings)."""
        parts = [self.file_status(t) for t in landings.LANDING_TABLES]
        return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])

    def _latest(self, files: DataFrame, order: str | None = None) -> DataFrame:
        good = files.filter(F.col("reason").isNull())
        return latest_version(good, ["project", "name"], order=order or self.version_order)

    def latest_job_versions(self, order: str | None = None) -> DataFrame:
        """project, job, version, path, versions: the highest loadable version of each job."""
        order = order or self.version_order

        def build() -> DataFrame:
            latest = self._latest(self.file_status("job_items"), order)
            return latest.select("project", F.col("name").alias("job"), "version", "path", "versions")

        return self.shared(f"latest_jobs:{order}", build)

    def loaded_files(self) -> DataFrame:
        """``latest_job_versions`` with a digest of each file's content, to tell later whether a file changed."""
        digests = self.file_status("job_items").select("path", "content_md5")
        return self.latest_job_versions().join(digests, "path").select("project", "job", "version", "path", "versions", "content_md5")

    # -- parsed job documents ------------------------------------------------

    @cached_property
    def jobs(self) -> DataFrame:
        """One parsed document per latest job version: project, job, version, path, doc.

        Spread by path for the parse, then checkpointed.  A file whose
        mapper trees are deeper than the unrolled schema triggers a parse of
        the corpus with a deeper schema, so no tree node is ever dropped.
        """
        return self._parsed(self.latest_job_versions())

    def mappers(self, component_type: str) -> DataFrame:
        """``jobs`` reduced to their mappers of one type; all tables of these mappers are built from it."""
        return self.shared(f"mappers:{component_type}", lambda: mapper_documents(self.jobs, component_type))

    @cached_property
    def all_jobs(self) -> DataFrame:
        """One parsed document per loadable job file, older versions included: project, job, version, path, doc."""
        files = self.file_status("job_items").filter(F.col("reason").isNull())
        return self._parsed(files.select("project", F.col("name").alias("job"), "version", "path"))

    def _parsed(self, files: DataFrame) -> DataFrame:
        picked = self._with_content(files.select("project", "job", "version", "path"), "job_items")
        depth = self.tree_depth
        while True:
            docs = materialize(parse_job_documents(picked, depth=depth).drop("content"))
            if docs.filter("tree_overflow").limit(1).count() == 0:
                return docs.drop("tree_overflow")
            depth *= 2

    # -- other artifacts -----------------------------------------------------

    def _latest_parsed(self, table: str, kinds: tuple[str, ...] | None = None) -> DataFrame:
        """Latest loadable file per (project, name) of one landing, with its content."""
        files = self.file_status(table)
        if kinds:
            files = files.filter(F.col("kind").isin(*kinds))
        latest = self._latest(files).select("path", "project", "name", "version", "versions")
        return self._with_content(latest, table)

    @cached_property
    def contexts(self) -> DataFrame:
        """Latest file of each (project, context group) with ``environments``."""
        files = self._latest_parsed("context_items")
        return parse_context_documents(files).select(
            "project", F.col("name").alias("context_group"), "version", "path", "environments"
        )

    def properties(self, kind: str) -> DataFrame:
        """Latest documentation file per (project, name) of one kind, with ``properties``."""
        files = self._latest_parsed("property_files", (kind,))
        return parse_property_documents(files).select("project", "name", "version", "path", "properties")

    @cached_property
    def screenshot_sets(self) -> DataFrame:
        """Latest screenshot file per (project, job), with ``images``."""
        files = self._latest_parsed("screenshot_files")
        return parse_screenshot_documents(files).select("project", F.col("name").alias("job"), "version", "path", "images")


_SNAPSHOTS: dict[tuple, tuple[tuple, Snapshot]] = {}


def landed_state(spark: SparkSession, data_dir: str) -> tuple:
    """Changes when a table file of ``data_dir`` is added, removed or written again.  Lists files without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(data_dir)
    mark = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return tuple(files.agg(F.count("*"), F.sum(mark)).first())


def snapshot(spark: SparkSession, data_dir: str, **options) -> Snapshot:
    """The snapshot of ``data_dir``, parsed once per Spark application and anew when its table files change."""
    if "tables" in options:
        return Snapshot(spark, data_dir, **options)
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), tuple(sorted(options.items())))
    state = landed_state(spark, data_dir)
    if key not in _SNAPSHOTS or _SNAPSHOTS[key][0] != state:
        _SNAPSHOTS[key] = state, Snapshot(spark, data_dir, **options)
    return _SNAPSHOTS[key][1]
