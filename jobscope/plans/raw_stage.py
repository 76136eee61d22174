"""The whole raw stage: latest artifacts flattened into every raw table, for one run stamp.

Order of one load, per table: delete stored rows of jobs reported changed
(tables that require it), purge stored rows of jobs absent from the catalog,
write the fresh rows with the table's key rule, then delete rows of
components deactivated in this run, and fully reload the derived filter
tables.  Tables are published through ``TableStore``, so a load stopped
midway leaves the previous tables current and a rerun converges.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators import artifacts as A
from jobscope.operators import raw_tables as R
from jobscope.operators.raw_tables import RAW_TABLES, finalize
from jobscope.operators.tables import TableStore, delete_by_keys, keep_last, purge_orphans
from jobscope.plans.snapshot import Snapshot

#: Component-level tables from which components deactivated in a run are deleted.
COMPONENT_LEVEL = (
    "components",
    "component_schemas",
    "map_variables",
    "xml_map_variables",
    "map_outputs",
    "map_inputs",
    "xml_map_inputs",
    "xml_map_outputs",
    "table_parameter_cells",
    "joblet_uses",
)
#: Tables whose stored rows of deactivated components are removed whatever their run.
PARAMETER_LEVEL = ("component_parameters", "child_job_calls")


def job_table_builders(s: Snapshot, jobs: DataFrame | None = None) -> dict[str, Callable[[], DataFrame]]:
    """Fresh rows of every raw table built from job documents (all latest ones by default)."""
    flat, xml = (s.mappers(t) if jobs is None else jobs for t in (R.FLAT_MAPPER, R.XML_MAPPER))
    jobs = s.jobs if jobs is None else jobs
    ts = s.run_ts
    return {
        "component_parameters": lambda: R.component_parameters(jobs, ts),
        "components": lambda: R.components(jobs, ts),
        "job_parameters": lambda: R.job_parameters(jobs, ts),
        "job_parameter_values": lambda: R.job_parameter_values(jobs, ts),
        "component_schemas": lambda: R.component_schemas(jobs, ts),
        "map_variables": lambda: R.map_variables(flat, ts),
        "xml_map_variables": lambda: R.xml_map_variables(xml, ts),
        "map_outputs": lambda: R.map_outputs(flat, ts),
        "map_inputs": lambda: R.map_inputs(flat, ts),
        "xml_map_inputs": lambda: R.xml_map_inputs(xml, ts),
        "xml_map_outputs": lambda: R.xml_map_outputs(xml, ts),
        "connections": lambda: R.connections(jobs, ts),
        "job_routines": lambda: R.job_routines(jobs, ts),
        "table_parameter_cells": lambda: R.table_parameter_cells(jobs, ts),
        "subjobs": lambda: R.subjobs(jobs, ts),
    }


def artifact_table_builders(s: Snapshot) -> dict[str, Callable[[], DataFrame]]:
    """Fresh rows of the job-keyed raw tables built from documentation and screenshot files."""
    return {
        "screenshots": lambda: A.screenshots(s.screenshot_sets, s.run_ts),
        "job_docs": lambda: A.job_docs(s.properties("job_properties")),
    }


def derived_tables(out: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Fresh rows of the tables derived from other raw tables."""
    params = out["component_parameters"]
    return {
        "job_runtime_settings": R.job_runtime_settings(out["job_parameters"]),
        "library_imports": R.library_imports(params),
        "child_job_calls": R.child_job_calls(params),
        "joblet_uses": R.joblet_uses(params),
        "data_access_parameters": R.data_access_parameters(params),
        "business_columns": R.business_columns(out["component_schemas"]),
    }


def run_concurrently(tasks: dict[str, Callable[[], object]], parallelism: int) -> dict[str, object]:
    """Run independent table writes as concurrent Spark jobs; each is one small job on its own."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def load_raw_tables(s: Snapshot, store: TableStore, parallelism: int = 4) -> dict[str, DataFrame]:
    """Run one load of every raw table into ``store``; returns the published tables.

    Tables that do not depend on each other are written as concurrent Spark
    jobs, so many small writes share the cluster instead of queueing.
    """
    catalog = s.table("job_catalog")
    changed = s.table("job_changes").filter(F.col("tool_version").isNotNull()).select("project", "job").distinct()
    inactive = R.inactive_components(s.jobs)
    out: dict[str, DataFrame] = {}

    def publish(name: str, fresh: DataFrame) -> DataFrame:
        spec = RAW_TABLES[name]
        state = finalize(spec, fresh, stored=store.read(name), catalog=catalog, changed=changed)
        if name in COMPONENT_LEVEL or name in PARAMETER_LEVEL:
            state = delete_by_keys(state, inactive, ["project", "job", "component"])
        out[name] = store.write(name, state)
        return out[name]

    builders = {**job_table_builders(s), **artifact_table_builders(s)}
    run_concurrently({name: (lambda n=name, b=build: publish(n, b())) for name, build in builders.items()}, parallelism)
    derived = derived_tables(out)
    run_concurrently({name: (lambda n=name, f=fresh: publish(n, f)) for name, fresh in derived.items()}, parallelism)

    groups = s.table("context_group_catalog").select("project", F.col("context_group").alias("job"))
    ctx = keep_last(A.context_variables(s.contexts, s.run_ts), ["project", "job", "environment", "name"])
    stored_ctx = store.read("context_variables")
    if stored_ctx is not None:
        stored_ctx = purge_orphans(stored_ctx, groups)
        keys = ["project", "job", "environment", "name"]
        ctx = delete_by_keys(stored_ctx, ctx, keys, null_safe=True).unionByName(ctx)
    out["context_variables"] = store.write("context_variables", ctx)
    details = A.context_group_details(s.contexts, s.run_ts)
    stored_details = store.read("context_group_details")
    if stored_details is not None:
        details = delete_by_keys(stored_details, details, ["project", "context_group", "name"], null_safe=True).unionByName(details)
    out["context_group_details"] = store.write("context_group_details", details)
    out["context_group_docs"] = store.write("context_group_docs", A.context_group_docs(s.properties("context_properties")))
    out["loaded_files"] = store.write("loaded_files", s.loaded_files())
    return out


def run_summary(spark: SparkSession, store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per published table: its name, snapshot path and row count."""
    rows = [(name, store.path(name), df.count()) for name, df in sorted(tables.items())]
    return spark.createDataFrame(rows, "table string, path string, rows bigint")
