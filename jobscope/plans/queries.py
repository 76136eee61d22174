"""Audit queries over one landing folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the landing tables (``job_items``, ``context_items``,
``property_files``, ``screenshot_files``, ``config_csv_files``) and the
catalog, change and run logs (``job_catalog``, ``job_changes``,
``task_executions``, ``load_dates``, ``context_group_catalog``), one Parquet
file each.  Raw tables are the state after one load into empty tables,
stamped with the run stamp of ``load_dates``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions.versions import LEXICAL, context_identity, job_identity
from jobscope.operators import lineage as L
from jobscope.operators import raw_tables as R
from jobscope.operators.capacity import server_limits, server_load
from jobscope.operators.history import neighbouring_versions, run_outcomes, version_changes
from jobscope.operators.raw_tables import RAW_TABLES, finalize
from jobscope.operators.resolution import resolve_parameters
from jobscope.operators.tables import TableStore, delete_by_keys, keep_last
from jobscope.plans.raw_stage import load_raw_tables, run_summary
from jobscope.session import work_dir
from jobscope.sources.exports import export_csv, read_csv_export
from jobscope.streaming.failures import track_failures
from jobscope.plans.snapshot import Snapshot, last_load_date as _last_load_date, snapshot
from jobscope.sources import landings
from jobscope.sources.csv_cells import csv_cells


def _snap(spark: SparkSession, data_dir: str) -> Snapshot:
    return snapshot(spark, data_dir)


def _final(name: str, fresh: DataFrame) -> DataFrame:
    return finalize(RAW_TABLES[name], fresh)


# -- files and versions ------------------------------------------------------


def artifact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return landings.artifact_inventory(_snap(spark, data_dir).files)


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landings.rejected_files(_snap(spark, data_dir).files)


def job_file_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _snap(spark, data_dir)
    paths = s.table("job_items").select("path").distinct()
    ids = job_identity(F.col("path"), ".item")
    return paths.select("path", ids["file_name"].alias("file_name"), ids["project"].alias("project"),
                        ids["job"].alias("job"), ids["version"].alias("version"))


def context_file_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _snap(spark, data_dir)
    paths = s.table("context_items").select("path").distinct()
    ids = context_identity(F.col("path"))
    return paths.select("path", ids["file_name"].alias("file_name"), ids["project"].alias("project"),
                        ids["name"].alias("context_group"), ids["version"].alias("version"))


def latest_job_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _snap(spark, data_dir).latest_job_versions()


def latest_job_versions_lexical(spark: SparkSession, data_dir: str) -> DataFrame:
    return _snap(spark, data_dir).latest_job_versions(order=LEXICAL)


def parse_job_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested document per loadable job file (contexts, parameters, nodes, connections, subjobs)."""
    return _snap(spark, data_dir).all_jobs


def last_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _last_load_date(_snap(spark, data_dir).table("load_dates"))


def config_csv_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_cells(_snap(spark, data_dir).table("config_csv_files"))


# -- raw tables from job documents -----------------------------------------------


def active_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.active_components(_snap(spark, data_dir).jobs)


def invalid_parameter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.invalid_parameter_rows(_snap(spark, data_dir).jobs)


def component_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _snap(spark, data_dir)
    return s.shared("component_parameters", lambda: _final("component_parameters", R.component_parameters(s.jobs, s.run_ts)))


def components(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _snap(spark, data_dir)
    return _final("components", R.components(s.jobs, s.run_ts))


def job_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _snap(spark, data_dir)
    return s.shared("job_parameters", lambda: _final("job_parameters", R.job_parameters(s.jobs, s.run_ts)))


def job_parameter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _snap(spark, data_dir)
    return _final("job_parameter_values", R.job_parameter_values(s.jobs, s.run_ts))


def component_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _snap(spark, data_dir)
    return s.shared("component_schemas", lambda: _final("component_schemas", R.component_schemas(s.jobs, s.run_ts)))


def map_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _snap(spark, data_dir)
    return s.shared("map_variables", lambda: _final("map_variables", R.map_variables(s.mappers(R.FLAT_MAPPER), s.run_ts)))


def xml_map_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _snap(spark, data_dir)
    return s.shared("xml_map_variables", lambda: _final("xml_map_variables", R.xml_map_variables(s.mappers(R.XML_MAPPER), s.run_ts)))


def map_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _snap(spark, data_dir)
    return s.shared("map_outputs", lambda: _final("map_outputs", R.map_outputs(s.mappers(R.FLAT_MAPPER), s.run_ts)))


def map_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _snap(spark, data_dir)
    return s.shared("map_inputs", lambda: _final("map_inputs", R.map_inputs(s.mappers(R.FLAT_MAPPER), s.run_ts)))


def xml_map_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _snap(spark, data_dir)
    return s.shared("xml_map_inputs", lambda: _final("xml_map_inputs", R.xml_map_inputs(s.mappers(R.XML_MAPPER), s.run_ts)))


def xml_map_inputs_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _snap(spark, data_dir)
    return keep_last(R.xml_map_inputs_nested(s.mappers(R.XML_MAPPER)), ["project", "job", "component", "flow", "xpath"])


def xml_map_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _snap(spark, data_dir)
    return s.shared("xml_map_outputs", lambda: _final("xml_map_outputs", R.xml_map_outputs(s.mappers(R.XML_MAPPER), s.run_ts)))


def connections(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _snap(spark, data_dir)
    return s.shared("connections", lambda: _final("connections", R.connections(s.jobs, s.run_ts)))


def job_runtime_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _final("job_runtime_settings", R.job_runtime_settings(job_parameters(spark, data_dir)))


def job_routines(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _snap(spark, data_dir)
    return _final("job_routines", R.job_routines(s.jobs, s.run_ts))


def library_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _final("library_imports", R.library_imports(component_parameters(spark, data_dir)))


def table_parameter_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _snap(spark, data_dir)
    return s.shared("table_parameter_cells", lambda: _final("table_parameter_cells", R.table_parameter_cells(s.jobs, s.run_ts)))


def child_job_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return _final("child_job_calls", R.child_job_calls(component_parameters(spark, data_dir)))


def joblet_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _final("joblet_uses", R.joblet_uses(component_parameters(spark, data_dir)))


def subjobs(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _snap(spark, data_dir)
    return _final("subjobs", R.subjobs(s.jobs, s.run_ts))


def job_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_last(R.job_contexts(_snap(spark, data_dir).jobs), ["project", "job", "environment", "name"])


def mapper_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.mapper_links(_snap(spark, data_dir).jobs)


# -- raw tables from other artifacts ------------------------------------------------


# -- filters and derived tables --------------------------------------------------------


def data_access_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.data_access_parameters(component_parameters(spark, data_dir))


def business_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.business_columns(component_schemas(spark, data_dir))


def inactive_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.inactive_components(_snap(spark, data_dir).jobs)


def inactive_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.inactive_connections(connections(spark, data_dir))


def changed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct change rows with a tool version: the jobs whose stored rows must be refreshed."""
    return (
        _snap(spark, data_dir)
        .table("job_changes")
        .filter(F.col("tool_version").isNotNull())
        .select("project", "job", "path", "version", "tool_version")
        .distinct()
    )


def context_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return _snap(spark, data_dir).table("context_group_catalog").select("project", "context_group", "version", "tool_version", "path")


def orphan_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest loaded jobs that no catalog row lists (exact match; null catalog keys match nothing)."""
    s = _snap(spark, data_dir)
    loaded = s.latest_job_versions().select("project", "job")
    listed = s.table("job_catalog").select("project", "job").dropna()
    return loaded.join(listed, ["project", "job"], "left_anti")


def purge_inactive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component table built over all nodes, minus components deactivated in this run."""
    s = _snap(spark, data_dir)
    every = keep_last(R.components(s.jobs, s.run_ts, include_inactive=True), RAW_TABLES["components"].keys)
    return delete_by_keys(every, R.inactive_components(s.jobs), ["project", "job", "component"])


def drop_inactive_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component parameters over all nodes, minus every row of a deactivated component."""
    s = _snap(spark, data_dir)
    every = keep_last(R.component_parameters(s.jobs, s.run_ts, include_inactive=True), RAW_TABLES["component_parameters"].keys)
    return delete_by_keys(every, R.inactive_components(s.jobs), ["project", "job", "component"])


def invalidate_changed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored child-job calls minus the rows of jobs reported changed (deleted before reloading)."""
    kept = delete_by_keys(child_job_calls(spark, data_dir), changed_jobs(spark, data_dir), ["project", "job"])
    return kept.select("project", "job", "component", "name", "component_type", "field", "show", "value", "run_ts")


def aggregate_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _snap(spark, data_dir)
    return R.aggregate_specs(R.table_parameter_cells(s.jobs, s.run_ts))


def context_usages(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.context_usages(
        component_parameters(spark, data_dir),
        map_inputs(spark, data_dir),
        map_variables(spark, data_dir),
        map_outputs(spark, data_dir),
        table_parameter_cells(spark, data_dir),
    )


# -- lineage -------------------------------------------------------------------------


def _flat(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return map_inputs(spark, data_dir), map_outputs(spark, data_dir), map_variables(spark, data_dir)


def _xml(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return xml_map_inputs(spark, data_dir), xml_map_outputs(spark, data_dir), xml_map_variables(spark, data_dir)


def flat_lineage(spark: SparkSession, data_dir: str, mode: str = L.SUBSTRING) -> L.FlatLineage:
    """Flat-mapper lineage over the snapshot; the citation scan is shared by every edge kind and mode."""
    s = _snap(spark, data_dir)
    i, o, v = _flat(spark, data_dir)
    return L.FlatLineage(i, o, v, cits=s.shared("flat_citations", lambda: L.flat_citations(i, o, v)), mode=mode)


def xml_lineage(spark: SparkSession, data_dir: str) -> L.XmlLineage:
    """XML-mapper lineage over the snapshot; the citation scan is shared by every edge kind."""
    s = _snap(spark, data_dir)
    i, o, v = _xml(spark, data_dir)
    return L.XmlLineage(i, o, v, cits=s.shared("xml_citations", lambda: L.xml_citations(i, o, v)))


def input_to_output(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_lineage(spark, data_dir).input_to_output()


def input_to_output_token(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_lineage(spark, data_dir, L.TOKEN).input_to_output()


def input_to_output_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_lineage(spark, data_dir).input_to_output_filter()


def input_to_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_lineage(spark, data_dir).input_to_join()


def input_to_input_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_lineage(spark, data_dir).input_to_input_filter()


def input_to_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_lineage(spark, data_dir).input_to_variable()


def variable_to_output(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_lineage(spark, data_dir).variable_to_output()


def variable_to_output_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_lineage(spark, data_dir).variable_to_output_filter()


def unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_lineage(spark, data_dir).unused_columns()


def unused_columns_token(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_lineage(spark, data_dir, L.TOKEN).unused_columns()


def unused_columns_join_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_lineage(spark, data_dir).unused_columns(count_join_refs=True)


def input_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.input_counts(map_inputs(spark, data_dir))


def xml_input_to_output(spark: SparkSession, data_dir: str) -> DataFrame:
    return xml_lineage(spark, data_dir).xml_input_to_output()


def xml_input_to_output_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return xml_lineage(spark, data_dir).xml_input_to_output_filter()


def xml_input_to_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return xml_lineage(spark, data_dir).xml_input_to_join()


def xml_input_to_input_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return xml_lineage(spark, data_dir).xml_input_to_input_filter()


def xml_input_to_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    return xml_lineage(spark, data_dir).xml_input_to_variable()


def xml_unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return xml_lineage(spark, data_dir).unused_columns()


def xml_input_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.input_counts(xml_map_inputs(spark, data_dir))


def raw_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole raw stage into a new table folder; one summary row per published table."""
    store = TableStore(spark, work_dir(spark, "raw"))
    return run_summary(spark, store, load_raw_tables(_snap(spark, data_dir), store))


MAPPER_INPUT_EXPORT_COLUMNS = ["project", "job", "component", "flow", "column_name", "join_expr", "filter_expr", "inner_join"]


def mapper_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write map_inputs and map_outputs as CSV; return the map_inputs export read back."""
    root = work_dir(spark, "csv-export")
    inputs = map_inputs(spark, data_dir)
    export_csv(inputs, f"{root}/map_inputs")
    export_csv(map_outputs(spark, data_dir), f"{root}/map_outputs")
    back = read_csv_export(spark, f"{root}/map_inputs", inputs.schema)
    return back.select(*MAPPER_INPUT_EXPORT_COLUMNS)


def orphan_context_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context groups loaded from files that the context group catalog does not list."""
    s = _snap(spark, data_dir)
    loaded = s.contexts.select("project", "context_group")
    listed = s.table("context_group_catalog").select("project", "context_group").dropna()
    return loaded.join(listed, ["project", "context_group"], "left_anti")


def resolved_data_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Databases, tables, queries and files of each component in each environment, with context variables replaced."""
    return resolve_parameters(data_access_parameters(spark, data_dir), job_contexts(spark, data_dir))


def job_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component parameters added, removed or changed between neighbouring versions of each job."""
    s = _snap(spark, data_dir)
    pairs = neighbouring_versions(s.all_jobs.select("project", "job", "version", "path"))
    # One document is one version here, so its path takes the place of the job in the parameter table's key.
    each = R.component_parameters(s.all_jobs.withColumn("job", F.col("path")), s.run_ts)
    rows = _final("component_parameters", each).select(F.col("job").alias("path"), "component", "name", "value")
    return version_changes(pairs, rows)


def run_outcomes_by_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each job ran before and after each of its changes."""
    s = _snap(spark, data_dir)
    return run_outcomes(s.table("task_executions"), s.table("job_changes"))


def server_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How busy each job server was on each day, and how long it ran more jobs at once than its limit."""
    return server_load(_snap(spark, data_dir).table("task_executions"), server_limits(config_csv_cells(spark, data_dir)))


def stream_failing_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which jobs are failing, how often in a row and since when, kept current by streaming the executions."""
    return track_failures(spark, data_dir, work_dir(spark, "stream-failures"))
