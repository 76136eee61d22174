"""Flatten parsed job documents into the raw audit tables.

Every builder takes ``jobs`` (one row per latest job version: ``project,
job, doc``) and returns the fresh rows of one raw table.  Rows that must be
unique on a key carry an ``_order`` column (document order) so that the
table's write step keeps the later row; ``finalize`` applies that step.

All work is column expressions, ``posexplode`` and aggregations keyed on the
job plus more columns.  Those aggregations combine map-side and shuffle only
the flattened rows; since one job is one document, no group can outgrow one
file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.text import (
    flag,
    flag_false_unless_true,
    flag_true_unless_false,
    whole_number,
)
from jobscope.operators.tables import ORDER, insert_ignore, keep_last, upsert
from jobscope.sources.xml_documents import flatten_tree_nodes, tree_depth

K = ["project", "job", "component"]

#: Job-level parameters kept as runtime settings (JVM arguments and screen offsets).
RUNTIME_SETTING_NAMES = ("JOB_RUN_VM_ARGUMENTS", "JOB_RUN_VM_ARGUMENTS_OPTION", "SCREEN_OFFSET_X", "SCREEN_OFFSET_Y")
#: Subjob parameters kept: the subjob's name and title.
SUBJOB_NAMES = ("UNIQUE_NAME", "SUBJOB_TITLE")
#: Component parameters that name a database, table, query or file.
DATA_ACCESS_NAMES = ("DBNAME", "TYPE", "QUERY", "TABLE", "FILENAME", "TEMPDIR", "sql", "query")
#: Technical error columns left out of business schemas.
ERROR_COLUMNS = ("errorCode", "errorMessage")
#: Parameter names that import or load a library, and component name parts of code components.
LIBRARY_PARAMS = ("IMPORT", "LIBRARY")
LIBRARY_COMPONENT_PARTS = ("Java", "tLibraryLoad")

FLAT_MAPPER = "tMap"
XML_MAPPER = "tXMLMap"
CHILD_JOB_CALLER = "tRunJob"
JOBLET_FAMILY = "Joblets"
AGGREGATE_PREFIX = "tAggregate"


def _c(name: str) -> Column:
    return F.col(name)


def _ord(*cols: str | Column) -> Column:
    return F.struct(*[(_c(c) if isinstance(c, str) else c).alias(f"o{i}") for i, c in enumerate(cols)]).alias(ORDER)


def _unique_name(params: Column) -> Column:
    """Value of the first parameter with field 'TEXT' and name 'UNIQUE_NAME' (null if none)."""
    hits = F.filter(params, lambda p: F.coalesce((p["_field"] == "TEXT") & (p["_name"] == "UNIQUE_NAME"), F.lit(False)))
    return F.get(hits, 0)["_value"]


def _deactivated(params: Column, any_field: bool = False) -> Column:
    def pred(p: Column) -> Column:
        cond = (p["_name"] == "ACTIVATE") & (p["_value"] == "false")
        if not any_field:
            cond = cond & (p["_field"] == "CHECK")
        return F.coalesce(cond, F.lit(False))

    return F.coalesce(F.exists(params, pred), F.lit(False))


def job_nodes(jobs: DataFrame) -> DataFrame:
    """Every node of every document: node_no (1-based), component, component_type, active, node."""
    n = jobs.select("project", "job", F.posexplode("doc.node").alias("_pos", "node"))
    params = F.col("node.elementParameter")
    return n.select(
        "project",
        "job",
        (F.col("_pos") + 1).cast("int").alias("node_no"),
        _unique_name(params).alias("component"),
        F.col("node._componentName").alias("component_type"),
        (~_deactivated(params)).alias("active"),
        _deactivated(params, any_field=True).alias("has_activate_false"),
        "node",
    )


def active_components(jobs: DataFrame) -> DataFrame:
    """Each node with its component name and whether it is switched on."""
    return job_nodes(jobs).select("project", "job", "node_no", "component", "component_type", "active")


def loaded_nodes(jobs: DataFrame, include_inactive: bool = False) -> DataFrame:
    """Nodes that loaders read: active ones (unless ``include_inactive``) with a component name."""
    n = job_nodes(jobs).filter(F.col("component").isNotNull())
    return n if include_inactive else n.filter("active")


def invalid_parameter_rows(jobs: DataFrame) -> DataFrame:
    """Parameters of active nodes without a component name: quarantined, never given a guessed name."""
    n = job_nodes(jobs).filter(F.col("active") & F.col("component").isNull())
    p = n.select("project", "job", "node_no", "component_type", F.explode("node.elementParameter").alias("p"))
    return p.select(
        "project",
        "job",
        "node_no",
        "component_type",
        F.col("p._name").alias("name"),
        F.col("p._value").alias("value"),
        F.lit("no_component").alias("reason"),
    )


def inactive_components(jobs: DataFrame) -> DataFrame:
    """(project, job, component) of nodes with a parameter ACTIVATE = 'false', whatever its field."""
    n = job_nodes(jobs).filter(F.col("has_activate_false") & F.col("component").isNotNull())
    return n.select(*K).distinct()


def component_parameters(jobs: DataFrame, run_ts: Column, include_inactive: bool = False) -> DataFrame:
    """One row per component parameter (raw table keyed project, job, component, name)."""
    n = loaded_nodes(jobs, include_inactive)
    p = n.select("project", "job", "component", "component_type", "node_no", F.posexplode("node.elementParameter").alias("_pp", "p"))
    return p.select(
        "project",
        "job",
        "component",
        F.col("p._name").alias("name"),
        "component_type",
        F.col("p._field").alias("field"),
        flag("p._show").alias("show"),
        F.col("p._value").alias("value"),
        run_ts.alias("run_ts"),
        _ord("node_no", "_pp"),
    )


def components(jobs: DataFrame, run_ts: Column, include_inactive: bool = False) -> DataFrame:
    """Type, version and canvas position per component (keyed project, job, component)."""
    n = loaded_nodes(jobs, include_inactive)
    return n.select(
        "project",
        "job",
        "component",
        "component_type",
        F.col("node._componentVersion").alias("component_version"),
        whole_number("node._offsetLabelX").alias("offset_x"),
        whole_number("node._offsetLabelY").alias("offset_y"),
        whole_number("node._posX").alias("pos_x"),
        whole_number("node._posY").alias("pos_y"),
        run_ts.alias("run_ts"),
        _ord("node_no"),
    )


def _job_level_parameters(jobs: DataFrame) -> DataFrame:
    ps = jobs.select("project", "job", F.posexplode("doc.parameters").alias("_ps", "ps"))
    return ps.select("project", "job", "_ps", F.posexplode("ps.elementParameter").alias("_pp", "p"))


def job_parameters(jobs: DataFrame, run_ts: Column) -> DataFrame:
    """Job-level parameters (keyed project, job, field, name)."""
    p = _job_level_parameters(jobs)
    return p.select(
        "project",
        "job",
        F.col("p._field").alias("field"),
        F.col("p._name").alias("name"),
        flag("p._show").alias("show"),
        F.col("p._value").alias("value"),
        run_ts.alias("run_ts"),
        _ord("_ps", "_pp"),
    )


def job_parameter_values(jobs: DataFrame, run_ts: Column) -> DataFrame:
    """Table-cell entries under job-level parameters, each distinct entry once."""
    p = _job_level_parameters(jobs)
    v = p.select("project", "job", "_ps", "_pp", F.col("p._name").alias("name"), F.posexplode("p.elementValue").alias("_pv", "v"))
    return v.select(
        "project",
        "job",
        "name",
        F.col("v._elementRef").alias("element_ref"),
        F.col("v._value").alias("value"),
        run_ts.alias("run_ts"),
        _ord("_ps", "_pp", "_pv"),
    )


def component_schemas(jobs: DataFrame, run_ts: Column) -> DataFrame:
    """Schema columns per component and connector (keyed ... connector, schema_name, column_name)."""
    n = loaded_nodes(jobs)
    m = n.select("project", "job", "component", "component_type", "node_no", F.posexplode("node.metadata").alias("_pm", "m"))
    c = m.select("project", "job", "component", "component_type", "node_no", "_pm", "m", F.posexplode("m.column").alias("_pc", "c"))
    return c.select(
        "project",
        "job",
        "component",
        F.col("m._connector").alias("connector"),
        F.col("m._name").alias("schema_name"),
        F.col("c._name").alias("column_name"),
        "component_type",
        F.col("m._label").alias("label"),
        F.col("c._comment").alias("comment"),
        flag("c._key").alias("is_key"),
        whole_number("c._length").alias("length"),
        flag("c._nullable").alias("nullable"),
        F.col("c._pattern").alias("pattern"),
        whole_number("c._precision").alias("precision"),
        F.col("c._sourceType").alias("source_type"),
        F.col("c._type").alias("type"),
        flag("c._usefulColumn").alias("useful"),
        whole_number("c._originalLength").alias("original_length"),
        F.col("c._defaultValue").alias("default_value"),
        run_ts.alias("run_ts"),
        _ord("node_no", "_pm", "_pc"),
    )


def mapper_documents(jobs: DataFrame, component_type: str) -> DataFrame:
    """``jobs`` reduced to their mappers of one type, in document order.

    The builders of mapper tables give the same rows for it as for ``jobs``, without
    reading all other parts of the documents for each table.
    """
    mappers = F.filter("doc.node", lambda n: F.coalesce(n["_componentName"] == component_type, F.lit(False)))
    needed = F.transform(mappers, lambda n: F.struct(*[n[c].alias(c) for c in ("_componentName", "elementParameter", "nodeData")]))
    return jobs.select("project", "job", F.struct(needed.alias("node")).alias("doc")).filter(F.size("doc.node") > 0)


def _mapper_nodes(jobs: DataFrame, component_type: str) -> DataFrame:
    return loaded_nodes(jobs).filter(F.col("component_type") == component_type)


def _node_data_list(field: str) -> Column:
    """All ``field`` elements across a node's nodeData elements, in document order."""
    return F.flatten(F.transform(F.coalesce(F.col("node.nodeData"), F.array()), lambda d: F.coalesce(d[field], F.array())))


def map_variables(jobs: DataFrame, run_ts: Column, component_type: str = FLAT_MAPPER) -> DataFrame:
    """Variables of the first varTables element of each flat (or XML) mapper."""
    n = _mapper_nodes(jobs, component_type)
    n = n.select(
        "project",
        "job",
        "component",
        "node_no",
        F.get(_node_data_list("varTables"), 0).alias("vt"),
        F.get(_node_data_list("uiPropefties"), 0)["_shellMaximized"].alias("_shell"),
    )
    e = n.select("*", F.posexplode("vt.mapperTableEntries").alias("_pe", "e"))
    cols = [
        "project",
        "job",
        "component",
        F.col("e._name").alias("var_name"),
        F.lit(component_type).alias("component_type"),
        F.col("vt._name").alias("var_table"),
        F.col("vt._sizeState").alias("size_state"),
        F.col("e._expression").alias("expression"),
        F.col("e._type").alias("type"),
    ]
    if component_type == FLAT_MAPPER:
        cols.append(flag("_shell").alias("shell_maximized"))
    return e.select(*cols, run_ts.alias("run_ts"), _ord("node_no", "_pe"))


def xml_map_variables(jobs: DataFrame, run_ts: Column) -> DataFrame:
    return map_variables(jobs, run_ts, XML_MAPPER)


def map_outputs(jobs: DataFrame, run_ts: Column) -> DataFrame:
    """Output columns of flat mappers with their output's filter and reject settings."""
    n = _mapper_nodes(jobs, FLAT_MAPPER).select("project", "job", "component", "node_no", _node_data_list("outputTables").alias("outs"))
    o = n.select("project", "job", "component", "node_no", F.posexplode("outs").alias("_po", "o"))
    o = o.filter(F.col("o._name").isNotNull() & (F.col("o._name") != ""))
    e = o.select("*", F.posexplode("o.mapperTableEntries").alias("_pe", "e"))
    return e.select(
        "project",
        "job",
        "component",
        F.col("o._name").alias("output"),
        F.col("e._name").alias("column_name"),
        F.lit(FLAT_MAPPER).alias("component_type"),
        F.col("o._sizeState").alias("size_state"),
        flag("o._activateCondensedTool").alias("condensed"),
        flag("o._reject").alias("reject"),
        flag("o._rejectInnerJoin").alias("reject_inner_join"),
        F.col("e._expression").alias("expression"),
        F.col("e._type").alias("type"),
        flag("e._nullable").alias("nullable"),
        flag("o._activateExpressionFilter").alias("filter_active"),
        F.col("o._expressionFilter").alias("filter_expr"),
        run_ts.alias("run_ts"),
        _ord("node_no", "_po", "_pe"),
    )


def map_inputs(jobs: DataFrame, run_ts: Column) -> DataFrame:
    """Input columns of flat mappers with join expressions and their flow's settings and filter."""
    n = _mapper_nodes(jobs, FLAT_MAPPER).select("project", "job", "component", "node_no", _node_data_list("inputTables").alias("ins"))
    i = n.select("project", "job", "component", "node_no", F.posexplode("ins").alias("_pi", "i"))
    e = i.select("*", F.posexplode("i.mapperTableEntries").alias("_pe", "e"))
    return e.select(
        "project",
        "job",
        "component",
        F.col("i._name").alias("flow"),
        F.col("e._name").alias("column_name"),
        F.lit(FLAT_MAPPER).alias("component_type"),
        F.col("i._lookupMode").alias("lookup_mode"),
        F.col("i._matchingMode").alias("matching_mode"),
        F.col("i._sizeState").alias("size_state"),
        F.col("e._type").alias("type"),
        flag("e._nullable").alias("nullable"),
        F.col("e._expression").alias("join_expr"),
        F.col("e._operator").alias("operator"),
        flag("i._activateExpressionFilter").alias("filter_active"),
        F.col("i._expressionFilter").alias("filter_expr"),
        flag("i._activateCondensedTool").alias("condensed"),
        flag("i._innerJoin").alias("inner_join"),
        flag("i._persistent").alias("persistent"),
        run_ts.alias("run_ts"),
        _ord("node_no", "_pi", "_pe"),
    )


def _tree_rows(jobs: DataFrame, field: str, all_depths: bool) -> DataFrame:
    """One row per node of the XML mapper trees in ``field`` (inputTrees/outputTrees).

    ``t`` is the tree, ``x`` the node; ``_order`` is document (pre-)order:
    node, tree, then the path of child positions.  Top-level nodes are one
    ``posexplode``; all depths flatten each tree in one expression.
    """
    n = _mapper_nodes(jobs, XML_MAPPER).select("project", "job", "component", "node_no", _node_data_list(field).alias("trees"))
    t = n.select("project", "job", "component", "node_no", F.posexplode("trees").alias("_pt", "t"))
    if all_depths:
        depth = tree_depth(_tree_nodes_type(jobs, field))
        x = t.select("*", F.explode(flatten_tree_nodes(F.col("t.nodes"), depth)).alias("x")).withColumn("_ord", F.col("x.ord"))
    else:
        x = t.select("*", F.posexplode("t.nodes").alias("_i", "x")).withColumn("_ord", F.array(F.col("_i").cast("int")))
    return x.withColumn(ORDER, F.struct(F.col("node_no").alias("o0"), F.col("_pt").alias("o1"), F.col("_ord").alias("o2")))


def _tree_nodes_type(jobs: DataFrame, field: str):
    node_t = jobs.schema["doc"].dataType["node"].dataType.elementType
    nd_t = node_t["nodeData"].dataType.elementType
    return nd_t[field].dataType.elementType["nodes"].dataType


def xml_map_inputs(jobs: DataFrame, run_ts: Column) -> DataFrame:
    """Top-level nodes of each XML mapper input tree."""
    x = _tree_rows(jobs, "inputTrees", all_depths=False)
    return x.select(
        "project",
        "job",
        "component",
        F.col("t._name").alias("flow"),
        F.col("x._xpath").alias("xpath"),
        F.col("x._name").alias("column_name"),
        F.col("x._type").alias("type"),
        F.lit(XML_MAPPER).alias("component_type"),
        F.col("x._filterOutGoingConnections").alias("filter_out_links"),
        F.col("x._lookupOutgoingConnections").alias("lookup_out_links"),
        F.col("x._outgoingConnections").alias("out_links"),
        F.col("x._lookupIncomingConnections").alias("lookup_in_links"),
        F.col("x._expression").alias("expression"),
        F.col("t._lookupMode").alias("lookup_mode"),
        F.col("t._matchingMode").alias("matching_mode"),
        flag("t._activateCondensedTool").alias("condensed"),
        flag("t._activateExpressionFilter").alias("filter_active"),
        flag("t._activateGlobalMap").alias("global_map"),
        F.col("t._expressionFilter").alias("filter_expr"),
        F.col("t._filterIncomingConnections").alias("filter_in_links"),
        flag("t._lookup").alias("lookup"),
        run_ts.alias("run_ts"),
        ORDER,
    )


def xml_map_inputs_nested(jobs: DataFrame) -> DataFrame:
    """Nodes of each XML mapper input tree at every depth."""
    x = _tree_rows(jobs, "inputTrees", all_depths=True)
    return x.select(
        "project",
        "job",
        "component",
        F.col("t._name").alias("flow"),
        F.col("x._xpath").alias("xpath"),
        F.col("x._name").alias("column_name"),
        F.col("x._type").alias("type"),
        F.col("x._outgoingConnections").alias("out_links"),
        F.col("x._expression").alias("expression"),
        F.col("t._expressionFilter").alias("filter_expr"),
        ORDER,
    )


def xml_map_outputs(jobs: DataFrame, run_ts: Column) -> DataFrame:
    """Every node of each XML mapper output tree, at any depth, with its tree's name and filter."""
    x = _tree_rows(jobs, "outputTrees", all_depths=True)
    return x.select(
        "project",
        "job",
        "component",
        F.col("t._name").alias("output"),
        F.col("x._xpath").alias("xpath"),
        F.col("x._name").alias("column_name"),
        F.col("x._type").alias("type"),
        F.lit(XML_MAPPER).alias("component_type"),
        F.col("x._filterOutGoingConnections").alias("filter_out_links"),
        F.col("x._incomingConnections").alias("in_links"),
        F.col("x._expression").alias("expression"),
        flag_false_unless_true("t._activateCondensedTool").alias("condensed"),
        flag_false_unless_true("t._activateExpressionFilter").alias("filter_active"),
        F.col("t._expressionFilter").alias("filter_expr"),
        F.col("t._filterIncomingConnections").alias("filter_in_links"),
        run_ts.alias("run_ts"),
        ORDER,
    )


def connections(jobs: DataFrame, run_ts: Column) -> DataFrame:
    """One distinct row per connection and connection parameter, deactivated nodes included."""
    c = jobs.select("project", "job", F.explode("doc.connection").alias("c"))
    p = c.select("project", "job", "c", F.explode("c.elementParameter").alias("p"))
    return p.select(
        "project",
        "job",
        F.col("c._source").alias("source"),
        F.col("c._target").alias("target"),
        F.col("c._label").alias("label"),
        F.col("p._name").alias("name"),
        F.col("c._connectorName").alias("connector"),
        F.col("c._lineStyle").alias("line_style"),
        F.col("c._metaname").alias("metaname"),
        whole_number("c._offsetLabelX").alias("offset_x"),
        whole_number("c._offsetLabelY").alias("offset_y"),
        whole_number("c._outputId").alias("output_id"),
        F.col("p._field").alias("field"),
        F.col("p._value").alias("value"),
        flag_false_unless_true("p._show").alias("show"),
        run_ts.alias("run_ts"),
    ).distinct()


def job_runtime_settings(job_params: DataFrame) -> DataFrame:
    """JVM argument and screen offset rows of the job parameters table."""
    return (
        job_params.filter(F.col("name").isin(*RUNTIME_SETTING_NAMES))
        .select("project", "job", "name", "field", "show", "value", "run_ts")
        .distinct()
    )


def job_routines(jobs: DataFrame, run_ts: Column) -> DataFrame:
    """Code routines each job depends on, each once."""
    ps = jobs.select("project", "job", F.explode("doc.parameters").alias("ps"))
    r = ps.select("project", "job", F.explode("ps.routinesParameter").alias("r"))
    return r.select(
        "project", "job", F.col("r._id").alias("routine_id"), F.col("r._name").alias("routine_name"), run_ts.alias("run_ts")
    ).distinct()


def library_imports(params: DataFrame) -> DataFrame:
    """IMPORT and LIBRARY parameters of code components whose value has no '//'."""
    code = F.col("component").contains(LIBRARY_COMPONENT_PARTS[0]) | F.col("component").contains(LIBRARY_COMPONENT_PARTS[1])
    keep = F.col("name").isin(*LIBRARY_PARAMS) & code & F.col("value").isNotNull() & ~F.col("value").contains("//")
    return params.filter(keep).select(
        "project", "job", "component", F.col("name").alias("kind"), F.col("value").alias("library"), "run_ts"
    )


def table_parameter_cells(jobs: DataFrame, run_ts: Column) -> DataFrame:
    """Cells of TABLE parameters (except TRIM_COLUMN), regrouped into numbered rows.

    A cell starts a row when its elementRef equals the first elementRef of its
    parameter; ``row_label`` is the value of the latest starting cell of the
    parameter and ``row_id`` is 1 plus the starting cells so far in the job,
    the current one included, not counting any parameter's first cell.  The
    windows are partitioned by job, and one job is one document, so a window
    partition never outgrows one file.
    """
    n = loaded_nodes(jobs)
    p = n.select("project", "job", "component", "component_type", "node_no",
                 whole_number("node._posX").alias("pos_x"), whole_number("node._posY").alias("pos_y"),
                 F.posexplode("node.elementParameter").alias("_pp", "p"))
    p = p.filter((F.col("p._field") == "TABLE") & (F.col("p._name") != "TRIM_COLUMN"))
    p = p.withColumn("_first_ref", F.get(F.col("p.elementValue"), 0)["_elementRef"])
    c = p.select("*", F.posexplode("p.elementValue").alias("_pc", "cell"))
    starts = F.col("cell._elementRef").eqNullSafe(F.col("_first_ref"))
    value = F.replace(F.col("cell._value"), F.lit('"'), F.lit(""))
    c = c.withColumn("_starts", starts).withColumn("_value", value)
    in_job = Window.partitionBy("project", "job").orderBy("node_no", "_pp", "_pc").rowsBetween(Window.unboundedPreceding, 0)
    in_param = Window.partitionBy("project", "job", "node_no", "_pp").orderBy("_pc").rowsBetween(Window.unboundedPreceding, 0)
    counted = F.when(F.col("_starts") & (F.col("_pc") > 0), 1).otherwise(0)
    c = c.withColumn("row_id", (F.sum(counted).over(in_job) + 1).cast("int"))
    c = c.withColumn("row_label", F.last(F.when(F.col("_starts"), F.struct(F.col("_value").alias("v"))), ignorenulls=True).over(in_param)["v"])
    return c.select(
        "project",
        "job",
        "component",
        F.col("p._name").alias("param"),
        "row_id",
        "row_label",
        F.col("cell._elementRef").alias("element_ref"),
        F.col("_value").alias("value"),
        "component_type",
        "pos_x",
        "pos_y",
        run_ts.alias("run_ts"),
        _ord("node_no", "_pp", "_pc"),
    )


def child_job_calls(params: DataFrame) -> DataFrame:
    """All parameters of child-job calling components; PROCESS names the called job."""
    return params.filter(F.col("component_type") == CHILD_JOB_CALLER).select(
        "project", "job", "component_type", "component", "field", "name", "show", "value", "run_ts"
    )


def joblet_uses(params: DataFrame) -> DataFrame:
    """Parameters whose value names the joblet family."""
    return params.filter(F.col("value") == JOBLET_FAMILY).select(
        "project", "job", "component", "name", "component_type", "field", "show", "value", "run_ts"
    )


def subjobs(jobs: DataFrame, run_ts: Column) -> DataFrame:
    """Subjob names and titles, each distinct (name, value) once."""
    s = jobs.select("project", "job", F.explode("doc.subjob").alias("s"))
    p = s.select("project", "job", F.explode("s.elementParameter").alias("p"))
    return p.filter(F.col("p._name").isin(*SUBJOB_NAMES)).select(
        "project", "job", F.col("p._name").alias("name"), F.col("p._value").alias("value"), run_ts.alias("run_ts")
    ).distinct()


def job_contexts(jobs: DataFrame) -> DataFrame:
    """Contexts embedded in each job, with the repository id of each variable."""
    e = jobs.select("project", "job", F.posexplode("doc.context").alias("_pe", "e"))
    v = e.select("project", "job", "_pe", "e", F.posexplode("e.contextParameter").alias("_pv", "v"))
    return v.select(
        "project",
        "job",
        F.col("e._name").alias("environment"),
        F.col("v._name").alias("name"),
        F.col("v._prompt").alias("prompt"),
        flag_true_unless_false("v._promptNeeded").alias("prompt_needed"),
        F.col("v._type").alias("type"),
        F.col("v._value").alias("value"),
        F.col("v._comment").alias("comment"),
        F.col("v._repositoryContextId").alias("repository_id"),
        _ord("_pe", "_pv"),
    )


def mapper_links(jobs: DataFrame) -> DataFrame:
    """Internal (source, target, type) links declared inside components' nodeData."""
    n = loaded_nodes(jobs).select("project", "job", "component", _node_data_list("connections").alias("links"))
    return n.select("project", "job", "component", F.explode("links").alias("l")).select(
        "project", "job", "component", F.col("l._source").alias("source"), F.col("l._target").alias("target"),
        F.col("l._type").alias("type"),
    ).distinct()


def data_access_parameters(params: DataFrame) -> DataFrame:
    """Database, table, query and file parameters; quotes and backticks removed, '+' as a space."""
    return params.filter(F.col("name").isin(*DATA_ACCESS_NAMES)).withColumn(
        "value", F.translate(F.col("value"), '+"`', " ")
    )


def business_columns(schemas: DataFrame) -> DataFrame:
    """Schema columns without the technical error columns (null names drop too)."""
    return schemas.filter(F.col("column_name").isNotNull() & ~F.col("column_name").isin(*ERROR_COLUMNS))


def inactive_connections(conns: DataFrame) -> DataFrame:
    """(project, job, source, target) of connections with a parameter ACTIVATE = 'false'."""
    return conns.filter((F.col("name") == "ACTIVATE") & (F.col("value") == "false")).select(
        "project", "job", "source", "target"
    ).distinct()


def aggregate_specs(cells: DataFrame) -> DataFrame:
    """Group-by and aggregation specifications of aggregate components, from their table cells.

    Cells group into rows by (project, job, component, param, row_id).  A
    GROUPBYS row gives (INPUT_COLUMN, OUTPUT_COLUMN, 'GROUPBY'); an OPERATIONS
    row gives (INPUT_COLUMN, OUTPUT_COLUMN, FUNCTION).  Rows lacking a needed
    cell drop; a present cell with a null value gives null.
    """
    c = cells.filter(F.col("component_type").startswith(AGGREGATE_PREFIX) & F.col("param").isin("GROUPBYS", "OPERATIONS"))

    def cell(ref: str) -> Column:
        return F.max(F.when(F.col("element_ref") == ref, F.struct(F.col(ORDER).alias("o"), F.col("value").alias("v")))).alias(ref)

    rows = c.groupBy("project", "job", "component", "param", "row_id").agg(
        cell("INPUT_COLUMN"), cell("OUTPUT_COLUMN"), cell("FUNCTION")
    )
    is_group = F.col("param") == "GROUPBYS"
    complete = F.col("INPUT_COLUMN").isNotNull() & F.col("OUTPUT_COLUMN").isNotNull() & (is_group | F.col("FUNCTION").isNotNull())
    return rows.filter(complete).select(
        "project",
        "job",
        "component",
        F.col("INPUT_COLUMN.v").alias("input_column"),
        F.col("OUTPUT_COLUMN.v").alias("output_column"),
        F.when(is_group, F.lit("GROUPBY")).otherwise(F.col("FUNCTION.v")).alias("function"),
    )


def context_usages(params: DataFrame, inputs: DataFrame, variables: DataFrame, outputs: DataFrame, cells: DataFrame) -> DataFrame:
    """Component expressions reading a context variable, from seven places; distinct within each place."""
    sources = [
        (params, "value", "parameter"),
        (inputs, "join_expr", "input_join"),
        (inputs, "filter_expr", "input_filter"),
        (variables, "expression", "variable"),
        (outputs, "expression", "output"),
        (outputs, "filter_expr", "output_filter"),
        (cells, "value", "cell"),
    ]
    parts = [
        df.filter(F.col(col).contains("context."))
        .select("project", "job", "component_type", "component", F.col(col).alias("expression"), F.lit(src).alias("source"))
        .distinct()
        for df, col, src in sources
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class RawTable:
    """How a raw table is written: its key, write mode and purges."""

    name: str
    keys: tuple[str, ...]
    mode: str = "upsert"  # upsert | upsert_rows | insert_ignore | append | replace
    purge_orphans: bool = True
    invalidate_changed: bool = False


#: Write rules of the raw tables built from job documents.
RAW_TABLES = {
    t.name: t
    for t in [
        RawTable("component_parameters", ("project", "job", "component", "name")),
        RawTable("components", ("project", "job", "component")),
        RawTable("job_parameters", ("project", "job", "field", "name")),
        RawTable("job_parameter_values", ("project", "job", "name", "element_ref", "value"), mode="insert_ignore"),
        RawTable("component_schemas", ("project", "job", "component", "connector", "schema_name", "column_name")),
        RawTable("map_variables", ("project", "job", "component", "var_name")),
        # Appended after removing stored rows of the same key, so that a rerun converges.
        RawTable("xml_map_variables", ("project", "job", "component", "var_name")),
        RawTable("map_outputs", ("project", "job", "component", "output", "column_name")),
        RawTable("map_inputs", ("project", "job", "component", "flow", "column_name")),
        RawTable("xml_map_inputs", ("project", "job", "component", "flow", "xpath")),
        RawTable("xml_map_outputs", ("project", "job", "component", "output", "xpath")),
        RawTable("connections", ("project", "job", "source", "target", "label", "name"), mode="upsert_rows"),
        RawTable("job_runtime_settings", ("project", "job", "name"), mode="upsert_rows"),
        RawTable("job_routines", ("project", "job", "routine_id"), mode="upsert_rows"),
        RawTable("library_imports", ("project", "job", "component", "kind"), mode="upsert_rows"),
        RawTable(
            "table_parameter_cells",
            ("project", "job", "component", "param", "row_id", "row_label", "element_ref"),
        ),
        RawTable("child_job_calls", ("project", "job", "component_type", "component", "field", "name"), mode="upsert_rows", invalidate_changed=True),
        RawTable("joblet_uses", ("project", "job", "component", "name"), mode="upsert_rows", invalidate_changed=True),
        RawTable("subjobs", ("project", "job", "name", "value"), mode="upsert_rows"),
        RawTable("screenshots", ("project", "job", "image_key")),
        RawTable("job_docs", ("project", "job")),
        RawTable("data_access_parameters", ("project", "job", "component", "name"), mode="replace", purge_orphans=False),
        RawTable("business_columns", ("project", "job", "component", "connector", "schema_name", "column_name"), mode="replace", purge_orphans=False),
    ]
}


def finalize(spec: RawTable, fresh: DataFrame, stored: DataFrame | None = None, catalog: DataFrame | None = None,
             changed: DataFrame | None = None) -> DataFrame:
    """The next state of a raw table: invalidate changed jobs, purge orphans, then write ``fresh``.

    With no stored state (a first load) the purges have nothing to delete and
    the result is ``fresh`` reduced to one row per key (later rows win).
    """
    from jobscope.operators.tables import delete_by_keys, purge_orphans

    if spec.mode == "replace":
        return fresh.drop(ORDER) if ORDER in fresh.columns else fresh
    state = stored
    if state is not None and spec.invalidate_changed and changed is not None:
        state = delete_by_keys(state, changed, ["project", "job"])
    if state is not None and spec.purge_orphans and catalog is not None:
        state = purge_orphans(state, catalog)
    if spec.mode == "insert_ignore":
        return insert_ignore(state, fresh, spec.keys)
    if spec.mode == "append":
        rows = keep_last(fresh, spec.keys) if ORDER in fresh.columns else fresh
        return rows if state is None else state.unionByName(rows)
    if ORDER not in fresh.columns or spec.mode == "upsert_rows":
        src = fresh if ORDER in fresh.columns else fresh.withColumn(ORDER, F.lit(0))
        return upsert(state, src, spec.keys, dedupe_source=False)
    return upsert(state, fresh, spec.keys)
