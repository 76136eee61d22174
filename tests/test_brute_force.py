"""The Spark jobs against plain-Python statements of the same rules, on the small test tables."""

import datetime as dt
import os
from collections import Counter

import pandas as pd
import pytest

from jobscope.plans import queries as Q
from tests import brute_force as B
from tests.conftest import landing_dir


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _read(d, name):
    return pd.read_parquet(os.path.join(d, f"{name}.parquet"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    d = landing_dir(data_root, request.param)
    jobs = B.latest_jobs(_read(d, "job_items"))
    run_ts = _read(d, "load_dates")["lastexecutiondate"].max()
    run_ts = None if pd.isna(run_ts) else run_ts.to_pydatetime()
    return d, jobs, run_ts


def test_latest_job_versions(spark, case):
    d, jobs, _ = case
    got = _rows(Q.latest_job_versions(spark, d))
    exp = Counter((p, j, v, path, n) for (p, j), (v, path, _, n) in jobs.items())
    assert got == exp


def test_component_parameters(spark, case):
    d, jobs, run_ts = case
    assert _rows(Q.component_parameters(spark, d)) == Counter(B.component_parameters(jobs, run_ts))


def test_map_tables(spark, case):
    d, jobs, run_ts = case
    assert _rows(Q.map_inputs(spark, d)) == Counter(B.map_inputs(jobs, run_ts))
    assert _rows(Q.map_outputs(spark, d)) == Counter(B.map_outputs(jobs, run_ts))
    assert _rows(Q.map_variables(spark, d)) == Counter(B.map_variables(jobs, run_ts))


def test_xml_map_outputs(spark, case):
    d, jobs, run_ts = case
    assert _rows(Q.xml_map_outputs(spark, d)) == Counter(B.xml_map_outputs(jobs, run_ts))


@pytest.mark.parametrize("token", [False, True])
def test_unused_columns(spark, case, token):
    d, jobs, run_ts = case
    exp = B.unused_columns(B.map_inputs(jobs, run_ts), B.map_outputs(jobs, run_ts), B.map_variables(jobs, run_ts), token)
    q = Q.unused_columns_token if token else Q.unused_columns
    got = _rows(q(spark, d))
    assert got == Counter(exp)


def test_xml_map_inputs_and_connections(spark, case):
    d, jobs, run_ts = case
    assert _rows(Q.xml_map_inputs(spark, d)) == Counter(B.xml_map_inputs(jobs, run_ts))
    assert _rows(Q.connections(spark, d)) == Counter(B.connections(jobs, run_ts))


def test_table_parameter_cells(spark, case):
    d, jobs, run_ts = case
    # The table keeps one row per write key (the first seven columns); later cells win.
    expected = {}
    for row in B.table_parameter_cells(jobs, run_ts):
        expected[row[:7]] = row
    assert _rows(Q.table_parameter_cells(spark, d)) == Counter(expected.values())


def test_other_job_tables(spark, case):
    d, jobs, run_ts = case
    assert _rows(Q.component_schemas(spark, d)) == Counter(B.component_schemas(jobs, run_ts))
    assert _rows(Q.job_parameters(spark, d)) == Counter(B.job_parameters(jobs, run_ts))
    assert _rows(Q.subjobs(spark, d)) == Counter(B.subjobs(jobs, run_ts))
    assert _rows(Q.job_contexts(spark, d)) == Counter(B.job_contexts(jobs))
    assert _rows(Q.mapper_links(spark, d)) == Counter(B.mapper_links(jobs))


def test_xml_lineage(spark, case):
    d, jobs, run_ts = case
    inputs = B.xml_map_inputs(jobs, run_ts)
    outputs = B.xml_map_outputs(jobs, run_ts)
    variables = B.xml_map_variables(jobs, run_ts)
    assert _rows(Q.xml_map_variables(spark, d)) == Counter(variables)
    assert set(map(tuple, Q.xml_input_to_output(spark, d).collect())) == B.xml_input_to_output(inputs, outputs)
    assert set(map(tuple, Q.xml_unused_columns(spark, d).collect())) == B.xml_unused_columns(inputs, outputs, variables)


def test_input_to_join_pairs(spark, case):
    d, jobs, run_ts = case
    expected = Counter(B.input_to_join(B.map_inputs(jobs, run_ts)))
    assert _rows(Q.input_to_join(spark, d)) == expected


def test_tables_picked_from_parameters(spark, case):
    d, jobs, run_ts = case
    parameters = B.component_parameters(jobs, run_ts)
    assert _rows(Q.library_imports(spark, d)) == Counter(B.library_imports(parameters))
    assert _rows(Q.joblet_uses(spark, d)) == Counter(r for r in parameters if r[7] == "Joblets")
    settings = {"JOB_RUN_VM_ARGUMENTS", "JOB_RUN_VM_ARGUMENTS_OPTION", "SCREEN_OFFSET_X", "SCREEN_OFFSET_Y"}
    assert _rows(Q.job_runtime_settings(spark, d)) == Counter(
        (project, job, name, field, *rest) for project, job, field, name, *rest in B.job_parameters(jobs, run_ts) if name in settings
    )
    assert _rows(Q.job_routines(spark, d)) == Counter(B.job_routines(jobs, run_ts))
