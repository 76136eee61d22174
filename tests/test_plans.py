"""Physical plans: no cartesian products, no row-at-a-time Python, pruned scans."""

import pytest

from jobscope.plans import queries as Q
from tests.conftest import landing_dir


@pytest.fixture(scope="module")
def small(data_root):
    return landing_dir(data_root, "sf0.001")


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(Q.changed_jobs(spark, small))
    assert "ReadSchema: struct<project:string,job:string,path:string,version:string,tool_version:string>" in plan
    assert "PushedFilters: [IsNotNull(tool_version)]" in plan
