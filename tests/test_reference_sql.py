"""Queries that plain SQL can state, against that SQL run in DuckDB over the same tables."""

import os
from collections import Counter

import duckdb
import pytest

from jobscope.plans import queries as Q
from jobscope.plans import reference_sql as S
from tests.conftest import landing_dir

CASES = {
    "last_load_date": S.LAST_LOAD_DATE_SQL,
    "changed_jobs": S.CHANGED_JOBS_SQL,
    "context_catalog": S.CONTEXT_CATALOG_SQL,
    "job_file_identity": S.JOB_FILE_IDENTITY_SQL,
    "context_file_identity": S.CONTEXT_FILE_IDENTITY_SQL,
    "artifact_inventory": S.ARTIFACT_INVENTORY_SQL,
    "stream_failing_jobs": S.FAILING_JOBS_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    d = landing_dir(data_root, request.param)
    con = duckdb.connect()
    for f in os.listdir(d):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(d, f)}')")
    return d, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    d, con = tables
    got = Counter(tuple(r) for r in getattr(Q, name)(spark, d).collect())
    expected = Counter(tuple(r) for r in con.sql(CASES[name]).fetchall())
    assert got == expected
