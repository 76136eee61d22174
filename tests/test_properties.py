"""Properties: version order, idempotent upserts, used/unused split, token edges within substring edges."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobscope.functions.versions import version_key
from jobscope.operators import lineage as L
from jobscope.operators import raw_tables as R
from jobscope.operators.raw_tables import RAW_TABLES, finalize
from jobscope.operators.tables import upsert
from jobscope.plans import queries as Q
from jobscope.plans.snapshot import Snapshot
from tests.conftest import landing_dir

PART = st.one_of(st.integers(min_value=0, max_value=120).map(str), st.sampled_from(["a", "b1", "", "x9"]))
VERSION = st.lists(PART, min_size=1, max_size=4).map(".".join)


def _python_key(v):
    parts = v.split(".")
    if all(re.fullmatch(r"[0-9]+", p) for p in parts):
        return (1, tuple(int(p) for p in parts), "")
    return (0, (), v)


@settings(max_examples=25, deadline=None)
@given(st.lists(VERSION, min_size=1, max_size=12))
def test_version_key_orders_like_the_rule(spark, versions):
    df = spark.createDataFrame([(v,) for v in versions], "v string")
    got = [r.v for r in df.orderBy(version_key(F.col("v")), "v").collect()]
    expected = sorted(versions, key=lambda v: (_python_key(v), v))
    assert [_python_key(v) for v in got] == [_python_key(v) for v in expected]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 5), st.integers(0, 3)), min_size=1, max_size=15))
def test_upsert_is_idempotent(spark, rows):
    src = spark.createDataFrame([(k, str(v), o) for k, v, o in rows], "k string, v string, _order int")
    once = upsert(None, src, ["k"])
    twice = upsert(once, src, ["k"])
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))
    assert once.count() == len({k for k, _, _ in rows})


@pytest.fixture(scope="module")
def small(data_root):
    return landing_dir(data_root, "sf0.001")


def test_used_and_unused_partition_the_inputs(spark, small):
    lineage = Q.flat_lineage(spark, small)
    keys = Counter(map(tuple, lineage.inputs.select(*L.INPUT_KEY).distinct().collect()))
    used = Counter(map(tuple, lineage.used().collect()))
    unused = Counter(map(tuple, lineage.unused_columns().collect()))
    assert not (used & unused)
    assert used + unused == keys


def test_token_edges_are_within_substring_edges(spark, small):
    token = set(map(tuple, Q.input_to_output_token(spark, small).collect()))
    substring = set(map(tuple, Q.input_to_output(spark, small).collect()))
    assert token <= substring
    assert set(map(tuple, Q.unused_columns(spark, small).collect())) <= set(map(tuple, Q.unused_columns_token(spark, small).collect()))


def test_results_do_not_depend_on_partitioning(spark, small):
    a = Snapshot(spark, small, partitions=1)
    b = Snapshot(spark, small, partitions=7)

    def params(s):
        return Counter(map(tuple, finalize(RAW_TABLES["component_parameters"], R.component_parameters(s.jobs, s.run_ts)).collect()))

    def cells(s):
        return Counter(map(tuple, R.table_parameter_cells(s.jobs, s.run_ts).drop("_order").collect()))

    assert params(a) == params(b)
    assert cells(a) == cells(b)


def test_mapper_tables_from_mappers_alone(spark, data_root):
    """Documents reduced to their mappers give the rows, and their order, that whole documents give."""
    s = Snapshot(spark, landing_dir(data_root, "sf0.001"))
    flat, xml = (R.map_inputs, R.map_outputs, R.map_variables), (R.xml_map_inputs, R.xml_map_outputs, R.xml_map_variables)
    for kind, builders in ((R.FLAT_MAPPER, flat), (R.XML_MAPPER, xml)):
        assert s.mappers(kind).is_cached
        for build in builders:
            whole, reduced = (build(jobs, s.run_ts).orderBy("project", "job", "_order").drop("_order") for jobs in (s.jobs, s.mappers(kind)))
            assert list(map(tuple, reduced.collect())) == list(map(tuple, whole.collect())) != [], build.__name__
