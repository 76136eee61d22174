"""The raw stage: a second load of the same files changes no table."""

from collections import Counter

from jobscope.operators.tables import TableStore
from jobscope.plans.raw_stage import load_raw_tables
from jobscope.plans.snapshot import Snapshot
from tests.conftest import landing_dir


def _content(tables):
    return {name: Counter(map(tuple, df.collect())) for name, df in tables.items()}


def test_second_load_changes_nothing(spark, data_root, tmp_path):
    data = landing_dir(data_root, "sf0.001")
    snap = Snapshot(spark, data)
    store = TableStore(spark, str(tmp_path / "raw"))
    first = _content(load_raw_tables(snap, store))
    second = _content(load_raw_tables(snap, TableStore(spark, str(tmp_path / "raw"))))
    assert set(first) == set(second)
    for name in first:
        assert first[name] == second[name], name
    assert sum(first["component_parameters"].values()) > 0
