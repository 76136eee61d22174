"""Table maintenance: upsert, insert-ignore, purges and the snapshot store."""

from pyspark.sql import functions as F

from jobscope.operators.tables import TableStore, delete_by_keys, insert_ignore, keep_last, purge_orphans, upsert

SCHEMA = "k string, v string, w string, _order int"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_updates_inserts_and_keeps(spark):
    target = spark.createDataFrame([("a", "1", "x"), ("b", "2", "y"), (None, "3", "z")], "k string, v string, w string")
    source = spark.createDataFrame([("a", "9", "n", 1), ("c", "5", "m", 1), ("c", None, "o", 2), (None, "7", "q", 1)], SCHEMA)
    out = upsert(target, source, ["k"], update_cols=["v"])
    assert _rows(out) == sorted([("a", "9", "x"), ("b", "2", "y"), ("c", None, "m"), (None, "7", "z")], key=repr)


def test_upsert_is_idempotent(spark):
    source = spark.createDataFrame([("a", "1", "x", 1), ("a", "2", "y", 2)], SCHEMA)
    once = upsert(None, source, ["k"])
    twice = upsert(once, source, ["k"])
    assert _rows(once) == _rows(twice) == [("a", "2", "y")]


def test_insert_ignore_keeps_stored_and_first(spark):
    target = spark.createDataFrame([("a", "1", "x")], "k string, v string, w string")
    source = spark.createDataFrame([("a", "9", "n", 1), ("b", "5", "m", 2), ("b", "6", "o", 1)], SCHEMA)
    assert _rows(insert_ignore(target, source, ["k"])) == [("a", "1", "x"), ("b", "6", "o")]


def test_keep_last_and_delete(spark):
    df = spark.createDataFrame([("a", "1", "x", 3), ("a", "2", "y", 1)], SCHEMA)
    assert _rows(keep_last(df, ["k"])) == [("a", "1", "x")]
    keys = spark.createDataFrame([("a",), (None,)], "k string")
    assert delete_by_keys(df.drop("_order"), keys, ["k"]).count() == 0


def test_purge_orphans_ignores_null_catalog_keys(spark):
    table = spark.createDataFrame([("P", "j1"), ("P", "j2"), ("Q", "j1 ")], "project string, job string")
    catalog = spark.createDataFrame([("P", "j1"), (None, "j2"), ("Q", "j1")], "project string, job string")
    assert _rows(purge_orphans(table, catalog)) == [("P", "j1")]


def test_table_store_publishes_snapshots(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.read("t") is None
    store.write("t", spark.range(3))
    store.write("t", spark.range(2).withColumn("id", F.col("id") + 10), mode="append")
    reopened = TableStore(spark, str(tmp_path / "store"))
    assert sorted(r.id for r in reopened.read("t").collect()) == [0, 1, 2, 10, 11]
