"""Call levels, shared labels and refreshed folders on made-up rows."""

from pyspark.sql import Row
from jobscope.plans.snapshot import snapshot


def test_files_landed_later_are_seen(spark, tmp_path):
    table = str(tmp_path / "load_dates.parquet")
    spark.createDataFrame([Row(lastexecutiondate="2024-01-01 00:00:00")]).write.parquet(table)
    first = snapshot(spark, str(tmp_path))
    assert snapshot(spark, str(tmp_path)) is first
    spark.createDataFrame([Row(lastexecutiondate="2024-02-01 00:00:00")]).write.mode("append").parquet(table)
    later = snapshot(spark, str(tmp_path))
    assert later is not first and later.run_ts_value.month == 2
