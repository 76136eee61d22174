"""Columns followed through made-up jobs, and searches of made-up call graphs."""

from jobscope.operators import lineage

EDGE = "project string, job string, component string, flow string, column_name string, output string, output_column string"


def frame(spark, schema, *rows, project="P", job="J"):
    return spark.createDataFrame([(project, job, *r) for r in rows], "project string, job string, " + schema)


def test_a_text_names_each_column_once_however_often_it_cites_it():
    text = "row1.id + row1.id2 + xrow1.id"
    assert lineage._read_names(text, ["row1"], [[2]]) == [("row1", "id", True)]
    assert lineage._read_names("xrow1.id", ["row1"], [[2]]) == [("row1", "id", False)]
