"""Column helpers: versions, file-name identity, flags, integers, images, CSV cells."""

import base64
import struct

from pyspark.sql import functions as F
from jobscope.functions.text import flag, flag_false_unless_true, flag_true_unless_false, whole_number
from jobscope.functions.versions import LEXICAL, context_identity, job_identity, version_key
from jobscope.operators.versions import latest_version
from jobscope.sources.csv_cells import csv_cells


def test_numeric_and_lexical_versions(spark):
    rows = [("p", "j", v, f"/x/{v}") for v in ["0.9", "0.10", "1.0", "0.12", "unknown", "1.0.0", "1"]]
    df = spark.createDataFrame(rows, "project string, job string, version string, path string")
    top = latest_version(df, ["project", "job"]).collect()[0]
    assert (top.version, top.versions) == ("1.0.0", 7)
    lex = latest_version(df, ["project", "job"], order=LEXICAL).collect()[0]
    assert lex.version == "unknown"
    ordered = (
        df.withColumn("k", version_key(F.col("version"))).orderBy("k").select("version").collect()
    )
    assert [r.version for r in ordered] == ["unknown", "0.9", "0.10", "0.12", "1", "1.0", "1.0.0"]


def test_version_ties_go_to_smallest_path(spark):
    rows = [("p", "j", "0.10", "/b/x"), ("p", "j", "0.010", "/a/x"), ("q", "j", "0.2", "/c")]
    df = spark.createDataFrame(rows, "project string, job string, version string, path string")
    got = sorted((r.project, r.path) for r in latest_version(df, ["project", "job"]).collect())
    assert got == [("p", "/a/x"), ("q", "/c")]


def test_job_and_context_identity(spark):
    paths = ["w/SALES/process/f/SALES.load_orders_0.10.item", "w/P/process/f/job_0.1.item", "w/P/process/f/noext",
             "w/P/process/f/P.chargement clientèle 3_0.2.item"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    ids = job_identity(F.col("path"))
    got = [tuple(r) for r in df.select(ids["project"], ids["job"], ids["version"]).collect()]
    assert got == [("SALES", "load_orders", "0.10"), ("job_0", "", "1"), ("noext", None, None),
                   ("P", "chargement clientèle 3", "0.2")]
    ctx = spark.createDataFrame([("w/FIN/context/CTX_A_1_0.3.item",), ("w/FIN/context/plain.item",)], "path string")
    c = context_identity(F.col("path"))
    got = [tuple(r) for r in ctx.select(c["project"], c["name"], c["version"]).collect()]
    assert got == [("FIN", "CTX_A_1", "0.3"), ("FIN", "plain", "unknown")]


def test_flags_and_whole_numbers(spark):
    vals = ["true", "false", "TRUE", "False", "1", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = df.select(flag("v"), flag_true_unless_false("v"), flag_false_unless_true("v")).collect()
    assert [tuple(r) for r in got] == [
        (True, True, True), (False, False, False), (None, True, False), (None, True, False),
        (None, True, False), (None, True, False), (None, True, False),
    ]
    nums = spark.createDataFrame([(v,) for v in ["12", " 7", "-3", "", "1.5", "x", "99999999999", None]], "v string")
    assert [r[0] for r in nums.select(whole_number("v")).collect()] == [12, 7, -3, None, None, None, None, None]


def _png(w, h):
    return b"\x89PNG\r\n\x1a\n" + struct.pack(">I", 13) + b"IHDR" + struct.pack(">II", w, h) + b"\x08\x02\x00\x00\x00"


def _gif(w, h):
    return b"GIF89a" + struct.pack("<HH", w, h) + b"\x00\x00\x00"


def _bmp(w, h):
    return b"BM" + b"\x00" * 12 + struct.pack("<I", 40) + struct.pack("<ii", w, -h) + b"\x00" * 28


def _jpeg(w, h):
    app0 = b"\xff\xe0" + struct.pack(">H", 16) + b"JFIF\x00" + b"\x01\x01\x00\x00\x01\x00\x01\x00\x00"
    sof = b"\xff\xc0" + struct.pack(">HBHHB", 11, 8, h, w, 1) + b"\x01\x11\x00"
    return b"\xff\xd8" + app0 + sof + b"\xff\xd9"


def test_csv_cells(spark):
    # Made-up exports for the test: one with ',' and quoted fields, one with ';', one empty.
    content = 'a,b,c\n1,"x, y","multi\nline"\n2,,"say ""hi"""\n3\n'
    other = "k;v\nr1;10\n"
    df = spark.createDataFrame([("one.csv", content), ("two.csv", other), ("empty.csv", "")], "path string, content string")
    got = sorted(tuple(r) for r in csv_cells(df).collect())
    assert got == sorted([
        ("one.csv", 1, "a", "1"), ("one.csv", 1, "b", "x, y"), ("one.csv", 1, "c", "multi\nline"),
        ("one.csv", 2, "a", "2"), ("one.csv", 2, "b", None), ("one.csv", 2, "c", 'say "hi"'),
        ("one.csv", 3, "a", "3"), ("one.csv", 3, "b", None), ("one.csv", 3, "c", None),
        ("two.csv", 1, "k", "r1"), ("two.csv", 1, "v", "10"),
    ])
