"""Landing files from a directory tree."""

import datetime as dt

import pytest

from jobscope.plans.snapshot import Snapshot
from jobscope.schemas import LANDING
from jobscope.sources.csv_cells import csv_cells
from jobscope.sources.landings import classify, is_well_formed, latest_status, with_content


def landing(spark, files):
    """A landing table of made-up captures: path, content and capture day."""
    rows = [(p, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, day), len(c), c) for p, c, day in files]
    return spark.createDataFrame(rows, LANDING)


@pytest.mark.parametrize(
    "content, good",
    [
        ("<a><b/></a>", True),
        ('<?xml version="1.0" encoding="UTF-8"?>\n<!-- note --><a/>\n<!-- end -->\n', True),
        ("<a><b/></a> junk", False),
        ("<a/><b/>", False),
        ("<a><b/></a><c", False),
        ("<a><b></a>", False),
        ("<x:a/>", False),
        ('<x:a xmlns:x="t" x:b="1" xml:lang="fr"/>', True),
        ('<!DOCTYPE a [<!ENTITY e "v">]><a b="&e;">&e;</a>', True),
        ("<a>&e;</a>", False),
        ("", False),
    ],
)
def test_whole_text_must_be_one_document(content, good):
    assert is_well_formed(content) is good


def test_damaged_newest_version_falls_back_and_byte_order_marks_are_accepted(spark):
    # Made-up job files: the newest version has text behind its root element.
    job = '<talendfile:ProcessType xmlns:talendfile="t"/>'
    files = [
        ("workspace/S/process/L/S.load_0.1.item", job, 1),
        ("workspace/S/process/L/S.load_0.2.item", "\ufeff" + job, 1),
        ("workspace/S/process/L/S.load_0.3.item", job + " tail", 1),
    ]
    s = Snapshot(spark, "", tables={"job_items": landing(spark, files)})
    assert [(r.job, r.version, r.versions) for r in s.latest_job_versions().collect()] == [("load", "0.2", 2)]
    assert sorted(r.version for r in s.all_jobs.collect()) == ["0.1", "0.2"]
    assert [r.version for r in s.jobs.collect()] == ["0.2"]


def test_entities_of_a_file_are_replaced(spark):
    # Made-up job and context files that declare their own entities and a default attribute.
    job = """<?xml version="1.0"?><!DOCTYPE t:P [<!ENTITY table "a &lt; b"><!ENTITY all "x &table;"><!ATTLIST node componentName CDATA "tRow">]>
<t:P xmlns:t="t"><node><elementParameter field="TEXT" name="UNIQUE_NAME" value="tRow_1"/>
<elementParameter field="MEMO" name="QUERY" value="&quot;&all;&quot;&#10;\u00e9"/></node></t:P>"""
    context = """<!-- one --><?two three?><!-- four --><!DOCTYPE x [<!ENTITY v "dev">]>
<talendfile:ContextType xmlns:talendfile="t" name="&v;"><contextParameter name="db" value="&v;_db"/></talendfile:ContextType>"""
    tables = {
        "job_items": landing(spark, [("workspace/S/process/L/S.load_0.1.item", job, 1)]),
        "context_items": landing(spark, [("workspace/S/context/L/db_0.1.item", context, 1)]),
    }
    s = Snapshot(spark, "", tables=tables)
    node = s.jobs.first().doc.node[0]
    assert (node._componentName, [p._value for p in node.elementParameter]) == ("tRow", ["tRow_1", '"x a < b"\n\u00e9'])
    environment = s.contexts.first().environments[0]
    assert (environment._name, [p._value for p in environment.contextParameter]) == ("dev", ["dev_db"])


def test_csv_cells_of_a_large_export(spark):
    n = 100_000
    text = 'name,"va""lue",note\r\n' + "".join(f'"k{i}","a, ""b""\n{i}",\n' for i in range(n)) + "\nlast"
    cells = csv_cells(landing(spark, [("jobs.csv", text, 1), ("empty.csv", "", 1), ("semi.csv", "a;b,c\n1;;3\n", 1)]))
    assert cells.filter("path = 'jobs.csv'").count() == 3 * (n + 1)
    got = {(r.record_no, r.column_name): r.value for r in cells.filter(f"path <> 'jobs.csv' or record_no in (2, {n + 1})").collect()}
    assert got == {
        (2, "name"): "k1", (2, 'va"lue'): 'a, "b"\n1', (2, "note"): None,
        (n + 1, "name"): "last", (n + 1, 'va"lue'): None, (n + 1, "note"): None,
        (1, "a"): "1", (1, "b,c"): None,
    }


def test_contents_are_those_of_the_latest_capture_once(spark):
    # Made-up captures for the test: a later version, copies of one capture, a byte order mark, a broken file.
    files = [
        ("w/P/process/x/P.a_0.1.item", "<a/>", 1), ("w/P/process/x/P.a_0.1.item", "<a><b/></a>", 2),
        ("w/P/process/x/P.b_0.1.item", "<b/>", 1), ("w/P/process/x/P.b_0.1.item", "<b/>", 1), ("w/P/process/x/P.b_0.1.item", "<b/>", 1),
        ("w/P/process/x/P.c_0.1.item", "\ufeff<c/>", 1), ("w/P/process/x/P.d_0.1.item", "<d>", 1), ("w/P/process/x/P.e_0.1.item", "", 1),
    ]
    captures = landing(spark, files)
    status = latest_status(captures, "job")
    found = {r.name: (r.captures, r.copies, r.reason) for r in status.collect()}
    assert found == {"a": (2, 1, None), "b": (3, 3, None), "c": (1, 1, None), "d": (1, 1, "malformed"), "e": (1, 1, "empty")}
    good = status.filter("reason is null").select("name", "path", "last_captured_ts", "copies")
    assert sorted((r.name, r.content) for r in with_content(good, captures).collect()) == [("a", "<a><b/></a>"), ("b", "<b/>"), ("c", "<c/>")]


def test_judging_files_never_sorts_or_moves_their_content(spark, capsys):
    captures = landing(spark, [("w/P/process/x/P.a_0.1.item", "<a/>", 1)])
    Snapshot(spark, "", tables={"job_items": captures}).file_status("job_items").explain()
    steps = [line for line in capsys.readouterr().out.splitlines() if any(s in line for s in ("Aggregate", "Sort", "Exchange"))]
    assert steps and not [line for line in steps if "content#" in line]


def test_contents_are_looked_up_without_sorting_them(spark, capsys):
    captures = landing(spark, [("w/P/process/x/P.a_0.1.item", "<a/>", 1)])
    good = latest_status(captures, "job").select("name", "path", "last_captured_ts", "copies")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for more files than can be broadcast
    try:
        Snapshot(spark, "", tables={"job_items": captures})._with_content(good.select("name", "path"), "job_items").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    plan = capsys.readouterr().out
    joins = [line for line in plan.splitlines() if "Join [" in line and "last_captured_ts" in line]
    assert joins and all("ShuffledHashJoin" in line for line in joins)
