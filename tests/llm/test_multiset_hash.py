"""Multiset fingerprints: order of paragraphs, insertion and deletion, likeness, and odd texts."""

import numpy as np
from pyspark.sql import functions as F

from jobscope.llm import multiset_hash as M
from tests.llm.rows import documents, odd_texts


def test_fingerprints_are_equal_exactly_for_equal_paragraphs(spark):
    texts = odd_texts()
    texts += ["\n".join(reversed((t or "").split("\n"))) for t in texts]
    rows = documents(spark, texts).select("doc_id", M.fingerprint("text").alias("mark")).collect()
    classes = {}
    for r in rows:
        classes.setdefault(bytes(r.mark), set()).add(tuple(sorted(M.paragraphs(texts[r.doc_id]))))
    assert all(len(c) == 1 for c in classes.values())
    assert len(classes) == len({tuple(sorted(M.paragraphs(t))) for t in texts})


def test_insertion_and_deletion_equal_a_new_hash(spark):
    cases = [("one\ntwo", "three", "two"), ("same\nsame", "same", "same"), ("", "a", ""), ("x" * 3_000_000, "y\nz", "x" * 3_000_000), (None, None, None)]
    rows = spark.createDataFrame(cases, "text string, added string, removed string")
    mark = M.fingerprint
    both = F.concat_ws("\n", "text", "added")
    out = rows.select(
        mark(both).alias("whole"), M.plus(mark("text"), mark("added")).alias("sum"),
        mark("text").alias("old"), M.plus(M.minus(mark("text"), mark("removed")), mark("removed")).alias("back"),
        M.plus(mark("text"), F.lit(None).cast("binary")).alias("none"),
    ).collect()
    assert len(out) == len(cases) and all(r["whole"] == r["sum"] and r["old"] == r["back"] and r["none"] is None for r in out)


def test_counters_do_not_depend_on_block_size(monkeypatch):
    texts = [t or "" for t in odd_texts(5)]
    whole = M.text_fingerprints(texts)
    monkeypatch.setattr(M, "_BLOCK", 97)
    assert M.text_fingerprints(texts) == whole == [M.text_fingerprints([t])[0] for t in texts]


def test_likeness_follows_shared_text(spark):
    rnd = np.random.default_rng(2)
    made = lambda n: "\n".join("".join(rnd.choice(list("abcdefgh "), 80)) for _ in range(n))
    a, b = made(40), made(40)
    lines = a.split("\n")
    cases = [(a, "\n".join(lines[::-1])), (a, "\n".join(lines[:20]) + "\n" + b[:1600]), (a, b), ("", ""), ("", a), (None, "")]
    rows = spark.createDataFrame(cases, "a string, b string").select(M.likeness(M.fingerprint("a"), M.fingerprint("b")).alias("s"), F.lit(None).cast("binary").alias("n"))
    same, half, other, empty, one, null = [r.s for r in rows.collect()]
    assert same == empty == null == 1.0 and one == 0.0 and 0.3 < half < 0.7 and other < 0.3
    assert [r[0] for r in rows.select(M.likeness("n", "n")).collect()] == [None] * len(cases)


def test_empty_table(spark):
    assert documents(spark, []).select(M.fingerprint("text")).collect() == []
