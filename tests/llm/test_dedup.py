"""Deduplication operators against plain statements of their rules."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from jobscope.llm import exact_dedup, line_dedup, simhash, suffix_dedup
from jobscope.llm.reference_sql import EXACT_DUPLICATES_SQL
from tests.llm.rows import SCHEMA, documents, odd_texts

TEXTS = odd_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, TEXTS).cache()


def test_exact_groups(docs):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), i))
    want = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    assert set(map(tuple, exact_dedup.duplicate_groups(docs).collect())) == want
    documents = docs.toPandas()  # read by the query below
    assert set(duckdb.sql(EXACT_DUPLICATES_SQL).fetchall()) == want and len(documents) == len(want)


def test_filter_lets_every_repeat_through(spark):
    rows = spark.createDataFrame([(h,) for h in [*range(5000), *range(0, 5000, 50)]], "h long").selectExpr("xxhash64(h) AS h")
    found = exact_dedup.maybe_repeated(rows, "h", exact_dedup.repeat_filter(rows, "h", rows.count())).groupBy("h", "maybe").count().collect()
    assert all(r.maybe for r in found if r["count"] > 1)
    assert sum(not r.maybe for r in found) > 4800


def test_repeated_bytes(docs):
    data = [(t or "").encode() for t in TEXTS]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    want = set()
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for s in range(len(d) - 199):
            if seen[d[s : s + 200]] > 1:
                gone[s : s + 200] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~gone])
        want.add((i, len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    assert set(map(tuple, suffix_dedup.repeated_bytes(docs).collect())) == want


def test_pieces_with_many_zones_are_counted_alike(docs, monkeypatch):
    whole = set(map(tuple, suffix_dedup.repeated_bytes(docs).collect()))
    monkeypatch.setattr(suffix_dedup, "SORTED_ZONES", 2)
    assert set(map(tuple, suffix_dedup.repeated_bytes(docs).collect())) == whole


def test_deep_shallow_order():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 2, (400, 96), np.uint8)
    rows[100:200] = rows[:100]
    rows[200:300, :90] = rows[0, :90]
    order, common = suffix_dedup.sort_strings(rows)
    ranked = [rows[i].tobytes() for i in order]
    assert ranked == sorted(ranked) and sorted(order.tolist()) == list(range(400))
    assert common.tolist() == [next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), 96) for a, b in zip(ranked, ranked[1:])]


def test_near_duplicate_components(docs):
    marks = [simhash.fingerprint(t or "") for t in TEXTS]
    root = list(range(len(marks)))
    for _ in marks:
        for i, a in enumerate(marks):
            root[i] = min(root[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 3)
    want = {(i, f"{m:016x}", r) for i, (m, r) in enumerate(zip(marks, root))}
    assert set(map(tuple, simhash.near_duplicate_groups(docs).collect())) == want
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(root)


@pytest.mark.parametrize("distance", [1, 3, 5])
def test_no_close_pair_is_missed(spark, distance):
    rng = np.random.default_rng(distance)
    marks = {int(m) for m in rng.integers(-(1 << 63), 1 << 63, 40)}
    for m in list(marks):
        for k in range(1, 7):
            flips = sum(1 << int(b) for b in rng.choice(64, k, replace=False))
            marks.add(((m % (1 << 64)) ^ flips) - (1 << 64) * (((m % (1 << 64)) ^ flips) >> 63))
    far = lambda a, b: ((a ^ b) % (1 << 64)).bit_count()
    want = {(a, b) for a in marks for b in marks if a < b and far(a, b) <= distance}
    assert set(map(tuple, simhash.close_pairs(spark.createDataFrame([(m,) for m in marks], "fp long"), distance).collect())) == want


def without_later_runs(texts):
    """Texts by number, without any run of 50 words or more, from a line with words to another, that occurred before."""
    seen, want = set(), {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if lines[a].split() and lines[b - 1].split() and sum(len(x.split()) for x in lines[a:b]) >= 50:
                    run = tuple(x.strip() for x in lines[a:b])
                    gone |= set(range(a, b)) if run in seen else set()
                    seen.add(run)
        left = "\n".join(x for k, x in enumerate(lines) if k not in gone)
        if not gone or left.strip():
            want[i] = left if gone else text
    return want


def test_later_runs_of_lines_go(docs):
    kept = line_dedup.drop_repeated_runs(docs)
    assert kept.columns == docs.columns and {r.doc_id: r.text for r in kept.collect()} == without_later_runs(TEXTS)


def test_repeated_runs_go_to_their_last_line(spark):
    rnd = random.Random(5)
    line = lambda k: " ".join(str(rnd.random()) for _ in range(k))
    pool = [line(k) for k in (60, 40, 9, 55, 20, 30, 1, 70)] + ["", " "]
    texts = ["\n".join([line(3), *pool[:2], line(60)]), "\n".join([line(4), *pool[:2], line(70)])]
    for _ in range(150):
        at = rnd.randrange(len(pool))
        texts.append("\n".join([line(rnd.randint(1, 60)), *(pool[at:] + pool)[: rnd.randint(1, 6)], *rnd.choices(pool, k=rnd.randint(0, 3)), line(5)]))
    want = without_later_runs(texts)
    assert want[1] == "\n".join([texts[1].split("\n")[0], texts[1].split("\n")[-1]])
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_runs(documents(spark, texts)).collect()} == want


def test_every_window_selects_its_smallest_hash():
    rng = np.random.default_rng(3)
    for _ in range(200):
        hashes, words = rng.integers(0, 9, 30).tolist(), rng.integers(0, 20, 30).tolist()
        for first, past, chosen in line_dedup.windows(hashes, words, 50):
            assert chosen == min((i for i in range(first, past) if words[i]), key=hashes.__getitem__)


def test_short_passage_behind_different_lines(spark):
    line = lambda name: " ".join(f"{name}{i}" for i in range(13))
    shared = [line(c) for c in "abcd"]
    texts = [text for k in range(40) for text in ("\n".join([line(f"x{k}y"), *(s + str(k) for s in shared)]), "\n".join([*(s + str(k) for s in shared), line(f"z{k}y")]))]
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_runs(documents(spark, texts)).collect()}
    assert kept == {i: line(f"z{i // 2}y") if i % 2 else t for i, t in enumerate(texts)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (exact_dedup.duplicate_groups, suffix_dedup.repeated_bytes, simhash.near_duplicate_groups, simhash.keep_one_per_group, line_dedup.drop_repeated_runs):
        assert result(none).collect() == []


def test_repeated_rows_and_rows_without_id(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text), (None, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in suffix_dedup.repeated_bytes(docs).collect()) == [0, 0, *[len(text)] * 3]
    assert sorted((r.group_size, r.keep_id) for r in exact_dedup.duplicate_groups(docs).where("keep_id is not null").collect()) == [(4, 1)] * 4
    assert simhash.keep_one_per_group(docs).where("doc_id is not null").count() == 2
    assert line_dedup.drop_repeated_runs(docs).count() == 4
