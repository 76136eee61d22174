"""Changes between versions, runs around changes, and context values, against plain statements of their rules."""

import datetime as dt
import random
import re
from collections import Counter, defaultdict

from jobscope.operators.history import neighbouring_versions, run_outcomes, version_changes
from jobscope.operators.resolution import resolve_parameters


def test_neighbouring_versions_and_their_changes(spark):
    files = [("P", "J", v, p) for v, p in [("0.9", "a"), ("0.10", "b"), ("0.010", "c"), ("1.0", "d"), ("draft", "e")]] + [("P", "K", "1.0", "f")]
    pairs = neighbouring_versions(spark.createDataFrame(files, "project string, job string, version string, path string"))
    assert {tuple(r)[2:] for r in pairs.collect()} == {("e", "a", "draft", "0.9"), ("a", "b", "0.9", "0.10"), ("b", "d", "0.10", "1.0")}
    held = {"a": {"x": None, "y": "", "z": "1"}, "b": {"x": "", "y": "", "z": "1 "}, "c": {"x": "wrong"}, "d": {"x": ""}, "e": {"x": None, "y": "", "z": "1"}}
    rows = [(p, "c", n, v) for p, values in held.items() for n, v in values.items()]
    out = version_changes(pairs, spark.createDataFrame(rows, "path string, component string, name string, value string"))
    assert {tuple(r)[3:] for r in out.collect()} == {
        ("0.10", "c", "x", "changed", None, ""), ("0.10", "c", "z", "changed", "1", "1 "),
        ("1.0", "c", "y", "removed", "", None), ("1.0", "c", "z", "removed", "1 ", None),
    }


def test_runs_fall_into_the_periods_of_their_job(spark):
    rnd = random.Random(4)
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(hours=n)
    changes = [("P", f"j{rnd.randint(0, 4)}", day(rnd.randint(0, 60))) for _ in range(12)] + [("P", "never run", day(1))]
    runs = []
    for i in range(400):
        start = day(rnd.randint(-5, 70))
        job = "j0" if i % 2 else f"j{rnd.randint(0, 6)}"
        runs += [(i, "P", job, start, rnd.choice([None, start + dt.timedelta(milliseconds=rnd.randint(0, 9999))]), rnd.choice([None, 0, 0, 1]))] * rnd.choice([1, 1, 2])
    got = run_outcomes(
        spark.createDataFrame(runs, "execution_id long, project string, job string, started_ts timestamp_ntz, ended_ts timestamp_ntz, exit_code int"),
        spark.createDataFrame(changes * 2, "project string, job string, changed_ts timestamp_ntz"), splits=4,
    ).collect()
    want = defaultdict(list)
    for _, job, ts in set(changes):
        want[job, ts], want[job, None] = [], []
    for _, _, job, start, end, code in set(runs):
        want[job, max((t for _, j, t in changes if j == job and t <= start), default=None)].append((end and (end - start).total_seconds(), code))
    assert len(got) == len(want) and sum(r.runs for r in got) == 400
    for r in got:
        rows = want[r.job, r.changed_ts]
        times = [s for s, _ in rows if s is not None]
        assert (r.runs, r.failed) == (len(rows), sum(bool(c) for _, c in rows))
        assert r.avg_seconds is None if not times else abs(r.avg_seconds - sum(times) / len(times)) < 1e-6


def test_context_values_are_inserted_once_and_verbatim(spark):
    values = {"a": "x$1\\", "ab": "context.a", "é1": "", "none": None}
    texts = ["context.a", "context.ab /context.a.csv", "mycontext.a x.context.a", "context.é1|context.none|context.none|context.abc", "context. a", "", None, "plain"]
    params = spark.createDataFrame([("P", j, "c", "t", str(i), t) for j in ("J", "K") for i, t in enumerate(texts)],
                                   "project string, job string, component string, component_type string, name string, value string")
    contexts = spark.createDataFrame([("P", "J", "dev", n, v) for n, v in values.items()] + [("P", "J", "prod", "a", "A")],
                                     "project string, job string, environment string, name string, value string")
    got = Counter(tuple(r)[1:] for r in resolve_parameters(params, contexts).collect())
    want = Counter()
    for job, envs in (("J", {"dev": values, "prod": {"a": "A"}}), ("K", {None: {}})):
        for env, known in envs.items():
            for i, t in enumerate(texts):
                left = []
                fill = lambda m: known[m[1]] if known.get(m[1]) is not None else left.append(1) or m[0]
                done = None if t is None else re.sub(r"(?<![\w.])context\.(\w+)", fill, t)
                want[job, "c", "t", str(i), env, done, len(left)] += 1
    assert got == want
