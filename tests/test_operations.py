"""Server load, failing jobs and the audit report, against plain statements of their rules."""

import datetime as dt
import random
from collections import defaultdict

from jobscope.operators.capacity import server_limits, server_load

START = dt.datetime(2025, 3, 29, 20)


def test_server_load_equals_a_count_of_every_half_second(spark):
    rnd = random.Random(5)
    runs = []
    for i in range(150):
        start = START + dt.timedelta(seconds=rnd.randrange(0, 16_000) / 2)
        if i % 3 == 0:
            start = START + dt.timedelta(hours=rnd.randint(0, 5))  # many start or end on the hour, or at midnight
        end = rnd.choice([None, start, start - dt.timedelta(1), *[start + dt.timedelta(seconds=s) for s in (0.5, 60, 3600, 14_400, rnd.randrange(1, 9000) / 2)]])
        runs += [(i, rnd.choice(["a", "a", "b", "c"]), start, end)] * rnd.choice([1, 2])
    runs.append((1000, "long", START, START + dt.timedelta(days=2)))
    limits = {"a": 5, "b": 0, "long": 1}
    got = server_load(
        spark.createDataFrame(runs, "execution_id long, server string, started_ts timestamp_ntz, ended_ts timestamp_ntz"),
        spark.createDataFrame(list(limits.items()), "server string, max_jobs long"),
    ).collect()

    running, touched = defaultdict(int), defaultdict(set)
    for i, server, start, end in set(runs):
        at = start
        while end and at < end:
            running[server, at] += 1
            touched[server, at.date()].add(i)
            at += dt.timedelta(seconds=0.5)
    by_day = defaultdict(list)
    for (server, at), n in running.items():
        by_day[server, at.date()].append(n)
    want = set()
    for (server, day), counts in by_day.items():
        limit = limits.get(server)
        over = None if limit is None else sum(n > limit for n in counts) / 2
        want.add((server, day, len(touched[server, day]), max(counts), len(counts) / 2, limit, over))
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_limits_are_the_smallest_whole_number(spark):
    # Made-up server properties; one record has no value, two are no whole numbers.
    records = [("s1", "max.concurrent.jobs", "12"), ("s1", "max.concurrent.jobs", "9"), ("s1", "max.concurrent.jobs", "-1"), ("s1", "log.dir", "3"),
               ("s2", "max.concurrent.jobs", None), ("s2", "max.concurrent.jobs", "4 "), (None, "max.concurrent.jobs", "1")]
    cells = [("f.csv", i, c, v) for i, r in enumerate(records) for c, v in zip(("server_name", "property", "value"), r)]
    found = server_limits(spark.createDataFrame(cells, "path string, record_no int, column_name string, value string"))
    assert [tuple(r) for r in found.collect()] == [("s1", 9)]
