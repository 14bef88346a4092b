"""Guessing campaigns and daily figures against plain Python, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

from logwarden import schemas
from logwarden.operators.campaigns import guessing_campaigns
from logwarden.plans import daily
from logwarden.sources.store import Store

START = dt.datetime(2026, 3, 2)


def test_campaigns_equal_linked_pairs(spark):
    rng = random.Random(4)
    rows = [(k, START + dt.timedelta(seconds=rng.choice([100, 300]) * rng.randrange(900)), rng.choice(["auth_failure"] * 9 + ["auth_success"]),
             f"10.0.0.{int(rng.paretovariate(0.6)) % 90}", rng.choice(["u", "U"]) + str(rng.randrange(60))) for k in range(700)]
    rows += [(900 + k, START, "auth_failure", a, u) for k, (a, u) in enumerate([("-", "u1"), ("", "u1"), (None, "u1"), ("10.0.0.1", ""), ("10.0.0.1", None)])]
    rows += [(950, None, "auth_failure", "10.0.0.1", "u1")]
    # Exactly the window apart, and one second more.
    day = START + dt.timedelta(days=20)
    rows += [(1000 + k, day + dt.timedelta(seconds=s), "auth_failure", a, u) for k, (s, a, u) in enumerate(
        [(0, "a", "x"), (600, "b", "X"), (1201, "c", "x"), (1201, "c", "y"), (1300, "d", "y")])]
    used = [r for r in rows if r[1] and r[2] == "auth_failure" and r[3] not in (None, "", "-") and r[4]]
    group = {r[0]: r[0] for r in used}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a in used:
        for b in used:
            if (a[3] == b[3] or a[4].lower() == b[4].lower()) and abs((a[1] - b[1]).total_seconds()) <= 600:
                x, y = sorted((root(a[0]), root(b[0])))
                group[y] = x
    want = set()
    for k in {root(r[0]) for r in used}:
        of = [r for r in used if root(r[0]) == k]
        if len({r[3] for r in of}) > 1:
            want.add((k, min(r[1] for r in of), max(r[1] for r in of), len(of), len({r[3] for r in of}), len({r[4].lower() for r in of})))
    events = spark.createDataFrame(rows, "id long, timestamp timestamp, event_type string, src_ip string, user string")
    got = guessing_campaigns(events).collect()
    assert len(want) > 10 and len(got) == len(want) and {tuple(r) for r in got} == want
    assert guessing_campaigns(events.limit(0)).count() == 0


def test_daily_figures_do_not_depend_on_the_loads(spark, tmp_path):
    rng = random.Random(8)
    rows = [(k, rng.choice([None] + [START + dt.timedelta(days=rng.randrange(5), hours=rng.randrange(24)) for _ in range(9)]),
             rng.choice(["linux", "network"]), rng.choice(["auth_failure", "other", None]), rng.choice([None, *"abcdefghijkl"]), rng.randint(1, 5))
            for k in range(150)]
    want = set()
    for source in ("linux", "network", "all"):
        of = [(r[1] and r[1].date(), *r) for r in rows if source in (r[2], "all")]
        for day in {r[0] for r in of}:
            here = [r for r in of if r[0] == day]
            to_date = len({r[5] for r in of if r[0] and day and r[0] <= day and r[5]}) if day else None
            want.add((day, source, len(here), sum(r[6] == 5 for r in here), sum(r[4] == "auth_failure" for r in here),
                      len({r[5] for r in here if r[5]}), to_date))

    def load(part):
        given = spark.createDataFrame(part, "id long, timestamp timestamp, source string, event_type string, src_ip string, severity int")
        return given.selectExpr(*[n if n in given.columns else f"CAST(NULL AS {t.simpleString()}) AS {n}" for n, t in schemas.UNIFIED_FIELDS])

    late_first = sorted(rows, key=lambda r: r[1] or START, reverse=True)
    for name, parts in (("whole", [rows + rows[:9]]), ("parts", [late_first[:60], late_first[40:110], [], late_first[100:], rows[:20]])):
        store = Store(spark, str(tmp_path / name))
        for part in parts:
            figures = daily.refresh_daily_figures(store, load(part))
        got = figures.collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want
    # A load rewrites the files of its own days alone.
    files = lambda: {f: f.stat().st_mtime_ns for f in (tmp_path / "parts" / "daily_figures").glob("day=*/*.parquet")}
    before = files()
    daily.refresh_daily_figures(store, load([(999, START, "linux", "other", "new", 1)]))
    assert {f.parent.name for f in before.keys() ^ files().keys()} == {"day=2026-03-02"}
