"""Report queries against brute-force Python on made-up events."""

from __future__ import annotations

import datetime as dt
import random

from logwarden.operators import reports

SCHEMA = "id long, timestamp timestamp, source string, event_type string, src_ip string, user string"
T0 = dt.datetime(2026, 3, 1, 9, 0, 0)


def _events():
    rng = random.Random(5)
    rows = []
    for i in range(600):
        ip = rng.choice(["10.0.0.9"] * 4 + ["10.0.0.1", "10.0.0.2", None])
        user = rng.choice([f"u{k}" for k in range(12)] + [None, ""])
        t = T0 + dt.timedelta(seconds=rng.randint(0, 5400)) if rng.random() > 0.02 else None
        rows.append((i, t, rng.choice(["linux", "windows"]),
                     rng.choice(["auth_failure", "auth_failure", "session"]), ip, user))
    return rows


def test_password_spray_candidates(spark):
    rows = _events()
    got = reports.password_spray_candidates(spark.createDataFrame(rows, SCHEMA), "10 minutes", "5 minutes", 5)
    fails = [(ip, t, user, src) for _, t, src, et, ip, user in rows if et == "auth_failure" and ip and user and t]
    best: dict = {}
    for ip, end, _, _ in fails:
        start = end - dt.timedelta(minutes=10)
        held = [f for f in fails if f[0] == ip and start < f[1] <= end]
        users, slide = len({f[2] for f in held}), end.replace(minute=end.minute - end.minute % 5, second=0)
        found = (users, len(held), start - T0), (ip, start, end, users, len(held), ",".join(sorted({f[3] for f in held})))
        if users >= 5:
            best[ip, slide] = min(best.get((ip, slide), found), found, key=lambda x: (-x[0][0], -x[0][1], x[0][2]))
    want = sorted(x[1] for x in best.values())
    assert sorted(tuple(r) for r in got.collect()) == want
    ordered = [r["distinct_users"] for r in got.collect()]
    assert ordered == sorted(ordered, reverse=True)


def test_password_spray_bursts_lie_anywhere(spark):
    rows = [(m, T0 + dt.timedelta(minutes=m), "linux", "auth_failure", "10.0.0.1", f"u{m}") for m in (3, 5, 7, 9, 11)]
    rows += [(m, T0 + dt.timedelta(minutes=m), "linux", "auth_failure", "10.0.0.2", f"u{m}") for m in (55, 57, 59, 61, 63)]
    got = reports.password_spray_candidates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.src_ip, r.distinct_users, r.failures) for r in got] == [("10.0.0.1", 5, 5), ("10.0.0.2", 5, 5)]
