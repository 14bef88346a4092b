"""Rolling failure counts, look-backs and episodes against brute-force Python."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from logwarden.operators import rolling

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _rows():
    """A hot address with many failures in one second, a spread address, nulls and successes."""
    rng = random.Random(7)
    rows, i = [], 0
    for _ in range(40):                      # hot address: 40 failures in the same second
        rows.append((i, "10.0.0.1", T0, True, False)); i += 1
    for _ in range(150):                     # spread over an hour, failures and successes
        ip = rng.choice(["10.0.0.2", "10.0.0.3", "10.0.0.1"])
        t = T0 + dt.timedelta(seconds=rng.randint(0, 3600))
        fail = rng.random() < 0.7
        rows.append((i, ip, t, fail, not fail)); i += 1
    rows += [(i, None, T0, True, False), (i + 1, "10.0.0.2", None, True, False),
             (i + 2, "10.0.0.4", T0, False, True)]
    return rows


def _frame(spark):
    return spark.createDataFrame(_rows(), "id long, ip string, ts timestamp, fail boolean, ok boolean")


def test_trailing_five_minutes_matches_brute_force(spark):
    got = {r["id"]: r["n"] for r in rolling.with_rolling_failures(
        _frame(spark), "ip", "ts", "id", F.col("fail"), 300, "n").collect()}
    rows = _rows()
    assert len(got) == len(rows)
    for i, ip, t, fail, _ in rows:
        if not fail or ip is None or t is None:
            assert got[i] == 0
            continue
        expected = sum(1 for j, ip2, t2, f2, _ in rows
                       if f2 and ip2 == ip and t2 is not None
                       and t - dt.timedelta(seconds=300) < t2 <= t and (t2 < t or j <= i))
        assert got[i] == expected, i


def test_success_after_fail_matches_brute_force(spark):
    out = rolling.with_success_after_fail(_frame(spark), "ip", "ts", F.col("fail"), F.col("ok"), 3600)
    got = {r["id"]: (r["prior_failures"], r["success_after_fail"]) for r in out.collect()}
    rows = _rows()
    for i, ip, t, _, ok in rows:
        if not ok or ip is None or t is None:
            assert got[i] == (0, False)
            continue
        n = sum(1 for _, ip2, t2, f2, _ in rows
                if f2 and ip2 == ip and t2 is not None and t - dt.timedelta(seconds=3600) < t2 <= t)
        assert got[i] == (n, n >= 3), i


def test_episodes_split_on_quiet_gaps(spark):
    fails = _frame(spark).filter("fail").withColumn("user", F.lit("u"))
    out = rolling.failure_episodes(fails, "ip", "ts", 300, {"users": "user"}).collect()
    by_ip: dict = {}
    for _, ip, t, fail, _ in _rows():
        if fail and ip is not None and t is not None:
            by_ip.setdefault(ip, []).append(t)
    expected = []
    for ip, times in by_ip.items():
        times.sort()
        start, end, n = times[0], times[0], 1
        for t in times[1:]:
            if (t - end).total_seconds() > 300:
                expected.append((ip, start, end, n))
                start, n = t, 0
            end, n = t, n + 1
        expected.append((ip, start, end, n))
    assert sorted((r["ip"], r["start_time"], r["end_time"], r["failures"]) for r in out) == sorted(expected)
    assert all(r["users"] == 1 for r in out)


def test_first_crossing_and_peak(spark):
    counted = rolling.with_rolling_failures(_frame(spark), "ip", "ts", "id", F.col("fail"), 300, "n") \
        .withColumn("flag", F.col("n") >= 5)
    out = {r["ip"]: r for r in rolling.first_crossings(counted, "ip", "ts", "id", "n", "flag", []).collect()}
    rows = sorted((r for r in counted.collect() if r["ts"] is not None), key=lambda r: (r["ts"], r["id"]))
    for ip, r in out.items():
        flagged = [x for x in rows if x["ip"] == ip and x["flag"]]
        assert r["ts"] == flagged[0]["ts"] and r["n"] == flagged[0]["n"]
        assert r["peak_failures"] == max(x["n"] for x in flagged)


def test_counts_and_episodes_across_long_times_and_fractions(spark):
    """Times with fractions of a second, some exactly one look-back apart, over many hours."""
    rng = random.Random(11)
    start = dt.datetime(2026, 3, 1, 11, 50)
    times = [start + dt.timedelta(microseconds=rng.randint(0, 9 * 3600 * 10**6)) for _ in range(250)]
    times += [t + dt.timedelta(seconds=300) for t in times[:80]]
    times += [dt.datetime(2026, 3, 1, 12), dt.datetime(2026, 3, 1, 11, 55), dt.datetime(2026, 3, 1, 12)]
    rows = [(i, "10.0.0.1", t) for i, t in enumerate(times)]
    frame = spark.createDataFrame(rows, "id long, ip string, ts timestamp")
    got = {r["id"]: r["n"] for r in rolling.with_rolling_failures(
        frame, "ip", "ts", "id", F.lit(True), 300, "n").collect()}
    back = dt.timedelta(seconds=300)
    assert got == {i: sum(t - back < u <= t and (u < t or j <= i) for j, _, u in rows) for i, _, t in rows}
    for gap in (300, 2000):
        found = rolling.failure_episodes(frame, "ip", "ts", gap).collect()
        runs = []
        for t in sorted(times):
            if runs and (t - runs[-1][1]) <= dt.timedelta(seconds=gap):
                runs[-1] = (runs[-1][0], t, runs[-1][2] + 1)
            else:
                runs.append((t, t, 1))
        assert sorted((r["start_time"], r["end_time"], r["failures"]) for r in found) == runs
