"""Account and incident reports on made-up events with known answers."""

from __future__ import annotations

import datetime as dt
import random

from logwarden.operators import accounts, rules

SCHEMA = ("id long, timestamp timestamp, source string, event_type string, raw_event_type string, "
          "src_ip string, user string")
T0 = dt.datetime(2026, 3, 1, 22, 30)


def _events():
    rng = random.Random(3)
    kinds = [("auth_success", "EventID_4624")] * 4 + [("auth_failure", "EventID_4625")] * 6 + [
        ("brute_force", "EventID_4740"), ("brute_force", "pam_tally"), ("session", "EventID_4634")]
    rows = []
    for i in range(500):
        t = T0 + dt.timedelta(seconds=rng.randrange(0, 6 * 3600, 60)) if rng.random() > 0.03 else None
        event_type, raw = rng.choice(kinds)
        rows.append((i, t, rng.choice(["linux", "windows"]), event_type, raw,
                     rng.choice(["10.0.0.1", "10.0.0.2", "10.0.0.3", "10.0.0.4", "-", "", None]),
                     rng.choice(["ana", "Ana", "bo", "cy", "di", "", None])))
    return rows


def test_new_source_for_user(spark):
    seen: dict = {}
    for _, t, _, event_type, _, ip, user in _events():
        if event_type == "auth_success" and t and user and ip and ip != "-":
            seen.setdefault((user.lower(), ip), []).append(t)
    want = sorted((min(ts).date(), user, ip, min(ts), sum(t.date() == min(ts).date() for t in ts),
                   sum(min(other) < min(ts) for (u, _), other in seen.items() if u == user))
                  for (user, ip), ts in seen.items())
    got = accounts.new_source_for_user(spark.createDataFrame(_events(), SCHEMA))
    assert sorted(tuple(r) for r in got.collect()) == want


def test_account_lockout_chains(spark):
    rows = [(i, t, s, e, raw, ip if ip and ip != "-" else None, u.lower() if s == "windows" else u)
            for i, t, s, e, raw, ip, u in _events() if t and u]
    locks = [r for r in rows if r[4] in ("EventID_4740", "pam_tally")]
    led: dict = {}
    for _, t, source, event_type, _, ip, user in rows:
        later = [(lock[1], lock[0]) for lock in locks if (lock[2], lock[6]) == (source, user) and lock[1] >= t]
        if event_type == "auth_failure" and later and min(later)[0] - t < dt.timedelta(hours=1):
            led.setdefault(min(later)[1], {}).setdefault(ip, []).append(t)
    want = {(i, t, s, u, ip, len(ts), min(ts, default=None), max(ts, default=None))
            for i, t, s, _, _, _, u in locks for ip, ts in led.get(i, {None: []}).items()}
    got = [tuple(r) for r in accounts.account_lockout_chains(spark.createDataFrame(_events(), SCHEMA)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_incidents_and_daily_hits(spark):
    hour = dt.timedelta(hours=1)
    hits = spark.createDataFrame([
        (1, "a", 3, T0, "linux", "10.0.0.1", "ana"), (2, "b", 5, T0 + hour, "windows", "10.0.0.1", "Ana"),
        (3, "a", 3, T0 + 2 * hour + dt.timedelta(microseconds=1), "linux", "10.0.0.1", None),
        (4, "a", 3, None, "linux", "10.0.0.1", "ana"), (5, "a", 3, T0, "linux", "-", "ana"),
        (6, "a", 3, T0, "linux", None, "ana")],
        "event_id long, rule_name string, severity int, timestamp timestamp, source string, src_ip string, user string")
    last = T0 + 2 * hour + dt.timedelta(microseconds=1)
    assert sorted(tuple(r) for r in rules.group_incidents(hits).collect()) == [
        ("10.0.0.1", T0, T0 + hour, 2, ["linux", "windows"], ["a", "b"], 2, 5),
        ("10.0.0.1", last, last, 1, ["linux"], ["a"], 0, 3)]
    assert {tuple(r) for r in rules.rule_hits_per_day(hits).collect()} == {
        (None, "a", 1, 3), (T0.date(), "a", 3, 3), (T0.date(), "b", 1, 5), (last.date(), "a", 1, 3)}


def test_trace_compromised_logins_equals_a_search_of_all_logins(spark):
    rng = random.Random(8)
    rows = []
    for i in range(1500):
        kind = rng.choice(["ssh_accepted", "ssh_accepted", "sudo_command", "su_success", "useradd", "usermod", "ssh_session"])
        t = T0 + dt.timedelta(seconds=rng.randrange(0, 9 * 3600, 600), microseconds=rng.choice([0, 0, 0, 1])) if rng.random() > 0.03 else None
        rows.append((i, t, rng.choice(["web", "db", "WEB", None]), kind, rng.choice(["ana", "Ana", "bo", "root", None]), f"10.0.0.{i % 7}",
                     "ls" if kind == "sudo_command" else None, kind in ("sudo_command", "su_success"), i % 9, kind == "ssh_accepted" and i % 3 == 0))
    lines = spark.createDataFrame(rows, "line_id long, timestamp timestamp, host string, kind string, user string, ip string, command string, "
                                        "is_privilege_op boolean, prior_failures long, success_after_fail boolean")
    for window in (3600, 1200, 7200):
        want = []
        for a in rows:
            if not a[1] or not a[2] or not (a[7] or a[3] in ("useradd", "usermod")):
                continue
            fits = [x for x in rows if x[9] and x[1] and x[2] == a[2] and 0 <= (a[1] - x[1]).total_seconds() <= window
                    and (not a[7] or a[4] and x[4] == a[4])]
            if fits:
                x = max(fits, key=lambda x: (x[1], -x[0]))
                want.append((a[0], a[1], a[3], a[6], x[0], x[1], x[2], x[4], x[5], x[8]))
        got = accounts.trace_compromised_logins(lines, window)
        assert len(want) > 100 and sorted(tuple(r) for r in got.collect()) == want
