"""Every report over events and anomalies against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest

from logwarden import schemas
from logwarden.operators import reports, rules

SOURCES = {"linux": ["auth_failure", "auth_success", "privilege_op", "account_change"],
           "network": ["net_normal", "c2_beacon", "exfiltration", "recon"],
           "windows": ["auth_failure", "log_cleared", "privilege_op", "session"]}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    found = []
    for k in range(500):
        source = rng.choice(list(SOURCES))
        time = dt.datetime(2026, 3, 2) + dt.timedelta(minutes=rng.randrange(4000)) if rng.random() < 0.95 else None
        hour = time.hour if time else 12
        found.append(SimpleNamespace(
            id=k, timestamp=time, source=source, event_type=rng.choice(SOURCES[source]),
            src_ip=rng.choice([None, "192.0.2.1", "192.0.2.1", *[f"10.0.0.{n}" for n in range(25)]]), dst_ip=None,
            src_port=None, dst_port=None, user=rng.choice(["ana", "bo", None]), severity=rng.choice([1, 1, 2, 3, 4, 5]),
            is_anomaly_hint=rng.random() < 0.2, hour_of_day=hour, is_night=int(time is not None and (hour >= 22 or hour <= 5)),
            is_weekend=0, failed_last_5min=rng.randrange(8), bytes_total=0, duration_sec=0.0,
            raw_event_type=f"raw{k % 5}", extra=None, score=-(k * 7 % 64) / 64))
    return found


@pytest.fixture(scope="module")
def events(spark, rows):
    return spark.createDataFrame([tuple(getattr(r, c) for c in schemas.UNIFIED_COLUMNS) for r in rows], schemas.UNIFIED).cache()


@pytest.fixture(scope="module")
def scored(spark, events, rows):
    return events.join(spark.createDataFrame([(r.id, r.score) for r in rows], "id long, score double"), "id")


def tuples(df):
    return [tuple(r) for r in df.collect()]


def per_ip(rows, keep):
    found = defaultdict(list)
    for r in rows:
        if r.src_ip is not None and keep(r):
            found[r.src_ip].append(r)
    return found


def times(rows):
    return [r.timestamp for r in rows if r.timestamp]


def test_unified_summary(events, rows):
    got = reports.unified_summary(events).first().asDict()
    count = lambda name: Counter(getattr(r, name) for r in rows)
    top = sorted(count("event_type").items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert got == {
        "total": 500, "by_source": count("source"), "by_severity": count("severity"), "top_categories": dict(top),
        "hints": sum(r.is_anomaly_hint for r in rows), "distinct_ips": len({r.src_ip for r in rows} - {None}),
        "critical": count("severity")[5], "night": count("is_night")[1],
        "first_time": min(times(rows)), "last_time": max(times(rows))}


def test_profiles_of_addresses(events, rows):
    want = [(ip, len(of), max(r.severity for r in of), sorted({r.source for r in of}), len({r.source for r in of}),
             sorted({r.event_type for r in of}), sum(r.is_anomaly_hint for r in of))
            for ip, of in per_ip(rows, lambda r: r.severity >= 3).items()]
    want.sort(key=lambda w: (-w[2], -w[1], w[0]))
    assert tuples(reports.suspicious_ips(events)) == want
    assert tuples(reports.top_attacker_ips(events)) == [w[:3] for w in want[:10]]


def test_addresses_in_several_sources(events, rows):
    several = lambda least: {ip: (sorted({r.source for r in of}), max(r.severity for r in of))
                             for ip, of in per_ip(rows, lambda r: r.severity >= least).items() if len({r.source for r in of}) > 1}
    assert tuples(reports.cross_source_ips(events)) == sorted(
        [(ip, ", ".join(s), len(s)) for ip, (s, _) in several(1).items()], key=lambda w: (-w[2], w[0]))
    assert tuples(reports.cross_source_correlation(events)) == sorted(
        [(ip, len(s), ",".join(s), worst) for ip, (s, worst) in several(3).items()], key=lambda w: (-w[1], -w[3], w[0]))


@pytest.mark.parametrize("report, keep, limit", [
    (reports.auth_failures_by_ip, lambda r: r.event_type == "auth_failure", None),
    (reports.top_high_severity_ips, lambda r: r.severity >= 4, 10)])
def test_addresses_by_count(events, rows, report, keep, limit):
    want = sorted(((ip, len(of)) for ip, of in per_ip(rows, keep).items()), key=lambda w: (-w[1], w[0]))
    assert [r[:2] for r in tuples(report(events))] == want[:limit]


def test_counts_by_source_severity_hour_and_category(events, rows):
    count = lambda *names: Counter(tuple(getattr(r, n) for n in names) for r in rows)
    flat = lambda counted: [(*k, n) for k, n in sorted(counted.items())]
    assert tuples(reports.source_severity_counts(events)) == flat(count("source", "severity"))
    assert tuples(reports.hourly_activity(events)) == flat(count("hour_of_day", "source"))
    assert tuples(reports.hourly_activity(events, by_source=False)) == flat(count("hour_of_day"))
    assert sorted(tuples(reports.source_distribution(events))) == [(s, n, n / 500) for s, n in flat(count("source"))]
    assert tuples(reports.top_event_types(events, 4)) == sorted(flat(count("event_type")), key=lambda w: (-w[1], w[0]))[:4]
    grid = count("hour_of_day", "severity")
    assert tuples(reports.severity_heatmap(events)) == [
        (h, *[grid[h, s] for s in range(1, 6)]) for h in sorted({r.hour_of_day for r in rows})]


def test_listings_in_time_order(events, rows):
    timed = sorted([r for r in rows if r.timestamp], key=lambda r: (r.timestamp, r.id))
    untimed = sorted([r for r in rows if not r.timestamp], key=lambda r: r.id)
    ids = lambda df: [r["id"] for r in df.collect()]
    assert ids(rules.event_timeline(events)) == [r.id for r in timed]
    assert ids(rules.event_timeline(events, keep_untimed=True)) == [r.id for r in timed + untimed]
    assert ids(rules.night_high_severity(events)) == [r.id for r in timed if r.is_night and r.severity >= 4]
    critical = [r.id for r in timed + untimed if r.severity == 5]
    assert ids(rules.critical_timeline(events)) == critical
    newest = [r for r in timed[::-1] + untimed[::-1]]
    assert ids(rules.critical_timeline(events, latest=7)) == [r.id for r in newest if r.severity == 5][:7]
    assert ids(rules.query_events(events, severity_min=3, limit=20)) == [r.id for r in newest if r.severity >= 3][:20]
    assert ids(rules.query_events(events, source="linux", event_type="auth_failure", src_ip="192.0.2.1", limit=None)) == [
        r.id for r in newest if (r.source, r.event_type, r.src_ip) == ("linux", "auth_failure", "192.0.2.1")]


def test_inline_rule(events, rows):
    bad = {"c2_beacon", "exfiltration", "log_cleared", "account_change"}
    assert dict(tuples(rules.inline_rule_flag(events))) == {
        r.id: r.failed_last_5min >= 5 or r.event_type in bad or (r.event_type == "privilege_op" and r.is_night == 1) for r in rows}


def test_stored_totals_and_headline_figures(spark, events, rows):
    patterns = ["brute_force", "brute_force", "botnet_c2", "anomalous_behavior", None]
    anomalies = spark.createDataFrame([(k, p) for k, p in enumerate(patterns)], "event_id long, attack_pattern string")
    severities = Counter(r.severity for r in rows)
    want = [("events", None, 500), ("anomalies", None, 5), ("critical", None, severities[5])]
    want += [("source", s, n) for s, n in Counter(r.source for r in rows).items()] + [("severity", str(s), n) for s, n in severities.items()]
    assert Counter(tuples(reports.store_stats(events, anomalies))) == Counter(want)
    assert tuples(reports.dashboard_kpis(events, anomalies)) == [
        (500, 5, 1.0, severities[5], len({r.src_ip for r in rows} - {None}), 2)]
    assert tuples(reports.dashboard_kpis(events.limit(0), anomalies.limit(0))) == [(0, 0, 0.0, 0, 0, 0)]
    assert tuples(reports.top_attack_patterns(anomalies, 2)) == [("brute_force", 2), ("anomalous_behavior", 1)]


def test_lowest_scores(scored, rows):
    lowest = sorted(rows, key=lambda r: (r.score, r.id))
    assert [r["id"] for r in reports.top_anomalous_events(scored).collect()] == [r.id for r in lowest[:10]]
    of_ip = per_ip([r for r in lowest if r.src_ip][:20], lambda r: True)
    want = sorted((sum(r.score for r in of) / len(of), ip, len(of)) for ip, of in of_ip.items())[:5]
    assert [(r["avg_score"], r["src_ip"], r["events"]) for r in reports.top_anomalous_ips(scored).collect()] == want


def test_breakdown_of_flagged_events(spark, events, rows):
    flagged = [r for r in rows if r.severity == 5]
    n = len(flagged)
    want = [("total", None, n, 100.0 * n / 500)]
    for name in ("source", "event_type"):
        want += [(name, v, k, 100.0 * k / n) for v, k in Counter(getattr(r, name) for r in flagged).items()]
    total = spark.createDataFrame([(500,)], "events long")
    assert Counter(tuples(reports.ml_anomaly_breakdown(events.where("severity = 5"), total))) == Counter(want)


def test_auth_log_reports(spark):
    t = lambda h: dt.datetime(2026, 3, 3, h)
    lines = spark.createDataFrame([
        (1, t(9), "ssh_failed_password", "192.0.2.1", "ana", True, False, True, False),
        (2, t(9), "ssh_failed_password", "192.0.2.1", "bo", True, False, False, False),
        (3, t(10), "ssh_accepted", "192.0.2.1", "bo", False, False, False, True),
        (4, t(23), "sudo_command", None, "bo", False, True, False, False),
        (5, t(12), "sudo_command", None, "bo", False, True, False, False),
        (6, t(8), "ssh_failed_password", "192.0.2.2", None, True, False, False, False),
        (7, t(8), "su_failed", None, None, True, True, False, False)],
        "line_id long, timestamp timestamp, kind string, ip string, user string, is_failure boolean, is_privilege_op boolean,"
        " brute_force_flag boolean, success_after_fail boolean")
    assert tuple(reports.auth_summary(lines).first()) == (
        7, 2, 2, {"ssh_failed_password": 3, "ssh_accepted": 1, "sudo_command": 2, "su_failed": 1}, 1, 1, 1, t(8), t(23))
    assert tuples(reports.top_offending_ips(lines)) == [("192.0.2.1", 2), ("192.0.2.2", 1)]
    more = lines.selectExpr("*", "'web' host", "'sudo' process", "null target_user", "'ls' command")
    assert [r["line_id"] for r in rules.privilege_escalations(more).collect()] == [7, 5, 4]
    assert [r["line_id"] for r in rules.privilege_escalations(more, night_only=True).collect()] == [4]


def test_stored_rules_run_apart(spark, events, rows, tmp_path):
    when = dt.datetime(2026, 3, 1)
    catalogue = spark.createDataFrame([
        (3, "severe", "", "SELECT id, severity FROM events WHERE severity >= 4; ", 4, 1, when),
        (1, "cleared", "", "SELECT id FROM events WHERE event_type = 'log_cleared' -- all of them", 5, 1, when),
        (2, "no such column", "", "SELECT nothing FROM events", 3, 1, when),
        (4, "fails on rows", "", "SELECT CAST(source AS INT) FROM events", 3, 1, when),
        (0, "switched off", "", "SELECT id FROM events", 1, 0, when)], schemas.DETECTION_RULES)
    run = rules.run_custom_rules(spark, events, catalogue, str(tmp_path / "hits"))
    assert [name for name, _ in run.failures] == ["no such column", "fails on rows"]
    want = {r.id: ("cleared", 5) if r.event_type == "log_cleared" else ("severe", 4)
            for r in rows if r.event_type == "log_cleared" or r.severity >= 4}
    assert {r["event_id"]: (r["rule_name"], r["severity"]) for r in run.hits.collect()} == want
