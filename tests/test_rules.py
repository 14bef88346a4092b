"""Built-in detection rules: first matching rule per event, against brute-force Python."""

from __future__ import annotations

import itertools
import random

from logwarden.operators import rules

SCHEMA = ("id long, source string, event_type string, src_ip string, severity int, "
          "failed_last_5min long, is_night int, raw_event_type string")
TYPES = ["auth_failure", "brute_force", "privilege_op", "log_cleared", "account_change",
         "c2_beacon", "exfiltration", "auth_success", "session"]
RAW = ["useradd", "EventID_4720", "EventID_4726", "other", None]


def _events():
    rng = random.Random(11)
    rows = []
    for i in range(400):
        ip = rng.choice(["10.0.0.1"] * 5 + ["10.0.0.2", "10.0.0.3", "10.0.0.4", None])
        rows.append((i, rng.choice(["linux", "network", "windows"]), rng.choice(TYPES), ip,
                     rng.randint(1, 5), rng.choice([0, 1, 4, 5, 9, None]), rng.choice([0, 1]),
                     rng.choice(RAW)))
    return rows


def _expected(rows):
    by_ip = {}
    for _, src, _, ip, sev, *_ in rows:
        if ip is not None and sev >= 3:
            by_ip.setdefault(ip, set()).add(src)
    cross = {ip for ip, s in by_ip.items() if len(s) > 1}
    preds = [
        ("rule_brute_force_ssh", 4, lambda r: r[2] in ("auth_failure", "brute_force")
         and (r[5] or 0) >= 5 and r[5] is not None and r[3] is not None),
        ("rule_night_privilege_op", 4, lambda r: r[2] == "privilege_op" and r[6] == 1),
        ("rule_audit_log_cleared", 5, lambda r: r[2] == "log_cleared"),
        ("rule_new_account_created", 5, lambda r: r[2] == "account_change"
         and r[7] in ("useradd", "EventID_4720")),
        ("rule_c2_beacon", 5, lambda r: r[2] == "c2_beacon"),
        ("rule_data_exfiltration", 5, lambda r: r[2] == "exfiltration"),
        ("rule_cross_source_ip", 5, lambda r: r[4] >= 3 and r[3] in cross),
    ]
    out = []
    for r in rows:
        for name, sev, pred in preds:
            if pred(r):
                out.append((r[0], name, sev))
                break
    return sorted(out)


def test_first_matching_rule(spark):
    rows = _events()
    got = rules.run_detection_rules(spark.createDataFrame(rows, SCHEMA))
    assert sorted(tuple(r) for r in got.collect()) == _expected(rows)


def test_each_builtin_sql_agrees_with_its_predicate(spark):
    events = spark.createDataFrame(_events(), SCHEMA)
    events.createOrReplaceTempView("events")
    fused = rules.run_detection_rules(events)
    for name, _, _, sql in rules.BUILTIN_RULES:
        ids = {r[0] for r in spark.sql(sql).collect()}
        first = {r[0] for r in fused.filter(f"rule_name = '{name}'").collect()}
        assert first <= ids, name


def test_catalogue_order_and_inactive_rules(spark):
    rows = _events()
    events = spark.createDataFrame(rows, SCHEMA)
    catalogue = spark.createDataFrame(
        [(n, 1 if n != "rule_c2_beacon" else 0, 7 - i, s, "", "", None)
         for i, (n, s, _, _) in enumerate(rules.BUILTIN_RULES)],
        "name string, active int, priority int, severity int, description string, query string, "
        "created_at timestamp")
    got = {r["event_id"]: r["rule_name"] for r in rules.run_detection_rules(events, catalogue).collect()}
    assert "rule_c2_beacon" not in set(got.values())
    # Reversed priorities: the cross-source rule now wins over every other rule.
    cross = {r[0] for r in rules.cross_source_ip_rule(events).collect()}
    assert all(got[i] == "rule_cross_source_ip" for i in cross)
    counts = rules.rule_hit_counts(rules.run_detection_rules(events)).collect()
    assert [r["hits"] for r in counts] == sorted((r["hits"] for r in counts), reverse=True)
    assert not list(itertools.islice((r for r in counts if r["hits"] == 0), 1))
