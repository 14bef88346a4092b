"""Anomaly labels, triage and their stored tables on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logwarden import schemas
from logwarden.functions import labels
from logwarden.operators import anomalies, forest
from logwarden.operators.quality import profile_feeds
from logwarden.operators.reports import recent_anomalies
from logwarden.sources import feeds
from logwarden.sources import store as st

NOW = dt.datetime(2026, 3, 5, 12)
EVENTS = [
    # id, source, event_type, src_ip, dst_ip, user, severity, hour, night, failures, bytes
    (1, "linux", "auth_failure", "192.0.2.1", None, "root", 3, 10, 0, 7, 0),
    (2, "network", "c2_beacon", "10.0.0.1", "198.51.100.2", None, 5, 10, 0, 0, 1234567),
    (3, "network", "exfiltration", "10.0.0.2", "198.51.100.3", None, 5, 2, 1, 0, 9),
    (4, "windows", "log_cleared", None, None, "ana", 5, 12, 0, 0, 0),
    (5, "windows", "account_change", None, None, "eve", 4, 12, 0, 0, 0),
    (6, "linux", "privilege_op", None, None, "ana", 3, 23, 1, 0, 0),
    (7, "linux", "privilege_op", None, None, "ana", 4, 11, 0, 0, 0),
    (8, "linux", "auth_failure", "192.0.2.9", None, "", 3, 11, 0, 1, 0),
    (9, "network", "recon", "192.0.2.8", None, None, 3, 11, 0, 0, 0),
    (10, "linux", "session", None, None, None, 1, 11, 0, 0, 0)]
NAMES = ["id", "source", "event_type", "src_ip", "dst_ip", "user", "severity", "hour_of_day", "is_night", "failed_last_5min", "bytes_total"]


@pytest.fixture(scope="module")
def events(spark):
    found = [dict(zip(NAMES, e), is_anomaly_hint=False, is_weekend=0) for e in EVENTS]
    return spark.createDataFrame([tuple(e.get(c) for c in schemas.UNIFIED_COLUMNS) for e in found], schemas.UNIFIED).cache()


def tuples(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def found(spark):
    return spark.createDataFrame([
        (1, "sql_rule", -1.0, "rule_brute_force_ssh", "brute_force"), (1, "isolation_forest", -0.25, None, "brute_force"),
        (2, "isolation_forest", -0.25, None, "botnet_c2"), (3, "isolation_forest", -0.5, None, "data_exfiltration"),
        (6, "isolation_forest", -0.25, None, None), (99, "sql_rule", -1.0, "rule_c2_beacon", "botnet_c2")],
        "event_id long, method string, score double, rule_name string, attack_pattern string")


def test_attack_patterns(events):
    of = lambda **how: dict(tuples(events.select("id", labels.infer_attack(
        F.col("failed_last_5min"), F.col("event_type"), F.col("is_night"), F.col("severity"), **how))))
    long = {1: "brute_force", 2: "botnet_c2", 3: "data_exfiltration", 4: "log_tampering", 5: "persistence_backdoor",
            6: "privilege_escalation_night", 7: "high_severity_event", 8: "credential_attack", 9: "reconnaissance",
            10: "anomalous_behavior"}
    assert of() == long
    assert of(short=True) == {**long, 2: "c2_beacon", **dict.fromkeys([7, 8, 9, 10], "anomalous_behavior")}


def test_score_labels_change_below_their_limits(spark):
    want = {-0.31: "critical", -0.3: "high", -0.15: "medium", -0.05: "low", 0.2: "low"}
    scores = spark.createDataFrame([(s,) for s in want], "s double")
    assert dict(tuples(scores.select("s", labels.score_label(F.col("s"))))) == want


def test_rule_hits_and_forest_flags_are_combined(spark, events):
    names = ["rule_brute_force_ssh", "rule_night_privilege_op", "rule_audit_log_cleared", "rule_new_account_created",
             "rule_c2_beacon", "rule_data_exfiltration", "rule_cross_source_ip", "own_rule"]
    hits = spark.createDataFrame([(k, n, s) for k, (n, s) in enumerate(zip(names, [4, 3, 5, 5, 5, 5, 4, 2]))],
                                 "event_id long, rule_name string, severity int")
    labelled = anomalies.label_rule_hits(hits)
    assert [r[2:] for r in sorted(tuples(labelled))] == [
        ("brute_force", "high"), ("privilege_escalation_night", "medium"), ("log_tampering", "critical"),
        ("persistence_backdoor", "critical"), ("botnet_c2", "critical"), ("data_exfiltration", "critical"),
        ("multi_vector_attack", "high"), ("unknown", "low")]
    flagged = events.where("id <= 2").withColumn("score", F.lit(-0.2))
    both = anomalies.combine_anomalies(flagged, labelled.where("event_id = 1"))
    assert sorted(tuples(both), key=str) == [
        (1, "isolation_forest", -0.2, None, "high", "brute_force"),
        (1, "sql_rule", -1.0, "rule_night_privilege_op", "medium", "privilege_escalation_night"),
        (2, "isolation_forest", -0.2, None, "high", "botnet_c2")]


def test_scoring_features(events):
    got = forest.scoring_features(events, source="network").orderBy("id")
    assert tuples(got) == [(2, 10.0, 0.0, 0.0, 0.0, 5.0, 1234567.0), (3, 2.0, 1.0, 0.0, 0.0, 5.0, 9.0), (9, 11.0, 0.0, 0.0, 0.0, 3.0, 0.0)]


def test_anomalies_are_stored_once_and_runs_logged(spark, found, tmp_path):
    store = st.Store(spark, str(tmp_path / "store"))
    rows = found.withColumn("severity", F.lit("high"))
    assert st.append_anomalies(store, rows.unionByName(rows).where("event_id <= 2"), NOW) == 3
    assert st.append_anomalies(store, rows, NOW + dt.timedelta(days=1)) == 3
    assert store.anomalies().where(F.col("detected_at") == F.lit(NOW)).count() == 3
    assert [r["event_id"] for r in recent_anomalies(store.anomalies()).collect()] == [3, 6, 99, 1, 1, 2]
    for n in (10, 20):
        st.log_run(store, NOW, NOW + dt.timedelta(minutes=n), "full", n, 1)
    assert sorted(r[1:6] for r in tuples(store.run_log())) == [
        (NOW + dt.timedelta(minutes=n), "full", n, 1, "ok") for n in (10, 20)]


def test_exported_events_read_back(spark, events, tmp_path):
    rows = events.withColumn("extra", F.lit('a "quoted", value'))
    feeds.export_csv(rows, str(tmp_path / "csv"))
    back = spark.read.schema(rows.schema).options(**feeds.CSV).csv(str(tmp_path / "csv"))
    key = lambda r: r[0]
    assert sorted(tuples(back.drop("user")), key=key) == sorted(tuples(rows.drop("user")), key=key)


def test_feed_profile_counts_each_record_once(spark, tmp_path):
    def write(name, rows):
        schema = schemas.FEED_SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema).write.parquet(f"{tmp_path}/{name}.parquet")

    line = dict(host_file="web", received_at=NOW, line="Mar  3 10:00:00 web sshd[1]: Accepted password for ana from 192.0.2.1 port 22 ssh2")
    write("auth_lines", [{**line, "line_id": 1}, {**line, "line_id": 1}, {**line, "line_id": 2}, dict(line, line_id=3, line="no record")])
    write("flows", [dict(flow_id=1, label="DoS"), dict(flow_id=1, label="DoS"), dict(flow_id=2)])
    write("flow_export", [dict(row_id=1)])
    with pytest.raises(FileNotFoundError, match="win_events"):
        profile_feeds(spark, str(tmp_path))
    write("win_events", [dict(record_id=1, event_id="4624"), dict(record_id=2, event_id="4624")])
    assert sorted(tuples(profile_feeds(spark, str(tmp_path))), key=str) == sorted([
        ("linux", "total", None, 3), ("linux", "value", "ssh_accepted", 2), ("network", "total", None, 2), ("network", "value", "DoS", 1),
        ("network", "value", None, 1), ("network_export", "total", None, 1), ("windows", "total", None, 2), ("windows", "value", "4624", 2)], key=str)
