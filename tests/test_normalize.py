"""Normalisation of each feed: hand-written rows with the events they must give."""

from __future__ import annotations

import datetime as dt

import pytest

from logwarden import schemas
from logwarden.functions import taxonomy as TX
from logwarden.operators import normalize

CLASSIFIED = "line_id long, timestamp timestamp, kind string, ip string, port int, user string, command string"


def rows_of(spark, schema, rows):
    """A table of rows given as dicts; columns that a row leaves out are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def by_id(events, *columns):
    return {r["id"]: tuple(r[c] for c in columns) for r in events.collect()}


def at(day, hour, minute=0, second=0):
    return dt.datetime(2026, 3, day, hour, minute, second)


@pytest.fixture(scope="module")
def linux(spark):
    guesses = [(k, at(3, 10, 0, 10 * k), "ssh_failed_password", "192.0.2.1", 4000 + k, "root", None) for k in range(6)]
    rows = guesses + [
        (10, at(3, 10, 30), "ssh_accepted", "192.0.2.1", 5000, "root", None),
        (11, at(3, 23, 0), "ssh_accepted", "192.0.2.2", 5001, "ana", None),
        (12, at(7, 5, 59), "sudo_command", None, None, "ana", "/bin/ls"),
        (13, at(7, 6, 0), "sudo_command", None, None, "ana", "/bin/ls"),
        (14, at(8, 22, 0), "su_failed", None, None, "ana", None),
        (15, None, "useradd", None, None, "eve", None),
        (16, at(3, 12, 0), "unknown", None, None, None, None)]
    return normalize.auth_features(spark.createDataFrame(rows, CLASSIFIED))


def test_auth_flags(linux):
    got = {r["kind"]: (r["is_failure"], r["is_privilege_op"]) for r in linux.collect()}
    assert got == {"ssh_failed_password": (True, False), "ssh_accepted": (False, False), "sudo_command": (False, True),
                   "su_failed": (True, True), "useradd": (False, False), "unknown": (False, False)}


def test_brute_force_flag_starts_at_the_fifth_failure(linux):
    got = {r["line_id"]: (r["failed_last_5min"], r["brute_force_flag"]) for r in linux.collect()}
    assert [got[k] for k in range(6)] == [(1, False), (2, False), (3, False), (4, False), (5, True), (6, True)]
    assert {v for k, v in got.items() if k >= 10} == {(0, False)}


def test_linux_events(linux):
    got = by_id(normalize.normalize_linux(linux), "event_type", "severity", "is_anomaly_hint", "hour_of_day",
                "is_night", "is_weekend", "src_ip", "src_port", "user", "raw_event_type", "extra")
    assert got[0] == ("auth_failure", 3, False, 10, 0, 0, "192.0.2.1", 4000, "root", "ssh_failed_password", None)
    assert got[4][:3] == ("auth_failure", 3, True)                      # the fifth failure
    assert got[10][:3] == ("auth_success", 1, True)                     # a login after failures
    assert got[11][:6] == ("auth_success", 2, False, 23, 1, 0)          # logins weigh more at night
    assert got[12] == ("privilege_op", 3, False, 5, 1, 1, None, None, "ana", "sudo_command", "/bin/ls")
    assert got[13][:6] == ("privilege_op", 2, False, 6, 0, 1)
    assert got[14][:6] == ("auth_failure", 3, False, 22, 1, 1)          # failed ones don't
    assert got[15][:6] == ("account_change", 4, True, 12, 0, 0)         # no time: noon of a weekday
    assert got[16][:3] == ("unknown", 1, False)


def test_every_kind_has_its_category(spark):
    """Kinds by category and severity at noon, written out."""
    want = {
        ("auth_success", 1): "ssh_accepted", ("auth_failure", 2): "pam_unknown_user",
        ("auth_failure", 3): "pam_auth_failure ssh_failed_password ssh_invalid_user su_failed",
        ("auth_failure", 4): "sudo_auth_failure", ("brute_force", 4): "pam_tally ssh_max_attempts",
        ("policy_violation", 3): "ssh_not_allowed", ("connection", 1): "ssh_disconnected ssh_recv_disconnect",
        ("session", 1): "logind_new_session logind_removed_session ssh_session sudo_session",
        ("privilege_op", 2): "sudo_command", ("privilege_op", 3): "su_success", ("scheduled_task", 1): "cron_session",
        ("account_change", 3): "usermod", ("account_change", 4): "useradd userdel", ("unknown", 1): "unknown"}
    kinds = sorted(TX.LINUX_KINDS)
    lines = spark.createDataFrame([(k, at(3, 12), kind, None, None, None, None) for k, kind in enumerate(kinds)], CLASSIFIED)
    got: dict = {}
    for r in normalize.normalize_linux(normalize.without_lookback(lines)).orderBy("raw_event_type").collect():
        got.setdefault((r["event_type"], r["severity"]), []).append(r["raw_event_type"])
    assert {k: " ".join(v) for k, v in got.items()} == want


def test_flow_events(spark):
    flow = dict(timestamp="03/03/2026 23:15:00", src_ip="192.0.2.1", src_port="443.0", dst_ip="10.0.0.1", dst_port="22",
                protocol="6", protocol_name="TCP", dst_service="ssh", flow_duration_us="1234567", fwd_bytes="100", bwd_bytes="20")
    rows = [{**flow, "flow_id": 1, "label": "BENIGN"}, {**flow, "flow_id": 1, "label": "BENIGN"},
            {**flow, "flow_id": 2, "label": "DoS"}, {**flow, "flow_id": 3, "label": "BruteForce-SSH", "timestamp": "3/3/2026 23:16"},
            {**flow, "flow_id": 4, "label": "PortScan", "protocol_name": None, "dst_service": None},
            {**flow, "flow_id": 5, "label": "Botnet", "timestamp": "31/02/2026 10:00", "fwd_bytes": "NaN", "bwd_bytes": "-"},
            {**flow, "flow_id": 6, "label": "Infiltration", "flow_duration_us": "Infinity", "src_port": "n/a"},
            {**flow, "flow_id": 7, "label": "benign"}, {**flow, "flow_id": 8, "timestamp": " 2026-03-07T05:00:00 "}]
    events = normalize.normalize_flows(rows_of(spark, schemas.FLOWS, rows))
    assert events.count() == 8
    kinds = by_id(events, "event_type", "severity", "is_anomaly_hint", "failed_last_5min")
    assert kinds == {1: ("net_normal", 1, False, 0), 2: ("dos_attack", 4, True, 1), 3: ("brute_force", 4, True, 2),
                     4: ("recon", 3, True, 0), 5: ("c2_beacon", 5, True, 0), 6: ("exfiltration", 5, True, 0),
                     7: ("net_unknown", 2, False, 0), 8: ("net_unknown", 2, False, 0)}
    values = by_id(events, "timestamp", "src_port", "dst_port", "bytes_total", "duration_sec", "is_night", "is_weekend", "extra")
    assert values[1] == (at(3, 23, 15), 443, 22, 120, 1.23, 1, 0, "TCP → ssh")
    assert values[4][-1] == "6 → "
    assert values[5] == (None, 443, 22, 0, 1.23, 0, 0, "TCP → ssh")
    assert values[6][1:5] == (None, 22, 120, 0.0)
    assert values[8][0] == at(7, 5) and values[8][5:7] == (1, 1)


def test_headers_of_other_exporters(spark):
    export = spark.createDataFrame([("192.0.2.1", "80", "10.0.0.1")], "` Source IP` string, `Source Port` string, destination_ip string")
    got = normalize.resolve_flow_columns(export).select("src_ip", "src_port", "dst_ip", "dst_port").first()
    assert tuple(got) == ("192.0.2.1", "80", "10.0.0.1", None)


def test_windows_events(spark):
    codes = {"4624": ("auth_success", 1, False), "4625.0": ("auth_failure", 3, False), "4776": ("auth_failure", 3, False),
             "4648": ("privilege_op", 4, True), "4672": ("privilege_op", 4, True), "4688": ("process_created", 2, False),
             "4698": ("scheduled_task", 3, True), "4720": ("account_change", 5, True), "4726": ("account_change", 5, True),
             "4756": ("account_change", 3, False), "4740": ("brute_force", 4, True), "4778": ("session", 1, False),
             "4779": ("session", 1, False), "7045": ("service_install", 5, True), "1102": ("log_cleared", 5, True),
             "abc": ("win_other", 1, False), "": ("win_other", 1, False), "9999": ("win_other", 1, False)}
    rows = [dict(record_id=k, timestamp=f"2026-03-03T10:00:{k:02d}.000000000Z", event_id=code, source_ip="192.0.2.1", port="51234.0",
                 user="ana", logon_type_name="Network", process_name="C:\\a.exe" if code == "4688" else "")
            for k, code in enumerate(codes)]
    events = normalize.normalize_windows(rows_of(spark, schemas.WIN_EVENTS, rows + rows[:2]))
    assert by_id(events, "event_type", "severity", "is_anomaly_hint") == dict(enumerate(codes.values()))
    more = by_id(events, "timestamp", "src_port", "failed_last_5min", "raw_event_type", "extra")
    assert more[1] == (at(3, 10, 0, 1), 51234, 1, "EventID_4625", "Network")
    assert more[10][2] == 2                       # a lockout counts as a failure, a 4776 doesn't
    assert more[5][3:] == ("EventID_4688", "C:\\a.exe") and more[15][3] == "EventID_0"


def test_union_fills_and_bounds(spark):
    odd = rows_of(spark, schemas.UNIFIED, [dict(id=1, source="linux", severity=9), dict(id=2, source="linux", severity=0)])
    other = rows_of(spark, schemas.UNIFIED, [dict(id=1, source="network", severity=3, bytes_total=7, is_anomaly_hint=True)])
    got = normalize.unify([odd, other.select(*reversed(other.columns))])
    assert sorted(tuple(r) for r in got.select(
        "source", "id", "severity", "failed_last_5min", "bytes_total", "duration_sec", "is_anomaly_hint").collect()) == [
        ("linux", 1, 5, 0, 0, 0.0, False), ("linux", 2, 1, 0, 0, 0.0, False), ("network", 1, 3, 0, 7, 0.0, True)]
    assert normalize.unify([], spark).columns == schemas.UNIFIED_COLUMNS
