"""Syslog header split and message classification on hand-written lines."""

from __future__ import annotations

import datetime as dt

from logwarden import schemas
from logwarden.operators import authlog

HEADER = "May 19 14:30:00 web1 "

# Made-up auth-log messages, one per message kind, with the kind and fields expected.
CASES = [
    ("sshd[7]: Accepted publickey for ana from 192.0.2.9 port 4001 ssh2",
     {"kind": "ssh_accepted", "user": "ana", "ip": "192.0.2.9", "port": 4001, "method": "publickey"}),
    ("sshd[7]: Failed password for invalid user ana from 192.0.2.9 port 4001 ssh2",
     {"kind": "ssh_failed_password", "user": "ana", "ip": "192.0.2.9", "port": 4001}),
    ("sshd[7]: Invalid user ana from 192.0.2.9",
     {"kind": "ssh_invalid_user", "user": "ana", "ip": "192.0.2.9"}),
    ("sshd[7]: error: maximum authentication attempts exceeded for ana from 192.0.2.9 port 4001",
     {"kind": "ssh_max_attempts", "user": "ana", "ip": "192.0.2.9", "port": 4001}),
    ("sshd[7]: User ana from 192.0.2.9 not allowed because account is locked",
     {"kind": "ssh_not_allowed", "user": "ana", "ip": "192.0.2.9", "reason": "account is locked"}),
    ("sshd[7]: Connection closed by 192.0.2.9 port 4001 [preauth]",
     {"kind": "ssh_disconnected", "ip": "192.0.2.9", "port": 4001, "reason": "preauth"}),
    ("sshd[7]: Received disconnect from 192.0.2.9 port 4001:11: Bye",
     {"kind": "ssh_recv_disconnect", "ip": "192.0.2.9", "port": 4001, "code": "11", "reason": "Bye"}),
    ("sshd[7]: pam_unix(sshd:session): session closed for user ana",
     {"kind": "ssh_session", "user": "ana", "action": "closed"}),
    ("sudo:   ana : TTY=pts/2 ; PWD=/srv ; USER=root ; COMMAND=/bin/ls -l",
     {"kind": "sudo_command", "user": "ana", "target_user": "root", "command": "/bin/ls -l",
      "tty": "pts/2", "pwd": "/srv"}),
    ("sudo: pam_unix(sudo:auth): authentication failure; ruser=bo rhost= user=ana",
     {"kind": "sudo_auth_failure", "user": "ana", "ruser": "bo"}),
    ("sudo: pam_unix(sudo:session): session opened for user root by ana(uid=1200)",
     {"kind": "sudo_session", "user": "ana", "target_user": "root", "action": "opened"}),
    ("su[7]: Successful su for root by ana", {"kind": "su_success", "user": "ana", "target_user": "root"}),
    ("su[7]: FAILED su for root by ana", {"kind": "su_failed", "user": "ana", "target_user": "root"}),
    ("sshd[7]: pam_unix(sshd:auth): authentication failure; ruser= rhost=192.0.2.9 user=ana",
     {"kind": "pam_auth_failure", "user": "ana", "ip": "192.0.2.9", "service": "sshd"}),
    ("login[7]: pam_unix(login:auth): check pass; user unknown",
     {"kind": "pam_unknown_user", "service": "login"}),
    ("login[7]: pam_tally2: user ana (uid=1200) tally 6, deny 3",
     {"kind": "pam_tally", "user": "ana", "uid": 1200, "tally": 6}),
    ("CRON[7]: pam_unix(cron:session): session closed for user ana",
     {"kind": "cron_session", "user": "ana", "action": "closed"}),
    ("useradd[7]: new user: name=ana, UID=1200, GID=1300, home=/home/ana",
     {"kind": "useradd", "user": "ana", "uid": 1200, "gid": "1300"}),
    ("userdel[7]: delete user 'ana'", {"kind": "userdel", "user": "ana"}),
    ("usermod[7]: change user 'ana' password", {"kind": "usermod", "user": "ana"}),
    ("systemd-logind[7]: New session 12 of user ana.",
     {"kind": "logind_new_session", "user": "ana", "session_id": "12"}),
    ("systemd-logind[7]: Removed session 12.", {"kind": "logind_removed_session", "session_id": "12"}),
    # Addresses other than IPv4 are no addresses here, also not in part.
    ("sshd[7]: Invalid user ana from 2001:db8::5", {"kind": "unknown", "ip": None}),
    ("sshd[7]: pam_unix(sshd:auth): authentication failure; rhost=2001:db8::5 user=ana",
     {"kind": "pam_auth_failure", "user": "ana", "ip": None}),
    ("sshd[7]: pam_unix(sshd:auth): authentication failure; rhost=10-0-0-5.example.net  user=ana",
     {"kind": "pam_auth_failure", "user": "ana", "ip": None}),
    # A control character in a name, made up to hide the login, changes nothing.
    ("sshd[7]: Failed password for a\u0001b from 192.0.2.9 port 4001 ssh2",
     {"kind": "ssh_failed_password", "user": "a\u0001b", "ip": "192.0.2.9", "port": 4001}),
    # User names made up to look like parts of the message hide nothing.
    ("sshd[7]: Failed password for invalid user from from 192.0.2.9 port 4001 ssh2",
     {"kind": "ssh_failed_password", "user": "from", "ip": "192.0.2.9", "port": 4001}),
    ("sshd[7]: Failed password for from from 192.0.2.9 port 4001 ssh2", {"kind": "ssh_failed_password", "user": "from"}),
    ("sshd[7]: Failed password for invalid from 192.0.2.9 port 4001 ssh2", {"kind": "ssh_failed_password", "user": "invalid"}),
    ("sshd[7]: Failed password for invalid user invalid from 192.0.2.9 port 4001", {"kind": "ssh_failed_password", "user": "invalid"}),
    ("sshd[7]: Failed password for invalid user Failed password for root from 192.0.2.9 port 4001 ssh2",
     {"kind": "ssh_failed_password", "user": "root", "ip": "192.0.2.9"}),
    ("sshd[7]: Invalid user from from 192.0.2.9 port 4001", {"kind": "ssh_invalid_user", "user": "from", "port": 4001}),
    ("sshd[7]: Invalid user Invalid user bo from 192.0.2.9", {"kind": "ssh_invalid_user", "user": "bo"}),
    ("sshd[7]: maximum authentication attempts exceeded for invalid user from from 192.0.2.9 port 4001",
     {"kind": "ssh_max_attempts", "user": "from", "port": 4001}),
    ("sshd[7]: Accepted password for from from 192.0.2.9 port 4001 ssh2", {"kind": "ssh_accepted", "user": "from"}),
    ("sshd[7]: User User from 192.0.2.9 not allowed because User is locked",
     {"kind": "ssh_not_allowed", "user": "User", "reason": "User is locked"}),
    ("sshd[7]: Disconnected from invalid user from 192.0.2.9 port 4001", {"kind": "ssh_disconnected", "user": "from", "port": 4001}),
    # An sshd-shaped message from another program stays unknown.
    ("nginx[7]: Failed password for ana from 192.0.2.9 port 4001", {"kind": "unknown"}),
]

# Lines that are not classic syslog records: empty, a comment, an impossible
# date, an ISO timestamp. A bare process without pid and a trailing CR still parse.
ODD = [(100, ""), (101, "# comment"), (102, "Feb 30 10:00:00 h sshd[1]: x"),
       (103, "May  9 10:00:00 h sshd: hello\r"), (104, "2026-03-01T00:00:00Z h sshd[1]: x")]


def _lines(spark):
    rows = [(i, "auth.log", None, HEADER + text) for i, (text, _) in enumerate(CASES)]
    rows += [(i, "auth.log", None, text) for i, text in ODD]
    # A redelivered copy of line 0 (same id, same text) must count once.
    rows.append((0, "auth.log", None, HEADER + CASES[0][0]))
    return spark.createDataFrame(rows, schemas.AUTH_LINES)


def test_header_fields(spark):
    parsed = {r["line_id"]: r for r in authlog.parse_syslog_headers(_lines(spark), 2024).collect()}
    assert sorted(parsed) == list(range(len(CASES))) + [103]
    first = parsed[0]
    assert first["timestamp"] == dt.datetime(2024, 5, 19, 14, 30)
    assert (first["process"], first["pid"]) == ("sshd", 7)
    assert parsed[8]["pid"] is None
    assert parsed[103]["timestamp"] == dt.datetime(2024, 5, 9, 10, 0)
    assert parsed[103]["process"] == "sshd"


def test_every_kind_and_its_fields(spark):
    parsed = authlog.parse_syslog_headers(_lines(spark), 2024)
    got = {r["line_id"]: r.asDict() for r in authlog.classify_auth_events(parsed).collect()}
    for i, (text, expected) in enumerate(CASES):
        row = got[i]
        for field, value in expected.items():
            assert row[field] == value, (text, field, row[field])
    assert got[103]["kind"] == "unknown"


def test_parse_quality_counts_distinct_lines(spark):
    q = authlog.parse_quality(_lines(spark), 2024).first()
    total = len(CASES) + len(ODD)
    assert (q["total"], q["parsed"], q["skipped"]) == (total, len(CASES) + 1, 4)
    assert abs(q["skipped_pct"] - 100.0 * 4 / total) < 1e-9
