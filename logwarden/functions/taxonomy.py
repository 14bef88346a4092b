"""Event taxonomy: categories, severities and the sets the detectors use.

These values define the meaning of the unified table and must stay exactly as
listed; rules, reports and triage all key on them.
"""

from __future__ import annotations

# Auth-log message kind -> (category, severity 1-5).
LINUX_KINDS = {
    "ssh_accepted": ("auth_success", 1),
    "ssh_failed_password": ("auth_failure", 3),
    "ssh_invalid_user": ("auth_failure", 3),
    "ssh_max_attempts": ("brute_force", 4),
    "ssh_not_allowed": ("policy_violation", 3),
    "ssh_disconnected": ("connection", 1),
    "ssh_recv_disconnect": ("connection", 1),
    "ssh_session": ("session", 1),
    "sudo_command": ("privilege_op", 2),
    "sudo_auth_failure": ("auth_failure", 4),
    "sudo_session": ("session", 1),
    "su_success": ("privilege_op", 3),
    "su_failed": ("auth_failure", 3),
    "pam_auth_failure": ("auth_failure", 3),
    "pam_unknown_user": ("auth_failure", 2),
    "pam_tally": ("brute_force", 4),
    "cron_session": ("scheduled_task", 1),
    "useradd": ("account_change", 4),
    "userdel": ("account_change", 4),
    "usermod": ("account_change", 3),
    "logind_new_session": ("session", 1),
    "logind_removed_session": ("session", 1),
    "unknown": ("unknown", 1),
}

# Auth-log kinds that count as failed authentication, and as privilege use.
FAILURE_KINDS = ["ssh_failed_password", "ssh_invalid_user", "ssh_max_attempts",
                 "sudo_auth_failure", "su_failed", "pam_auth_failure"]
PRIVILEGE_KINDS = ["sudo_command", "sudo_session", "su_success", "su_failed"]
# Kinds whose severity rises by one at night.
NIGHT_BUMP_KINDS = ["sudo_command", "su_success", "ssh_accepted"]
# Kinds that are always an anomaly hint.
LINUX_HINT_KINDS = ["useradd", "userdel", "sudo_auth_failure"]

# Network traffic label -> (category, severity); anything else is net_unknown, 2.
NETWORK_LABELS = {
    "BENIGN": ("net_normal", 1),
    "DoS": ("dos_attack", 4),
    "PortScan": ("recon", 3),
    "BruteForce-SSH": ("brute_force", 4),
    "Botnet": ("c2_beacon", 5),
    "Infiltration": ("exfiltration", 5),
}
NETWORK_DEFAULT = ("net_unknown", 2)
NETWORK_ATTACK_LABELS = ["DoS", "PortScan", "BruteForce-SSH", "Botnet", "Infiltration"]
NETWORK_FAILURE_LABELS = ["BruteForce-SSH", "DoS"]

# Windows event code -> (category, severity); anything else is win_other, 1.
WINDOWS_CODES = {
    4624: ("auth_success", 1),
    4625: ("auth_failure", 3),
    4776: ("auth_failure", 3),
    4648: ("privilege_op", 4),
    4672: ("privilege_op", 4),
    4688: ("process_created", 2),
    4698: ("scheduled_task", 3),
    4720: ("account_change", 5),
    4726: ("account_change", 5),
    4756: ("account_change", 3),
    4740: ("brute_force", 4),
    4778: ("session", 1),
    4779: ("session", 1),
    7045: ("service_install", 5),
    1102: ("log_cleared", 5),
}
WINDOWS_DEFAULT = ("win_other", 1)
WINDOWS_HINT_CODES = [1102, 4648, 4672, 4698, 4720, 4726, 4740, 7045]
WINDOWS_FAILURE_CODES = [4625, 4740]

SOURCES = ["linux", "network", "windows"]
