"""Labels derived from scores, categories and rule names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .scalars import lookup

# Score cut-offs for the label of an anomaly score (lower is worse).
SCORE_CUTOFFS = {"critical": -0.3, "high": -0.15, "medium": -0.05}

# Built-in detection rule -> attack pattern, in catalogue order.
RULE_ATTACK = {
    "rule_brute_force_ssh": "brute_force",
    "rule_night_privilege_op": "privilege_escalation_night",
    "rule_audit_log_cleared": "log_tampering",
    "rule_new_account_created": "persistence_backdoor",
    "rule_c2_beacon": "botnet_c2",
    "rule_data_exfiltration": "data_exfiltration",
    "rule_cross_source_ip": "multi_vector_attack",
}


def score_label(score: Column, cutoffs: dict | None = None) -> Column:
    """critical / high / medium / low from an anomaly score."""
    c = {**SCORE_CUTOFFS, **(cutoffs or {})}
    return (F.when(score < c["critical"], "critical")
            .when(score < c["high"], "high")
            .when(score < c["medium"], "medium")
            .otherwise("low"))


def severity_label(severity: Column) -> Column:
    """critical for 5, high 4, medium 3, else low."""
    return (F.when(severity == 5, "critical").when(severity == 4, "high")
            .when(severity == 3, "medium").otherwise("low"))


def rule_attack_pattern(rule_name: Column) -> Column:
    return lookup(RULE_ATTACK, rule_name, "unknown")


def infer_attack(failed: Column, event_type: Column, is_night: Column, severity: Column,
                 short: bool = False) -> Column:
    """The likely attack pattern of a unified event; the first branch that holds wins.

    The short form keeps only the first six branches, names command-and-control
    ``c2_beacon`` and falls back to ``anomalous_behavior``.
    """
    expr = (F.when(failed >= 5, "brute_force")
            .when(event_type == "c2_beacon", "c2_beacon" if short else "botnet_c2")
            .when(event_type == "exfiltration", "data_exfiltration")
            .when(event_type == "log_cleared", "log_tampering")
            .when(event_type == "account_change", "persistence_backdoor")
            .when((event_type == "privilege_op") & (is_night == 1), "privilege_escalation_night"))
    if not short:
        expr = (expr.when(event_type == "auth_failure", "credential_attack")
                .when(event_type == "recon", "reconnaissance")
                .when(severity >= 4, "high_severity_event"))
    return expr.otherwise("anomalous_behavior")
