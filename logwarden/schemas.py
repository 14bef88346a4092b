"""Fixed schemas of the raw feeds and of the tables the library writes."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AUTH_LINES = _struct(("line_id", L), ("host_file", S), ("received_at", TS), ("line", S))

FLOWS = _struct(
    ("flow_id", L), ("timestamp", S), ("src_ip", S), ("src_port", S), ("dst_ip", S),
    ("dst_port", S), ("protocol", S), ("protocol_name", S), ("dst_service", S),
    ("flow_duration_us", S), ("fwd_packets", L), ("bwd_packets", L), ("fwd_bytes", S),
    ("bwd_bytes", S), ("flow_bytes_per_sec", D), ("flow_pkts_per_sec", D),
    ("syn_count", I), ("fin_count", I), ("rst_count", I), ("ack_count", I),
    ("psh_count", I), ("avg_pkt_size", I), ("init_win_fwd", I), ("init_win_bwd", I),
    ("label", S))

FLOW_EXPORT = _struct(
    ("row_id", L), ("timestamp", S), ("source_ip", S), ("source_port", S),
    ("destination_ip", S), ("destination_port", S), ("protocol", S),
    ("flow_duration_us", S), ("fwd_bytes", S), ("bwd_bytes", S))

WIN_EVENTS = _struct(
    ("record_id", L), ("timestamp", S), ("event_id", S), ("event_type", S),
    ("computer", S), ("channel", S), ("user", S), ("domain", S), ("source_ip", S),
    ("port", S), ("logon_type", S), ("logon_type_name", S), ("process_name", S),
    ("failure_reason", S), ("workstation", S))

DETECTION_RULES = _struct(
    ("priority", I), ("name", S), ("description", S), ("query", S), ("severity", I),
    ("active", I), ("created_at", TS))

TRIAGE_REPLIES = _struct(("event_id", L), ("method", S), ("reply", S), ("replied_at", TS))

LEGACY_ANOMALIES = _struct(
    ("id", L), ("event_id", L), ("method", S), ("score", D), ("rule_name", S),
    ("explanation", S), ("severity", S), ("likely_attack", S), ("recommended_action", S),
    ("detected_at", TS))

FEED_SCHEMAS = {
    "auth_lines": AUTH_LINES,
    "flows": FLOWS,
    "flow_export": FLOW_EXPORT,
    "win_events": WIN_EVENTS,
    "jump_auth_lines": AUTH_LINES,
    "dc_events": WIN_EVENTS,
    "detection_rules": DETECTION_RULES,
    "triage_replies": TRIAGE_REPLIES,
    "legacy_anomalies": LEGACY_ANOMALIES,
}

# Unified security event: one row per feed record, whatever the source.
UNIFIED_FIELDS = [
    ("id", L), ("timestamp", TS), ("source", S), ("event_type", S), ("src_ip", S),
    ("dst_ip", S), ("src_port", I), ("dst_port", I), ("user", S), ("severity", I),
    ("is_anomaly_hint", B), ("hour_of_day", I), ("is_night", I), ("is_weekend", I),
    ("failed_last_5min", L), ("bytes_total", L), ("duration_sec", D),
    ("raw_event_type", S), ("extra", S),
]
UNIFIED = _struct(*UNIFIED_FIELDS)
UNIFIED_COLUMNS = [n for n, _ in UNIFIED_FIELDS]

STORED_EVENTS = _struct(*UNIFIED_FIELDS, ("inserted_at", TS), ("event_date", T.DateType()))

ANOMALIES = _struct(
    ("event_id", L), ("method", S), ("score", D), ("rule_name", S), ("severity", S),
    ("attack_pattern", S), ("detected_at", TS))
ANOMALY_COLUMNS = ["event_id", "method", "score", "rule_name", "severity", "attack_pattern"]

TRIAGE = _struct(
    ("event_id", L), ("method", S), ("summary", S), ("risk_level", S),
    ("attack_pattern", S), ("response_action", S), ("score", D), ("from_model", B),
    ("triaged_at", TS), ("round", I))

STORED_TRIAGE = _struct(
    ("id", L), ("summary", S), ("risk_level", S), ("attack_pattern", S), ("response_action", S),
    ("from_model", B), ("triaged_at", TS))

RUN_LOG = _struct(
    ("started_at", TS), ("finished_at", TS), ("source", S), ("events_total", L),
    ("anomalies_found", L), ("status", S), ("message", S))

UPGRADED_ANOMALIES = _struct(
    ("id", L), ("event_id", L), ("method", S), ("score", D), ("rule_name", S),
    ("severity", S), ("summary", S), ("risk_level", S), ("attack_pattern", S),
    ("response_action", S), ("detected_at", TS))
