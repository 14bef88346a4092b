"""Normalise each feed into the unified event table and union them.

Each feed is de-duplicated (redelivered copies are identical rows sharing the
record id), mapped by literal lookups, and given the rolling failure count of its own
failure kinds. The union is a plain ``unionByName``; no shuffle is added beyond
the per-feed de-duplication and the failure windows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import scalars as S
from ..functions import taxonomy as TX
from . import authlog, rolling


# Columns the normalisers read; copies share their id, so a distinct over these
# columns keeps one row per record while the scan skips the rest.
FLOW_COLUMNS = ["flow_id", "timestamp", "src_ip", "src_port", "dst_ip", "dst_port", "protocol",
                "protocol_name", "dst_service", "flow_duration_us", "fwd_bytes", "bwd_bytes",
                "label"]
WINDOWS_COLUMNS = ["record_id", "timestamp", "event_id", "user", "source_ip", "port",
                   "logon_type_name", "process_name"]


def auth_flags(classified: DataFrame) -> DataFrame:
    """Classified lines plus ``is_failure`` and ``is_privilege_op``."""
    return classified.withColumns({"is_failure": F.col("kind").isin(TX.FAILURE_KINDS),
                                   "is_privilege_op": F.col("kind").isin(TX.PRIVILEGE_KINDS)})


def without_lookback(df: DataFrame) -> DataFrame:
    """Stand in for the look-back columns where the reader drops what they decide."""
    return df.withColumns({"failed_last_5min": F.lit(0).cast("bigint"), "success_after_fail": F.lit(False)})


def auth_features(classified: DataFrame, threshold: int = 5,
                  lookback_seconds: int | None = 3600) -> DataFrame:
    """Classified lines plus failure and privilege flags, rolling counts and look-backs."""
    kind = F.col("kind")
    # The rolling windows read the classified lines in several branches; keep one
    # parsed copy (recomputed from lineage if an executor is lost).
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    df = auth_flags(classified)
    df = rolling.with_rolling_failures(df, "ip", "timestamp", "line_id", F.col("is_failure"))
    df = df.withColumn("brute_force_flag", F.col("failed_last_5min") >= threshold)
    return rolling.with_success_after_fail(
        df, "ip", "timestamp", F.col("is_failure"), kind == "ssh_accepted", lookback_seconds)


def _computed_once(df: DataFrame) -> DataFrame:
    """The same rows; later filters read the parsed times and codes instead of parsing the text again."""
    return authlog.keep_where(df, F.lit(True), [F.col(c) for c in df.columns])


def _unified_select(df: DataFrame, **cols) -> DataFrame:
    exprs = []
    for name, dtype in schemas.UNIFIED_FIELDS:
        value = cols.get(name, F.lit(None))
        exprs.append(value.cast(dtype).alias(name))
    return df.select(*exprs)


def _category(mapping: dict, key, default):
    cat = S.lookup({k: v[0] for k, v in mapping.items()}, key, default[0])
    sev = S.lookup({k: v[1] for k, v in mapping.items()}, key, default[1])
    return cat, sev


def normalize_linux(features: DataFrame, threshold: int = 5, id_column: str = "line_id") -> DataFrame:
    """Auth-log rows (with ``auth_features``) as unified events."""
    kind, ts = F.col("kind"), F.col("timestamp")
    category, severity = _category(TX.LINUX_KINDS, kind, TX.LINUX_KINDS["unknown"])
    night = S.is_night(ts)
    severity = severity + F.when(kind.isin(TX.NIGHT_BUMP_KINDS) & (night == 1), 1).otherwise(0)
    hint = ((F.col("failed_last_5min") >= threshold) | F.col("success_after_fail")
            | kind.isin(TX.LINUX_HINT_KINDS))
    return _unified_select(
        features, id=F.col(id_column), timestamp=ts, source=F.lit("linux"),
        event_type=category, src_ip=F.col("ip"), src_port=F.col("port"), user=F.col("user"),
        severity=severity, is_anomaly_hint=hint, hour_of_day=S.hour_of_day(ts),
        is_night=night, is_weekend=S.is_weekend(ts),
        failed_last_5min=F.col("failed_last_5min"), bytes_total=F.lit(0),
        duration_sec=F.lit(0.0), raw_event_type=kind, extra=F.col("command"))


def linux_events(lines: DataFrame, year: int = 2026, threshold: int = 5,
                 lookback_seconds: int | None = 3600, distinct: bool = True, id_column: str = "line_id") -> DataFrame:
    """Auth-log lines as unified events; ``distinct`` and ``id_column`` as for ``normalize_flows``."""
    parsed = authlog.parse_syslog_headers(lines, year, distinct)
    classified = authlog.classify_auth_events(parsed)
    return normalize_linux(auth_features(classified, threshold, lookback_seconds), threshold, id_column)


def _flow_common(df: DataFrame, ts, fwd, bwd, duration):
    bytes_total = (F.coalesce(S.to_long_finite(fwd), F.lit(0))
                   + F.coalesce(S.to_long_finite(bwd), F.lit(0)))
    dur_us = S.to_double_finite(duration)
    duration_sec = F.coalesce(S.round_half_even(dur_us / F.lit(1e6), 2), F.lit(0.0))
    return dict(timestamp=ts, hour_of_day=S.hour_of_day(ts), is_night=S.is_night(ts),
                is_weekend=S.is_weekend(ts), bytes_total=bytes_total, duration_sec=duration_sec)


def _records(df: DataFrame, columns: list[str], distinct: bool) -> DataFrame:
    return df.select(*columns).dropDuplicates() if distinct else df.select(*columns)


def normalize_flows(flows: DataFrame, counted: bool = True, distinct: bool = True,
                    id_column: str = "flow_id") -> DataFrame:
    """Labelled flow rows as unified events, with a rolling count over DoS and SSH brute force.

    Without ``counted`` the rolling count is left at 0. Without ``distinct`` no copies are looked for. The event's
    id is read from ``id_column``; flows of one time are counted in the order of ``flow_id``, which may be a structure.
    """
    df = (_records(flows, FLOW_COLUMNS, distinct)
          .withColumn("_ts", S.flow_timestamp(F.col("timestamp"))))
    df = _computed_once(df)
    label = F.col("label")
    df = rolling.with_rolling_failures(
        df, "src_ip", "_ts", "flow_id", label.isin(TX.NETWORK_FAILURE_LABELS)) if counted else without_lookback(df)
    category, severity = _category(TX.NETWORK_LABELS, label, TX.NETWORK_DEFAULT)
    protocol = F.coalesce(F.col("protocol_name"), F.col("protocol"))
    extra = F.concat(F.coalesce(protocol, F.lit("")), F.lit(" → "),
                     F.coalesce(F.col("dst_service"), F.lit("")))
    return _unified_select(
        df, id=F.col(id_column), source=F.lit("network"), event_type=category,
        src_ip=F.col("src_ip"), dst_ip=F.col("dst_ip"),
        src_port=S.to_int_loose(F.col("src_port")), dst_port=S.to_int_loose(F.col("dst_port")),
        severity=severity, is_anomaly_hint=F.coalesce(label.isin(TX.NETWORK_ATTACK_LABELS),
                                                      F.lit(False)),
        failed_last_5min=F.col("failed_last_5min"), raw_event_type=label, extra=extra,
        **_flow_common(df, F.col("_ts"), F.col("fwd_bytes"), F.col("bwd_bytes"),
                       F.col("flow_duration_us")))


def resolve_flow_columns(df: DataFrame) -> DataFrame:
    """Map alternative exporter headers onto ``src_ip``, ``dst_ip``, ``src_port``, ``dst_port``.

    The first header present wins (names compared after trimming); a missing one
    becomes NULL. Resolved at plan time from the schema, so it costs nothing.
    """
    trimmed = {c.strip(): c for c in df.columns}
    aliases = {
        "src_ip": ["src_ip", "Source IP", "source_ip"],
        "dst_ip": ["dst_ip", "Destination IP", "destination_ip"],
        "src_port": ["src_port", "Source Port", "source_port"],
        "dst_port": ["dst_port", "Destination Port", "destination_port"],
    }
    out = df
    for target, names in aliases.items():
        found = next((trimmed[n] for n in names if n in trimmed), None)
        value = F.col(f"`{found}`") if found else F.lit(None).cast("string")
        out = out.withColumn(f"_{target}", value)
    for target in aliases:
        out = out.withColumn(target, F.col(f"_{target}")).drop(f"_{target}")
    return out


def normalize_exported_flows(export: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Unlabelled flows of the second exporter as unified events."""
    df = resolve_flow_columns(export.dropDuplicates())
    ts = S.flow_timestamp(F.col("timestamp"))
    extra = F.concat(F.coalesce(F.col("protocol"), F.lit("")), F.lit(" → "))
    return _unified_select(
        df, id=F.col(id_column), source=F.lit("network"), event_type=F.lit("net_unknown"),
        src_ip=F.col("src_ip"), dst_ip=F.col("dst_ip"),
        src_port=S.to_int_loose(F.col("src_port")), dst_port=S.to_int_loose(F.col("dst_port")),
        severity=F.lit(TX.NETWORK_DEFAULT[1]), is_anomaly_hint=F.lit(False),
        failed_last_5min=F.lit(0), raw_event_type=F.lit("unknown"), extra=extra,
        **_flow_common(df, ts, F.col("fwd_bytes"), F.col("bwd_bytes"), F.col("flow_duration_us")))


def windows_code(col):
    """Event code as a number (``4625.0`` is 4625); anything else is 0."""
    return F.coalesce(S.to_int_loose(col), F.lit(0))


def normalize_windows(events: DataFrame, counted: bool = True, distinct: bool = True,
                      id_column: str = "record_id") -> DataFrame:
    """Windows security events as unified events, keyed on the numeric event code.

    Without ``counted`` the rolling count is left at 0; ``distinct`` and ``id_column`` as for ``normalize_flows``.
    """
    df = (_records(events, WINDOWS_COLUMNS, distinct)
          .withColumn("_ts", S.windows_timestamp(F.col("timestamp")))
          .withColumn("_code", windows_code(F.col("event_id"))))
    df = _computed_once(df)
    code = F.col("_code")
    df = rolling.with_rolling_failures(
        df, "source_ip", "_ts", "record_id", code.isin(TX.WINDOWS_FAILURE_CODES)) if counted else without_lookback(df)
    category, severity = _category(TX.WINDOWS_CODES, code, TX.WINDOWS_DEFAULT)
    ts = F.col("_ts")
    extra = F.coalesce(F.nullif(F.col("process_name"), F.lit("")), F.col("logon_type_name"),
                       F.lit(""))
    return _unified_select(
        df, id=F.col(id_column), timestamp=ts, source=F.lit("windows"), event_type=category,
        src_ip=F.col("source_ip"), src_port=S.to_int_loose(F.col("port")), user=F.col("user"),
        severity=severity, is_anomaly_hint=code.isin(TX.WINDOWS_HINT_CODES),
        hour_of_day=S.hour_of_day(ts), is_night=S.is_night(ts), is_weekend=S.is_weekend(ts),
        failed_last_5min=F.col("failed_last_5min"), bytes_total=F.lit(0),
        duration_sec=F.lit(0.0), raw_event_type=F.concat(F.lit("EventID_"), code.cast("string")),
        extra=extra)


def unify(frames: list[DataFrame], spark: SparkSession | None = None) -> DataFrame:
    """UNION ALL of unified frames; severity clipped to 1..5, missing features filled.

    No input gives an empty table with the unified schema.
    """
    if not frames:
        if spark is None:
            raise ValueError("an empty union needs a session")
        return spark.createDataFrame([], schemas.UNIFIED)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    fixed = {
        "severity": F.least(F.greatest(F.col("severity"), F.lit(1)), F.lit(5)).cast("int"),
        "failed_last_5min": F.coalesce(F.col("failed_last_5min"), F.lit(0)).cast("bigint"),
        "bytes_total": F.coalesce(F.col("bytes_total"), F.lit(0)).cast("bigint"),
        "duration_sec": F.coalesce(F.col("duration_sec"), F.lit(0.0)),
        "is_anomaly_hint": F.coalesce(F.col("is_anomaly_hint"), F.lit(False)),
    }
    # One projection instead of a chain of withColumn calls: each call would
    # re-analyse the whole (large) plan on the driver.
    return out.select(*[fixed.get(c, F.col(c)).alias(c) for c in schemas.UNIFIED_COLUMNS])


# The Windows normalisation stated in DuckDB SQL over the raw ``win_events``
# table, used by the tests as an independent statement of the expected rows.
WINDOWS_EVENTS_SQL = r"""
WITH w AS (
  SELECT DISTINCT * FROM win_events
), parsed AS (
  SELECT record_id, source_ip, "user", process_name, logon_type_name,
    CASE
      WHEN regexp_full_match(trim(timestamp), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?Z')
        THEN try_cast(replace(regexp_replace(trim(timestamp), '^(.{19}(\.\d{1,6})?)\d*Z$', '\1'), 'T', ' ') AS TIMESTAMP)
      WHEN regexp_full_match(trim(timestamp), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\+00:00')
        THEN try_cast(substr(trim(timestamp), 1, 19) AS TIMESTAMP)
    END AS ts,
    coalesce(CASE WHEN isfinite(try_cast(trim(event_id) AS DOUBLE))
                  THEN CAST(trunc(try_cast(trim(event_id) AS DOUBLE)) AS INTEGER) END, 0) AS code,
    CASE WHEN isfinite(try_cast(trim(port) AS DOUBLE))
         THEN CAST(trunc(try_cast(trim(port) AS DOUBLE)) AS INTEGER) END AS port_int
  FROM w
), fails AS (
  SELECT record_id, source_ip, ts FROM parsed
  WHERE code IN (4625, 4740) AND source_ip IS NOT NULL AND ts IS NOT NULL
), counted AS (
  SELECT f.record_id, count(*) AS n
  FROM fails f JOIN fails g ON f.source_ip = g.source_ip
   AND g.ts > f.ts - INTERVAL 300 SECOND
   AND (g.ts < f.ts OR (g.ts = f.ts AND g.record_id <= f.record_id))
  GROUP BY f.record_id
)
SELECT p.record_id AS id, p.ts AS timestamp, 'windows' AS source,
  CASE WHEN code = 4624 THEN 'auth_success'
       WHEN code IN (4625, 4776) THEN 'auth_failure'
       WHEN code IN (4648, 4672) THEN 'privilege_op'
       WHEN code = 4688 THEN 'process_created'
       WHEN code = 4698 THEN 'scheduled_task'
       WHEN code IN (4720, 4726, 4756) THEN 'account_change'
       WHEN code = 4740 THEN 'brute_force'
       WHEN code IN (4778, 4779) THEN 'session'
       WHEN code = 7045 THEN 'service_install'
       WHEN code = 1102 THEN 'log_cleared'
       ELSE 'win_other' END AS event_type,
  source_ip AS src_ip, CAST(NULL AS VARCHAR) AS dst_ip, port_int AS src_port,
  CAST(NULL AS INTEGER) AS dst_port, "user",
  CASE WHEN code IN (4720, 4726, 7045, 1102) THEN 5
       WHEN code IN (4648, 4672, 4740) THEN 4
       WHEN code IN (4625, 4776, 4698, 4756) THEN 3
       WHEN code = 4688 THEN 2
       ELSE 1 END AS severity,
  code IN (1102, 4648, 4672, 4698, 4720, 4726, 4740, 7045) AS is_anomaly_hint,
  coalesce(CAST(hour(ts) AS INTEGER), 12) AS hour_of_day,
  CASE WHEN ts IS NOT NULL AND (hour(ts) >= 22 OR hour(ts) <= 5) THEN 1 ELSE 0 END AS is_night,
  CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS is_weekend,
  coalesce(c.n, 0) AS failed_last_5min, CAST(0 AS BIGINT) AS bytes_total,
  CAST(0.0 AS DOUBLE) AS duration_sec, 'EventID_' || CAST(code AS VARCHAR) AS raw_event_type,
  coalesce(nullif(process_name, ''), logon_type_name, '') AS extra
FROM parsed p LEFT JOIN counted c ON p.record_id = c.record_id
"""
