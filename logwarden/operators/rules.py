"""Detection rules over unified events.

The seven built-in rules are fused into one pass: six are row predicates in an
ordered CASE, and the cross-source rule is a grouped aggregate (distinct sources
per address) joined back to the events. Adaptive execution broadcasts the
address set when it is small and splits the join when one address dominates.

Stored rules (SQL text in the catalogue) run through ``spark.sql`` over an
``events`` view, each isolated so that a broken rule is reported, not fatal.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.taxonomy import SOURCES
from .rolling import with_episodes

log = logging.getLogger(__name__)

# The built-in rule set: name, catalogue severity and description, in priority order.
BUILTIN_RULES = [
    ("rule_brute_force_ssh", 4, "Five or more authentication failures from one address in five minutes",
     "SELECT id FROM events WHERE event_type IN ('auth_failure', 'brute_force') "
     "AND failed_last_5min >= 5 AND src_ip IS NOT NULL"),
    ("rule_night_privilege_op", 4, "Privilege operation at night",
     "SELECT id FROM events WHERE event_type = 'privilege_op' AND is_night = 1"),
    ("rule_audit_log_cleared", 5, "Audit log cleared",
     "SELECT id FROM events WHERE event_type = 'log_cleared'"),
    ("rule_new_account_created", 5, "New account created",
     "SELECT id FROM events WHERE event_type = 'account_change' "
     "AND raw_event_type IN ('useradd', 'EventID_4720')"),
    ("rule_c2_beacon", 5, "Command-and-control traffic",
     "SELECT id FROM events WHERE event_type = 'c2_beacon'"),
    ("rule_data_exfiltration", 5, "Data exfiltration traffic",
     "SELECT id FROM events WHERE event_type = 'exfiltration'"),
    ("rule_cross_source_ip", 5, "Serious activity of one address in more than one source",
     "SELECT id FROM events WHERE severity >= 3 AND src_ip IN (SELECT src_ip FROM events "
     "WHERE severity >= 3 AND src_ip IS NOT NULL GROUP BY src_ip HAVING COUNT(DISTINCT source) > 1)"),
]
BUILTIN_NAMES = [r[0] for r in BUILTIN_RULES]


def registered_rules_sql() -> str:
    """Registering the built-in rules, stated in DuckDB SQL over ``detection_rules``."""
    from ..sources.store import registered_rules_sql as statement
    return statement([(n, s, d, q) for n, s, d, q in BUILTIN_RULES])


def rule_predicates() -> dict[str, Column]:
    """Row predicates of the six built-in rules that need no aggregate."""
    et = F.col("event_type")
    return {
        "rule_brute_force_ssh": et.isin("auth_failure", "brute_force")
        & (F.col("failed_last_5min") >= 5) & F.col("src_ip").isNotNull(),
        "rule_night_privilege_op": (et == "privilege_op") & (F.col("is_night") == 1),
        "rule_audit_log_cleared": et == "log_cleared",
        "rule_new_account_created": (et == "account_change")
        & F.col("raw_event_type").isin("useradd", "EventID_4720"),
        "rule_c2_beacon": et == "c2_beacon",
        "rule_data_exfiltration": et == "exfiltration",
    }


def cross_source_ips(events: DataFrame, min_severity: int = 3) -> DataFrame:
    """Addresses whose events of severity >= ``min_severity`` span more than one source."""
    serious = events.filter((F.col("severity") >= min_severity) & F.col("src_ip").isNotNull())
    return (serious.groupBy("src_ip").agg(F.count_distinct("source").alias("n_sources"))
            .filter(F.col("n_sources") > 1).select("src_ip"))


def cross_source_ip_rule(events: DataFrame, min_severity: int = 3) -> DataFrame:
    """Serious events from addresses with serious events in more than one source."""
    serious = events.filter((F.col("severity") >= min_severity) & F.col("src_ip").isNotNull())
    return (serious.join(cross_source_ips(events, min_severity), "src_ip", "left_semi")
            .select("id", "src_ip", "source", "severity"))


def active_builtin_rules(rules: DataFrame | None) -> list[tuple[int, str, int]]:
    """(priority, name, severity) of active built-in rules, in priority order.

    The catalogue is configuration, a handful of rows, so it is read on the driver.
    Without a catalogue every built-in rule is active with its default severity.
    """
    if rules is None:
        return [(i + 1, n, s) for i, (n, s, _, _) in enumerate(BUILTIN_RULES)]
    rows = (rules.filter((F.col("active") == 1) & F.col("name").isin(BUILTIN_NAMES))
            .select("priority", "name", "severity").collect())
    return sorted((r["priority"], r["name"], r["severity"]) for r in rows)


# What the built-in rules read of an event.
RULE_COLUMNS = ["id", "source", "event_type", "src_ip", "severity", "is_night", "failed_last_5min", "raw_event_type"]


def run_detection_rules(events: DataFrame, rules: DataFrame | None = None,
                        carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per event matching an active built-in rule: its first rule by priority.

    Severity is the catalogue severity of that first rule, not the largest.
    ``carry`` names event columns to keep beside the hit.
    """
    active = active_builtin_rules(rules)
    if not active:
        return events.select(F.col("id").alias("event_id"), F.lit(None).cast("string").alias(
            "rule_name"), F.lit(None).cast("int").alias("severity"), *carry).limit(0)
    preds = rule_predicates()
    df = events
    if any(name == "rule_cross_source_ip" for _, name, _ in active):
        # Only serious rows with an address can match; the rest skip the join, so
        # NULL addresses never pile up in one partition.
        can_match = (F.col("severity") >= 3) & F.col("src_ip").isNotNull()
        hits = cross_source_ips(events).withColumn("_cross", F.lit(True))
        joined = events.filter(can_match).join(hits, "src_ip", "left")
        rest = events.filter(~can_match).withColumn("_cross", F.lit(None).cast("boolean"))
        df = joined.unionByName(rest)
        preds["rule_cross_source_ip"] = F.col("_cross").isNotNull()
    chosen = None
    for _, name, severity in active:
        hit = F.struct(F.lit(name).alias("rule_name"), F.lit(severity).cast("int").alias("severity"))
        chosen = F.when(preds[name], hit) if chosen is None else chosen.when(preds[name], hit)
    return (df.select(F.col("id").alias("event_id"), chosen.alias("_hit"), *carry)
            .filter(F.col("_hit").isNotNull())
            .select("event_id", "_hit.rule_name", "_hit.severity", *carry))


def rule_hit_counts(hits: DataFrame) -> DataFrame:
    """Hits and severity per rule, most hits first."""
    return (hits.groupBy("rule_name").agg(F.count("*").alias("hits"),
                                          F.max("severity").alias("severity"))
            .orderBy(F.desc("hits"), "rule_name"))


def rule_hits_per_day(hits: DataFrame) -> DataFrame:
    """Hits per rule and UTC day; hits without a time have a null day. ``hits`` carry ``timestamp``."""
    return hits.groupBy(F.to_date("timestamp").alias("day"), "rule_name").agg(
        F.count("*").alias("hits"), F.max("severity").alias("severity"))


def group_incidents(hits: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Rule hits of one address, in any source, as incidents split by quiet gaps over ``gap_seconds``.

    ``hits`` carry ``timestamp``, ``source``, ``src_ip`` and ``user``; those without
    a time or an address belong to no incident.
    """
    addressed = hits.filter(~F.col("src_ip").isin("", "-"))
    return with_episodes(addressed, "src_ip", "timestamp", gap_seconds).groupBy("src_ip", "_start").agg(
        F.max("timestamp").alias("end_time"), F.count("*").alias("events"),
        F.sort_array(F.collect_set("source")).alias("sources"),
        F.sort_array(F.collect_set("rule_name")).alias("rules"),
        F.count_distinct("user").alias("users"), F.max("severity").alias("severity")).select(
        "src_ip", F.timestamp_micros("_start").alias("start_time"), "end_time", "events", "sources", "rules",
        "users", "severity")


@dataclass
class CustomRuleRun:
    """Hits of the stored rules and the rules that failed, with their errors."""
    hits: DataFrame
    failures: list[tuple[str, str]] = field(default_factory=list)


def run_custom_rules(spark: SparkSession, events: DataFrame, rules: DataFrame,
                     scratch_dir: str, view: str = "events") -> CustomRuleRun:
    """Run every active stored rule's SQL over ``events``; isolate failing rules.

    Each rule is analysed on its own (analysis errors surface at once) and its
    hits are written to its own folder under ``scratch_dir``, so a rule that
    fails at run time is reported while the others still count. The hit of an
    event is the returning rule with the smallest priority.
    """
    events.createOrReplaceTempView(view)
    catalogue = (rules.filter(F.col("active") == 1)
                 .select("priority", "name", "severity", "query").collect())
    failures: list[tuple[str, str]] = []
    parts: list[str] = []
    for row in sorted(catalogue, key=lambda r: (r["priority"], r["name"])):
        path = f"{scratch_dir}/rule_{row['priority']}"
        try:
            # On lines of its own, so that a comment at the query's end hides nothing.
            query = re.sub(r";\s*\Z", "", row["query"].strip())
            result = spark.sql(f"SELECT * FROM (\n{query}\n) AS rule_result")
            ids = (result.toDF("event_id", *[f"column_{k}" for k in range(1, len(result.columns))])
                   .select(F.col("event_id").try_cast("bigint").alias("event_id"))
                   .filter(F.col("event_id").isNotNull()).distinct()
                   .withColumn("priority", F.lit(row["priority"]))
                   .withColumn("rule_name", F.lit(row["name"]))
                   .withColumn("severity", F.lit(row["severity"]).cast("int")))
            ids.write.mode("errorifexists").parquet(path)
            parts.append(path)
        except Exception as exc:  # reported; the other rules still run
            message = str(exc).strip() or type(exc).__name__
            failures.append((row["name"], message))
            log.warning("detection rule %s failed: %s", row["name"], message)
    if not parts:
        empty = spark.createDataFrame([], "event_id bigint, rule_name string, severity int")
        return CustomRuleRun(empty, failures)
    union = spark.read.parquet(*parts)
    first = F.min(F.struct("priority", "rule_name", "severity"))
    hits = (union.groupBy("event_id").agg(first.alias("_r"))
            .select("event_id", "_r.rule_name", "_r.severity"))
    return CustomRuleRun(hits, failures)


def broad_rule() -> Column:
    """Whether an event looks bad by itself: a broad built-in rule that needs no catalogue."""
    et = F.col("event_type")
    flag = ((F.col("failed_last_5min") >= 5)
            | et.isin("c2_beacon", "exfiltration", "log_cleared", "account_change")
            | ((et == "privilege_op") & (F.col("is_night") == 1)))
    return F.coalesce(flag, F.lit(False))


def inline_rule_flag(events: DataFrame) -> DataFrame:
    """The broad built-in rule's flag for each event (no cross-source rule)."""
    return events.select("id", broad_rule().alias("rule_flag"))


def query_events(events: DataFrame, severity_min: int = 1, source: str | None = None,
                 event_type: str | None = None, src_ip: str | None = None,
                 limit: int | None = 1000) -> DataFrame:
    """Recent events by minimum severity and optional equality filters, newest first."""
    cond = F.col("severity") >= severity_min
    for name, value in (("source", source), ("event_type", event_type), ("src_ip", src_ip)):
        if value is not None:
            cond = cond & (F.col(name) == value)
    out = events.filter(cond).orderBy(F.col("timestamp").desc_nulls_last(), F.desc("id"))
    return out.limit(limit) if limit is not None else out


def privilege_escalations(classified: DataFrame, night_only: bool = False) -> DataFrame:
    """Privilege operations from the auth log in time order."""
    from ..functions.scalars import is_night
    from ..functions.taxonomy import PRIVILEGE_KINDS
    df = (classified.filter(F.col("kind").isin(PRIVILEGE_KINDS))
          .select("line_id", "timestamp", "host", "process", "user", "target_user", "command",
                  is_night(F.col("timestamp")).alias("is_night")))
    if night_only:
        df = df.filter(F.col("is_night") == 1)
    return df.orderBy("timestamp", "line_id")


def night_high_severity(events: DataFrame, min_severity: int = 4) -> DataFrame:
    return (events.filter((F.col("is_night") == 1) & (F.col("severity") >= min_severity))
            .select("id", "timestamp", "source", "event_type", "user", "extra")
            .orderBy(F.col("timestamp").asc_nulls_last(), "id"))


def critical_timeline(events: DataFrame, latest: int | None = None) -> DataFrame:
    df = events.filter(F.col("severity") == 5).select(
        "id", "timestamp", "source", "event_type", "src_ip", "user", "raw_event_type")
    if latest is None:
        return df.orderBy(F.col("timestamp").asc_nulls_last(), "id")
    return df.orderBy(F.col("timestamp").desc_nulls_last(), F.desc("id")).limit(latest)


def event_timeline(events: DataFrame, keep_untimed: bool = False) -> DataFrame:
    df = events if keep_untimed else events.filter(F.col("timestamp").isNotNull())
    return (df.select("id", "timestamp", "source", "event_type", "severity", "src_ip")
            .orderBy(F.col("timestamp").asc_nulls_last(), "id"))


__all__ = ["BUILTIN_RULES", "SOURCES", "run_detection_rules", "run_custom_rules"]
