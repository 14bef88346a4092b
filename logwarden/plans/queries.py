"""Ready-made queries over a folder of feed tables.

Each function takes a session and the folder that holds the feed tables
(``auth_lines``, ``flows``, ``flow_export``, ``win_events``, ``detection_rules``,
``triage_replies``, ``legacy_anomalies``) and returns a DataFrame. Queries that
keep tables (events, anomalies, triage, run log) write them into a fresh folder
under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import anomalies as an
from ..operators import accounts, authlog, campaigns, forest as fo, normalize, quality, reports, rules
from ..session import configure, keep_table, new_run_dir
from ..sources import store as st
from ..sources.feeds import read_table
from . import daily, detect, etl, inputs, scoring, traffic

YEAR = inputs.DEFAULT_YEAR


def _events(spark: SparkSession, d: str, *columns: str) -> DataFrame:
    """Unified events of the folder; with ``columns``, only those, kept for a query that reads them again."""
    events = inputs.unified_events(spark, d, YEAR)
    return events.select(*columns).persist(StorageLevel.MEMORY_AND_DISK) if columns else events


def _facts(spark: SparkSession, d: str) -> DataFrame:
    """Unified events for reports that need no look-back, so no rolling window is computed."""
    return inputs.event_facts(spark, d, YEAR)


def _features(spark: SparkSession, d: str) -> DataFrame:
    return inputs.auth_with_features(spark, d, YEAR)


def _rules(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "detection_rules")


# ---------------------------------------------------------------- parsing
def parse_syslog_headers(spark: SparkSession, d: str) -> DataFrame:
    return authlog.parse_syslog_headers(inputs.auth_lines(spark, d), YEAR)


def classify_auth_events(spark: SparkSession, d: str) -> DataFrame:
    return inputs.classified_auth(spark, d, YEAR).select(*authlog.CLASSIFIED_COLUMNS)


def auth_parse_quality(spark: SparkSession, d: str) -> DataFrame:
    return authlog.parse_quality(inputs.auth_lines(spark, d), YEAR)


def profile_feeds(spark: SparkSession, d: str) -> DataFrame:
    return quality.profile_feeds(spark, d, YEAR)


def quarantine_bad_records(spark: SparkSession, d: str) -> DataFrame:
    out = new_run_dir(spark, "quarantine")
    return quality.write_quarantine(spark, quality.quarantine_bad_records(spark, d, YEAR), out)


# ---------------------------------------------------------------- normalising
def normalize_auth_events(spark: SparkSession, d: str) -> DataFrame:
    return normalize.normalize_linux(_features(spark, d))


def normalize_flows(spark: SparkSession, d: str) -> DataFrame:
    return normalize.normalize_flows(read_table(spark, d, "flows"))


def normalize_exported_flows(spark: SparkSession, d: str) -> DataFrame:
    return normalize.normalize_exported_flows(read_table(spark, d, "flow_export"))


def normalize_windows_events(spark: SparkSession, d: str) -> DataFrame:
    return normalize.normalize_windows(read_table(spark, d, "win_events"))


def unify_events(spark: SparkSession, d: str) -> DataFrame:
    return inputs.unified_events(spark, d, YEAR)


# ---------------------------------------------------------------- windows
def auth_rolling_failures(spark: SparkSession, d: str) -> DataFrame:
    return _features(spark, d).select("line_id", "timestamp", "ip", "kind", "is_failure",
                                      "is_privilege_op", "failed_last_5min", "brute_force_flag")


def success_after_fail(spark: SparkSession, d: str) -> DataFrame:
    return _features(spark, d).select("line_id", "ip", "prior_failures", "success_after_fail")


def brute_force_candidates(spark: SparkSession, d: str) -> DataFrame:
    from ..operators.rolling import first_crossings
    return (first_crossings(_features(spark, d), "ip", "timestamp", "line_id",
                            "failed_last_5min", "brute_force_flag", ["user", "kind"])
            .select("ip", "timestamp", "user", "kind", "failed_last_5min", "peak_failures")
            .orderBy(F.desc("peak_failures"), "ip"))


def brute_force_episodes(spark: SparkSession, d: str) -> DataFrame:
    from ..operators.rolling import failure_episodes
    fails = normalize.auth_flags(inputs.classified_auth(spark, d, YEAR)).filter("is_failure").select(
        "ip", "timestamp", "user", "host").persist(StorageLevel.MEMORY_AND_DISK)
    return failure_episodes(fails, "ip", "timestamp", 300, {"users": "user", "hosts": "host"})


# ---------------------------------------------------------------- rules
def cross_source_ip_rule(spark: SparkSession, d: str) -> DataFrame:
    return rules.cross_source_ip_rule(
        _facts(spark, d).select("id", "src_ip", "source", "severity").persist(StorageLevel.MEMORY_AND_DISK))


def inline_rule_flag(spark: SparkSession, d: str) -> DataFrame:
    return rules.inline_rule_flag(_events(spark, d))


def run_detection_rules(spark: SparkSession, d: str) -> DataFrame:
    return rules.run_detection_rules(_events(spark, d, *rules.RULE_COLUMNS), _rules(spark, d))


def run_custom_rules(spark: SparkSession, d: str) -> DataFrame:
    run = rules.run_custom_rules(spark, _events(spark, d, "*"), _rules(spark, d),
                                 new_run_dir(spark, "custom_rules"))
    return run.hits


def rule_hit_counts(spark: SparkSession, d: str) -> DataFrame:
    return rules.rule_hit_counts(run_detection_rules(spark, d))


def rule_hits_per_day(spark: SparkSession, d: str) -> DataFrame:
    events = _events(spark, d, *rules.RULE_COLUMNS, "timestamp")
    return rules.rule_hits_per_day(rules.run_detection_rules(events, _rules(spark, d), ("timestamp",)))


def group_incidents(spark: SparkSession, d: str) -> DataFrame:
    events = _events(spark, d, *rules.RULE_COLUMNS, "timestamp", "user")
    carry = ("timestamp", "source", "src_ip", "user")
    hits = rules.run_detection_rules(events, _rules(spark, d), carry)
    return rules.group_incidents(hits.persist(StorageLevel.MEMORY_AND_DISK))


def new_source_for_user(spark: SparkSession, d: str) -> DataFrame:
    return accounts.new_source_for_user(inputs.account_events(spark, d, YEAR))


def account_lockout_chains(spark: SparkSession, d: str) -> DataFrame:
    events = inputs.account_events(spark, d, YEAR).select(
        "id", "timestamp", "source", "user", "src_ip", "event_type", "raw_event_type")
    return accounts.account_lockout_chains(events.persist(StorageLevel.MEMORY_AND_DISK))


def trace_compromised_logins(spark: SparkSession, d: str) -> DataFrame:
    """Actions that follow suspected break-in logins on servers and jump hosts."""
    lines = normalize.auth_features(inputs.classified_auth(spark, d, YEAR, ("auth_lines", "jump_auth_lines")))
    return accounts.trace_compromised_logins(lines)


def query_events(spark: SparkSession, d: str) -> DataFrame:
    return rules.query_events(_events(spark, d))


def privilege_escalations(spark: SparkSession, d: str) -> DataFrame:
    return rules.privilege_escalations(inputs.classified_auth(spark, d, YEAR))


def night_high_severity(spark: SparkSession, d: str) -> DataFrame:
    return rules.night_high_severity(_facts(spark, d))


def critical_timeline(spark: SparkSession, d: str) -> DataFrame:
    return rules.critical_timeline(_facts(spark, d))


def event_timeline(spark: SparkSession, d: str) -> DataFrame:
    return rules.event_timeline(_facts(spark, d))


# ---------------------------------------------------------------- reports
def top_offending_ips(spark: SparkSession, d: str) -> DataFrame:
    return reports.top_offending_ips(normalize.auth_flags(inputs.classified_auth(spark, d, YEAR)))


def top_attacker_ips(spark: SparkSession, d: str) -> DataFrame:
    return reports.top_attacker_ips(_facts(spark, d))


def top_high_severity_ips(spark: SparkSession, d: str) -> DataFrame:
    return reports.top_high_severity_ips(_facts(spark, d))


def top_event_types(spark: SparkSession, d: str) -> DataFrame:
    return reports.top_event_types(_facts(spark, d))


def auth_summary(spark: SparkSession, d: str) -> DataFrame:
    return reports.auth_summary(_features(spark, d))


def unified_summary(spark: SparkSession, d: str) -> DataFrame:
    return reports.unified_summary(_events(
        spark, d, "source", "severity", "event_type", "is_anomaly_hint", "src_ip", "is_night", "timestamp"))


def suspicious_ips(spark: SparkSession, d: str) -> DataFrame:
    return reports.suspicious_ips(_events(spark, d))


def cross_source_ips(spark: SparkSession, d: str) -> DataFrame:
    return reports.cross_source_ips(_facts(spark, d))


def cross_source_correlation(spark: SparkSession, d: str) -> DataFrame:
    return reports.cross_source_correlation(_facts(spark, d))


def source_severity_counts(spark: SparkSession, d: str) -> DataFrame:
    return reports.source_severity_counts(_facts(spark, d))


def source_distribution(spark: SparkSession, d: str) -> DataFrame:
    return reports.source_distribution(_facts(spark, d))


def hourly_activity(spark: SparkSession, d: str) -> DataFrame:
    return reports.hourly_activity(_facts(spark, d))


def severity_heatmap(spark: SparkSession, d: str) -> DataFrame:
    return reports.severity_heatmap(_facts(spark, d))


def auth_failures_by_ip(spark: SparkSession, d: str) -> DataFrame:
    return reports.auth_failures_by_ip(_facts(spark, d))


def password_spray_candidates(spark: SparkSession, d: str) -> DataFrame:
    return reports.password_spray_candidates(_facts(spark, d))


def approx_distinct_ips_per_day(spark: SparkSession, d: str) -> DataFrame:
    return reports.approx_distinct_ips_per_day(_facts(spark, d))


def infer_attack(spark: SparkSession, d: str) -> DataFrame:
    from ..functions.labels import infer_attack as infer
    e = _events(spark, d)
    args = (F.col("failed_last_5min"), F.col("event_type"), F.col("is_night"), F.col("severity"))
    return e.select("id", infer(*args).alias("attack_pattern"),
                    infer(*args, short=True).alias("short_pattern"))


def label_rule_hits(spark: SparkSession, d: str) -> DataFrame:
    return an.label_rule_hits(run_detection_rules(spark, d))


# ---------------------------------------------------------------- forest
def scoring_features(spark: SparkSession, d: str) -> DataFrame:
    return fo.scoring_features(_events(spark, d))


def standardize_features(spark: SparkSession, d: str) -> DataFrame:
    feats = fo.scoring_features(_events(spark, d)).persist(StorageLevel.MEMORY_AND_DISK)
    return fo.standardize(feats, fo.fit_scaler(feats))


def isolation_forest_score(spark: SparkSession, d: str) -> DataFrame:
    feats = fo.scoring_features(_events(spark, d)).persist(StorageLevel.MEMORY_AND_DISK)
    z = fo.standardize(feats, fo.fit_scaler(feats)).persist(StorageLevel.MEMORY_AND_DISK)
    model = fo.fit_forest(spark, z, n_trees=200, seed=42)
    return fo.score_events(spark, z, model).select("id", "if_score")


def score_new_events(spark: SparkSession, d: str, cutoff: str = "2026-03-23 00:00:00", contamination: float = 0.05) -> DataFrame:
    """Scores of the events from ``cutoff`` (UTC) on, by a model fitted on the earlier ones. Events without a time are new."""
    events = _events(spark, d, "id", "timestamp", *fo.FEATURES)
    past = F.coalesce(F.col("timestamp") < F.lit(cutoff).cast("timestamp"), F.lit(False))
    model = scoring.fit_model(spark, events.filter(past), new_run_dir(spark, "model"), contamination)
    return scoring.score_new_events(events.filter(~past), model)


def analyze_feeds(spark: SparkSession, d: str) -> DataFrame:
    return detect.analyze_feeds(spark, _events(spark, d, *detect.ANALYZED))


def analyze_auth_log(spark: SparkSession, d: str) -> DataFrame:
    linux = normalize.normalize_linux(_features(spark, d)).persist(StorageLevel.MEMORY_AND_DISK)
    return detect.analyze_auth_log(spark, linux).top


# ---------------------------------------------------------------- stores and jobs
def _fresh_store(spark: SparkSession, name: str) -> st.Store:
    return st.Store(spark, new_run_dir(spark, name))


def load_security_events(spark: SparkSession, d: str) -> DataFrame:
    configure(spark)
    return etl.load_security_events(spark, d, _fresh_store(spark, "load"), YEAR).written


def append_events(spark: SparkSession, d: str) -> DataFrame:
    store = _fresh_store(spark, "append")
    n = st.append_events(store, inputs.unified_events(spark, d, YEAR))
    return spark.createDataFrame([(n,)], "inserted bigint")


def log_run(spark: SparkSession, d: str) -> DataFrame:
    store = _fresh_store(spark, "runlog")
    etl.load_security_events(spark, d, store, YEAR, _rules(spark, d))
    return store.run_log()


def rerun_detection_rules(spark: SparkSession, d: str) -> DataFrame:
    store = _fresh_store(spark, "rerun")
    etl.load_security_events(spark, d, store, YEAR, _rules(spark, d))
    return etl.rerun_detection_rules(spark, store, _rules(spark, d))


def detect_anomalies(spark: SparkSession, d: str) -> DataFrame:
    store = _fresh_store(spark, "detect")
    etl.load_security_events(spark, d, store, YEAR, _rules(spark, d))
    return detect.detect_anomalies(spark, store, _rules(spark, d)).anomalies


def register_detection_rules(spark: SparkSession, d: str) -> DataFrame:
    store = _fresh_store(spark, "rules")
    defaults = [(n, s, desc, q) for n, s, desc, q in rules.BUILTIN_RULES]
    return st.register_rules(store, _rules(spark, d), defaults)


def upgrade_legacy_anomalies(spark: SparkSession, d: str) -> DataFrame:
    out = new_run_dir(spark, "upgrade") + "/anomalies"
    upgraded = st.upgrade_legacy_anomalies(read_table(spark, d, "legacy_anomalies"))
    upgraded.select(*[f.name for f in schemas.UPGRADED_ANOMALIES.fields]) \
        .write.mode("errorifexists").parquet(out)
    return spark.read.schema(schemas.UPGRADED_ANOMALIES).parquet(out)


def link_guessing_campaigns(spark: SparkSession, d: str) -> DataFrame:
    """Password guessing spread over addresses and accounts, over all hosts with logins."""
    return campaigns.guessing_campaigns(inputs.account_events(spark, d, YEAR))


def refresh_daily_figures(spark: SparkSession, d: str) -> DataFrame:
    """Daily counts and exact address counts of a new store after its first load."""
    return daily.refresh_daily_figures(st.Store(spark, new_run_dir(spark, "store")), _events(spark, d))


def label_unlabelled_flows(spark: SparkSession, d: str) -> DataFrame:
    """Traffic labels for later, unlabelled and exported flows; the share of right ones is stored per label."""
    flows = traffic.flow_features(read_table(spark, d, "flows"), "flow_id").unionByName(
        traffic.flow_features(read_table(spark, d, "flow_export"), "row_id"))
    model = traffic.fit_labels(flows, new_run_dir(spark, "traffic-model"))
    predicted = keep_table(traffic.predict_labels(flows, model), "flow-labels")
    keep_table(traffic.right_per_label(predicted), "flow-label-report")
    return predicted
