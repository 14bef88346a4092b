"""Detection job: forest scores plus rule hits -> anomalies table and reports."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import infer_attack, score_label
from ..operators import anomalies as an
from ..operators import forest as fo
from ..operators import reports, rules
from ..operators.rules import broad_rule
from ..sources import store as st
from . import triage_jobs


@dataclass
class ScoredEvents:
    scored: DataFrame          # unified columns + score
    threshold: float
    forest: fo.Forest


def score_with_forest(spark: SparkSession, events: DataFrame, n_trees: int = 200,
                      seed: int = 42, source: str | None = None,
                      columns: list[str] = fo.FEATURES, contamination: float = 0.05,
                      persist_path: str | None = None) -> ScoredEvents:
    """Fit scaler and forest on the events and score every one of them.

    The scored table is written to ``persist_path`` when given (reliable, cuts the
    lineage before the quantile passes), else persisted in executor storage.
    """
    # The events' own columns travel along, so nothing has to be joined back.
    features = fo.scoring_features(events, source, columns, [F.struct(*events.columns).alias("event")])
    scaler = fo.fit_scaler(features, columns).persist()
    z = fo.standardize(features, scaler, columns)
    forest = fo.fit_forest(spark, z, n_trees=n_trees, seed=seed, columns=columns)
    scored = fo.score_events(spark, z.drop("id"), forest, out="score").select("event.*", "score")
    if persist_path:
        scored.write.mode("errorifexists").parquet(persist_path)
        scored = spark.read.parquet(persist_path)
    else:
        scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    threshold = fo.exact_quantile(scored.select("score"), "score", contamination)
    return ScoredEvents(scored, threshold, forest)


def flagged_rows(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.filter(F.col("score") < F.lit(threshold))


@dataclass
class DetectResult:
    anomalies: DataFrame
    inserted: int
    reports: dict = field(default_factory=dict)


def detect_anomalies(spark: SparkSession, store: st.Store, rules_table: DataFrame | None,
                     source: str | None = None, contamination: float = 0.05,
                     n_trees: int = 200, seed: int = 42, replies: DataFrame | None = None,
                     triage_limit: int = 10) -> DetectResult:
    """Score stored events, add rule hits (always global), store anomalies, report.

    With a table of model ``replies``, the ``triage_limit`` most urgent pending anomalies are triaged too.
    """
    started = st.now_utc()
    events = store.events().drop("inserted_at", "event_date")
    run = started.strftime("%Y%m%dT%H%M%S%f")
    s = score_with_forest(spark, events, n_trees, seed, source, contamination=contamination,
                          persist_path=store.path(f"scored/run_{run}"))
    flagged = flagged_rows(s.scored, s.threshold)
    hits = rules.run_detection_rules(events, rules_table)
    combined = an.combine_anomalies(flagged, an.label_rule_hits(hits))
    inserted = st.append_anomalies(store, combined, started)
    total = events.count()
    found = {
        "rule_hit_counts": rules.rule_hit_counts(hits),
        "ml_anomaly_breakdown": reports.ml_anomaly_breakdown(
            flagged, spark.createDataFrame([(total,)], "events bigint")),
        "top_anomalous_ips": reports.top_anomalous_ips(flagged),
        "top_anomalous_events": reports.top_anomalous_events(s.scored),
    }
    if replies is not None:
        found["triage"] = triage_jobs.triage_batch(spark, store, store.anomalies(), events, replies, triage_limit)
    result = DetectResult(combined, inserted, {
        name: st.write_report(store, name, started, report) for name, report in found.items()})
    st.log_run(store, started, st.now_utc(), source or "all", total, inserted)
    return result


#: The columns of an event that ``analyze_feeds`` reads.
ANALYZED = ["id", "source", "event_type", *fo.FEATURES]


def analyze_feeds(spark: SparkSession, events: DataFrame, n_trees: int = 100,
                  contamination: float = 0.05, seed: int = 42) -> DataFrame:
    """Every event with forest score, combined flag, short pattern and label (no store)."""
    s = score_with_forest(spark, events.select(*ANALYZED), n_trees, seed, contamination=contamination)
    return (s.scored.withColumn("rule_flag", broad_rule())
            .select("id", "source", "event_type", "severity",
                    F.col("score").alias("if_score"),
                    (F.col("score") < F.lit(s.threshold)).alias("if_anomaly"), "rule_flag",
                    ((F.col("score") < F.lit(s.threshold)) | F.col("rule_flag")).alias("is_anomaly"),
                    infer_attack(F.col("failed_last_5min"), F.col("event_type"), F.col("is_night"),
                                 F.col("severity"), short=True).alias("attack_pattern"),
                    score_label(F.col("score")).alias("label")))


AUTH_FEATURES = ["hour_of_day", "is_night", "is_weekend", "failed_last_5min", "severity"]


@dataclass
class AuthLogAnalysis:
    top: DataFrame
    counts: DataFrame
    hourly: DataFrame
    anomaly_share: float


def analyze_auth_log(spark: SparkSession, linux_events: DataFrame, contamination: float = 0.05,
                     n_trees: int = 100, seed: int = 42, top: int = 50) -> AuthLogAnalysis:
    """One auth log alone: counts, hourly profile and its most anomalous lines."""
    if not 0.01 <= contamination <= 0.20:
        raise ValueError("contamination must lie in 0.01..0.20")
    s = score_with_forest(spark, linux_events, n_trees, seed, columns=AUTH_FEATURES,
                          contamination=contamination)
    flagged = flagged_rows(s.scored, s.threshold)
    top_rows = (flagged.orderBy("score", "id").limit(top)
                .select("id", "timestamp", "event_type", "src_ip", "user", "severity", "score"))
    counts = linux_events.agg(F.count("*").alias("events"),
                              F.count_if(F.col("event_type") == "auth_failure").alias("auth_failures"),
                              F.count_if(F.col("is_night") == 1).alias("night_events"))
    hourly = reports.hourly_activity(linux_events, by_source=False)
    n = s.scored.count()
    share = flagged.count() / max(n, 1)
    return AuthLogAnalysis(top_rows, counts, hourly, share)
