"""Summaries, rankings and correlations over unified events and anomalies.

All are hash aggregates (partial on the map side, final after one shuffle) whose
results are small: one row, or one row per address, category or source. Top-k
reports end with ``orderBy(...).limit(k)``, which Spark plans as a distributed
take-ordered, so no task ever holds more than k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalars import is_night, micros
from .rolling import STRETCH_US


def _counts_map(df: DataFrame, key: str, value: str = "n") -> Column:
    return F.map_from_entries(F.collect_list(F.struct(F.col(key), F.col(value))))


def _dimension(df: DataFrame, dimension: str, key: str | None, n: Column) -> DataFrame:
    value = F.lit(None).cast("string") if key is None else F.col(key).cast("string")
    grouped = df.groupBy() if key is None else df.groupBy(key)
    return grouped.agg(n.alias("n")).select(F.lit(dimension).alias("dimension"),
                                            value.alias("value"), F.col("n").cast("bigint"))


# ---------------------------------------------------------------- auth log
def auth_summary(features: DataFrame) -> DataFrame:
    """One row summarising classified auth lines with their rolling features."""
    night_priv = F.col("is_privilege_op") & (is_night(F.col("timestamp")) == 1)
    totals = features.agg(
        F.count("*").alias("total"),
        F.count_distinct("ip").alias("distinct_ips"),
        F.count_distinct("user").alias("distinct_users"),
        F.count_distinct(F.when(F.col("brute_force_flag"), F.col("ip"))).alias("brute_force_ips"),
        F.count_if(night_priv).alias("night_privilege"),
        F.count_if(F.col("success_after_fail")).alias("success_after_fail"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    kinds = features.groupBy("kind").agg(F.count("*").alias("n")) \
        .agg(_counts_map(None, "kind").alias("by_kind"))
    return totals.crossJoin(kinds).select(
        "total", "distinct_ips", "distinct_users", "by_kind", "brute_force_ips",
        "night_privilege", "success_after_fail", "first_time", "last_time")


def top_offending_ips(features: DataFrame, n: int = 10) -> DataFrame:
    return (features.filter(F.col("is_failure") & F.col("ip").isNotNull())
            .groupBy("ip").agg(F.count("*").alias("failed_attempts"))
            .orderBy(F.desc("failed_attempts"), "ip").limit(n))


# ---------------------------------------------------------------- unified events
def unified_summary(events: DataFrame, top: int = 10) -> DataFrame:
    totals = events.agg(
        F.count("*").alias("total"),
        F.count_if(F.col("is_anomaly_hint")).alias("hints"),
        F.count_distinct("src_ip").alias("distinct_ips"),
        F.count_if(F.col("severity") == 5).alias("critical"),
        F.count_if(F.col("is_night") == 1).alias("night"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    by_source = events.groupBy("source").agg(F.count("*").alias("n")) \
        .agg(_counts_map(None, "source").alias("by_source"))
    by_severity = events.groupBy("severity").agg(F.count("*").alias("n")) \
        .agg(_counts_map(None, "severity").alias("by_severity"))
    top_cats = (events.groupBy("event_type").agg(F.count("*").alias("n"))
                .orderBy(F.desc("n"), "event_type").limit(top)
                .agg(_counts_map(None, "event_type").alias("top_categories")))
    return (totals.crossJoin(by_source).crossJoin(top_cats).crossJoin(by_severity)
            .select("total", "by_source", "top_categories", "by_severity", "hints",
                    "distinct_ips", "critical", "night", "first_time", "last_time"))


def store_stats(events: DataFrame, anomalies: DataFrame) -> DataFrame:
    """(dimension, value, n) totals of stored events and anomalies."""
    return (_dimension(events, "events", None, F.count("*"))
            .unionByName(_dimension(events, "source", "source", F.count("*")))
            .unionByName(_dimension(events, "severity", "severity", F.count("*")))
            .unionByName(_dimension(anomalies, "anomalies", None, F.count("*")))
            .unionByName(_dimension(events, "critical", None,
                                    F.count_if(F.col("severity") == 5))))


def suspicious_ips(events: DataFrame, min_severity: int = 3) -> DataFrame:
    return (events.filter((F.col("severity") >= min_severity) & F.col("src_ip").isNotNull())
            .groupBy("src_ip").agg(
                F.count("*").alias("events"), F.max("severity").alias("max_severity"),
                F.sort_array(F.collect_set("source")).alias("sources"),
                F.count_distinct("source").alias("n_sources"),
                F.sort_array(F.collect_set("event_type")).alias("categories"),
                F.count_if(F.col("is_anomaly_hint")).alias("hints"))
            .orderBy(F.desc("max_severity"), F.desc("events"), "src_ip"))


def cross_source_ips(events: DataFrame) -> DataFrame:
    """Addresses seen in more than one source at any severity."""
    return (events.filter(F.col("src_ip").isNotNull())
            .groupBy("src_ip").agg(F.sort_array(F.collect_set("source")).alias("_s"))
            .filter(F.size("_s") > 1)
            .select("src_ip", F.array_join("_s", ", ").alias("sources"),
                    F.size("_s").cast("bigint").alias("n_sources"))
            .orderBy(F.desc("n_sources"), "src_ip"))


def cross_source_correlation(events: DataFrame, min_severity: int = 3) -> DataFrame:
    return (events.filter((F.col("severity") >= min_severity) & F.col("src_ip").isNotNull())
            .groupBy("src_ip").agg(F.sort_array(F.collect_set("source")).alias("_s"),
                                   F.max("severity").alias("max_severity"))
            .filter(F.size("_s") > 1)
            .select("src_ip", F.size("_s").cast("bigint").alias("n_sources"),
                    F.array_join("_s", ",").alias("sources"), "max_severity")
            .orderBy(F.desc("n_sources"), F.desc("max_severity"), "src_ip"))


def source_severity_counts(events: DataFrame) -> DataFrame:
    return (events.groupBy("source", "severity").agg(F.count("*").alias("events"))
            .orderBy("source", "severity"))


def source_distribution(events: DataFrame) -> DataFrame:
    counts = events.groupBy("source").agg(F.count("*").alias("events"))
    total = counts.agg(F.sum("events").alias("_total"))
    return (counts.crossJoin(total)
            .select("source", "events", (F.col("events") / F.col("_total")).alias("share")))


def hourly_activity(events: DataFrame, by_source: bool = True) -> DataFrame:
    keys = ["hour_of_day", "source"] if by_source else ["hour_of_day"]
    return events.groupBy(*keys).agg(F.count("*").alias("events")).orderBy(*keys)


def severity_heatmap(events: DataFrame) -> DataFrame:
    grid = events.groupBy("hour_of_day").pivot("severity", [1, 2, 3, 4, 5]).count().fillna(0)
    return grid.select("hour_of_day", *[F.col(str(s)).cast("bigint").alias(f"sev_{s}")
                                        for s in range(1, 6)]).orderBy("hour_of_day")


def dashboard_kpis(events: DataFrame, anomalies: DataFrame) -> DataFrame:
    ev = events.agg(F.count("*").alias("events"),
                    F.count_if(F.col("severity") == 5).alias("critical"),
                    F.count_distinct("src_ip").alias("distinct_ips"))
    an = anomalies.agg(
        F.count("*").alias("anomalies"),
        F.count_distinct(F.when(F.col("attack_pattern") != "anomalous_behavior",
                                F.col("attack_pattern"))).alias("attack_types"))
    return ev.crossJoin(an).select(
        "events", "anomalies",
        (F.lit(100.0) * F.col("anomalies") / F.greatest(F.col("events"), F.lit(1)))
        .alias("anomaly_pct"), "critical", "distinct_ips", "attack_types")


def auth_failures_by_ip(events: DataFrame) -> DataFrame:
    return (events.filter((F.col("event_type") == "auth_failure") & F.col("src_ip").isNotNull())
            .groupBy("src_ip").agg(F.count("*").alias("failures"))
            .orderBy(F.desc("failures"), "src_ip"))


def _top_ips(events: DataFrame, min_severity: int, order: list, n: int) -> DataFrame:
    return (events.filter((F.col("severity") >= min_severity) & F.col("src_ip").isNotNull())
            .groupBy("src_ip").agg(F.count("*").alias("events"),
                                   F.max("severity").alias("max_severity"))
            .orderBy(*order).limit(n))


def top_attacker_ips(events: DataFrame, n: int = 10) -> DataFrame:
    return _top_ips(events, 3, [F.desc("max_severity"), F.desc("events"), "src_ip"], n)


def top_high_severity_ips(events: DataFrame, n: int = 10) -> DataFrame:
    return _top_ips(events, 4, [F.desc("events"), "src_ip"], n)


def top_event_types(events: DataFrame, n: int = 10) -> DataFrame:
    return (events.groupBy("event_type").agg(F.count("*").alias("events"))
            .orderBy(F.desc("events"), "event_type").limit(n))


def approx_distinct_ips_per_day(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct addresses per (UTC day, source) with a HyperLogLog++ sketch."""
    return (events.filter(F.col("timestamp").isNotNull())
            .groupBy(F.to_date("timestamp").alias("day"), "source")
            .agg(F.approx_count_distinct("src_ip", rsd).alias("approx_ips"),
                 F.count("*").alias("events"))
            .orderBy("day", "source"))


# ---------------------------------------------------------------- anomalies
def top_attack_patterns(anomalies: DataFrame, n: int = 8) -> DataFrame:
    return (anomalies.filter(F.col("attack_pattern").isNotNull())
            .groupBy("attack_pattern").agg(F.count("*").alias("anomalies"))
            .orderBy(F.desc("anomalies"), "attack_pattern").limit(n))


def ml_anomaly_breakdown(flagged: DataFrame, events_total: DataFrame) -> DataFrame:
    """(dimension, value, n, pct) of forest-flagged events by source and category.

    ``flagged`` holds the flagged events (with source and event_type);
    ``events_total`` is a one-row frame with the column ``events``.
    """
    total = flagged.agg(F.count("*").alias("n")).crossJoin(events_total).select(
        F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("value"),
        F.col("n").cast("bigint"),
        (F.lit(100.0) * F.col("n") / F.greatest(F.col("events"), F.lit(1))).alias("pct"))
    flagged_n = flagged.agg(F.count("*").alias("_flagged"))
    parts = [total]
    for dim in ("source", "event_type"):
        part = (flagged.groupBy(dim).agg(F.count("*").alias("n")).crossJoin(flagged_n)
                .select(F.lit(dim).alias("dimension"), F.col(dim).cast("string").alias("value"),
                        F.col("n").cast("bigint"),
                        (F.lit(100.0) * F.col("n") / F.col("_flagged")).alias("pct")))
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_anomalous_ips(scored_flagged: DataFrame, take: int = 20, keep: int = 5) -> DataFrame:
    """Among the ``take`` lowest-scoring flagged events with an address, the ``keep``
    addresses with the lowest average score."""
    lowest = (scored_flagged.filter(F.col("src_ip").isNotNull())
              .orderBy("score", "id").limit(take))
    return (lowest.groupBy("src_ip").agg(F.avg("score").alias("avg_score"),
                                         F.count("*").alias("events"))
            .orderBy("avg_score", "src_ip").limit(keep))


def top_anomalous_events(scored: DataFrame, n: int = 10) -> DataFrame:
    return (scored.orderBy("score", "id").limit(n)
            .select("id", "timestamp", "source", "event_type", "src_ip", "user", "severity",
                    "score"))


def recent_anomalies(anomalies: DataFrame) -> DataFrame:
    return (anomalies.select("event_id", "method", "score", "rule_name", "severity",
                             "attack_pattern", "detected_at")
            .orderBy(F.desc("detected_at"), "event_id", "method"))


def password_spray_candidates(events: DataFrame, window: str = "10 minutes", slide: str = "5 minutes",
                              min_users: int = 5) -> DataFrame:
    """Addresses failing to log in as many different users within any span of ``window``.

    Password spraying tries a few passwords against many accounts, so it shows as
    one address with authentication failures for many distinct user names in a
    short span, across Linux and Windows alike. The users of the ``window`` up to each
    failure are counted, so no burst is missed; of the spans that end in the same
    ``slide``, the one with the most users is reported, without its start and with its end.

    A failure adds its user until the same user's next failure, or until ``window`` has passed, so the
    count is a running sum. It runs within (address, stretch of time), with the
    failures that still count carried over from the stretch before.
    """
    length = lambda text: F.expr(f"unix_micros(timestamp_micros(0) + interval {text})")
    span, step = length(window), length(slide)
    stretch = F.greatest(span, F.lit(STRETCH_US))
    part = lambda at, of: F.floor(at / of).cast("bigint")
    us, end = F.col("_us"), F.col("_end")
    fails = events.filter((F.col("event_type") == "auth_failure") & F.col("src_ip").isNotNull()
                          & F.col("user").isNotNull() & (F.col("user") != "")
                          & F.col("timestamp").isNotNull())
    per_time = (fails.select("src_ip", "user", "source", micros(F.col("timestamp")).alias("_us"))
                .groupBy("src_ip", "user", "source", "_us").agg(F.count("*").alias("_n")))

    own = part(us, stretch)
    seen = (per_time.groupBy("src_ip", "user", "_us").agg(F.sum("_n").alias("_n"))
            .withColumn("_stretch", F.explode(F.sequence(own, part(us + span, stretch))))
            .withColumn("_own", F.col("_stretch") == own))
    following = F.lead("_us").over(Window.partitionBy("src_ip", "_stretch", "user").orderBy("_us"))
    entry = lambda at, users, n, counts: F.struct(at.alias("_at"), F.lit(users).alias("_users"),
                                                  n.alias("_fails"), counts.alias("_own"))
    none, no = F.lit(0).cast("bigint"), F.lit(False)
    entries = F.array(entry(us, 1, F.col("_n"), F.col("_own")), entry(F.col("_until"), -1, none, no),
                      entry(us + span, 0, -F.col("_n"), no))
    running = Window.partitionBy("src_ip", "_stretch").orderBy("_at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = (seen.withColumn("_until", F.least(us + span, following))
               .select("src_ip", "_stretch", F.explode(entries).alias("_e")).select("src_ip", "_stretch", "_e.*")
               .select("src_ip", "_own", "_at", F.sum("_users").over(running).alias("_users"),
                       F.sum("_fails").over(running).alias("_fails")))
    most = (counted.filter(F.col("_own") & (F.col("_users") >= min_users))
            .groupBy("src_ip", part(F.col("_at"), step).alias("_slide"))
            .agg(F.max(F.struct("_users", "_fails", (-F.col("_at")).alias("_before"))).alias("_m"))
            .select("src_ip", F.col("_m._users").alias("distinct_users"), (-F.col("_m._before")).alias("_end")))

    reach = most.withColumn("_slide", F.explode(F.sequence(part(end - span, step), part(end, step))))
    return (reach.join(per_time.withColumn("_slide", part(us, step)), ["src_ip", "_slide"])
            .filter((us > end - span) & (us <= end)).groupBy("src_ip", "_end", "distinct_users")
            .agg(F.sum("_n").cast("bigint").alias("failures"), F.sort_array(F.collect_set("source")).alias("sources"))
            .select("src_ip", F.timestamp_micros(end - span).alias("window_start"),
                    F.timestamp_micros(end).alias("window_end"), "distinct_users", "failures",
                    F.array_join("sources", ",").alias("sources"))
            .orderBy(F.desc("distinct_users"), "src_ip", "window_start"))
