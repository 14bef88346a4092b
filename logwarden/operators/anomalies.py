"""Anomaly rows: forest flags and rule hits in one table keyed by (event, method)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import infer_attack, rule_attack_pattern, score_label, severity_label


def stand_in_scores(events: DataFrame) -> DataFrame:
    """A deterministic score per event, ``-(severity + id mod 7) / 20``.

    Used where a report must be checked exactly without fitting a forest.
    """
    return events.withColumn(
        "score", -(F.col("severity") + F.pmod(F.col("id"), F.lit(7))).cast("double") / 20.0)


def label_rule_hits(hits: DataFrame) -> DataFrame:
    return hits.select("event_id", "rule_name", rule_attack_pattern(F.col("rule_name"))
                       .alias("attack_pattern"),
                       severity_label(F.col("severity")).alias("severity_label"))


def with_attack_pattern(events: DataFrame) -> DataFrame:
    return events.withColumn("attack_pattern", infer_attack(
        F.col("failed_last_5min"), F.col("event_type"), F.col("is_night"), F.col("severity")))


def combine_anomalies(flagged: DataFrame, labelled_hits: DataFrame,
                      score_col: str = "score") -> DataFrame:
    """UNION ALL of forest-flagged events and rule hits; an event found by both appears twice.

    ``flagged`` holds the flagged events with their score and unified columns.
    """
    forest = flagged.select(
        F.col("id").alias("event_id"), F.lit("isolation_forest").alias("method"),
        F.col(score_col).cast("double").alias("score"), F.lit(None).cast("string").alias("rule_name"),
        score_label(F.col(score_col)).alias("severity"),
        infer_attack(F.col("failed_last_5min"), F.col("event_type"), F.col("is_night"),
                     F.col("severity")).alias("attack_pattern"))
    rules = labelled_hits.select(
        "event_id", F.lit("sql_rule").alias("method"), F.lit(-1.0).alias("score"), "rule_name",
        F.col("severity_label").alias("severity"), "attack_pattern")
    return forest.unionByName(rules)
