"""Link failed logins into password-guessing campaigns.

Guessing that is spread over many addresses or accounts stays below any count per
address. Here two failures belong together if they share an address or an account
and lie close in time, and so do all that such links connect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import keep_table
from . import rolling
from .graph import components


def guessing_campaigns(events: DataFrame, window_seconds: int = 600, min_addresses: int = 2) -> DataFrame:
    """One row for each campaign of ``min_addresses`` or more among the authentication failures of ``events``.

    Failures count if they have a time, a user and an address; null, empty and ``-`` are none. User
    names are compared without case. A campaign's id is its smallest event id.

    Failures of one address with gaps of at most ``window_seconds`` are a session, and so are those of one
    user. Every failure links a session of its address with one of its user, so the graph
    has a node for each session, however many failures a session holds.
    """
    user, address = F.lower("user"), F.col("src_ip")
    failures = keep_table(events.where("event_type = 'auth_failure' AND timestamp IS NOT NULL").where(
        (user != "") & ~address.isin("", "-")).select("id", "timestamp", user.alias("user"), address.alias("address")), "failures")
    by_user = rolling.with_episodes(failures, "user", "timestamp", window_seconds).withColumnRenamed("_start", "user_start")
    sessions = rolling.with_episodes(by_user.drop("_us"), "address", "timestamp", window_seconds)
    node = lambda kind, key, start: F.struct(F.lit(kind).alias("kind"), F.col(key).alias("key"), F.col(start).alias("start"))
    met = keep_table(sessions.groupBy("user", "user_start", "address", "_start").agg(
        F.min("id").alias("first_id"), F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"),
        F.count("*").alias("failures")).withColumns({"a": node("address", "address", "_start"), "b": node("user", "user", "user_start")}),
        "sessions")
    campaign = components(met.select("a", "b"))
    return (met.join(campaign, met["a"] == campaign["node"]).groupBy("component").agg(
        F.min("first_id").alias("campaign_id"), F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.sum("failures").alias("failures"), F.count_distinct("address").alias("addresses"), F.count_distinct("user").alias("users"))
        .where(F.col("addresses") >= min_addresses).drop("component"))
