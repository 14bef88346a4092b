"""Build the shared inputs of the jobs from a folder of feed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..operators import authlog, normalize
from ..sources.feeds import read_table

DEFAULT_YEAR = 2026


def auth_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "auth_lines")


def classified_auth(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                    tables: tuple[str, ...] = ("auth_lines",)) -> DataFrame:
    lines = _together(spark, tables_dir, tables)
    return authlog.classify_auth_events(authlog.parse_syslog_headers(lines, year))


def _together(spark: SparkSession, tables_dir: str, tables: tuple[str, ...]) -> DataFrame:
    return reduce(DataFrame.unionByName, [read_table(spark, tables_dir, t) for t in tables])


def auth_with_features(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                       threshold: int = 5, lookback_seconds: int | None = 3600) -> DataFrame:
    return normalize.auth_features(classified_auth(spark, tables_dir, year), threshold,
                                   lookback_seconds)


def feed_events(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> list[DataFrame]:
    """The four normalised feeds: Linux, labelled flows, exported flows, Windows."""
    return [
        normalize.normalize_linux(auth_with_features(spark, tables_dir, year)),
        normalize.normalize_flows(read_table(spark, tables_dir, "flows")),
        normalize.normalize_exported_flows(read_table(spark, tables_dir, "flow_export")),
        normalize.normalize_windows(read_table(spark, tables_dir, "win_events")),
    ]


def unified_events(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """All feeds as one unified event table (one row per distinct feed id)."""
    return normalize.unify(feed_events(spark, tables_dir, year), spark)


LOOKBACK_COLUMNS = ["failed_last_5min", "is_anomaly_hint"]


def event_facts(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Unified events without the columns that need a look-back, for reports that don't read them."""
    return normalize.unify([
        normalize.normalize_linux(normalize.without_lookback(classified_auth(spark, tables_dir, year))),
        normalize.normalize_flows(read_table(spark, tables_dir, "flows"), counted=False),
        normalize.normalize_exported_flows(read_table(spark, tables_dir, "flow_export")),
        normalize.normalize_windows(read_table(spark, tables_dir, "win_events"), counted=False),
    ]).drop(*LOOKBACK_COLUMNS)


def account_events(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Linux and Windows events of servers, jump hosts and domain controllers, without look-back columns."""
    lines = classified_auth(spark, tables_dir, year, ("auth_lines", "jump_auth_lines"))
    windows = _together(spark, tables_dir, ("win_events", "dc_events"))
    return normalize.unify([normalize.normalize_linux(normalize.without_lookback(lines)),
                            normalize.normalize_windows(windows, counted=False)]).drop(*LOOKBACK_COLUMNS)
