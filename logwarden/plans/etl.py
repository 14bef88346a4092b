"""Ingest jobs: feed tables or log files -> unified events table, CSV export, rules, run log."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import reports, rules
from ..operators.normalize import (FLOW_COLUMNS, WINDOWS_COLUMNS, auth_features, linux_events, normalize_exported_flows,
                                   normalize_flows, normalize_linux, normalize_windows, unify)
from ..operators import authlog
from ..session import configure, new_run_dir
from ..sources import feeds, store as st

FEEDS = ["auth_lines", "flows", "flow_export", "win_events"]


@dataclass
class LoadResult:
    written: DataFrame          # events appended by this run
    inserted: int
    rule_hits: int
    summary: DataFrame          # unified_summary of the input
    export_path: str


def available_feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The feeds present in the folder, read with fixed schemas. None present is an error."""
    found = {}
    for name in FEEDS:
        if st.path_exists(spark, f"{tables_dir.rstrip('/')}/{name}.parquet"):
            found[name] = feeds.read_table(spark, tables_dir, name)
    if not found:
        raise FileNotFoundError(f"no feed found in {tables_dir}")
    return found


def unified_from_feeds(spark: SparkSession, found: dict[str, DataFrame], year: int) -> DataFrame:
    frames = []
    if "auth_lines" in found:
        classified = authlog.classify_auth_events(
            authlog.parse_syslog_headers(found["auth_lines"], year))
        frames.append(normalize_linux(auth_features(classified)))
    if "flows" in found:
        frames.append(normalize_flows(found["flows"]))
    if "flow_export" in found:
        frames.append(normalize_exported_flows(found["flow_export"]))
    if "win_events" in found:
        frames.append(normalize_windows(found["win_events"]))
    return unify(frames, spark)


def load_security_events(spark: SparkSession, tables_dir: str, store: st.Store,
                         year: int = 2026, rules_table: DataFrame | None = None) -> LoadResult:
    """Read the feeds, append new unified events, export them, run the rules, log the run."""
    configure(spark)

    def unified() -> DataFrame:
        return unified_from_feeds(spark, available_feeds(spark, tables_dir), year)

    catalogue = rules_table if rules_table is not None else (
        feeds.read_table(spark, tables_dir, "detection_rules")
        if st.path_exists(spark, f"{tables_dir.rstrip('/')}/detection_rules.parquet") else None)
    return _load(spark, store, unified, "all", catalogue)


def _load(spark: SparkSession, store: st.Store, unified: Callable[[], DataFrame], source: str,
          catalogue: DataFrame | None) -> LoadResult:
    """Append the events that aren't stored yet, export and sum them up, run the rules, log the run."""
    started = st.now_utc()
    try:
        seen = Observation("unified events")
        inserted = st.append_events(store, unified().observe(seen, F.count(F.lit(1)).alias("n")), started)
        written = st.events_loaded_at(store, started)
        export_path = store.path(f"export/load_{started.strftime('%Y%m%dT%H%M%S%f')}")
        feeds.export_csv(written.drop("event_date"), export_path)
        stored = store.events().select(*[c for c in written.columns if c != "event_date"])
        hits = rules.run_detection_rules(stored, catalogue).count()
        summary = st.write_report(store, "unified_summary", started, reports.unified_summary(written))
        st.log_run(store, started, st.now_utc(), source, seen.get["n"], hits)
        return LoadResult(written, inserted, hits, summary, export_path)
    except Exception as exc:
        st.log_run(store, started, st.now_utc(), source, 0, 0, "error", str(exc))
        raise


def load_log_files(spark: SparkSession, folder: str, store: st.Store, year: int = 2026,
                   rules_table: DataFrame | None = None) -> LoadResult:
    """Load ``auth.log``, ``network_traffic.csv`` and ``windows_events.csv`` of a folder, each record once.

    Each may be a file or a folder of files, read in order of their names. Files that are missing
    give no events; none at all is an error. Events of one time count failures in file order.
    Loading the same files again, also after they have grown or been rotated, adds only what is new.
    """
    configure(spark)
    at = {name: f"{folder.rstrip('/')}/{name}" for name in ("auth.log", "network_traffic.csv", "windows_events.csv")}
    found = [name for name, path in at.items() if st.path_exists(spark, path)]
    if not found:
        raise FileNotFoundError(f"no log file found in {folder}")
    kept = []

    def events_of(records: DataFrame, key: str, normalized: Callable[..., DataFrame]) -> DataFrame:
        """Events with the ids of their records. The key puts the place in the files first, which so decides ties."""
        keyed = records.withColumn(key, F.struct("nth", "id")).drop("nth", "id")
        kept.append(keyed.persist(StorageLevel.MEMORY_AND_DISK))
        return normalized(keyed, distinct=False, id_column=f"{key}.id")

    def unified() -> DataFrame:
        staged, frames = new_run_dir(spark, "log-files"), []
        if "auth.log" in found:
            lines = feeds.read_auth_text(spark, at["auth.log"], f"{staged}/linux")
            frames.append(events_of(lines, "line_id", partial(linux_events, year=year)))
        for name, source, columns, normalized in (
                ("network_traffic.csv", "network", FLOW_COLUMNS, normalize_flows),
                ("windows_events.csv", "windows", WINDOWS_COLUMNS, normalize_windows)):
            if name in found:
                records = feeds.read_csv_export(spark, at[name], columns[1:], source, f"{staged}/{source}")
                frames.append(events_of(records, columns[0], normalized))
        return unify(frames, spark)

    try:
        return _load(spark, store, unified, "files", rules_table)
    finally:
        for records in kept:
            records.unpersist()


def rerun_detection_rules(spark: SparkSession, store: st.Store,
                          rules_table: DataFrame | None) -> DataFrame:
    """Only the rules, over the stored events: hits per rule; logs the run."""
    started = st.now_utc()
    events = store.events()
    hits = rules.run_detection_rules(events, rules_table)
    counts = rules.rule_hit_counts(hits)
    total = hits.count()
    st.log_run(store, started, st.now_utc(), "rules", events.count(), total)
    return counts
