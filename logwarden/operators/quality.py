"""Data quality of the raw feeds: per-feed profiles and a quarantine of bad records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import scalars as S
from ..sources import store as st
from ..sources.feeds import read_table
from . import authlog
from .normalize import FLOW_COLUMNS, WINDOWS_COLUMNS

FEED_TABLES = {"linux": "auth_lines", "network": "flows", "network_export": "flow_export",
               "windows": "win_events"}


def _require(spark: SparkSession, tables_dir: str) -> None:
    missing = [t for t in FEED_TABLES.values()
               if not st.path_exists(spark, f"{tables_dir.rstrip('/')}/{t}.parquet")]
    if missing:
        raise FileNotFoundError(f"missing feeds: {', '.join(missing)}")


def _profile(df: DataFrame, feed: str, value: F.Column | None) -> DataFrame:
    total = df.agg(F.count("*").alias("n")).select(
        F.lit(feed).alias("feed"), F.lit("total").alias("level"),
        F.lit(None).cast("string").alias("value"), F.col("n").cast("bigint"))
    if value is None:
        return total
    values = df.groupBy(value.alias("value")).agg(F.count("*").alias("n")).select(
        F.lit(feed).alias("feed"), F.lit("value").alias("level"),
        F.col("value").cast("string"), F.col("n").cast("bigint"))
    return total.unionByName(values)


def profile_feeds(spark: SparkSession, tables_dir: str, year: int = 2026) -> DataFrame:
    """(feed, level, value, n): distinct records per feed and counts by kind, label or code."""
    _require(spark, tables_dir)
    lines = authlog.with_stripped_line(read_table(spark, tables_dir, "auth_lines"))
    kinds = authlog.classify_auth_events(authlog.parse_syslog_headers(
        read_table(spark, tables_dir, "auth_lines"), year))
    flows = read_table(spark, tables_dir, "flows").select(*FLOW_COLUMNS).dropDuplicates()
    export = read_table(spark, tables_dir, "flow_export").dropDuplicates()
    win = read_table(spark, tables_dir, "win_events").select(*WINDOWS_COLUMNS).dropDuplicates()
    parts = [
        _profile(lines, "linux", None),
        _profile(kinds, "linux", F.col("kind")).filter(F.col("level") == "value"),
        _profile(flows, "network", F.col("label")),
        _profile(export, "network_export", None),
        _profile(win, "windows", F.col("event_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _bad_number(col: F.Column) -> F.Column:
    return col.isNull() | S.to_double_finite(col).isNull()


def _bad_port(col: F.Column) -> F.Column:
    text = S.strip(col)
    return col.isNotNull() & (text != "") & S.to_double_finite(col).isNull()


def quarantine_bad_records(spark: SparkSession, tables_dir: str, year: int = 2026) -> DataFrame:
    """(feed, record_id, reason) for every record that cannot be read cleanly."""
    lines = authlog.with_stripped_line(read_table(spark, tables_dir, "auth_lines"))
    parsed = authlog.parse_syslog_headers(read_table(spark, tables_dir, "auth_lines"), year)
    unparsed = lines.select("line_id").join(parsed.select("line_id"), "line_id", "left_anti") \
        .select(F.lit("linux").alias("feed"), F.col("line_id").alias("record_id"),
                F.lit("unparsed_line").alias("reason"))

    def flow_reasons(df: DataFrame, feed: str, id_col: str, ports: list[str]) -> DataFrame:
        bad_time = S.flow_timestamp(F.col("timestamp")).isNull()
        bad_num = (_bad_number(F.col("fwd_bytes")) | _bad_number(F.col("bwd_bytes"))
                   | _bad_number(F.col("flow_duration_us")))
        for p in ports:
            bad_num = bad_num | _bad_port(F.col(p))
        reasons = F.array_compact(F.array(F.when(bad_time, F.lit("bad_timestamp")),
                                          F.when(bad_num, F.lit("bad_number"))))
        return df.select(F.lit(feed).alias("feed"), F.col(id_col).alias("record_id"),
                         F.explode(reasons).alias("reason"))

    flows = flow_reasons(read_table(spark, tables_dir, "flows"), "network", "flow_id",
                         ["src_port", "dst_port"])
    export = flow_reasons(read_table(spark, tables_dir, "flow_export"), "network_export", "row_id",
                          ["source_port", "destination_port"])
    win = read_table(spark, tables_dir, "win_events")
    win_reasons = F.array_compact(F.array(
        F.when(S.windows_timestamp(F.col("timestamp")).isNull(), F.lit("bad_timestamp")),
        F.when(S.to_double_finite(F.col("event_id")).isNull(), F.lit("bad_event_code"))))
    windows = win.select(F.lit("windows").alias("feed"), F.col("record_id").alias("record_id"),
                         F.explode(win_reasons).alias("reason"))
    return unparsed.unionByName(flows).unionByName(export).unionByName(windows).distinct()


def write_quarantine(spark: SparkSession, bad: DataFrame, path: str) -> DataFrame:
    """Write the quarantine table (partitioned by feed) and return it."""
    bad.write.mode("errorifexists").partitionBy("feed").parquet(path)
    return spark.read.parquet(path).select("feed", "record_id", "reason")
