"""Parquet tables of a deployment: events, anomalies, triage, rules and the run log.

All tables are append-only. Idempotence comes from anti-joins on the table key
before each append, so a rerun over the same input writes nothing. The events
table is partitioned by ``event_date`` and ``source``; the anti-join also keys
on both, which lets dynamic partition pruning skip stored days that the new
batch does not touch.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def now_utc() -> dt.datetime:
    """Run time as a naive UTC datetime (the session time zone is UTC)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class Store:
    """Folder holding the tables of one deployment."""
    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def events(self) -> DataFrame:
        return read_or_empty(self.spark, self.path("events"), schemas.STORED_EVENTS)

    def anomalies(self) -> DataFrame:
        return read_or_empty(self.spark, self.path("anomalies"), schemas.ANOMALIES)

    def triage(self) -> DataFrame:
        """Appended triage and the committed rounds of triage that was staged."""
        appended = read_or_empty(self.spark, self.path("triage"), schemas.TRIAGE)
        staged = [self.spark.read.schema(schemas.TRIAGE).parquet(f"{self.path('triage_staged')}/{run}").filter(
            F.col("round") <= last) for run, last in _committed_rounds(self)]
        return reduce(DataFrame.unionByName, staged, appended)

    def stored_triage(self) -> DataFrame:
        return read_or_empty(self.spark, self.path("stored_triage"), schemas.STORED_TRIAGE)

    def run_log(self) -> DataFrame:
        return read_or_empty(self.spark, self.path("run_log"), schemas.RUN_LOG)

    def rules(self) -> DataFrame:
        return read_or_empty(self.spark, self.path("detection_rules"), schemas.DETECTION_RULES)


def _append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Append rows and return how many were written (counted during the write)."""
    obs = Observation("appended")
    observed = df.observe(obs, F.count(F.lit(1)).alias("n"))
    writer = observed.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("n", 0) or 0)


def append_events(store: Store, unified: DataFrame, load_time: dt.datetime | None = None) -> int:
    """Append events whose id is not stored yet; returns the number appended.

    ``event_date`` is the UTC date of the event time (NULL without a time) and
    ``inserted_at`` the load time, which also identifies the rows of this load.
    """
    load_time = load_time or now_utc()
    new = (unified.withColumn("inserted_at", F.lit(load_time).cast("timestamp"))
           .withColumn("event_date", F.to_date("timestamp")))
    stored = store.events()
    if path_exists(store.spark, store.path("events")):
        # Read only the stored days the new events fall on (partition pruning):
        # a daily load reads a day or two of history, not all of it. The new
        # events are kept so finding their days does not compute them twice.
        new = new.persist()
        days = [r[0] for r in new.select("event_date").distinct().collect()]
        keep = F.col("event_date").isin([d for d in days if d is not None])
        if any(d is None for d in days):
            keep = keep | F.col("event_date").isNull()
        stored = stored.filter(keep)
    stored = stored.select("id", "source", "event_date")
    fresh = new.join(stored, (new.id == stored.id) & (new.source == stored.source)
                     & new.event_date.eqNullSafe(stored.event_date), "left_anti")
    appended = _append(fresh.select(*[f.name for f in schemas.STORED_EVENTS.fields]),
                       store.path("events"), ["event_date", "source"])
    new.unpersist()
    return appended


def events_loaded_at(store: Store, load_time: dt.datetime) -> DataFrame:
    """The events appended by the load stamped ``load_time``."""
    return (store.events().filter(F.col("inserted_at") == F.lit(load_time).cast("timestamp"))
            .select(*schemas.UNIFIED_COLUMNS, "event_date"))


def append_anomalies(store: Store, anomalies: DataFrame, run_time: dt.datetime | None = None) -> int:
    """Append (event_id, method) pairs not stored yet, stamped with the run time."""
    run_time = run_time or now_utc()
    stored = store.anomalies().select("event_id", "method")
    fresh = (anomalies.select(*schemas.ANOMALY_COLUMNS)
             .dropDuplicates(["event_id", "method"])
             .join(stored, ["event_id", "method"], "left_anti")
             .withColumn("detected_at", F.lit(run_time).cast("timestamp")))
    return _append(fresh, store.path("anomalies"))


def append_triage(store: Store, triage: DataFrame, run_time: dt.datetime | None = None,
                  round_no: int | None = None) -> int:
    """Append triage rows, one partition for each round; the latest row per anomaly is the current one."""
    run_time = run_time or now_utc()
    df = triage.withColumn("triaged_at", F.lit(run_time).cast("timestamp"))
    if "round" not in triage.columns:
        df = df.withColumn("round", F.lit(round_no).cast("int"))
    return _append(df.select(*[f.name for f in schemas.TRIAGE.fields]), store.path("triage"), ["round"])


def stage_triage(store: Store, triage: DataFrame, run_time: dt.datetime) -> str:
    """Write triage of many rounds side by side, in files by size and not by round, and return the run's name."""
    run = f"run_{run_time.strftime('%Y%m%dT%H%M%S%f')}"
    df = triage.withColumn("triaged_at", F.lit(run_time).cast("timestamp"))
    df.select(*[f.name for f in schemas.TRIAGE.fields]).write.parquet(f"{store.path('triage_staged')}/{run}")
    return run


def commit_rounds(store: Store, run: str, first: int, last: int) -> None:
    """Make the rounds ``first`` to ``last`` of a staged run part of the triage table, one after the other.

    An empty folder bears the number of the last committed round. Renaming it commits the next one, at a cost
    that depends neither on the table's size nor on the round's.
    """
    jvm, conf = store.spark.sparkContext._jvm, store.spark.sparkContext._jsc.hadoopConfiguration()
    new_path = jvm.org.apache.hadoop.fs.Path
    marks = f"{store.path('triage_committed')}/{run}"
    at = new_path(f"{marks}/{first - 1}")
    fs = at.getFileSystem(conf)
    fs.mkdirs(at)
    for number in range(first, last + 1):
        following = new_path(f"{marks}/{number}")
        if not fs.rename(at, following):
            raise OSError(f"could not store triage round {number}")
        at = following


def _committed_rounds(store: Store) -> list[tuple[str, int]]:
    """Each staged run of triage and its last committed round."""
    marks = store.path("triage_committed")
    if not path_exists(store.spark, marks):
        return []
    jvm, conf = store.spark.sparkContext._jvm, store.spark.sparkContext._jsc.hadoopConfiguration()
    top = jvm.org.apache.hadoop.fs.Path(marks)
    fs = top.getFileSystem(conf)
    return sorted((run.getPath().getName(), int(mark.getPath().getName()))
                  for run in fs.listStatus(top) for mark in fs.listStatus(run.getPath()))


def append_stored_triage(store: Store, triage: DataFrame, run_time: dt.datetime) -> int:
    """Append triage of stored anomalies, one row for each anomaly id."""
    df = triage.withColumn("triaged_at", F.lit(run_time).cast("timestamp"))
    return _append(df.select(*[f.name for f in schemas.STORED_TRIAGE.fields]), store.path("stored_triage"))


def write_report(store: Store, name: str, run_time: dt.datetime, report: DataFrame) -> DataFrame:
    """Store a run's report as ``reports/<name>/run_<time>`` and return the stored table."""
    path = store.path(f"reports/{name}/run_{run_time.strftime('%Y%m%dT%H%M%S%f')}")
    report.write.mode("errorifexists").parquet(path)
    return store.spark.read.schema(report.schema).parquet(path)


def log_run(store: Store, started_at: dt.datetime, finished_at: dt.datetime, source: str,
            events_total: int, anomalies_found: int, status: str = "ok",
            message: str = "") -> DataFrame:
    """Append one run-log row and return it."""
    row = [(started_at, finished_at, source, int(events_total), int(anomalies_found), status,
            message)]
    df = store.spark.createDataFrame(row, schemas.RUN_LOG)
    df.write.mode("append").parquet(store.path("run_log"))
    return df


def register_rules(store: Store, catalogue: DataFrame, defaults: list[tuple[str, int, str, str]],
                   run_time: dt.datetime | None = None) -> DataFrame:
    """Add each default rule whose name is absent; keep every existing row unchanged.

    New rules get active 1, the next free priorities and the run time. The
    result is written as the catalogue table of the store and returned.
    """
    spark = store.spark
    run_time = run_time or now_utc()
    default_df = spark.createDataFrame(
        [(i, n, d, q, s) for i, (n, s, d, q) in enumerate(defaults)],
        "ord int, name string, description string, query string, severity int")
    missing = default_df.join(catalogue.select("name"), "name", "left_anti")
    top = catalogue.agg(F.coalesce(F.max("priority"), F.lit(0)).alias("_top"))
    # At most a handful of defaults are missing, so numbering them in one window is cheap.
    from pyspark.sql import Window
    added = (missing.crossJoin(top)
             .withColumn("priority", (F.col("_top") + F.row_number().over(Window.orderBy("ord")))
                         .cast("int"))
             .select("priority", "name", "description", "query", "severity",
                     F.lit(1).alias("active"), F.lit(run_time).cast("timestamp").alias("created_at")))
    result = catalogue.select(*[f.name for f in schemas.DETECTION_RULES.fields]).unionByName(added)
    result.write.mode("errorifexists").parquet(store.path("detection_rules"))
    return store.rules()


def upgrade_legacy_anomalies(legacy: DataFrame) -> DataFrame:
    """Old anomaly schema -> current schema; new fields filled from the legacy ones.

    Existing new-schema columns win where present (so a second upgrade changes
    nothing); ``risk_level`` has no legacy source and stays NULL.
    """
    cols = set(legacy.columns)

    def pick(new: str, old: str | None):
        sources = [F.col(c) for c in (new, old) if c and c in cols]
        return F.coalesce(*sources) if len(sources) > 1 else (
            sources[0] if sources else F.lit(None))

    return legacy.select(
        *[F.col(c) for c in ("id", "event_id", "method", "score", "rule_name", "severity")],
        pick("summary", "explanation").cast("string").alias("summary"),
        pick("risk_level", None).cast("string").alias("risk_level"),
        pick("attack_pattern", "likely_attack").cast("string").alias("attack_pattern"),
        pick("response_action", "recommended_action").cast("string").alias("response_action"),
        F.col("detected_at"))


# The legacy upgrade stated in DuckDB SQL over the raw ``legacy_anomalies``
# table, used by the tests as an independent statement of the expected rows.
UPGRADED_ANOMALIES_SQL = """
SELECT id, event_id, method, score, rule_name, severity,
       explanation AS summary, CAST(NULL AS VARCHAR) AS risk_level,
       likely_attack AS attack_pattern, recommended_action AS response_action, detected_at
FROM legacy_anomalies
"""


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def registered_rules_sql(defaults: list[tuple[str, int, str, str]]) -> str:
    """``register_rules`` stated in DuckDB SQL over the raw ``detection_rules`` table."""
    values = ",\n    ".join(
        f"({i}, {_sql_text(n)}, {s}, {_sql_text(d)}, {_sql_text(q)})"
        for i, (n, s, d, q) in enumerate(defaults))
    return f"""
WITH builtin(ord, name, severity, description, query) AS (VALUES
    {values}),
missing AS (
  SELECT * FROM builtin WHERE name NOT IN (SELECT name FROM detection_rules)
)
SELECT priority, name, description, query, severity, active, created_at FROM detection_rules
UNION ALL
SELECT CAST((SELECT coalesce(max(priority), 0) FROM detection_rules)
            + row_number() OVER (ORDER BY ord) AS INTEGER),
       name, description, query, CAST(severity AS INTEGER), 1, CAST(now() AS TIMESTAMP)
FROM missing
"""
