"""Session settings and the shared working folder.

All time logic is UTC, ANSI-safe parsing uses ``try_*`` functions, and adaptive
execution re-plans joins at run time (broadcast when a side turns out small,
split skewed partitions when one address dominates).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parsing is CPU-heavy per byte: do not merge small shuffle outputs below
    # 64 KB per partition, so small inputs still spread over all cores. Large
    # inputs have far bigger partitions and are unaffected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A persisted table keeps as many partitions as its size needs, not one for each shuffle partition of
    # every branch: each task reports to the driver, however little it does.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Stored tables hold few different texts, so rows in memory are far larger than their files; without this,
    # tables of millions of rows pass for small ones and are broadcast.
    "spark.sql.sources.fileCompressionFactor": "10.0",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "logwarden",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    The number of shuffle partitions stays as the cluster sets it unless given.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RUNTIME_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings every job assumes (idempotent)."""
    for key, value in RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. Only in local mode, when
    nothing is set, a fresh folder is made so tests and single-machine runs work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one job run's tables."""
    return f"{shared_dir(spark)}/logwarden/{name}-{uuid.uuid4().hex[:12]}"


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return the stored table.

    Later steps read the files instead of repeating the work, also after an
    executor is lost, and the planner knows the size of what it joins.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
