"""Readers and writers for the raw feeds.

Every feed is read with its fixed schema (no inference), so a scan reads only
the columns a query uses and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..session import configure


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one feed table ``<tables_dir>/<name>.parquet`` with its fixed schema."""
    configure(spark)
    schema = schemas.FEED_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


#: Standard CSV: quotes are doubled inside quoted fields, and white space belongs to the values.
CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def numbered_records(read: DataFrame, columns: list[str], source: str, staged: str) -> DataFrame:
    """Records of text files with ``nth``, their number in file order, and ``id``, the same on every load.

    ``read`` comes straight from files. The id follows from the source, the record, and how
    many equal records stand before it: equal records stay apart, and a file that has grown, moved or been rotated
    keeps its ids. The records are written to ``staged``, since their numbers are read more than once.
    Files and the splits they are read in are numbered from one row each, so neither
    a long file nor a record repeated millions of times has to fit into one task.
    """
    spark = read.sparkSession
    read.select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                F.monotonically_increasing_id().alias("_at"), F.xxhash64(*columns).alias("_same"), *columns) \
        .write.mode("errorifexists").parquet(staged)
    rows = spark.read.parquet(staged)

    # One row for each split of a file.
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = rows.groupBy("_file", "_block").agg(F.min("_at").alias("_first"), F.count("*").alias("_n")).select(
        "_file", "_block", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.row_number().over(Window.orderBy("_file", "_block")).alias("_split"))
    placed = rows.join(F.broadcast(splits), ["_file", "_block"]).withColumn("nth", F.col("_at") + F.col("_shift"))
    earlier = Window.partitionBy("_same").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    repeats = placed.groupBy("_same", "_split").agg(F.count("*").alias("_n")).select(
        "_same", "_split", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_same", "_split").orderBy("nth"))
    # Only records that stand after an equal one are stored with their count, so the texts need no shuffle.
    placed.select("_same", "_split", "nth").withColumn("_own", own).join(repeats, ["_same", "_split"]).select(
        "nth", (F.col("_before") + F.col("_own")).alias("_count")).filter("_count > 1") \
        .write.mode("errorifexists").parquet(f"{staged}-repeats")
    counts = spark.read.schema("nth bigint, _count bigint").parquet(f"{staged}-repeats")
    return placed.join(counts, "nth", "left").select(
        F.xxhash64(F.lit(source), "_same", F.coalesce("_count", F.lit(1).cast("bigint"))).alias("id"), "nth", *columns)


def read_auth_text(spark: SparkSession, paths, staged: str) -> DataFrame:
    """Lines of ``auth.log`` files as ``id, nth, line``, with bad bytes replaced."""
    configure(spark)
    lines = spark.read.text(paths).select("_metadata", F.make_valid_utf8(F.col("value").cast("binary")).alias("line"))
    return numbered_records(lines, ["line"], "linux", staged)


def read_csv_export(spark: SparkSession, paths, columns: list[str], source: str, staged: str) -> DataFrame:
    """Records of CSV files with a header as ``id, nth`` and ``columns``, all text; missing columns and empty fields are null.

    Values may hold line breaks, so a file is read by one task. Large exports come as folders of several files.
    """
    configure(spark)
    read = spark.read.options(**CSV, multiLine=True).csv(paths)
    names = {c.strip(): c for c in reversed(read.columns)}
    of = lambda c: F.nullif(F.col(f"`{names[c]}`"), F.lit("")) if c in names else F.lit(None).cast("string")
    return numbered_records(read.select("_metadata", *[of(c).alias(c) for c in columns]), columns, source, staged)


def export_csv(df: DataFrame, path: str) -> None:
    """Write events as CSV with a header into a new folder."""
    df.write.mode("errorifexists").options(**CSV).csv(path)
