"""Session settings that keep the number of tasks and the size of broadcasts in step with the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from logwarden.session import configure


def test_persisted_branches_keep_few_partitions(spark):
    configure(spark)
    counts = spark.range(100).groupBy("id").agg(F.count("*").alias("n"))
    both = counts.filter("id < 50").unionByName(counts.filter("id >= 50")).persist()
    assert both.count() == 100
    assert both.rdd.getNumPartitions() < 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    both.unpersist()


def test_stored_tables_count_with_their_size_in_memory(spark, tmp_path):
    configure(spark)
    path = str(tmp_path / "repeated")
    spark.range(200_000).select(F.lit("the same text in every row").alias("text")).coalesce(1).write.parquet(path)
    stored = spark.read.parquet(path)
    size = int(str(stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    on_disk = sum(f.stat().st_size for f in (tmp_path / "repeated").glob("*.parquet"))
    assert size >= 5 * on_disk
